"""Preparing text for language-model training: filters, de-duplication, search and tokens."""
