"""End-to-end jobs and reports. Each public query is a function of (spark, data_dir)."""
