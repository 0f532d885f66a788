"""Readers and writers: Parquet tables, JSON envelopes and pages, CSV parts."""

from sightline.sources.files import (
    read_csv_parts,
    read_envelope_files,
    read_page_dumps,
    read_page_lines,
    write_csv_append,
    write_csv_single,
    write_json_partitioned,
    write_parquet,
)
from sightline.sources.tables import read_spread, read_table, spread, stage, work_dir

__all__ = [
    "read_csv_parts",
    "read_envelope_files",
    "read_page_dumps",
    "read_page_lines",
    "read_spread",
    "read_table",
    "spread",
    "stage",
    "work_dir",
    "write_csv_append",
    "write_csv_single",
    "write_json_partitioned",
    "write_parquet",
]
