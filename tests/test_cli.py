"""The command line runs reports and file jobs against the session in use."""

from __future__ import annotations

import os
from sightline.cli import REPORTS, main
from sightline.plans import chunk_reports

from compare import assert_same_rows, rows_of


def test_report_to_parquet(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "top")
    assert main(["report", "top_keywords", "--data", data, "--out", out]) == 0
    assert_same_rows(rows_of(spark.read.parquet(out)), rows_of(chunk_reports.top_keywords(spark, data)), "report")
    assert "listing_features" in REPORTS and len(REPORTS) >= 60
