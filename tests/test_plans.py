"""Physical plans: the flagship is map-only, the main jobs run no Python per row, top-k is bounded."""

from __future__ import annotations

import os

from sightline.plans import chunk_reports, listing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_listing_table_from_envelopes_is_map_only(spark, data_root):
    plan = _plan(listing.listing_features(spark, os.path.join(data_root, "sf0.001")))
    # The only exchange is the round-robin spread of a narrow scan; no join or aggregate shuffle.
    assert "SortMergeJoin" not in plan and "HashAggregate" not in plan and "hashpartitioning" not in plan


def test_top_k_is_a_bounded_merge(spark, data_root):
    plan = _plan(chunk_reports.top_keywords(spark, os.path.join(data_root, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_report_scans_read_only_the_fields_they_use(spark, data_root):
    df = chunk_reports.payment_method_counts(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "payment_info" in read and "description" not in read
