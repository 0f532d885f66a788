"""Key audits between two sides of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_join_keys(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, scope: list[str] | None = None,
    left_name: str = "left", right_name: str = "right",
) -> DataFrame:
    """Keys present on one side only, per ``scope``: ``scope..., side, key, n`` (n = occurrences).

    Both sides are tagged and unioned, and one aggregate per (scope, key) counts each side,
    so the audit is a single shuffle with no join. NULL keys are left out.
    """
    scope = scope or []
    l_rows = left.filter(F.col(left_key).isNotNull()).select(
        *scope, F.col(left_key).alias("key"), F.lit(1).alias("_l"), F.lit(0).alias("_r")
    )
    r_rows = right.filter(F.col(right_key).isNotNull()).select(
        *scope, F.col(right_key).alias("key"), F.lit(0).alias("_l"), F.lit(1).alias("_r")
    )
    counts = l_rows.unionByName(r_rows).groupBy(*scope, "key").agg(F.sum("_l").alias("_nl"), F.sum("_r").alias("_nr"))
    one_sided = counts.filter((F.col("_nl") == 0) | (F.col("_nr") == 0))
    return one_sided.select(
        *scope,
        F.when(F.col("_nr") == 0, F.lit(left_name)).otherwise(F.lit(right_name)).alias("side"),
        "key",
        F.greatest("_nl", "_nr").cast("bigint").alias("n"),
    )
