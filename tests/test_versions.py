"""Versions of the listing store: what they hold, failed writes and restarts."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from sightline.plans.publish import LISTING_RECORD, publish_days, publish_listing_versions, read_days
from sightline.sources.versions import VersionedTable


def stores_by_day(rows):
    """The store at the end of each of the last three days, delivery by delivery."""
    day = lambda r: r["arrived_at"].replace(tzinfo=datetime.UTC).date() if r["arrived_at"].tzinfo is None else r["arrived_at"].date()
    out = []
    for date in sorted({day(r) for r in rows})[-3:]:
        latest = {}
        for r in sorted(rows, key=lambda r: r["arrived_at"]):
            if day(r) <= date:
                latest[r["chunk_id"]] = r["hospital"] or []
        out += [
            (date, chunk, i, *(x[name] for name in LISTING_RECORD)) for chunk, held in latest.items() for i, x in enumerate(held) if x is not None
        ]
    return out


def test_last_three_days(spark, data_dir):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    deliveries = spark.read.parquet(f"{data_dir}/chunk_deliveries.parquet").select(
        "chunk_id", "hospital", F.date_format("arrived_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("arrived_at")
    )
    rows = [r.asDict() | {"arrived_at": datetime.datetime.fromisoformat(r["arrived_at"])} for r in deliveries.collect()]
    found = publish_listing_versions(spark, data_dir)
    assert found.columns == ["version_date", "chunk_id", "record_pos", *LISTING_RECORD]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, stores_by_day(rows)))


def made_up_deliveries(spark, days):
    listing = "struct<id:string,name:string,category:string,road_address:string,phone:string,virtual_phone:string>"
    schema = f"chunk_id bigint, arrived_at timestamp, hospital array<{listing}>"
    record = lambda name: (name, name, None, None, None, None)
    rows = [(1, datetime.datetime(2026, 3, day, 12), [record(f"day {day}"), None]) for day in days]
    return spark.createDataFrame([*rows, (2, datetime.datetime(2026, 3, days[0], 1), None)], schema)


def test_a_failed_write_and_a_restart(spark, scratch_dir):
    table = VersionedTable(spark, scratch_dir)
    assert publish_days(made_up_deliveries(spark, [1, 2]), table) == ["2026-03-01", "2026-03-02"]
    before = read_days(table).collect()
    spoilt = made_up_deliveries(spark, [1, 2, 3]).withColumn(
        "hospital", F.when(F.dayofmonth("arrived_at") == 3, F.raise_error(F.lit("lost")).cast("array<int>").isNull()).otherwise(F.lit(True))
    )
    with pytest.raises(Exception, match="lost"):
        table.publish("2026-03-03", spoilt)
    assert read_days(table).collect() == before

    again = VersionedTable(spark, scratch_dir)
    assert publish_days(made_up_deliveries(spark, [1, 2]), again) == []
    assert publish_days(made_up_deliveries(spark, [1, 2, 3, 4, 5]), again) == ["2026-03-03", "2026-03-04", "2026-03-05"]
    assert sorted(r["name"] for r in read_days(again).collect()) == ["day 3", "day 4", "day 5"]
    # Versions of an earlier run and the failed write are named, not removed.
    assert len(again.unneeded()) == 3 and all(os.path.isdir(x) for x in again.unneeded())
    assert publish_days(made_up_deliveries(spark, [6]), again) == ["2026-03-06"]
    assert len(again.unneeded()) == 3 and len(os.listdir(os.path.join(scratch_dir, "data"))) == 6
