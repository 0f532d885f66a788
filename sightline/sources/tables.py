"""Stored tables and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


#: Session setting: number of partitions over which ``spread`` deals rows before heavy per-row work.
SPREAD_SETTING = "spark.sightline.spread"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows round-robin over the partitions that the session asks for, if it does.

    A table stored in a few large Parquet row groups scans as a few tasks, and everything up
    to the first shuffle (JSON parsing above all) runs on that many cores. Where that is so,
    set ``spark.sightline.spread`` to the number of cores. By default nothing is shuffled.
    """
    partitions = int(df.sparkSession.conf.get(SPREAD_SETTING, "0"))
    return df.repartition(partitions) if partitions else df


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``read_table`` followed by ``spread``, for inputs whose per-row work is heavy."""
    return spread(read_table(spark, data_dir, name))


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    Used where one intermediate feeds several branches of a plan, so that it is computed
    once; the lineage then starts at the written table, so a lost executor re-reads staged
    files instead of recomputing from the source. Parquet (rather than an RDD checkpoint)
    keeps the staged rows compact and lets each branch read only the columns it needs.
    """
    path = work_dir(df.sparkSession, "stage")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, streaming checkpoints or ``checkpoint()`` data put
    them there, so that any executor can reach them. Only a local-mode session without the
    setting gets a fresh folder of its own; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        root = current.rsplit("/", 1)[0] if current else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for working tables")
        root = tempfile.mkdtemp(prefix="sightline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/sightline-{purpose}-{uuid.uuid4().hex[:12]}"
