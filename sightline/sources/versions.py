"""A table kept as whole versions, of which readers see only complete ones.

Each version is written to a folder of its own. Only when it is complete does a new manifest
name it, and that manifest is one small file, which appears at once or not at all. A write that
fails half-way therefore leaves all earlier versions readable, and readers never meet half of
one. The manifest names a bounded number of versions, the latest by name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class VersionedTable:
    """The versions of one table under ``root``; ``keep`` of them stay, or all. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str, keep: int | None = 3, fmt: str = "parquet"):
        self.spark, self.root, self.keep, self.fmt = spark, root.rstrip("/"), keep, fmt
        self.made: set[str] = set()

    def versions(self) -> dict[str, str]:
        """The readable versions by name, oldest first, with their folders."""
        try:
            manifests = self.spark.read.schema("turn bigint, name string, folder string").json(f"{self.root}/manifest")
        except Exception as err:  # nothing is published yet
            if "PATH_NOT_FOUND" in str(err):
                return {}
            raise
        last = manifests.agg(F.max("turn")).first()[0]
        return {r["name"]: r["folder"] for r in manifests.filter(F.col("turn") == last).orderBy("name").collect()}

    def next_number(self) -> str:
        """The name of the next version of a table whose versions are numbered."""
        return f"{1 + int(max(self.versions(), default='0')):012d}"

    def publish(self, name: str, rows: DataFrame) -> bool:
        """Write a version and show it when it is complete; False if this or a later one was published before."""
        current = self.versions()
        if current and name <= max(current):
            return False
        folder = f"{name}-{uuid.uuid4().hex[:12]}"
        rows.write.format(self.fmt).option("ignoreNullFields", "false").save(f"{self.root}/data/{folder}")
        self.made.add(folder)
        names = sorted([*current, name])[-(self.keep or 0) :]
        self._show({x: (current | {name: folder})[x] for x in names})
        for old in [x for x in self.made if x not in self.versions().values()]:
            self._remove_made(old)
        return True

    def read(self, *names: str, schema: StructType | None = None) -> DataFrame:
        """The rows of one or more versions."""
        folders = self.versions()
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.format(self.fmt).load([f"{self.root}/data/{folders[name]}" for name in names])

    def unneeded(self) -> list[str]:
        """Folders that no readable version needs: left by failed writes, or versions of earlier runs.

        They are for their owner to remove: this class removes only what it wrote itself.
        """
        fs, path = self._files("data")
        held = [x.getPath().getName() for x in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(f"{self.root}/data/{x}" for x in held if x not in self.versions().values())

    def _show(self, folders: dict[str, str]) -> None:
        fs, path = self._files("manifest")
        turn = 1 + (self.spark.read.schema("turn bigint").json(str(path)).agg(F.max("turn")).first()[0] if fs.exists(path) else 0)
        rows = self.spark.createDataFrame([(turn, *x) for x in folders.items()], "turn bigint, name string, folder string")
        rows.coalesce(1).write.mode("append").json(f"{self.root}/manifest")

    def _remove_made(self, folder: str) -> None:
        fs, path = self._files(f"data/{folder}")
        fs.delete(path, True)
        self.made.discard(folder)

    def _files(self, below: str):
        """Hadoop's file system for the table and a path in it, so that any store works."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{below}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
