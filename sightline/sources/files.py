"""File readers and writers with declared schemas and explicit options.

Results must not depend on session defaults, so every reader and writer passes its options.
CSV output uses ``\\N`` for NULL and quotes with ``"`` so that empty strings, NULLs, outer
spaces and embedded newlines all survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sightline import schemas as S

CSV_WRITE = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
}
CSV_READ = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def read_envelope_files(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """Chunk envelope JSON files with the declared envelope schema, never an inferred one.

    A malformed envelope fails the read. By default an envelope is one line (files split across tasks); with ``whole_files``
    each file is one envelope that may span lines. Adds ``chunk_file`` (the source file).
    """
    multi = "true" if whole_files else "false"
    df = spark.read.schema(S.ENVELOPE).option("multiLine", multi).option("mode", "FAILFAST").json(path)
    return df.select(F.col("_metadata.file_path").alias("chunk_file"), "root", "hospital")


def read_page_dumps(spark: SparkSession, path: str) -> DataFrame:
    """Raw dumps, each file one JSON array of pages: one row per page with its position.

    ``dump_file`` is the file path and ``page_pos`` the 0-based position in the array; each
    page keeps its JSON text. A file is read whole by one task, so very large arrays should
    be converted to JSON lines once (``read_page_lines``), which splits. A file that is not a
    JSON array (cut short, say, or followed by another) gives one row with its whole text, which
    the page jobs quarantine.
    """
    files = spark.read.option("wholetext", "true").text(path)
    # The file's last bracket makes room for one more element; it is only the last of the first
    # array if that array ends with the file.
    end = F.xxhash64("value").cast("string")
    body = F.regexp_extract("value", r"(?s)^(.*)\]\s*$", 1)
    parsed = F.from_json(F.concat(body, F.lit(',"'), end, F.lit('"]')), "array<string>", {"allowSingleQuotes": "false"})
    whole = F.when(F.element_at(parsed, -1) == end, F.slice(parsed, 1, F.size(parsed) - 1))
    none = F.when(F.col("value").rlike(r"^\s*\[\s*\]\s*$"), F.array().cast("array<string>"))
    pages = F.coalesce(none, whole, F.array("value"))
    return files.select(
        F.col("_metadata.file_path").alias("dump_file"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.posexplode(pages).alias("page_pos", "page"),
    ).select("dump_file", F.col("page_pos").cast("int"), "fetched_at", F.lit(None).cast("string").alias("target_id"), "page")


def read_page_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw pages as JSON lines ``{page_pos, fetched_at, target_id, page}``, ``dump_file`` from the file.

    JSON lines split across tasks, so this is the layout for large dumps. A malformed line
    becomes a page with the line's text, which the page jobs quarantine.
    """
    schema = "page_pos int, fetched_at timestamp, target_id string, page string, _corrupt_record string"
    lines = spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
    page = F.coalesce("page", "_corrupt_record").alias("page")
    return lines.select(F.col("_metadata.file_path").alias("dump_file"), "page_pos", "fetched_at", "target_id", page)


def read_csv_parts(
    spark: SparkSession, path: str, schema: StructType | None = None, dialect: str = "round_trip"
) -> DataFrame:
    """All CSV parts under ``path`` with headers; every column text unless ``schema`` is given.

    ``dialect="round_trip"`` reads what ``write_csv_append`` writes (quoted, ``\\N`` for NULL,
    line breaks inside values). ``dialect="default"`` reads files written with Spark's
    default CSV options, where an empty value reads back as NULL and a line break ends a row.
    """
    schema = schema or S.LISTING_TEXT
    if dialect == "default":
        return spark.read.option("header", "true").option("encoding", "UTF-8").schema(schema).csv(path)
    return spark.read.options(**CSV_READ).schema(schema).csv(path)


def write_csv_append(df: DataFrame, path: str, files: int | None = None) -> None:
    """Append one CSV part set with a header to ``path`` (UTF-8).

    Parts are written in parallel; ``files`` asks for that many parts (``files=1`` gives one
    part per run, written by one task).
    """
    if files:
        df = df.repartition(files)
    df.write.mode("append").options(**CSV_WRITE).csv(path)


def write_csv_single(df: DataFrame, path: str) -> None:
    """Write exactly one CSV file with a header; fails if ``path`` exists."""
    df.repartition(1).write.mode("errorifexists").options(**CSV_WRITE).csv(path)


def write_json_partitioned(df: DataFrame, path: str, partition_by: str) -> None:
    """One JSON-lines file set per partition value, NULL fields kept, non-ASCII unescaped; fails if ``path`` exists."""
    (
        df.repartition(partition_by)
        .write.mode("errorifexists")
        .partitionBy(partition_by)
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .json(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Typed columnar output."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
