"""Jobs over appended listing CSV exports: merge, typed conversion and version audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import schemas as S
from sightline.functions.text import parse_decimal
from sightline.sources import read_csv_parts, read_table, write_csv_single, write_parquet


def merge_exports(exports: DataFrame) -> DataFrame:
    """One row per distinct combination of the 41 listing columns, all text (NULL equals NULL)."""
    return exports.select(*S.LISTING_NAMES).dropDuplicates()


def merge_listing_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged, de-duplicated listing table from every appended export row."""
    return merge_exports(read_table(spark, data_dir, "listing_exports"))


def run_merge_exports(spark: SparkSession, parts_path: str, out_path: str) -> None:
    """Read every CSV part under ``parts_path`` and write the merge as one CSV file (fails if it exists)."""
    write_csv_single(merge_exports(read_csv_parts(spark, parts_path)), out_path)


_INT64 = {n for n, t in S.LISTING_COLUMNS if t == S.L}
_INT32 = {n for n, t in S.LISTING_COLUMNS if t == S.I}
_DOUBLE = {n for n, t in S.LISTING_COLUMNS if t == S.D}
_BOOL = {n for n, t in S.LISTING_COLUMNS if t == S.B}
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def typed_listing_column(name: str, c: Column) -> Column:
    """One listing column from its text form; text that does not convert gives NULL."""
    if name in _INT64:
        return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint")).alias(name)
    if name in _INT32:
        return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int")).alias(name)
    if name in _DOUBLE:
        return parse_decimal(c).alias(name)
    if name in _BOOL:
        return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False)).alias(name)
    return c.alias(name)


def type_exports(exports: DataFrame) -> DataFrame:
    """``export_file`` plus the 41 listing columns with the listing table's types."""
    return exports.select("export_file", *[typed_listing_column(n, F.col(n)) for n in S.LISTING_NAMES])


def convert_exports_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export rows as a typed listing table (no de-duplication)."""
    return type_exports(read_table(spark, data_dir, "listing_exports"))


def run_convert_exports(spark: SparkSession, exports: DataFrame, out_path: str) -> None:
    """Write the typed export table as Parquet with the declared schema."""
    write_parquet(type_exports(exports), out_path)


def export_id_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing ids that keep two or more versions after the merge, and the columns that differ.

    One aggregate per id computes, for every column, whether its values disagree (NULL
    equals NULL): they do when min and max differ or when NULL and non-NULL values mix.
    """
    merged = merge_listing_exports(spark, data_dir).filter(F.col("id").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n_versions")]
    for n in S.LISTING_NAMES:
        aggs += [F.min(n).alias(f"_lo_{n}"), F.max(n).alias(f"_hi_{n}"), F.count(n).alias(f"_nn_{n}")]
    per = merged.groupBy("id").agg(*aggs).filter(F.col("n_versions") >= 2)

    def differs(n: str) -> Column:
        mixed = (F.col(f"_nn_{n}") > 0) & (F.col(f"_nn_{n}") < F.col("n_versions"))
        return mixed | (F.col(f"_lo_{n}") != F.col(f"_hi_{n}"))

    names = F.array_compact(F.array(*[F.when(differs(n), F.lit(n)) for n in S.LISTING_NAMES]))
    return per.select("id", F.col("n_versions").cast("bigint"), names.alias("differing_columns"))


# Reference SQL (DuckDB dialect), used by the tests as an oracle.
_TEXT_COLUMNS = ", ".join(S.LISTING_NAMES)
MERGE_LISTING_EXPORTS_SQL = f"SELECT DISTINCT {_TEXT_COLUMNS} FROM listing_exports"


def _typed_sql(name: str) -> str:
    if name in _INT64:
        return f"CASE WHEN regexp_full_match({name}, '[+-]?[0-9]+') THEN TRY_CAST({name} AS BIGINT) END AS {name}"
    if name in _INT32:
        return f"CASE WHEN regexp_full_match({name}, '[+-]?[0-9]+') THEN TRY_CAST({name} AS INTEGER) END AS {name}"
    if name in _DOUBLE:
        return f"TRY_CAST({name} AS DOUBLE) AS {name}"
    if name in _BOOL:
        return f"CASE {name} WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS {name}"
    return name


CONVERT_EXPORTS_PARQUET_SQL = "SELECT export_file, " + ", ".join(_typed_sql(n) for n in S.LISTING_NAMES) + " FROM listing_exports"

_DIFFERS = ", ".join(
    f"CASE WHEN count(DISTINCT {n}) > 1 OR (count({n}) > 0 AND count({n}) < count(*)) THEN '{n}' END"
    for n in S.LISTING_NAMES
)
EXPORT_ID_VERSIONS_SQL = f"""
SELECT id, count(*) AS n_versions, list_filter([{_DIFFERS}], lambda x: x IS NOT NULL) AS differing_columns
FROM ({MERGE_LISTING_EXPORTS_SQL}) WHERE id IS NOT NULL
GROUP BY id HAVING count(*) >= 2
"""
