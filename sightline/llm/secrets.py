"""Secret scan: credentials in texts, by fixed formats and by character Markov models.

Three formats are found by pattern: values assigned to a name like ``password``, access key
ids, and long hexadecimal strings. Secrets without a known format are found among long tokens
by how their characters follow each other: one Markov model describes random strings, another
ordinary identifiers and words, and a token whose log-likelihood ratio favours the first by
``MIN_RATIO`` is reported as ``random``. Both models are trained on a bounded sample of the
documents, labelled by the formats: what they match is random, the other tokens are ordinary.

All steps are built-in functions on the row, so the scan reads each text once where it lies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.rows import read_documents

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_NAME = r"(?i:passw|secret|token|api_?key)"
#: An access key id has 20 characters at least, a hexadecimal secret 24.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: An assigned value has so many characters at least.
VALUE_LENGTH = 6
KINDS = ("assign", "access", "hex", "random")

#: The characters of tokens; all others count as one.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
TOKEN = "[A-Za-z0-9+/_=-]"
#: Tokens that the models judge have so many characters at least.
TOKEN_LENGTH = 20
#: Documents used for training, at most, chosen by a hash of their id.
SAMPLE_ROWS = 5000
#: Least log-likelihood ratio of a random string.
MIN_RATIO = 10.0


def found_spans(text: Column, pattern: str, kind: str, least: tuple[int, int] = (0, 0)) -> Column:
    """``start, kind number, end`` of each match whose group ``least[0]`` has ``least[1]`` characters.

    Matches don't overlap, so text splits into what lies between them, and the lengths of
    pieces and matches add up to the positions.
    """
    matches = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(least[0])).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def add(done: Column, m: Column) -> Column:
        start = done.getField("at") + F.length(m.getField("before"))
        end = start + F.coalesce(F.length(m.getField("match")), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        kept = F.length(m.getField("value")) >= least[1]
        spans = done.getField("spans")
        return F.struct(end.alias("at"), F.when(kept, F.array_append(spans, span)).otherwise(spans).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(matches, start, add, lambda done: done.getField("spans"))).otherwise(none)


def formats(text: Column) -> list[Column]:
    """The spans of the three formats."""
    assigned = found_spans(text, ASSIGNED, "assign", (2, VALUE_LENGTH))
    return [
        F.when(text.rlike(ASSIGNED_NAME), assigned).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>")),
        found_spans(text, ACCESS, "access"),
        found_spans(text, HEX, "hex"),
    ]


def transitions(token: Column) -> Column:
    """For each character but the last, the number of it and its successor in the table of pairs."""
    place = lambda i: F.instr(F.lit(ALPHABET), F.substring(token, i, F.lit(1)))
    return F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda i: place(i) * (len(ALPHABET) + 1) + place(i + 1))


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[float]:
    """The log-likelihood ratio, random to ordinary, of each pair of characters.

    Each model gives every pair one extra count, so without samples all ratios are 0.
    """
    ids = docs.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    text = F.coalesce("text", F.lit(""))
    values = lambda pattern, group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    rest = F.regexp_replace(text, f"{ASSIGNED}|{ACCESS}|{HEX}", " ")
    samples = docs.join(F.broadcast(ids), "doc_id").select(
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("random"), F.concat(values(ASSIGNED, 2), values(ACCESS, 0), values(HEX, 0)).alias("tokens")),
                F.struct(F.lit(False).alias("random"), F.regexp_extract_all(rest, F.lit(TOKEN + "{6,}"), F.lit(0)).alias("tokens")),
            )
        ).alias("sample")
    )
    tokens = samples.select("sample.random", F.explode("sample.tokens").alias("token")).filter(F.length("token") >= VALUE_LENGTH)
    counted = tokens.select("random", F.explode(transitions(F.col("token"))).alias("pair")).groupBy("random", "pair").count()
    width = len(ALPHABET) + 1
    pairs = {True: [1] * width**2, False: [1] * width**2}
    for row in counted.collect():
        pairs[row["random"]][row["pair"]] += row["count"]
    share = {
        kind: [n / sum(own[i // width * width : i // width * width + width]) for i, n in enumerate(own)] for kind, own in pairs.items()
    }
    return [math.log(a / b) for a, b in zip(share[True], share[False])]


def random_spans(text: Column, ratios: list[float]) -> Column:
    """The spans of long tokens that look random."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")

    def looks_random(span: Column) -> Column:
        token = F.substring(text, span.getField("start") + 1, span.getField("end") - span.getField("start"))
        return F.aggregate(transitions(token), F.lit(0.0), lambda total, pair: total + F.get(table, pair)) >= MIN_RATIO

    return F.filter(found_spans(text, f"{TOKEN}{{{TOKEN_LENGTH},}}", "random"), looks_random)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(names, s.getField("kind")), s.getField("start"), s.getField("end"))
    return F.array_join(F.transform(spans, one), ",")


def with_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text") -> DataFrame:
    """Add ``base``, the spans of known formats, and ``secrets``, those and the random-looking ones.

    Spans are ordered by start, then kind, and count code points; NULL and empty texts have none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn("base", F.array_sort(F.concat(*formats(text)))).withColumn(
        "secrets", F.array_sort(F.concat("base", random_spans(text, ratios)))
    )


def count_of(spans: Column, kind: int) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s.getField("kind") == kind)).cast("long")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts by format, a digest of the formats' spans, and all spans."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = with_secrets(docs, train(docs))
    counts = [count_of(F.col("base"), k).alias(f"n_{kind}") for k, kind in enumerate(KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
