"""Line de-duplication: delete runs of lines that occurred earlier in the corpus.

A document is its sequence of non-blank lines. From every line, one window runs forward and
one backward, each over as many lines as it needs to hold ``min_words`` words, so one long
paragraph is a window by itself and short lines count only together. The work is done by
winnowing over line hashes:

1. Each window selects its line with the smallest hash. Equal windows select the same line,
   so every repeated run of ``min_words`` words or more is sure to share a fingerprint.
2. Fingerprints that occur once in the corpus are dropped, with the windows that chose them.
   What is left are positions that may match.
3. From each such position the match is extended to both sides: every window around the
   fingerprint is compared whole with its first occurrence, and overlapping matches join up.
   Forward windows reach a repeated run's first line and backward windows its last, so the
   run goes whole, with the short lines at its ends.
4. Lines in a window that occurred earlier (by document id, then position) are deleted.

Every distinct line keeps its first occurrence. Only hashes and positions are shuffled until
the last step, and a line that fills a third of the corpus is first reduced to one row per
task, so no key gathers its rows. All steps are built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sightline.llm.rows import read_documents, text_key

#: Words that a repeated run has at least.
MIN_WORDS = 40


def line_windows(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """Every window of ``min_words`` words, forward and backward: ``doc, first, last, mark`` and a key ``run`` of its lines."""
    lines = (
        docs.select(text_key(id_col, text_col).alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("pos", "line"))
        .withColumn("line", F.trim("line"))
        .filter(F.col("line") != "")
        .select(
            "doc",
            "pos",
            F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")).alias("hash"),
            F.size(F.array_remove(F.split("line", r"\s+"), "")).cast("long").alias("words"),
        )
    )
    in_order = Window.partitionBy("doc").orderBy("pos")
    # A document delivered more than once has each line as often; one of each counts.
    once = lines.withColumn("again", F.lag("pos", 1, -1).over(in_order) == F.col("pos")).filter(~F.col("again"))
    placed = once.select(
        "*",
        (F.sum("words").over(in_order) - F.col("words")).alias("at"),
        F.sum("words").over(in_order).alias("end"),
        F.coalesce(F.lead("pos").over(in_order) - 1, F.lit(2**31 - 1)).alias("until"),
    )
    forward = Window.partitionBy("doc").orderBy("at").rangeBetween(0, min_words - 1)
    backward = Window.partitionBy("doc").orderBy("end").rangeBetween(1 - min_words, 0)

    def over(window: WindowSpec) -> Column:
        return F.struct(
            F.min("pos").over(window).alias("first"),
            F.max("until").over(window).alias("last"),
            F.min("hash.a").over(window).alias("mark"),
            F.collect_list("hash").over(window).alias("run"),
            F.sum("words").over(window).alias("held"),
        )

    both = placed.select("doc", "words", over(forward).alias("ahead"), over(backward).alias("behind"))
    # A backward window that needs its last line to be long enough is a forward window too.
    new = F.col("behind.held") - F.col("words") >= min_words
    windows = F.array(F.when(F.col("ahead.held") >= min_words, F.col("ahead")), F.when(new, F.col("behind")))
    return (
        both.select("doc", F.explode(windows).alias("window"))
        .filter(F.col("window").isNotNull())
        .select(
            "doc", "window.first", "window.last", "window.mark",
            F.struct(F.xxhash64("window.run").alias("a"), F.xxhash64(F.lit(1), "window.run").alias("b")).alias("run"),
        )
    )


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``doc`` (see ``text_key``) and its ``runs``: line numbers ``first`` to ``last`` of later repeats.

    Documents without repeats have no row. Empty and NULL texts have no lines.
    """
    windows = line_windows(docs, id_col, text_col, min_words)
    repeated = windows.groupBy("mark").agg(F.count("*").alias("n")).filter(F.col("n") > 1).select("mark")
    candidates = windows.join(repeated, "mark", "left_semi")
    origins = (
        candidates.groupBy("run")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc", "first")).alias("origin"))
        .filter(F.col("n") > 1)
        .select("run", "origin")
    )
    later = candidates.join(origins, "run").filter(F.struct("doc", "first") > F.col("origin"))
    return later.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """The documents without the lines of later repeats; every row and column stays.

    A text that repeats earlier ones entirely becomes empty; a NULL text stays NULL. Rows equal
    in id and text count as one document.
    """
    runs = repeated_runs(docs, id_col, text_col, min_words)
    whole = docs.select(F.struct("*").alias("row"), text_key(id_col, text_col).alias("doc"))
    text = F.col("row").getField(text_col)
    kept = F.filter(
        F.split(text, "\n"), lambda line, i: ~F.exists("runs", lambda r: i.between(r.getField("first"), r.getField("last")))
    )
    return (
        whole.join(runs, "doc", "left")
        .withColumn("row", F.col("row").withField(text_col, F.when(F.col("runs").isNull(), text).otherwise(F.array_join(kept, "\n"))))
        .select("row.*")
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: ``doc_id`` and its ``text`` without lines that repeat earlier ones."""
    return drop_repeated_lines(read_documents(spark, data_dir).select("doc_id", "text"))
