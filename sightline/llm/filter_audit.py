"""Filter interaction audit: what each filter removes in every order of applying them.

Filters overlap, so what one removes depends on which ran before it. The sets of applied
filters form a lattice: each order is a path from the empty set to the full one, and each
edge adds one filter to a set. One pass over the documents counts them by the set of filters
that they fail; all else follows from these few counts:

1. An edge removes the documents that pass the edge's set and fail its filter.
2. Forward counts say how many orders reach a set, backward counts how many lead on from it.
   Their product is the number of orders that use an edge, which weighs its removals for the
   Shapley value.
3. The steps of a single order are read from the same edges.

Copies need no join: a text's first document passes the copy filter, so the documents that
fail it are all documents less the first ones. Equal texts are reduced to one row per task
before they meet.
"""

from __future__ import annotations

import json
from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.rows import read_documents
from sightline.sources.tables import read_table, stage

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 100
#: Percentages: least share of distinct words, greatest share of capital letters.
MIN_DISTINCT, MAX_CAPITALS = 80, 10
SYMBOLS = "[#$%&*|]"
#: The filters, in the order of their bits: few words, repeated words, capitals, symbols, copies.
FILTERS = "ABCDE"
COUNTS = ("documents", "good", "toxic")


def text_failures(text: Column, words: Column) -> list[Column]:
    """Whether a text fails each of the filters that look at one text by itself."""
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT * F.size(words),
        100 * capitals > MAX_CAPITALS * F.length(text),
        text.rlike(SYMBOLS),
    ]


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (their ``lang``) and ``failed``, a bit for each filter that they fail.

    ``documents`` counts all, ``good`` those labelled with quality 1, ``toxic`` those labelled
    toxic. Missing texts and languages are empty. A document with several labels has each
    that any of them gives. Of equal texts the one with the smallest id passes the copy
    filter; a missing id counts as the smallest, and of rows equal in text and id one passes.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select(
        F.col("doc_id").alias("id"), F.coalesce("lang", F.lit("")).alias("part"), text.alias("body"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
    )
    failures = text_failures(F.col("body"), F.col("words"))
    failed = reduce(Column.__add__, (F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures)))
    judged = read.select("id", "part", failed.alias("failed"), F.unhex(F.sha2("body", 256)).alias("print"))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = stage(judged.join(known, "id", "left").fillna(0, ["good", "toxic"]))

    kind = ["part", "failed", "good", "toxic"]
    first = rows.groupBy("print").agg(F.min(F.struct("id", *kind)).alias("first")).select("first.*")
    copy_bit = 1 << len(failures)
    one = F.lit(1).cast("long")
    signed = [
        rows.select("part", (F.col("failed") + copy_bit).alias("failed"), "good", "toxic", one.alias("n")),
        first.select(*kind, one.alias("n")),
        first.select("part", (F.col("failed") + copy_bit).alias("failed"), "good", "toxic", (-one).alias("n")),
    ]
    return reduce(DataFrame.unionByName, signed).groupBy("part", "failed").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def path_counts(filters: int) -> tuple[list[int], list[int]]:
    """For each set of filters, how many orders reach it from the empty set and leave it for the full one."""
    size = 1 << filters
    forward, backward = [1] + [0] * (size - 1), [0] * (size - 1) + [1]
    for state in range(size):
        for i in range(filters):
            if state >> i & 1:
                forward[state] += forward[state ^ 1 << i]
    for state in reversed(range(size)):
        for i in range(filters):
            if not state >> i & 1:
                backward[state] += backward[state | 1 << i]
    return forward, backward


def audit(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every step of every order of ``filters`` for each part of ``failure_counts``.

    A part without documents has no rows. The result has as many rows for each part as
    the filters have orders, times their number, so this suits up to about seven filters.
    """
    size, full = 1 << len(filters), (1 << len(filters)) - 1
    passes = lambda state: F.col("failed").bitwiseAND(state) == 0
    kept = [
        F.array(*(F.coalesce(F.sum(F.when(passes(state), F.col(name))), F.lit(0)) for state in range(size))).alias(name)
        for name in COUNTS
    ]
    parts = counts.groupBy("part").agg(*kept)

    forward, backward = path_counts(len(filters))
    removed_by = lambda name, state, i: F.col(name)[state] - F.col(name)[state | 1 << i]
    shapley = [
        reduce(
            Column.__add__,
            (removed_by("documents", s, i) * (forward[s] * backward[s | 1 << i]) for s in range(size) if not s >> i & 1),
        )
        for i in range(len(filters))
    ]
    fails = [removed_by("documents", 0, i) for i in range(len(filters))]
    alone = [removed_by("documents", full ^ 1 << i, i) for i in range(len(filters))]
    parts = parts.select("*", *(F.array(*x).alias(name) for name, x in (("shapley", shapley), ("fails", fails), ("alone", alone))))

    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append({"order": "".join(filters[x] for x in order), "step": step, "i": i, "before": before, "after": before | 1 << i})
            before |= 1 << i
    assert len(steps) == len(filters) * factorial(len(filters))
    all_steps = F.from_json(F.lit(json.dumps(steps)), "array<struct<order:string,step:int,i:int,before:int,after:int>>")
    rows = parts.select("*", F.explode(all_steps).alias("s"))
    at = lambda name, place: F.get(name, F.col(f"s.{place}"))
    lost = lambda name: at(name, "before") - at(name, "after")
    return rows.select(
        "part",
        F.col("s.order").alias("filter_order"),
        F.col("s.step").alias("step"),
        at("documents", "after").alias("kept"),
        lost("documents").alias("removed"),
        (at("fails", "i") - lost("documents")).alias("redundant"),
        at("alone", "i").alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        at("shapley", "i").alias("shapley"),
    )


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of five quality filters over ``documents``, by language."""
    return audit(failure_counts(read_documents(spark, data_dir), read_table(spark, data_dir, "labels")))
