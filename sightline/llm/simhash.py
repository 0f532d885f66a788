"""Near-duplicates by SimHash: fingerprints of word shingles that differ in a few bits.

A fingerprint has a bit set if most of the text's shingle hashes have it. Two fingerprints
that differ in at most ``max_bits`` bits agree in at least ``8 - max_bits`` of their eight
bytes. The index therefore lists fingerprints by the bytes at that many positions, one
list for each choice of positions: two fingerprints meet in a list exactly if the number of
positional bytes that they share reaches the guaranteed minimum, and pairs below it are
never formed. Members of a list are then verified by their differing bits; most lists have one
or two members, which takes no more than their smallest and largest.

Copies of a text share one fingerprint, which is indexed once. A list fixes all but
``max_bits`` bytes, so it holds at most 2^(8 * max_bits) fingerprints however large the
corpus is. A list yields one link per member to the smallest member that it is connected
to, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.rows import read_documents
from sightline.operators.graph import connected_components
from sightline.sources.tables import stage

SHINGLE_WORDS = 3
MAX_BITS = 3
#: The seed of the shingle hashes.
SEED = 42
#: Lists longer than this look up neighbours instead of comparing all members.
COMPARE_UP_TO = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed integer; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text with
    fewer words than a shingle has one shingle of all its words.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 14):
        rows = hashes[part : part + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of each text as a BIGINT column."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return simhash(text)


def nearest_roots(members: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the sorted distinct fingerprints, the index of the smallest one connected to it."""
    size = len(members)
    roots = np.arange(size)
    if size > COMPARE_UP_TO:
        sets = (bits for n in range(1, max_bits + 1) for bits in combinations(free_bits(members), n))
        flips = np.array([sum(1 << b for b in bits) for bits in sets], np.uint64)
    while True:
        lowest = roots.copy()
        if size <= COMPARE_UP_TO:
            step = max(1, (1 << 22) // size)
            for i in range(0, size, step):
                near = np.bitwise_count(members[i : i + step, None] ^ members[None, :]) <= max_bits
                lowest[i : i + step] = np.where(near, roots[None, :], size).min(axis=1)
        else:
            for flip in flips:
                other = members ^ flip
                at = np.minimum(np.searchsorted(members, other), size - 1)
                lowest = np.where(members[at] == other, np.minimum(lowest, roots[at]), lowest)
        lowest = lowest[lowest]
        if np.array_equal(lowest, roots):
            return roots
        roots = lowest


def free_bits(members: np.ndarray) -> list[int]:
    """The bits in which any of the fingerprints differ."""
    differ = int(np.bitwise_or.reduce(members ^ members[0]))
    return [i for i in range(64) if differ >> i & 1]


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``node, hub`` that connect all distinct ``print`` values within ``max_bits`` bits, directly or by others."""
    masks = [sum(0xFF << 8 * b for b in kept) for kept in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("at"), F.col("print").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(signed)))
    # Each fingerprint becomes many entries, so they are dealt out before, by a fixed number.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = prints.select("print").repartition(tasks, "print").distinct().select("print", F.inline(keys))
    sizes = (
        entries.groupBy("at", "bytes")
        .agg(F.count("*").alias("n"), F.min("print").alias("low"), F.max("print").alias("high"))
        .filter(F.col("n") > 1)
    )
    pairs = sizes.filter((F.col("n") == 2) & (F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_bits))
    # Spark takes the entries for as few as the fingerprints, and would send them all to the driver to broadcast them.
    lists = (
        entries.join(sizes.filter(F.col("n") > 2).select("at", "bytes").hint("merge"), ["at", "bytes"])
        .groupBy("at", "bytes")
        .agg(F.collect_list("print").alias("members"))
        .select("members")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            values = members.flatten().to_numpy().view(np.uint64)
            ends = np.cumsum(members.value_lengths().to_numpy())
            nodes, hubs = [values[:0]], [values[:0]]
            for end, size in zip(ends, np.diff(ends, prepend=0)):
                own = np.sort(values[end - size : end])
                roots = nearest_roots(own, max_bits)
                linked = np.bincount(roots, minlength=size)[roots] > 1
                nodes.append(own[linked])
                hubs.append(own[roots[linked]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x).view(np.int64)) for x in (nodes, hubs)], ["node", "hub"]
            )

    of_pairs = pairs.select(F.explode(F.array("low", "high")).alias("node"), F.col("low").alias("hub"))
    return of_pairs.unionByName(lists.mapInArrow(verify, "node long, hub long")).distinct()


def groups_of_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``print, root``: the smallest fingerprint reachable from each distinct one that has a neighbour."""
    links = similar_fingerprints(prints, max_bits)
    return connected_components(links).select(F.col("node").alias("print"), F.col("label").alias("root"))


def with_root(prints: DataFrame, max_bits: int) -> DataFrame:
    """Add ``root``, the same for all rows whose fingerprints are connected."""
    return prints.join(groups_of_prints(prints, max_bits), "print", "left").withColumn("root", F.coalesce("root", "print"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates: of each group the row with the smallest ``doc_id`` stays.

    Rows without an id stay only if no row of their group has one; of equal rows one stays.
    NULL and empty texts have fingerprint 0 and are a group like any other.
    """
    whole = stage(
        docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("n"))
        .withColumn("print", fingerprints(F.col("row.text"), shingle_words))
    )
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "n")
    firsts = (
        with_root(whole.select("n", "print", F.col("row.doc_id").alias("doc_id")), max_bits)
        .groupBy("root")
        .agg(F.min(order).alias("first"))
        .select("first.n")
    )
    return whole.join(firsts, "n", "left_semi").select("row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: ``doc_id``, its ``fingerprint`` in hex, and ``component_id``, the smallest id of its group."""
    prints = stage(read_documents(spark, data_dir).select("doc_id", fingerprints(F.col("text")).alias("print")))
    rooted = with_root(prints, MAX_BITS)
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(smallest.hint("merge"), "root").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
