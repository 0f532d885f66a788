"""Substring de-duplication: remove every byte covered by a long string that occurs elsewhere.

Texts are bytes, and a string of ``length`` bytes that starts at two places of the corpus is removed
at both. Equal strings are found on a suffix array, but no task can hold the corpus, so the
places where such strings may start are first brought together:

1. Each string of ``length`` bytes is represented by its smallest hash of ``GRAM`` bytes. Equal
   strings have equal keys; texts that share only a phrase shorter than that have none in common. Neighbouring starts with the same smallest hash form a segment.
2. Equal segments count as one with a weight. Keys of a single occurrence are dropped.
3. The segments of a key go to one bucket, which is worked off in parts of a bounded size. There, the Burrows-Wheeler transform of
   their bytes tells where neighbouring suffixes differ: intervals of suffixes with a common
   prefix are extended backwards by one byte, breadth first, so common prefixes are derived by
   increasing length. Near copies have long runs of equal bytes there, each extended at once. The expansion stops at ``length``; suffixes not told apart by then start
   with equal strings.
4. The starts found go back to all documents that have the segment, and covered bytes go.

A key whose different segments are together too long for that is split further: its
strings are compared by two hashes each, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.rows import read_documents, text_key
from sightline.sources.tables import stage

#: Bytes of a repeated string.
LENGTH = 400
#: Bytes of a string's representative, half of the string at most.
GRAM = 64
#: Bytes that are sorted together, unless one key has more, and bytes of a key's segments at most.
BUCKET_BYTES, KEY_BYTES = 400_000, 2_400_000

RANDOM = np.random.default_rng(1).integers(1, 2**63, 257, np.uint64)
BASE = RANDOM[256] | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread a hash over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def joined(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over every ``width`` neighbouring values; ``join(a, b, n)`` joins ``a`` and what starts ``n`` later."""
    n = 1
    while 2 * n <= width:
        values = join(values[:-n], values[n:], n)
        n *= 2
    return values if n == width else join(values[: n - width], values[width - n :], width - n)


def segments(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Key, first start, last start and hash of each segment of a text."""
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 4
    gram = min(GRAM, length // 2)
    values = RANDOM[np.frombuffer(text, np.uint8)]
    grams = mixed(joined(values, gram, lambda a, b, n: a + b * power(n)))
    smallest = joined(grams, length - gram + 1, lambda a, b, _: np.minimum(a, b))
    # A segment ends where the hash changes or occurs again, so it holds no string twice.
    first = np.flatnonzero((np.diff(smallest, prepend=~smallest[:1]) != 0) | (grams[length - gram :] == smallest))
    last = np.append(first[1:], len(smallest)) - 1
    powers = np.cumprod(np.full(len(text), BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
    # Times a power that makes equal segments at different places equal.
    inverse = np.cumprod(np.full(len(text), np.uint64(pow(int(BASE), -1, 2**64))))
    content = mixed((sums[last + length] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))
    return smallest[first].view(np.int64), first, last, content.view(np.int64)


def power(n: int) -> np.uint64:
    return np.uint64(pow(int(BASE), n, 2**64))


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """Suffixes sorted by their first ``depth`` bytes or more; the text goes on at its start.

    Also the place of the first suffix equal to each position's, and for each sorted suffix the
    bits in which its first eight bytes differ from those of the one before.
    """
    size = len(text)
    key = joined(np.resize(text, size + 7).astype(np.uint64), 8, lambda a, b, n: a << np.uint64(8 * n) | b)
    order = np.argsort(key)
    key = key[order]
    differing = np.append(~np.uint64(0), key[1:] ^ key[:-1])
    tied, at, new, known = np.arange(size), order, differing != 0, 8
    rank = np.empty(size, np.int64)
    parts = 3 if size < 1 << 21 else 2  # ranks that fit into one integer
    while True:
        rank[at] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~(new & np.append(new[1:], True))]
        if known >= depth or not len(tied):
            return order, rank, differing
        at = order[tied]
        joint = rank[at]
        for i in range(1, parts):
            joint = joint * size + rank.take(at + i * known, mode="wrap")
        turn = np.argsort(joint)
        order[tied] = at = at[turn]
        new = np.diff(joint[turn], prepend=-1) != 0
        known *= parts


def equal_starts(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted suffixes, and whether each shares ``length`` bytes or more with the one before.

    ``told`` marks suffixes known to differ from the one before within the current length.
    Backward extension of an interval of suffixes gives one interval for each byte
    before them; if its end isn't marked yet, it is now, and the interval is extended next.
    Suffixes in a run of the same byte before them stay together, so a run is extended as one.
    """
    order, rank, differing = suffix_order(text, length)
    size = len(text)
    told = np.append(differing != 0, True)
    before = text[order - 1]  # the transform
    extended = rank[order - 1]
    equal = np.bincount(rank, minlength=size)  # suffixes that share a rank
    cuts = np.flatnonzero(before[1:] != before[:-1]) + 1
    run_low, run_high = np.append(0, cuts), np.append(cuts, size) - 1
    run_byte = before[run_low].astype(np.int64)
    run = np.repeat(np.arange(len(run_low)), run_high - run_low + 1)
    low = np.flatnonzero(told[:-1])
    high = np.append(low[1:], size) - 1
    # Ends that an earlier byte than the eighth tells have been extended already.
    latest = np.append(differing[low[1:]] < 256, False)
    low, high = low[latest], high[latest]
    for _ in range(8, length):
        if not len(low):
            break
        runs = run[high] - run[low] + 1
        owner = np.repeat(np.arange(len(low)), runs)
        inside = np.arange(len(owner)) + np.repeat(run[low] - np.cumsum(runs) + runs, runs)
        first = extended[np.maximum(run_low[inside], low[owner])]
        last = extended[np.minimum(run_high[inside], high[owner])]
        last += equal[last] - 1
        group = owner << 8 | run_byte[inside]
        turn = np.argsort(group, kind="stable")
        starts = np.flatnonzero(np.diff(group[turn], prepend=-1))
        low, high = np.minimum.reduceat(first[turn], starts), np.maximum.reduceat(last[turn], starts)
        new = ~told[high + 1]
        low, high = low[new], high[new]
        told[high + 1] = True
    return order, ~told[:-1]


def repeated_starts(texts: list[bytes], weights: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """For each text, the starts of strings of ``length`` bytes that occur twice or more in all, by weight."""
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    order, same = equal_starts(text, length)
    fits = np.arange(len(text)) + length < np.repeat(ends, sizes)
    weight = np.where(fits, np.repeat(weights, sizes), 0)[order]
    firsts = np.flatnonzero(~same)
    total = np.repeat(np.add.reduceat(weight, firsts), np.diff(firsts, append=len(text)))
    found = np.sort(order[(weight > 0) & (total > 1)])
    parts = np.searchsorted(found, ends)
    return [found[i:j] - (end - size) for i, j, end, size in zip([0, *parts[:-1]], parts, ends, sizes)]


def runs_of(starts: np.ndarray) -> list[dict[str, int]]:
    """Rising numbers as runs ``first`` to ``last``."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > 1)
    return [{"first": int(a), "last": int(b)} for a, b in zip(starts[np.append(0, cuts + 1)], starts[np.append(cuts, -1)])]


def bounded_parts(keys: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut sorted rows where the key changes, so that a part has up to ``BUCKET_BYTES`` or one key."""
    cuts = np.append(np.flatnonzero(np.diff(keys)) + 1, len(keys))
    total = np.append(0, np.cumsum(sizes))
    first = last = 0
    for cut in cuts.tolist():
        if last > first and total[cut] - total[first] > BUCKET_BYTES:
            yield first, last
            first = last
        last = cut
    yield first, last


RUNS = "array<struct<first: long, last: long>>"


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc`` (see ``text_key``) and ``runs`` of the starts of its repeated strings.

    ``docs`` has ``doc`` and ``bytes``. Documents without repeated strings have no row.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [segments(text.as_py(), length) for text in batch["bytes"]]
            rows = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
            columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays([batch["doc"].take(pa.array(rows)), *map(pa.array, columns)], ["doc", "key", "first", "last", "content"])

    kind = docs.schema["doc"].dataType.simpleString()
    placed = stage(docs.filter(F.length("bytes") >= length).mapInArrow(cut, f"doc {kind}, key long, first long, last long, content long"))
    distinct = placed.groupBy("key", "content").agg(F.min(F.struct("doc", "first", "last")).alias("at"), F.count("*").alias("weight"))
    repeated = distinct.groupBy("key").agg(F.sum("weight").alias("n"), F.sum(F.col("at.last") - F.col("at.first") + length).alias("size")).filter(F.col("n") > 1)
    wanted = distinct.join(repeated.select("key", "size"), "key").select(
        F.col("at.doc").alias("doc"), F.struct("key", "content", "weight", "size", "at.first", "at.last").alias("segment")
    )
    text = F.substring("bytes", (F.col("segment.first") + 1).cast("int"), (F.col("segment.last") - F.col("segment.first") + length).cast("int"))
    held = stage(docs.join(wanted, "doc").select("segment.*", text.alias("bytes")).dropDuplicates(["key", "content"]))
    total = held.agg(F.sum(F.length("bytes"))).first()[0] or 0
    buckets = F.pmod(F.xxhash64("key"), F.lit(total // BUCKET_BYTES + 1))

    def expand(bucket: pa.Table) -> pa.Table:
        bucket, found = bucket.sort_by("key"), []
        for first, last in bounded_parts(bucket["key"].to_numpy(), pc.binary_length(bucket["bytes"]).to_numpy()):
            part = bucket.slice(first, last - first)
            found += repeated_starts(part["bytes"].to_pylist(), part["weight"].to_numpy(), length)
        runs = pa.array([runs_of(x) for x in found], pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))
        return pa.table({"key": bucket["key"], "content": bucket["content"], "runs": runs})

    few = F.col("size") <= KEY_BYTES
    by_bucket = (
        held.filter(few).select(buckets.alias("bucket"), "key", "content", "weight", "bytes").groupBy("bucket")
        .applyInArrow(expand, f"key long, content long, runs {RUNS}").filter(F.size("runs") > 0)
    )
    strings = held.filter(~few).select(
        "key", "content", "weight", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last") - F.col("first"))).alias("at")
    ).withColumn("string", F.substring("bytes", (F.col("at") + 1).cast("int"), F.lit(length)))
    strings = strings.select("key", "content", "weight", "at", F.xxhash64("string").alias("a"), F.xxhash64(F.lit(1), "string").alias("b"))
    twice = strings.groupBy("a", "b").agg(F.sum("weight").alias("n")).filter(F.col("n") > 1)
    by_hash = strings.join(twice, ["a", "b"]).groupBy("key", "content").agg(
        F.collect_set(F.struct(F.col("at").alias("first"), F.col("at").alias("last"))).alias("runs")
    )
    shift = lambda r: F.struct((r["first"] + F.col("first")).alias("first"), (r["last"] + F.col("first")).alias("last"))
    return (
        placed.join(by_bucket.unionByName(by_hash), ["key", "content"])
        .select("doc", F.explode(F.transform("runs", shift)).alias("run"))
        .groupBy("doc")
        .agg(F.collect_set("run").alias("runs"))
    )


def without(text: bytes, runs: list[dict[str, int]] | None, length: int) -> tuple[bytes, int]:
    """What is left of a text when the strings that start in the runs go, and the number of gaps."""
    kept, done, gaps = [], -1, 0
    for first, last in sorted((r["first"], r["last"] + length) for r in runs or ()):
        if first > done:
            kept.append(text[max(done, 0) : first])
            gaps += 1
        done = max(done, last)
    return b"".join(kept) + text[max(done, 0) :], gaps


def with_kept_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Add ``kept``, the ``bytes`` of each text that no repeated string covers, and the number of ``gaps``.

    Strings are judged on the texts as they come, and those that overlap count too. NULL texts
    are empty. Rows equal in id and text have equal results.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    whole = docs.select(F.struct("*").alias("row"), text_key(id_col, text_col).alias("doc"), text.alias("bytes"))
    runs = repeated_strings(whole.select("doc", "bytes"), length)

    @F.arrow_udf("struct<bytes: binary, gaps: long>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        left = [without(text, own, length) for text, own in zip(texts.to_pylist(), runs.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in left], pa.binary()), pa.array([n for _, n in left], pa.int64())], ["bytes", "gaps"])

    return whole.join(runs, "doc", "left").select("row", "bytes", cut("bytes", "runs").alias("kept"))


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a digest of the bytes that stay."""
    left = with_kept_bytes(read_documents(spark, data_dir).select("doc_id", "text"))
    return left.select(
        "row.doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        (F.length("bytes") - F.length("kept.bytes")).cast("long").alias("n_removed"),
        F.col("kept.gaps").alias("n_spans"),
        F.sha2("kept.bytes", 256).alias("kept_sha256"),
    )
