"""Exact top-k search: the vectors with the highest inner product, by segment statistics.

Components are integers, ``floor(1024 * x)``. A vector is cut into segments, and of each the
sum and the deviation (the length of what remains without the mean) are known. They bound
the distance of two vectors from below::

    d^2 >= sum over segments of n * (mean difference)^2 + (deviation difference)^2

and as the inner product is (|q|^2 + |v|^2 - d^2) / 2, they bound it from above. A search starts
with a few long segments, drops every vector whose bound is below the k-th best score known, does
the same with finer segments, and computes exact scores for the survivors only.

Queries and vectors meet in cells of a grid: at most ``CELL_QUERIES`` by about
``CELL_VECTORS`` rows, each cell one group. A cell returns its k best for each query, and
the best of those are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.sources.tables import read_table, stage

K = 10
SCALE = 1024
#: Segments per vector, coarse to fine.
SEGMENTS = (4, 16)
CELL_QUERIES, CELL_VECTORS = 16384, 8192
#: Queries whose coarse bounds are held at once.
QUERY_BATCH = 256


def segment_statistics(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Length of each segment, and each vector's sums and deviations."""
    starts = np.unique(np.linspace(0, vectors.shape[1], segments, endpoint=False).astype(int))
    lengths = np.diff(starts, append=vectors.shape[1]).astype(float)
    sums = np.add.reduceat(vectors, starts, axis=1)
    centred = vectors - np.repeat(sums / lengths, lengths.astype(int), axis=1)
    return lengths, sums, np.sqrt(np.add.reduceat(centred**2, starts, axis=1))


def exact_scores(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products, cut to the range of BIGINT."""
    largest = np.abs(query).max(initial=0) * np.abs(vectors).max(initial=0) * max(len(query), 1)
    if largest < 2**53:
        return (vectors @ query).astype(np.int64)
    whole = [int(x) for x in query]
    scores = (sum(a * int(b) for a, b in zip(whole, v)) for v in vectors)
    return np.array([max(-(2**63), min(2**63 - 1, x)) for x in scores], np.int64)


def best_of_cell(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, order: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the positions and scores of its ``k`` best vectors.

    ``own`` is the position of the query among the vectors or -1; equal scores go by ``order``.
    """
    if not vectors.shape[1]:
        queries, vectors = np.zeros((len(queries), 1)), np.zeros((len(vectors), 1))
    joined = []  # per level, what the bound of a pair is the inner product of
    for segments in SEGMENTS:
        lengths, sums, deviations = segment_statistics(vectors, segments)
        _, query_sums, query_deviations = segment_statistics(queries, segments)
        joined.append((np.hstack([query_sums / lengths, query_deviations]), np.hstack([sums, deviations])))
    found = []
    for part in range(0, len(queries), QUERY_BATCH):
        coarse = joined[0][0][part : part + QUERY_BATCH] @ joined[0][1].T
        margins = 0.5 + 1e-9 * np.abs(coarse).max(axis=1, initial=0)
        for i, (bounds, margin) in enumerate(zip(coarse, margins), part):
            if own[i] >= 0:
                bounds[own[i]] = -np.inf
            left = np.flatnonzero(bounds > -np.inf)
            if len(left) > k:
                likely = np.argpartition(bounds, -k)[-k:]
                least = exact_scores(queries[i], vectors[likely]).min()
                left = np.flatnonzero(bounds >= least - margin)
                for query_side, vector_side in joined[1:]:
                    left = left[vector_side[left] @ query_side[i] >= least - margin]
            scores = exact_scores(queries[i], vectors[left])
            best = np.lexsort((order[left], -scores.astype(object) if scores.min(initial=0) == -(2**63) else -scores))[:k]
            found.append((left[best], scores[best]))
    return found


def integers(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """A list column as a matrix of whole numbers."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(values.astype(float) * SCALE).reshape(len(column), size)


def nearest(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` best among all other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` says which rows are queries. Equal
    scores go to the smaller id. Rows without an id, without a vector, or with a component
    that is NULL or not finite take no part. Vectors of different lengths don't meet.
    """
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = stage(
        vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists("embedding", broken)).select(
            F.monotonically_increasing_id().alias("n"), F.col("vec_id").cast("long"), F.size("embedding").alias("size"), "embedding",
            F.coalesce(is_query, F.lit(False)).alias("asks"),
        )
    )
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    across, down = -(-total // CELL_VECTORS) or 1, -(-asking // CELL_QUERIES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = rows.select("*", F.pmod(F.xxhash64("n"), F.lit(across)).cast("int").alias("x"), every(down).alias("y"))
    asked = rows.filter("asks").select("*", every(across).alias("x"), F.pmod(F.xxhash64("n"), F.lit(down)).cast("int").alias("y"))

    def search(queries: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(others):
            size, places = queries["size"][0].as_py(), {n: i for i, n in enumerate(others["n"].to_pylist())}
            own = np.array([places.get(n, -1) for n in queries["n"].to_pylist()])
            ids = others["vec_id"].to_numpy()
            best = best_of_cell(integers(queries["embedding"], size), integers(others["embedding"], size), own, ids, k)
            found = [(np.full(len(at), i), ids[at], scores) for i, (at, scores) in enumerate(best)]
        at, vec_ids, scores = (np.concatenate(x).astype(np.int64) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        return pa.table({"n": queries["n"].take(pa.array(at)), "query_id": queries["vec_id"].take(pa.array(at)), "vec_id": vec_ids, "score": scores})

    cell = ["size", "x", "y"]
    candidates = asked.groupBy(cell).cogroup(held.groupBy(cell)).applyInArrow(search, "n long, query_id long, vec_id long, score long")
    ranked = Window.partitionBy("n").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches in ``embeddings`` for each row whose id is divisible by 100."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
