"""Byte-level BPE: texts to token ids and back.

A text is cut into pieces by a split pattern, and each piece is encoded by itself: the pair of
neighbouring parts whose joined bytes have the lowest rank is merged, leftmost first, until
no pair has a rank. The next pair comes from a queue with a bucket for each rank, which holds
positions in the linked list of parts. A hierarchical bitmap tells which buckets are in
use: each bit of a level stands for a word of the level below, so the lowest rank is found
by the first set bit of a few words, whatever the length of the piece. Positions whose pair
has changed since they were queued are skipped. A piece of n bytes costs about n such steps.

Texts are encoded where they lie, without a shuffle. Pieces repeat, so each worker keeps the
ids of pieces that it has encoded, up to a fixed number.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.rows import read_documents

#: The split pattern of the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
#: Encoded pieces that a worker keeps.
KEPT_PIECES = 250_000
#: Texts are encoded together up to so many bytes; a longer one is encoded by itself.
BYTES_AT_ONCE = 2_000_000
#: Pieces up to this length are encoded together, so many at a time.
SHORT_BYTES, SHORT_PIECES = 100, 80_000


class RankBitmap:
    """A set of ranks whose lowest is found by the first set bit of one word per level."""

    def __init__(self, ranks: int):
        self.levels = [[0] * (ranks // 64 + 1)]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * ((len(self.levels[-1]) - 1) // 64 + 1))

    def add(self, rank: int) -> None:
        for level in self.levels:
            before = level[rank >> 6]
            level[rank >> 6] = before | 1 << (rank & 63)
            if before:
                break
            rank >>= 6

    def remove(self, rank: int) -> None:
        for level in self.levels:
            level[rank >> 6] &= ~(1 << (rank & 63))
            if level[rank >> 6]:
                break
            rank >>= 6

    def lowest(self) -> int:
        """The lowest rank, or -1 if there is none."""
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            if not word:
                return -1
            rank = rank << 6 | (word & -word).bit_length() - 1
        return rank


class BytePairCoder:
    """Encodes and decodes with ``ranks``, which number every token's bytes; all single bytes are tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.split = regex.compile(pattern)
        self.bitmap = RankBitmap(max(ranks.values()))
        self.kept: dict[str, bytes] = {}
        self.of_byte = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        splits = (
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self.pairs, self.merged = np.array(sorted(splits), np.int64).T.copy()

    def merge_long(self, piece: bytes) -> list[int]:
        """The token ids of one piece of any length."""
        ranks, bitmap, size = self.ranks, self.bitmap, len(piece)
        after, before = list(range(1, size + 2)), list(range(-1, size))
        pair, buckets = [-1] * (size + 1), {}

        def queue(position: int, rank: int) -> None:
            pair[position] = rank
            if rank in buckets:
                heappush(buckets[rank], position)
            elif rank >= 0:
                buckets[rank] = [position]
                bitmap.add(rank)

        for i in range(size - 1):
            queue(i, ranks.get(piece[i : i + 2], -1))
        while (rank := bitmap.lowest()) >= 0:
            left = heappop(buckets[rank])
            if not buckets[rank]:
                del buckets[rank]
                bitmap.remove(rank)
            if pair[left] != rank:
                continue
            right = after[left]
            end = after[right]
            after[left], before[end], pair[right] = end, left, -1
            queue(left, ranks.get(piece[left : after[end]], -1) if end < size else -1)
            if left:
                queue(before[left], ranks.get(piece[before[left] : end], -1))
        ids, i = [], 0
        while i < size:
            ids.append(ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens joined, or -1."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of many short pieces, which share one queue.

        A turn takes the lowest rank's leftmost position in every piece. As pieces don't touch,
        each sees its own merges in the order in which it would see them alone.
        """
        bitmap, buckets = self.bitmap, {}
        sizes = np.array([len(p) for p in pieces])
        end = np.array([-1, -1], np.int32)
        owner = np.append(np.repeat(np.arange(len(pieces), dtype=np.int32), sizes), end)
        token = np.append(self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)], end)
        after, before = np.arange(1, len(owner) + 1, dtype=np.int32), np.arange(-1, len(owner) - 1, dtype=np.int32)
        pair, part = np.full(len(owner), -1, np.int32), np.ones(len(owner), bool)

        def queue(left: np.ndarray) -> None:
            left = left[owner[left] == owner[after[left]]]
            rank = self.rank_of(token[left], token[after[left]])
            pair[left] = rank
            left, rank = left[rank >= 0], rank[rank >= 0]
            if len(left):
                order = np.argsort(rank, kind="stable")
                left, rank = left[order], rank[order]
                starts = np.flatnonzero(np.diff(rank, prepend=-1))
                for r, i, j in zip(rank[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(left)]):
                    if r in buckets:
                        buckets[r].append(left[i:j])
                    else:
                        buckets[r] = [left[i:j]]
                        bitmap.add(r)

        queue(np.arange(len(owner) - 2))
        while (rank := bitmap.lowest()) >= 0:
            bucket = buckets[rank]
            left = np.unique(np.concatenate(bucket)) if len(bucket) > 1 else bucket[0]
            left = left[pair[left] == rank]
            first = np.diff(owner[left], prepend=-1) != 0
            if first.all():
                del buckets[rank]
                bitmap.remove(rank)
            else:
                buckets[rank] = [left[~first]]
                left = left[first]
            right = after[left]
            end = after[right]
            token[left], after[left], before[end] = rank, end, left
            part[right], pair[right], pair[left] = False, -1, -1
            queue(np.concatenate([left, before[left][left > 0]]))
        ids = token[:-2][part[:-2]].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(owner[:-2][part[:-2]], minlength=len(pieces)))
        return [ids[i:j] for i, j in zip([0, *ends.tolist()], ends.tolist())]

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces and keep their ids."""
        short = []
        for piece in pieces:
            raw = piece.encode("utf-8")
            if raw in self.ranks:
                self.kept[piece] = self.ranks[raw].to_bytes(4, "little")
            elif len(raw) > SHORT_BYTES:
                self.kept[piece] = np.array(self.merge_long(raw), "<u4").tobytes()
            else:
                short.append((piece, raw))
        for i in range(0, len(short), SHORT_PIECES):
            part = short[i : i + SHORT_PIECES]
            self.kept.update(zip((piece for piece, _ in part), self.merge_short([raw for _, raw in part])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        kept, number = self.kept, defaultdict(count().__next__)
        split = [np.fromiter(map(number.__getitem__, self.split.findall(text)), np.int32) for text in texts]
        if len(kept) + len(number.keys() - kept.keys()) > KEPT_PIECES:
            kept.clear()
        self.learn(number.keys() - kept.keys())
        ids = [kept[piece] for piece in number]
        if len(kept) > KEPT_PIECES:
            kept.clear()
        return [b"".join(map(ids.__getitem__, pieces.tolist())) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: on each line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def with_tokens(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Add ``tokens``: the ``ids`` of every text (little-endian, 4 bytes each) and what they decode to.

    NULL and empty texts have no ids. ``ranks`` has a bounded size and is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, pattern))
    key = hashlib.sha256(repr((sorted(ranks.items()), pattern)).encode()).hexdigest()

    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = worker_coder(key, shared)
        for texts in batches:
            for part in parts_of(texts):
                ids = coder.encode([text or "" for text in part.to_pylist()])
                decoded = [coder.decode(x) for x in ids]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return docs.withColumn("tokens", tokens(F.col(text_col)))


def parts_of(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut a column of texts into parts of up to ``BYTES_AT_ONCE`` bytes, or one text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    first, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > BYTES_AT_ONCE:
            yield texts.slice(first, i - first)
            first, held = i, 0
        held += size
    if first < len(texts):
        yield texts.slice(first)


_coders: dict[str, BytePairCoder] = {}


def worker_coder(key: str, shared) -> BytePairCoder:
    """This worker's coder for a broadcast vocabulary with the digest ``key``, with the pieces it has met in earlier tasks."""
    if key not in _coders:
        _coders.clear()
        _coders[key] = BytePairCoder(*shared.value)
    return _coders[key]


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of each text's ids and of the decoded bytes."""
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    coded = with_tokens(docs.select("doc_id", "text"), ranks)
    return coded.select(
        "doc_id",
        (F.length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text of ``documents``: token counts and digests."""
    return token_digests(read_documents(spark, data_dir))
