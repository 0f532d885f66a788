"""Cross-tokenizer alignment: which tokens of two vocabularies cover the same text.

Each text is encoded twice, by a byte-level vocabulary (A) and by a vocabulary of pieces (B),
and every token ends at some byte. The two ascending lists of ends are intersected by
galloping: each end of the shorter list is looked up in the longer one by exponential, then
binary search, starting near where it should be. Ends found in both cut the tokens into
groups that cover the same bytes; the ranks of two neighbouring ends in the longer list tell
which of its tokens overlap the token between them.

How often two ids meet is counted over the whole corpus. Texts are aligned in blocks of a
bounded size, each with the table of its id pairs, so what is shuffled is one row per pair
and block, not per link: a pair that fills every document is as cheap as any other. The
counts come back to the blocks the same way.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.byte_pairs import PATTERN
from sightline.llm.rows import read_documents
from sightline.sources.tables import stage

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Texts are aligned together up to so many characters; a longer one is a block by itself.
BLOCK_CHARS = 1_500_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Bytes that are visible characters in Latin-1 stand for themselves, the others for the
    characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_tokens(vocabulary: str) -> dict[bytes, int]:
    """The bytes and id of every token of a byte-level vocabulary (the text of its JSON file), special ones left out."""
    held = json.loads(vocabulary)
    special, letters = {t["content"] for t in held["added_tokens"]}, byte_letters()
    return {bytes(map(letters.__getitem__, entry)): i for entry, i in held["model"]["vocab"].items() if entry not in special}


def piece_bytes(piece: str, is_byte: bool) -> bytes:
    """What a piece covers of the text: a byte written ``<0xHH>``, or its letters."""
    return bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode()


class Side(NamedTuple):
    """The tokens that one vocabulary makes of a block of texts, one text after another."""

    ids: np.ndarray
    ends: np.ndarray
    #: Tokens in each text.
    sizes: np.ndarray


def gallop(ends: np.ndarray, longer: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each of ``ends``, how many of ``longer`` are smaller; both ascend and have the same last value.

    Exponential search leaves ``start`` in growing steps until the place is enclosed; binary
    search then finds it. All ends are searched at once.
    """
    last = len(longer) - 1
    upward = longer[start] < ends
    low, high = np.where(upward, start + 1, 0), np.where(upward, last, start)
    moving, step = np.arange(len(ends)), 1
    while len(moving):
        up = upward[moving]
        probe = np.clip(np.where(up, start[moving] + step, start[moving] - step), 0, last)
        smaller = longer[probe] < ends[moving]
        low[moving[smaller]] = np.maximum(low[moving[smaller]], probe[smaller] + 1)
        high[moving[~smaller]] = np.minimum(high[moving[~smaller]], probe[~smaller])
        moving = moving[(smaller == up) & (low[moving] < high[moving])]
        step *= 2
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) >> 1
        smaller = longer[middle] < ends[open_]
        low[open_[smaller]] = middle[smaller] + 1
        high[open_[~smaller]] = middle[~smaller]
        open_ = open_[low[open_] < high[open_]]
    return low


def meetings(shorter: Side, longer: Side) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where two sides end together, as masks over their tokens, and the links: token positions of each side."""
    text = np.repeat(np.arange(len(shorter.sizes)), shorter.sizes)
    first = lambda side: np.cumsum(side.sizes) - side.sizes
    within = np.arange(len(shorter.ids)) - first(shorter)[text]
    rank = gallop(shorter.ends, longer.ends, first(longer)[text] + within * longer.sizes[text] // shorter.sizes[text])
    common = longer.ends[rank] == shorter.ends
    common_longer = np.zeros(len(longer.ids), bool)
    common_longer[rank[common]] = True
    # A token overlaps those from the first that ends after its start to the first that reaches its end.
    begin = np.concatenate([[0], rank[:-1] + common[:-1]])
    overlaps = rank - begin + 1
    one = np.repeat(np.arange(len(shorter.ids)), overlaps)
    other = np.arange(len(one)) + np.repeat(begin - (np.cumsum(overlaps) - overlaps), overlaps)
    return common, common_longer, one, other


class Aligner:
    """Aligns texts between the vocabularies given by the contents of their files."""

    def __init__(self, vocabulary: str, model: bytes):
        ranks = byte_tokens(vocabulary)
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.b.get_piece_size()
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [piece_bytes(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(size)]
        self.lengths = [np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b)]
        most = max(len(self.bytes_a), size)
        #: An id with what follows it: the next token, the other side of its group, or the next group.
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(most)]
        self.most = most

    def encode(self, texts: list[str]) -> tuple[list[int], Side, Side]:
        """The texts that both vocabularies spell out byte by byte, and the tokens of those."""
        kept, all_a, all_b = [], [], []
        for i, (text, b) in enumerate(zip(texts, self.b.encode(texts, num_threads=1))):
            whole = (" " + text).encode()
            if text and b"".join(map(self.bytes_b.__getitem__, b)) == whole:
                a = self.a.encode_ordinary(" " + text)
                if b"".join(map(self.bytes_a.__getitem__, a)) == whole:
                    kept.append(i)
                    all_a.append(np.array(a, np.int32))
                    all_b.append(np.array(b, np.int32))
        sides = []
        for ids, lengths in zip((all_a, all_b), self.lengths):
            joined = np.concatenate(ids or [np.zeros(0, np.int32)])
            sides.append(Side(joined, np.cumsum(lengths[joined]), np.array([len(x) for x in ids], np.int64)))
        return kept, *sides

    def groups(self, a: Side, b: Side, common_a: np.ndarray, common_b: np.ndarray) -> list[str]:
        """Each text's groups as text: ``a1,a2|b1;a3|b2,b3``."""
        order = np.empty(len(a.ids) + len(b.ids), np.int64)
        group_a, group_b = np.cumsum(common_a) - common_a, np.cumsum(common_b) - common_b
        ends_a, ends_b = np.flatnonzero(common_a) + 1, np.append(0, np.flatnonzero(common_b) + 1)
        order[np.arange(len(a.ids)) + ends_b[group_a]] = a.ids + self.most * common_a
        order[np.arange(len(b.ids)) + ends_a[group_b]] = b.ids + 2 * self.most * common_b
        written = list(map(self.written.__getitem__, order.tolist()))
        ends = np.cumsum(a.sizes + b.sizes).tolist()
        return ["".join(written[i:j])[:-1] for i, j in zip([0, *ends], ends)]

    def align(self, texts: list[str]) -> tuple[list[int], dict[str, np.ndarray], list[str], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For the texts that have tokens: their places, counts, groups, and links as ``(text, a id, b id)``."""
        kept, a, b = self.encode(texts)
        if not kept:
            none = np.zeros(0, np.int64)
            return [], {}, [], (none, none, none)
        if len(a.ids) <= len(b.ids):
            common_a, common_b, link_a, link_b = meetings(a, b)
        else:
            common_b, common_a, link_b, link_a = meetings(b, a)
        text_of = np.repeat(np.arange(len(kept)), a.sizes)
        owner = text_of[link_a]
        of_text = lambda places: np.bincount(places, minlength=len(kept))
        counts = {"n_a": a.sizes, "n_b": b.sizes, "n_groups": of_text(text_of[common_a]), "n_links": of_text(owner)}
        return kept, counts, self.groups(a, b, common_a, common_b), (owner, a.ids[link_a], b.ids[link_b])


_aligners: dict[str, Aligner] = {}


def worker_aligner(key: str, shared) -> Aligner:
    """This worker's aligner for broadcast vocabularies with the digest ``key``."""
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(*shared.value)
    return _aligners[key]


class Vocabularies(NamedTuple):
    """The contents of the two vocabulary files; their size is fixed, so they are broadcast."""

    vocabulary: str
    model: bytes

    def share(self, spark: SparkSession):
        """A function that gives a worker its aligner."""
        key = hashlib.sha256(self.vocabulary.encode() + self.model).hexdigest()
        shared = spark.sparkContext.broadcast(tuple(self))
        return lambda: worker_aligner(key, shared)


def read_vocabularies(folder: str | None = None) -> Vocabularies:
    """The vocabularies in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as a, open(os.path.join(folder, PIECE_MODEL), "rb") as b:
        return Vocabularies(a.read(), b.read())


def with_token_groups(docs: DataFrame, vocabularies: Vocabularies, text_col: str = "text") -> DataFrame:
    """Add ``token_groups``: the ids of both vocabularies by shared stretch of text, as ``a1,a2|b1;a3|b2,b3``.

    It is empty where the text is missing or empty, or where either vocabulary does not spell
    it out byte by byte. A column of that name is replaced.
    """
    aligner = vocabularies.share(docs.sparkSession)

    @F.arrow_udf("string")
    def token_groups(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            texts, out = [t or "" for t in texts.to_pylist()], [""] * len(texts)
            for first, last in blocks_of(texts):
                kept, _, groups, _ = aligner().align(texts[first:last])
                for i, group in zip(kept, groups):
                    out[first + i] = group
            yield pa.array(out, pa.string())

    return docs.withColumn("token_groups", token_groups(F.col(text_col)))


def blocks_of(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into ranges of up to ``BLOCK_CHARS`` characters, or one text."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > BLOCK_CHARS:
            yield first, i
            first, held = i, 0
        held += len(text)
    if first < len(texts):
        yield first, len(texts)


#: What is counted in each text.
COUNTED = ("n_a", "n_b", "n_groups", "n_links")
#: ``pairs``: the id pairs of the block, ascending, and how many of its texts link each. ``rows`` has for each
#: text the places of its pairs in that list, ``links`` how often it links them (both 4 bytes each).
BLOCK = (
    "block string, pairs array<bigint>, held array<int>, "
    "docs array<struct<id:{id}, n_a:bigint, n_b:bigint, n_groups:bigint, n_links:bigint, groups_sha256:string, rows:binary, links:binary>>"
)
PAIR_BITS = 32


def align_block(aligner: Aligner, ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
    """One row of ``BLOCK`` for some texts."""
    kept, counts, groups, (owner, a, b) = aligner.align(texts)
    pairs, place = np.unique(a.astype(np.int64) << PAIR_BITS | b, return_inverse=True)
    own, links = np.unique(owner * len(pairs) + place, return_counts=True)
    owner, place = np.divmod(own, max(len(pairs), 1))
    cuts = np.searchsorted(owner, np.arange(len(kept) + 1))
    of_text = {name: np.zeros(len(texts), np.int64) for name in COUNTED}
    for name, count in counts.items():
        of_text[name][kept] = count
    digests, rows, times = [""] * len(texts), [b""] * len(texts), [b""] * len(texts)
    for k, i in enumerate(kept):
        digests[i] = hashlib.sha256(groups[k].encode()).hexdigest()
        rows[i] = place[cuts[k] : cuts[k + 1]].astype("<i4").tobytes()
        times[i] = links[cuts[k] : cuts[k + 1]].astype("<i4").tobytes()
    docs = pa.StructArray.from_arrays(
        [ids, *map(pa.array, of_text.values()), pa.array(digests, pa.string()), pa.array(rows, pa.binary()), pa.array(times, pa.binary())],
        ["id", *of_text, "groups_sha256", "rows", "links"],
    )
    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    held = np.bincount(place, minlength=len(pairs)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array([os.urandom(12).hex()]), one(pa.array(pairs)), one(pa.array(held)), one(docs)], ["block", "pairs", "held", "docs"]
    )


def aligned_blocks(docs: DataFrame, vocabularies: Vocabularies, id_col: str, text_col: str) -> DataFrame:
    """The texts aligned where they lie, in rows of ``BLOCK``."""
    aligner = vocabularies.share(docs.sparkSession)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for first, last in blocks_of(texts):
                yield align_block(aligner(), batch.column(0).slice(first, last - first), texts[first:last])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(align, BLOCK.format(id=chosen.schema["id"].dataType.simpleString()))


def pair_counts(pairs: DataFrame) -> DataFrame:
    """``pair``, ``n``: the texts that link it, and ``best``: whether no pair with the same A id has more.

    The pairs of one A id are no more than vocabulary B has ids, so its window is bounded.
    """
    counted = pairs.groupBy("pair").agg(F.sum("held").alias("n"))
    same_a = Window.partitionBy(F.shiftright("pair", PAIR_BITS))
    return counted.withColumn("best", F.col("n") == F.max("n").over(same_a))


def score_documents(block: pa.Table, counts: pa.Table) -> pa.Table:
    """The rows of one block's texts, with what their links count corpus-wide."""
    if not block.num_rows:
        return pa.table({})
    docs = block.column("docs").combine_chunks().flatten()
    order = np.argsort(counts.column("pair").to_numpy())
    n, best = (counts.column(name).to_numpy()[order] for name in ("n", "best"))
    n_best, count_sum = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    for i, (rows, links) in enumerate(zip(docs.field("rows"), docs.field("links"))):
        rows, links = (np.frombuffer(x.as_buffer(), "<i4") for x in (rows, links))
        n_best[i], count_sum[i] = links[best[rows]].sum(), (links * n[rows]).sum()
    columns = {name: docs.field(name) for name in ("id", *COUNTED)} | {"n_best": pa.array(n_best), "count_sum": pa.array(count_sum)}
    return pa.table(columns | {"groups_sha256": docs.field("groups_sha256")})


def align_tokens(docs: DataFrame, vocabularies: Vocabularies, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: how both vocabularies cut its text, and how common its links are in the corpus.

    ``id_col``; ``n_a`` and ``n_b``, tokens; ``n_groups``; ``n_links``, overlapping token pairs;
    ``n_best``, links to the B id that most texts link to their A id, ties included;
    ``count_sum``, over all links, the texts that link the same ids; ``groups_sha256``, a digest of
    ``with_token_groups``. Texts without groups have zeros and an empty digest. Rows are
    counted as they come, so repeated ones count again.
    """
    blocks = stage(aligned_blocks(docs, vocabularies, id_col, text_col))
    pairs = blocks.select("block", F.explode(F.arrays_zip("pairs", "held")).alias("p")).select(
        "block", F.col("p.pairs").alias("pair"), F.col("p.held").alias("held")
    )
    counts = pairs.select(F.col("block").alias("of_block"), "pair").join(pair_counts(pairs), "pair")
    id_type = docs.schema[id_col].dataType.simpleString()
    scored = (
        blocks.select("block", "docs")
        .groupBy("block")
        .cogroup(counts.groupBy("of_block"))
        .applyInArrow(
            score_documents,
            f"id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string",
        )
    )
    return scored.withColumnRenamed("id", id_col)


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``align_tokens`` over every text of ``documents``."""
    return align_tokens(read_documents(spark, data_dir), read_vocabularies())
