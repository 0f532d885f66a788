"""Benchmark decontamination: find training passages that contain test items.

The test items are indexed, and every passage of every document is a query. The index scores
an item by the BM25 weights of its words that the passage has. A passage that holds 80 % of
an item's five-word shingles lacks a few of its words at most, so each item has a lowest score
that such a passage can reach. Scores are divided by it: retrieval returns all items with 1
or more, which loses none. Retrieval is WAND with block maxima: from the greatest weight in
a list, and in each block of a list, it tells which items cannot reach 1 and skips them.
Retrieved items are then verified: shared shingles of the question and of the answer.

Items of like length share an index. Its passages are half as long again as its longest item
and overlap by that item's length, so each place where an item can stand lies whole in one.
At most ``BLOCK_ITEMS`` items are
indexed at a time and sent to the tasks by themselves, so what is broadcast has a fixed bound.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.rows import read_documents
from sightline.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
#: Items in one index.
BLOCK_ITEMS = 20_000
#: Entries of a posting list that share a maximum.
POSTINGS_BLOCK = 16
K1, B = 1.2, 0.75

WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """All runs of five words; all words in one if there are fewer; none without words."""
    n = min(SHINGLE_WORDS, len(words))
    return set(zip(*(words[i:] for i in range(n)))) if n else set()


def overlap(part: set[tuple[str, ...]], words: list[str]) -> float:
    """The share of the shingles that the words contain; 1 if there are none to find."""
    if not part:
        return 1.0
    size = len(next(iter(part)))
    return len(part & set(zip(*(words[i:] for i in range(size))))) / len(part)


@dataclass(frozen=True)
class Item:
    """A test item: its id, its words and the shingles of its question and answer."""

    item_id: int
    words: list[str]
    parts: tuple[set[tuple[str, ...]], set[tuple[str, ...]]]


class ItemIndex:
    """An inverted index of test items; ``seen`` has the number of items with each word, of ``total``."""

    def __init__(self, items: list[Item], seen: Counter[str], total: int):
        self.entries = items
        self.longest = max(len(item.words) for item in items)
        mean = sum(len(item.words) for item in items) / len(items)
        lists: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for at, item in enumerate(items):
            norm = K1 * (1 - B + B * len(item.words) / mean)
            weights = {
                w: math.log(1 + (total - seen[w] + 0.5) / (seen[w] + 0.5)) * n * (K1 + 1) / (n + norm)
                for w, n in Counter(item.words).items()
            }
            missing = sum(int((1 - MIN_OVERLAP) * len(part) + 1e-9) for part in item.parts)
            lowest = sum(sorted(weights.values())[: max(1, len(weights) - missing)])
            for w, x in weights.items():
                lists[w].append((at, (x + 1e-9) / lowest))
        self.items = {w: [at for at, _ in x] for w, x in lists.items()}
        self.weights = {w: [x for _, x in y] for w, y in lists.items()}
        self.block_max = {w: [max(x[i : i + POSTINGS_BLOCK]) for i in range(0, len(x), POSTINGS_BLOCK)] for w, x in self.weights.items()}
        self.most = {w: max(x) for w, x in self.weights.items()}

    def retrieve(self, words: Iterable[str]) -> list[int]:
        """All items that score 1 or more for a passage of these words, by block-max WAND."""
        cursors = [[self.items[w][0], 0, w] for w in {*words} if w in self.items]
        found = []
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, -1
            for i, (_, _, w) in enumerate(cursors):
                bound += self.most[w]
                if bound >= 1:
                    pivot = i
                    break
            if pivot < 0:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            blocks = [(w, bisect_left(self.items[w], item, at) // POSTINGS_BLOCK) for _, at, w in cursors[: pivot + 1]]
            if sum(self.block_max[w][b] for w, b in blocks if b < len(self.block_max[w])) >= 1:
                if cursors[0][0] == item:
                    if sum(self.weights[w][at] for _, at, w in cursors[: pivot + 1]) >= 1:
                        found.append(item)
                    target = item + 1
                else:
                    target = item
            else:  # no item reaches 1 before one of these blocks ends or the next list begins
                ends = [self.items[w][min((b + 1) * POSTINGS_BLOCK, len(self.items[w])) - 1] + 1 for w, b in blocks if b < len(self.block_max[w])]
                target = max(item + 1, min(ends + [c[0] for c in cursors[pivot + 1 : pivot + 2]]))
            moved = []
            for cursor in cursors[: pivot + 1]:
                own = self.items[cursor[2]]
                at = bisect_left(own, target, cursor[1])
                if at < len(own):
                    moved.append([own[at], at, cursor[2]])
            cursors = moved + cursors[pivot + 1 :]
        return found


class TestItems:
    """Test items ``(item_id, question, answer)`` in one index for each class of length.

    Items of like length have like bounds, and their passages are no longer than they need.
    """

    __test__ = False

    def __init__(self, items: Iterable[tuple[int, str | None, str | None]]):
        classes: dict[int, list[Item]] = defaultdict(list)
        seen: Counter[str] = Counter()
        for item_id, question, answer in items:
            asked, answered = words_of(question), words_of(answer)
            if asked:
                words = asked + answered
                classes[int(math.log(len(words), 1.3))].append(Item(item_id, words, (shingles(asked), shingles(answered))))
                seen.update({*words})
        total = sum(map(len, classes.values()))
        self.indexes = [ItemIndex(x, seen, total) for _, x in sorted(classes.items())]
        self.numbers = {w: i + 1 for i, w in enumerate(sorted(seen))}
        self.most = np.zeros((len(self.indexes), len(seen) + 1))
        for row, index in zip(self.most, self.indexes):
            row[[self.numbers[w] for w in index.most]] = list(index.most.values())

    def contained(self, text: str | None) -> list[int]:
        """The ids of the items whose question and answer one of the text's passages contains."""
        words = words_of(text)
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        found: set[int] = set()
        for index, most in zip(self.indexes, self.most):
            step = index.longest // 2 + 1
            starts = np.arange(0, max(len(words) - index.longest, 0) + step, step)
            ends = np.minimum(starts + index.longest + step, len(words))
            reach = np.concatenate([[0.0], np.cumsum(most[numbers])])
            starts, ends = starts[starts < ends], ends[starts < ends]
            for i in np.flatnonzero(reach[ends] - reach[starts] >= 1 - 1e-6):
                passage = words[starts[i] : ends[i]]
                for at in index.retrieve(passage):
                    item = index.entries[at]
                    if item.item_id not in found and all(overlap(part, passage) >= MIN_OVERLAP for part in item.parts):
                        found.add(item.item_id)
        return sorted(found)


def items_in(text: Column, index: Broadcast) -> Column:
    """The ids of the indexed items that each text contains."""

    @F.pandas_udf("array<long>")
    def contained(texts: pd.Series) -> pd.Series:
        return pd.Series([index.value.contained(text) for text in texts], dtype=object)

    return contained(text)


def with_test_items(docs: DataFrame, items: DataFrame, text_col: str = "text", out_col: str = "test_items") -> DataFrame:
    """Add the ids of all test items that each text contains.

    ``items`` has ``item_id``, ``question`` and ``answer``; an item without an answer is all
    question, and one without words in its question is in no text. NULL and empty texts contain none.
    """
    spark = docs.sparkSession
    blocks = -(-items.count() // BLOCK_ITEMS)
    numbered = items.select("item_id", "question", "answer").withColumn(
        "block", F.pmod(F.xxhash64("item_id", "question"), F.lit(max(blocks, 1)))
    )
    found = []
    for block in range(blocks):
        rows = numbered.filter(F.col("block") == block).drop("block").dropna(subset=["item_id"]).distinct().collect()
        found.append(items_in(F.col(text_col), spark.sparkContext.broadcast(TestItems(map(tuple, rows)))))
    none = F.array().cast("array<long>")
    return docs.withColumn(out_col, F.array_sort(F.array_distinct(reduce(lambda a, b: F.concat(a, b), found, none))))


def whole_items(benchmark: DataFrame) -> DataFrame:
    """Test items stored as one text each: all question."""
    return benchmark.select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no test item, with their own columns only."""
    whole = docs.select(F.struct("*").alias("row"), "text")
    return with_test_items(whole, whole_items(benchmark)).filter(F.size("test_items") == 0).select("row.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain test items of ``benchmark``: ``doc_id`` and the items' ids."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = with_test_items(docs, whole_items(read_table(spark, data_dir, "benchmark")))
    return found.filter(F.size("test_items") > 0).select("doc_id", "test_items")
