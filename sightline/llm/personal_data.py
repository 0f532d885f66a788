"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Values in a usual form are found by pattern and kept as they are. Others, such as a phone
number without a country code or ``ann (at) example (dot) com``, are found by a semi-Markov
conditional random field. It cuts a stretch of text into segments, each a value of some kind
or a single token outside any, and scores a segment by features of the whole span: how its
digits are grouped and joined, whether their check digit is right, whether it breaks off
inside a longer number. Values have a bounded number of tokens, so the best segmentation,
boundaries and kinds together, takes time in proportion to the text.

Only stretches with enough digits or an ``@`` can hold a value, so nothing else is segmented.
The model is trained on a bounded sample of the documents, labelled by the patterns. Its
labelled values are also written in other usual forms, and spoilt (a wrong check digit, say)
as examples of what is none.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.rows import read_documents

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A number starts where no digit precedes: a later start in the same digits could not match either.
IP_FORM = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD_FORM = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE_FORM = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

#: What may hold a value: seven digits or more, or an address with its ``@`` spelled out or not.
DIGITS = re.compile(r"[0-9](?:[ ().+/-]{0,3}[0-9]){6,}+")
AT = re.compile(r"@|[\[({] ?(?:at|AT) ?[\])}]")
DOT = re.compile(r"\.|[\[({] ?(?:dot|DOT) ?[\])}]")
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[^\w\s]|_")
#: Characters before and after an ``@`` that are segmented with it; tokens and characters of a value at most.
AROUND_AT = 60
MOST_TOKENS, MOST_CHARS = 16, 80

#: Documents and stretches used for training, at most; both are chosen by a hash.
SAMPLE_ROWS, SAMPLE_STRETCHES = 5000, 600
ROUNDS, STEP, SHRINK = 80, 0.5, 0.02
#: Least log-odds of a value against none.
MIN_SCORE = 2.0
#: Texts that a worker turns into Python strings at a time.
ROWS_AT_ONCE = 200

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) << (i & 1)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def known_spans(text: str) -> list[Span]:
    """Start, kind and end of all values in a usual form, by start, then kind.

    Matches of one kind don't overlap and are taken from the left; those of two kinds may.
    """
    found: list[Span] = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            found.append((start, EMAIL, done))
        at = text.find("@", max(at + 1, done))
    for match in IP_FORM.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append((match.start(), IP, match.end()))
    for match in CARD_FORM.finditer(text):
        if match.end() - match.start() >= 14 and 14 <= len(digits := NOT_DIGIT.sub("", match[0])) <= 19 and passes_luhn(digits):
            found.append((match.start(), CARD, match.end()))
    if "+" in text:
        for match in PHONE_FORM.finditer(text):
            if 10 <= len(NOT_DIGIT.sub("", match[0])) <= 15:
                found.append((match.start(), PHONE, match.end()))
    return sorted(found)


def stretches(text: str) -> list[tuple[int, int]]:
    """The parts of a text that may hold a value, in order, apart from each other."""
    found = [(max(0, m.start() - 2), m.end()) for m in DIGITS.finditer(text)]
    found += [(max(0, m.start() - AROUND_AT), m.end() + AROUND_AT) for m in AT.finditer(text)]
    joined: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def features(text: str, start: int, end: int) -> list[str]:
    """What a whole span looks like."""
    span = text[start:end]
    groups = NOT_DIGIT.split(span.strip("+(")) if span[-1].isdigit() else []
    digits = "".join(groups)
    before, after = text[max(0, start - 2) : start], text[end : end + 2]
    found = ["any"]
    if at := AT.search(span):
        host = span[at.end() :]
        found += ["address", "one at" if not AT.search(host) else "more", f"dots {min(3, len(DOT.findall(host)))}"]
        found.append("plain name" if all(c in LOCAL for c in span[: at.start()].rstrip()) else "odd name")
        found.append("spaces" if re.search(r"(?<![\])}]) (?![\[({])", span) else "no spaces")
        found.append("word ends" if host[-1:].isalpha() else "no word ends")
    elif digits and not re.search("[^0-9 ().+/-]", span):
        marks = "".join(sorted({*re.sub("[0-9]", "", span)}))
        found += ["number", f"digits {min(20, len(digits))}", "groups " + "-".join(str(len(g)) for g in groups[:6]), f"marks {marks}"]
        found.append("check digit" if len(digits) >= 13 and passes_luhn(digits) else "no check digit")
        if span.count(".") == 3 and len(groups) == 4:
            found.append("octets" if all(len(g) <= 3 and int(g) <= 255 for g in groups) else "no octets")
    else:
        found.append("mixed")
    if re.search(r"\w$|[0-9@][^\w\s]$|\+$", before):
        found.append("cut left")
    if re.search(r"^\w|^[^\w\s][0-9A-Za-z]", after):
        found.append("cut right")
    return found


class Lattice(NamedTuple):
    """The tokens of a stretch, and the segments that may be values: first token, token after the last."""

    tokens: list[tuple[int, int]]
    segments: list[tuple[int, int]]


def lattice(text: str, start: int, end: int, taken: list[Span]) -> Lattice:
    """All segments of a stretch that don't touch a span of ``taken``, which is sorted.

    A value has one ``@`` at most, and a ``+`` only at its start.
    """
    tokens = [m.span() for m in TOKEN.finditer(text, start, end)]
    free, covered, rest = [], 0, deque(taken)
    for low, high in tokens:
        while rest and rest[0][0] < high:
            covered = max(covered, rest.popleft()[2])
        free.append(low >= covered)
    segments = []
    for i, (first, _) in enumerate(tokens):
        if not (text[first].isalnum() or text[first] in "+("):
            continue
        digits, ats = 0, 0
        for j in range(i, min(i + MOST_TOKENS, len(tokens))):
            low, high = tokens[j]
            digits += high - low if text[low].isdigit() else 0
            ats += text[low] == "@" or text[low:high] in ("at", "AT")
            if not free[j] or high - first > MOST_CHARS or ats > 1 or j > i and text[low] == "+":
                break
            if text[low].isalnum() and (ats or digits >= 7) and (j + 1 == len(tokens) or tokens[j + 1][0] > high or not text[high].isalnum()):
                segments.append((i, j + 1))
    return Lattice(tokens, segments)


def best_segments(held: Lattice, scores: np.ndarray) -> list[Span]:
    """The values of the best segmentation; ``scores`` has a row for each segment and a column for each kind."""
    best: list[tuple[float, int, int]] = [(0.0, -1, 0)] * (len(held.tokens) + 1)
    starting: dict[int, list[tuple[int, float, int]]] = {}
    for (i, j), row in zip(held.segments, scores):
        kind = int(row.argmax())
        if row[kind] >= MIN_SCORE:
            starting.setdefault(j, []).append((i, float(row[kind]), kind))
    for j in range(1, len(best)):
        best[j] = (best[j - 1][0], -1, 0)
        for i, score, kind in starting.get(j, []):
            if best[i][0] + score > best[j][0]:
                best[j] = (best[i][0] + score, i, kind)
    found, j = [], len(held.tokens)
    while j:
        _, i, kind = best[j]
        if i < 0:
            j -= 1
        else:
            found.append((held.tokens[i][0], kind, held.tokens[j - 1][1]))
            j = i
    return found[::-1]


class SpanModel(NamedTuple):
    """Weights of each feature for each kind."""

    weights: dict[str, list[float]]

    def added_spans(self, text: str, known: list[Span]) -> list[Span]:
        """The values that the model finds beside the known ones, which stay and are not touched."""
        found: list[Span] = []
        rest = deque(known)
        for start, end in stretches(text) if self.weights else []:
            near = []
            while rest and rest[0][0] < end:
                near.append(rest.popleft())
            held = lattice(text, start, end, near)
            if held.segments:
                scores = np.zeros((len(held.segments), len(KINDS)))
                for n, (i, j) in enumerate(held.segments):
                    own = features(text, held.tokens[i][0], held.tokens[j - 1][1])
                    scores[n] = np.sum([self.weights[f] if f in self.weights else [0.0] * len(KINDS) for f in own], axis=0)
                found += best_segments(held, scores)
        return found


class Example(NamedTuple):
    """A short text and the values in it."""

    text: str
    spans: list[Span]


def other_forms(example: Example) -> list[Example]:
    """Each value of an example written in other usual forms, and spoilt so that it is none."""
    out = []
    for start, kind, end in example.spans:
        value = example.text[start:end]
        digits = NOT_DIGIT.sub("", value)
        good, bad = [], []
        if kind == PHONE:
            area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
            good = [f"({area}) {office}-{line}", f"{area}-{office}-{line}", f"{area}.{office}.{line}", f"{area} {office} {line}"]
            bad = [digits[-10:], digits[-7:]]
        elif kind == EMAIL:
            name, host = value.split("@", 1)
            spelled = [f"{name} {left}at{right} " for left, right in ("()", "[]")]
            short = host.split(".", 1)[1] if host.count(".") > 1 else host
            good = [f"{name}(at){host}", *(part + x for part in spelled for x in (host, short, short.replace(".", " (dot) ")))]
            bad = [f"{name} @ {host.replace('.', ' ')}", f"@{host.replace('.', '')}"]
        elif kind == CARD:
            wrong = digits[:-1] + str((int(digits[-1]) + 5) % 10)
            good = ["/".join(digits[i : i + 4] for i in range(0, len(digits), 4))]
            bad = [wrong, " ".join(wrong[i : i + 4] for i in range(0, len(wrong), 4)), wrong[:9], wrong[:12]]
        elif kind == IP:
            bad = [value.replace(".", "-"), value + ".7.1", f"{value}9999"]
        place = lambda new, spans: Example(example.text[:start] + new + example.text[end:], spans)
        out += [place(new, [(start, kind, start + len(new))]) for new in good if len(example.spans) == 1]
        out += [place(new, []) for new in bad if len(example.spans) == 1]
    return out


def fit(examples: list[Example]) -> SpanModel:
    """Weights that make the given segmentations likely, by gradient ascent with a penalty on large weights."""
    numbers: dict[str, int] = {}
    places, sizes, lattices, gold = [], [], [], []
    for text, spans in examples:
        for start, end in stretches(text):
            held = lattice(text, start, end, [])
            own = {(held.tokens[i][0], held.tokens[j - 1][1]): n for n, (i, j) in enumerate(held.segments)}
            inside = [span for span in spans if start <= span[0] and span[2] <= end]
            if not held.segments or any((s, e) not in own for s, _, e in inside):
                continue
            gold += [(len(sizes) + own[s, e], kind) for s, kind, e in inside]
            lattices.append(held)
            for i, j in held.segments:
                found = [numbers.setdefault(f, len(numbers)) for f in features(text, held.tokens[i][0], held.tokens[j - 1][1])]
                places += found
                sizes.append(len(found))
    if not gold:
        return SpanModel({})
    place, segment = np.array(places), np.repeat(np.arange(len(sizes)), sizes)
    starts = np.cumsum(sizes) - sizes
    weights, pace = np.zeros((len(numbers), len(KINDS))), np.full((len(numbers), len(KINDS)), 1e-6)
    for _ in range(ROUNDS):
        scores = np.add.reduceat(weights[place], starts, axis=0)
        total = np.logaddexp.reduce(scores, axis=1)
        likely = segment_odds(lattices, total)
        missing = -np.exp(scores - total[:, None]) * likely[:, None]
        for n, kind in gold:
            missing[n, kind] += 1
        slope = -SHRINK * weights
        np.add.at(slope, place, missing[segment])
        pace += slope**2
        weights += STEP * slope / np.sqrt(pace)
    return SpanModel({name: weights[n].tolist() for name, n in numbers.items()})


def segment_odds(lattices: list[Lattice], scores: np.ndarray) -> np.ndarray:
    """The probability of each segment under all segmentations of its stretch.

    Forward and backward sums run over the tokens of all stretches at once; ``scores`` has the
    segments of all of them.
    """
    owner = np.repeat(np.arange(len(lattices)), [len(held.segments) for held in lattices])
    first, after = np.array([segment for held in lattices for segment in held.segments]).T
    sizes = np.array([len(held.tokens) for held in lattices])
    most = int(sizes.max())
    forward = np.full((most + 1, len(lattices)), -np.inf)
    backward = forward.copy()
    forward[0], backward[sizes, np.arange(len(lattices))] = 0.0, 0.0
    by_end, by_start = ([np.flatnonzero(place == i) for i in range(most + 1)] for place in (after, first))
    for j in range(1, most + 1):
        forward[j] = forward[j - 1]
        own = by_end[j]
        np.logaddexp.at(forward[j], owner[own], forward[first[own], owner[own]] + scores[own])
    for i in reversed(range(most)):
        backward[i] = np.logaddexp(backward[i], backward[i + 1])
        own = by_start[i]
        np.logaddexp.at(backward[i], owner[own], backward[after[own], owner[own]] + scores[own])
    return np.exp(forward[first, owner] + scores + backward[after, owner] - backward[0, owner])


SPANS = "array<struct<start:int,kind:int,end:int>>"
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))


def as_rows(spans: list[Span]) -> list[dict[str, int]]:
    return [{"start": start, "kind": kind, "end": end} for start, kind, end in spans]


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text") -> SpanModel:
    """A model from the stretches of at most ``sample_rows`` documents; without any value it finds nothing."""

    @F.arrow_udf(f"array<struct<text:string,spans:{SPANS}>>")
    def sampled(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            known, examples = known_spans(text or ""), []
            for start, end in stretches(text or ""):
                low, high = max(0, start - 10), end + 10
                inside = [(s - low, kind, e - low) for s, kind, e in known if start < e and s < end]
                if high - low <= 400:
                    examples.append({"text": text[low:high], "spans": as_rows(inside)})
            out.append(examples)
        return pa.array(out, pa.list_(pa.struct([("text", pa.string()), ("spans", SPAN_TYPE)])))

    ids = docs.select(id_col).dropna().distinct().orderBy(F.xxhash64(id_col), id_col).limit(sample_rows)
    texts = docs.join(F.broadcast(ids), id_col).select(F.explode(sampled(F.col(text_col))).alias("e")).select("e.*").distinct()
    rows = texts.orderBy(F.xxhash64("text"), "text").limit(SAMPLE_STRETCHES).collect()
    examples = [Example(r["text"], [tuple(s) for s in r["spans"]]) for r in rows]
    return fit(examples + [other for example in examples for other in other_forms(example)])


def with_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Add ``known``, the values in a usual form, and ``personal``, those and the ones that the model finds.

    Both are lists of ``start, kind, end`` by start, then kind, in code points; ``kind`` is a
    place in ``KINDS``. Missing and empty texts have none. Columns of these names are replaced.
    """

    @F.arrow_udf(f"struct<known:{SPANS},added:{SPANS}>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            known, added = [], []
            for first in range(0, len(texts), ROWS_AT_ONCE):
                for text in texts.slice(first, ROWS_AT_ONCE).to_pylist():
                    own = known_spans(text or "")
                    known.append(as_rows(own))
                    added.append(as_rows(model.added_spans(text or "", own)))
            yield pa.StructArray.from_arrays([pa.array(known, SPAN_TYPE), pa.array(added, SPAN_TYPE)], ["known", "added"])

    rest = [c for c in docs.columns if c not in ("known", "personal")]
    found = docs.select(*rest, spans(F.col(text_col)).alias("known"))
    return found.select(*rest, F.col("known.known"), F.array_sort(F.concat("known.known", "known.added")).alias("personal"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(names, s.getField("kind")), s.getField("start"), s.getField("end"))
    return F.array_join(F.transform(spans, one), ",")


def count_of(spans: Column, kind: int) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s.getField("kind") == kind)).cast("long")


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: values in a usual form by kind, a digest of their spans, and all spans."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = with_personal_data(docs, train(docs))
    counts = [count_of(F.col("known"), k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"))
