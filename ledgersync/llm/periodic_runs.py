"""Stretches of text that repeat one group of words over and over: every run, and the text without the repeats."""

from __future__ import annotations

import re
from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Words whose suffixes are sorted at once; a longer document is sorted alone.
WORDS_AT_ONCE = 1_000_000
RUNS = "doc_id long, words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _joined_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Ranks of pairs in their order; ranks start at 1."""
    return np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)[1].astype(np.int64) + 1


def _next(ranks: np.ndarray, width: int, ends: np.ndarray) -> np.ndarray:
    """The rank ``width`` words on, 0 beyond the end of the document."""
    place = np.arange(len(ranks)) + width
    return np.where(place < ends, ranks[np.minimum(place, len(ranks) - 1)], 0)


def _levels(ids: np.ndarray, ends: np.ndarray, least: int) -> list[np.ndarray]:
    """Ranks of the next 1, 2, 4 ... words at each place, until no two places of a document share one.

    Gives up, with no levels, if no document repeats ``least`` words in a row.
    """
    levels = [ids]
    while True:
        width = 1 << (len(levels) - 1)
        by_document = np.sort(ends << 32 | levels[-1])
        repeated = (by_document[1:] == by_document[:-1]).any()
        if not repeated:
            return levels if width > least else []
        levels.append(_joined_ranks(levels[-1], _next(levels[-1], width, ends)))


def _common_prefixes(levels: list[np.ndarray], ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of words that the texts at a and at b (of one document) have in common."""
    a, b, length = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    stop = ends[a]
    for level in range(len(levels) - 1, -1, -1):
        width = 1 << level
        inside = np.maximum(a, b) + width <= stop
        same = inside & (levels[level][np.where(inside, a, 0)] == levels[level][np.where(inside, b, 0)])
        a, b, length = a + width * same, b + width * same, length + width * same
    return length


class _Interval:
    """Places that share ``common`` words, in text order."""

    __slots__ = ("common", "places")

    def __init__(self, common: int, places: list[int]):
        self.common, self.places = common, places


def _maximal_pairs(order: list[int], common: list[int], before: list[int], shortest: int, repeats: int) -> Iterator[tuple[int, int, int]]:
    """Start, length and period of each maximal pair that makes a run.

    Walks the intervals of the sorted suffixes bottom-up. ``common[k]`` words are
    shared by ``order[k]`` and the suffix before it, and ``before`` is the class of
    the word to the left of a place. Where intervals meet, two places of different
    children share exactly ``common`` words; with different words to the left
    neither side can be extended. Of the places that an interval holds, only
    neighbours in the text can be one smallest period apart.
    """

    def met(parent: _Interval, child: list[int]) -> Iterator[tuple[int, int, int]]:
        large, small = (parent.places, child) if len(parent.places) >= len(child) else (child, parent.places)
        length = parent.common
        for place in small:
            at = bisect(large, place)
            for other in large[max(0, at - 1) : at + 1]:
                period = abs(place - other)
                if length >= (repeats - 1) * period and length + period >= shortest and before[place] != before[other]:
                    yield min(place, other), length + period, period
        for place in small:
            insort(large, place)
        parent.places = large

    stack: list[_Interval] = []
    for place, shared in zip(order + [-1], common + [0], strict=True):
        last: list[int] | None = None
        while stack and stack[-1].common > shared:
            closed = stack.pop()
            if last is not None:
                yield from met(closed, last)
            last = closed.places
        if last is not None and shared:
            if stack and stack[-1].common == shared:
                yield from met(stack[-1], last)
            else:
                stack.append(_Interval(shared, last))
        if place >= 0:
            stack.append(_Interval(1 << 62, [place]))


def word_runs(documents: list[list[int]], shortest: int = 24, repeats: int = 3) -> list[list[tuple[int, int, int]]]:
    """Runs of each document, given as word numbers: start, length and smallest period, by start, then period."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in documents]
    sizes = np.array([len(d) for d in documents], np.int64)
    if not sizes.sum():
        return found
    # A period p needs (repeats - 1) * p and shortest - p shared words; the sum of both bounds the least number.
    least = max(1, -(-shortest * (repeats - 1) // repeats))
    ids = np.fromiter((w for d in documents for w in d), np.int64, int(sizes.sum())) + 1
    ends = np.repeat(np.cumsum(sizes), sizes)
    levels = _levels(ids, ends, least)
    if not levels:
        return found
    order = np.lexsort((levels[-1], ends))
    common = np.zeros(len(order), np.int64)
    neighbours = np.flatnonzero(ends[order[1:]] == ends[order[:-1]]) + 1
    common[neighbours] = _common_prefixes(levels, ends, order[neighbours - 1], order[neighbours])
    common[common < least] = 0
    inside = (common > 0) | np.append(common[1:] > 0, False)
    starts = ends - np.repeat(sizes, sizes)
    before = np.where(np.arange(len(ids)) > starts, np.roll(ids, 1), 0).tolist()
    smallest: dict[tuple[int, int], int] = {}
    pairs = _maximal_pairs(order[inside].tolist(), common[inside].tolist(), before, shortest, repeats)
    for start, length, period in pairs:
        smallest[start, length] = min(period, smallest.get((start, length), period))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for (start, length), period in smallest.items():
        found[owner[start]].append((start - int(starts[start]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def _collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return " ".join([words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)] if runs else words)


def _found_runs(shortest: int, repeats: int):
    def table(ids: list, texts: list[list[str]]) -> pa.RecordBatch:
        numbers: dict[str, int] = {}
        documents = [[numbers.setdefault(w, len(numbers)) for w in words] for words in texts]
        runs = word_runs(documents, shortest, repeats)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        rows = [[dict(start=s, length=n, period=p) for s, n, p in r] for r in runs]
        collapsed = [_collapsed(words, r) for words, r in zip(texts, runs, strict=True)]
        counts = pa.array([len(words) for words in texts], pa.int64())
        columns = [pa.array(ids, pa.int64()), counts, pa.array(rows, kind), pa.array(collapsed, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "words", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, waiting = [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                words = WORD.findall(text.as_py() or "")
                if texts and waiting + len(words) > WORDS_AT_ONCE:
                    yield table(ids, texts)
                    ids, texts, waiting = [], [], 0
                ids.append(doc_id.as_py())
                texts.append(words)
                waiting += len(words)
            yield table(ids, texts)

    return run


def periodic_runs(docs: DataFrame, shortest: int = 24, repeats: int = 3) -> DataFrame:
    """Find every stretch of words that repeats with one period.

    Reads ``doc_id`` and ``text``; other columns are ignored. A run is a stretch of
    at least ``shortest`` words and ``repeats`` times its smallest period that no
    neighbouring word continues. Runs may overlap.

    Returns one row per input row, repeated ones too: doc_id, words (their number),
    runs (word number of the start, length and period, by start, then period) and
    collapsed, the words that are not a repeat within a run, joined by one space.
    Null, empty and blank texts have no words, no runs and an empty collapsed text.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_found_runs(shortest, repeats), RUNS)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the run with the most repeats, and digests of all runs and of the collapsed text.

    Of runs that repeat equally often the first, then the one with the shortest
    period counts; without runs its four columns are null.
    """
    found = periodic_runs(docs).withColumn("n_runs", F.size("runs").cast("long"))
    best = F.expr(
        "aggregate(runs, runs[0], (a, b) -> if(b.length * a.period > a.length * b.period, b, a))"
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", F.when(F.col("n_runs") > 0, best)).select(
        "doc_id",
        "n_runs",
        F.col("best.start").alias("start"),
        F.col("best.length").alias("length"),
        F.col("best.period").alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"),
    )


def document_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of all documents."""
    return run_digests(read_table(spark, base_dir, "documents"))
