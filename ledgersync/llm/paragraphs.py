"""Passages that repeat across documents, by MinHash banding of their paragraphs.

Two kinds of pieces are compared. Paragraphs are lines of text: they are banded by
several MinHash values, and those that are alike are linked. Fragments are cut by their
words alone, so that a passage copied word for word into other text is found too.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sizing import bounded_broadcast
from .components import connected_components
from .decontamination import FOLD
from .tables import checkpointed, read_table, written

SHINGLE_WORDS = 5
#: Rows of a single number that a task may hold besides its own.
MOST_BROADCAST = 1_000_000
#: Contents of one band that are compared at once.
GROUP = 5000
#: MinHash values that two paragraphs have to share in one band.
BAND_VALUES = 3
#: A fragment starts where no word within this distance has a smaller hash.
REACH = 7
MIX = np.uint64(0x9E3779B97F4A7C15)
PIECES = (
    "doc_id long, paragraph boolean, place int, line int, start int, end int, words int, content long, "
    "bands array<long>, shingles array<int>"
)


def bands_needed(similarity: float, recall: float) -> int:
    """Bands that find a pair of this similarity at the recall asked for."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**BAND_VALUES))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * MIX
    x ^= x >> np.uint64(29)
    x *= MIX
    return x ^ (x >> np.uint64(32))


def _word_hashes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word from running sums of its bytes, alike wherever the word stands."""
    table = _mixed(np.arange(1, 257, dtype=np.uint64))
    values = table[letters]
    plain = np.append(np.uint64(0), np.cumsum(values))
    placed = np.append(np.uint64(0), np.cumsum(values * np.arange(len(letters), dtype=np.uint64)))
    total = plain[ends] - plain[starts]
    return _mixed((placed[ends] - placed[starts]) - total * starts.astype(np.uint64) + _mixed(total))


def _least_nearby(values: np.ndarray, reach: int) -> np.ndarray:
    """Where a value is the least within reach on both sides, the first one of equals."""
    if not len(values):
        return np.zeros(0, bool)
    padded = np.concatenate([np.full(reach, np.iinfo(np.uint64).max), values, np.full(reach, np.iinfo(np.uint64).max)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, 2 * reach + 1)
    return (values == windows.min(axis=1)) & (values < windows[:, :reach].min(axis=1))


def _steady_runs(shingles: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """First word of each run of one repeated word, and the word after it."""
    whole = max(0, len(owner) - SHINGLE_WORDS)
    same = (shingles[:whole] == shingles[1 : whole + 1]) & (owner[:whole] == owner[len(owner) - whole :])
    edges = np.diff(np.concatenate([[0], same, [0]]).astype(np.int8))
    ends = np.flatnonzero(edges < 0) + SHINGLE_WORDS
    return np.append(np.flatnonzero(edges > 0), ends[ends < len(owner)])


class Words:
    """Words of several texts with the hash of the shingle that starts at each."""

    def __init__(self, texts: list[bytes]):
        plain = b" ".join([*texts, b""])
        self.letters = np.frombuffer(plain.translate(FOLD), np.uint8)
        sizes = np.array([len(t) + 1 for t in texts])
        self.begins = np.cumsum(sizes) - sizes
        inside = np.concatenate([[False], self.letters != 32, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.owner = np.searchsorted(self.begins, self.starts, side="right") - 1
        breaks = np.cumsum(np.frombuffer(plain, np.uint8) == 10)[self.starts]
        self.new_line = np.ones(len(self.starts), bool)
        self.new_line[1:] = (np.diff(self.owner) > 0) | (np.diff(breaks) > 0)
        self.line = np.cumsum(self.new_line) - 1
        self.hashes = _word_hashes(self.letters, self.starts, self.ends)
        following = np.concatenate([self.hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
        self.pair = _mixed(self.hashes + np.uint64(3) * following[1 : len(self.hashes) + 1])
        self.shingles = np.zeros(len(self.hashes), np.uint64)
        for i in range(SHINGLE_WORDS):
            self.shingles = _mixed(self.shingles + following[i : i + len(self.hashes)])

    def fragments(self) -> np.ndarray:
        """First words of the fragments: a shared passage is cut alike in any surroundings."""
        begin = np.append(True, np.diff(self.owner) > 0)[: len(self.owner)] | _least_nearby(self.pair, REACH)
        begin[_steady_runs(self.shingles, self.owner)] = True
        return np.flatnonzero(begin)

    def pieces(self, cuts: np.ndarray, fewest: int, bands: int) -> pa.RecordBatch:
        """Pieces that start at the given words and have ``fewest`` words or more; with bands if there are any."""
        lasts = np.append(cuts[1:], len(self.starts))[: len(cuts)]
        kept = lasts - cuts >= max(fewest, SHINGLE_WORDS)
        place, cuts, lasts = np.flatnonzero(kept), cuts[kept], lasts[kept]
        counts = lasts - cuts - SHINGLE_WORDS + 1
        sums = np.append(np.uint64(0), np.cumsum(self.shingles))
        chars = np.append(0, np.cumsum((self.letters & 0xC0) != 0x80))
        text, line = self.owner[cuts], self.line[cuts]
        numbers = {
            "place": place,
            "line": np.where(line == self.line[lasts - 1], line, -1),
            "start": chars[self.starts[cuts]] - chars[self.begins[text]],
            "end": chars[self.ends[lasts - 1]] - chars[self.begins[text]],
            "words": lasts - cuts,
        }
        columns = {"doc_id": pa.array(text), "paragraph": pa.array(np.full(len(cuts), bands > 0))}
        columns |= {name: pa.array(values, pa.int32()) for name, values in numbers.items()}
        content = sums[cuts + counts] - sums[cuts]
        if len(cuts):
            # One word over and over is the same content, however often it stands there.
            spans, padded = np.stack([cuts, cuts + counts], axis=1).ravel(), np.append(self.shingles, np.uint64(0))
            least, most = (f.reduceat(padded, spans)[::2] for f in (np.minimum, np.maximum))
            content = np.where(least == most, least, content)
        columns["content"] = pa.array(content.view(np.int64))
        if bands and len(cuts):
            rows = np.repeat(cuts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            keys = pa.array(self._bands(cuts, counts, bands).ravel().view(np.int64))
            columns["bands"] = pa.ListArray.from_arrays(pa.array(np.arange(len(cuts) + 1) * bands, pa.int32()), keys)
            offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
            columns["shingles"] = pa.ListArray.from_arrays(offsets, pa.array(self.shingles[rows].astype(np.uint32).view(np.int32)))
        else:
            columns["bands"] = pa.nulls(len(cuts), pa.list_(pa.int64()))
            columns["shingles"] = pa.nulls(len(cuts), pa.list_(pa.int32()))
        return pa.RecordBatch.from_pydict(columns)

    def _bands(self, cuts: np.ndarray, counts: np.ndarray, bands: int) -> np.ndarray:
        spans = np.stack([cuts, cuts + counts], axis=1).ravel()
        padded = np.append(self.shingles, np.uint64(0))
        keys = []
        for band in range(bands):
            key = np.full(len(cuts), band, np.uint64)
            for value in range(BAND_VALUES):
                seed = _mixed(np.array([1 + band * BAND_VALUES + value], np.uint64))
                key = _mixed(key + np.minimum.reduceat(_mixed(padded ^ seed), spans)[::2])
            keys.append(key)
        return np.stack(keys, axis=1)


def _cut(bands: int, fewest_words: int, size: int = 1 << 20):
    def tables(docs: pa.Array, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        words = Words(texts)
        for cuts, fewest, count in ((words.fragments(), SHINGLE_WORDS, 0), (np.flatnonzero(words.new_line), fewest_words, bands)):
            found = words.pieces(cuts, fewest, count)
            yield found.set_column(0, "doc_id", docs.take(found.column(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, texts, total = 0, [], 0
            for text in batch.column(1):
                texts.append(text.as_py() or b"")
                total += len(texts[-1])
                if total >= size:
                    yield from tables(batch.column(0).slice(at, len(texts)), texts)
                    at, texts, total = at + len(texts), [], 0
            if texts:
                yield from tables(batch.column(0).slice(at), texts)

    return run


def _leader_links(members: list[tuple[int, frozenset[int]]], similarity: float) -> Iterator[tuple[int, int]]:
    """Links that join all contents of a group that are alike, directly or through others.

    A content that is like no leader becomes one, and is linked to itself. Each content is
    compared with all leaders, by what they share, so near copies cost one comparison
    each. Contents that follow different leaders are then compared with each other.
    """
    holders: dict[int, list[int]] = {}
    leaders: list[int] = []

    def alike(shingles: frozenset[int]) -> list[int]:
        shared = Counter(chain.from_iterable(holders.get(x, ()) for x in shingles))
        return [k for k, n in shared.items() if n >= similarity * (len(shingles) + len(members[leaders[k]][1]) - n)]

    for number, (_, shingles) in enumerate(members):
        if not alike(shingles):
            for x in shingles:
                holders.setdefault(x, []).append(len(leaders))
            leaders.append(number)
    classes = Classes(len(leaders))
    followers, leading = [], set(leaders)
    for number, (content, shingles) in enumerate(members):
        found = alike(shingles)
        yield from ((members[leaders[k]][0], content) for k in found)
        for k in found[1:]:
            classes.join(found[0], k)
        if number not in leading:
            followers.append((found[0], content, shingles))
    if len({classes.root(k) for k, _, _ in followers}) > 1:
        yield from _follower_links(followers, classes, similarity)


class Classes:
    """Numbers that are joined step by step."""

    def __init__(self, count: int):
        self.above = list(range(count))

    def root(self, k: int) -> int:
        while self.above[k] != k:
            self.above[k] = k = self.above[self.above[k]]
        return k

    def join(self, a: int, b: int) -> None:
        self.above[self.root(a)] = self.root(b)


def _follower_links(followers: list[tuple[int, int, frozenset[int]]], classes: Classes, similarity: float) -> Iterator[tuple[int, int]]:
    """Links between contents whose leaders are not joined yet.

    Two contents that are alike share one of their rarest shingles, as many of them as
    they may differ in and one more; only those that do are compared.
    """
    counts = Counter(chain.from_iterable(shingles for _, _, shingles in followers))
    holders: dict[int, dict[int, list[tuple[int, frozenset[int]]]]] = {}
    for leader, content, shingles in followers:
        most = len(shingles) - math.ceil(similarity * len(shingles) - 1e-9) + 1
        rarest = sorted(shingles, key=lambda x: (counts[x], x))[:most]
        met = set()
        for x in rarest:
            for other, held in holders.get(x, {}).items():
                if classes.root(other) == classes.root(leader):
                    continue
                for known, theirs in held:
                    if known in met:
                        continue
                    met.add(known)
                    n = len(shingles & theirs)
                    if n >= similarity * (len(shingles) + len(theirs) - n):
                        classes.join(other, leader)
                        yield known, content
                        break
        for x in rarest:
            holders.setdefault(x, {}).setdefault(leader, []).append((content, shingles))


def _compare(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, members = None, []
        for batch in batches:
            found = []
            for *key, content, shingles in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if key != group:
                    found += [(group[0], *link) for link in _leader_links(members, similarity)] if group else []
                    group, members = key, []
                members.append((content, frozenset(shingles)))
            yield _linked(found)
        if group:
            yield _linked([(group[0], *link) for link in _leader_links(members, similarity)])

    return run


def _linked(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["band", "a", "b"])


def _alike(paragraphs: DataFrame, similarity: float) -> DataFrame:
    """Links that join all contents that share a band and whose shingles are similar enough.

    Large bands are first dealt to groups of about GROUP contents, whose leaders then
    meet. What is still apart after that is compared across the groups.
    """
    banded = paragraphs.select(F.explode("bands").alias("band"), "content").distinct()
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    sizes = bounded_broadcast(checkpointed(sizes), MOST_BROADCAST)
    members = checkpointed(banded.join(sizes, "band"))
    wanted = bounded_broadcast(checkpointed(members.select("content").distinct()), MOST_BROADCAST)
    sets = paragraphs.select("content", "shingles").join(wanted, "content", "left_semi")
    sets = checkpointed(sets.groupBy("content").agg(F.min("shingles").alias("shingles")))

    def compared(rows: DataFrame) -> DataFrame:
        rows = rows.join(sets, "content").select("band", "part", "content", "shingles")
        rows = rows.repartition("band", "part").sortWithinPartitions("band", "part", "content")
        return checkpointed(rows.mapInArrow(_compare(similarity), "band long, a long, b long"))

    links = compared(members.withColumn("part", _part("size")))
    large = members.where(F.col("size") > GROUP)
    if not large.isEmpty():
        leaders = links.where("a = b").join(large.select("band").distinct(), "band", "left_semi").select("band", F.col("a").alias("content"))
        leaders = leaders.join(leaders.groupBy("band").agg(F.count(F.lit(1)).alias("size")), "band")
        links = links.unionByName(compared(leaders.withColumn("part", _part("size"))))
        links = links.unionByName(compared(_still_apart(large, links.select("a", "b"))))
    return links.where("a != b").select("a", "b").distinct()


def _part(size: str) -> Column:
    """One of the groups of about GROUP contents that so many are dealt to."""
    return F.pmod(F.xxhash64("content"), F.ceil(F.col(size) / GROUP))


def _still_apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """Groups in which any two contents of a band meet that no chain of links joins.

    The largest class of a band is dealt out once for each group of the others, which
    meet every part of the band. A band that is one class needs no group.
    """
    roots = connected_components(links)
    rows = members.join(roots, F.col("content") == F.col("node"), "left").select("band", "content", "size", F.coalesce("root", "content").alias("root"))
    classes = rows.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = classes.groupBy("band").agg(F.max(F.struct("n", "root")).alias("largest"))
    rows = rows.join(largest, "band").withColumn("others", F.col("size") - F.col("largest.n")).where("others > 0")

    def each(size: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(size) / GROUP) - 1))

    every = rows.select("band", "content", _part("size").alias("part"), each("others").alias("other"))
    others = rows.where("root != largest.root").select("band", "content", each("size").alias("part"), _part("others").alias("other"))
    return every.unionByName(others).distinct().select("band", "content", F.struct("part", "other").alias("part"))


def _repeated(pieces: DataFrame, links: DataFrame | None) -> DataFrame:
    """Pieces whose content, or one linked to it, stands in several documents, with their group and its first document."""
    classes = pieces.groupBy("content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    if links is None:
        groups = classes.where("last > first").select("content", F.col("content").alias("root"), F.col("first").alias("keeper"))
    else:
        roots = connected_components(links)
        classes = classes.join(roots, classes["content"] == roots["node"], "left").where("last > first OR root IS NOT NULL")
        classes = checkpointed(classes.select("content", "first", "last", F.coalesce("root", "content").alias("root")))
        keepers = classes.groupBy("root").agg(F.min("first").alias("keeper"), F.max("last").alias("last")).where("last > keeper")
        groups = classes.join(keepers, "root").select("content", "root", "keeper")
    return pieces.join(checkpointed(groups), "content")


def _passages(repeated: DataFrame) -> DataFrame:
    """Neighbouring repeated pieces as one passage. Each group keeps its first piece, by doc_id and place."""
    run = F.col("place") - F.row_number().over(Window.partitionBy("doc_id").orderBy("place"))
    nth = F.row_number().over(Window.partitionBy("doc_id", "root").orderBy("place"))
    stays = (F.col("doc_id") == F.col("keeper")) & (F.col("nth") == 1)
    spans = repeated.withColumns({"run": run, "nth": nth}).groupBy("doc_id", "run").agg(
        F.min("start").cast("long").alias("start"),
        F.max("end").cast("long").alias("end"),
        F.sum("words").alias("words"),
        F.sum(F.when(stays, 0).otherwise(F.col("words"))).alias("removable"),
        F.min("keeper").alias("component_id"),
    )
    return spans.drop("run")


def repeated_passages(docs: DataFrame, similarity: float = 0.8, recall: float = 0.95, fewest_words: int = 25) -> DataFrame:
    """Passages of at least ``fewest_words`` words that stand in more than one document.

    Reads ``doc_id`` and ``text``. Paragraphs, which are lines, are linked when their
    five-word shingles have a Jaccard similarity of ``similarity`` or more; ``recall`` is
    the share of such pairs that the bands must bring together. Elsewhere, passages
    are found that documents share word for word. Each group keeps its first place, by
    doc_id, and the others may be removed.

    Returns one row per passage, which joins neighbouring repeated pieces: doc_id,
    start and end (code points), words, the number of words to remove, and component_id,
    the smallest doc_id that holds part of it. Texts without such a passage, null and
    empty ones among them, have no row. Rows with one id are one document, and rows
    without an id are left out, since no passage could be assigned to them.
    """
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    pieces = written(rows.mapInArrow(_cut(bands_needed(similarity, recall), fewest_words), PIECES), "paragraphs")
    keyed = ["doc_id", "place", "line", "start", "end", "words", "content"]
    paragraphs = pieces.where("paragraph")
    lines = checkpointed(_repeated(paragraphs.select(*keyed), _alike(paragraphs, similarity)))
    # A fragment within a repeated paragraph adds nothing to it.
    fragments = _repeated(pieces.where("NOT paragraph").select(*keyed), None)
    others = fragments.join(lines.select("doc_id", "line").distinct(), ["doc_id", "line"], "left_anti")
    return _passages(lines).unionByName(_passages(others).where(F.col("words") >= fewest_words))


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passage that documents share."""
    return repeated_passages(read_table(spark, base_dir, "documents"))
