"""Removal of byte strings that an earlier document holds too, by suffix arrays of the places where texts may agree.

1. Texts are dealt to chunks. In each, some places are picked by content alone, so
   that every string of the full length holds one: its anchor.
2. Hashes of the anchors go to buckets, which answer which of them several documents hold.
3. The surroundings of the shared anchors go to buckets. Suffix arrays of those with the
   same anchor show which strings stand in a document with a smaller id.
4. The answers return to the chunks, where they are applied to the texts.

All four steps exchange packed arrays, a row for each chunk and bucket that have to talk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .suffix_groups import SuffixGroups, ranges
from .tables import read_table

CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
#: Surroundings of an anchor that are sorted together; larger sets are split by more of their content.
SET_TEXTS = 64
#: An anchor in more documents sends each string by itself, so that no bucket gets all of them.
COMMON_ANCHOR = 20_000
LETTERS_AT_ONCE = 400_000
#: Marks places beyond a text; no UTF-8 text holds this byte.
OUTSIDE = 255
MIX = np.uint64(0x9E3779B97F4A7C15)
PRINTS = "chunk long, bucket long, prints binary, holders binary"
SHARED = "chunk long, bucket long, shared binary"
PLACES = "chunk long, bucket long, alone long, rows binary, owners binary, numbers binary, places binary"
DECIDED = "chunk long, numbers binary, removed binary, places binary"
KEPT = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
#: Where a row lies in its chunk (counted from the one before), its number (likewise), whether an
#: earlier document of the chunk has the same row, and the first and last string of the row.
PLACE = np.dtype([("place", np.int32), ("number", np.int32), ("later", bool), ("low", np.uint16), ("high", np.uint16)])


def _batch(schema: str, columns: list) -> pa.Table:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.table({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(fields, columns, strict=True)})


def _joined(column: pa.ChunkedArray, kind: np.dtype | type) -> tuple[np.ndarray, np.ndarray]:
    """All packed values of a column, and the number of them in each row."""
    parts = [np.frombuffer(v.as_buffer(), kind) if v.is_valid else np.zeros(0, kind) for v in column]
    return np.concatenate(parts) if parts else np.zeros(0, kind), np.array([len(p) for p in parts], np.int64)


def _sliding(values: np.ndarray, width: int, least_or_most: np.ufunc) -> np.ndarray:
    """The least or most of each ``width`` neighbouring values."""
    done, out = 1, values
    while 2 * done <= width:
        out = least_or_most(out[:-done], out[done:])
        done *= 2
    rest = width - done
    return least_or_most(out[: len(out) - rest], out[rest:]) if rest else out


def _hashes(letters: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from each place on."""

    def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        out = left * np.uint64(0xD6E8FEB86659FD93)
        out += right
        out ^= out >> np.uint64(32)
        out *= MIX
        return out

    done, out = 1, (letters.astype(np.uint64) + np.uint64(1)) * MIX
    while 2 * done <= width:
        out = mixed(out[:-done], out[done:])
        done *= 2
    rest = width - done
    return mixed(out[: len(out) - rest], out[rest:]) if rest else out


def _distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place of each distinct row, and the number of its distinct row for each row."""
    whole = np.ascontiguousarray(rows).view(np.dtype((np.void, rows.shape[1]))).ravel()
    _, first, number = np.unique(whole, return_index=True, return_inverse=True)
    return first, number


class _Texts:
    """Texts of a chunk in the order of their ids, laid end to end."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = table["doc_id"].to_numpy()
        texts = [t.as_buffer() for t in table["text"]]
        sizes = np.array([len(t) for t in texts], np.int64)
        self.letters = np.frombuffer(b"".join(texts), np.uint8)
        self.stops = np.cumsum(sizes)
        self.starts = self.stops - sizes


class _Chunk(_Texts):
    """Texts with their anchors."""

    def __init__(self, table: pa.Table, length: int, buckets: int):
        super().__init__(table)
        self.length = length
        self.spread = length // 2
        self.anchors = np.zeros(0, np.int64)
        if len(self.letters) >= length:
            hashes = _hashes(self.letters, length - self.spread)
            self._pick(hashes)
            self.hashes = hashes[self.anchors]
        else:
            self.hashes = np.zeros(0, np.uint64)
        self.owner = np.searchsorted(self.stops, self.anchors, side="right")
        bucket = self.hashes % np.uint64(buckets)
        self.keys, self.key = np.unique(bucket << np.uint64(32) | self.hashes >> np.uint64(32), return_inverse=True)

    def _pick(self, hashes: np.ndarray) -> None:
        """Take each place whose hash is the least of a string that lies within one text."""
        least = _sliding(hashes, self.spread + 1, np.minimum)
        whole = np.zeros(len(least) + 1, np.int32)
        fits = self.stops - self.starts >= self.length
        np.add.at(whole, self.starts[fits], 1)
        np.add.at(whole, self.stops[fits] - self.length + 1, -1)
        least[np.cumsum(whole[:-1]) == 0] = 0
        beside = np.zeros(self.spread, np.uint64)
        most = _sliding(np.concatenate([beside, least, beside]), self.spread + 1, np.maximum)
        self.anchors = np.flatnonzero((most == hashes) & (most > 0))

    def own_strings(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last start of the strings whose anchor is the given one: the first of their least hashes."""
        place, value, owner = self.anchors[members], self.hashes[members], self.owner[members]
        first = np.maximum(place - self.spread, self.starts[owner])
        last = np.minimum(place, self.stops[owner] - self.length)
        beyond = np.iinfo(np.int64).max // 2
        anchors = np.concatenate([[-beyond], self.anchors, [beyond]])
        hashes = np.concatenate([self.hashes[:1], self.hashes, self.hashes[:1]])
        for side in (-1, 1):
            step = 0
            near = np.arange(len(members))
            while len(near):
                step += side
                other = np.clip(members[near] + 1 + step, 0, len(anchors) - 1)
                close = np.abs(anchors[other] - place[near]) <= self.spread
                near, other = near[close], other[close]
                if side < 0:
                    before = hashes[other] <= value[near]
                    first[near[before]] = np.maximum(first[near[before]], anchors[other[before]] + 1)
                else:
                    less = hashes[other] < value[near]
                    last[near[less]] = np.minimum(last[near[less]], anchors[other[less]] - self.spread - 1)
        return first, last

    def holders(self) -> np.ndarray:
        """Number of documents that hold each key, up to 255."""
        ids = self.ids[self.owner]
        order = np.argsort(self.key, kind="stable")
        key, ids = self.key[order], ids[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])
        return np.minimum(np.bincount(key[new], minlength=len(self.keys)), 255).astype(np.uint8)

    def by_bucket(self) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of the keys, and where each one's keys start."""
        return np.unique(self.keys >> np.uint64(32), return_index=True)


def _split(column: np.ndarray, starts: np.ndarray) -> list[bytes]:
    return [part.tobytes() for part in np.split(column, starts[1:])]


def _send_prints(length: int, buckets: int):
    def run(table: pa.Table) -> pa.Table:
        chunk = _Chunk(table, length, buckets)
        names, starts = chunk.by_bucket()
        if not len(names):
            return _batch(PRINTS, [[], [], [], []])
        prints = chunk.keys.astype(np.uint32)
        number = np.full(len(names), table["chunk"][0].as_py())
        return _batch(
            PRINTS, [number, names.astype(np.int64), _split(prints, starts), _split(chunk.holders(), starts)]
        )

    return run


def _answer_shared(table: pa.Table) -> pa.Table:
    """For each print 0, or 1 if several documents hold it, or 2 if very many do."""
    prints, sizes = _joined(table["prints"], np.uint32)
    holders, _ = _joined(table["holders"], np.uint8)
    _, number = np.unique(prints, return_inverse=True)
    total = np.bincount(number, holders)[number]
    shared = (total > 1).astype(np.uint8) + (total > COMMON_ANCHOR)
    return _batch(
        SHARED, [table["chunk"], table["bucket"], _split(shared.astype(np.uint8), np.cumsum(sizes) - sizes)]
    )


def _send_places(length: int, buckets: int):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not texts.num_rows or not answers.num_rows:
            return _batch(PLACES, [[]] * 7)
        chunk = _Chunk(texts, length, buckets)
        shared = _joined(answers.sort_by("bucket")["shared"], np.uint8)[0][chunk.key]
        first, last = chunk.own_strings(np.arange(len(shared)))
        together = (shared == 1) & (first <= last)
        places, owner = chunk.anchors[together], chunk.owner[together]
        lone = (shared == 2) & (first <= last)
        lone = ranges(first[lone], last[lone] + 1)
        first, last = first[together], last[together]
        if not len(places) + len(lone):
            return _batch(PLACES, [[]] * 7)
        # A string of its own stands at the start of its row.
        alone = np.repeat([False, True], [len(places), len(lone)])
        places = np.concatenate([places, lone + chunk.spread])
        owner = np.concatenate([owner, np.searchsorted(chunk.stops, lone, side="right")])
        first, last = np.concatenate([first, lone]), np.concatenate([last, lone])
        order = np.lexsort((places, owner))
        places, owner, first, last, alone = places[order], owner[order], first[order], last[order], alone[order]
        rows = np.empty((len(places), chunk.spread + length), np.uint8)
        for at in range(0, len(places), 50_000):
            part = slice(at, at + 50_000)
            beside = places[part, None] + np.arange(-chunk.spread, length)
            inside = (beside >= first[part, None]) & (beside < last[part, None] + length)
            rows[part] = np.where(inside, chunk.letters[np.where(inside, beside, 0)], np.uint8(OUTSIDE))
        found = np.empty(len(places), PLACE)
        found["low"], found["high"] = first - places + chunk.spread, last - places + chunk.spread
        first, number = _distinct(rows)
        # Numbers rise with the places where their rows appear first.
        by_place = np.argsort(first)
        first, number = first[by_place], np.argsort(by_place)[number]
        ids = chunk.ids[owner]
        found["place"], found["number"] = np.diff(places, prepend=0), np.diff(number, prepend=0)
        found["later"] = ids > ids[first][number]
        key = np.where(
            alone[first],
            _row_hashes(rows[first][:, :length]),
            _row_hashes(rows[first][:, chunk.spread : length]),
        )
        bucket = (key % np.uint64(buckets)).astype(np.int64)
        target = bucket * 2 + alone[first]
        by_bucket = np.argsort(target, kind="stable")
        names, starts = np.unique(target[by_bucket], return_index=True)
        own = texts["chunk"][0].as_py()
        first = first[by_bucket]
        columns = [
            [own] * len(names) + [own],
            [*(names // 2).tolist(), own % buckets],
            [*(names % 2).tolist(), 0],
            [*_split(rows[first], starts), None],
            [*_split(ids[first], starts), None],
            [*_split(by_bucket.astype(np.int32), starts), None],
            [None] * len(names) + [found.tobytes()],
        ]
        return _batch(PLACES, columns)

    return run


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    out = np.zeros(len(rows), np.uint64)
    for column in range(rows.shape[1]):
        out = (out ^ rows[:, column]) * MIX
        out ^= out >> np.uint64(29)
    return out


def _least_owners(texts: np.ndarray, sets: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each text and start the least owner of the string of this length there, among the texts of its set.

    Texts are rows that end at OUTSIDE bytes, and sets do not fall.
    """
    real = np.column_stack([texts != OUTSIDE, np.ones(len(texts), bool)])
    letters = np.column_stack([texts.astype(np.int16) + 1, np.zeros(len(texts), np.int16)])[real]
    row, column = np.nonzero(real)
    letters = np.append(np.int16(0), letters)
    row, column = np.append(0, row), np.append(0, column)
    order = SuffixGroups(letters, sets[row]).order
    stops = np.cumsum(real.sum(axis=1))
    order = order[(column[order] <= texts.shape[1] - length) & (order + length <= stops[row[order]])]
    # Columns count from the row's start, so rows that begin OUTSIDE keep their places.
    least = np.repeat(owners[:, None], texts.shape[1] - length + 1, axis=1)
    if len(order):
        strings = np.lib.stride_tricks.sliding_window_view(letters.astype(np.uint8), length)[order]
        new = np.ones(len(order), bool)
        new[1:] = (strings[1:] != strings[:-1]).any(axis=1) | (sets[row[order[1:]]] != sets[row[order[:-1]]])
        firsts = np.flatnonzero(new)
        lowest = np.minimum.reduceat(owners[row[order]], firsts)
        least[row[order], column[order]] = np.repeat(lowest, np.diff(np.append(firsts, len(order))))
    return least


def strings_held_before(rows: np.ndarray, owners: np.ndarray, alone: np.ndarray, length: int) -> np.ndarray:
    """Which strings of each row a row with a smaller owner holds too, at a place that lies alike to their anchor.

    Rows whose anchors differ are not compared. ``alone`` marks rows with one string, at their start.
    """
    spread = rows.shape[1] - length
    held = np.zeros((len(rows), spread + 1), bool)
    todo = [(np.flatnonzero(~alone), 0, spread), (np.flatnonzero(alone), 0, 0)]
    while todo:
        members, low, high = todo.pop()
        if not len(members):
            continue
        part = rows[members, low : high + length]
        first, number = _distinct(part)
        least = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(least, number, owners[members])
        texts = part[first]
        # All strings of these rows hold the columns from the last start to the first stop.
        _, sets = _distinct(texts[:, high - low : length])
        size = np.bincount(sets)[sets]
        large = (size > SET_TEXTS) & (low < high)
        if large.any():
            middle = (low + high) // 2
            split = members[large[number]]
            todo += [(split, low, middle), (split, middle + 1, high)]
        before = np.repeat(least[:, None], high - low + 1, axis=1)
        compared = np.flatnonzero((size > 1) & ~large)
        compared = compared[np.argsort(sets[compared], kind="stable")]
        turn = np.arange(len(compared)) * part.shape[1] // LETTERS_AT_ONCE
        # A set is sorted whole: with its first text.
        starts = np.flatnonzero(np.append(True, sets[compared][1:] != sets[compared][:-1])) if len(compared) else []
        turn = np.repeat(turn[starts], np.diff(np.append(starts, len(compared)))) if len(compared) else turn
        for now in np.split(compared, np.flatnonzero(np.diff(turn)) + 1):
            if len(now):
                before[now] = _least_owners(texts[now], sets[now], least[now], length)
        whole = (part[:, : high - low + 1] != OUTSIDE) & (part[:, length - 1 :] != OUTSIDE)
        keep = ~large[number]
        held[members[keep], low : high + 1] = ((owners[members][:, None] > before[number]) & whole)[keep]
    return held


def _decide(length: int):
    def run(table: pa.Table) -> pa.Table:
        owners, sizes = _joined(table["owners"], np.int64)
        rows = _joined(table["rows"], np.uint8)[0].reshape(len(owners), -1)
        if len(owners):
            spread = rows.shape[1] - length
            alone = np.repeat(table["alone"].to_numpy(), sizes) == 1
            held = strings_held_before(rows, owners, alone, length)
        else:
            held, spread = np.zeros((0, 1), bool), 0
        packed = np.packbits(held, axis=1)
        starts = np.cumsum(sizes) - sizes
        return _batch(DECIDED, [table["chunk"], table["numbers"], _split(packed, starts), table["places"]])

    return run


def _apply(length: int):
    spread = length // 2

    def run(texts: pa.Table, decided: pa.Table) -> pa.Table:
        own = _Texts(texts)
        letters, starts, stops = own.letters, own.starts, own.stops
        found = _joined(decided["places"], PLACE)[0]
        place, ordinal = np.cumsum(found["place"], dtype=np.int64), np.cumsum(found["number"], dtype=np.int64)
        steps = np.zeros(len(letters) + 1, np.int32)
        if len(found):
            numbers, _ = _joined(decided["numbers"], np.int32)
            packed = _joined(decided["removed"], np.uint8)[0].reshape(len(numbers), -1)
            held = np.zeros((len(numbers), spread + 1), bool)
            held[numbers] = np.unpackbits(packed, axis=1, count=spread + 1).astype(bool)
            column = np.arange(spread + 1)
            whole = (column >= found["low"][:, None]) & (column <= found["high"][:, None])
            gone = whole & (held[ordinal] | found["later"][:, None])
            begins = np.zeros(len(letters), bool)
            begins[(place[:, None] + column - spread)[gone]] = True
            steps[:-1] += begins
            steps[length:] -= begins[: len(letters) - length + 1]
        covered = np.cumsum(steps[:-1]) > 0
        rows, kept = [], []
        for start, stop in zip(starts, stops, strict=True):
            gone = covered[start:stop]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).tolist()
            rows.append([dict(start=a, end=b) for a, b in zip(edges[::2], edges[1::2], strict=True)])
            kept.append(letters[start:stop][~gone].tobytes())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = {"doc_id": pa.array(own.ids), "n_bytes": pa.array(stops - starts), "removed": pa.array(rows, kind)}
        return pa.table({**columns, "kept": pa.array(kept, pa.binary())})

    return run


def without_earlier_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes that also starts in a document with a smaller id.

    Reads ``doc_id`` and ``text``; other columns are ignored. Strings are judged on the
    texts as given, may overlap, and never cross documents.

    Returns one row per input row, repeated ones too: doc_id, n_bytes, removed (start and
    end of each removed stretch, in bytes) and kept, the other bytes. Null texts count as
    empty. Rows that share an id are no earlier than each other. A row without an id stays
    whole and takes nothing from others.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    named = rows.where("doc_id IS NOT NULL")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, buckets = 1 + total // CHUNK_BYTES, 1 + total // BUCKET_BYTES
    texts = named.select(F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"), "doc_id", "text")
    prints = texts.groupBy("chunk").applyInArrow(_send_prints(length, buckets), PRINTS)
    shared = prints.groupBy("bucket").applyInArrow(_answer_shared, SHARED)
    places = texts.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(_send_places(length, buckets), PLACES)
    decided = places.groupBy("bucket").applyInArrow(_decide(length), DECIDED)
    kept = texts.groupBy("chunk").cogroup(decided.groupBy("chunk")).applyInArrow(_apply(length), KEPT)
    none = F.array().cast("array<struct<start: long, end: long>>")
    unnamed = rows.where("doc_id IS NULL").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("removed"), F.col("text").alias("kept")
    )
    return kept.unionByName(unnamed)


def document_remainders(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    found = without_earlier_strings(read_table(spark, base_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
