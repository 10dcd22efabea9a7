"""Benchmark passages inside training documents, by the q-gram lemma and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from .tables import read_table

#: Characters shared at a time. Eight bytes compare as one 64-bit number.
Q = 8
#: Items cut into passages of this many bytes or up to twice as many.
PASSAGE = 80
#: Passages of the shorter size also start every so many bytes: a quote of PASSAGE + STEP bytes holds a whole one.
STEP = 32
#: Zero bytes between texts, more than twice the edits that any passage may have.
GAP = b"\0" * 64
MATCHES = "doc_id long, item_id long, start long, end long, edits long"
#: Items under this many bytes must stand word for word, since phrases that short also occur within others.
SHORT = 32
#: A-Z in lower case and white space as a blank.
FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))


def _grams(text: bytes) -> np.ndarray:
    return np.ndarray((max(0, len(text) - Q + 1),), "<u8", text.ljust(Q), 0, (1,)).copy()


def _slots(grams: np.ndarray, bits: int) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


@dataclass
class PassageIndex:
    """Where each q-gram stands in the passages, and how many edits and shared q-grams each passage needs."""

    items: np.ndarray
    passages: list[bytes]
    offsets: np.ndarray
    edits: np.ndarray
    shared: np.ndarray
    grams: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    known: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[int, str]], edit_share: float, shortest: int) -> PassageIndex:
        owners, passages, offsets, before = [], [], [], 0
        for item, text in items:
            folded = b" ".join((text or "").encode().translate(FOLD).split())
            if len(folded) >= shortest:
                ends = np.linspace(0, len(folded), max(1, len(folded) // PASSAGE) + 1).astype(int)
                rest = max(0, len(folded) - PASSAGE)
                begins = np.linspace(0, rest, -(-rest // STEP) + 1).astype(int)
                spans = sorted({*zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True), *((b, min(b + PASSAGE, len(folded))) for b in begins.tolist())})
                passages += [folded[a:b] for a, b in spans]
                owners += [item] * len(spans)
                offsets += [before + a for a, _ in spans]
                before += len(folded)
        lengths = np.array([len(p) for p in passages], np.int64)
        edits = np.minimum(lengths * edit_share, (lengths - Q) // Q).astype(np.int64)
        edits[lengths < SHORT] = 0
        all_grams = [_grams(p) for p in passages] or [np.zeros(0, np.uint64)]
        flat = np.concatenate(all_grams)
        owner = np.repeat(np.arange(len(passages)), lengths - Q + 1)
        place = np.concatenate([np.arange(len(g)) for g in all_grams])
        order = np.argsort(flat, kind="stable")
        grams, starts = np.unique(flat[order], return_index=True)
        known = np.zeros(1 << max(10, int(len(grams)).bit_length() + 4), bool)
        known[_slots(grams, len(known).bit_length() - 1)] = True
        return cls(np.array(owners, np.int64), passages, np.array(offsets, np.int64), edits, lengths - Q + 1 - Q * edits, grams, np.append(starts, len(flat)), owner[order], place[order], known)

    def regions(self, text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Passages and diagonals of the bands that share enough q-grams for an alignment within the budget.

        An alignment with e edits stays within e neighbouring diagonals. Bands are
        twice that wide and overlap by half, so one of them holds all its q-grams.
        """
        grams = _grams(text)
        at = np.flatnonzero(self.known[_slots(grams, len(self.known).bit_length() - 1)])
        found = np.searchsorted(self.grams, grams[at])
        found[found == len(self.grams)] = 0
        real = self.grams[found] == grams[at]
        at, found = at[real], found[real]
        counts = self.starts[found + 1] - self.starts[found]
        postings = np.repeat(self.starts[found] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        owners = self.owners[postings]
        diagonals = np.repeat(at, counts) - self.places[postings] + 2 * PASSAGE
        half = int(self.edits.max()) + 1
        span = (len(text) + 4 * PASSAGE) // half + 3
        near = []
        for shift in (0, half):
            bands, count = np.unique(owners * span + (diagonals + shift) // (2 * half) * 2 + (shift > 0), return_counts=True)
            near.append(bands[count >= self.shared[bands // span]])
        bands = np.unique(np.concatenate(near))
        return bands // span, bands % span // 2 * 2 * half - bands % 2 * half - 2 * PASSAGE, 2 * half

    def aligned(self, text: np.ndarray, wanted: list[bytes], diagonals: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
        """Fewest edits of each passage against the text around its band, and where that alignment lies."""
        slack = int(self.edits.max())
        offsets = np.arange(width + 2 * slack + 1)
        lengths = np.array([len(w) for w in wanted])
        passages = np.zeros((len(wanted), lengths.max()), np.uint8)
        for row, passage in enumerate(wanted):
            passages[row, : lengths[row]] = np.frombuffer(passage, np.uint8)
        first = diagonals - slack
        # Cost and start of the best alignment in one number, compared by cost first.
        step = 1 << 24
        best = np.broadcast_to(offsets, (len(wanted), len(offsets))).astype(np.int64)
        edits, ends, starts = (np.zeros(len(wanted), np.int64) for _ in range(3))
        for i in range(passages.shape[1]):
            there = np.clip(first[:, None] + i + offsets, 0, len(text) - 1)
            across = best + step * (text[there] != passages[:, i, None])
            across[:, :-1] = np.minimum(across[:, :-1], best[:, 1:] + step)
            best = np.minimum.accumulate(across - step * offsets, axis=1) + step * offsets
            done = np.flatnonzero(lengths == i + 1)
            if len(done):
                last = best[done].argmin(axis=1)
                value = best[done, last]
                edits[done], starts[done], ends[done] = value // step, first[done] + value % step, first[done] + i + 1 + last
        return edits, starts, ends

    def stretches(self, hits: dict[int, tuple[int, int, int]]) -> list[list]:
        """Parts of an item that overlapping passages match in one place: bytes, diagonals from and to, edits if known."""
        joined: list[list] = []
        begin = end = last = 0
        for owner, (edits, start, _) in sorted(hits.items()):
            passage, offset = self.passages[owner], int(self.offsets[owner])
            if joined and offset < end and abs(start - offset - last) <= self.edits.max():
                part = joined[-1]
                part[0] += passage[end - offset :]
                same = part[3] == edits == 0 and start - offset == last
                part[1:] = min(part[1], start - offset + begin), max(part[2], start - offset + begin), 0 if same else None
            else:
                begin, end = offset, 0
                joined.append([passage, start, start, edits])
            end, last = max(end, offset + len(passage)), start - offset
        return joined

    def matches(self, texts: list[bytes]) -> list[tuple[int, int, int, int, int]]:
        """(text, item, start, end, edits) for each text and item that share a passage, as byte offsets."""
        if not self.passages:
            return []
        letters = np.frombuffer(GAP.join([b"", *(t.translate(FOLD) for t in texts), b""]), np.uint8)
        # White space of any length counts as one blank; ``kept`` leads back to the text as it stands.
        blank = letters == 32
        blank[1:] &= blank[:-1]
        blank[0] = False
        kept = np.flatnonzero(~blank)
        letters = letters[kept]
        owners, diagonals, width = self.regions(letters.tobytes())
        sizes = np.array([len(t) + len(GAP) for t in texts])
        origins = np.cumsum(sizes) - sizes + len(GAP)
        begins, stops = np.searchsorted(kept, origins), np.searchsorted(kept, origins + sizes - len(GAP))
        found: dict[tuple[int, int], dict[int, tuple[int, int, int]]] = {}
        for at in range(0, len(owners), 1024):
            part = owners[at : at + 1024]
            results = self.aligned(letters, [self.passages[o] for o in part], diagonals[at : at + 1024], width)
            for owner, edits, start, end in zip(part.tolist(), *(r.tolist() for r in results), strict=True):
                if edits <= self.edits[owner] and (end - start >= SHORT or _whole_words(letters, start, end)):
                    text = int(np.searchsorted(begins, (start + end) // 2, side="right")) - 1
                    low, high = int(begins[text]), int(stops[text])
                    hit = (edits, max(start, low), min(end, high))
                    passages = found.setdefault((text, int(self.items[owner])), {})
                    passages[owner] = min(passages.get(owner, hit), hit)
        # Passages overlap, so the edits of what they match together are counted anew.
        total = dict.fromkeys(found, 0)
        parts = [(key, *part) for key, hits in found.items() for part in self.stretches(hits)]
        for key, *_, edits in parts:
            total[key] += edits or 0
        parts = sorted((p for p in parts if p[-1] is None), key=lambda p: len(p[1]))
        for at in range(0, len(parts), 256):
            keys, wanted, lows, highs, _ = zip(*parts[at : at + 256], strict=True)
            width = max(high - low for low, high in zip(lows, highs, strict=True))
            for key, edits in zip(keys, self.aligned(letters, wanted, np.array(lows), width)[0].tolist(), strict=True):
                total[key] += edits
        out = []
        for (text, item), hits in sorted(found.items()):
            first, last = min(h[1] for h in hits.values()), max(h[2] for h in hits.values()) - 1
            out.append((text, item, int(kept[first] - origins[text]), int(kept[last] + 1 - origins[text]), total[text, item]))
        return out


def _whole_words(letters: np.ndarray, start: int, end: int) -> bool:
    """No letter or digit continues the stretch on either side."""
    beside = bytes((int(letters[start - 1]), int(letters[end])))
    return not any(c > 127 or chr(c).isalnum() for c in beside)


def passage_indexes(benchmark: DataFrame, edit_share: float = 0.07, shortest: int = Q, block_chars: int = 1 << 22) -> list[PassageIndex]:
    """Index the benchmark's texts in blocks of bounded size, each small enough for every task to hold."""
    texts = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // block_chars + 1
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    return [
        PassageIndex.build(sorted(map(tuple, texts.where(block == b).collect()), key=repr), edit_share, shortest)
        for b in range(blocks)
    ]


def _groups(texts: Iterator[bytes], size: int = 1 << 20) -> Iterator[list[bytes]]:
    group: list[bytes] = []
    total = 0
    for text in texts:
        group.append(text)
        total += len(text)
        if total >= size:
            yield group
            group, total = [], 0
    if group:
        yield group


def _search(index: PassageIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, rows, at = batch.column(0).to_pylist(), [], 0
            for group in _groups(x.as_py() or b"" for x in batch.column(1)):
                for text, item, start, end, edits in index.matches(group):
                    chars = [len(group[text][:n].decode("utf-8", "ignore")) for n in (start, end)]
                    rows.append((docs[at + text], item, *chars, edits))
                at += len(group)
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            names = [c.split()[0] for c in MATCHES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.07, shortest: int = Q) -> DataFrame:
    """Benchmark items of which a document holds a passage, word for word or nearly so.

    Items are cut into passages of 80 to 160 bytes, and passages of 80 bytes also
    start every 32 bytes or less, so that a quote need not begin or end where a cut
    is. One passage within ``edit_share`` edits per byte is a match. Case and white
    space don't count, neither its kind nor its length. Returns one row per document and item: doc_id, item_id, start and end
    (code points) of what matched, and its edits. Clean documents have no row, nor
    do null or empty texts. Items under 32 bytes must stand in the text word for word.
    Not searched for are null items and those under ``shortest`` bytes, eight at least.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    found = None
    for index in passage_indexes(benchmark, edit_share, shortest):
        part = rows.mapInArrow(_search(index), MATCHES)
        found = part if found is None else found.unionByName(part)
    return found


def without_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.07, shortest: int = Q) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for index in passage_indexes(benchmark, edit_share, shortest):
        docs = docs.where(~_holds_passage(index)(F.col("text").cast("binary")))
    return docs


def _holds_passage(index: PassageIndex):
    @F.pandas_udf(BooleanType())
    def holds(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts), bool)
        at = 0
        for group in _groups(t or b"" for t in texts):
            out[[at + text for text, *_ in index.matches(group)]] = True
            at += len(group)
        return pd.Series(out)

    return holds


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the place."""
    return find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
