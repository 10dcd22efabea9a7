"""Near-duplicate documents by SimHash, compared at the codewords of a covering code."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .components import connected_components
from .tables import checkpointed, read_table, written

HASH_SEED = 42
HALF_BITS = 32

#: Generator polynomial of the binary Golay code of length 23: x^11+x^9+x^7+x^6+x^5+x+1.
GOLAY_POLYNOMIAL = 0b101011100011


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of UTF-8 text: a bit is 1 when set in over half of the shingle hashes.

    A-Z are lower-cased and words end at ASCII white space. Repeated shingles count
    each time; a text with fewer words is one shingle, and one without words gives 0.
    """
    joined = b" ".join((text or b"").lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    count = max(1, len(gaps) + 2 - shingle_words)
    starts = [0, *(gaps[: count - 1] + 1).tolist()]
    ends = [*gaps[shingle_words - 1 :].tolist(), len(joined)] if count > 1 else [len(joined)]
    pieces = map(joined.__getitem__, map(slice, starts, ends))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(HASH_SEED)), np.uint64, count)
    votes = np.zeros(64, np.int64)
    for at in range(0, count, 4096):
        octets = hashes[at : at + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()]
            signed = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], ["doc_id", "fp"])

    return run


def _columns() -> np.ndarray:
    """Parity-check column of each of 32 bits: Golay (23 bits), Hamming (7 bits), and two plain bits."""
    out, power = [], 1
    for _ in range(23):
        out.append(power)
        power <<= 1
        if power >> 11:
            power ^= GOLAY_POLYNOMIAL
    return np.array([*out, *(i << 11 for i in range(1, 8)), 0, 0], np.uint32)


@cache
def covering_code(extra: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Error patterns that lead from a 32-bit word to the codewords near it.

    The codewords (2^18 of them) lie within distance 4 of every word. Returns
    the parity-check columns, the patterns of weight up to 4 + extra in the
    order of their syndrome, lightest first, and where each syndrome starts.
    """
    columns = _columns()
    level = [(np.zeros(1, np.uint32), np.zeros(1, np.uint32), np.full(1, -1))]
    for _ in range(4 + extra):
        patterns, syndromes, last = level[-1]
        grown = []
        for bit in range(HALF_BITS):
            free = last < bit
            grown.append((patterns[free] | np.uint32(1 << bit), syndromes[free] ^ columns[bit], np.full(free.sum(), bit)))
        level.append(tuple(map(np.concatenate, zip(*grown, strict=True))))
    patterns = np.concatenate([x[0] for x in level])
    syndromes = np.concatenate([x[1] for x in level])
    order = np.argsort(syndromes, kind="stable")
    starts = np.searchsorted(syndromes[order], np.arange(2**14 + 1))
    return columns, patterns[order], starts


def _syndromes(words: np.ndarray, columns: np.ndarray) -> np.ndarray:
    out = np.zeros(len(words), np.uint32)
    for bit, column in enumerate(columns):
        out ^= ((words >> np.uint32(bit)) & np.uint32(1)) * column
    return out


def anchors(fps: np.ndarray, half: int, extra: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Row index and anchor key for one half of each fingerprint.

    With ``extra`` None each fingerprint goes to its nearest anchor only, else to
    every anchor within the covering radius plus ``extra``.
    """
    columns, patterns, starts = covering_code(extra or 0)
    words = (fps >> np.uint64(HALF_BITS * half)).astype(np.uint32)
    syndromes = _syndromes(words, columns)
    first = starts[syndromes]
    counts = np.ones(len(fps), np.int64) if extra is None else starts[syndromes + 1] - first
    rows = np.repeat(np.arange(len(fps)), counts)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = words[rows] ^ patterns[first[rows] + within]
    return rows, keys.astype(np.int64) | (half << HALF_BITS)


def _at_anchors(extra: int | None, rows_at_once: int = 2048):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(signed), rows_at_once):
                part = signed[at : at + rows_at_once]
                for half in (0, 1):
                    rows, keys = anchors(part.view(np.uint64), half, extra)
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])], ["anchor", "fp"])

    return run


def similar_fingerprints(classes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of different fingerprints (column ``fp``) that differ in at most max_bits bits.

    One half of such a pair differs in at most half as many bits. The anchor
    nearest to the first fingerprint's half is then within the covering radius
    plus that many bits of the second's, which was copied there. Every pair is
    found, whatever the number of rows at an anchor.
    """
    one = classes.select("fp")
    near = one.mapInArrow(_at_anchors(None), "anchor long, fp long").withColumnRenamed("fp", "a")
    copies = one.mapInArrow(_at_anchors(max_bits // 2), "anchor long, fp long").withColumnRenamed("fp", "b")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    joined = copies.join(near.hint("shuffle_hash"), "anchor").where((F.col("a") < F.col("b")) & (apart <= max_bits))
    return joined.select("a", "b").distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id reachable over links of at most max_bits bits. Null and empty texts
    have fingerprint 0 and are linked like any other. A null doc_id keeps its
    row but never names a component that has another id. An id may also be a struct.

    Equal fingerprints are one class from the start, so exact copies cost one
    comparison whatever their number.
    """
    kind = docs.schema["doc_id"].dataType
    kind = kind.simpleString() if isinstance(kind, StructType) else "long"
    prints = docs.select(F.col("doc_id").cast(kind), F.col("text").cast("binary"))
    prints = written(prints.mapInArrow(_fingerprints(shingle_words), f"doc_id {kind}, fp long"), "fingerprints")
    classes = checkpointed(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(similar_fingerprints(classes, max_bits))
    rooted = classes.join(roots, classes.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = checkpointed(rooted.join(least, "root").select("fp", "component_id"))
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by four-word shingles and up to four differing bits."""
    return simhash_groups(read_table(spark, base_dir, "documents"))
