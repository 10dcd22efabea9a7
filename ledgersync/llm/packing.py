"""Packing of documents into fixed-length token sequences with a steady mixture of sources."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sizing import bounded_broadcast
from .tables import checkpointed, read_table, written

#: Split pattern of the byte-level BPE vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 0
ENCODED = "part int, queue string, queue_start long, doc_id long, doc_tokens long, ids binary"
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, source string, ids binary"


@cache
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """Encoder for a byte-level BPE vocabulary in the JSON form of the tokenizers library.

    Such files write bytes as characters: printable Latin-1 as itself, the other
    bytes, in order, as the characters from U+0100 on.
    """
    spec = json.loads(vocabulary)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    octet = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(octet.get, w)): i for w, i in spec["model"]["vocab"].items() if w not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _encode(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(vocabulary)
        width = np.uint16 if encoding.n_vocab <= 1 << 16 else np.uint32
        part = TaskContext.get().partitionId()
        queued: dict[str, int] = defaultdict(int)
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                starts, counts, ids = [], [], []
                for queue, text in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
                    found = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                    ids.append(np.append(found, END_ID).astype(width).tobytes())
                    counts.append(len(found) + 1)
                    starts.append(queued[queue])
                    queued[queue] += counts[-1]
                parts = pa.array(np.full(len(batch), part, np.int32))
                arrays = [parts, batch.column(0), pa.array(starts, pa.int64()), batch.column(1), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["part", "queue", "queue_start", "doc_id", "doc_tokens", "ids"])

    return run


class RoundRobin:
    """Deficit round-robin over source queues, in closed form.

    In each round every queue gains its quantum, a fraction of a window, and sends
    whole tokens up to its credit; what is left of the credit is its deficit and
    carries over. A queue whose quantum is under ``piece`` tokens saves its credit until it
    covers a whole piece or all that the queue still has, so that the documents of a rare source
    aren't scattered. What a queue has sent after r rounds follows from r alone.
    Any task can therefore place any token on its own: deficits
    carry across windows and partitions without a pass over the queues in order.
    """

    def __init__(self, supply: list[int], shares: list[float], window: int, piece: int = 1) -> None:
        self.supply = np.array(supply, np.float64)
        self.quantum = np.array(shares, np.float64) / sum(shares) * window
        self.piece = np.where(self.quantum < piece, float(piece), 1.0)

    def sent(self, rounds: np.ndarray, queues: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Tokens sent after so many rounds."""
        credit, piece, supply = rounds * self.quantum[queues], self.piece[queues], self.supply[queues]
        return np.where(credit >= supply, supply, np.floor(credit / piece) * piece)

    def round_of(self, queues: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """The round, from 1, that sends each queue's token."""
        piece = self.piece[queues]
        due = np.minimum((np.floor(tokens / piece) + 1) * piece, self.supply[queues])
        rounds = np.maximum(1, np.ceil(due / self.quantum[queues]))
        while (late := self.sent(rounds, queues) <= tokens).any():
            rounds = rounds + late
        while (early := (rounds > 1) & (self.sent(rounds - 1, queues) > tokens)).any():
            rounds = rounds - early
        return rounds

    def place(self, queues: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut runs of queued tokens by rounds: run, first token in the run, tokens, and place in the stream."""
        first = self.round_of(queues, starts)
        pieces = (self.round_of(queues, starts + counts - 1) - first + 1).astype(np.int64)
        runs = np.repeat(np.arange(len(starts)), pieces)
        rounds = first[runs] + np.arange(len(runs)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        own = queues[runs]
        before, after = self.sent(rounds - 1, own), self.sent(rounds, own)
        begin = np.maximum(before, starts[runs])
        end = np.minimum(after, (starts + counts)[runs])
        each, which = np.unique(rounds, return_inverse=True)
        earlier = np.empty(len(runs))
        for at in range(0, len(each), 256):
            column = each[at : at + 256, None]
            old, new = self.sent(column - 1), self.sent(column)
            ahead = old.sum(axis=1, keepdims=True) + np.cumsum(new - old, axis=1) - (new - old)
            inside = (which >= at) & (which < at + 256)
            earlier[inside] = ahead[which[inside] - at, own[inside]]
        kept = end > begin
        placed = (runs, begin - starts[runs], end - begin, earlier + begin - before)
        return tuple(x[kept].astype(np.int64) for x in placed)


def _cut(queues: list[str], schedule: RoundRobin, length: int, width: type):
    index = {name: i for i, name in enumerate(queues)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                names, docs, starts, counts = (batch.column(i) for i in range(4))
                own = np.array([index[q] for q in names.to_pylist()])
                runs, begin, size, place = schedule.place(own, starts.to_numpy(), counts.to_numpy())
                # Cut again where a sequence ends.
                pieces = (place + size - 1) // length - place // length + 1
                source = np.repeat(np.arange(len(runs)), pieces)
                sequence = (place // length)[source] + np.arange(len(source)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                left = np.maximum(place[source], sequence * length)
                right = np.minimum((place + size)[source], (sequence + 1) * length)
                doc, start = runs[source], begin[source] + left - place[source]
                tokens = [np.frombuffer(x.as_py(), width) for x in batch.column(4)]
                ids = [tokens[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(doc.tolist(), start.tolist(), (right - left).tolist(), strict=True)]
                rows = pa.array(doc)
                arrays = [docs.take(rows), pa.array(start), pa.array(right - left), counts.take(rows), pa.array(sequence), pa.array(left - sequence * length), names.take(rows), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in PIECES.split(", ")])

    return run


def pack(
    docs: DataFrame,
    tokenizer: str | Path,
    length: int = 1024,
    window_sequences: int = 64,
    shares: dict[str, float] | None = None,
) -> DataFrame:
    """Pack every document into sequences of ``length`` tokens, mixing sources in stated proportions.

    Reads ``doc_id``, ``source`` and ``text``. ``tokenizer`` is the JSON file of a
    byte-level BPE vocabulary; each document ends with id 0. ``shares`` gives each
    source's part of a window of ``window_sequences`` sequences; a source without
    one, and all by default, takes its share of all tokens. A source whose part of a window is
    less than a sequence comes in pieces of a sequence every few windows. A source that runs out
    leaves later windows to the others. All sequences but the last are full.

    Returns one row per piece of a document: where it starts in the document and in
    its sequence, and its ids as little-endian 32-bit numbers. A null text is an
    empty document, which is its end token; a null source shares the queue of the
    empty name. An empty table gives no rows.
    """
    vocabulary = Path(tokenizer).read_text(encoding="utf-8")
    rows = docs.select(
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("queue"),
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
    )
    encoded = written(rows.mapInArrow(_encode(vocabulary), ENCODED), "tokens")
    per_part = checkpointed(encoded.groupBy("part", "queue").agg(F.sum("doc_tokens").alias("tokens")))
    supply = {r["queue"]: r["tokens"] for r in per_part.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect()}
    if not supply:
        return docs.sparkSession.createDataFrame([], PIECES)
    total = sum(supply.values())
    quotas = [(shares or {}).get(name, tokens / total) for name, tokens in supply.items()]
    schedule = RoundRobin(list(supply.values()), quotas, length * window_sequences, length)
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "queue", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    queued = encoded.join(bounded_broadcast(before, 1_000_000), ["part", "queue"]).select(
        "queue", "doc_id", (F.col("queue_start") + F.col("before")).alias("queue_start"), "doc_tokens", "ids"
    )
    width = np.uint16 if encoder(vocabulary).n_vocab <= 1 << 16 else np.uint32
    return queued.mapInArrow(_cut(list(supply), schedule, length, width), PIECES)


def default_tokenizer() -> Path:
    """The 50,257-id vocabulary in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack(read_table(spark, base_dir, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )
