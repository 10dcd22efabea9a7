"""Language identification with a small bidirectional GRU over bytes, trained in numpy."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .tables import checkpointed, read_table

WINDOW = 64
UNKNOWN = "und"
ASCII_LETTER = re.compile(rb"[A-Za-z]")


@dataclass
class Direction:
    """One GRU direction: gate inputs per byte, recurrent weights, and its share of the logits.

    The first two thirds of the gates are update and reset, the last third the
    candidate. Gates use (1 + tanh x) / 2, a sigmoid of twice x.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray

    def states(self, steps: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
        """Hidden state after each of the byte columns in ``steps``; ``keep`` gathers what training needs."""
        size = len(self.recurrent)
        state = np.zeros((steps.shape[1], size), np.float32)
        for column in steps:
            gates = self.inputs[column]
            back = state @ self.recurrent
            both = np.tanh(gates[:, : 2 * size] + back[:, : 2 * size])
            both += 1
            both *= 0.5
            update, reset = both[:, :size], both[:, size:]
            fresh = np.tanh(gates[:, 2 * size :] + reset * back[:, 2 * size :])
            if keep is not None:
                keep.append((column, state, update, reset, fresh, back[:, 2 * size :]))
            state = fresh + update * (state - fresh)
            yield state

    def logits(self, steps: np.ndarray) -> Iterator[np.ndarray]:
        """This direction's share of the logits after each byte column, languages x windows.

        The same steps as in ``states``, laid out by unit, which is twice as fast.
        """
        size = len(self.recurrent)
        inputs, recurrent, output = (np.ascontiguousarray(w.T) for w in (self.inputs, self.recurrent, self.output))
        state = np.zeros((size, steps.shape[1]), np.float32)
        for column in steps:
            gates = inputs.take(column, axis=1, mode="clip")
            back = recurrent @ state
            gates[: 2 * size] += back[: 2 * size]
            both = np.tanh(gates[: 2 * size], out=gates[: 2 * size])
            both += 1
            both *= 0.5
            fresh = gates[2 * size :]
            fresh += both[size:] * back[2 * size :]
            np.tanh(fresh, out=fresh)
            state -= fresh
            state *= both[:size]
            state += fresh
            yield output @ state

    def gradients(self, kept: list, states: np.ndarray, errors: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time; ``errors`` are the loss's slopes at the logits of each step."""
        size = len(self.recurrent)
        inputs, recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        output = np.einsum("tbh,tbc->hc", states, errors, optimize=True)
        slope = np.zeros_like(states[0])
        for t in range(len(kept) - 1, -1, -1):
            column, before, update, reset, fresh, back = kept[t]
            slope = slope + errors[t] @ self.output.T
            into_fresh = slope * (1 - update) * (1 - fresh * fresh)
            into_update = slope * (before - fresh) * 2 * update * (1 - update)
            into_reset = into_fresh * back * 2 * reset * (1 - reset)
            np.add.at(inputs, column, np.concatenate([into_update, into_reset, into_fresh], 1))
            through = np.concatenate([into_update, into_reset, into_fresh * reset], 1)
            recurrent += before.T @ through
            slope = slope * update + through @ self.recurrent.T
        return [inputs, recurrent, output]


@dataclass
class LanguageModel:
    languages: list[str]
    ahead: Direction
    behind: Direction
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities at every byte; windows x WINDOW bytes give WINDOW x languages x windows."""
        steps = windows.T.astype(np.intp)
        logits = np.stack(list(self.ahead.logits(steps)))
        for t, part in zip(range(len(steps) - 1, -1, -1), self.behind.logits(steps[::-1]), strict=True):
            logits[t] += part
        logits += self.bias[:, None]
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], units: int = 8, rounds: int = 240) -> LanguageModel:
    """Fit the network with Adam on byte windows (n x WINDOW) and the language index of each."""
    rng = np.random.default_rng(7)
    count = len(languages)

    def direction() -> Direction:
        shapes = ((256, 3 * units), (units, 3 * units), (units, count))
        return Direction(*(rng.normal(0, 0.3, s).astype(np.float32) for s in shapes))

    model = LanguageModel(languages, direction(), direction(), np.zeros(count, np.float32))
    weights = [getattr(d, n) for d in (model.ahead, model.behind) for n in ("inputs", "recurrent", "output")] + [model.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        rows = rng.integers(0, len(windows), 256)
        steps = np.ascontiguousarray(windows[rows].T)
        kept: tuple[list, list] = ([], [])
        ahead = np.stack(list(model.ahead.states(steps, kept[0])))
        behind = np.stack(list(model.behind.states(steps[::-1], kept[1])))
        logits = ahead @ model.ahead.output + behind[::-1] @ model.behind.output + model.bias
        errors = np.exp(logits - logits.max(axis=2, keepdims=True))
        errors /= errors.sum(axis=2, keepdims=True)
        errors[:, np.arange(len(rows)), labels[rows]] -= 1
        errors /= errors[..., 0].size
        slopes = model.ahead.gradients(kept[0], ahead, errors)
        slopes += model.behind.gradients(kept[1], behind, errors[::-1]) + [errors.sum(axis=(0, 1))]
        rate = 0.03 * min(1, 2 * (1 - step / (rounds + 1)))
        for w, g, m, s in zip(weights, slopes, means, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def has_letter(text: bytes) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def pooled(model: LanguageModel, texts: list[bytes], windows_at_once: int = 2048) -> np.ndarray:
    """Mean over all bytes of each text of the probabilities at each byte; texts must not be empty."""
    lengths = np.array([len(t) for t in texts])
    pieces = -(-lengths // WINDOW)
    padded = b"".join(t.ljust(n * WINDOW) for t, n in zip(texts, pieces.tolist(), strict=True))
    windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)
    firsts = np.cumsum(pieces) - pieces
    filled = np.full(len(windows), WINDOW)
    filled[firsts + pieces - 1] = lengths - (pieces - 1) * WINDOW
    sums = np.empty((len(windows), len(model.languages)), np.float64)
    for at in range(0, len(windows), windows_at_once):
        there = model.probabilities(windows[at : at + windows_at_once])
        inside = np.arange(WINDOW)[:, None] < filled[at : at + windows_at_once]
        sums[at : at + windows_at_once] = np.einsum("tcb,tb->bc", there, inside.astype(np.float32))
    return np.add.reduceat(sums, firsts) / lengths[:, None]


def identify(model: LanguageModel | None, texts: Iterable[bytes | None], bytes_at_once: int = 1 << 22) -> Iterator[tuple[str, float]]:
    """Language and score of each text."""

    def answers(group: list[bytes | None]) -> list[tuple[str, float]]:
        known = [i for i, t in enumerate(group) if t and model and has_letter(t)]
        out = [(UNKNOWN, 0.0)] * len(group)
        if known:
            for i, row in zip(known, pooled(model, [group[i] for i in known]), strict=True):
                out[i] = (model.languages[int(row.argmax())], min(1.0, float(row.max())))
        return out

    group: list[bytes | None] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text or b"")
        if size >= bytes_at_once:
            yield from answers(group)
            group, size = [], 0
    yield from answers(group)


def _predictions(model: LanguageModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = list(identify(model, (t.as_py() for t in batch.column(1))))
            names, scores = pa.array([o[0] for o in out], pa.string()), pa.array([o[1] for o in out], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), names, scores], ["doc_id", "lang_pred", "score"])

    return run


def language_column(model: LanguageModel | None, text: Column) -> Column:
    """The predicted language of a text column, ``und`` where there is none."""

    @F.pandas_udf(StringType())
    def label(texts: pd.Series) -> pd.Series:
        return pd.Series([name for name, _ in identify(model, texts)], dtype=object)

    # Declared as varying so that Spark runs it once, however often the column is used.
    return label.asNondeterministic()(text.cast("binary"))


def held_out() -> Column:
    """True for the quarter of the documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, docs_per_language: int = 400, windows_per_doc: int = 8) -> LanguageModel | None:
    """Train on windows of labelled documents that aren't held out.

    Each language gives the ``docs_per_language`` different texts with the least
    hashes, so the sample is bounded whatever the size of the table, and copies of one
    text neither fill nor empty it. Returns None when there is nothing to learn from.
    """
    body = F.col("text").cast("binary")
    labelled = docs.where(F.col("lang").isNotNull() & (F.length(body) > 0) & ~held_out()).withColumn("_hash", F.xxhash64("text"))
    texts = {r["lang"]: r["texts"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("_hash").alias("texts")).collect()}
    if not texts:
        return None
    # Low hashes of about four times as many texts are enough to rank, so no task ranks a whole language.
    scale = 2.0**64
    bounds = F.create_map(*(F.lit(x) for k, n in texts.items() for x in (k, min(1.0, 4 * docs_per_language / max(1, n)) * scale - scale / 2)))
    low = labelled.select("lang", "_hash").where(F.col("_hash").cast("double") <= bounds[F.col("lang")])
    least = Window.partitionBy("lang").orderBy("_hash")
    picked = low.distinct().withColumn("_place", F.row_number().over(least))
    picked = checkpointed(picked.where(F.col("_place") <= docs_per_language).select("lang", "_hash"))
    starts = [F.pmod(F.xxhash64("text", F.lit(k)), F.greatest(F.length(body) - WINDOW, F.lit(0)) + 1) for k in range(windows_per_doc)]
    cuts = F.array(*(F.substring(body, s.cast("int") + 1, F.lit(WINDOW)) for s in starts))
    sample = labelled.join(picked, ["lang", "_hash"], "left_semi").groupBy("lang", "_hash").agg(F.min(cuts).alias("cuts"))
    rows = sorted(sample.collect())
    languages = sorted({r["lang"] for r in rows})
    pieces = [(bytes(c).ljust(WINDOW), languages.index(r["lang"])) for r in rows for c in r["cuts"]]
    windows = np.frombuffer(b"".join(p for p, _ in pieces), np.uint8).reshape(-1, WINDOW)
    return train(windows, np.array([k for _, k in pieces]), languages)


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of every whole text.

    Reads ``doc_id`` and ``text`` only. Returns one row per input row: doc_id,
    lang_pred and score, the mean probability of that language over all bytes. A
    null text, one without a letter, and any text without a model get ``und`` and 0.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(_predictions(model), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, with the documents marked that the model never saw."""
    docs = read_table(spark, base_dir, "documents")
    return predict_language(docs, fit(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
