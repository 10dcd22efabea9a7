import numpy as np
from tokenizers import Tokenizer

from ledgersync.llm.packing import RoundRobin, default_tokenizer, pack


def test_round_trip_and_mixture(spark):
    texts = ["", None, "one two", "é\n\n  x <|endoftext|>", "word " * 3000] + [f"number {i} " * (i % 40) for i in range(300)]
    rows = [(i, t, None if i == 2 else f"s{i % 3 and 1}", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part int").repartition(5)
    pieces = pack(docs, default_tokenizer(), length=64, window_sequences=8).toPandas()
    plain = Tokenizer.from_file(str(default_tokenizer()))
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*plain.encode(texts[doc] or "", add_special_tokens=False).ids, 0]
        assert (own.start == own.length.cumsum() - own.length).all()
    sequences = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert set(pieces.doc_id) == set(range(len(texts)))
    assert (sequences.sum().iloc[:-1] == 64).all()
    share = pieces[pieces.source == "s1"].length.sum() / pieces.length.sum()
    windows = pieces[pieces.source == "s1"].groupby(pieces.sequence_id // 8).length.sum() / 512
    assert (abs(windows.iloc[:-1] - share) < 0.01).all()
    assert pack(docs.limit(0), default_tokenizer()).count() == 0


def plain_round_robin(supply, quanta, piece):
    """Order in which (queue, token) pairs are sent, one round after the other."""
    sent, credit, stream = [0] * len(supply), [0.0] * len(supply), []
    while sent != supply:
        for queue, quantum in enumerate(quanta):
            credit[queue] += quantum
            left = supply[queue] - sent[queue]
            whole = piece if quantum < piece else 1
            tokens = left if credit[queue] >= left else int(credit[queue] // whole) * whole
            credit[queue] -= tokens
            stream += [(queue, t) for t in range(sent[queue], sent[queue] + tokens)]
            sent[queue] += tokens
    return stream


def test_places_match_a_plain_round_robin():
    rng = np.random.default_rng(2)
    for _ in range(30):
        supply = rng.integers(1, 900, 4).tolist()
        # The shares are binary fractions, so that sums of them are exact.
        shares = rng.permutation([(0.5, 0.25, 0.1875, 0.0625), (0.5, 0.4921875, 0.00390625, 0.00390625)][rng.integers(2)]).tolist()
        schedule = RoundRobin(supply, shares, 64, 16)
        stream = {pair: at for at, pair in enumerate(plain_round_robin(supply, [64 * s for s in shares], 16))}
        runs = [(q, start, min(37, n - start)) for q, n in enumerate(supply) for start in range(0, n, 37)]
        queues, starts, counts = map(np.array, zip(*runs, strict=True))
        run, begin, size, place = schedule.place(queues, starts, counts)
        for r, b, n, p in zip(run, begin, size, place, strict=True):
            assert [stream[queues[r], starts[r] + b + i] for i in range(n)] == list(range(p, p + n))
        assert size.sum() == sum(supply)


def test_documents_of_a_rare_source_stay_together():
    supply = [10_000_000, 1000, 100]
    schedule = RoundRobin(supply, supply, 64 * 1024, 1024)
    for queue, tokens in ((1, 1000), (2, 100)):
        run, begin, size, _ = schedule.place(np.array([queue]), np.array([0]), np.array([tokens]))
        assert size.tolist() == [tokens]
