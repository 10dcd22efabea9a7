import hashlib
import random

from ledgersync.llm.periodic_runs import periodic_runs, run_digests, word_runs

SCHEMA = "doc_id long, text string, runs int, words string"


def plain_runs(words, shortest, repeats):
    smallest = {}
    for period in range(1, len(words) // repeats + 1):
        equal = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + period
                if length >= max(shortest, repeats * period):
                    smallest.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in smallest.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_a_comparison_at_every_period():
    random.seed(4)
    for shortest in (6, 10, 24) * 100:
        documents = []
        for _ in range(random.randint(1, 4)):
            words = [random.randrange(random.randint(1, 3)) for _ in range(random.randint(0, 50))]
            unit = words[: random.randint(1, 9)]
            documents.append(words + unit * random.randint(0, 9) + unit[:2] + words)
        assert word_runs(documents, shortest) == [plain_runs(d, shortest, 3) for d in documents]


def test_long_runs_take_time_in_proportion():
    assert word_runs([[0] * 200_000, list(range(50_000)) * 4]) == [[(0, 200_000, 1)], [(0, 200_000, 50_000)]]


def test_rows_and_collapsed_texts(spark):
    chorus = "one two three " * 9
    texts = [None, "", " \n\t", "no repeats here", f"start\n{chorus} end", chorus, chorus]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, chorus, 1, "x"), (5, chorus, 1, "x")]
    got = periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].collapsed for i in range(5)] == ["", "", "", "no repeats here", "start one two three end"]
    assert [tuple(r) for r in by_id[4].runs] == [(1, 27, 3)] and by_id[4].words == 29
    assert by_id[None].collapsed == "one two three"


def test_digests_name_the_run_with_most_repeats(spark):
    text = "a b c d " * 6 + "x " * 30 + "y " * 30
    rows = [(1, text, 1, ""), (2, None, 1, "")]
    one, none = sorted(run_digests(spark.createDataFrame(rows, SCHEMA)).collect())
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 24, 30, 1, 30_000)
    assert one.runs_sha256 == hashlib.sha256(b"0,24,4\n24,30,1\n54,30,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b c d x y").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(none) == (2, 0, None, None, None, None, empty, empty)


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
