import random

import numpy as np
import pytest

from ledgersync.llm import substrings
from ledgersync.llm.substrings import without_earlier_strings
from ledgersync.llm.suffix_groups import SuffixGroups

SCHEMA = "doc_id long, text string, chunk string, bucket int"


def plain_remainders(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    earliest = {}
    for i, text in texts:
        for at in range(len(text) - length + 1 if i is not None else 0):
            string = text[at : at + length]
            earliest[string] = min(i, earliest.get(string, i))
    out = []
    for i, text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - length + 1 if i is not None else 0):
            if earliest[text[at : at + length]] < i:
                gone[at : at + length] = [True] * length
        out.append((str(i), len(text), sum(gone), bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    return sorted(out)


def found_remainders(spark, rows, length=50):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    got = without_earlier_strings(docs, length).collect()
    return sorted((str(r.doc_id), r.n_bytes, sum(s.end - s.start for s in r.removed), bytes(r.kept)) for r in got)


def made_up_rows():
    random.seed(8)
    words = [f"w{i}é" for i in range(60)]
    passages = [" ".join(random.choices(words, k=14)) for _ in range(6)]
    rows = [(None, passages[0]), (None, passages[0]), (3, None), (4, ""), (5, "short"), (6, "a" * 400), (7, "a" * 300), (8, "ab" * 90), (9, "ab" * 99)]
    for i in range(10, 70):
        parts = [" ".join(random.choices(words, k=random.randint(0, 30))), random.choice(passages), str(i)]
        random.shuffle(parts)
        rows.append((i, "\n".join(parts)))
    rows += [(i + 100, t) for i, t in rows[12:22]] + rows[22:25] + [(30, "another text under a known id " * 3)]
    return rows


@pytest.mark.parametrize("length", [50, 20, 7])
def test_remainders_match_a_search_for_every_string(spark, length):
    rows = made_up_rows()
    assert found_remainders(spark, rows, length) == plain_remainders(rows, length)


def test_common_anchors_and_small_chunks_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(substrings, "COMMON_ANCHOR", 3)
    monkeypatch.setattr(substrings, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 5000)
    rows = made_up_rows()
    assert found_remainders(spark, rows) == plain_remainders(rows, 50)


def test_large_sets_are_split_by_more_of_their_content():
    random.seed(2)
    rows = np.array([[random.choice(b"ab") for _ in range(12)] for _ in range(300)], np.uint8)
    rows[:, 4:8] = 1
    owners = np.arange(300) % 97
    held = substrings.strings_held_before(rows, owners, np.zeros(300, bool), 8)
    for row, owner, found in zip(rows, owners, held, strict=True):
        for at in range(5):
            same = (rows[:, at : at + 8] == row[at : at + 8]).all(axis=1)
            assert found[at] == (owners[same].min() < owner)


def test_suffixes_of_several_sets_are_sorted():
    random.seed(1)
    for _ in range(200):
        letters, sets = [0], [0]
        for number in range(3):
            for _ in range(random.randint(0, 4)):
                text = [random.randint(1, 3) for _ in range(random.randint(0, 14))]
                letters += [*text, 0]
                sets += [number] * (len(text) + 1)
        suffixes = {i: (sets[i], letters[i : letters.index(0, i)]) for i in range(len(letters)) if letters[i]}
        order = SuffixGroups(np.array(letters), np.array(sets)).order
        assert [suffixes[i] for i in order] == sorted(suffixes.values())


def test_no_documents(spark):
    assert found_remainders(spark, []) == []
