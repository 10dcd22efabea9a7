import random

from ledgersync.llm.decontamination import PassageIndex, find_passages, without_passages

WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll lagoon meadow notch ocean plain quarry ridge".split()


def prose(rng, words):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(words))


def edited(rng, text, edits):
    letters = list(text)
    for _ in range(edits):
        at = rng.randrange(1, len(letters) - 1)
        letters[at : at + 1] = rng.choice([[], ["x"], [letters[at], "y"]])
    return "".join(letters)


def distance_in(passage, text):
    """Fewest edits between the passage and any part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        fresh = [i]
        for j, d in enumerate(text, 1):
            fresh.append(min(row[j] + 1, fresh[-1] + 1, row[j - 1] + (c != d)))
        row = fresh
    return min(row)


def test_matches_are_the_passages_within_the_edit_budget():
    rng = random.Random(3)
    items = [(i, prose(rng, 12)) for i in range(6)]
    index = PassageIndex.build(items, 0.07, 32)
    texts = []
    for _, item in items:
        for edits in (0, 2, 5, 9, 20):
            texts.append(f"Ünï {prose(rng, 8)} {edited(rng, item, edits).upper()}\n{prose(rng, 5)}".encode())
    texts += [b"", b"short", prose(rng, 300).encode()]
    got = {(t, i) for t, i, *_ in index.matches(texts)}
    folded = [t.decode().lower().replace("\n", " ") for t in texts]
    expected = {
        (t, int(index.items[p]))
        for t, text in enumerate(folded)
        for p, passage in enumerate(index.passages)
        if distance_in(passage.decode(), text) <= index.edits[p]
    }
    assert got == expected and len(got) >= 12


def test_partial_quotes_are_found_wherever_they_begin():
    item = prose(random.Random(5), 40)[:239]
    index = PassageIndex.build([(7, item)], 0.07, 32)
    for start in range(0, 239 - 112):
        quote = item[start : start + 112]
        assert [m[:2] for m in index.matches([f"Before {quote} after".encode()])] == [(0, 7)]
    # Each edit counts once, also where passages overlap.
    changed = f"{item[20:100]}#{item[101:160]}{item[161:220]}"
    assert [m[4] for m in index.matches([changed.encode()])] == [distance_in(item[20:220], changed)] == [2]


def test_spans_and_clean_documents(spark):
    rng = random.Random(4)
    item = prose(rng, 15)
    docs = spark.createDataFrame(
        [(1, f"Ä {item} end", 5), (1, f"Ä {item} end", 5), (2, prose(rng, 90), 5), (3, None, 5), (4, "", 5), (None, item, 5)],
        "doc_id long, text string, item_id int",
    )
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short"), (7, item)], "item_id long, text string")
    rows = sorted(map(tuple, find_passages(docs, benchmark).collect()), key=repr)
    assert rows == sorted([(1, 7, 2, 2 + len(item), 0)] * 2 + [(None, 7, 0, len(item), 0)], key=repr)
    assert sorted(r.doc_id for r in without_passages(docs, benchmark).collect()) == [2, 3, 4]
    assert find_passages(docs, benchmark.limit(0)).count() == 0
    assert find_passages(docs.limit(0), benchmark).count() == 0


CODE = """def area(points):
    total = 0
    for (x, y), (u, v) in zip(points, points[1:] + points[:1]):
        if (x, y) != (u, v):
            total += x * v
            total -= u * y
    return abs(total) / 2
"""


def test_white_space_does_not_hide_a_copy(spark):
    rng = random.Random(6)
    lines = [prose(rng, 9), prose(rng, 9)]
    texts = {
        1: f"Ä see:\n\n{CODE}\nend",
        2: "intro  \n\n" + CODE.replace("    ", "\t") + "x",
        3: f"{prose(rng, 5)} é\r\n\r\n{lines[0]}\n\n\n{lines[1]}  .",
        4: prose(rng, 80),
    }
    docs = spark.createDataFrame(sorted(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, CODE), (8, " ".join(lines))], "item_id long, text string")
    got = {r.doc_id: r for r in find_passages(docs, benchmark).collect()}
    assert {i: (r.item_id, r.edits) for i, r in got.items()} == {1: (7, 0), 2: (7, 0), 3: (8, 0)}
    assert texts[1][got[1].start : got[1].end] == CODE.strip()
    assert "".join(texts[2][got[2].start : got[2].end].split()) == "".join(CODE.split())
    assert texts[3][got[3].start : got[3].end] == f"{lines[0]}\n\n\n{lines[1]}"


def test_short_items_must_stand_word_for_word(spark):
    texts = ["What  is\nthe capital? ", "what is the capitals", "somewhat is the capital", "what is teh capital", "(WHAT IS THE CAPITAL)"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "What is the capital"), (2, "tiny")], "item_id long, text string")
    assert sorted(r.doc_id for r in find_passages(docs, benchmark).collect()) == [0, 4]
    assert find_passages(docs, benchmark, shortest=32).count() == 0
