import numpy as np

from ledgersync.llm import paragraphs
from ledgersync.llm.embeddings import audit_recall, link_vectors
from ledgersync.llm.paragraphs import Words, _leader_links, repeated_passages


def test_vector_links_match_all_cosines(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:20] + rng.normal(scale=0.1, size=(20, 16)), base[:5], base[:5] * 3]).astype(np.float32)
    rows = [(i + 10, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(1, None, 0), (2, [0.0] * 16, 0), (3, [float("nan")] + [1.0] * 15, 0), (4, [None] + [1.0] * 15, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, node int")
    got = {r.vec_id: r for r in link_vectors(table).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    reach = np.linalg.matrix_power(near.astype(float), 16) > 0
    for i in range(len(vectors)):
        r = got[i + 10]
        assert (r.n_links, r.component_id) == (near[i].sum() - 1, reach[i].argmax() + 10)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in (1, 2, 3, 4))
    assert link_vectors(table.limit(0)).count() == 0


def test_recall_counts_rare_links_and_every_vector_alike(spark):
    rng = np.random.default_rng(5)

    def table(vectors):
        return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, vector array<float>")

    single = rng.normal(size=(900, 16))
    none = spark.createDataFrame([], "a long, b long")
    assert audit_recall(table(np.concatenate([single, single[:1] * 1.001 + 0.001])), none, 0.95) == 0
    # A dense group whose links are all found, and as many vectors in pairs that are all lost.
    dense = rng.normal(size=(1, 16)) + rng.normal(scale=0.001, size=(60, 16))
    found = spark.createDataFrame([(a, b) for a in range(60) for b in range(a + 1, 60)], "a long, b long")
    assert audit_recall(table(np.concatenate([dense, single[:30], single[:30] + 0.001])), found, 0.95) == 0.5


def test_shared_passages_are_found_in_any_surroundings(spark):
    rng = np.random.default_rng(3)

    def prose(words):
        return " ".join(f"w{n}" for n in rng.integers(0, 5000, words))

    passage = prose(80)
    texts = [prose(200), f"{prose(30)} {passage}\n{prose(9)}", f"{passage.upper()} {prose(50)}", None, "", "short", f"é {prose(7)} {passage}"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, content int")
    got = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert set(got) == {1, 2, 6} and {r.component_id for r in got.values()} == {1}
    # The first place keeps its words; a paragraph at the passage's edge may be like one of the third text only.
    assert got[1].removable == 0 and got[2].removable >= 40 and got[6].removable >= 40
    for i, r in got.items():
        assert len(set(texts[i][r.start : r.end].lower().split()) - set(passage.split())) <= 1
    assert repeated_passages(docs.limit(0)).count() == 0


def test_a_word_repeated_many_times_is_a_shared_passage():
    # Texts made up for the test: the same word over and over, in other surroundings and numbers.
    texts = "a b c d e f g " + "w " * 60 + "h i j k l m", "n o p q r s " + "w " * 90 + "t u v x y z"
    starts = [Words([text.encode()]) for text in texts]
    firsts = [{int(w.shingles[c]) for c in w.fragments()} for w in starts]
    assert len(firsts[0] & firsts[1]) == 1


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_near_copied_paragraphs_match_a_pairwise_comparison(spark):
    rng = np.random.default_rng(11)

    def prose(words):
        return [f"w{n}" for n in rng.integers(0, 3000, words)]

    lines = []
    for _ in range(60):
        base = prose(int(rng.integers(40, 120)))
        for edits in (0, 1, 1, 2, 4):
            words = list(base)
            for at in rng.integers(0, len(words), edits):
                words[at] = "changed"
            lines.append(" ".join(words))
    order = rng.permutation(len(lines))
    rows = [(int(i), f"{' '.join(prose(12))}\n{lines[k]}\n{' '.join(prose(9))}") for i, k in enumerate(order)]
    found = {r.doc_id: r for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = [shingles(lines[k]) for k in order]
    alike = {i for i, a in enumerate(sets) if any(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets))}
    assert len(alike & set(found)) >= 0.98 * len(alike) and len(alike) > 150
    # Others share at most a passage word for word.
    for i in set(found) - alike:
        text = rows[i][1]
        span = " ".join(text[found[i].start : found[i].end].split()[2:-2])
        assert any(span in " ".join(t.split()) for j, t in rows if j != i)


def test_rows_without_an_id_and_with_a_repeated_id(spark):
    rng = np.random.default_rng(12)
    line = " ".join(f"w{n}" for n in rng.integers(0, 3000, 60))
    rows = [(None, line), (None, line), (3, line), (3, line), (4, line), (5, None), (6, "")]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(3, 3), (4, 3)}
    assert {r.removable for r in found if r.doc_id == 4} == {60}


def joined(count, pairs):
    """Smallest number that each of so many is joined with."""
    reach = np.eye(count, dtype=bool)
    for a, b in pairs:
        reach[a, b] = reach[b, a] = True
    while (wider := reach @ reach).sum() > reach.sum():
        reach = wider
    return reach.argmax(axis=1).tolist()


def sliding_sets(rng, count):
    """Made-up shingle sets in which neighbours are alike and others are not; all share some."""
    starts = np.sort(rng.choice(count * 8, count, replace=False))[rng.permutation(count)]
    return [frozenset(range(s, s + 60)) | frozenset(range(10_000, 10_020)) for s in starts.tolist()]


def pairs_alike(sets):
    return [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i < j and len(a & b) >= 0.8 * len(a | b)]


def test_contents_with_different_leaders_are_linked():
    sets = [frozenset(range(s, s + 100)) for s in (0, 24, 8, 16)]
    assert joined(4, _leader_links(list(enumerate(sets)), 0.8)) == [0, 0, 0, 0]
    rng = np.random.default_rng(13)
    for _ in range(40):
        sets = sliding_sets(rng, 40)
        assert joined(40, _leader_links(list(enumerate(sets)), 0.8)) == joined(40, pairs_alike(sets))


def test_large_bands_are_linked_across_their_groups(spark, monkeypatch):
    monkeypatch.setattr(paragraphs, "GROUP", 8)
    sets = sliding_sets(np.random.default_rng(14), 60)
    rows = [(i, [1], sorted(s)) for i, s in enumerate(sets)]
    links = paragraphs._alike(spark.createDataFrame(rows, "content long, bands array<long>, shingles array<int>"), 0.8)
    assert joined(60, [(r.a, r.b) for r in links.collect()]) == joined(60, pairs_alike(sets))
