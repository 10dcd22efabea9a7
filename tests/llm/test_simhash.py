import re

import numpy as np
import xxhash
from pyspark.sql import Row

from ledgersync.llm.simhash import anchors, covering_code, simhash_groups


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints):
    root = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 4 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_groups_match_a_pairwise_comparison(spark):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [list(rng.choice(vocabulary, 120)) for _ in range(12)]
    texts = [None, "", " \t\n", "One", "one", "ONE two", "Ünë Ü x y z", "a b c d"]
    for words in base:
        texts.append(" ".join(words))
        for _ in range(4):
            words = list(words)
            words[rng.integers(120)] = "changed"
            texts.append("\n".join(words))
    rows = [Row(doc_id=100 - i, text=t, anchor="x", fp=1, node=None) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, anchor string, fp int, node string")).collect()}
    prints = [(r.doc_id, plain_fingerprint(r.text)) for r in rows]
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == dict(prints)
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints)


def test_no_documents(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_close_half_meets_at_an_anchor():
    columns, patterns, starts = covering_code(2)
    assert len(columns) == 32 and (np.diff(starts) > 0).all()
    assert max(int(patterns[s]).bit_count() for s in starts[:-1]) == 4
    rng = np.random.default_rng(1)
    fps = rng.integers(0, 2**63, 500).astype(np.uint64)
    flips = np.array([1 << int(a) | 1 << int(b) for a, b in rng.integers(0, 32, (500, 2))], np.uint64)
    home = anchors(fps, 0, None)[1]
    rows, keys = anchors(fps ^ flips, 0, 2)
    assert all(home[i] in keys[rows == i] for i in range(500))
