"""Texts in two invented languages, made up for the test."""

import random

import numpy as np

from ledgersync.llm.language import WINDOW, Direction, fit, held_out, predict_language


def invented(rng, letters, words):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(words))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(2)
    kinds = {"aa": "aeioubdg", "bb": "kzxtpöäü"}
    rows = [(i, invented(rng, kinds[k], rng.randint(5, 60)), k) for i, k in enumerate(["aa", "bb"] * 100)]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 + 3!", "bb"), (903, "aeiou", None), (904, "aei bdg " * 20_000, None), (None, "kzx kzx", "bb")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = predict_language(docs, fit(docs)).join(docs.select("doc_id", "lang", held_out().alias("unseen")), "doc_id", "left").collect()
    unseen = [r.lang == r.lang_pred for r in got if r.unseen and r.doc_id < 900]
    assert len(unseen) > 20 and np.mean(unseen) > 0.95
    by = {r.doc_id: (r.lang_pred, r.score) for r in got}
    assert by[900] == by[901] == by[902] == ("und", 0.0) and by[904][0] == "aa" and len(got) == 206
    assert fit(docs.limit(0)) is None and predict_language(docs.limit(5), None).first().lang_pred == "und"


def test_copies_of_one_text_neither_fill_nor_empty_the_sample(spark):
    rng = random.Random(9)
    for _ in range(3):
        copied = invented(rng, "aeioubdg", 30)
        rows = [(i, copied, "aa") for i in range(600)] + [(i, invented(rng, "kzxtpöäü", 20), "bb") for i in range(600, 610)]
        model = fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), docs_per_language=5)
        assert model.languages == ["aa", "bb"]


def test_slopes_and_layouts_agree():
    rng = np.random.default_rng(1)
    net = Direction(*(rng.normal(0, 0.5, s) for s in ((256, 9), (3, 9), (3, 2))))
    steps = rng.integers(0, 256, (6, 4))
    weight = rng.normal(size=(6, 4, 2))

    def loss():
        return sum(((s @ net.output) * w).sum() for s, w in zip(net.states(steps), weight, strict=True))

    kept = []
    states = np.stack(list(net.states(steps, kept)))
    assert np.allclose(np.stack(list(net.logits(steps))).transpose(0, 2, 1), states @ net.output, atol=1e-5)
    for array, slopes in zip((net.inputs, net.recurrent, net.output), net.gradients(kept, states, weight), strict=True):
        at = (steps[2, 1] if len(array) == 256 else 1, 1)
        array[at] += 1e-4
        above = loss()
        array[at] -= 2e-4
        assert abs((above - loss()) / 2e-4 - slopes[at]) < 1e-2
        array[at] += 1e-4
    assert WINDOW % 8 == 0
