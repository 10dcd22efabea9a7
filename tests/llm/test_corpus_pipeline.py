"""Stages of the corpus pipeline. The documents, benchmark and personal data are made up for the tests."""

import random

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, words, letters="aeioubdg"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows], SCHEMA)


def test_near_copies_are_judged_row_by_row(spark):
    rng = random.Random(3)
    copied, other, third = (prose(rng, 200) for _ in range(3))
    near = copied + " end"
    rows = [(1, copied, "aa"), (2, near, "aa"), (2, other, "aa"), (3, third, "aa"), (3, third, "aa"), (None, copied[:-1], None), (4, None, None)]
    docs = table(spark, [*rows, (1, copied, "aa")])
    kept = pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert got == sorted([(None, copied[:-1]), (2, other), (3, third), (4, None)], key=str)
    assert pipeline.drop_near_copies(spark, docs.limit(0), "").count() == 0


def test_languages_and_personal_data(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 30, ("aeioubdg", "kzxtpmnr")[i % 2]), ("aa", "bb")[i % 2]) for i in range(60)]
    docs = table(spark, [*rows, (90, "12 34 !", "aa"), (91, None, "aa"), (92, prose(rng, 40), None), (92, prose(rng, 40), None)])
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == 62
    assert {r.lang for r in kept.where("doc_id = 92").collect()} == {"aa"}
    mail = table(spark, [(1, "write to someone@example.org now", "en"), (2, "nothing here", "en")])
    first, second = sorted(pipeline.redact_personal_data(spark, mail, "").collect())
    assert "someone" not in first.text and first.n_chars == len(first.text) and second.text == "nothing here"


def test_all_stages_run_in_turn(spark, tmp_path):
    rng = random.Random(5)
    item = prose(rng, 60)
    rows = [(i, prose(rng, 60), "aa") for i in range(30)]
    docs = table(spark, [*rows, (40, f"{prose(rng, 5)} {item}", "aa"), (41, rows[0][1], "aa"), (42, "???", "aa")])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(range(30))
