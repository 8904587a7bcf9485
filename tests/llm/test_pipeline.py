"""The corpus pipeline from documents to packed sequences, on a small made-up corpus with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, source string, text string, lang string, n_chars long, score double, kept boolean"
PASSWORD = "password = hunter2hunter2"  # made up for the test


def good(seed, n=120):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(["the", "river", "runs", "past", "an", "old", "mill", "where", "people", "meet", "and", "talk"]) + str(rnd.randrange(40)) for _ in range(n))


def bad(seed, n=120):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(["BUY", "click", "now", "cheap", "$$$", "win", "free", "!!!"]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    texts = {i: good(i) if i % 2 else bad(i) for i in range(300)}
    texts[301] = texts[1].upper()  # equal but for case
    near = texts[3].split(" ")
    near[60] = "changed"
    texts[303] = " ".join(near)
    texts[305] = good(305) + " " + PASSWORD
    texts[306], texts[308] = None, ""
    return texts


def write_tables(spark, folder, texts):
    rows = [(i, None, t, None, len(t or ""), 0.5, None) for i, t in texts.items()]
    spark.createDataFrame(rows + rows[:5], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2) for i in range(300) if i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_keeps_what_it_should(spark, tmp_path, corpus):
    write_tables(spark, tmp_path, corpus)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == [c.split(" ")[0] for c in SCHEMA.split(", ")], name
        left.append({r.doc_id for r in docs.collect()})
        if name != "quality classifier":
            assert docs.count() == len(left[-1]), name
    quality, exact, near, secrets = left
    assert quality == {i for i in corpus if i % 2}
    assert quality - exact == {1}
    assert len(exact - near) == 1 and exact - near < {3, 303}
    assert secrets == near
    text = docs.where("doc_id = 305").first().text
    assert "hunter2" not in text and text.startswith(corpus[305][:100])

    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in pieces.where("start = 0").collect()) == sorted(secrets)


def test_an_empty_corpus_gives_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, {1: "x"})
    spark.read.parquet(f"{tmp_path}/documents.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.read.parquet(f"{tmp_path}/labels.parquet").write.parquet(f"{tmp_path}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_near_copies_go_from_a_similarity_of_80_percent(spark):
    def changed(text, *at):
        words = text.split(" ")
        return " ".join("changed" if i in at else w for i, w in enumerate(words))

    # Of 116 runs of five words, each changed word replaces five: 106 of 126 are common (0.84), then 101 of 131 (0.77).
    texts = {1: good(1), 2: changed(good(1), 30, 90), 3: good(3), 4: changed(good(3), 30, 60, 90)}
    docs = spark.createDataFrame([(i, None, t, None, len(t), 0.5, None) for i, t in texts.items()], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()) == [1, 3, 4]


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    texts = [(7, good(1)), (7, good(1)), (7, good(2)), (None, good(1)), (None, good(3)), (None, good(3).upper()), (None, good(4)), (8, good(2)), (8, good(5))]
    docs = spark.createDataFrame([(i, None, t, None, len(t), 0.5, None) for i, t in texts], SCHEMA).repartition(3)
    expected = sorted([("7", good(1)), ("8", good(2)), ("None", good(3)), ("None", good(4)), ("8", good(5))])
    exact = corpus_pipeline.without_copies(spark, docs, "").checkpoint()
    near = corpus_pipeline.without_near_copies(spark, exact, "")
    for left in (exact, near):
        assert sorted((str(r.doc_id), r.text.lower()) for r in left.collect()) == sorted((i, t.lower()) for i, t in expected)
