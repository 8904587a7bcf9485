import os

from pyspark.sql import functions as F

from tidemark.functions.text import kept_tokens, utf16_length
from tidemark.operators import words as W
from tidemark.plans.jobs import word_frequency_job
from tidemark.sinks.files import read_csv
from tidemark.sources.files import read_lines

from frames import rows

# Made up for the test: case, doubled spaces, lone letters, a tab inside a token,
# an emoji outside the basic plane, a composed é, CRLF and a lone CR.
SAMPLE_TEXT = "to be or not to be\nTo  be, a I \n\nx\ty \U0001F600 é\r\nor\rbe"


def lines_df(spark, text=SAMPLE_TEXT):
    return spark.createDataFrame([(1, "f.txt", text)], "line_id long, path string, value string")


def test_word_counts_fixture(spark):
    got = dict(rows(W.word_counts(lines_df(spark))))
    assert got == {"be": 3, "or": 2, "to": 2, "To": 1, "be,": 1, "not": 1, "x\ty": 1, "\U0001F600": 1}


def test_utf16_rule_keeps_decomposed_and_astral(spark):
    df = spark.createDataFrame([("é é \U0001F600 ab a",)], "value string")
    assert [r.t for r in df.select(F.explode(kept_tokens("value")).alias("t")).collect()] == ["é", "\U0001F600", "ab"]
    assert df.select(utf16_length(F.lit("\U0001F600a"))).first()[0] == 3


def test_token_positions_skip_dropped_pieces(spark):
    df = spark.createDataFrame([(7, "a bb  c dd")], "line_id long, value string")
    assert rows(W.token_rows(df)) == [(7, 1, "bb"), (7, 2, "dd")]


def test_bigrams_join_across_dropped_pieces_not_lines(spark):
    df = spark.createDataFrame([("aa b cc dd",), ("ee",), ("dd aa",)], "value string")
    assert rows(W.bigram_counts(df)) == [("aa", "cc", 1), ("cc", "dd", 1), ("dd", "aa", 1)]


def test_per_file_counts_sum_to_totals(spark):
    df = spark.createDataFrame(
        [("p1", "aa bb aa"), ("p2", "aa"), ("p2", "cc  cc")], "path string, value string"
    )
    assert rows(W.word_counts_per_file(df)) == [("p1", "aa", 2), ("p1", "bb", 1), ("p2", "aa", 1), ("p2", "cc", 2)]
    assert rows(W.word_document_frequency(df)) == [("aa", 2), ("bb", 1), ("cc", 1)]
    top = rows(W.top_words_per_file(df, k=1))
    assert top == [("p1", 1, "aa", 2), ("p2", 1, "cc", 2)]


def test_tf_idf_counts_files_without_tokens(spark):
    df = spark.createDataFrame([("p1", "aa bb"), ("p2", "aa"), ("p3", "x")], "path string, value string")
    got = {(r.path, r.word): (r.tf, r.tfidf) for r in W.tf_idf(df).collect()}
    import math

    assert got[("p1", "bb")][0] == 0.5 and math.isclose(got[("p1", "bb")][1], 0.5 * math.log(3), rel_tol=1e-12)
    assert got[("p2", "aa")][0] == 1.0 and math.isclose(got[("p2", "aa")][1], math.log(3 / 2), rel_tol=1e-12)


def test_repeated_lines_strip_one_cr_and_ignore_blank(spark):
    df = spark.createDataFrame(
        [("a", "same\r"), ("b", "same"), ("b", "same"), ("a", "  "), ("a", "  "), ("a", "once")],
        "path string, value string",
    )
    assert rows(W.repeated_lines(df)) == [("same", 3, 2)]


def test_heavy_hitters_threshold(spark):
    df = spark.createDataFrame([("aa " * 999 + "bb",)], "value string")
    assert rows(W.heavy_hitters(df, share=0.001)) == [("aa", 999.0), ("bb", 1.0)]
    assert rows(W.heavy_hitters(df, share=0.01)) == [("aa", 999.0)]


def test_read_lines_numbers_lines_across_splits(spark, tmp_dir):
    os.makedirs(os.path.join(tmp_dir, "sub"))
    big = [f"line {i} " + "x" * 50 for i in range(3000)]
    with open(os.path.join(tmp_dir, "sub", "big.txt"), "w", newline="") as fh:
        fh.write("\n".join(big) + "\n")
    with open(os.path.join(tmp_dir, "small.txt"), "w", newline="") as fh:
        fh.write("one\r\ntwo\rthree\n\n   \nlast")
    for i in range(5):
        with open(os.path.join(tmp_dir, f"tiny{i}.txt"), "w") as fh:
            fh.write(f"a{i}\nb{i}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = read_lines(spark, tmp_dir)
        out = {(r.path, r.line_no): r.value for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(out) == 3000 + 6 + 10
    assert all(out[(f"tiny{i}.txt", 2)] == f"b{i}" for i in range(5))
    assert all(out[("sub/big.txt", i + 1)] == big[i] for i in range(3000))
    assert [out[("small.txt", i)] for i in range(1, 7)] == ["one", "two", "three", "", "   ", "last"]


def test_word_frequency_file_keeps_tabs_of_tokens(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/in")
    with open(f"{tmp_dir}/in/a.txt", "w") as out:
        out.write("foo \tfoo foo\t foo\n")
    word_frequency_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    got = rows(read_csv(spark, f"{tmp_dir}/out/df", "word string, count long"))
    assert got == sorted([("foo", 2), ("\tfoo", 1), ("foo\t", 1)], key=repr)
