"""TF-IDF features and similarity against Spark ML and brute force."""

import math
import random

import pytest
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql import functions as F

from leafmill.operators import  tfidf
from leafmill.operators.ranking import number_rows, top_k

DOCS = [(1, "apple apple pear"), (2, "apple plum"), (3, "the fig"), (4, "the")]


def _features(spark, rows, size=tfidf.VOCAB_SIZE):
    books = spark.createDataFrame([(f"/b/{i}.txt", f"{i}.txt", t) for i, t in rows],
                                  "file_path string, file_name string, text string")
    tf = tfidf.term_counts(books)
    model = tfidf.fit_tfidf(tf, books.count(), size)
    return books, tf, model, model.weigh(tf)


def _corpus(seed, n_docs=40):
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["the", "and"]
    docs = [(i, " ".join(rnd.choice(words[: 10 + i]) for _ in range(rnd.randint(0, 30)))) for i in range(n_docs)]
    return docs + [(n_docs, docs[3][1])]  # an exact copy under another name


def test_matches_spark_ml(spark):
    rows = _corpus(1)
    books, tf, model, weights = _features(spark, rows)
    terms = books.select("file_path", F.split(F.col("text"), " ").alias("t")).select(
        "file_path", F.filter("t", lambda x: (x != "") & ~x.isin("the", "and")).alias("t"))
    cv = CountVectorizer(inputCol="t", outputCol="tf").fit(terms)
    ml = IDF(inputCol="tf", outputCol="w").fit(cv.transform(terms))
    ml_idf = dict(zip(cv.vocabulary, ml.idf.toArray()))
    ours = {r.term: r.idf for r in model.idf.collect()}
    assert set(ours) == set(ml_idf)
    for term, value in ours.items():
        assert value == pytest.approx(ml_idf[term])


def test_vocabulary_cap_keeps_most_frequent_with_term_ties(spark):
    rows = _corpus(2)
    _, tf, _, _ = _features(spark, rows)
    stats = sorted(((r.corpus_count, r.term) for r in tfidf.term_stats(tf).collect()),
                   key=lambda x: (-x[0], x[1].encode()))
    for size in (1, 7, 25, 1000):
        got = {r.term for r in tfidf.vocabulary(tf, size).collect()}
        assert got == {t for _, t in stats[:size]}


def _brute_cosines(weights_rows):
    vecs = {}
    for path, term, w in weights_rows:
        vecs.setdefault(path, {})[term] = w
    def cos(a, b):
        va, vb = vecs.get(a, {}), vecs.get(b, {})
        na = math.sqrt(sum(x * x for x in va.values()))
        nb = math.sqrt(sum(x * x for x in vb.values()))
        if na == 0 or nb == 0:
            return 0.0
        return min(1.0, sum(w * vb.get(t, 0.0) for t, w in va.items()) / (na * nb))
    return cos


def test_number_rows_is_a_global_row_number(spark):
    rnd = random.Random(5)
    rows = [(f"f{rnd.randint(0, 4)}", i * 7 % 1000, "x") for i in range(500)]
    df = spark.createDataFrame(rows, "file_path string, offset int, line string").repartition(5)
    got = {(r.file_path, r.offset): r.n for r in number_rows(df, ["offset"], "n", group=["file_path"]).collect()}
    want = {}
    for f in {r[0] for r in rows}:
        for i, off in enumerate(sorted(o for p, o, _ in rows if p == f)):
            want[(f, off)] = i
    assert got == want


def test_top_k_ranks_first_rows(spark):
    df = spark.createDataFrame([(i % 7, f"k{i}") for i in range(50)], "v int, k string")
    got = [(r.rank, r.k) for r in top_k(df, 3, [F.desc("v"), F.asc("k")]).orderBy("rank").collect()]
    assert got == [(1, "k13"), (2, "k20"), (3, "k27")]


def test_line_terms_equal_terms_of_joined_text(spark):
    # Invented line files with markers in various places.
    files = {
        "/l/plain": ["Alpha beta", "", "gamma alpha"],
        "/l/header": ["junk words", "*** START OF THE BOOK *** kept one", "kept two", "*** END OF IT", "gone"],
        "/l/two_starts": ["x *** start of a ***", "b c", "d *** START OF e", "f"],
        "/l/same_line": ["pre *** START OF mid *** END OF post", "after"],
        "/l/end_only": ["one two", "three *** END OF four", "five"],
        "/l/split": ["junk", "*** ", "", "\u00a0Start of one", "two ***", "END OF three", "four"],
        "/l/not_split": ["one ***", "two", "START OF three", "*", "** END OF four", "five *** ", "an END OF six"],
        "/l/split_after_marker": ["a *** START OF b ****", "end of c", "d"],
        "/l/start_then_end_later": ["*** START OF", "alpha", "beta *** END OF gamma *** START OF delta"],
    }
    rows = [(f, i * 10, line) for f, ls in files.items() for i, line in enumerate(ls)]
    rows.append(rows[1])  # a line read twice
    lines = spark.createDataFrame(rows, "file_path string, offset long, line string")
    got = sorted(tuple(r) for r in tfidf.line_term_counts(lines).collect())
    docs = spark.createDataFrame([(f, "\n".join(ls)) for f, ls in files.items()], "file_path string, text string")
    want = sorted(tuple(r) for r in tfidf.term_counts(docs).collect())
    assert got == want


@pytest.mark.parametrize("size", [1000, 5000])
def test_capped_vocabulary_on_tables(spark, data_root, size):
    import os

    from leafmill.plans import similarity as plans
    from leafmill.plans._common import books
    from tests.compare import assert_same_rows

    data_dir = os.path.join(data_root, "sf0.01")
    tf = tfidf.term_counts(books(spark, data_dir))
    sql = plans.VOCABULARY_SQL.replace("LIMIT 262144", f"LIMIT {size}")
    assert_same_rows(tfidf.vocabulary(tf, size), data_dir, sql)


def test_long_texts_are_counted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("leafmill.sources.tables.PIECE_BYTES", 100)
    docs = spark.createDataFrame([(f"/b/{i}", f"w{i} pear " * 20) for i in range(40)], "file_path string, text string")
    counts = tfidf.term_counts(docs)
    assert counts.rdd.getNumPartitions() >= 40
    assert {tuple(r) for r in counts.collect()} == {(f"/b/{i}", t, 20) for i in range(40) for t in (f"w{i}", "pear")}
