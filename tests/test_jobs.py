"""Whole jobs on a tiny invented data folder: error paths and edge cases."""

import datetime as dt

import pytest
from leafmill.operators.wordcount import word_count_per_file
from leafmill.plans import network, similarity, wordcount

# Invented book files and lines; none of them is real text.
BOOKS = [
    ("/corpus/books/0/1.txt", "1.txt", "Title: One\nRelease Date: May 4, 2003\n*** START OF X ***\nred fox runs\n"),
    ("/corpus/books/0/2.txt", "2.txt", "Title: Two\n*** START OF X ***\nred fox sleeps\n"),
    ("/corpus/books/0/3.txt", "3.txt", ""),
]
LINES = [("/corpus/text/a.txt", 0, "Hello World"), ("/corpus/text/a.txt", 12, "")]


@pytest.fixture
def data_dir(spark, scratch):
    books = spark.createDataFrame(
        [(p, n, len(t.encode()), dt.datetime(2026, 1, 1), t) for p, n, t in BOOKS],
        "file_path string, file_name string, file_size long, modified_at timestamp, text string",
    )
    books.write.parquet(f"{scratch}/book_files.parquet")
    spark.createDataFrame(LINES, "file_path string, offset long, line string").write.parquet(
        f"{scratch}/text_lines.parquet")
    return scratch


def test_network_job_stops_without_author_years(spark, data_dir):
    with pytest.raises(ValueError, match="no valid author-year"):
        network.author_network_job(spark, data_dir)


def test_similarity_job_ranks_zero_scores_too(spark, data_dir):
    rows = similarity.similar_books_job(spark, data_dir, target="1.txt").collect()
    assert [(r["rank"], r["other_file"]) for r in rows] == [(1, "2.txt"), (2, "3.txt")]
    assert rows[0]["cosine_sim"] > 0 and rows[1]["cosine_sim"] == 0.0


def test_one_file_count_of_unknown_path_is_empty(spark, data_dir):
    assert wordcount.letters_word_count_one_file_job(spark, data_dir, path="/nowhere").count() == 0
    counts = {r["word"]: r["count"] for r in wordcount.raw_word_count_job(spark, data_dir).collect()}
    assert counts == {"Hello": 1, "World": 1}


def test_jobs_report_their_figures(spark, data_dir):
    from leafmill.plans import reports

    wordcount.letters_word_count_job(spark, data_dir)
    similarity.similar_books_job(spark, data_dir, target="1.txt")
    figures = reports()
    assert figures["letters_word_count"]["seconds"] >= 0
    assert figures["similar_books"] == {"books": 3, "distinct_file_names": 3}


def test_whole_file_and_line_counts_agree(spark, data_root):
    import os

    from leafmill.operators import wordcount as wc
    from leafmill.plans._common import books

    data_dir = os.path.join(data_root, "odd")
    whole = wordcount.book_files_word_count(spark, data_dir)
    by_line = wc.word_count(wc.split_lines(books(spark, data_dir)), "line")
    assert sorted(tuple(r) for r in whole.collect()) == sorted(tuple(r) for r in by_line.collect())


def test_tokens_rebuild_their_lines(spark, data_root):
    import os
    import re

    from pyspark.sql import functions as F

    data_dir = os.path.join(data_root, "odd")
    tokens = wordcount.word_tokens(spark, data_dir)
    rebuilt = tokens.groupBy("file_path", "offset").agg(
        # A line read twice gives its tokens twice; rebuild each line once.
        F.array_join(F.transform(F.array_sort(F.array_distinct(F.collect_list(F.struct("position", "word")))),
                                 lambda s: s["word"]), " ").alias("text"))
    lines = spark.read.parquet(f"{data_dir}/text_lines.parquet").dropDuplicates(["file_path", "offset"])
    joined = {(r.file_path, r.offset): r.text for r in rebuilt.collect()}
    for r in lines.collect():
        want = re.sub(r"[ \t\n\r\f]+", " ", r.line).strip(" ")
        assert joined.get((r.file_path, r.offset), "") == want


def test_counts_per_file_stay_small_in_each_task(spark, monkeypatch):
    monkeypatch.setattr("leafmill.sources.tables.PIECE_BYTES", 100)
    # Made-up lines: each file has a word of its own, and one file has most lines.
    rows = [(f"/f{i}", f"w{i} the the") for i in range(40)] + [("/f0", "the end")] * 3000 + [("/f1", None)]
    counts = word_count_per_file(spark.createDataFrame(rows, "file_path string, line string"))
    assert counts.rdd.getNumPartitions() >= 40
    want = {(f"/f{i}", w, n) for i in range(40) for w, n in ((f"w{i}", 1), ("the", 2))} - {("/f0", "the", 2)}
    assert sorted(tuple(r) for r in counts.collect()) == sorted(want | {("/f0", "the", 3002), ("/f0", "end", 3000)})
