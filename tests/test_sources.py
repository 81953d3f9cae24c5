"""Readers, the tab-separated sink and idempotent ingest."""

import os
import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from leafmill.operators import countfiles, wordcount
from leafmill.plans.metadata import text_folder_metadata
from leafmill.plans.wordcount import text_folder_word_count
from leafmill.sources import read_counts, read_documents, read_lines, with_file_name, write_counts


def test_counts_round_trip_sorted_and_refuse_existing_folder(spark, scratch):
    # Invented words, including an upper-case one that sorts before lower case.
    counts = spark.createDataFrame([("b", 2), ("Z", 1), ("a", 5), ("é", 3), ("a'", 1)], "word string, count long")
    out = f"{scratch}/counts"
    write_counts(counts.repartition(3), out)
    lines = []
    for f in sorted(os.listdir(out)):
        if f.startswith("part-"):
            with open(os.path.join(out, f), encoding="utf-8") as fh:
                lines += fh.read().splitlines()
    assert lines == ["Z\t1", "a\t5", "a'\t1", "b\t2", "é\t3"]
    assert sorted(tuple(r) for r in read_counts(spark, out).collect()) == sorted(tuple(r) for r in counts.collect())
    with pytest.raises(AnalysisException):
        write_counts(counts, out)


def test_line_and_document_readers_agree(spark, scratch):
    os.makedirs(f"{scratch}/in")
    texts = {"one.txt": "Hello World\r\nBye  World\n\n", "two.txt": "a\rb c"}
    for name, text in texts.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    lines = read_lines(spark, f"{scratch}/in")
    docs = read_documents(spark, f"{scratch}/in")
    assert {r.file_name for r in docs.collect()} == set(texts)
    assert {r.file_name for r in with_file_name(lines).collect()} == set(texts)
    by_line = sorted(tuple(r) for r in wordcount.word_count(lines).collect())
    by_doc = sorted(tuple(r) for r in wordcount.word_count(docs, "text").collect())
    assert by_line == by_doc


def test_odd_files_are_read_whole(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for name, text in {"a b+c.txt": "\ufeffTitle: X\n\ufeffword", "empty.txt": ""}.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)
    assert {r.file_name for r in with_file_name(read_lines(spark, f"{scratch}/in")).collect()} == {"a b+c.txt"}
    counts = text_folder_word_count(spark, f"{scratch}/in", f"{scratch}/counts")
    assert {tuple(r) for r in counts.collect()} == {("\ufeffTitle:", 1), ("X", 1), ("\ufeffword", 1)}
    with pytest.raises(AnalysisException):
        text_folder_word_count(spark, f"{scratch}/in", f"{scratch}/counts")
    meta = text_folder_metadata(spark, f"{scratch}/in", f"{scratch}/meta")
    assert {(r.file_name, r.title) for r in meta.collect()} == {("a b+c.txt", "X"), ("empty.txt", "")}


def test_byte_order_marks_stay_in_the_words_of_a_folder(spark, scratch):
    mark = "\ufeff"
    texts = [f"{mark}one two\r\none", f"{mark}one\n", f"{mark} one", "one\n\n", f"{mark}", f"{mark}\n{mark}x", "", f"x {mark}one\r"]
    os.makedirs(f"{scratch}/in")
    for i, text in enumerate(texts):
        with open(f"{scratch}/in/{i}.txt", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    got = text_folder_word_count(spark, f"{scratch}/in", f"{scratch}/counts")
    assert {r["word"]: r["count"] for r in got.collect()} == Counter(word for text in texts for word in re.findall(r"[^ \t\n\r\f]+", text))


def test_count_line_validation(spark):
    # Invented count lines, each malformed in its own way.
    rows = ["the\t12", "the\t12", "The\t3\r", "two\t1\r\r", "x y\t1", "\t4", "neg\t-1", "big\t9223372036854775808",
            "ok\t9223372036854775807", "tabs\t1\t2", "", "lett\t1a", "sp \t2"]
    df = spark.createDataFrame([("/output/wc_run1/part-r-0", r) for r in rows], "file_path string, line string")
    valid, malformed = countfiles.parse_count_lines(df)
    assert sorted((r["word"], r["count"]) for r in valid.collect()) == [("The", 3), ("ok", 9223372036854775807), ("the", 12)]
    assert malformed.count() == 9
    with pytest.raises(Exception, match="exceeds"):
        countfiles.merge_valid_counts(valid.unionByName(valid.withColumn("file_path", F.lit("/o/x")))).collect()


def test_count_changes_between_runs(spark):
    # Invented outputs of three runs.
    rows = [("/output/r1/part-r-0", "a\t1"), ("/output/r1/part-r-1", "b\t2"), ("/output/r2/part-r-0", "a\t1"),
            ("/output/r2/part-r-0", "c\t5"), ("/output/r3/part-r-0", "a\t4"), ("/output/r3/part-r-1", "a\t1"),
            ("/output/r3/part-r-0", "bad line")]
    valid, _ = countfiles.parse_count_lines(spark.createDataFrame(rows, "file_path string, line string"))
    got = sorted(tuple(r) for r in countfiles.count_changes(valid).collect())
    assert got == [("r2", "r1", "b", 0, 2), ("r2", "r1", "c", 5, 0), ("r3", "r2", "a", 5, 1), ("r3", "r2", "c", 0, 5)]
