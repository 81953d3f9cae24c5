"""Tokenisers, cleaners and header fields on small hand-made rows."""

import datetime as dt

from pyspark.ml.feature import StopWordsRemover

from leafmill.functions import (
    ENGLISH_STOP_WORDS,
    clean_text,
    extract_author,
    extract_encoding,
    extract_language,
    extract_release_date,
    extract_title,
    letter_tokens,
    parse_release_date,
    raw_tokens,
    remove_stop_words,
    split_clean_text,
)
from leafmill.operators import wordcount


def test_stop_words_equal_spark_default(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


def test_two_file_word_count(spark):
    lines = spark.createDataFrame(
        [("Hello World Bye World",), ("",), ("Hello Hadoop Goodbye Hadoop",), ("",)], "line string"
    )
    got = {r["word"]: r["count"] for r in wordcount.word_count(lines).collect()}
    assert got == {"Bye": 1, "Goodbye": 1, "Hadoop": 2, "Hello": 2, "World": 2}


def test_token_normalisations(spark):
    # Invented lines with apostrophes, punctuation, tabs and accents.
    rows = [("They're on that boat, They're ON!",), ("café\tbar x y ! & ^",), ("\f\r",)]
    df = spark.createDataFrame(rows, "line string")
    raw = {r["word"]: r["count"] for r in wordcount.word_count(df).collect()}
    assert raw["They're"] == 2 and raw["!"] == 1 and raw["x y"] == 1 and "" not in raw
    low = {r["word"]: r["count"] for r in wordcount.word_count(df, lowercase=True).collect()}
    assert low["they're"] == 2 and low["on"] == 1 and low["on!"] == 1
    letters = {r["word"]: r["count"] for r in wordcount.word_count(df, letters_only=True).collect()}
    assert letters == {"Theyre": 2, "on": 1, "that": 1, "boat": 1, "ON": 1, "cafbar": 1, "xy": 1}
    ll = {r["word"]: r["count"] for r in wordcount.word_count(df, lowercase=True, letters_only=True).collect()}
    assert ll == {"theyre": 2, "on": 2, "that": 1, "boat": 1, "cafbar": 1, "xy": 1}


def test_letters_delete_rather_than_blank(spark):
    df = spark.createDataFrame([("We're café x\ty 42",)], "line string")
    assert df.select(letter_tokens("line")).first()[0] == ["Were", "caf", "xy"]


def _fields(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    return df.select(
        extract_title("text").alias("title"),
        extract_release_date("text").alias("date"),
        extract_author("text").alias("author"),
        parse_release_date("text").alias("strict"),
        extract_language("text").alias("language"),
        extract_encoding("text").alias("encoding"),
    ).first()


def test_header_edge_cases(spark):
    r = _fields(spark, "Title: Alpha\r\nAuthor: Doe, Jane\r\nRelease Date: May 4, 2003\r\nLanguage: English\r\n")
    assert (r.title, r.date, r.author, r.strict, r.language) == ("Alpha", "May 4, 2003", "Doe", dt.date(2003, 5, 4), "English")
    r = _fields(spark, "The Project Gutenberg EBook of Beta, by X\nRelease Date: June 1, 1999 [EBook #7]\n")
    assert (r.title, r.date, r.author, r.strict) == ("Beta", "June 1, 1999", None, None)
    r = _fields(spark, "Subtitle: Gamma\nAuthor: A\tB\nRelease Date: August, 1989\n")
    assert (r.title, r.date, r.author, r.strict) == ("Gamma", "August, 1989", "A B", None)
    r = _fields(spark, "Title:\n\nAuthor: C\n")
    assert (r.title, r.date, r.author, r.strict) == ("Author: C", "", "C", None)
    r = _fields(spark, "The Project Gutenberg EBook of Delta\r\n")
    assert (r.title, r.date, r.author, r.strict) == ("", "", None, None)
    r = _fields(spark, "Author: ,\nRelease Date: February 30, 2003\n")
    assert (r.title, r.date, r.author, r.strict) == ("", "February 30, 2003", "", None)
    r = _fields(spark, "Release Date: MAY 04, 2003\nCharacter set encoding:  UTF-8 \r\n")
    assert (r.strict, r.encoding) == (dt.date(2003, 5, 4), "UTF-8")
    r = _fields(spark, "Release Date: Mar 4, 2003\n")
    assert r.strict is None


def test_cleaning_and_terms(spark):
    rows = [
        (1, "We're café\nx\ty 42"),
        (2, "head *** START OF IT *** Body_1! *** END OF IT tail"),
        (3, "a ***start of b *** START OF c"),
        (4, "!!!"),
        (5, None),
        (6, "The cat's hat—and THE dog"),
    ]
    df = spark.createDataFrame(rows, "id int, text string").select(
        "id", clean_text("text").alias("c"), remove_stop_words(split_clean_text(clean_text("text"))).alias("t")
    )
    got = {r.id: (r.c, r.t) for r in df.collect()}
    assert got[1] == ("we re café x y 42", ["re", "café", "x", "y", "42"])
    assert got[2] == ("it body_1", ["body_1"])
    assert got[3] == ("b", ["b"])
    assert got[4] == ("", [])
    assert got[5] == ("", [])
    assert got[6] == ("the cat s hat and the dog", ["cat", "hat", "dog"])


def test_raw_tokens_never_empty(spark):
    df = spark.createDataFrame([("  a\t\tb \r\n c\f",), ("",), (" ",)], "line string")
    assert [r[0] for r in df.select(raw_tokens("line")).collect()] == [["a", "b", "c"], [], []]


def test_split_lines(spark):
    rows = [("a", "x\r\ny\rz\n"), ("b", ""), ("c", "\n"), ("d", "﻿one\n\ntwo")]
    df = spark.createDataFrame(rows, "file_path string, text string")
    got = sorted(tuple(r) for r in wordcount.split_lines(df).collect())
    assert got == [("a", 1, "x"), ("a", 2, "y"), ("a", 3, "z"), ("c", 1, ""),
                   ("d", 1, "﻿one"), ("d", 2, ""), ("d", 3, "two")]
