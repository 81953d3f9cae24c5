"""Tokenisers and cleaners against plain-Python statements of the same rules."""

import re
from itertools import groupby

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leafmill.functions import clean_text, letter_tokens, raw_tokens, remove_stop_words, split_clean_text
from leafmill.functions.stopwords import ENGLISH_STOP_WORDS

# Invented text. Characters chosen to probe the rules: separators, other spaces, marks, digits
# of other scripts, apostrophes, underscores, and marker pieces.
ALPHABET = list("aZé_'!-*") + [" ", "\t", "\n", "\r", "\f", "\x0b", "\xa0", "\x85", " ", "　",
                               "﻿", "́", "٣", "Ⅻ", "ß", "İ", "Σ", "x"] + ["*** START OF ", "*** END OF "]
TEXTS = st.lists(st.sampled_from(ALPHABET), max_size=40).map("".join)

WHITESPACE = "\t\n\x0b\x0c\r \x85\xa0                　"


def between_markers(text: str) -> str:
    """The lower-cased words from the first start marker to the next marker of either kind."""
    markers = list(re.finditer(rf"\*\*\*[{re.escape(WHITESPACE)}]*(START|END) OF", text, re.IGNORECASE))
    begin = next((m.end() for m in markers if m[1].upper() == "START"), 0)
    stop = min((m.start() for m in markers if m.start() >= begin), default=len(text))
    runs = groupby(text[begin:stop].lower(), key=lambda c: c == "_" or c.isalpha() or c.isnumeric())
    return " ".join("".join(run) for inside, run in runs if inside)


def py_terms(text: str):
    clean = between_markers(text)
    words = clean.split(" ") if clean else []
    return [w for w in words if w not in ENGLISH_STOP_WORDS]


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(TEXTS, min_size=1, max_size=25))
def test_tokenisers_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select(
        "i", raw_tokens("t").alias("raw"), letter_tokens("t").alias("letters"), clean_text("t").alias("clean"),
        remove_stop_words(split_clean_text(clean_text("t")), lowered=True).alias("terms"),
    ).collect()
    for r in rows:
        text = texts[r.i]
        assert r.raw == re.findall(r"[^ \t\n\r\f]+", text)
        assert r.letters == re.sub(r"[^A-Za-z ]", "", text).split()
        assert r.clean == between_markers(text), repr(text)
        assert r.terms == py_terms(text), repr(text)


# Invented header fragments, assembled in random orders.
HEADER_PARTS = ["Title:", "Subtitle:", "The Project Gutenberg EBook of ", "The Project Gutenberg eBook of ",
                "Release Date:", "Language:", "Character set encoding:", "Author:", "AUTHOR: ", "May", "June",
                "February", "Mar", " 4", " 30", ", ", "2003", "1989", " [EBook #7]", "English", "Doe, Jane",
                " ", "\t", "\n", "\r\n", "\r", "\xa0", "x", ",", "utf-8 "]
HEADERS = st.lists(st.sampled_from(HEADER_PARTS), max_size=18).map("".join)
MONTHS = "January February March April May June July August September October November December".split()


def _first(pattern, text, flags):
    m = re.search(pattern, text, flags)
    return None if m is None else m.group(1)


def py_fields(text):
    a = re.IGNORECASE | re.ASCII
    title = _first(r"Title:\s*([^\r\n]+)", text, a)
    if title is None:
        title = _first(r"The Project Gutenberg E[E]?book of ([^\r\n]*?)[,\n]", text, a) or ""
    date = (_first(r"Release Date:\s*([A-Za-z]+(?:\s+[0-9]{1,2})?,?\s+[0-9]{4})", text, a) or "").strip(" ")
    lang = (_first(r"Language:\s*([^\n]+)", text, a) or "").replace("\r", "").strip(" ")
    author = _first(r"Author:\s*([^\n,]+)", text, re.IGNORECASE)
    if author is not None:
        author = re.sub(r"\s+", " ", author).strip(" ")
    line = _first(r"Release Date:\s*([^\n]+)", text, re.IGNORECASE)
    strict = None
    if line is not None:
        line = re.sub(r"\s+", " ", line).strip(" ")
        m = re.fullmatch(r"([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})", line)
        if m and m.group(1).capitalize() in MONTHS:
            import datetime as dt

            try:
                strict = dt.date(int(m.group(3)), MONTHS.index(m.group(1).capitalize()) + 1, int(m.group(2)))
            except ValueError:
                strict = None
    return title.strip(" "), date, lang, author, strict


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(HEADERS, min_size=1, max_size=25))
def test_header_fields_match_python(spark, texts):
    from leafmill.functions import (extract_author, extract_language, extract_release_date, extract_title,
                                    parse_release_date)

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", extract_title("t").alias("title"), extract_release_date("t").alias("date"),
                     extract_language("t").alias("lang"), extract_author("t").alias("author"),
                     parse_release_date("t").alias("strict")).collect()
    for r in rows:
        assert (r.title, r.date, r.lang, r.author, r.strict) == py_fields(texts[r.i]), repr(texts[r.i])
