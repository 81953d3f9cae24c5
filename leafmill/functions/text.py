"""Tokenisers and cleaners as Spark Column expressions.

Everything here compiles to JVM regular expressions and string functions, so
it stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leafmill.functions.stopwords import ENGLISH_STOP_WORDS

# A raw token is a maximal run of characters other than space, tab, LF, CR and
# form feed. Other Unicode spaces (U+00A0, U+FEFF, ...) stay inside tokens.
RAW_TOKEN = r"[^ \t\n\r\f]+"

# Everything that is not an ASCII letter or U+0020 is deleted by the
# letters-only word counts ("We're" -> "Were", "x<TAB>y" -> "xy").
NOT_ASCII_LETTER_OR_SPACE = r"[^A-Za-z ]"
ASCII_WORD = r"[A-Za-z]+"

# Book markers; \s is Unicode whitespace and matching ignores case.
START_MARKER = r"(?iU)\*\*\*\s*START OF"
END_MARKER = r"(?iU)\*\*\*\s*END OF"

# Runs of anything but Unicode letters, numbers and underscore.
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_tokens(text: Column | str) -> Column:
    """Array of raw tokens in order, repeats kept; never an empty token."""
    return F.regexp_extract_all(_col(text), F.lit(RAW_TOKEN), 0)


def fold_case(text: Column | str) -> Column:
    """Full Unicode lower-casing."""
    return F.lower(_col(text))


def keep_ascii_letters(text: Column | str) -> Column:
    """Delete (not blank) every character except A-Z, a-z and U+0020."""
    return F.regexp_replace(_col(text), NOT_ASCII_LETTER_OR_SPACE, "")


def letter_tokens(text: Column | str, lowercase: bool = False) -> Column:
    """Words of the letters-only counts: delete non-letters, then split on spaces."""
    kept = keep_ascii_letters(text)
    if lowercase:
        kept = F.lower(kept)
    return F.regexp_extract_all(kept, F.lit(ASCII_WORD), 0)


def squeeze_whitespace(text: Column | str) -> Column:
    """Replace each run of Unicode whitespace by one space and trim spaces."""
    return F.trim(F.regexp_replace(_col(text), r"(?U)\s+", " "))


def strip_header(text: Column | str) -> Column:
    """Keep what lies between the first and second START marker (or to the end).

    Text without a marker is kept whole; the rest of the marker's line stays.
    """
    t = _col(text)
    return F.coalesce(F.get(F.split(t, START_MARKER, 3), 1), t)


def strip_footer(text: Column | str) -> Column:
    """Keep what precedes the first END marker."""
    return F.get(F.split(_col(text), END_MARKER, 2), 0)


def blank_punctuation(text: Column | str) -> Column:
    """Replace every character that is not a letter, number, underscore or
    whitespace with a space (``we're`` -> ``we re``)."""
    return F.regexp_replace(_col(text), r"(?U)[^\p{L}\p{N}_\s]", " ")


def tokenize(clean: Column | str) -> Column:
    """Lower-case and split cleaned text into its words, order and repeats kept."""
    return F.regexp_extract_all(F.lower(_col(clean)), F.lit(r"[\p{L}\p{N}_]+"), 0)


def clean_text(text: Column | str) -> Column:
    """Header and footer stripped, lower-cased, words joined by single spaces.

    Punctuation and whitespace both become separators; letters, numbers and
    underscores of any script survive. NULL text gives ''.
    """
    body = strip_footer(strip_header(F.coalesce(_col(text), F.lit(""))))
    return F.trim(F.regexp_replace(F.lower(body), NON_WORD_RUN, " "))


def split_clean_text(clean: Column | str) -> Column:
    """Split cleaned text at single spaces; '' gives an empty array."""
    # The text is named once, so that it is cleaned once.
    return F.filter(F.split(_col(clean), " "), lambda word: word != "")


def remove_stop_words(tokens: Column | str, words=ENGLISH_STOP_WORDS, lowered: bool = False) -> Column:
    """Drop stop words (compared in lower case), keeping order and repeats.

    ``lowered`` says the tokens are lower case already (as cleaned text is),
    which saves lower-casing every token.
    """
    stop = [w.lower() for w in words]
    if lowered:
        return F.filter(_col(tokens), lambda t: ~t.isin(stop))
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(stop))


def file_name_of(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)
