"""Column expressions: tokenisers, text cleaners and book-header fields."""

from leafmill.functions.header import (
    extract_author,
    extract_encoding,
    extract_language,
    extract_release_date,
    extract_release_year,
    extract_title,
    parse_release_date,
)
from leafmill.functions.stopwords import ENGLISH_STOP_WORDS
from leafmill.functions.text import (
    blank_punctuation,
    clean_text,
    file_name_of,
    fold_case,
    keep_ascii_letters,
    letter_tokens,
    raw_tokens,
    remove_stop_words,
    split_clean_text,
    squeeze_whitespace,
    strip_footer,
    strip_header,
    tokenize,
)

__all__ = [
    "ENGLISH_STOP_WORDS",
    "blank_punctuation",
    "tokenize",
    "clean_text",
    "extract_author",
    "extract_encoding",
    "extract_language",
    "extract_release_date",
    "extract_release_year",
    "extract_title",
    "file_name_of",
    "fold_case",
    "keep_ascii_letters",
    "letter_tokens",
    "parse_release_date",
    "raw_tokens",
    "remove_stop_words",
    "split_clean_text",
    "squeeze_whitespace",
    "strip_footer",
    "strip_header",
]
