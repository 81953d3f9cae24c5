"""Book-header fields as Spark Column expressions.

Two families of rules live here, both taken from how book files announce
their metadata:

* lenient metadata fields (title, release date text, language, encoding,
  release year): case-insensitive, first match anywhere in the text, ASCII
  ``\\s``, and ``''`` when a field is missing;
* strict network fields (author, parsed release date): Unicode ``\\s``,
  NULL when missing, and a release date that must be a real calendar date
  written as ``<Full month> <d>, <yyyy>``.

Each field is one or two JVM regular expressions over the text; a match is
first located with ``regexp_substr`` (NULL on a miss) so that a miss can be
told apart from an empty capture without scanning the text twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lenient metadata patterns (case-insensitive, ASCII \s).
TITLE_LINE = r"(?i)Title:\s*([^\r\n]+)"
BANNER_TITLE = r"(?i)The Project Gutenberg E[E]?book of ([^\r\n]*?)[,\n]"
RELEASE_DATE_TEXT = r"(?i)Release Date:\s*([A-Za-z]+(?:\s+[0-9]{1,2})?,?\s+[0-9]{4})"
LANGUAGE_LINE = r"(?i)Language:\s*([^\n]+)"
ENCODING_LINE = r"(?i)Character set encoding:\s*([^\n]+)"
FOUR_DIGITS = r"([0-9]{4})"

# Strict network patterns (case-insensitive, Unicode \s).
AUTHOR_FIELD = r"(?iU)Author:\s*([^\n,]+)"
RELEASE_DATE_LINE = r"(?iU)Release Date:\s*([^\n]+)"
# English month names, in calendar order, and the strict date shape.
MONTHS = (
    "January February March April May June July August September October November December"
).split()
STRICT_DATE_SHAPE = r"(?i)^(" + "|".join(MONTHS) + r") [0-9]{1,2}, [0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _capture_or_null(text: Column, pattern: str) -> Column:
    """Group 1 of the first match, or NULL when the pattern does not match."""
    match = F.regexp_substr(text, F.lit(pattern))
    return F.regexp_extract(match, pattern, 1)


def _capture_or_empty(text: Column, pattern: str) -> Column:
    return F.regexp_extract(text, pattern, 1)


def extract_title(text: Column | str) -> Column:
    """``Title:`` line (also inside ``Subtitle:``), else the banner title, trimmed.

    A ``Title:`` match wins even when its trimmed capture is ''.
    """
    t = _col(text)
    line = _capture_or_null(t, TITLE_LINE)
    banner = _capture_or_empty(t, BANNER_TITLE)
    return F.trim(F.coalesce(line, banner))


def extract_release_date(text: Column | str) -> Column:
    """``Month [day][,] year`` after ``Release Date:``, trimmed; the month is not checked."""
    return F.trim(_capture_or_empty(_col(text), RELEASE_DATE_TEXT))


def extract_language(text: Column | str) -> Column:
    """Rest of the ``Language:`` line, CRs removed, trimmed; not case-folded."""
    return F.trim(F.regexp_replace(_capture_or_empty(_col(text), LANGUAGE_LINE), "\r", ""))


def extract_encoding(text: Column | str) -> Column:
    """Rest of the ``Character set encoding:`` line, CRs removed, trimmed."""
    return F.trim(F.regexp_replace(_capture_or_empty(_col(text), ENCODING_LINE), "\r", ""))


def extract_release_year(release_date: Column | str) -> Column:
    """First run of four digits of the release-date text, as a string ('' if none)."""
    return F.regexp_extract(_col(release_date), FOUR_DIGITS, 1)


def _squeeze(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def extract_author(text: Column | str) -> Column:
    """First ``Author:`` field up to a comma or line end, whitespace squeezed.

    NULL when there is no field; '' for a blank capture such as ``Author: ,``.
    ``Doe, Jane`` gives ``Doe``; co-authors are not split; case is kept.
    """
    return _squeeze(_capture_or_null(_col(text), AUTHOR_FIELD))


def release_date_line(text: Column | str) -> Column:
    """The whole ``Release Date:`` line, squeezed; NULL when absent."""
    return _squeeze(_capture_or_null(_col(text), RELEASE_DATE_LINE))


def parse_release_date(text: Column | str) -> Column:
    """Strict release date: the whole line must read ``<Full month> <d>, <yyyy>``.

    Suffixes (``[EBook #7]``), abbreviated months, missing days and
    impossible dates (February 30) give NULL.
    """
    line = release_date_line(text)
    shaped = F.when(line.rlike(STRICT_DATE_SHAPE), line)
    return F.try_to_date(shaped, "MMMM d, yyyy")


# ---------------------------------------------------------------------------
# The same fields as DuckDB SQL expressions over a ``text`` column, for the
# SQL statements the tests compare the jobs with. RE2 has no Unicode \s, so
# the whitespace classes are spelled out.

ASCII_SPACE_SQL = r"[ \t\n\x0B\f\r]"
UNICODE_SPACE_SQL = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

TITLE_SQL = (
    rf"CASE WHEN regexp_matches(text, '(?i)Title:{ASCII_SPACE_SQL}*[^\r\n]') "
    rf"THEN trim(regexp_extract(text, '(?i)Title:{ASCII_SPACE_SQL}*([^\r\n]+)', 1), ' ') "
    r"ELSE trim(regexp_extract(text, '(?i)The Project Gutenberg E[E]?book of ([^\r\n]*?)[,\n]', 1), ' ') END"
)
RELEASE_DATE_TEXT_SQL = (
    rf"trim(regexp_extract(text, '(?i)Release Date:{ASCII_SPACE_SQL}*([A-Za-z]+(?:{ASCII_SPACE_SQL}+[0-9]{{1,2}})?,?"
    rf"{ASCII_SPACE_SQL}+[0-9]{{4}})', 1), ' ')"
)
LANGUAGE_SQL = rf"trim(replace(regexp_extract(text, '(?i)Language:{ASCII_SPACE_SQL}*([^\n]+)', 1), chr(13), ''), ' ')"
ENCODING_SQL = (
    rf"trim(replace(regexp_extract(text, '(?i)Character set encoding:{ASCII_SPACE_SQL}*([^\n]+)', 1), chr(13), ''), ' ')"
)
AUTHOR_SQL = (
    rf"CASE WHEN regexp_matches(text, '(?i)Author:{UNICODE_SPACE_SQL}*[^\n,]') "
    rf"THEN trim(regexp_replace(regexp_extract(text, '(?i)Author:{UNICODE_SPACE_SQL}*([^\n,]+)', 1), "
    rf"'{UNICODE_SPACE_SQL}+', ' ', 'g'), ' ') END"
)
RELEASE_DATE_LINE_SQL = (
    rf"CASE WHEN regexp_matches(text, '(?i)Release Date:{UNICODE_SPACE_SQL}*[^\n]') "
    rf"THEN trim(regexp_replace(regexp_extract(text, '(?i)Release Date:{UNICODE_SPACE_SQL}*([^\n]+)', 1), "
    rf"'{UNICODE_SPACE_SQL}+', ' ', 'g'), ' ') END"
)
_MONTHS_SQL = "[" + ", ".join(f"'{m.lower()}'" for m in MONTHS) + "]"


def strict_date_sql(line: str) -> str:
    """DuckDB expression: the strict release date of a squeezed date line, or NULL."""
    shape = "(?i)(" + "|".join(MONTHS) + ") [0-9]{1,2}, [0-9]{4}"
    m = f"list_position({_MONTHS_SQL}, lower(split_part({line}, ' ', 1)))"
    d = f"TRY_CAST(rtrim(split_part({line}, ' ', 2), ',') AS INTEGER)"
    y = f"TRY_CAST(split_part({line}, ' ', 3) AS INTEGER)"
    return (
        f"CASE WHEN regexp_full_match({line}, '{shape}') AND {y} >= 1 "
        f"AND {d} BETWEEN 1 AND day(last_day(make_date({y}, {m}, 1))) THEN make_date({y}, {m}, {d}) END"
    )
