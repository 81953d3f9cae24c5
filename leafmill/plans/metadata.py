"""Book metadata jobs: header fields, their distributions and file bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafmill.functions.header import (
    AUTHOR_SQL,
    ENCODING_SQL,
    LANGUAGE_SQL,
    RELEASE_DATE_LINE_SQL,
    RELEASE_DATE_TEXT_SQL,
    TITLE_SQL,
    strict_date_sql,
)
from leafmill.operators import editions, headers, metadata as md
from leafmill.plans._common import BOOK_COLUMNS, books, report
from leafmill.session import run_dir
from leafmill.sources.files import read_documents
from leafmill.sources.ingest import ingest_book_files as _ingest_book_files


def _meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.book_metadata(books(spark, data_dir))


def book_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, release date, language, encoding and release year of every book file."""
    return _meta(spark, data_dir)


def book_metadata_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the metadata table, then report books per year, top languages and mean title length.

    The three reports read the written table, so the header regexes run once.
    """
    return _write_and_report(_meta(spark, data_dir), output or run_dir(spark, "book_metadata"), "book_metadata")


def text_folder_metadata(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """The same table and reports for a folder of plain-text files, by file name."""
    meta = md.book_metadata(read_documents(spark, folder), key="file_name")
    return _write_and_report(meta, output, "text_folder_metadata")


def _write_and_report(meta: DataFrame, output: str, job: str) -> DataFrame:
    meta.write.parquet(output)
    meta = meta.sparkSession.read.parquet(output)
    report(
        job,
        table=output,
        books_per_year=[tuple(r) for r in md.books_per_year(meta).collect()],
        top_languages=[tuple(r) for r in md.top_languages(meta).collect()],
        avg_title_length=md.avg_title_length(meta).first()[0],
    )
    return meta


def book_header_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of each book's header, with values that run over several lines."""
    return headers.book_header_fields(books(spark, data_dir))


def edition_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages removed, inserted or moved between successive copies of the same book."""
    return editions.edition_changes(books(spark, data_dir, ["file_path", "file_name", "modified_at", "text"]))


def books_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books per extracted release year, the missing year ('') included."""
    return md.books_per_year(_meta(spark, data_dir))


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most common extracted language values, ranked."""
    return md.top_languages(_meta(spark, data_dir), 5)


def avg_title_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean title length in code points over all books."""
    return md.avg_title_length(_meta(spark, data_dir))


def title_length_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books, mean and longest title length per language value."""
    return md.title_length_by_language(_meta(spark, data_dir))


def encoding_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books per language and encoding, with subtotals and a grand total."""
    return md.encoding_by_language(_meta(spark, data_dir))


def approx_title_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of title length."""
    return md.title_length_quantiles(_meta(spark, data_dir))


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct file names and files with text, before similarity work."""
    return md.corpus_summary(books(spark, data_dir, ["file_name", "text"]))


def header_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many books miss each header field."""
    return md.header_completeness(books(spark, data_dir, ["text"]))


def release_year_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient metadata year against the strict release date, counted by outcome."""
    return md.release_year_agreement(books(spark, data_dir, ["text"]))


def latest_book_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest copy of each file name and the number of copies."""
    cols = ["file_name", "file_path", "modified_at", "file_size"]
    return md.latest_versions(books(spark, data_dir, cols, spread=False))


def exact_duplicate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books whose whole text is an exact copy of another book's, with their copy group."""
    return md.exact_duplicates(books(spark, data_dir, ["file_path", "file_name", "text"]))


def mirror_metadata_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names held in several folder trees, and how many distinct header values their copies carry."""
    meta = md.book_metadata(books(spark, data_dir, ["file_path", "file_name", "text"]), keep=("file_name",))
    return md.mirror_changes(meta)


def ingest_book_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load book files into a books table, quarantining files without text.

    Both lie in ``output`` (a fresh folder unless given); files that they
    hold already are not added again.
    """
    out = output or run_dir(spark, "books_table")
    report("ingest_book_files", table=f"{out}/books", quarantine=f"{out}/quarantine")
    return _ingest_book_files(spark, books(spark, data_dir, BOOK_COLUMNS, spread=False),
                              f"{out}/books", f"{out}/quarantine")


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL; the tests compare each job with it.

_METADATA_CTE = f"""
WITH fields AS (
  SELECT file_path, {TITLE_SQL} AS title, {RELEASE_DATE_TEXT_SQL} AS release_date,
         {LANGUAGE_SQL} AS language, {ENCODING_SQL} AS encoding
  FROM book_files),
meta AS (
  SELECT file_path, title, release_date, language, encoding,
         regexp_extract(release_date, '([0-9]{{4}})', 1) AS release_year
  FROM fields)
"""

BOOK_METADATA_SQL = _METADATA_CTE + "SELECT * FROM meta"
BOOKS_PER_YEAR_SQL = _METADATA_CTE + "SELECT release_year, count(*) AS count FROM meta GROUP BY release_year"
TOP_LANGUAGES_SQL = _METADATA_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, language) AS INTEGER) AS rank, language, count
  FROM (SELECT language, count(*) AS count FROM meta GROUP BY language))
WHERE rank <= 5
"""
AVG_TITLE_LENGTH_SQL = _METADATA_CTE + "SELECT avg(length(title)) AS avg_title_length FROM meta"
TITLE_LENGTH_BY_LANGUAGE_SQL = _METADATA_CTE + """
SELECT language, count(*) AS n_books, avg(length(title)) AS avg_title_length,
       CAST(max(length(title)) AS INTEGER) AS max_title_length
FROM meta GROUP BY language
"""
ENCODING_BY_LANGUAGE_SQL = _METADATA_CTE + """
SELECT language, encoding, count(*) AS count FROM meta GROUP BY ROLLUP (language, encoding)
"""
CORPUS_SUMMARY_SQL = r"""
SELECT count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
       count(*) FILTER (WHERE regexp_matches(text,
         '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]'))
         AS n_nonempty
FROM book_files
"""
HEADER_COMPLETENESS_SQL = f"""
WITH f AS (
  SELECT {TITLE_SQL} AS title, {RELEASE_DATE_TEXT_SQL} AS release_date, {LANGUAGE_SQL} AS language,
         {ENCODING_SQL} AS encoding, {AUTHOR_SQL} AS author, {RELEASE_DATE_LINE_SQL} AS date_line
  FROM book_files)
SELECT count(*) AS n_books,
       count(*) FILTER (WHERE title = '') AS no_title,
       count(*) FILTER (WHERE release_date = '') AS no_release_date,
       count(*) FILTER (WHERE language = '') AS no_language,
       count(*) FILTER (WHERE encoding = '') AS no_encoding,
       count(*) FILTER (WHERE author IS NULL) AS no_author,
       count(*) FILTER (WHERE ({strict_date_sql('date_line')}) IS NULL) AS no_strict_date
FROM f
"""
RELEASE_YEAR_AGREEMENT_SQL = f"""
WITH f AS (
  SELECT TRY_CAST(nullif(regexp_extract({RELEASE_DATE_TEXT_SQL}, '([0-9]{{4}})', 1), '') AS INTEGER) AS loose,
         {RELEASE_DATE_LINE_SQL} AS date_line
  FROM book_files),
g AS (SELECT loose, CAST(year({strict_date_sql('date_line')}) AS INTEGER) AS strict FROM f)
SELECT CASE WHEN loose IS NOT NULL AND strict IS NOT NULL THEN (CASE WHEN loose = strict THEN 'same' ELSE 'differ' END)
            WHEN loose IS NOT NULL THEN 'loose_only'
            WHEN strict IS NOT NULL THEN 'strict_only'
            ELSE 'neither' END AS outcome,
       count(*) AS count
FROM g GROUP BY outcome
"""
LATEST_BOOK_VERSIONS_SQL = """
SELECT file_name, arg_max(file_path, (modified_at, file_path)) AS file_path,
       max(modified_at) AS modified_at, arg_max(file_size, (modified_at, file_path)) AS file_size,
       count(*) AS n_copies
FROM book_files GROUP BY file_name
"""
INGEST_BOOK_FILES_SQL = r"""
SELECT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS file_name, file_size, modified_at, text
FROM book_files
WHERE regexp_matches(regexp_replace(text, '^\x{FEFF}', ''),
  '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
"""
EXACT_DUPLICATE_BOOKS_SQL = """
WITH h AS (SELECT file_path, file_name, sha256(text) AS digest FROM book_files),
g AS (SELECT digest, min(file_path) AS copy_group, count(*) AS n_copies FROM h GROUP BY digest HAVING count(*) > 1)
SELECT h.file_path, h.file_name, g.copy_group, g.n_copies FROM h JOIN g ON h.digest = g.digest
"""
MIRROR_METADATA_CHANGES_SQL = f"""
WITH m AS (
  SELECT file_name, regexp_extract(file_path, '^/corpus/([^/]+)/', 1) AS tree, {TITLE_SQL} AS title,
         {RELEASE_DATE_TEXT_SQL} AS release_date, {LANGUAGE_SQL} AS language, {ENCODING_SQL} AS encoding
  FROM book_files)
SELECT file_name, count(*) AS n_copies, count(DISTINCT tree) AS n_trees, count(DISTINCT title) AS n_titles,
       count(DISTINCT release_date) AS n_release_dates, count(DISTINCT language) AS n_languages,
       count(DISTINCT encoding) AS n_encodings
FROM m GROUP BY file_name HAVING count(DISTINCT tree) > 1
"""
