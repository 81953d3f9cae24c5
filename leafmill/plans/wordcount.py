"""Word-count jobs over line files, book files and earlier count outputs."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafmill.functions.text import raw_tokens
from leafmill.operators import countfiles, wordcount
from leafmill.plans._common import books, report, text_lines
from leafmill.session import run_dir
from leafmill.sources.files import marked_words, read_lines
from leafmill.sources.ingest import ingest_text_lines as _ingest_text_lines
from leafmill.sources.sinks import read_counts, write_counts
from leafmill.sources.tables import load_table

# The file the single-file count reads unless told otherwise.
DEFAULT_ONE_FILE = "/corpus/text/omnibus/complete_works.txt"


def count_and_write(spark: SparkSession, lines: DataFrame, output: str, lowercase: bool = False,
                    letters_only: bool = False, text: str = "line", job: str = "word_count") -> DataFrame:
    """Count words of ``lines`` under one normalisation and write ``word<TAB>count``.

    Fails if ``output`` exists. Returns the written counts, read back, and
    logs the wall-clock time of the count-and-write.
    """
    started = time.perf_counter()
    counts = wordcount.word_count(lines, text, lowercase=lowercase, letters_only=letters_only)
    write_counts(counts, output)
    report(job, output=output, seconds=round(time.perf_counter() - started, 3))
    return read_counts(spark, output)


def raw_word_count_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every whitespace-separated token of all line files, case and punctuation kept."""
    lines = text_lines(spark, data_dir, ["line"])
    return count_and_write(spark, lines, output or run_dir(spark, "raw_word_count"), job="raw_word_count")


def lowercase_word_count_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Tokens of all line files after full Unicode lower-casing, punctuation kept."""
    lines = text_lines(spark, data_dir, ["line"])
    return count_and_write(spark, lines, output or run_dir(spark, "lowercase_word_count"), lowercase=True,
                           job="lowercase_word_count")


def letters_lowercase_word_count_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Words of ASCII letters only (everything else deleted), lower-cased."""
    lines = text_lines(spark, data_dir, ["line"])
    return count_and_write(spark, lines, output or run_dir(spark, "letters_lowercase_word_count"), lowercase=True,
                           letters_only=True, job="letters_lowercase_word_count")


def letters_word_count_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Words of ASCII letters only, case kept; the run is timed."""
    lines = text_lines(spark, data_dir, ["line"])
    return count_and_write(spark, lines, output or run_dir(spark, "letters_word_count"), letters_only=True,
                           job="letters_word_count")


def letters_word_count_one_file_job(spark: SparkSession, data_dir: str, path: str = DEFAULT_ONE_FILE,
                                    output: str | None = None) -> DataFrame:
    """The letters-only, case-kept count over the lines of one file.

    The path filter is pushed into the parquet scan.
    """
    lines = load_table(spark, data_dir, "text_lines", ["file_path", "line"]).where(F.col("file_path") == path)
    return count_and_write(spark, lines.select("line"), output or run_dir(spark, "letters_word_count_one_file"),
                           letters_only=True, job="letters_word_count_one_file")


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw token occurrence with file, offset and position."""
    return wordcount.word_tokens(text_lines(spark, data_dir))


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw token counts per line file."""
    return wordcount.word_count_per_file(text_lines(spark, data_dir, ["file_path", "line"], spread=False))


def line_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, blank lines, tokens, bytes and longest line per line file."""
    return wordcount.line_file_summary(text_lines(spark, data_dir))


def ingest_text_lines(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load line files into a lines table with provenance and line numbers.

    ``table`` is the table's folder (a fresh one unless given); lines that it
    holds already are not added again.
    """
    table = table or run_dir(spark, "lines_table")
    report("ingest_text_lines", table=table)
    return _ingest_text_lines(spark, text_lines(spark, data_dir, spread=False), table)


def book_files_word_count(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Raw token counts over whole book files, headers and trailers included."""
    docs = books(spark, data_dir, ["text"])
    return count_and_write(spark, docs, output or run_dir(spark, "book_files_word_count"), text="text",
                           job="book_files_word_count")


def text_folder_word_count(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Raw token counts over a folder of plain-text files, written to ``output``, which must not exist.

    Files are read by lines, so that Spark splits a large one over many tasks.
    """
    counts = wordcount.word_count(read_lines(spark, folder)).unionByName(marked_words(spark, folder))
    write_counts(wordcount.merge_counts(counts).where("count > 0"), output)
    report("text_folder_word_count", output=output)
    return read_counts(spark, output)


def book_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole book files split into numbered lines."""
    return wordcount.split_lines(books(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct raw tokens (HyperLogLog++) and the exact token total."""
    tokens = text_lines(spark, data_dir, ["line"]).select(F.explode(raw_tokens("line")).alias("word"))
    return tokens.agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("approx_distinct_words"),
        F.count("*").alias("n_tokens"),
    )


def approx_heavy_words(spark: SparkSession, data_dir: str, share: float = 0.00075) -> DataFrame:
    """Tokens holding at least ``share`` of all token occurrences, with their counts.

    One scan: per-task partial counts are merged by word, and the total is
    the sum of the merged counts. Counts are exact, which is within any
    allowed error; ``share`` sits between the must-report (0.1%) and
    must-not-report (0.05%) bounds. (A per-task Misra-Gries summary in
    Python was measured ten times slower than the JVM's partial
    aggregation, which already ships at most one row per word per task.)
    """
    counts = wordcount.word_count(text_lines(spark, data_dir, ["line"])).persist()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") >= F.lit(share * total)).select(
        "word", F.col("count").cast("bigint").alias("approx_count")
    )


def _count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "count_lines", ["file_path", "line"], spread_rows=True)


def parse_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ``file_path, word, count`` rows of earlier outputs; malformed lines quarantined."""
    valid, malformed = countfiles.parse_count_lines(_count_lines(spark, data_dir))
    out = run_dir(spark, "parse_count_files")
    malformed.write.parquet(f"{out}/malformed")
    valid.write.parquet(f"{out}/counts")
    report("parse_count_files", counts=f"{out}/counts", malformed=f"{out}/malformed")
    return spark.read.parquet(f"{out}/counts")


def merge_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One total per word over many earlier count outputs, written as ``word<TAB>count``."""
    valid, malformed = countfiles.parse_count_lines(_count_lines(spark, data_dir))
    report("merge_count_files", malformed_lines=malformed.count())
    out = run_dir(spark, "merge_count_files")
    write_counts(countfiles.merge_valid_counts(valid), out)
    return read_counts(spark, out)


def count_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose total count changed from one earlier run to the next, by run name."""
    valid, _ = countfiles.parse_count_lines(_count_lines(spark, data_dir))
    return countfiles.count_changes(valid)


def word_count_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per earlier run: files, valid rows, distinct words, total count, malformed lines."""
    return countfiles.counts_by_run(_count_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the tables (registered as views
# under their names); the tests compare each job with its statement.

_TOKEN = r"[^ \t\n\r\f]+"
_UNICODE_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _count_sql(tokens: str, table: str = "text_lines", where: str = "") -> str:
    return (
        f"SELECT word, count(*) AS count FROM (SELECT unnest({tokens}) AS word FROM {table} {where}) "
        "GROUP BY word"
    )


RAW_WORD_COUNT_SQL = _count_sql(f"regexp_extract_all(line, '{_TOKEN}')")
LOWERCASE_WORD_COUNT_SQL = _count_sql(f"regexp_extract_all(lower(line), '{_TOKEN}')")
LETTERS_LOWERCASE_WORD_COUNT_SQL = _count_sql(
    "regexp_extract_all(lower(regexp_replace(line, '[^A-Za-z ]', '', 'g')), '[a-z]+')"
)
LETTERS_WORD_COUNT_SQL = _count_sql("regexp_extract_all(regexp_replace(line, '[^A-Za-z ]', '', 'g'), '[A-Za-z]+')")
LETTERS_WORD_COUNT_ONE_FILE_SQL = _count_sql(
    "regexp_extract_all(regexp_replace(line, '[^A-Za-z ]', '', 'g'), '[A-Za-z]+')",
    where=f"WHERE file_path = '{DEFAULT_ONE_FILE}'",
)
BOOK_FILES_WORD_COUNT_SQL = _count_sql(f"regexp_extract_all(text, '{_TOKEN}')", table="book_files")

WORD_TOKENS_SQL = rf"""
SELECT file_path, "offset", CAST(i - 1 AS INTEGER) AS position, toks[i] AS word
FROM (SELECT file_path, "offset", toks, unnest(generate_series(1, len(toks))) AS i
      FROM (SELECT file_path, "offset", regexp_extract_all(line, '{_TOKEN}') AS toks FROM text_lines))
"""

WORD_COUNT_PER_FILE_SQL = rf"""
SELECT file_path, word, count(*) AS count
FROM (SELECT file_path, unnest(regexp_extract_all(line, '{_TOKEN}')) AS word FROM text_lines)
GROUP BY file_path, word
"""

LINE_FILE_SUMMARY_SQL = rf"""
WITH d AS (SELECT DISTINCT ON (file_path, "offset") file_path, "offset", line FROM text_lines)
SELECT file_path,
       count(*) AS n_lines,
       count(*) FILTER (WHERE regexp_full_match(line, '{_UNICODE_SPACE}*')) AS n_blank,
       CAST(sum(len(regexp_extract_all(line, '{_TOKEN}'))) AS BIGINT) AS n_tokens,
       CAST(sum(octet_length(encode(line))) AS BIGINT) AS n_bytes,
       CAST(max(length(line)) AS INTEGER) AS max_line_chars
FROM d GROUP BY file_path
"""

INGEST_TEXT_LINES_SQL = r"""
SELECT file_path, "offset", regexp_extract(file_path, '([^/]*)$', 1) AS file_name,
       row_number() OVER (PARTITION BY file_path ORDER BY "offset") AS line_no, line
FROM (SELECT DISTINCT ON (file_path, "offset") file_path, "offset", line FROM text_lines)
"""

BOOK_FILE_LINES_SQL = r"""
WITH parts AS (
  SELECT file_path, text, regexp_split_to_array(text, '\r\n|\r|\n') AS p FROM book_files),
kept AS (
  SELECT file_path,
         CASE WHEN text = '' THEN []
              WHEN regexp_matches(text, '[\r\n]$') THEN list_slice(p, 1, len(p) - 1)
              ELSE p END AS lines
  FROM parts)
SELECT file_path, CAST(i AS BIGINT) AS line_no, lines[i] AS line
FROM (SELECT file_path, lines, unnest(generate_series(1, len(lines))) AS i FROM kept)
"""

_PARSED_COUNT_LINES = r"""
WITH l AS (SELECT file_path, regexp_replace(line, '\r$', '') AS line FROM count_lines),
t AS (
  SELECT file_path, line,
         regexp_full_match(line, '[^ \t\r\n\f]+\t[0-9]+')
           AND TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) IS NOT NULL AS ok
  FROM l),
v AS (
  SELECT DISTINCT file_path, split_part(line, chr(9), 1) AS word,
         TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) AS count
  FROM t WHERE ok)
"""

PARSE_COUNT_FILES_SQL = _PARSED_COUNT_LINES + "SELECT file_path, word, count FROM v"

MERGE_COUNT_FILES_SQL = _PARSED_COUNT_LINES + "SELECT word, CAST(sum(count) AS BIGINT) AS count FROM v GROUP BY word"

WORD_COUNT_BY_RUN_SQL = _PARSED_COUNT_LINES + r"""
, runs AS (
  SELECT regexp_extract(file_path, '/output/([^/]+)/', 1) AS run,
         count(DISTINCT file_path) AS n_files,
         count(*) FILTER (WHERE NOT ok) AS n_malformed
  FROM t GROUP BY run),
vr AS (
  SELECT regexp_extract(file_path, '/output/([^/]+)/', 1) AS run,
         count(*) AS n_valid, count(DISTINCT word) AS n_words, CAST(sum(count) AS BIGINT) AS total_count
  FROM v GROUP BY run)
SELECT runs.run, n_files, coalesce(n_valid, 0) AS n_valid, coalesce(n_words, 0) AS n_words,
       coalesce(total_count, 0) AS total_count, n_malformed
FROM runs LEFT JOIN vr ON runs.run = vr.run
"""

COUNT_CHANGES_BETWEEN_RUNS_SQL = _PARSED_COUNT_LINES + r"""
, totals AS (
  SELECT regexp_extract(file_path, '/output/([^/]+)/', 1) AS run, word, CAST(sum(count) AS BIGINT) AS count
  FROM v GROUP BY ALL),
pairs AS (
  SELECT run, previous_run FROM (SELECT run, lag(run) OVER (ORDER BY run) AS previous_run
                                 FROM (SELECT DISTINCT run FROM totals))
  WHERE previous_run IS NOT NULL),
cur AS (SELECT t.run, p.previous_run, t.word, t.count FROM totals t JOIN pairs p ON t.run = p.run),
bef AS (SELECT p.run, p.previous_run, t.word, t.count AS previous_count FROM totals t JOIN pairs p ON t.run = p.previous_run)
SELECT coalesce(cur.run, bef.run) AS run, coalesce(cur.previous_run, bef.previous_run) AS previous_run,
       coalesce(cur.word, bef.word) AS word, coalesce(cur.count, 0) AS count,
       coalesce(bef.previous_count, 0) AS previous_count
FROM cur FULL JOIN bef ON cur.run = bef.run AND cur.word = bef.word
WHERE coalesce(cur.count, 0) <> coalesce(bef.previous_count, 0)
"""
