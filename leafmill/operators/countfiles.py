"""Parsing earlier word-count outputs (``word<TAB>count`` lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_BIGINT = 9223372036854775807
# A valid line: a word without space, tab, CR, LF or form feed, one TAB, and
# decimal digits. \z, not $, so that a second trailing CR is not forgiven.
VALID_LINE = r"^[^ \t\r\n\f]+\t[0-9]+\z"


def classify_count_lines(lines: DataFrame) -> DataFrame:
    """``lines`` plus ``word, count`` (NULL when malformed) and ``reason`` (NULL when valid).

    One trailing CR is removed first.
    """
    line = F.regexp_replace(F.col("line"), r"\r\z", "")
    parts = F.split(line, "\t", -1)
    word = F.get(parts, 0)
    digits = F.get(parts, 1)
    value = digits.try_cast("bigint")
    reason = (
        F.when(line == "", "blank line")
        .when(F.size(parts) < 2, "no tab")
        .when(F.size(parts) > 2, "more than one tab")
        .when(word == "", "empty word")
        .when(word.rlike(r"[ \t\r\n\f]"), "whitespace in word")
        .when(~digits.rlike(r"^[0-9]+\z"), "count is not a non-negative integer")
        .when(value.isNull(), "count exceeds 64 bits")
    )
    return lines.select(
        "*",
        F.when(reason.isNull(), word).alias("word"),
        F.when(reason.isNull(), value).alias("count"),
        reason.alias("reason"),
    )


def parse_count_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split count lines into distinct valid rows and malformed lines.

    Returns ``(valid, malformed)``: ``file_path, word, count`` with a line
    delivered twice kept once, and ``file_path, line, reason``.
    """
    classified = classify_count_lines(lines)
    valid = classified.where(F.col("reason").isNull()).select("file_path", "word", "count").distinct()
    malformed = classified.where(F.col("reason").isNotNull()).select("file_path", "line", "reason")
    return valid, malformed


def checked_bigint_sum(col: str, what: str) -> F.Column:
    """Exact sum of a bigint column that fails instead of wrapping past 2^63 - 1."""
    total = F.sum(F.col(col).cast("decimal(20,0)"))
    return F.when(
        total > F.lit(MAX_BIGINT).cast("decimal(20,0)"),
        F.raise_error(F.lit(f"{what} exceeds 9223372036854775807")),
    ).otherwise(total).cast("bigint")


def merge_valid_counts(valid: DataFrame) -> DataFrame:
    """``word, count``: total of each word over all files."""
    return valid.groupBy("word").agg(checked_bigint_sum("count", "a word's total count").alias("count"))


def counts_by_run(lines: DataFrame) -> DataFrame:
    """Per run folder: files, distinct valid rows, distinct words, total, malformed lines."""
    classified = classify_count_lines(lines).withColumn(
        "run", F.regexp_extract(F.col("file_path"), r"/output/([^/]+)/", 1)
    )
    per_line = classified.groupBy("run").agg(
        F.count_distinct("file_path").alias("n_files"),
        F.count_if(F.col("reason").isNotNull()).alias("n_malformed"),
    )
    valid = classified.where(F.col("reason").isNull()).select("run", "file_path", "word", "count").distinct()
    per_valid = valid.groupBy("run").agg(
        F.count("*").alias("n_valid"),
        F.count_distinct("word").alias("n_words"),
        checked_bigint_sum("count", "a run's total count").alias("total_count"),
    )
    return per_line.join(per_valid, "run", "left").select(
        "run",
        "n_files",
        F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce("total_count", F.lit(0)).cast("bigint").alias("total_count"),
        F.col("n_malformed").cast("bigint").alias("n_malformed"),
    )


def run_of(path) -> F.Column:
    """The run folder of an output file: the folder name after ``/output/``."""
    return F.regexp_extract(path, r"/output/([^/]+)/", 1)


def count_changes(valid: DataFrame) -> DataFrame:
    """Words whose total count differs between a run and the run before it.

    ``valid``: distinct valid rows ``file_path, word, count``. Runs are
    ordered by name; each run after the first is compared with the one
    before. Rows: ``run, previous_run, word, count, previous_count``, a
    missing word counting 0. Totals per (run, word) are aggregates; the run
    order is a window over the distinct run names only.
    """
    totals = valid.select(run_of(F.col("file_path")).alias("run"), "word", "count").groupBy("run", "word").agg(
        checked_bigint_sum("count", "a word's total count in a run").alias("count")
    )
    runs = totals.select("run").distinct()
    pairs = runs.select("run", F.lag("run").over(Window.orderBy("run")).alias("previous_run")).where(
        F.col("previous_run").isNotNull()
    )
    current = totals.join(F.broadcast(pairs), "run")
    before = totals.select(F.col("run").alias("previous_run"), "word", F.col("count").alias("previous_count")).join(
        F.broadcast(pairs), "previous_run"
    )
    both = current.join(before, ["run", "previous_run", "word"], "full")
    return both.select(
        "run",
        "previous_run",
        "word",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("previous_count", F.lit(0)).cast("bigint").alias("previous_count"),
    ).where(F.col("count") != F.col("previous_count"))
