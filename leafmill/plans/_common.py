"""Shared helpers of the jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from leafmill.sources.tables import load_table

log = logging.getLogger("leafmill")

BOOK_COLUMNS = ["file_path", "file_name", "file_size", "modified_at", "text"]


def books(spark: SparkSession, data_dir: str, columns=("file_path", "text"), spread: bool = True) -> DataFrame:
    """The ``book_files`` table, pruned to ``columns`` and spread for regex work."""
    return load_table(spark, data_dir, "book_files", list(columns), spread_rows=spread)


def text_lines(spark: SparkSession, data_dir: str, columns=("file_path", "offset", "line"), spread: bool = True) -> DataFrame:
    """The ``text_lines`` table, pruned to ``columns`` and spread for regex work."""
    return load_table(spark, data_dir, "text_lines", list(columns), spread_rows=spread)


# The figures of the latest run of each job, by job name.
REPORTS: dict[str, dict] = {}


def report(job: str, **figures) -> None:
    """Record a job's figures (counts, timings) and log them on the ``leafmill`` logger."""
    REPORTS[job] = dict(figures)
    log.info("%s: %s", job, ", ".join(f"{k}={v}" for k, v in figures.items()))
