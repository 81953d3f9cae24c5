"""The tab-separated word-count format: one ``word<TAB>count`` line per word.

Output is a folder of part files ordered by the UTF-8 bytes of the word,
across and within files, so concatenating the parts in name order gives one
sorted listing. The writer refuses an existing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_counts(counts: DataFrame, path: str, word: str = "word", count: str = "count") -> None:
    """Write ``counts`` as sorted ``word<TAB>count`` lines; fail if ``path`` exists."""
    (
        counts.orderBy(F.col(word))
        .select(F.concat_ws("\t", F.col(word), F.col(count).cast("string")).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`write_counts` back as ``word, count``.

    Part files are read whole: reading by lines would take U+FEFF at the
    start of a file for a byte order mark, where it may begin a word.
    """
    lines = spark.read.text(path, wholetext=True).select(F.explode(F.split("value", "\n")).alias("value")).where("value <> ''")
    parts = F.split(F.col("value"), "\t", 2)
    return lines.select(
        F.get(parts, 0).alias("word"), F.get(parts, 1).cast("bigint").alias("count")
    )
