"""Plain-text file sources: one row per line, or one row per whole file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafmill.functions.text import file_name_of

#: A word that a line begins with.
RAW_TOKEN_AT_START = r"^[^ \t\n\r\f]+"


def plain_path(path: str) -> Column:
    """A percent-encoded path as it is written on disk; a plus sign is one."""
    plain = F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B")))
    # Spark writes local paths with one slash in some places and with three in others.
    return F.regexp_replace(plain, "^file:/+", "file:///")


def read_lines(spark: SparkSession, paths) -> DataFrame:
    """One row per line of the files under ``paths``: ``file_path, line``.

    LF, CR and CRLF end a line and are not part of it; blank lines are rows.
    A byte order mark at the start of a file is not part of its first line.
    """
    return spark.read.text(paths).select(plain_path("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def marked_words(spark: SparkSession, paths) -> DataFrame:
    """``word, count``: what byte order marks change in the word counts of :func:`read_lines`.

    The reader drops a mark at the start of a file, where it belongs to the
    first word. A file has one if it is three bytes longer than its lines.
    """
    rows = spark.read.text(paths, lineSep="\n").select(
        "value", "_metadata.file_path", "_metadata.file_size", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")
    )
    first = F.min(F.when(F.col("file_block_start") == 0, F.struct("row", F.regexp_extract("value", RAW_TOKEN_AT_START, 0).alias("word"))))
    files = rows.groupBy("file_path", "file_size").agg(F.sum(F.octet_length("value") + 1).alias("read"), first.alias("first"))
    # The last line may end without a line break.
    word = files.where((F.col("file_size") - F.col("read")).isin(2, 3)).select("first.word")
    changed = F.array(F.struct("word", F.lit(-1).alias("count")), F.struct(F.concat(F.lit("\ufeff"), "word").alias("word"), F.lit(1).alias("count")))
    # A file of a mark alone has no lines. The length is known without reading a file.
    alone = spark.read.format("binaryFile").load(paths).where((F.col("length") == 3) & (F.col("content") == F.lit(b"\xef\xbb\xbf")))
    found = word.select(F.inline(changed)).where("word <> ''").unionByName(alone.select(F.lit("\ufeff").alias("word"), F.lit(1).alias("count")))
    return found.select("word", F.col("count").cast("bigint"))


def read_documents(spark: SparkSession, paths) -> DataFrame:
    """One row per whole file: ``file_path, file_name, file_size, modified_at, text``.

    A byte order mark stays in the text. Empty files are rows with an empty
    text, without ``modified_at``. Each file must fit in one row of one task;
    use :func:`read_lines` for files too large for that.
    """
    files = spark.read.format("binaryFile").load(paths)
    read = files.select(
        plain_path("_metadata.file_path").alias("file_path"),
        F.col("length").alias("file_size"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("text"),
    )
    # Spark lists empty files but gives no rows for them.
    listed = spark.createDataFrame([(path,) for path in files.inputFiles()], "path string").select(plain_path("path").alias("file_path"))
    empty = listed.join(read.select("file_path"), "file_path", "left_anti")
    whole = read.unionByName(empty.withColumns({"file_size": F.lit(0).cast("bigint"), "text": F.lit("")}), allowMissingColumns=True)
    return with_file_name(whole).select("file_path", "file_name", "file_size", "modified_at", "text")


def with_file_name(df: DataFrame, path: str = "file_path") -> DataFrame:
    """Add ``file_name``, the base name of the ``path`` column (text after its last '/')."""
    return df.withColumn("file_name", file_name_of(F.col(path)))
