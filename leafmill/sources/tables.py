"""Loading the corpus tables.

A data folder holds one parquet dataset per table (``<dir>/<name>.parquet``,
a file or a folder of files). Loaders select only the columns a job needs,
so the scan reads nothing else, and leave filters to Catalyst so that they
reach the parquet reader.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Most text of one task that counts words. Its table of counts can take 25 times as much memory.
PIECE_BYTES = 8 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow scan over the cluster's cores before heavy per-row work.

    Large inputs already arrive in many splits and are left alone; a table
    stored as one or two row groups would otherwise run all its regular
    expressions in one or two tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def text_pieces(df: DataFrame, text: str) -> int:
    """Number of tasks for counting the words of the column ``text``: each gets a bounded amount, and every core is busy."""
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(size / PIECE_BYTES))


def load_table(spark: SparkSession, data_dir: str, name: str, columns=None, spread_rows: bool = False) -> DataFrame:
    """Read ``name`` from ``data_dir``, pruned to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    return spread(df) if spread_rows else df
