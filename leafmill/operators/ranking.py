"""Ranking helpers that never funnel a whole table through one task.

* :func:`top_k` keeps the first k rows of a total order with
  ``orderBy().limit()`` (each task keeps its own k best, one task merges
  them) and numbers only those k rows.
* :func:`top_k_per_group` filters ``row_number() <= k`` over a window; Spark
  plans a partial per-task group limit below the shuffle, so a hot group
  ships at most k rows per task.
* :func:`number_rows` gives every row its 0-based position in a total order
  with a range partitioning and per-partition offsets, the distributed form
  of a global ``row_number()``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafmill.session import cut_lineage


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k in ``rank``."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, k, group: list[str], order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    ``k`` may be an int or a Column (a per-row limit such as a request's k).
    """
    w = Window.partitionBy(*group).orderBy(*order)
    limit = F.lit(k) if isinstance(k, int) else k
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= limit)


def number_rows(df: DataFrame, order: list[str], position: str = "position", group: list[str] = ()) -> DataFrame:
    """Add the 0-based position of each row in ``order`` (within ``group`` if given).

    ``group + order`` must identify a row, so that positions do not depend on
    which copy of a tie a task happens to read first. The rows are range
    partitioned on ``group + order`` and sorted; each task's rows are
    numbered locally, and a small table of per-(group, partition) counts
    supplies the offsets. No step holds more than one partition's rows.
    """
    keys = [*group, *order]
    n = max(df.sparkSession.sparkContext.defaultParallelism,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    # The counts and the rows must see the very same partitions. Plans that
    # differ only by pruned columns would sample their own range bounds, so
    # the numbered rows are materialised once in the shared checkpoint
    # folder; this also keeps positions stable if a task is lost later.
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy(*group, "_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        ranged.join(counts.select(*group, "_part", "_first", "_before"), [*group, "_part"])
        .withColumn(position, (F.col("_row") - F.col("_first") + F.col("_before")).cast("bigint"))
        .drop("_part", "_row", "_first", "_before")
    )
