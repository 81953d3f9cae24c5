"""Streaming sources and sinks shared by the incremental jobs.

A landing area is a parquet dataset that keeps receiving files: a folder,
or a single file for a corpus that has landed in one piece. The file stream
source remembers in its checkpoint which files it has read, so a restarted
job neither loses nor repeats files. Sinks write each micro-batch to its own
``batch_id=<n>`` folder with overwrite, so replaying a batch after a failure
replaces its output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafmill.sources.ingest import read_table_or_none


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the parquet files landing at ``path`` (a folder or one file)."""
    schema = spark.read.parquet(path).schema
    if not _is_dir(spark, path):
        # The file source watches folders or globs; a one-file glob watches the file.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``table/batch_id=<n>``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state (running counts, seen keys) in RocksDB, on local disk.

    The default store holds every key in executor memory; a word count over
    a large corpus has as many keys as distinct words. A provider the
    session already names is left alone.
    """
    if not spark.conf.get(STATE_STORE, None):
        spark.conf.set(STATE_STORE, ROCKSDB_STATE_STORE)


def run_until_caught_up(stream: DataFrame, on_batch, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything that has landed, in micro-batches, then stop.

    ``on_batch(batch_df, batch_id)`` is called per micro-batch. Progress is
    kept in ``checkpoint``; running again resumes after the last committed
    batch.
    """
    use_disk_backed_state(stream.sparkSession)
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batches written to ``table`` (with their ``batch_id``), or an empty frame."""
    df = read_table_or_none(spark, table)
    if df is None:
        return spark.createDataFrame([], f"{schema}, batch_id int")
    return df


# Batches written between two snapshots of a log table.
SNAPSHOT_EVERY = 16


def current_rows(spark: SparkSession, table: str, schema: str, reduce, snapshot_every: int | None = None,
                 before: int | None = None) -> DataFrame:
    """The current state of a batch log: ``reduce`` over a snapshot and the batches after it.

    ``table`` holds ``batch_id=<n>`` folders; ``reduce(rows)`` turns log rows
    (with ``batch_id``) into the current rows, and must give the same result
    when applied again to its own output plus later batches. When more than
    ``snapshot_every`` batches follow the newest snapshot, the current rows
    are written as a new snapshot (``<table>_snapshots/<last batch>``) and
    listed in a manifest; earlier batches are then never read again.

    With ``before``, only batches up to that number count: a batch that is
    processed again after a failure does not see what it wrote the first time.
    """
    if snapshot_every is None:
        snapshot_every = SNAPSHOT_EVERY
    manifest_path = f"{table}_snapshots/manifest"
    manifest = read_table_or_none(spark, manifest_path)
    last = None if manifest is None else manifest.agg(F.max("upto")).first()[0]
    log = read_batches(spark, table, schema)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    if last is not None:
        log = log.where(F.col("batch_id") > last).unionByName(
            spark.read.parquet(f"{table}_snapshots/{last}"))
    current = reduce(log)
    newest = log.agg(F.max("batch_id"), F.count_distinct("batch_id")).first()
    if newest[0] is not None and newest[1] > snapshot_every:
        upto = int(newest[0])
        current.write.mode("overwrite").parquet(f"{table}_snapshots/{upto}")
        spark.createDataFrame([(upto,)], "upto int").write.mode("append").parquet(manifest_path)
        current = reduce(spark.read.parquet(f"{table}_snapshots/{upto}"))
    return current
