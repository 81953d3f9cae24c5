"""Similarity scoring in committed batches that a stopped run resumes.

The candidates' scores are computed once and written to the run folder.
Batches of ``batch_size`` consecutive candidates are then ranked and
committed in groups: each group's rows go to the result table under their
batch numbers, and a marker records the group as done. A restarted run
reads the markers and continues with the first group not yet done, so no
batch is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafmill.operators import similarity as sim
from leafmill.sources.ingest import read_table_or_none

RESULT_SCHEMA = (
    "batch int, rank int, target_file string, other_path string, other_file string, cosine_sim double"
)


def restartable_batches(spark: SparkSession, score: Callable[[], tuple[DataFrame, DataFrame]], state: str,
                        batch_size: int = 100, k: int = 5, batches_per_commit: int = 10,
                        stop_after: int | None = None) -> DataFrame:
    """Per-batch top k, committed group by group under ``state``.

    ``score`` gives the scores and the candidates. It is called only if
    ``state`` holds no scores yet, so a resumed run fits no model again.

    A commit holds ``batches_per_commit`` batches, whatever the corpus size,
    and records each of them by number.

    ``stop_after`` ends the run after that many commits (to stop a run on
    purpose); calling again with the same ``state`` resumes it.
    """
    scored_path = f"{state}/scores"
    if read_table_or_none(spark, scored_path) is None:
        scores, candidates = score()
        positions = sim.candidate_positions(candidates)
        batched = scores.join(
            positions.select(F.col("file_path").alias("other_path"),
                             F.floor(F.col("position") / batch_size).cast("int").alias("batch")),
            "other_path",
        )
        batched.write.mode("overwrite").parquet(scored_path)
    batched = spark.read.parquet(scored_path)
    top = batched.agg(F.max("batch")).first()[0]
    n_batches = 0 if top is None else top + 1
    done_path = f"{state}/done"
    done_df = read_table_or_none(spark, done_path)
    done = set() if done_df is None else {r[0] for r in done_df.distinct().collect()}
    pending = [batch for batch in range(n_batches) if batch not in done]
    for commit, first in enumerate(range(0, len(pending), batches_per_commit)):
        if commit == stop_after:
            break
        group = pending[first : first + batches_per_commit]
        ranked = sim.most_similar_per_batch_from_batched(batched.where(F.col("batch").isin(group)), k)
        ranked.write.mode("overwrite").parquet(f"{state}/results/first_batch={group[0]}")
        spark.createDataFrame([(batch,) for batch in group], "batch int").write.mode("append").parquet(done_path)
    results = read_table_or_none(spark, f"{state}/results")
    if results is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return results.select("batch", "rank", "target_file", "other_path", "other_file", "cosine_sim")
