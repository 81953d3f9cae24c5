"""Exact nearest vectors by inner product, with vector approximations.

Every vector has a small approximation: the cell, of a fixed width, that each
component lies in. Scanning the cells bounds every score from both sides.
Exact vectors are then read in the order of their bounds, until no unread one
can reach the k best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.operators.ranking import top_k_per_group
from leafmill.session import cut_lineage

#: Components are approximated by their multiples of 2 to this power.
CELL_BITS = 4
#: Approximations and queries that one task compares at once: a few tables of 16 MB.
VECTOR_BLOCK, QUERY_BLOCK = 4_096, 512


def to_integers(vector: str, scale: int = 1024) -> Column:
    """The components of a float array as ``floor(scale * x)``; null if any is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _candidates(cells: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query, the vectors whose bounds may reach the ``k`` best of their block."""
    width = (1 << CELL_BITS) - 1

    def padded(rows: pd.Series, length: int) -> np.ndarray:
        table = np.zeros((len(rows), length))
        for to, row in zip(table, rows):
            to[: len(row)] = row
        return table

    def bound(vectors: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(asked):
            length = max(vectors["cells"].map(len).max(), asked["vector"].map(len).max())
            low = padded(vectors["cells"], length) * (width + 1)
            q = padded(asked["vector"], length)
            least = np.maximum(q, 0) @ low.T + np.minimum(q, 0) @ (low + width).T
            most = least + width * np.abs(q).sum(axis=1)[:, None]
            place = max(0, least.shape[1] - k)
            reach = np.partition(least, place, axis=1)[:, place]
            for n, row in enumerate(most):
                near = np.flatnonzero(row >= reach[n])
                found.append(pd.DataFrame({"query": asked["query"].iloc[n], "key": vectors["key"].to_numpy()[near], "least": least[n, near], "most": row[near]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "key": [], "least": [], "most": []})

    blocks = lambda df, size: max(1, -(-df.count() // size))
    across, down = blocks(cells, VECTOR_BLOCK), blocks(queries, QUERY_BLOCK)
    part = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = cells.withColumn("x", part("key", across)).withColumn("y", each(down))
    right = queries.withColumn("y", part("query", down)).withColumn("x", each(across))
    group = ["x", "y"]
    return left.groupBy(group).cogroup(right.groupBy(group)).applyInPandas(bound, "query bigint, key bigint, least double, most double")


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vectors`` has ``vec_id`` and an integer array ``vector``; the rows for
    which ``queries`` holds are the queries. Returns ``query_id, rank``
    (from 1), ``vec_id, score``; ties go to the smaller id, and a query gets
    fewer rows if there are fewer others. Null vectors take no part. Components
    that the shorter of two vectors lacks count as zero. Rows repeated under
    one id count once. No query gives no rows.
    """
    rows = vectors.where("vector is not null and vec_id is not null").select("vec_id", "vector").distinct()
    # Equal vectors tie, so only the smallest ids of each can be among the k best.
    kept = top_k_per_group(rows, k + 1, ["vector"], [F.col("vec_id")], rank="place")
    exact = kept.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    exact = cut_lineage(exact.select(F.xxhash64("vector", F.col("ids")[0]).alias("key"), "vector", "ids"))
    asked = cut_lineage(rows.where(queries).select(F.xxhash64("vec_id", "vector").alias("query"), F.col("vec_id").alias("query_id"), "vector"))
    cells = exact.select("key", F.transform("vector", lambda x: F.shiftright(x, CELL_BITS)).alias("cells"))
    # The query's own row may be among the best, hence k + 1.
    near = cut_lineage(_candidates(cells, asked.drop("query_id"), k + 1))

    def read(wanted: DataFrame) -> DataFrame:
        pairs = wanted.join(asked.select("query", "query_id", F.col("vector").alias("q")), "query").join(exact, "key")
        score = F.aggregate(F.zip_with("q", "vector", lambda a, b: F.coalesce(a * b, F.lit(0))), F.lit(0).cast("bigint"), lambda s, x: s + x)
        scored = pairs.select("query", "query_id", score.alias("score"), F.explode("ids").alias("vec_id"))
        return scored.where("vec_id <> query_id")

    best_first = [F.col("score").desc(), F.col("vec_id")]
    ranked = top_k_per_group(near, 2**31 - 1, ["query"], [F.col("most").desc(), F.col("key")], rank="place")
    first = cut_lineage(top_k_per_group(read(ranked.where(F.col("place") <= 2 * k)), k, ["query"], best_first))
    certain = first.where(F.col("rank") == k).select("query", F.col("score").alias("kth"))
    rest = ranked.where(F.col("place") > 2 * k).join(certain, "query", "left").where("kth is null or most >= kth").drop("kth")
    found = first.drop("rank").unionByName(read(rest))
    return top_k_per_group(found, k, ["query", "query_id"], best_first).select("query_id", "rank", "vec_id", "score")
