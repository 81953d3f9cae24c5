"""Connected components of a large graph, by large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafmill.session import cut_lineage


def _star(edges: DataFrame, hub: str, leaf: str) -> DataFrame:
    """Tie each hub's leaves to the smallest node among them and the hub.

    The smallest node is found with partial sums and joined back, so that the
    edges of a busy hub may lie in many tasks.
    """
    least = edges.groupBy(hub).agg(F.min(leaf).alias("least")).select(hub, F.least(hub, "least").alias("least"))
    return edges.join(least, hub)


def _rounds(edges: DataFrame) -> DataFrame:
    # Large star: every node ties its larger neighbours to its smallest one.
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = _star(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
    # Small star: every node ties itself and its smaller neighbours to its smallest one.
    tied = _star(large, "a", "b")
    small = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(tied.select("a", F.col("least").alias("b")))
    return small.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of one orderable type, in any direction, with
    repeats, self-links and nulls allowed (the last two link nothing).
    Returns ``node, root`` for every node with a link to another one,
    the root itself included. The rounds grow with the logarithm of the
    longest path; each is stored in the shared checkpoint folder.
    """
    edges = (
        links.toDF("a", "b")
        .where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    edges, before = cut_lineage(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = cut_lineage(_rounds(edges))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
