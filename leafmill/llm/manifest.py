"""A Merkle tree over the rows of a table, with a proof for every row.

A row's leaf is the SHA-256 of its values. The leaves of each group, such as a
source, are hashed in runs of ``fanout`` until one digest is left, and the
groups' digests likewise, up to one root. Whoever knows the root can check any
row with its proof: the digests beside its path.

Only every few levels of a tree are stored. To extract proofs, each subtree
between two stored levels is built again from its stored nodes; its inner nodes
go into the proofs and are then forgotten. A subtree has a fixed number of
nodes, so that no task holds more, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafmill.operators.ranking import number_rows
from leafmill.session import cut_lineage


def row_digest(*values: Column) -> Column:
    """The SHA-256, in hex, of a row's values in their given order.

    Each value counts as its size in UTF-8 bytes, a colon and the value; a null as ``-``.
    """
    written = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written), 256)


def _digest_of(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _rebuild(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``nodes`` with the digest ``top`` of their subtree, its number ``subtree``, and their ``proof`` up to there.

    ``nodes`` has ``tree, place`` (gapless from 0) and ``digest``. A tree that
    is down to one node is not hashed again.
    """
    span = fanout**levels
    found = nodes.withColumn("subtree", F.floor(F.col("place") / span)).withColumn("top", F.col("digest"))
    # Fewer nodes than fit in the first subtree are the whole tree.
    size = F.count("*").over(Window.partitionBy("tree", "subtree"))
    found = found.withColumn("whole", F.when((F.col("subtree") == 0) & (size < span), size))
    steps = []
    for level in range(levels):
        width = fanout**level
        found = found.withColumn("run", F.floor(F.col("place") / (width * fanout)))
        members = Window.partitionBy("tree", "subtree", "run").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        # A node stands once among its siblings, whatever number of leaves it has.
        found = found.withColumn("siblings", F.collect_list(F.when(F.col("place") % width == 0, F.col("top"))).over(members))
        at = (F.floor(F.col("place") / width) % fanout).cast("int")
        side = lambda start, n: F.array_join(F.slice("siblings", start, n), "")
        hashed = F.col("whole").isNull() | (F.col("whole") > width)
        step = F.struct(side(F.lit(1), at).alias("before"), side(at + 2, F.lit(fanout)).alias("after"))
        steps.append(f"step{level}")
        found = found.withColumns({steps[-1]: F.when(hashed, step), "top": F.when(hashed, _digest_of(F.col("siblings"))).otherwise(F.col("top"))})
    return found.withColumn("proof", F.array_compact(F.array(*steps))).drop("whole", "run", "siblings", *steps)


def grow(nodes: DataFrame, fanout: int = 16, kept_every: int = 2) -> list[DataFrame]:
    """The stored levels of each tree, from its leaves to its top, every ``kept_every`` levels.

    The number of steps grows with the logarithm of the largest tree.
    """
    levels = [nodes]
    while not levels[-1].where("place > 0").isEmpty():
        tops = _rebuild(levels[-1].select("tree", "place", "digest"), fanout, kept_every).where(F.col("place") % fanout**kept_every == 0)
        levels.append(cut_lineage(tops.select("tree", F.col("subtree").alias("place"), F.col("top").alias("digest"))))
    return levels


def extract_proofs(levels: list[DataFrame], above: DataFrame, fanout: int = 16, kept_every: int = 2) -> DataFrame:
    """The leaves with their proofs, from the stored ``levels`` of their trees.

    ``above`` has one row for each ``tree``, with the ``proof`` of its top and
    any columns that all its leaves get.
    """
    more = [c for c in above.columns if c not in ("tree", "proof")]
    found = levels[-1].join(above, "tree")
    for nodes in levels[-2::-1]:
        upper = found.select("tree", F.col("place").alias("subtree"), F.col("proof").alias("upper"), *more)
        lower = _rebuild(nodes, fanout, kept_every).drop("top")
        found = lower.join(upper, ["tree", "subtree"]).withColumn("proof", F.concat("proof", "upper")).drop("subtree", "upper")
    return found


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with its proof."""
    return F.aggregate(proof, leaf, lambda digest, beside: F.sha2(F.concat(beside["before"], digest, beside["after"]), 256))


def prove_rows(rows: DataFrame, group: str, order: str, fanout: int = 16, kept_every: int = 2) -> DataFrame:
    """``rows`` with ``proof, subroot`` and ``root``, from their column ``leaf``.

    Leaves stand in ascending ``order`` within their ``group``, equal ones by
    digest, and groups in the order of their names; nulls come first in both.
    ``proof`` lists, from the leaf's level upwards, the joined digests
    ``before`` and ``after`` it in its run. Other columns stay, but own
    ones of the three names are replaced. No rows give no rows.
    """
    # A mark in front of names tells a null group from an empty name and keeps it first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    rows = rows.drop("proof", "subroot", "root")
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    keyed = rows.select(tree.alias("tree"), F.col(f"`{order}`").alias("order"), F.col("leaf").alias("digest"), kept.alias("row"))
    numbered = number_rows(cut_lineage(keyed), ["order", "digest"], "place", group=["tree"])
    levels = grow(numbered.select("tree", "place", "digest", "row"), fanout, kept_every)

    subroots = number_rows(levels[-1].select(F.col("tree").alias("name"), "digest"), ["name"], "place")
    tops = grow(cut_lineage(subroots.select(F.lit("").alias("tree"), "place", "digest", "name")), fanout, kept_every)
    root = tops[-1].select("tree", F.array().cast("array<struct<before: string, after: string>>").alias("proof"), F.col("digest").alias("root"))
    groups = extract_proofs(tops, root, fanout, kept_every).select(F.col("name").alias("tree"), "proof", F.col("digest").alias("subroot"), "root")
    return extract_proofs(levels, cut_lineage(groups), fanout, kept_every).select("row.*", "proof", "subroot", "root")
