"""Placing rows into shards with a hierarchical weighted hash tree.

A layout names each shard's region, rack and weight. A key descends the tree:
at every level each child makes a draw from a hash of the key and the child's
name, scaled by the child's weight, and the smallest draw wins. A child wins
with a probability proportional to its weight, and when one weight changes
only keys that this child gains or loses take another branch.

Everything is built from Column functions, so a placement is part of the
surrounding plan and needs no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.operators.ranking import number_rows
from leafmill.session import cut_lineage


@dataclass(frozen=True)
class Shard:
    """A shard's number, its place in the tree and its share of the keys."""

    shard: int
    rack: int
    region: int
    weight: float = 1.0


def regular_layout(shards: int, per_rack: int = 2, racks_per_region: int = 2) -> list[Shard]:
    """Shards 0 to ``shards - 1`` of equal weight, filling racks and regions in order."""
    return [Shard(s, s // per_rack, s // (per_rack * racks_per_region)) for s in range(shards)]


def with_new_region(layout: list[Shard], weight: float = 1.0) -> list[Shard]:
    """``layout`` and one more shard in a rack and region of its own.

    No weight of an existing subtree changes, so every key that moves moves
    into the new shard. (A shard added to an existing rack raises that
    region's weight, and keys that the region gains may land on any of its
    shards.)
    """
    top = [max(getattr(s, level) for s in layout) + 1 for level in ("shard", "rack", "region")]
    return [*layout, Shard(*top, weight)]


def _draw(key: Column, level: str, child: int, weight: float) -> Column:
    """An exponential draw with rate ``weight`` from a hash of key, level and child."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(child)), 11)
    uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / F.lit(float(weight))


def _choose(key: Column, level: str, weights: dict[int, float]) -> Column:
    if len(weights) == 1:
        return F.lit(next(iter(weights)))
    draws = [F.struct(_draw(key, level, c, w).alias("draw"), F.lit(c).alias("child")) for c, w in weights.items()]
    return F.least(*draws)["child"]


def place(df: DataFrame, key: str, layout: list[Shard], shard: str = "shard") -> DataFrame:
    """Add the shard of each row's ``key`` as int column ``shard``.

    The placement depends on the key and the layout alone. A null key is a
    key like any other; repeated keys share a shard. Shards of weight 0 get
    nothing.
    """
    layout = [s for s in layout if s.weight > 0]
    if not layout:
        raise ValueError("the layout has no shard with a positive weight")
    regions: dict[int, float] = defaultdict(float)
    racks: dict[int, dict[int, float]] = defaultdict(lambda: defaultdict(float))
    shards: dict[int, dict[int, float]] = defaultdict(dict)
    for s in layout:
        regions[s.region] += s.weight
        racks[s.region][s.rack] += s.weight
        shards[s.rack][s.shard] = s.weight

    def descend(parent: Column, level: str, children: dict[int, dict[int, float]]) -> Column:
        branches = [(parent == F.lit(p), _choose(F.col(key), level, c)) for p, c in children.items()]
        picked = F.when(*branches[0])
        for branch in branches[1:]:
            picked = picked.when(*branch)
        return picked

    region, rack = f"{shard}_region_of_key", f"{shard}_rack_of_key"
    return (
        df.withColumn(region, _choose(F.col(key), "region", regions))
        .withColumn(rack, descend(F.col(region), "rack", racks))
        .withColumn(shard, descend(F.col(rack), "shard", shards).cast("int"))
        .drop(region, rack)
    )


def shard_documents(docs: DataFrame, layout: list[Shard], grown: list[Shard]) -> DataFrame:
    """The shard of each document, its slot there, and its shard under ``grown``.

    Takes ``doc_id`` and ``text``; other columns are left out. Returns
    ``doc_id, size, text_crc32, shard, slot, grown_shard``: ``size`` is the
    text's UTF-8 bytes plus 1, a null text counts as empty, and slots run
    from 0 without gaps in each shard, in order of ``doc_id``. Repeated rows
    each get a slot. No rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = place(place(narrow, "doc_id", layout), "doc_id", grown, "grown_shard")
    # Numbering samples its input first; stored rows spare a second read of the texts.
    return number_rows(cut_lineage(placed), ["doc_id", "text_crc32", "size"], position="slot", group=["shard"])
