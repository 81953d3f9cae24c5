"""Connectivity of the author network without building its edge list.

Two author-years are linked when their authors differ and their years are
at most ``window`` apart. Everything an edge can connect is therefore
described by years: the authors active within the window of an occupied
year Y form one connected set C(Y) whenever it holds two or more authors
(any two of them are linked directly or through the author at Y), and every
edge lies inside some C(Y). So:

* components are unions of the sets C(Y) that share an author; the graph
  whose nodes are the years Y has at most 10,000 nodes (four-digit years),
  small enough for a union-find on the Spark driver, and authors are
  mapped onto it with joins;
* breadth-first distances advance through year sets: the authors one hop
  further are those with a year inside the window of a year already
  reached. Each step is one distributed semi-join; only year sets (at most
  10,000 values) come back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafmill.operators.network import WINDOW


def _year_frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _union_find(pairs) -> dict[int, int]:
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def author_components(ay: DataFrame, window: int = WINDOW) -> DataFrame:
    """``author, component, component_size`` for every author with an edge.

    ``component`` is the smallest author (byte order) of the connected set.
    """
    spark = ay.sparkSession
    occupied = ay.select(F.col("release_year").alias("center")).distinct()
    near = (
        ay.select("author", F.explode(F.sequence(F.col("release_year") - window,
                                                 F.col("release_year") + window)).alias("center"))
        .join(F.broadcast(occupied), "center")
        .distinct()
    )
    valid = near.groupBy("center").agg(F.count("*").alias("n")).where(F.col("n") >= 2).select("center")
    members = near.join(F.broadcast(valid), "center").persist()
    roots = members.groupBy("author").agg(F.min("center").alias("root"))
    links = members.join(roots, "author").select("center", "root").distinct().collect()
    comp = _union_find((r["center"], r["root"]) for r in links)
    comp_df = _year_frame(spark, sorted(comp.items()) or [], "root int, comp int")
    author_comp = roots.join(F.broadcast(comp_df), "root").select("author", "comp")
    # One row per component; components are unions of year centers.
    stats = author_comp.groupBy("comp").agg(
        F.min("author").alias("component"), F.count("*").alias("component_size")
    )
    return author_comp.join(F.broadcast(stats), "comp").select("author", "component", "component_size")


def _expand(years: set[int], window: int) -> set[int]:
    return {y + d for y in years for d in range(-window, window + 1)}


def hop_distance(ay: DataFrame, source: str, window: int = WINDOW) -> DataFrame:
    """``author, distance``: fewest edges from ``source``; unreachable authors are absent."""
    spark = ay.sparkSession
    ay = ay.persist()
    reached = {r[0] for r in ay.where(F.col("author") == source).select("release_year").distinct().collect()}
    if not reached:
        return spark.createDataFrame([], "author string, distance int")
    reach_level: dict[int, int] = {}
    frontier_window: set[int] = set()
    level = 0
    while True:
        level += 1
        window_years = _expand(reached, window)
        new_years = window_years - frontier_window
        if not new_years:
            break
        for y in new_years:
            reach_level[y] = level
        frontier_window = window_years
        hit = _year_frame(spark, [(y,) for y in sorted(window_years)], "release_year int")
        authors = ay.join(F.broadcast(hit), "release_year", "left_semi").select("author").distinct()
        years = ay.join(authors, "author", "left_semi").select("release_year").distinct().collect()
        reached |= {r[0] for r in years}
    levels = _year_frame(spark, sorted(reach_level.items()), "release_year int, level int")
    dist = ay.join(F.broadcast(levels), "release_year").groupBy("author").agg(F.min("level").alias("distance"))
    return dist.select(
        "author",
        F.when(F.col("author") == source, F.lit(0)).otherwise(F.col("distance")).cast("int").alias("distance"),
    )


def hop_distance_from_top_author(authored: DataFrame, ay: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distances from the author with the most authored books (ties: smallest author)."""
    top = (
        authored.groupBy("author").agg(F.count("*").alias("n"))
        .orderBy(F.desc("n"), F.asc("author")).limit(1).collect()
    )
    if not top:
        return ay.sparkSession.createDataFrame([], "author string, distance int")
    return hop_distance(ay, top[0]["author"], window)
