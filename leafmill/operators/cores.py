"""The dense core of the author network.

An author's core is the largest ``k`` for which they belong to a group whose
members all have at least ``k`` links from within the group. Such a group is
what remains when authors with fewer links are removed again and again.

Links are quadratic in the authors of a year and are never built: an author's
links from a group follow from the group's releases in each year. A round of
removals therefore sends one count for each year to all tasks and gets as many
back, and authors stay where they are. Several ``k`` are tried in each round,
and only between those whose groups differ are further ones tried.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafmill.operators.network import WINDOW
from leafmill.session import cut_lineage

#: How many ``k`` are tried at once.
LEVELS = 64
#: Years have four digits.
YEARS = 10_000


@dataclass
class Group:
    """The releases of a group in each year, and its members' fewest and most links from within."""

    releases: np.ndarray
    least: int = 0
    most: int = 0


def _links(batch: pa.RecordBatch, releases: np.ndarray, window: int) -> np.ndarray:
    """Each author's links from a group that they belong to."""
    total = np.concatenate((np.zeros(window + 1, np.int64), releases.cumsum(), np.full(window, releases.sum())))
    near = total[2 * window + 1 :] - total[: -2 * window - 1]
    years = batch.column(1)
    gained = np.concatenate(([0], near[years.flatten().to_numpy()].cumsum()))
    ends = np.asarray(years.offsets) - years.offsets[0].as_py()
    return gained[ends[1:]] - gained[ends[:-1]] - batch.column(2).to_numpy()


def _remove_once(authors: DataFrame, groups: dict[int, Group], window: int) -> dict[int, Group]:
    """Each group without the members that have fewer than ``k`` links from within."""
    before = {k: group.releases for k, group in groups.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, years = np.diff(np.asarray(batch.column(1).offsets)), batch.column(1).flatten().to_numpy()
            for k, releases in before.items():
                links = _links(batch, releases, window)
                stays = links >= k
                if stays.any():
                    n = np.bincount(years[np.repeat(stays, sizes)], minlength=YEARS)
                    held = np.flatnonzero(n)
                    same = lambda value: pa.array(np.full(len(held), value, np.int64))
                    columns = [same(k), pa.array(held), pa.array(n[held]), same(links[stays].min()), same(links[stays].max())]
                    yield pa.RecordBatch.from_arrays(columns, ["k", "year", "n", "least", "most"])

    left = {k: Group(np.zeros(YEARS, np.int64), least=np.iinfo(np.int64).max) for k in groups}
    rows = authors.mapInArrow(count, "k bigint, year bigint, n bigint, least bigint, most bigint")
    for k, year, n, least, most in rows.groupBy("k", "year").agg(F.sum("n"), F.min("least"), F.max("most")).collect():
        left[k].releases[year] = n
        left[k].least, left[k].most = min(left[k].least, least), max(left[k].most, most)
    return left


def _settle(authors: DataFrame, groups: dict[int, Group], window: int) -> dict[int, Group]:
    """The groups that remain when nobody is left to remove."""
    settled = {}
    while groups:
        left = _remove_once(authors, groups, window)
        done = [k for k in groups if left[k].releases.sum() == groups[k].releases.sum()]
        settled |= {k: left.pop(k) for k in done}
        groups = left
    return settled


def author_cores(ay: DataFrame, window: int = WINDOW) -> DataFrame:
    """``author, core``: how tightly each author is tied into a group of linked authors.

    Takes distinct ``author, release_year``; authors without a link are absent.
    """
    own = F.count("*").over(Window.partitionBy("author").orderBy("release_year").rangeBetween(-window, window))
    # At most one row for each year.
    authors = ay.withColumn("own", own).groupBy("author").agg(F.collect_list("release_year").alias("years"), F.sum("own").alias("own"))
    authors = cut_lineage(authors)
    releases = np.zeros(YEARS, np.int64)
    for year, n in ay.groupBy("release_year").count().collect():
        releases[year] = n
    found = _settle(authors, {0: Group(releases)}, window)
    found[found[0].most + 1] = Group(np.zeros(YEARS, np.int64))
    while True:
        tried = sorted(found)
        # Between these, some authors' core is still open.
        gaps = [
            (low, high)
            for low, high in zip(tried, tried[1:])
            if found[low].releases.sum() > found[high].releases.sum() and found[low].least + 1 < high
        ][:LEVELS]
        if not gaps:
            break
        each = LEVELS // len(gaps)
        trials = {}
        for low, high in gaps:
            first, last = found[low].least + 1, high - 1
            ks = np.linspace(first, last, each).astype(int).tolist() if each > 1 else [(first + last) // 2]
            trials |= {k: Group(found[low].releases) for k in ks}
        found |= _settle(authors, trials, window)
    # Trials with the same group say the same.
    levels = {group.least: group.releases for group in found.values() if group.releases.any() and group.least > 0}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            core = np.zeros(batch.num_rows, np.int64)
            for k, releases in levels.items():
                core = np.where(_links(batch, releases, window) >= k, np.maximum(core, k), core)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(core)], ["author", "core"])

    return authors.mapInArrow(assign, "author string, core bigint").where("core > 0")
