"""Influence passed on through the author network.

An earlier release influences later ones of other authors, so every edge with
``year1 < year2`` is a link by which author2 passes score to author1. The
links are quadratic in the authors of a year and are never built: what an
author receives for a release is the running sum, over the following years, of
what all authors of those years pass on, less the author's own share.

The iteration therefore only has to find one number for each release year.
Each round sends these (at most 10,000, as years have four digits) to all tasks and gets
as many back; authors stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafmill.operators.network import WINDOW, year_histogram
from leafmill.session import cut_lineage

DAMPING = 0.85
#: Years are at most this.
LAST_YEAR = 9999


def _linked_authors(ay: DataFrame, window: int) -> DataFrame:
    """``author, years, links_in, own`` of every author with a link.

    ``links_in`` counts links from others; ``own`` the pairs of own releases
    that would be links if they were of different authors.
    """
    near = year_histogram(ay)
    span = lambda first, last: F.coalesce(F.sum("n").over(Window.orderBy("release_year").rangeBetween(first, last)), F.lit(0))
    near = near.select("release_year", span(-window, -1).alias("before"), span(1, window).alias("after"))
    later = F.count("*").over(Window.partitionBy("author").orderBy("release_year").rangeBetween(1, window))
    # At most one row for each year.
    per_author = ay.withColumn("own", later).join(F.broadcast(near), "release_year").groupBy("author").agg(
        F.collect_list("release_year").alias("years"), F.sum("before").alias("before"), F.sum("after").alias("after"), F.sum("own").alias("own")
    )
    return per_author.where("before > own or after > own").select("author", "years", (F.col("before") - F.col("own")).alias("links_in"), "own")


def _received(years: pa.ListArray, passed_on: np.ndarray, window: int) -> np.ndarray:
    """What each author gets from all releases up to ``window`` years after theirs, own ones included."""
    total = np.concatenate(([0.0], passed_on.cumsum(), np.full(window, passed_on.sum())))
    year = years.values.to_numpy(zero_copy_only=False)
    gained = np.concatenate(([0.0], (total[year + 1 + window] - total[year + 1]).cumsum()))
    ends = np.asarray(years.offsets)
    return gained[ends[1:]] - gained[ends[:-1]]


def influence_rank(ay: DataFrame, window: int = WINDOW, damping: float = DAMPING, tolerance: float = 1e-7) -> DataFrame:
    """``author, score``: influence passed on by later authors, who count more the more influence they have.

    With ``n`` linked authors, every one starts from ``(1 - damping) / n``
    and receives ``damping`` of what others pass on, each in equal parts over
    the links that lead to them. Authors influenced by nobody pass their score on to all.
    Scores are positive and sum to 1. Takes distinct ``author,
    release_year``; authors without a link are absent.
    """
    authors = cut_lineage(_linked_authors(ay, window))
    n = authors.count()
    if not n:
        return authors.select("author", F.lit(0.0).alias("score"))

    def unscaled(batch: pa.RecordBatch, passed_on: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each author's score for a start of 1, and what they pass on by each link."""
        links, own = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.float64) for i in (2, 3))
        gained = 1 + damping * _received(batch.column(1), passed_on, window)
        # An author's own share of what was received is taken back: score = gained - damping * own * score / links.
        by_link = np.divide(gained, links + damping * own, out=np.zeros(len(links)), where=links > 0)
        return np.where(links > 0, by_link * links, gained), by_link

    def next_round(passed_on: np.ndarray) -> np.ndarray:
        """What all authors pass on in each year; the last number is the score of those influenced by nobody."""

        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(LAST_YEAR + 2)
            for batch in batches:
                score, by_link = unscaled(batch, passed_on[:-1])
                years = batch.column(1)
                per_release = np.repeat(by_link, np.diff(np.asarray(years.offsets)))
                sums[:-1] += np.bincount(years.flatten().to_numpy(), per_release, LAST_YEAR + 1)
                sums[-1] += score[by_link == 0].sum()
            held = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], ["year", "total"])

        found = np.zeros(LAST_YEAR + 2)
        for year, total in authors.mapInArrow(step, "year bigint, total double").groupBy("year").agg(F.sum("total")).collect():
            found[year] = total
        return found

    # Anderson's method: the next guess is the mix of earlier rounds that would have changed least.
    guess, guesses, changes = np.zeros(LAST_YEAR + 2), [], []
    while True:
        change = next_round(guess) - guess
        if np.abs(change).sum() <= tolerance * np.abs(guess).sum():
            break
        guesses.append(guess)
        changes.append(change)
        guess = guess + change
        if len(changes) > 1:
            moved, turned = np.diff(guesses, axis=0).T, np.diff(changes, axis=0).T
            guess = guess - (moved + turned) @ np.linalg.lstsq(turned, change, rcond=None)[0]
    start = (1 - damping) / (n - damping * guess[-1])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(start * unscaled(batch, guess[:-1])[0])], ["author", "score"])

    return authors.mapInArrow(score, "author string, score double")
