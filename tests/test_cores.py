"""Cores of the author network against plain removal of authors, on invented author-years."""

import random

import pytest

from leafmill.operators import cores

KIND = "author string, release_year int"


def removed_one_by_one(rows, window=5):
    """Each author's core by taking away the author with the fewest links, over and over."""
    links = [(a, b) for a, y in rows for b, z in rows if a != b and abs(y - z) <= window]
    left, core, k = {a for a, _ in rows}, {}, 0
    while left:
        degree = {a: sum(b == a and c in left for c, b in links) for a in left}
        last = min(left, key=degree.get)
        k = max(k, degree[last])
        core[last] = k
        left.remove(last)
    return {a: k for a, k in core.items() if k}


@pytest.mark.parametrize("seed, levels", [(0, 64), (1, 64), (2, 3), (3, 1)])
def test_cores_equal_plain_removal(spark, monkeypatch, seed, levels):
    monkeypatch.setattr(cores, "LEVELS", levels)
    rng = random.Random(seed)
    names = ["", "Émile", *(f"Writer {i}" for i in range(30))]
    # One author wrote a large share; some years are crowded, others lie at the ends of the calendar.
    years = [rng.randint(1990, 2000), rng.randint(1900, 2030), rng.choice([1, 3, 9997, 9999])]
    rows = {(rng.choice(names + names[:1] * 9), rng.choice([*years, rng.randint(1950, 2030)])) for _ in range(110)}
    found = cores.author_cores(spark.createDataFrame(sorted(rows), KIND))
    assert {r["author"]: r["core"] for r in found.collect()} == removed_one_by_one(rows)


def test_small_networks(spark):
    rows = [("A", 2000), ("A", 2003), ("B", 2005), ("C", 2006), ("D", 2020)]
    assert {tuple(r) for r in cores.author_cores(spark.createDataFrame(rows, KIND)).collect()} == {("A", 2), ("B", 2), ("C", 2)}
    for rows in ([], [("A", 2000), ("A", 2001)]):
        assert cores.author_cores(spark.createDataFrame(rows, KIND)).count() == 0
