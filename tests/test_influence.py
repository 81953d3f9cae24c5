"""Influence scores against a linear solution over all links, on invented author-years."""

import random

import numpy as np
import pytest

from leafmill.operators import influence


def solved(rows, window=5):
    """The scores by solving the equations of all links at once."""
    ay = sorted(set(rows))
    links = [(a, b) for a, y in ay for b, z in ay if a != b and y < z <= y + window]
    names = sorted({name for link in links for name in link})
    at, n = {name: i for i, name in enumerate(names)}, len(names)
    passed = np.zeros((n, n))
    for a, b in links:
        passed[at[a], at[b]] += 1
    k = passed.sum(axis=0)
    passed = np.where(k > 0, passed / np.maximum(k, 1), 1 / max(n, 1))
    scores = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / max(n, 1)))
    return dict(zip(names, scores))


@pytest.mark.parametrize("seed", range(5))
def test_scores_solve_the_equations(spark, seed):
    rng = random.Random(seed)
    names = ["", "Émile", *(f"Writer {i}" for i in range(25))]
    # One author wrote a large share; some years lie far apart.
    rows = [(rng.choice(names + names[:1] * 9), rng.choice([rng.randint(1960, 2030), rng.randint(1, 9999)])) for _ in range(150)]
    ay = spark.createDataFrame(rows, "author string, release_year int").distinct()
    got = {r["author"]: r["score"] for r in influence.influence_rank(ay).collect()}
    want = solved(rows)
    assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1)
    assert all(got[a] == pytest.approx(want[a], rel=1e-4) for a in want)


def test_an_earlier_author_has_more_influence(spark):
    kind = "author string, release_year int"
    pair = influence.influence_rank(spark.createDataFrame([("A", 2000), ("B", 2005), ("C", 2030)], kind))
    assert {r["author"]: round(r["score"], 6) for r in pair.collect()} == {"A": 0.649123, "B": 0.350877}
    for rows in ([], [("A", 2000), ("A", 2001), ("B", 2000 + 20)], [("A", 2000), ("B", 2000)]):
        assert influence.influence_rank(spark.createDataFrame(rows, kind)).count() == 0
