"""Author network operators against brute force on small invented author-years."""

import random
from collections import defaultdict, deque

import pytest

from leafmill.operators import graph, network

EXAMPLE = [("A", 2000), ("A", 2000), ("A", 2003), ("B", 2005), ("C", 2006), ("D", 2020)]


def _ay(spark, rows):
    return spark.createDataFrame(rows, "author string, release_year int").distinct()


def _brute_edges(rows, window=5):
    ay = sorted(set(rows))
    return sorted(
        (a1, a2, y1, y2) for a1, y1 in ay for a2, y2 in ay if a1 != a2 and abs(y1 - y2) <= window
    )


def _random_rows(seed, n=60):
    rnd = random.Random(seed)
    authors = [f"Writer {i}" for i in range(12)] + ["", "Émile", "writer 1"]
    # A skewed author owns a large share of the rows.
    return [(rnd.choice(authors[:1] * 5 + authors), rnd.randint(1960, 2030)) for _ in range(n)]


def test_example_edges_and_degrees(spark):
    edges = network.influence_edges(_ay(spark, EXAMPLE))
    assert sorted(tuple(r) for r in edges.collect()) == _brute_edges(EXAMPLE)
    assert len(_brute_edges(EXAMPLE)) == 8
    degrees = {r.author: (r.in_degree, r.out_degree) for r in network.author_degrees(_ay(spark, EXAMPLE)).collect()}
    assert degrees == {"A": (3, 3), "B": (3, 3), "C": (2, 2)}


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("buckets", [1, 3])
def test_salted_band_join_equals_brute_force(spark, seed, buckets):
    rows = _random_rows(seed)
    got = sorted(tuple(r) for r in network.influence_edges(_ay(spark, rows), buckets=buckets).collect())
    assert got == _brute_edges(rows)


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_edge_free_degrees_equal_edge_counts(spark, seed):
    rows = _random_rows(seed)
    ay = _ay(spark, rows)
    want = {r.author: (r.in_degree, r.out_degree) for r in network.degrees_from_edges(network.influence_edges(ay)).collect()}
    got = {r.author: (r.in_degree, r.out_degree) for r in network.author_degrees(ay).collect()}
    assert got == want
    summary = network.network_summary(ay).first()
    assert summary.valid_records == len(set(rows))
    assert summary.connections == len(_brute_edges(rows))


def _adjacency(rows):
    adj = defaultdict(set)
    for a1, a2, _, _ in _brute_edges(rows):
        adj[a1].add(a2)
        adj[a2].add(a1)
    return adj


@pytest.mark.parametrize("seed", [7, 8, 9, 10])
def test_components_equal_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [(f"a{rnd.randint(0, 30)}", rnd.choice([1900, 1903, 1911, 1950, 1957, 1990, 1994, 2001, 2020]))
            for _ in range(40)]
    adj = _adjacency(rows)
    want = {}
    for start in adj:
        if start in want:
            continue
        seen, queue = {start}, deque([start])
        while queue:
            for nxt in adj[queue.popleft()]:
                if nxt not in seen:
                    seen.add(nxt)
                    queue.append(nxt)
        label = min(seen, key=lambda s: s.encode())
        for a in seen:
            want[a] = (label, len(seen))
    got = {r.author: (r.component, r.component_size) for r in graph.author_components(_ay(spark, rows)).collect()}
    assert got == want


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_hop_distance_equals_bfs(spark, seed):
    rnd = random.Random(seed)
    rows = [(f"a{rnd.randint(0, 25)}", rnd.randint(1900, 1980)) for _ in range(35)]
    source = rows[0][0]
    adj = _adjacency(rows)
    want, queue = {source: 0}, deque([source])
    while queue:
        cur = queue.popleft()
        for nxt in adj[cur]:
            if nxt not in want:
                want[nxt] = want[cur] + 1
                queue.append(nxt)
    got = {r.author: r.distance for r in graph.hop_distance(_ay(spark, rows), source).collect()}
    assert got == want


def test_plans_have_no_cartesian_product(spark):
    ay = _ay(spark, _random_rows(3))
    for df in (network.influence_edges(ay), network.author_degrees(ay)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_and_distances_on_tables(spark, data_root, folder):
    import os

    from leafmill.plans import network as jobs
    from tests.compare import duck

    data_dir = os.path.join(data_root, folder)
    _, edges = duck(data_dir, jobs.INFLUENCE_EDGES_SQL)
    _, books = duck(data_dir, jobs.AUTHORED_BOOKS_SQL)
    adj = defaultdict(set)
    for a1, a2, _, _ in edges:
        adj[a1].add(a2)
        adj[a2].add(a1)
    want_comp = {}
    for start in adj:
        if start in want_comp:
            continue
        seen, queue = {start}, deque([start])
        while queue:
            for nxt in adj[queue.popleft()]:
                if nxt not in seen:
                    seen.add(nxt)
                    queue.append(nxt)
        label = min(seen, key=lambda s: s.encode())
        want_comp.update({a: (label, len(seen)) for a in seen})
    got_comp = {r.author: (r.component, r.component_size) for r in jobs.author_components(spark, data_dir).collect()}
    assert got_comp == want_comp
    counts = defaultdict(int)
    for _, author, _ in books:
        counts[author] += 1
    source = min(counts, key=lambda a: (-counts[a], a.encode()))
    want_dist, queue = {source: 0}, deque([source])
    while queue:
        cur = queue.popleft()
        for nxt in adj[cur]:
            if nxt not in want_dist:
                want_dist[nxt] = want_dist[cur] + 1
                queue.append(nxt)
    got_dist = {r.author: r.distance for r in jobs.author_hop_distance(spark, data_dir).collect()}
    assert got_dist == want_dist
