"""Manifest proofs against a plain recursive tree, on small rows made up for the tests."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from leafmill.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root of ``leaves`` and, for each leaf, the digests beside its path."""
    nodes, under, beside = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        parents, below = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start : start + fanout]
            for n, members in enumerate(under[start : start + fanout]):
                for leaf in members:
                    beside[leaf] += run[:n] + run[n + 1 :]
            parents.append(digest(*run))
            below.append([leaf for members in under[start : start + fanout] for leaf in members])
        nodes, under = parents, below
    return nodes[0], beside


def plain_manifest(rows: list[tuple], fanout: int) -> dict:
    """Of each id: subroot, root and the digests beside its path; ``rows`` are (id, group, leaf)."""
    ordered = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2]))
    trees = [(list(members), plain_tree([r[2] for r in members], fanout)) for members in (list(g) for _, g in groupby(ordered, key=lambda r: r[1]))]
    root, above = plain_tree([top for _, (top, _) in trees], fanout)
    return {r[0]: (top, root, lower + upper) for (members, (top, besides)), upper in zip(trees, above) for r, lower in zip(members, besides)}


@pytest.mark.parametrize("fanout, kept_every, sizes", [(2, 2, {None: 1, "": 4, "a": 5, "é": 17, "z": 16}), (3, 1, {"a": 28}), (2, 3, {str(i): i + 1 for i in range(9)}), (16, 2, {"a": 300, "b": 256, "c": 1})])
def test_proofs_match_a_plain_tree(spark, fanout, kept_every, sizes):
    rows = [(1000 * g + i, name, digest(str(g), str(i)), "own") for g, (name, n) in enumerate(sizes.items()) for i in range(n)]
    frame = spark.createDataFrame(rows[::-1], "id bigint, source string, leaf string, place string")
    found = manifest.prove_rows(frame, "source", "id", fanout, kept_every)
    assert found.columns == ["id", "source", "leaf", "place", "proof", "subroot", "root"]
    want = plain_manifest([r[:3] for r in rows], fanout)
    got = found.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).withColumn("wrong", manifest.fold(F.lit("x"), F.col("proof"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["subroot"], r["root"]) == want[r["id"]][:2] and r["folded"] == r["root"] != r["wrong"]
        assert "".join(x["before"] + x["after"] for x in r["proof"]) == "".join(want[r["id"]][2])


def test_odd_rows_have_proofs(spark):
    rows = [(None, None, "a"), (1, None, None), (1, None, "b"), (2, "s", ""), (2, "s", ""), (3, "s", "x" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    leaf = manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    found = manifest.prove_rows(docs.withColumn("leaf", leaf), "source", "doc_id", fanout=2).collect()
    assert {r["leaf"] for r in found} == {digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)) for row in rows}
    assert len(found) == len(rows) and len({r["root"] for r in found}) == 1
    assert manifest.prove_rows(docs.withColumn("leaf", leaf).limit(0), "source", "doc_id").count() == 0
