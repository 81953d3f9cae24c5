"""Rejecting low-quality documents: base limits and robust multivariate outliers.

Each document is described by text statistics, transformed into a vector.
Within every language and source, the minimum-covariance-determinant estimate
finds the centre and spread of the tightest half of the documents, which
outliers cannot pull; documents whose Mahalanobis distance from it is too
large are rejected.

The estimate is refined in steps over the whole table. A step keeps only sums
for each group and distance band, so a group may hold any number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leafmill.session import cut_lineage

SYMBOLS = "#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: The least standard deviation that counts along each part of the vector: mean
#: word length, and the logarithms of symbols in 100 words, of repeated lines
#: and of repeated words in 100. Most groups have no repeated line at all; the
#: first one must not make an outlier there.
FLOORS = np.array([0.5, 0.4, 0.6, 1.0])
#: Squared distances above this are outliers: about one regular document in 100,000.
CUTOFF = 28.5
#: The median squared distance of regular documents (chi-squared, 4 degrees).
MEDIAN = 3.357
#: A source's estimate is mixed with that of its language, which weighs as much as
#: so many documents: large sources are judged by themselves, a first document by its language.
PRIOR_DOCUMENTS = 50
#: Estimates start from these shares of each part of the vector, and the tightest result is kept.
STARTS = (0.25, 0.5, 0.75)
#: A group's documents are dealt into so many parts for joins, as one source may hold most rows.
PARTS = 32


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """The figures of STATISTICS for one text.

    Words are runs of characters other than ASCII white space and
    ``word_chars`` their code points. ``n_repeat_words`` counts the words
    inside three-word windows that occur at least twice, ``n_dup_lines`` the
    lines with a word that equal an earlier line. A null text has no words.
    """
    if not text:
        return (0,) * 5
    # Splitting bytes cuts at ASCII white space alone.
    data = text.encode()
    words = data.split()
    n, repeated = len(words), 0
    if n > 3:
        numbers: dict[bytes, int] = {}
        ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
        # Number the pairs first, so that a window's number is exact for any text.
        pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
        _, window, count = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
        again = count[window] > 1
        covered = np.zeros(n, dtype=bool)
        for shift in range(3):
            covered[shift : shift + len(again)] |= again
        repeated = int(covered.sum())
    lines = [line for line in data.split(b"\n") if line.split(None, 1)] if b"\n" in data else []
    spaces = sum(map(text.count, " \t\n\x0b\x0c\r"))
    return n, len(text) - spaces, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def with_statistics(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with the statistics of ``text`` as a struct column ``name``."""
    kind = T.StructType([T.StructField(s, T.LongType()) for s in STATISTICS])
    at = docs.columns.index("text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_statistics(t.as_py()) for t in batch.column(at)], dtype=np.int64).reshape(-1, len(STATISTICS))
            figures = pa.StructArray.from_arrays([pa.array(x) for x in found.T.copy()], STATISTICS)
            yield pa.RecordBatch.from_arrays([*batch.columns, figures], [*batch.schema.names, name])

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField(name, kind)]))


def base_failed(s: Column) -> Column:
    """Too few words, or more than half of them repeated."""
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def _vector(s: Column) -> Column:
    share = lambda figure: F.log1p(100 * s[figure] / s["n_words"])
    return F.array(s["word_chars"] / s["n_words"], share("n_symbols"), F.log1p(s["n_dup_lines"]), share("n_repeat_words"))


def _distance(x: str, centre: str, inverse: str) -> Column:
    """The squared Mahalanobis distance; ``inverse`` holds the matrix row by row."""
    p = len(FLOORS)
    away = [F.col(x)[i] - F.col(centre)[i] for i in range(p)]
    return sum((F.col(inverse)[i * p + j] * away[i] * away[j] for i in range(p) for j in range(p)), F.lit(0.0))


def _for_parts(groups: DataFrame) -> DataFrame:
    """Rows about groups, repeated for every part of a group."""
    return groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))


def _refine(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """The centre and spread of the half of each group that lies nearest to the old centre.

    Documents are summed up by bands of distance, narrow enough that taking
    whole bands hardly passes the half. ``tightness`` is the logarithm of the
    half's determinant.
    """
    p = len(FLOORS)
    products = [(i, j) for i in range(p) for j in range(i, p)]
    x = lambda i: F.col("x")[i]
    bands = (
        vectors.join(_for_parts(estimates), ["group", "part"])
        .withColumn("band", F.floor(32 * F.log1p(_distance("x", "centre", "inverse"))))
        .groupBy("group", "start", "band")
        .agg(
            F.count("*").alias("n"),
            F.array(*[F.sum(x(i)) for i in range(p)]).alias("sums"),
            F.array(*[F.sum(x(i) * x(j)) for i, j in products]).alias("products"),
        )
    )

    def estimate(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("band")
        n = rows["n"].to_numpy().cumsum()
        last = int(np.searchsorted(2 * n, n[-1]))
        centre = np.stack(rows["sums"].iloc[: last + 1]).sum(axis=0) / n[last]
        spread = np.empty((p, p))
        for (i, j), total in zip(products, np.stack(rows["products"].iloc[: last + 1]).sum(axis=0)):
            spread[i, j] = spread[j, i] = total / n[last] - centre[i] * centre[j]
        half = spread + np.diag(np.maximum(FLOORS**2 - spread.diagonal(), 0))
        # The nearest half looks too tight: widen it until the median is as expected.
        spread *= max(1.0, np.expm1((rows["band"].iloc[last] + 1) / 32) / MEDIAN)
        spread[np.diag_indices(p)] = np.maximum(spread.diagonal(), FLOORS**2)
        found = {"n": n[-1], "tightness": np.linalg.slogdet(half)[1], "centre": [centre], "spread": [spread.ravel()], "inverse": [np.linalg.inv(spread).ravel()]}
        return pd.DataFrame({"group": rows["group"].iloc[0], "start": rows["start"].iloc[0], **found})

    kind = "group string, start int, n bigint, tightness double, centre array<double>, spread array<double>, inverse array<double>"
    return bands.groupBy("group", "start").applyInPandas(estimate, kind)


def _estimates(vectors: DataFrame, steps: int) -> DataFrame:
    """``group, n, centre, spread``: of the estimates from all starts, the one with the least determinant."""
    quantiles = [F.percentile_approx(F.col("x")[i], list(STARTS), 100_000) for i in range(len(FLOORS))]
    estimates = vectors.groupBy("group").agg(F.arrays_zip(*[q.alias(f"x{i}") for i, q in enumerate(quantiles)]).alias("starts"))
    estimates = estimates.select("group", F.posexplode("starts").alias("start", "at")).select(
        "group",
        "start",
        F.array(*[F.col("at")[f"x{i}"] for i in range(len(FLOORS))]).alias("centre"),
        F.array(*map(F.lit, np.diag(FLOORS**-2.0).ravel().tolist())).alias("inverse"),
    )
    for _ in range(steps):
        estimates = cut_lineage(_refine(vectors, estimates))
    best = F.min_by(F.struct("n", "centre", "spread"), F.struct("tightness", "start"))
    return estimates.groupBy("group").agg(best.alias("best")).select("group", "best.*")


def _mixed(own: DataFrame, shared: DataFrame) -> DataFrame:
    """``group, centre, inverse`` of sources, each mixed with its language's estimate."""
    weight = F.col("n") / (F.col("n") + PRIOR_DOCUMENTS)
    shared = shared.select(F.col("group").alias("pool"), F.col("centre").alias("c"), F.col("spread").alias("s"))
    mix = lambda a, b: F.zip_with(a, b, lambda x, y: weight * x + (1 - weight) * y)
    p = len(FLOORS)
    away = [F.col("centre")[i] - F.col("c")[i] for i in range(p)]
    between = F.array(*[weight * (1 - weight) * away[i] * away[j] for i in range(p) for j in range(p)])
    spread = F.zip_with(mix("spread", "s"), between, lambda x, y: x + y)

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(inverse=[np.linalg.inv(matrix.reshape(p, p)).ravel() for matrix in rows["inverse"]])

    mixed = own.join(shared, "pool").select("group", mix("centre", "c").alias("centre"), spread.alias("inverse"))
    return mixed.mapInPandas(invert, "group string, centre array<double>, inverse array<double>")


def fit_groups(described: DataFrame, name: str, steps: int = 5) -> tuple[DataFrame, Column]:
    """Estimates by language and source, and the column that names a row's group.

    Only documents that pass the base limits count. Null languages and
    sources are values like any other.
    """
    stats = F.col(name)
    key = F.to_json(F.struct("lang", "source"))
    pool = F.to_json(F.struct(F.lit(True).alias("all_sources"), "lang"))
    vectors = cut_lineage(described.where(~base_failed(stats)).select(key.alias("group"), pool.alias("pool"), _vector(stats).alias("x")))
    both = vectors.select(F.explode(F.array("group", "pool")).alias("group"), "x", F.pmod(F.hash("x"), F.lit(PARTS)).alias("part"))
    estimates = cut_lineage(_estimates(both, steps))
    own = estimates.join(vectors.select("group", "pool").distinct(), "group")
    return _mixed(own, estimates), key


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``verdict``: the statistics, ``base_failed, distance, kept``.

    Needs ``text, lang`` and ``source``; all columns and rows are kept, and an
    own column named ``verdict`` is replaced. Null and empty texts fail the
    base limits. A group of equal documents rejects none of them. No rows
    give no rows.
    """
    docs = docs.drop("verdict")
    described = with_statistics(docs, "verdict")
    estimates, key = fit_groups(with_statistics(docs.select("text", "lang", "source"), "verdict"), "verdict")
    s = F.col("d.verdict")
    own = [f"d.`{c}`" for c in docs.columns]
    joined = described.withColumn("verdict", F.struct("verdict.*", key.alias("group"), F.when(~base_failed(F.col("verdict")), _vector(F.col("verdict"))).alias("x")))
    joined = joined.alias("d").join(estimates.alias("e"), F.col("d.verdict.group") == F.col("e.group"), "left")
    distance = _distance("d.verdict.x", "e.centre", "e.inverse")
    failed = base_failed(s)
    return joined.select(
        *own,
        F.struct(
            *[s[c].alias(c) for c in STATISTICS],
            failed.alias("base_failed"),
            distance.alias("distance"),
            (~failed & F.coalesce(distance <= CUTOFF, F.lit(True))).alias("kept"),
        ).alias("verdict"),
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they were."""
    return judge(docs).where("verdict.kept").select(*[F.col(f"`{c}`") for c in docs.columns])
