"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints of eight bytes that differ in at most ``d`` bits share at
least ``8 - d`` bytes at the same positions. An inverted index lists the
fingerprints by the bytes they hold at several positions at once, so that its
lists stay short however many documents there are. Within a list, the shared
positional bytes of each pair are counted, pairs that reach the guaranteed
minimum are kept, and their differing bits are counted to verify them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leafmill.operators.components import connected_components
from leafmill.session import cut_lineage

#: Fingerprints of one list that a task compares at once. Longer lists are cut
#: into parts of this size, and every two parts are compared.
LIST_PART = 50_000


def fingerprint(text: str | None, words: int = 3) -> int:
    """The 64-bit SimHash of a text's shingles of ``words`` words.

    A-Z are lower-cased; words are runs of bytes other than ASCII white space.
    Repeated shingles count each time. A shorter text is one shingle, and one
    without words has fingerprint 0. A bit is set if it is set in over half of
    the shingles' XXH64 hashes (seed 42).
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(found) - words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[i:j], 42) for i, j in zip(starts[:n].tolist(), ends[-n:].tolist())), dtype="<u8", count=n
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 65_536):
        part = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, name: str, words: int = 3) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed long in column ``name``."""
    at = docs.columns.index("text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(at)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.view(np.int64))], [*batch.schema.names, name])

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField(name, T.LongType())]))


def _positions(most_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions of which every close pair shares at least one whole.

    The positions are dealt into groups; the bytes that a pair is sure to
    share leave one group with enough of them. With up to 3 bits, two groups
    of four positions give eight sets of three.
    """
    shared = 8 - most_bits
    groups = max(1, min(shared, 2 if most_bits > 1 else 1))
    size = -(-shared // groups)
    return [s for g in range(groups) for s in combinations(range(g * 8 // groups, (g + 1) * 8 // groups), size)]


def _join_close(found: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one list as all close pairs would.

    Walks each component from its first member and compares only with those
    not reached yet, so that a dense group costs about one pass.
    """
    links: list[tuple[int, int]] = []
    left = np.unique(found)
    while len(left) > 1:
        first, left = left[0], left[1:]
        frontier = [first]
        while frontier and len(left):
            node = frontier.pop()
            shared = (left.view(np.uint8).reshape(-1, 8) == np.array([node]).view(np.uint8)).sum(axis=1)
            near = np.flatnonzero(shared >= 8 - most_bits)
            # Bits are counted without a sign: NumPy counts those of a negative number's absolute value.
            near = near[np.bitwise_count((left[near] ^ node).view(np.uint64)) <= most_bits]
            if len(near):
                reached = left[near]
                links += [(int(first), int(x)) for x in reached]
                frontier += list(reached)
                left = np.delete(left, near)
    return links


def close_links(distinct: DataFrame, most_bits: int = 3, part: int = LIST_PART) -> DataFrame:
    """Links ``a, b`` whose components are those of all pairs within ``most_bits``.

    ``distinct`` holds each fingerprint once.
    """
    if not 0 <= most_bits <= 7:
        raise ValueError("most_bits must lie between 0 and 7")
    keys = []
    for n, places in enumerate(_positions(most_bits)):
        mask = sum(0xFF << (8 * p) for p in places)
        signed = mask - 2**64 if mask >= 2**63 else mask
        keys.append(F.struct(F.lit(n).alias("places"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("bytes")))
    index = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    # Lists longer than a part are compared part by part.
    long = index.groupBy("key").count().where(F.col("count") > part).select("key", F.ceil(F.col("count") / part).alias("parts"))
    cut = index.join(long, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    blocks = cut.select(
        "key",
        "fingerprint",
        F.explode(F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda other: F.struct(F.least(mine, other).alias("x"), F.greatest(mine, other).alias("y")))).alias("block"),
    )
    lists = blocks.groupBy("key", "block").agg(F.collect_list("fingerprint").alias("found")).where(F.size("found") > 1).select("found")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [x for found in batch.column(0) for x in _join_close(found.values.to_numpy(), most_bits)]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return lists.mapInArrow(linked, "a bigint, b bigint").distinct()


def _components(docs: DataFrame, words: int, most_bits: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, fingerprint`` of each row, and the component of each fingerprint."""
    marked = cut_lineage(with_fingerprint(docs.select("doc_id", "text"), "fingerprint", words).drop("text"))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(close_links(distinct.select("fingerprint"), most_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    return marked, rooted.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, words: int = 3, most_bits: int = 3) -> DataFrame:
    """The fingerprint and component of each document.

    Takes ``doc_id`` and ``text`` (other columns are left out) and returns
    ``doc_id, fingerprint`` (16 hex digits) and ``component_id``: the smallest
    ``doc_id`` reachable over pairs of fingerprints that differ in at most
    ``most_bits`` bits. Null and wordless texts have fingerprint 0 and are
    linked like any other. Every input row gives a row; no rows give none.
    """
    marked, rooted = _components(docs, words, most_bits)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    of = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(of, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words: int = 3, most_bits: int = 3) -> DataFrame:
    """One row of each component of near duplicates, with its columns as they were.

    The row with the smallest ``doc_id`` stays; null ids come last, and of
    rows repeated under one id one stays.
    """
    _, rooted = _components(docs, words, most_bits)
    order = F.struct(F.col("first").isNull(), "first", "fingerprint")
    kept = rooted.groupBy("root").agg(F.min(order)["fingerprint"].alias("kept_fingerprint"), F.min("first").alias("kept_id")).drop("root")
    name = "simhash_of_text"
    own = with_fingerprint(docs, name, words)
    same = (F.col(name) == F.col("kept_fingerprint")) & F.col("doc_id").eqNullSafe(F.col("kept_id"))
    return own.join(kept, same).dropDuplicates([name, "doc_id"]).select(*[F.col(f"`{c}`") for c in docs.columns])
