"""Passages that repeat across documents, found by collinear chaining.

1. Seeds: of every run of ``window`` consecutive k-word shingles, the one with
   the least hash. Texts that share a run of ``window + k - 1`` words share a
   seed, wherever the run stands.
2. Every seed that occurs elsewhere is matched with its first occurrence in
   the corpus. A passage held by many documents so gives one match for each
   occurrence, never one for each pair. As that first document may hold only a
   fragment, sequences of repeated seeds are matched with their own first
   occurrence as well. Words changed between two seeds do not break a sequence.
3. Within a document, matches with the same other document are chained: both
   positions must ascend, and gaps cost. A Fenwick tree of best scores finds
   each match's best predecessor.
4. The words around each chain are aligned, and the longest stretches that are
   similar enough are kept.

Documents are known by ``doc_id``: rows without one take no part, and rows that
share one count as one document.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from leafmill.session import cut_lineage

K = 5
WINDOW = 16
#: What a word of gap between two seeds costs, as a share of a seed's K words.
GAP_COST = 0.05
#: Excerpts asked of one document are dealt into at most so many lists.
ASKED_PARTS = 512
#: Words beside a chain that alignment may reach. A shared run goes on for less than
#: K + WINDOW words after its last seed, unless its words repeat themselves.
MARGIN = 100
#: Repeated seeds in a row that are looked up as one: with about nine words from one to the
#: next, fragments of fewer than 50 words hold no sequence of all lengths up to here.
SEQUENCE = 6
#: Characters of text that are searched for seeds at once.
SEED_CHUNK = 200_000
#: Documents and pairs of them that a task works on at once, and bytes of excerpts.
DOCS_AT_ONCE = 500
EXCERPT_BYTES = 4_000_000


#: Which bytes are ASCII white space.
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, from 0 to ``n - 1``."""
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return factors.cumprod(dtype=np.uint64)


def _word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, from one running sum over the bytes, and where it starts."""
    data = np.frombuffer(text, np.uint8)
    space = np.concatenate(([True], _IS_SPACE[data], [True]))
    edge = np.flatnonzero(space[1:] != space[:-1])
    start, end = edge[::2], edge[1::2]
    size = 1 << max(16, len(data).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(_BASE, size)[: len(data)], out=total[1:])
    # The inverse power takes the word's place in the text out of its sum.
    return (total[end] - total[start]) * _powers(_INVERSE, size)[start], start


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sliding(best: np.ufunc, x: np.ndarray, window: int) -> np.ndarray:
    """``best`` over each run of ``window`` elements."""
    width = 1
    while width < window:
        step = min(width, window - width)
        x, width = best(x[:-step], x[step:]), width + step
    return x


def _between(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the disjoint ranges."""
    some = ends > starts
    change = np.zeros(n + 1, np.int8)
    change[starts[some]] += 1
    change[ends[some]] -= 1
    return change[:n].cumsum(dtype=np.int8).astype(bool)


def _spaced(at: np.ndarray, new: np.ndarray, size: int) -> np.ndarray:
    """Which places are the first or last of a step of ``size``; steps start over where ``new`` is set."""
    step = (at - at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]) // size
    new = new.copy()
    new[1:] |= step[1:] != step[:-1]
    return new | np.append(new[1:], True)


def seeds(texts: list[str], k: int = K, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The seeds of several texts: each one's text (by index), hash and word position.

    The texts are hashed as one, with so many words between them that no
    window holds shingles of two. Fewer than ``k`` words have no seed.
    """
    data = [t.encode().lower() for t in texts]
    between = b" " + b". " * (window + k)
    hashes, word_at = _word_hashes(between.join([*data, b""]))
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    text_at = np.cumsum(sizes + len(between)) - sizes - len(between)
    first = np.searchsorted(word_at, text_at)
    # Shingles of each text, and the windows that hold nothing else; a short text has one window.
    end = np.searchsorted(word_at, text_at + sizes) - k + 1
    last_window = np.where(end > first, np.maximum(first + 1, end - window + 1), first)
    one = _mix(hashes)
    n = len(one) - k + 1
    mixed = one[:n]
    for shift in range(1, k):
        mixed = mixed * np.uint64(_BASE) + one[shift : shift + n]
    inside = _between(first, end, n)
    mixed = np.where(inside, _mix(mixed), np.uint64(2**64 - 1))
    # A shingle is a seed if it is the least of any window that holds it.
    least = _sliding(np.minimum, mixed, window)
    least = np.pad(np.where(_between(first, last_window, len(least)), least, np.uint64(0)), window - 1)
    at = np.flatnonzero((_sliding(np.maximum, least, window) == mixed) & inside)
    owner = np.searchsorted(first, at, side="right") - 1
    # Words that repeat themselves, such as one word over and over, give the same
    # seed at every step: keep the first and last of each window, so that no window is without.
    new = np.ones(len(at), bool)
    new[1:] = (mixed[at[1:]] != mixed[at[:-1]]) | (owner[1:] != owner[:-1])
    kept = _spaced(at, new, window)
    at, owner = at[kept], owner[kept]
    return owner, mixed[at].view(np.int64), (at - first[owner]).astype(np.int32)


def _chunks(texts: list[str], size: int) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts that have about ``size`` characters together, with the first one's index."""
    start, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size or i == len(texts) - 1:
            yield start, texts[start : i + 1]
            start, total = i + 1, 0


def seed_table(docs: DataFrame, k: int = K, window: int = WINDOW) -> DataFrame:
    """``seed, doc_id, position`` of all seeds of all documents."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for start, texts in _chunks([t or "" for t in batch.column(1).to_pylist()], SEED_CHUNK):
                owner, *columns = seeds(texts, k, window)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[start + owner], *columns)], ["doc_id", "seed", "position"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id bigint, seed bigint, position int")


def sequences(places: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the sequences of 1 to SEQUENCE seeds in a row; a lone seed is its own hash.

    Takes the ascending positions of a text's repeated seeds, and these. Equal
    seeds in a row come from words that repeat themselves: there the distance counts too.
    """
    mixed, hashes, at = seeds.view(np.uint64), [seeds], [places]
    apart = np.where(seeds[1:] == seeds[:-1], np.diff(places), 0).astype(np.uint64)
    for n in range(1, min(SEQUENCE, len(seeds))):
        mixed = _mix(mixed[:-1] * np.uint64(_BASE) + seeds[n:].view(np.uint64) + apart[n - 1 :])
        hashes.append(mixed.view(np.int64))
        at.append(places[: len(mixed)])
    return np.concatenate(hashes), np.concatenate(at)


def sequence_table(repeated: DataFrame) -> DataFrame:
    """``seed, doc_id, position`` of the sequences of ``repeated`` seeds in all documents."""
    by_doc = repeated.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("position", "seed"))).alias("seeds"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.slice(start, DOCS_AT_ONCE)
                found = [sequences(*(f.to_numpy() for f in x.values.flatten())) for x in part.column(1)]
                owner = np.repeat(part.column(0).to_numpy(), [len(at) for _, at in found])
                columns = (owner, *map(np.concatenate, zip(*found)))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc_id", "seed", "position"])

    return by_doc.mapInArrow(find, "doc_id bigint, seed bigint, position int")


def chain(matches: list[tuple[int, int]], k: int = K, gap_cost: float = GAP_COST) -> list[list[tuple[int, int]]]:
    """Split matches (position here, position there) into collinear chains.

    A chain's score is ``k`` for each match less ``gap_cost`` for each word
    between neighbours on either side. With that linear cost the best
    predecessor has the largest ``score + gap_cost * (here + there)`` among
    the matches before it, which the Fenwick tree holds by rank of ``there``.
    """
    order = sorted(set(matches))
    ranks = sorted({there for _, there in order})
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(ranks) + 1)
    score, before = [0.0] * len(order), [-1] * len(order)
    start = 0
    while start < len(order):
        end = start
        while end < len(order) and order[end][0] == order[start][0]:
            here, there = order[end]
            best, i = (float("-inf"), -1), bisect_left(ranks, there)
            while i:
                best = max(best, tree[i])
                i &= i - 1
            gain = best[0] - gap_cost * (here + there)
            score[end], before[end] = (k + gain, best[1]) if gain > 0 else (float(k), -1)
            end += 1
        # Matches at one position can't follow each other, so they enter together.
        for m in range(start, end):
            here, there = order[m]
            entry, i = (score[m] + gap_cost * (here + there), m), bisect_left(ranks, there) + 1
            while i < len(tree):
                tree[i] = max(tree[i], entry)
                i += i & -i
        start = end
    chains, used = [], [False] * len(order)
    for m in sorted(range(len(order)), key=lambda m: -score[m]):
        links = []
        while m >= 0 and not used[m]:
            used[m] = True
            links.append(order[m])
            m = before[m]
        if links:
            chains.append(links[::-1])
    return chains


def _same(a: list, b: list, i: int, j: int) -> int:
    """How many words agree from ``i`` and ``j`` on."""
    n, step = 0, 64
    while a[i + n : i + n + step] == b[j + n : j + n + step] and i + n < len(a) and j + n < len(b):
        n += min(step, len(a) - i - n, len(b) - j - n)
    most = min(len(a) - i, len(b) - j)
    while n < most and a[i + n] == b[j + n]:
        n += 1
    return n


def align(a: list, b: list, i: int, j: int, reach: int = 12) -> list[tuple[int, int, int]]:
    """Extend an alignment to the right of ``a[i]`` and ``b[j]``.

    Where the words differ, it goes on at the nearest place within ``reach``
    words on either side where three words agree again. Returns the runs of
    equal words: where each starts on both sides, and its length.
    """
    runs = []
    while True:
        n = _same(a, b, i, j)
        if n:
            runs.append((i, j, n))
        i, j = i + n, j + n
        ahead: dict[tuple, int] = {}
        near = b[j : j + reach + 3]
        for y, words in enumerate(zip(near, near[1:], near[2:])):
            ahead.setdefault(words, y)
        near = a[i : i + reach + 3]
        steps = [(x + ahead[words], x, ahead[words]) for x, words in enumerate(zip(near, near[1:], near[2:])) if words in ahead]
        if not steps:
            return runs
        _, x, y = min(steps)
        i, j = i + x, j + y


def similar_stretches(runs: list[tuple[int, int, int]], similarity: float, min_words: int) -> list[tuple[int, int, int, int, float]]:
    """The longest stretches of an alignment whose share of equal words is at least ``similarity``.

    ``runs`` are those of :func:`align`, in order. The longest stretch comes
    first, then those of ``min_words`` or more on either side of it. Returns
    ``start, end`` in ``a`` and in ``b``, and the share.
    """
    found, rest = [], [np.array(runs, np.int64).reshape(-1, 3)]
    while rest:
        part = rest.pop()
        if not len(part) or part[-1, 0] + part[-1, 2] - part[0, 0] < min_words:
            continue
        i, j, n = part.T
        x, y, equal = i + n, j + n, n.cumsum()
        best = (0, 0, 0)
        for start in range(len(part)):
            if x[-1] - i[start] <= best[0]:
                break
            size = np.maximum(x[start:] - i[start], y[start:] - j[start])
            end = start + int(np.flatnonzero(equal[start:] - equal[start] + n[start] >= similarity * size)[-1])
            best = max(best, (int(x[end] - i[start]), -start, end))
        length, start, end = best[0], -best[1], best[2]
        if length < min_words:
            continue
        same = int(equal[end] - equal[start] + n[start])
        found.append((int(i[start]), int(x[end]), int(j[start]), int(y[end]), same / max(length, int(y[end] - j[start]))))
        rest += [part[:start], part[end + 1 :]]
    return found


def aligned_passages(
    a: list, b: list, anchors: list[tuple[int, int]], similarity: float, min_words: int, k: int = K
) -> list[tuple[int, int, int, int, float]]:
    """The similar stretches of two word lists along a chain of seeds.

    Each seed that no run of equal words holds yet is extended to both sides.
    Returns ``start, end`` in ``a`` and in ``b``, and the share of equal words.
    """
    alignments: list[list[tuple[int, int, int]]] = []
    covered: dict[int, list[tuple[int, int]]] = {}
    back_a, back_b = a[::-1], b[::-1]
    for i, j in anchors:
        if a[i : i + k] != b[j : j + k] or any(start <= i < end for start, end in covered.get(j - i, ())):
            continue
        before = [(len(a) - x - n, len(b) - y - n, n) for x, y, n in align(back_a, back_b, len(a) - i, len(b) - j)]
        after = align(a, b, i, j)
        if before and before[0][0] + before[0][2] == i and before[0][1] + before[0][2] == j:
            x, y, n = before.pop(0)
            after[0] = (x, y, n + after[0][2])
        alignments.append(before[::-1] + after)
        for x, y, n in alignments[-1]:
            covered.setdefault(y - x, []).append((x, x + n))
    if len(alignments) > 1:
        # Neighbouring alignments may be similar as a whole; a later one may have grown back over an earlier.
        joined: list[tuple[int, int, int]] = []
        for x, y, n in (run for runs in alignments for run in runs):
            over = max(0, joined[-1][0] + joined[-1][2] - x, joined[-1][1] + joined[-1][2] - y) if joined else 0
            if over < n:
                joined.append((x + over, y + over, n - over))
        alignments.append(joined)
    found: list[tuple[int, int, int, int, float]] = []
    for part in sorted({p for runs in alignments for p in similar_stretches(runs, similarity, min_words)}, key=lambda p: (p[0] - p[1], p)):
        if not any(x[0] <= part[0] and part[1] <= x[1] for x in found):
            found.append(part)
    return found


def _with_first(table: DataFrame) -> DataFrame:
    """All seeds that several documents hold, with the ``first`` place of each."""
    same = Window.partitionBy("seed")
    # Dealt out beforehand, the rows are shuffled without the window's own columns.
    placed = table.repartition("seed").withColumns({"first": F.min(F.struct("doc_id", "position")).over(same), "last_id": F.max("doc_id").over(same)})
    return placed.where("first.doc_id < last_id").drop("last_id")


def _chains(docs: DataFrame) -> DataFrame:
    """Chains of matches: ``doc_id, source_id`` and for each chain the seeds' places on both sides."""
    matches = _with_first(sequence_table(_with_first(seed_table(docs)))).where("doc_id <> first.doc_id")
    matches = matches.select("doc_id", F.col("first.doc_id").alias("source"), "position", F.col("first.position").alias("there"))
    # A document has SEQUENCE matches for each of its seeds at most.
    by_doc = matches.groupBy("doc_id").agg(F.collect_list(F.struct("source", "position", "there")).alias("matches"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, matches in zip(batch.column(0).to_pylist(), batch.column(1)):
                source, here, there = (f.to_numpy() for f in matches.values.flatten())
                order = np.argsort(source, kind="stable")
                cuts = np.flatnonzero(np.diff(source[order])) + 1
                for group in np.split(order, cuts):
                    found = chain(list(zip(here[group].tolist(), there[group].tolist())))
                    rows.append((doc_id, int(source[group[0]]), *([[link[side] for link in links] for links in found] for side in (0, 1))))
            columns = list(zip(*rows)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int32())), pa.list_(pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["doc_id", "source_id", "here", "there"])

    return by_doc.mapInArrow(link, "doc_id bigint, source_id bigint, here array<array<int>>, there array<array<int>>")


def _reach(places: list[int]) -> tuple[int, int]:
    """Where the words around a chain start and end."""
    return max(0, places[0] - MARGIN), places[-1] + K + MARGIN


def _ranges(chains: list[list[int]]) -> list[tuple[int, int]]:
    """The words around several chains, as ascending ranges that do not overlap."""
    ranges: list[tuple[int, int]] = []
    for start, end in sorted(map(_reach, chains)):
        if ranges and start <= ranges[-1][1]:
            start, end = ranges[-1][0], max(end, ranges.pop()[1])
        ranges.append((start, end))
    return ranges


def pack_excerpts(words: list[bytes], chains: list[list[int]]) -> bytes:
    """The words around all chains, each word once, compressed."""
    return zlib.compress(b"\n".join(b" ".join(words[start:end]) for start, end in _ranges(chains)), 1)


def unpack_excerpts(packed: bytes, chains: list[list[int]]) -> Iterator[tuple[int, list[bytes]]]:
    """For each chain, where the words around it start, and these words."""
    parts = [part.split() for part in zlib.decompress(packed).split(b"\n")]
    starts = [start for start, _ in _ranges(chains)]
    for start, end in map(_reach, chains):
        n = bisect_right(starts, start) - 1
        yield start, parts[n][start - starts[n] : end - starts[n]]


def _excerpts(docs: DataFrame, chains: DataFrame) -> DataFrame:
    """The words around the chains of two documents on both sides, in one row.

    Both sides are cut in one join with the texts; what is shuffled further
    are the excerpts. Texts and excerpts are compressed on their way.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [zlib.compress((text.as_py() or "").encode().lower(), 1) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["of", "text"])

    side = lambda own, places, name: F.struct(F.col(own).alias("of"), F.col(places).alias("places"), F.lit(name).alias("side"))
    asked = chains.select(F.struct("doc_id", "source_id").alias("pair"), F.explode(F.array(side("doc_id", "here", 0), side("source_id", "there", 1))).alias("x"))
    # A document that many others repeat is read once for each part of what they ask of it.
    part = F.pmod(F.xxhash64("pair"), F.lit(ASKED_PARTS))
    lists = asked.groupBy("x.of", part.alias("part")).agg(F.collect_list(F.struct("pair", "x.side", "x.places")).alias("asked"))
    rows = lists.join(docs.select("doc_id", "text").mapInArrow(pack, "of bigint, text binary"), "of").select("asked", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            excerpts, size, done = [], 0, 0
            for n, (asked, text) in enumerate(zip(batch.column(0), batch.column(1)), 1):
                words = zlib.decompress(text.as_py()).split()
                for places in asked.values.field("places"):
                    excerpts.append(pack_excerpts(words, places.as_py()))
                    size += len(excerpts[-1])
                if size >= EXCERPT_BYTES or n == len(batch):
                    of = batch.column(0).slice(done, n - done).flatten()
                    yield pa.RecordBatch.from_arrays([*(of.field(c) for c in ("pair", "side", "places")), pa.array(excerpts, pa.binary())], ["pair", "side", "places", "words"])
                    excerpts, size, done = [], 0, n

    schema = "pair struct<doc_id: bigint, source_id: bigint>, side int, places array<array<int>>, words binary"
    pick = lambda n: F.first(F.when(F.col("side") == n, F.struct("places", "words")), ignorenulls=True)
    return rows.mapInArrow(cut, schema).groupBy("pair").agg(pick(0).alias("here"), pick(1).alias("there"))


PASSAGES = (
    "doc_id bigint, start_word int, n_words int, words_crc32 bigint, source_id bigint, source_start_word int, source_n_words int, similarity double"
)


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that stand in another document too.

    Takes ``doc_id`` and ``text``. A row says where a document repeats an
    earlier one (``source_id``, by the order of ids), in words from 0, and
    which share of the words is equal once both are aligned; A-Z and a-z are
    alike. ``words_crc32`` identifies the passage's lower-cased words. Null,
    empty and short texts have no passages; no rows give none.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null")
    chains = cut_lineage(_chains(docs))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, DOCS_AT_ONCE) for b in batches for i in range(0, len(b), DOCS_AT_ONCE)):
            rows = []
            for row in batch.to_pylist():
                pair, here, there = row["pair"], row["here"], row["there"]
                if not here or not there:
                    continue
                sides = (zip(x["places"], unpack_excerpts(x["words"], x["places"])) for x in (here, there))
                for (places, (start, a)), (source_places, (source_start, b)) in zip(*sides):
                    anchors = [(i - start, j - source_start) for i, j in zip(places, source_places)]
                    for i, x, j, y, share in aligned_passages(a, b, anchors, similarity, min_words):
                        rows.append((pair["doc_id"], start + i, x - i, zlib.crc32(b" ".join(a[i:x])), pair["source_id"], source_start + j, y - j, share))
            names = [f.split()[0] for f in PASSAGES.split(", ")]
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [()] * 8, kinds)], names)

    return _excerpts(docs, chains).mapInArrow(compare, PASSAGES).distinct()


def remove_repeats(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the passages that repeat an earlier document.

    The first document to hold a passage keeps it. A text left without words
    goes; ``n_chars``, where it exists, is the new text's length. Documents
    without such passages stay as they are, null texts and ids included.
    """
    found = repeated_passages(docs, min_words, similarity)
    cuts = found.groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "n_words", "words_crc32")).alias("cuts_in_text"))
    columns = docs.columns
    joined = docs.join(cuts.withColumnRenamed("doc_id", "id_of_cuts"), F.col("doc_id") == F.col("id_of_cuts"), "left")
    # A deterministic function would run twice, the second time for the filter and in further Python workers.
    rest = _without.asNondeterministic()(F.when(F.col("cuts_in_text").isNotNull(), F.col("text")), "cuts_in_text")
    cleaned = joined.withColumn("rest_of_text", rest).withColumn("text", F.when(F.col("cuts_in_text").isNull(), F.col("text")).otherwise(F.col("rest_of_text")))
    kept = cleaned.where(F.col("cuts_in_text").isNull() | (F.trim("text") != ""))
    if "n_chars" in columns:
        kept = kept.withColumn("n_chars", F.when(F.col("cuts_in_text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return kept.select(*[F.col(f"`{c}`") for c in columns])


@F.pandas_udf(StringType())
def _without(texts: pd.Series, cuts: pd.Series) -> pd.Series:
    return pd.Series([t if c is None else cut_words(t, [(x["start_word"], x["n_words"], x["words_crc32"]) for x in c]) for t, c in zip(texts, cuts)], dtype=object)


def cut_words(text: str, cuts: list[tuple[int, int, int]]) -> str:
    """``text`` without the given spans of words, as long as they hold the words they name."""
    data = text.encode()
    at = [m.span() for m in re.finditer(rb"[^ \t\n\x0b\x0c\r]+", data)]
    gone = np.zeros(len(data), dtype=bool)
    for start, n, crc in cuts:
        span = at[start : start + n]
        if span and zlib.crc32(b" ".join(data[i:j].lower() for i, j in span)) == crc:
            gone[span[0][0] : span[-1][1]] = True
    return np.frombuffer(data, np.uint8)[~gone].tobytes().decode()
