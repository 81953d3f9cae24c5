"""Drawing documents that resemble a target collection (importance resampling).

Texts become runs of one or more words, each hashed into a bucket. A bucket's
gain says how much likelier it is in the target than in the corpus; a
document's weight is the mean gain over its runs. Gumbel noise added to the
weights turns the highest scores into a draw without replacement, with
chances in proportion to the likelihood ratios.

Words are found and numbered by Arrow kernels for many texts at once. A run's
checksum continues that of the run one word shorter, so each distinct run of
a batch is hashed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leafmill.operators.ranking import number_rows
from leafmill.session import cut_lineage

#: ASCII characters other than digits and lower-case letters part words.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
#: Bytes of text that are cut into words at once; a longer text is taken alone.
SLICE_BYTES = 4_000_000


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` of at most ``most_bytes``, or of one text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).cumsum(dtype=np.int64)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield texts.slice(start, end - start)
        start = end


def run_buckets(texts: pa.Array, longest: int = 2, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Every run of 1 to ``longest`` words: the index of its text, and its bucket.

    A bucket is the CRC-32 of the run, its words joined by single spaces,
    modulo ``buckets``. Null texts have no words.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=SEPARATOR)
    words, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    # A text that begins or ends with a separator has an empty word there.
    real = pc.not_equal(words, "")
    coded = words.filter(real).dictionary_encode()
    owner = owner.filter(real).to_numpy()
    spelt = coded.dictionary.cast(pa.binary()).to_pylist()
    word = coded.indices.to_numpy().astype(np.int64)
    run, sums = word, np.fromiter(map(crc32, spelt), np.int64, len(spelt))
    owners, found = [owner], [(sums % buckets).take(run)]
    for length in range(2, longest + 1):
        # A run and the word behind it, where both lie in one text.
        whole = np.flatnonzero(owner[: len(owner) - length + 1] == owner[length - 1 :]) if len(owner) >= length else np.empty(0, np.int64)
        pairs = pa.array(run[whole] * max(1, len(spelt)) + word[whole + length - 1]).dictionary_encode()
        first, last = np.divmod(pairs.dictionary.to_numpy(), max(1, len(spelt)))
        spaced = np.fromiter(map(crc32, [b" "] * len(sums), sums.tolist()), np.int64, len(sums))
        ends = map(spelt.__getitem__, last.tolist())
        sums = np.fromiter(map(crc32, ends, spaced.take(first).tolist()), np.int64, len(first))
        run = np.zeros(len(owner), np.int64)
        run[whole] = pairs.indices.to_numpy()
        owners.append(owner[whole])
        found.append((sums % buckets).take(pairs.indices.to_numpy()))
    return np.concatenate(owners), np.concatenate(found)


def bucket_counts(docs: DataFrame, longest: int = 2, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket.

    Every task adds up its own counts first; the driver receives one number for each bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in slices(batch.column(0)):
                total += np.bincount(run_buckets(texts, longest, buckets)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    total = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-likelihood ratio of each bucket, rounded down; every bucket counts once more than seen."""
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = lambda own, aimed: float(aimed + 1) * float(s + n) / (float(own + 1) * float(t + n))
    return np.array([math.floor(1000 * math.log(ratio(a, b))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, longest: int = 2) -> DataFrame:
    """``doc_id, n_words, n_features`` and ``weight``, the mean gain of a text's runs, rounded down; 0 without runs."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures = []
            for texts in slices(batch.column(1)):
                owner, bucket = run_buckets(texts, longest, len(gains))
                # Grouped by text, the gains are summed segment by segment.
                order = np.argsort(owner, kind="stable")
                n = np.bincount(owner, minlength=len(texts))
                total = np.concatenate(([0], gains.take(bucket.take(order)).cumsum()))
                ends = n.cumsum()
                figures.append((n, (total[ends] - total[ends - n]) // np.maximum(n, 1)))
            n, weight = (np.concatenate(x) for x in zip(*figures)) if figures else (np.empty(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(weight)], ["doc_id", "n_features", "weight"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_features", T.LongType()), T.StructField("weight", T.LongType())])
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(weigh, schema)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2, buckets: int = BUCKETS, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents, those like ``target`` with the highest chances.

    Both tables have ``text``, ``docs`` also ``doc_id``. Every document gives a
    row ``doc_id, n_features, weight, score, rank``: ranks go from 1 over the
    drawn documents by descending score, ties by id, and are null for others.
    Only documents of ``least_words`` words or more can be drawn, and the
    percentage is of their number. The noise depends on ``seed`` and the id
    alone; rows without an id have no score and are never drawn. Null and
    empty texts have no features and weight 0. No documents give no rows; an
    empty target favours the corpus's rare runs.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn_by + 0.5) / 2.0**32)))
    # A text of n words has n runs of one word, n - 1 of two, and so on.
    least = sum(max(0, least_words - shorter) for shorter in range(longest))
    scored = with_weights(docs, gains, longest).withColumn("score", F.col("weight") + noise)
    scored = scored.withColumn("left_out", (F.col("n_features") < least) | F.col("score").isNull()).withColumn("behind", -F.col("score"))
    # Few and short rows; stored, as numbering reads them twice.
    placed = number_rows(cut_lineage(scored), ["left_out", "behind", "doc_id", "n_features"])
    drawn = placed.where("not left_out").count() * percent // 100
    rank = F.when(~F.col("left_out") & (F.col("position") < drawn), F.col("position") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
