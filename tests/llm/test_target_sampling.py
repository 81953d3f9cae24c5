"""Importance resampling against plain Python, on small rows made up for the tests."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa

from leafmill.llm import target_sampling

ODD = [None, "", " .,- ", "ONE", "Two two TWO", "naïve Ünïcode ǅ 漢字 x\x00y", "ab " * 40, "a b", "ab", "it's 3.14!", "long " * 30_000]


def runs(text: str | None, longest: int = 2) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_resample(docs: dict, target: list, percent: int, least_words: int, buckets: int) -> dict:
    bucket = lambda run: crc32(run.encode()) % buckets
    s, t = Counter(), Counter()
    for counts, texts in ((s, docs.values()), (t, target)):
        counts.update(bucket(run) for text in texts for run in runs(text))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    found = {}
    for i, text in docs.items():
        own = runs(text)
        weight = sum(gain[bucket(run)] for run in own) // len(own) if own else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        found[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i, text in docs.items() if len(runs(text, 1)) >= least_words), key=lambda i: (-found[i][2], i))
    for rank, i in enumerate(able[: len(able) * percent // 100], 1):
        found[i][3] = rank
    return found


def test_runs_have_the_buckets_of_their_checksums():
    for longest in (1, 2, 3):
        owner, bucket = target_sampling.run_buckets(pa.array(ODD), longest, 997)
        for i, text in enumerate(ODD):
            assert Counter(bucket[owner == i].tolist()) == Counter(crc32(run.encode()) % 997 for run in runs(text, longest))
    assert [len(x) for x in target_sampling.run_buckets(pa.array([], pa.string()))] == [0, 0]


def test_slices_hold_every_text_once():
    texts = pa.array(["a" * n if n else None for n in (3, 0, 9, 50, 1, 1, 0)])
    parts = list(target_sampling.slices(texts, 10))
    assert pa.concat_arrays(parts) == texts and all(len(p) == 1 or sum(map(len, filter(None, p.to_pylist()))) <= 10 for p in parts)


def test_draw_matches_plain_python(spark):
    rng = random.Random(1)
    words = ["alpha", "Beta", "gamma", "delta", "ÉTA", "zeta"]
    docs = dict(enumerate([*ODD, *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(120))]))
    target = ["gamma delta gamma delta", None, "alpha"]
    frame = spark.createDataFrame([(i, t, "own", 1) for i, t in docs.items()], "doc_id bigint, text string, score string, rank int")
    aimed = spark.createDataFrame([(t,) for t in target], "text string")
    got = target_sampling.resample(frame, aimed, percent=25, least_words=20, buckets=101).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got} == plain_resample(docs, target, 25, 20, 101)


def test_odd_tables_are_drawn_from(spark):
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "b c d"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    nothing = docs.limit(0)
    drawn = target_sampling.resample(docs, nothing, percent=100, least_words=1).collect()
    assert len(drawn) == 5 and sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2, 3]
    assert all(r["rank"] is None for r in drawn if r["doc_id"] in (None, 3))
    assert target_sampling.resample(nothing, docs).count() == 0


def test_documents_like_the_target_are_preferred(spark):
    rows = [(i, ("near words here " if i % 2 else "other things there ") * 10) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    drawn = target_sampling.resample(docs, docs.where("doc_id = 1").select("text")).where("rank is not null").collect()
    assert len(drawn) == 100 and np.mean([r["doc_id"] % 2 for r in drawn]) > 0.8
