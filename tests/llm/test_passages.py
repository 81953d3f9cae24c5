"""Repeated passages among fragments and changes, against a comparison of all pairs; all texts are invented."""

import random
import zlib
from difflib import SequenceMatcher

from pyspark.sql import functions as F

from leafmill.llm import passages


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]


def changed(rng, text, share):
    """A copy in which a share of the words is replaced, dropped or doubled."""
    out = []
    for word in text:
        way = rng.random() / share
        out += [word] if way >= 1 else words(rng, 1) if way < 0.6 else [] if way < 0.8 else [word, *words(rng, 1)]
    return out


def table(spark, texts):
    return spark.createDataFrame([(i, " ".join(t), "own") for i, t in enumerate(texts)], "doc_id bigint, text string, words string")


def test_earlier_fragments_do_not_hide_a_changed_passage(spark):
    rng = random.Random(1)
    texts, pairs = [], []
    for _ in range(6):
        shared = words(rng, 200)
        texts += [words(rng, 40) + shared[i : i + 30] + words(rng, 40) for i in range(0, 200, 19)]
        texts += [words(rng, 60) + shared + words(rng, 60), words(rng, 80) + changed(rng, shared, 0.05)]
        pairs.append((len(texts) - 1, len(texts) - 2))
    found = passages.repeated_passages(table(spark, texts)).groupBy("doc_id", "source_id").agg(F.max("n_words").alias("n")).collect()
    assert {(r["doc_id"], r["source_id"]) for r in found if r["n"] >= 150} == set(pairs)


def test_most_changed_passages_are_found(spark):
    rng = random.Random(2)
    texts, similar = [], []
    for n in range(150):
        shared = words(rng, rng.randint(55, 150))
        copy = changed(rng, shared, rng.choice([1e-9, 0.03, 0.08, 0.12]))
        texts += [words(rng, 50) + shared + words(rng, 50), words(rng, 50) + copy + words(rng, 50)]
        equal = sum(b.size for b in SequenceMatcher(None, shared, copy, autojunk=False).get_matching_blocks())
        if min(len(shared), len(copy)) >= 50 and equal >= 0.8 * max(len(shared), len(copy)):
            similar.append((2 * n + 1, 2 * n))
    found = {(r["doc_id"], r["source_id"]) for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert len(found & set(similar)) >= 0.95 * len(similar) > 100
    assert all(source == doc - 1 for doc, source in found)


def test_no_documents_have_no_passages(spark):
    assert passages.repeated_passages(table(spark, ["a"]).limit(0)).count() == 0


def test_seeds_are_matched_without_joins(spark, capsys):
    rng = random.Random(3)
    shared = words(rng, 80)
    passages._chains(table(spark, [shared + words(rng, 30), shared]).select("doc_id", "text")).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Join" not in plan


def test_passages_are_cut_out_once(spark, capsys):
    rng = random.Random(5)
    shared = words(rng, 80)
    left = passages.remove_repeats(table(spark, [shared, shared + ["end"], shared]))
    left.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(r["text"].split() for r in left.collect()) == sorted([shared, ["end"]])


def test_words_around_several_chains_are_packed_once():
    text = [b"%d" % i for i in range(2000)]
    chains = [[300, 340], [0, 60], [320, 330], [310], [1500, 1990]]
    packed = passages.pack_excerpts(text, chains)
    kept = zlib.decompress(packed).split()
    assert len(kept) == len(set(kept)) == 165 + 245 + 600
    for places, (start, around) in zip(chains, passages.unpack_excerpts(packed, chains), strict=True):
        assert start == max(0, places[0] - passages.MARGIN)
        assert around == text[start : places[-1] + passages.K + passages.MARGIN]
