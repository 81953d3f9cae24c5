"""Licence notices against a plain search, on small texts made up for the tests."""

import random
import re

from leafmill.llm import licenses

ODD = [None, "", "cc by", "CC-BY cc by, cc  by", "ccby", "cc by\x00cc\nBY", "ﬁ cc by é", "cc éby", "all rights reserved all rights reserved", "rights all rights reserved", "cc " * 20_000 + "by"]


def plain_places(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    """The number of words, and where each phrase stands."""
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split()]
    return len(words), sorted(found)


def table(spark, texts):
    return spark.createDataFrame([(i, t, "own", 0) for i, t in enumerate(texts)], "doc_id bigint, text string, matches string, word int")


def test_phrases_stand_where_a_plain_search_finds_them(spark):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choices(["cc", "by", "BY-", "general", "public", "license", "all", "rights", "reserved", "the"], k=200)) for _ in range(40)]
    for r in licenses.find_licenses(table(spark, texts)).collect():
        n, places = plain_places(texts[r["doc_id"]])
        assert (r["n_words"], sorted((m["start"], m["label"]) for m in r["matches"] if m["phrase"])) == (n, places)


def test_notices_are_found_with_few_changes(spark):
    grant = next(n.text for n in licenses.NOTICES if n.label == "mit" and len(n.text) > 40)
    filler = "some of the words that any text has and that mean nothing for the license " * 5
    texts = [
        f"{filler}{grant.upper()}\n{filler}",
        f"{filler}{grant.replace('to any person', 'to any natural or legal person')} {filler}",
        f"{filler}{grant.replace('free of charge', 'for a fee')} {filler}",  # lacks a mandatory phrase
        "free of charge " + filler + " permission is hereby granted",  # the phrases, but not together
        f"{filler}Released under the MIT License.",
        filler,
    ]
    # Three words more move the notice's start by as many.
    start = len(filler.split())
    found = {r["doc_id"]: [(m["label"], m["start"] - start) for m in r["matches"]] for r in licenses.find_licenses(table(spark, texts)).collect()}
    assert found == {0: [("mit", 0)], 1: [("mit", 3)], 2: [], 3: [], 4: [("mit", 0)], 5: []}


def test_versions_and_kinds_are_told_apart(spark):
    texts = ["Licensed under the GNU General Public License, version 2.", "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under the Apache License, Version 2.0"]
    found = {r["doc_id"]: {m["label"] for m in r["matches"]} for r in licenses.find_licenses(table(spark, texts)).collect()}
    assert found == {0: {"gpl", "gpl-2"}, 1: {"cc-by", "cc-by-nc"}, 2: {"cc-by", "cc-by-sa"}, 3: {"apache-2.0"}}


def test_no_documents_give_no_rows(spark):
    assert licenses.find_licenses(table(spark, ["a"]).limit(0)).count() == 0
