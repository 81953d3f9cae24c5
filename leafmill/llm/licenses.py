"""Finding licence notices with a positional index of their words.

The index lists where each word stands in each known notice. Of a file, only
the words that notices use count, rarest first: how rare is measured over the
whole corpus. A few of them place a notice: if word 7 of a notice is word 107
of the file, the notice would start at word 100, and where several rare words
agree on a start, it may stand there. It does if its mandatory phrases do.

Phrases that name a licence by themselves are notices whose every word must agree.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Notice(NamedTuple):
    label: str
    text: str
    #: Phrases without which the notice does not count.
    phrases: tuple[str, ...]


#: Phrases that name a licence, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: How public licences are referred to or begin.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", ("apache license", "2 0")),
    Notice("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at", ("except in compliance with the license",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("redistribution and use", "source and binary forms")),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Notice("cc-by-nc-sa", "licensed under cc by nc sa 4 0", ("cc by nc sa",)),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", ("creative commons attribution",)),
    Notice("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work", ("waived all copyright",)),
    Notice("gpl-2", "this work is licensed under the gnu general public license version 2", ("gnu general public license", "version 2")),
    Notice("gpl-3", "this work is licensed under the gnu general public license version 3", ("gnu general public license", "version 3")),
    Notice("lgpl", "licensed under the gnu lesser general public license", ("lesser general public license",)),
    Notice("mit", "released under the mit license", ("mit license",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ("permission is hereby granted", "free of charge")),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
)
#: Rare words of a file that place a notice.
LOOKED_UP = 4
#: Words by which a notice's parts may have moved against each other.
SLACK = 3
#: The least share of a notice, weighed by rarity, that must be in place.
LEAST_SHARE = 0.5

#: Text in lower case, with a space for every ASCII character that is no letter or digit.
_PLAIN = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of ASCII letters (A-Z in lower case), digits and all characters beyond ASCII."""
    return (text or b"").translate(_PLAIN).split()


class Match(NamedTuple):
    label: str
    #: The word of the file, from 0, at which it begins; of a changed notice, up to a few words off.
    start: int
    #: The share of its words in place, weighed by rarity.
    score: float
    #: Whether it is a phrase that names the licence by itself.
    phrase: bool


class _Entry(NamedTuple):
    label: str
    words: list[bytes]
    phrases: list[list[bytes]]
    whole: bool


def _phrase_starts(words: list[bytes], places: dict[bytes, list[int]]) -> set[int]:
    """Where ``words`` stand one behind the other, given the places of each word."""
    found = [{place - at for place in places[word]} for at, word in enumerate(words)]
    return set.intersection(*sorted(found, key=len))


class LicenseIndex:
    """Notices and phrases, listed by the words they hold and their positions.

    ``rarity`` gives each word's weight, which is above 0.
    """

    def __init__(self, rarity: dict[bytes, float], notices: tuple[Notice, ...] = NOTICES, phrases: dict[str, str] = PHRASES):
        self._rarity = rarity
        split = lambda text: words_of(text.encode())
        self._entries = [_Entry(n.label, split(n.text), [split(p) for p in n.phrases], False) for n in notices]
        self._entries += [_Entry(label, split(p), [split(p)], True) for p, label in phrases.items()]
        self._needed = [{w for phrase in e.phrases for w in phrase} for e in self._entries]
        self._postings: dict[bytes, list[tuple[int, int]]] = {}
        for number, entry in enumerate(self._entries):
            for at, word in enumerate(entry.words):
                self._postings.setdefault(word, []).append((number, at))

    def find(self, words: list[bytes]) -> list[Match]:
        """All phrases and notices among a file's words."""
        postings, places = self._postings, {}
        for at, word in enumerate(words):
            if word in postings:
                places.setdefault(word, []).append(at)
        # A notice can't stand where words of its mandatory phrases are missing.
        looked_up: dict[int, list[tuple[int, bytes]]] = {n: [] for n, needed in enumerate(self._needed) if needed <= places.keys()}
        if not looked_up:
            return []
        for word in sorted(places, key=lambda w: (-self._rarity[w], w)):
            for number, at in postings[word]:
                if number in looked_up and (self._entries[number].whole or len(looked_up[number]) < LOOKED_UP):
                    looked_up[number].append((at, word))
        found = []
        for number, rare in looked_up.items():
            entry = self._entries[number]
            if entry.whole:
                found += [Match(entry.label, start, 1.0, True) for start in _phrase_starts(entry.words, places)]
            else:
                found += self._notices(entry, rare, places)
        return found

    def _notices(self, entry: _Entry, rare: list[tuple[int, bytes]], places: dict[bytes, list[int]]) -> list[Match]:
        """Where a notice stands: rare words agree on a start, and its phrases are there.

        Of places that overlap, the best counts.
        """
        found: list[Match] = []
        starts = Counter(place - at for at, word in rare for place in places[word])
        phrases = [sorted(_phrase_starts(phrase, places)) for phrase in entry.phrases]
        total = sum(self._rarity[w] for w in entry.words)
        near = lambda sorted_places, low, high: bisect_left(sorted_places, low) < bisect_right(sorted_places, high)
        for start, agreeing in sorted(starts.items()):
            if agreeing < min(2, len(rare)) or not all(near(p, start - SLACK, start + len(entry.words) + SLACK) for p in phrases):
                continue
            held = sum(self._rarity[w] for at, w in enumerate(entry.words) if near(places.get(w, []), start + at - SLACK, start + at + SLACK))
            match = Match(entry.label, max(0, start), held / total, False)
            if match.score < LEAST_SHARE:
                continue
            if not found or start >= found[-1].start + len(entry.words):
                found.append(match)
            elif match.score > found[-1].score:
                found[-1] = match
        return found


def word_rarity(docs: DataFrame, words: set[bytes]) -> dict[bytes, float]:
    """The inverse document frequency of ``words`` over all texts, smoothed so that it stays above 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            held[b""] += len(batch)
            for text in batch.column(0).cast(pa.binary()):
                held.update(words.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

    # One row for each word, and the number of texts under the empty one.
    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n"))
    held = {bytes(word): n for word, n in counted.collect()}
    return {word: math.log((held.get(b"", 0) + 2) / (held.get(word, 0) + 1)) for word in words}


def find_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``doc_id, n_words`` and ``matches`` of every document.

    A match has ``label, start`` (in words, from 0), ``score`` (0 to 1) and
    ``phrase``: whether it is one of ``phrases``, of which every place counts,
    or one of ``notices``, which may differ in a few words. Null and empty
    texts have no words; repeated rows and null ids give rows like others.
    """
    used = {w for text in [*(n.text for n in notices), *(p for n in notices for p in n.phrases), *phrases] for w in words_of(text.encode())}
    rarity = word_rarity(docs, used)
    names, kinds = Match._fields, (pa.string(), pa.int64(), pa.float64(), pa.bool_())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(rarity, notices, phrases)
        for batch in batches:
            sizes, ends, found = [], [0], []
            for text in batch.column(1).cast(pa.binary()):
                words = words_of(text.as_py())
                found += index.find(words)
                sizes.append(len(words))
                ends.append(len(found))
            columns = [pa.array(c, kind) for c, kind in zip(list(zip(*found)) or [()] * len(names), kinds)]
            matches = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, names))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), matches], ["doc_id", "n_words", "matches"])

    matches = T.StructType.fromDDL("n_words bigint, matches array<struct<label: string, start: bigint, score: double, phrase: boolean>>")
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(scan, T.StructType([docs.schema["doc_id"], *matches.fields]))
