"""Books that mention the titles of other books in their text."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.functions.header import extract_title
from leafmill.functions.text import NON_WORD_RUN, clean_text

#: The filter of titles has 2 ** FILTER_BITS bits (16 MB), however many titles there are.
FILTER_BITS = 27
#: A title may be mentioned by most books, so its mentions are dealt into so many parts.
PARTS = 16
#: An odd factor and its inverse modulo 2 ** 64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


class WordRuns:
    """Hashes of runs of consecutive words; equal runs have equal hashes wherever they stand."""

    def __init__(self, words: list[str]):
        codes = {word: zlib.crc32(word.encode()) + 1 for word in set(words)}
        powers = lambda x: np.cumprod(np.append(np.uint64(1), np.full(len(words), x, np.uint64)), dtype=np.uint64)
        terms = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words)) * powers(FACTOR)[:-1]
        self.sums = np.append(np.uint64(0), np.cumsum(terms, dtype=np.uint64))
        self.shift = powers(INVERSE)

    def of_length(self, n: int) -> np.ndarray:
        """A number below 2 ** FILTER_BITS for the run of ``n`` words at each place."""
        if n >= len(self.sums):
            return np.empty(0, np.int64)
        runs = (self.sums[n:] - self.sums[:-n]) * self.shift[:-n]
        return (runs * np.uint64(FACTOR) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def normalised_title(text: Column | str) -> Column:
    """A book's title in lower case, its words joined by single spaces."""
    return F.trim(F.regexp_replace(F.lower(extract_title(text)), NON_WORD_RUN, " "))


def _title_filter(titles: DataFrame) -> tuple[np.ndarray, list[int]]:
    """Which runs may be titles, as bits in 64-bit words, and the lengths that titles have."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [title.split(" ") for title in batch.column(0).to_pylist()]
            places = np.array([WordRuns(w).of_length(len(w))[0] for w in words], np.int64)
            columns = [pa.array([len(w) for w in words], pa.int32()), pa.array(places >> 6), pa.array((places & 63).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["n_words", "word", "bit"])

    placed = titles.select("title").mapInArrow(place, "n_words int, word bigint, bit int").persist()
    lengths = [row[0] for row in placed.select("n_words").distinct().collect()]
    bits = placed.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas()
    placed.unpersist()
    known = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    known[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    return known, sorted(lengths)


def title_mentions(books: DataFrame, min_words: int = 3) -> DataFrame:
    """``title, file_path, mentions``: how often each book holds another book's whole title.

    Titles and texts are compared word by word, without case or punctuation;
    occurrences may overlap. Titles of fewer than ``min_words`` words are left
    out, and so are books that bear the title, with their copies under the
    same ``file_name``. Each text is read once: a filter of fixed size rules
    out nearly all runs of words, and the rest is compared with the titles.
    """
    own = books.select("file_name", normalised_title("text").alias("title")).distinct()
    own = own.where(F.size(F.split("title", " ")) >= min_words).persist()
    titles = own.select("title").distinct()
    known, lengths = _title_filter(titles)
    shared = books.sparkSession.sparkContext.broadcast(known)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for path, name, text in zip(*(column for column in batch.columns)):
                words = text.as_py().split(" ")
                runs = WordRuns(words)
                found: Counter[str] = Counter()
                for n in lengths:
                    places = runs.of_length(n)
                    hits = np.flatnonzero(bits[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1))
                    found.update(" ".join(words[i : i + n]) for i in hits.tolist())
                if found:
                    columns = [[path.as_py()] * len(found), [name.as_py()] * len(found), list(found), list(found.values())]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["file_path", "file_name", "title", "mentions"])

    texts = books.select("file_path", "file_name", clean_text("text").alias("clean"))
    found = texts.mapInArrow(search, "file_path string, file_name string, title string, mentions bigint")
    found = found.withColumn("part", F.pmod(F.hash("file_path"), F.lit(PARTS)))
    parts = titles.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    others = found.join(parts, ["title", "part"], "left_semi").join(own, ["title", "file_name"], "left_anti")
    return others.select("title", "file_path", "mentions")
