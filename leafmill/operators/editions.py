"""What changed between successive copies of a book: passages removed, inserted or moved."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafmill.operators.ranking import number_rows
from leafmill.operators.wordcount import line_list

#: Two copies whose table of line pairs has more bits than this are compared in halves (32 MB).
MOST_BITS = 1 << 28


def _rows(old: Sequence[int], new: Sequence[int]) -> Iterator[int]:
    """For each line of ``new``: a number whose bit i is 0 if ``old[i]`` lengthens the longest
    common sequence of ``new`` up to that line and ``old`` up to i."""
    places: dict[int, int] = defaultdict(int)
    for i, line in enumerate(old):
        places[line] |= 1 << i
    every = row = (1 << len(old)) - 1
    for line in new:
        hits = row & places.get(line, 0)
        row = (row + hits | row - hits) & every
        yield row


def _lengths(old: Sequence[int], new: Sequence[int]) -> np.ndarray:
    """The length of the longest common sequence of ``new`` and each beginning of ``old``."""
    for row in _rows(old, new):
        pass
    bits = np.frombuffer(row.to_bytes(len(old) // 8 + 1, "little"), np.uint8)
    return np.append(0, np.cumsum(1 - np.unpackbits(bits, count=len(old), bitorder="little").astype(np.int64)))


def common_lines(old: Sequence[int], new: Sequence[int]) -> list[tuple[int, int]]:
    """Places, in no fixed order, of a longest sequence of lines that both copies hold in the same order."""
    if not old or not new:
        return []
    if len(old) * len(new) > MOST_BITS and len(new) > 1:
        half = len(new) // 2
        cut = int(np.argmax(_lengths(old, new[:half]) + _lengths(old[::-1], new[half:][::-1])[::-1]))
        return common_lines(old[:cut], new[:half]) + [(i + cut, j + half) for i, j in common_lines(old[cut:], new[half:])]
    rows = list(_rows(old, new))
    found = []
    i, j = len(old) - 1, len(new) - 1
    while i >= 0 and j >= 0:
        if rows[j] >> i & 1:
            i -= 1
        elif j and not rows[j - 1] >> i & 1:
            j -= 1
        else:
            found.append((i, j))
            i, j = i - 1, j - 1
    return found


def _unchanged(old: list[int], new: list[int]) -> list[tuple[int, int]]:
    """As :func:`common_lines`, looking only at what lies between equal ends and stands in both copies."""
    shortest = min(len(old), len(new))
    start = next((k for k in range(shortest) if old[k] != new[k]), shortest)
    end = next((k for k in range(shortest - start) if old[-1 - k] != new[-1 - k]), shortest - start)
    both = set(old[start : len(old) - end]) & set(new[start : len(new) - end])
    a = [i for i in range(start, len(old) - end) if old[i] in both]
    b = [j for j in range(start, len(new) - end) if new[j] in both]
    between = [(a[i], b[j]) for i, j in common_lines([old[i] for i in a], [new[j] for j in b])]
    ends = [(k, k) for k in range(start)] + [(len(old) - 1 - k, len(new) - 1 - k) for k in range(end)]
    return ends + between


def _runs(places: list[tuple[int, ...]]) -> Iterator[tuple[tuple[int, ...], int]]:
    """The first place and the length of each run of places that follow one another."""
    for _, run in groupby(enumerate(places), lambda at: tuple(x - at[0] for x in at[1])):
        found = [place for _, place in run]
        yield found[0], len(found)


def changed_passages(old: list[str], new: list[str]) -> list[tuple[str, int, int, int]]:
    """``change, old_line, new_line, n_lines`` of the passages that differ, with lines numbered from 1.

    As few lines as possible are listed: a longest common sequence stays
    unchanged, and every other line that both copies hold has moved. Moves
    grow from the rarest lines, so that a blank line goes with its passage.
    """
    numbers: dict[str, int] = {}
    a, b = ([numbers.setdefault(line, len(numbers)) for line in lines] for lines in (old, new))
    kept = _unchanged(a, b)
    left = set(range(len(a))).difference(i for i, _ in kept)
    right = set(range(len(b))).difference(j for _, j in kept)
    places: dict[int, list[int]] = defaultdict(list)
    for j in sorted(right, reverse=True):
        places[b[j]].append(j)
    moved: dict[int, int] = {}
    for i in sorted((i for i in left if a[i] in places), key=lambda i: (len(places[a[i]]), i)):
        free = places[a[i]]
        while free and free[-1] not in right:
            free.pop()
        if i not in left or not free:
            continue
        j = free[-1]
        for x, y, step in ((i, j, 1), (i - 1, j - 1, -1)):
            while x in left and y in right and a[x] == b[y]:
                moved[x] = y
                left.remove(x)
                right.remove(y)
                x, y = x + step, y + step
    return [
        *(("removed", i + 1, 0, n) for (i,), n in _runs([(i,) for i in sorted(left)])),
        *(("inserted", 0, j + 1, n) for (j,), n in _runs([(j,) for j in sorted(right)])),
        *(("moved", i + 1, j + 1, n) for (i, j), n in _runs(sorted(moved.items()))),
    ]


def edition_changes(books: DataFrame) -> DataFrame:
    """``file_name, old_path, new_path, change, old_line, new_line, n_lines``.

    Copies of a ``file_name`` are put in order of ``modified_at``, then
    ``file_path``, and each is compared with the one before it. Only the
    texts of copies that differ are brought together, two at a time, so a
    name may have any number of copies.
    """
    digest = F.sha2(F.regexp_replace("text", r"\r\n?", "\n"), 256)
    several = books.groupBy("file_name").count().where("count > 1")
    copies = books.join(several, "file_name", "left_semi").select("file_name", "modified_at", "file_path", digest.alias("digest"))
    copies = number_rows(copies, ["modified_at", "file_path"], group=["file_name"])
    before = copies.select("file_name", (F.col("position") + 1).alias("position"), F.col("file_path").alias("old_path"), F.col("digest").alias("old_digest"))
    pairs = copies.join(before, ["file_name", "position"]).where(~F.col("digest").eqNullSafe(F.col("old_digest")))
    pairs = pairs.select("file_name", "old_path", F.col("file_path").alias("new_path"))
    for side in ("old", "new"):
        pairs = pairs.join(books.select(F.col("file_path").alias(f"{side}_path"), F.col("text").alias(f"{side}_text")), f"{side}_path")
    pairs = pairs.select("file_name", "old_path", "new_path", line_list("old_text").alias("old"), line_list("new_text").alias("new"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                *names, old, new = (column[n].as_py() for column in batch.columns)
                found = [(*names, *passage) for passage in changed_passages(old, new)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], schema.names)

    schema = pa.schema([(name, pa.string()) for name in ("file_name", "old_path", "new_path", "change")] + [(name, pa.int64()) for name in ("old_line", "new_line", "n_lines")])
    kind = "file_name string, old_path string, new_path string, change string, old_line bigint, new_line bigint, n_lines bigint"
    return pairs.mapInArrow(compare, kind)
