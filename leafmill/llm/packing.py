"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents are cut into pieces of at most ``capacity`` tokens. How pieces fill
sequences depends only on how many there are of each length, so the plan is
made from a histogram of at most ``capacity`` rows, whatever the corpus size:

1. Martello-Toth reduction: taking lengths from the longest down, a piece is
   fixed together with its best partner (or alone) wherever that set provably
   dominates every other set that could hold the piece.
2. Best fit, longest first, places the remaining pieces.

The plan says which ranks within each length go where; every piece finds its
place by its rank, in parallel.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafmill.llm.word_encoder import shared_encoder
from leafmill.operators.ranking import number_rows
from leafmill.session import cut_lineage


@dataclass(frozen=True)
class Run:
    """Pieces of one length and consecutive ranks, ``each`` to a sequence, from ``offset`` on."""

    length: int
    rank: int
    sequence: int
    each: int
    offset: int


class _Pieces:
    """How many pieces of each length are still to be placed."""

    def __init__(self, counts: dict[int, int]):
        self.left = {size: n for size, n in counts.items() if n > 0}
        self.sizes = sorted(self.left)
        self.rank = dict.fromkeys(self.left, 0)

    def take(self, size: int, n: int) -> int:
        """Take ``n`` pieces; return the rank of the first."""
        first = self.rank[size]
        self.rank[size] += n
        self.left[size] -= n
        if not self.left[size]:
            del self.left[size]
            del self.sizes[bisect_left(self.sizes, size)]
        return first

    def others(self, size: int, n: int) -> list[int]:
        """The ``n`` shortest pieces left beside one of ``size`` (fewer if there are fewer)."""
        found: list[int] = []
        for s in self.sizes:
            found += [s] * min(n - len(found), self.left[s] - (s == size))
            if len(found) == n:
                break
        return found

    def partner(self, size: int, room: int) -> int | None:
        """The longest piece within ``room`` beside one of ``size``."""
        i = bisect_right(self.sizes, room)
        if i and self.sizes[i - 1] == size and self.left[size] == 1:
            i -= 1
        return self.sizes[i - 1] if i else None

    def best_pair(self, size: int, room: int) -> int:
        """The largest sum within ``room`` of two pieces beside one of ``size``."""
        best, low, high = 0, 0, len(self.sizes) - 1
        count = lambda s: self.left[s] - (s == size)
        while low <= high:
            a, b = self.sizes[low], self.sizes[high]
            if a + b > room or not count(b):
                high -= 1
            elif not count(a) or (a == b and count(a) < 2):
                low += 1
            else:
                best = max(best, a + b)
                low += 1
        return best


def _reduce(pieces: _Pieces, capacity: int, runs: list[Run]) -> int:
    """Fix the sets that dominate all others; return how many sequences they take.

    A piece's best single partner dominates when it fills the sequence, when
    no two others fit beside the piece, or when no three fit and no two hold
    more than it.
    """
    sequence = 0
    for size in reversed(list(pieces.sizes)):
        while size in pieces.left:
            room = capacity - size
            partner = pieces.partner(size, room)
            if partner is None:
                n = pieces.left[size]
                runs.append(Run(size, pieces.take(size, n), sequence, 1, 0))
                sequence += n
                break
            short = pieces.others(size, 3)
            dominates = (
                partner == room
                or len(short) < 2
                or sum(short[:2]) > room
                or ((len(short) < 3 or sum(short) > room) and partner >= pieces.best_pair(size, room))
            )
            if not dominates:
                break
            if partner == size:
                n = pieces.left[size] // 2
                runs.append(Run(size, pieces.take(size, 2 * n), sequence, 2, 0))
            else:
                n = min(pieces.left[size], pieces.left[partner])
                runs.append(Run(size, pieces.take(size, n), sequence, 1, 0))
                runs.append(Run(partner, pieces.take(partner, n), sequence, 1, size))
            sequence += n
    return sequence


def _best_fit(pieces: _Pieces, capacity: int, runs: list[Run], sequence: int) -> int:
    """Place what is left, longest first, each where it leaves the least room.

    Sequences with the same room that were filled alike are handled as one
    group (first sequence, how many), so the work depends on the number of
    lengths and not on the number of pieces.
    """
    rooms: list[int] = []
    groups: dict[int, list[tuple[int, int]]] = {}

    def keep(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in groups:
                groups[room] = []
                insort(rooms, room)
            groups[room].append((first, n))

    for size in reversed(list(pieces.sizes)):
        while size in pieces.left:
            i = bisect_left(rooms, size)
            if i < len(rooms):
                room = rooms[i]
                first, n = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[i]
            else:
                room, first = capacity, sequence
                n = -(-pieces.left[size] // (capacity // size))
                sequence += n
            each = room // size
            full = min(n, pieces.left[size] // each)
            if full:
                runs.append(Run(size, pieces.take(size, full * each), first, each, capacity - room))
                keep(room - each * size, first, full)
                first, n = first + full, n - full
            if n and 0 < (rest := pieces.left.get(size, 0)) < each:
                runs.append(Run(size, pieces.take(size, rest), first, each, capacity - room))
                keep(room - rest * size, first, 1)
                first, n = first + 1, n - 1
            keep(room, first, n)
    return sequence


def plan_packing(counts: dict[int, int], capacity: int) -> tuple[list[Run], int]:
    """The runs that place ``counts[length]`` pieces of each length, and the sequences used."""
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    pieces, runs = _Pieces(counts), []
    return runs, _best_fit(pieces, capacity, runs, _reduce(pieces, capacity, runs))


PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise each document, end it with ``end_id`` and cut it into pieces.

    Only documents longer than ``capacity`` are cut; the last piece may be
    shorter. A null text is an empty one, whose single piece holds ``end_id``
    alone. Columns: ``doc_id, piece`` (from 0), ``start`` (the document's ids
    before the piece), ``length, ids_crc32`` (of the ids as little-endian
    unsigned 32-bit numbers).
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = (encoder.encode(text.as_py()) if text.is_valid else b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(pieces, PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, start, length``.

    Every piece gets a place, repeated rows too. Offsets fill each sequence
    from 0 without gaps. No rows give no rows.
    """
    # Ranks need a stable table that is cheap to read twice.
    ranked = number_rows(cut_lineage(pieces), ["doc_id", "piece", "start"], position="rank", group=["length"])
    counts = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}
    runs, _ = plan_packing(counts, capacity)
    runs.sort(key=lambda r: (r.length, r.rank))
    table = np.array([(r.length, r.rank, r.sequence, r.each, r.offset) for r in runs], dtype=np.int64).reshape(-1, 5)
    # The runs of one length are neighbours; within them ranks ascend.
    kept = [c for c in ranked.columns if c not in ("rank", "sequence_id", "offset")]
    bounds = {size: np.searchsorted(table[:, 0], [size, size + 1]) for size in counts}

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            length, rank = (rows.column(name).to_numpy() for name in ("length", "rank"))
            at = np.empty(len(rank), dtype=np.int64)
            for size in np.unique(length):
                first, last = bounds[int(size)]
                mine = length == size
                at[mine] = first + np.searchsorted(table[first:last, 1], rank[mine], side="right") - 1
            run = table[at]
            place = rank - run[:, 1]
            found = [run[:, 2] + place // run[:, 3], run[:, 4] + place % run[:, 3] * length]
            yield pa.RecordBatch.from_arrays([*rows.select(kept).columns, *map(pa.array, found)], [*kept, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.select(kept).schema)
    return ranked.mapInArrow(locate, f"{schema}, sequence_id bigint, offset bigint")
