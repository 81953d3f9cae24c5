"""Encoding texts into subword pieces and back.

An Aho-Corasick automaton over all pieces reports, in one pass over a word,
every piece that ends at each position. Each report relaxes the best score of
a segmentation up to there (the Viterbi algorithm). Characters outside the
vocabulary become byte pieces, so that decoding gives back the exact text.

Models made of merges (BPE) score a piece by the rank of its merge, so sums of
scores say nothing. There, a piece is only accepted behind a piece next to
which merging would leave it. One piece passes at each position, and the
result is that of merging the whole word, in time proportional to its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"


class SubwordCodec:
    """Encodes and decodes with the pieces of a SentencePiece model.

    Takes the pieces with their scores, and the ids of the 256 byte pieces.
    The segmentation has the highest sum of scores; ties go to the longer last
    piece. With ``merges`` it is that of merging neighbours, the pair with the
    highest score first. Segmentations of words are kept in a bounded cache.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], merges: bool = False, cache_words: int = 400_000):
        import ahocorasick

        self._automaton = ahocorasick.Automaton()
        for piece, (number, score) in pieces.items():
            self._automaton.add_word(piece, (len(piece), 0.0 if merges else score, number))
        self._automaton.make_automaton()
        self._bytes = byte_ids
        self._text = {number: piece.replace(SPACE, " ").encode() for piece, (number, _) in pieces.items()}
        self._text |= {number: bytes([b]) for b, number in enumerate(byte_ids)}
        # Where no piece has a space after another character, a text can be cut before its spaces.
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self._words = re.compile(r"(?s).+" if crossing else r" +[^ ]*").findall
        self._unknown = -1.0 if merges else 2 * min((score for _, score in pieces.values()), default=0.0) - 10.0
        self._merges = {piece: score for piece, (_, score) in pieces.items()} if merges else {}
        self._pieces = {number: piece for piece, (number, _) in pieces.items()}
        self._neighbours: dict[tuple[int, int], bool] = {}
        self._cache: dict[str, bytes] = {}
        self._cache_words = cache_words

    @classmethod
    def from_model(cls, model: bytes) -> SubwordCodec:
        """The codec for a serialised SentencePiece model with byte pieces."""
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        known = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        pieces = {sp.id_to_piece(i): (i, sp.get_score(i)) for i in known}
        # Ranks of merges are whole numbers; the logarithms of a unigram model are not.
        merges = all(score.is_integer() for _, score in pieces.values())
        return cls(pieces, [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], merges)

    def _merged(self, text: str) -> list[str]:
        """What merging neighbours makes of a short text."""
        parts, rank = list(text), lambda pair: self._merges.get(pair, -np.inf)
        while len(parts) > 1:
            pairs = list(map(str.__add__, parts, parts[1:]))
            best = max(pairs, key=rank)
            if best not in self._merges:
                break
            at = pairs.index(best)
            parts[at : at + 2] = [best]
        return parts

    def _may_follow(self, last: int, number: int) -> bool:
        """Whether merging leaves the piece as it is behind the ``last`` one (-1: none)."""
        if not self._merges:
            return True
        fits = self._neighbours.get((last, number))
        if fits is None:
            both = [self._pieces[i] for i in (last, number) if i >= 0]
            if len(self._neighbours) > self._cache_words:
                self._neighbours.clear()
            fits = self._neighbours[last, number] = self._merged("".join(both)) == both
        return fits

    def segment(self, word: str) -> list[int]:
        """The ids of the best segmentation; a literal SPACE character is spelt in bytes."""
        if SPACE in word:
            spelt = [self._bytes[b] for b in SPACE.encode()]
            first, *rest = (self.segment(part) for part in word.split(SPACE))
            return first + [i for part in rest for i in spelt + part]
        marked = word.replace(" ", SPACE)
        best: list[tuple[float, int, int]] = [(0.0, 0, -1)]  # score, length of the last piece, its id
        reports = self._automaton.iter(marked)
        end, piece = next(reports, (len(marked), None))
        for at in range(len(marked)):
            found = (best[at][0] + self._unknown, 1, -1)
            while end == at:
                size, score, number = piece
                before, _, last = best[at + 1 - size]
                # Longer pieces are reported first.
                if before + score > found[0] and self._may_follow(last, number):
                    found = (before + score, size, number)
                end, piece = next(reports, (len(marked), None))
            best.append(found)
        ids, at = [], len(marked)
        while at:
            _, size, number = best[at]
            at -= size
            ids += [number] if number >= 0 else [self._bytes[b] for b in reversed(marked[at].encode())]
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, which gets a space in front as words in a sentence have; '' has none."""
        words, cache = self._words(" " + text) if text else [], self._cache
        if len(cache) > self._cache_words:
            cache.clear()
        for word in set(words).difference(cache):
            cache[word] = np.array(self.segment(word), "<i4").tobytes()
        return np.frombuffer(b"".join(map(cache.__getitem__, words)), "<i4")

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space in front."""
        return b"".join(map(self._text.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=1)
def _codec(model: bytes) -> SubwordCodec:
    """One codec for all tasks of a Python worker."""
    return SubwordCodec.from_model(model)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, n_tokens`` and whether decoding gives back the text.

    Ids are those of the model's own encoder. An empty text has none; a null
    text has null results.
    Every row gives a row.
    """
    model = Path(model_file).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            ids = [None if t is None else codec.encode(t) for t in texts]
            restored = [None if t is None else codec.decode(i.tolist()) == t for t, i in zip(texts, ids)]
            sizes = [None if i is None else len(i) for i in ids]
            ends = np.concatenate(([0], np.cumsum([n or 0 for n in sizes]))).astype(np.int32)
            values = np.concatenate([i for i in ids if i is not None] or [np.empty(0, np.int32)])
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int32()), mask=pa.array([i is None for i in ids]))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(sizes, pa.int32()), pa.array(restored, pa.bool_())], ["doc_id", "ids", "n_tokens", "restored"])

    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("ids array<int>, n_tokens int, restored boolean").fields])
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and the ``text`` of its ``ids``; null ids give a null text."""
    model = Path(model_file).read_bytes()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            texts = [None if ids is None else codec.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, T.StructType([encoded.schema["doc_id"], T.StructField("text", T.StringType())]))
