"""Token ids of whole texts, looked up word by word.

A tokenizer whose pieces never span white space gives a text the ids of its
words in order. Words repeat, so most are found in a bounded cache; the rest
are split and merged by the tokenizer's own model.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

#: The letters, digits and marks for which lower-casing is all that the normaliser does.
_PLAIN = re.compile(r"[!-~¡-ɏ]+")
#: How the tokenizer cuts a word: contractions, letters, single digits, other marks.
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the others take the
    code points from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)}


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    ``definition`` is the JSON text of a lower-casing, word-ending BPE
    tokenizer. Words outside Latin script, and those that hold a special
    token's string, go through the whole tokenizer. ``cache_words`` bounds
    the memory: a full cache is emptied.
    """

    def __init__(self, definition: str, cache_words: int = 400_000):
        import regex
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._merge = self._tokenizer.model.tokenize
        self._parts = regex.compile(_PARTS).findall
        self._letters = _byte_letters()
        self._cache: dict[str, bytes] = {}
        self._cache_words = cache_words

    def _encode_word(self, word: str) -> bytes:
        if _PLAIN.fullmatch(word) and "<|" not in word:
            ids = [
                token.id
                for part in self._parts(word.lower())
                for token in self._merge(part if part.isascii() else part.encode().decode("latin-1").translate(self._letters))
            ]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        cache = self._cache
        try:
            return b"".join(map(cache.__getitem__, words))
        except KeyError:
            pass
        if len(cache) > self._cache_words:
            cache.clear()
        for word in set(words).difference(cache):
            cache[word] = self._encode_word(word)
        return b"".join(map(cache.__getitem__, words))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that later tasks find its cache filled."""
    return WordEncoder(definition)
