"""Word codes for whole Arrow batches of text, without a Python loop per text.

Texts are read as the UTF-8 bytes that Arrow already holds. A word is a run of
bytes of a given class; each becomes one 64-bit code, and a run of n words one
64-bit window code. Codes of different words agree with a chance of 2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
LONG_WORD = 256  # bytes; longer words are hashed one by one

#: Bytes of words that end at white space, and of words of letters and digits (all non-ASCII bytes count as letters).
NON_SPACE = np.array([b not in SPACES for b in range(256)])
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly; different codes stay different."""
    codes = codes ^ (codes >> np.uint64(32))
    codes *= np.uint64(0xD6E8FEB86659FD93)
    codes ^= codes >> np.uint64(32)
    codes *= np.uint64(0xD6E8FEB86659FD93)
    codes ^= codes >> np.uint64(32)
    return codes


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the n + 1 offsets of the texts in it. Null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets):
        offsets = np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    data: np.ndarray  # bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # n + 1: index of each text's first word
    codes: np.ndarray  # 64-bit code of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(texts: pa.Array, word_bytes: np.ndarray = NON_SPACE, lower: bool = False) -> Words:
    """All words of ``texts``; ``lower`` folds A-Z first."""
    data, offsets = utf8(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]  # a word never runs on from one text into the next
    ends = inside[:-1] & (~inside[1:] | begins[1:])
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), _codes(data, start, end - start))


def _codes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))  # the 8 bytes from each place on
    codes = mix(eights[start] & _MASKS[np.minimum(length, 8)])
    codes += length.astype(np.uint64) * _STEP
    more = np.flatnonzero((length > 8) & (length <= LONG_WORD))
    done = 8
    while len(more):
        left = np.minimum(length[more] - done, 8)
        codes[more] = mix(codes[more] * _STEP + (eights[start[more] + done] & _MASKS[left]))
        done += 8
        more = more[length[more] > done]
    for k in np.flatnonzero(length > LONG_WORD):
        word = data[start[k] : start[k] + length[k]].tobytes()
        codes[k] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
    return mix(codes) | np.uint64(1)  # never 0


def window_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """A code for each run of ``n`` consecutive codes, by the place where it starts."""
    if len(codes) < n:
        return np.zeros(0, dtype=np.uint64)
    size = len(codes) - n + 1
    total, done = np.zeros(size, dtype=np.uint64), 0
    block, width, factor = codes, 1, int(_STEP)
    while True:
        if n & width:
            total = total * np.uint64(factor) + block[done : done + size]
            done += width
        if 2 * width > n:
            return mix(total)
        block = block[:-width] * np.uint64(factor) + block[width:]
        width, factor = 2 * width, factor * factor % 2**64


def window_starts(words: Words, n: int) -> np.ndarray:
    """Indices of the words that begin ``n`` consecutive words of one text."""
    last = np.repeat(words.first[1:], words.counts)
    return np.flatnonzero(np.arange(len(words.codes)) + n <= last)
