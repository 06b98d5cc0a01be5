"""Words of whole texts, cut and hashed for many texts at once with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A to Z count as a to z.  Texts arrive as an Arrow
column and are handled in slices of about a megabyte (a longer text is a slice
of its own), so memory stays bounded however long the texts are.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

SEPARATORS = b" \t\n\v\f\r"
IN_WORD = np.ones(256, bool)
IN_WORD[list(SEPARATORS)] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += ord("a") - ord("A")

# Letters and digits only; every byte of a longer UTF-8 character counts as a letter.
TERM_BYTES = np.zeros(256, bool)
TERM_BYTES[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
TERM_BYTES[128:] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xD6E8FEB86659FD93)
_CODES = np.random.default_rng(20160101).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]


@dataclass
class Words:
    """The words of a slice of texts, in order."""

    row: np.ndarray  # text that holds the word, counted within the slice
    start: np.ndarray  # first byte, counted within the slice
    length: np.ndarray  # bytes
    key: np.ndarray  # 64-bit hash of the lower-cased word


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits may serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * _FOLD
    x = (x ^ (x >> np.uint64(29))) * _BASE
    return x ^ (x >> np.uint64(32))


def fold_accents(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with accented Latin capitals (À to Þ) turned into small letters."""
    out = data.copy()
    capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    out[1:][capital] += 0x20
    return out


# UTF-8 writes À to ÿ as the byte C3 and one of these; the letters under their accents, 0 where there is no such letter.
_UNACCENTED = np.zeros(256, np.uint8)
for _code in range(0xC0, 0x100):
    _base = unicodedata.normalize("NFD", chr(_code))
    _UNACCENTED[_code - 0x40] = ord(_base[0]) if len(_base) > 1 else 0
# Stands before a letter that lost its accent; no UTF-8 text has this byte.
NO_LETTER = 0xFF


def without_accents(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with the letters À to ÿ replaced by ``NO_LETTER`` and the plain letter, so that lengths stay."""
    out = data.copy()
    accented = np.flatnonzero((data[:-1] == 0xC3) & (_UNACCENTED[data[1:]] > 0))
    out[accented] = NO_LETTER
    out[accented + 1] = _UNACCENTED[data[accented + 1]]
    return out


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, UTF-8 bytes, offsets within them) of consecutive texts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = IN_WORD) -> Words:
    """All words, runs of ``word_bytes``, of the texts that ``offsets`` cuts out of ``data``."""
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start = np.flatnonzero(begins)
    length = np.flatnonzero(ends) - start + 1
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    first = np.cumsum(length) - length
    place = np.arange(first[-1] + length[-1]) - np.repeat(first, length)
    powers = np.cumprod(np.full(length.max(), _BASE))
    key = np.add.reduceat(_CODES[data[inside]] * powers[place], first)
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(row, start, length, mix(key))


def shingle_sets(words: Words, texts: int, size: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``size`` words as sorted 64-bit hashes.

    A text of fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    bounds = np.searchsorted(words.row, np.arange(texts + 1))
    n = len(words.key)
    runs = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        runs = runs * _BASE + words.key[k : n - size + 1 + k]
    runs = mix(runs)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= size:
            found = np.sort(runs[a : b - size + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for key in words.key[a:b]:
                whole = whole * _BASE + key
            sets.append(mix(whole))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
