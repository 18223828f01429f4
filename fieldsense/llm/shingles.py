"""Word shingles of texts as 64-bit hashes, many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))
#: Texts are hashed together up to about so many bytes.
BLOCK_BYTES = 1 << 21

_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_LOWER[[9, 10, 11, 12, 13, 32]] = 0  # not part of a word


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts in order, and where each text's words begin (one more than texts).

    A word is hashed as a polynomial in its lower-cased bytes.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    values = _LOWER[data]
    word = values != 0
    starts = np.flatnonzero(word & ~np.concatenate(([False], word[:-1])))
    ends_of_text = np.cumsum([len(t) + 1 for t in texts])
    first = np.concatenate(([0], np.searchsorted(starts, ends_of_text)))
    if not len(starts):
        return np.zeros(0, np.uint64), first
    powers = np.full(len(data), _BASE)
    powers[0] = 1
    sums = np.add.reduceat(values * np.multiply.accumulate(powers), starts)
    back = np.full(len(data), _INVERSE)
    back[0] = 1
    return mix(sums * np.multiply.accumulate(back)[starts]), first


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words has its whole sequence as the only shingle; one without words has none.
    """
    words, first = word_hashes(texts)
    n = len(words) - width + 1
    if n > 0:
        rolled = np.zeros(n, np.uint64)
        for i in range(width):
            rolled = (rolled + words[i:i + n]) * _BASE
        rolled = mix(rolled)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            yield np.unique(rolled[a:b - width + 1])
        elif b > a:
            h = np.array([b - a], np.uint64)
            for i in range(a, b):
                h = (h + words[i:i + 1]) * _BASE
            yield mix(h)
        else:
            yield np.zeros(0, np.uint64)


def blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, list[bytes]]]:
    """A batch's texts as UTF-8 bytes (null: empty), a few MB at a time, with the row each block starts at."""
    at, block, size = 0, [], 0
    for i, t in enumerate(batch.column(batch.schema.get_field_index(column)).cast(pa.binary())):
        block.append(t.as_py() or b"")
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield at, block
            at, block, size = i + 1, [], 0
    if block:
        yield at, block
