"""Words and word shingles of UTF-8 texts as numpy arrays of 64-bit hashes.

A word is a run of bytes other than the six ASCII blanks (space and ``\\t`` to ``\\r``), which
never occur inside a UTF-8 character. Everything here works on one text at a time; its
memory is a small multiple of that text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: ASCII other than letters and digits: separators where punctuation is not to matter.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each hash over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def sliced(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is worked out for a batch stays small.

    Arrow keeps the memory of batches that are done; it is given back before the next one comes.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        pa.default_memory_pool().release_unused()


def utf8_texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each text of an Arrow column; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    present = column.is_valid().to_numpy(zero_copy_only=False)
    for i, there in enumerate(present):
        yield whole[bounds[i] : bounds[i + 1]] if there else whole[:0]


def lowered(text: np.ndarray) -> np.ndarray:
    """A-Z as a-z; every other byte as it is."""
    return _LOWER[text]


def word_bounds(text: np.ndarray, separators: np.ndarray = _IS_BLANK) -> tuple[np.ndarray, np.ndarray]:
    """First byte, and byte after the last, of every word."""
    blank = np.ones(len(text) + 2, dtype=bool)
    blank[1:-1] = separators[text]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[0::2], edges[1::2]


def word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each word that depends on nothing but the word's bytes."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum((text + np.uint64(1)) * _powers_of(_BASE, len(text)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(text))[starts])


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every ``n`` consecutive words; one for all words where there are fewer; none without words."""
    if not len(hashes):
        return hashes
    width = min(n, len(hashes))
    total = np.zeros(len(hashes) - width + 1, dtype=np.uint64)
    for i, factor in enumerate(_powers_of(_BASE, width)):
        total += hashes[i : i + len(total)] * factor
    return mixed(total + np.uint64(width))


def one_blank(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The words joined by one space."""
    if not len(starts):
        return b""
    lengths = ends - starts + 1
    first = np.cumsum(lengths) - lengths
    out = np.full(int(lengths.sum()), 0x20, dtype=np.uint8)
    at = np.arange(len(out)) - np.repeat(first, lengths)
    inside = at < np.repeat(lengths - 1, lengths)
    out[inside] = text[(at + np.repeat(starts, lengths))[inside]]
    return out[:-1].tobytes()
