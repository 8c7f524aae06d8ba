"""Words of whole texts as 64-bit hashes, computed over the bytes of an Arrow batch.

UTF-8 writes every non-ASCII character with bytes from 0x80 up, so a word class
made of ASCII characters plus "everything else" is a table of 256 bytes. A word's
hash is a polynomial over its bytes, read off one running sum per stretch of text,
so no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])
STRETCH = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_rng = np.random.Generator(np.random.PCG64(7))
_LETTER = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B]  # A-Z hash like a-z
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def byte_class(excluded: bytes) -> np.ndarray:
    """True for the bytes that belong to a word: all but ``excluded``."""
    table = np.ones(256, bool)
    table[list(excluded)] = False
    return table


#: Runs of anything but ASCII white space.
UNSPACED = byte_class(SPACES)
#: ASCII letters and digits and every non-ASCII character.
ALPHANUMERIC = byte_class(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(STRETCH, 1 << (n - 1).bit_length())
    if size not in _powers:
        inverse = pow(_BASE, -1, 2**64)
        _powers.clear()
        _powers[size] = tuple(
            np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]))
            for b in (_BASE, inverse))
    return _powers[size]


def _hash_stretch(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text begins and ends in them."""
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, ...]:
    """(starts, ends, bounds): byte spans of all words; text i has words bounds[i] to bounds[i+1]."""
    inside = letters[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, A-Z read as a-z."""
    out = np.empty(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        stop = max(k + 1, int(np.searchsorted(ends, starts[k] + STRETCH, "right")))
        base = starts[k]
        out[k:stop] = _hash_stretch(data[base:ends[stop - 1]], starts[k:stop] - base, ends[k:stop] - base)
        k = stop
    return out


def hashed(column: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the words of text i are hashes[bounds[i]:bounds[i + 1]]; null has none."""
    data, offsets = text_bytes(column)
    starts, ends, bounds = find_words(data, offsets, letters)
    return hash_words(data, starts, ends), bounds


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``limit`` bytes of text, or one longer text, to bound memory."""
    for batch in batches:
        sizes = np.diff(text_bytes(batch.column(column))[1])
        first, held = 0, 0
        for i, n in enumerate(sizes.tolist()):
            if held and held + n > limit:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += n
        if first < batch.num_rows:
            yield batch.slice(first)
