"""Word hashes of whole Arrow text columns, computed with NumPy over the UTF-8 bytes.

A word is a run of ASCII letters, digits and non-ASCII characters of the
lower-cased text.  Null and empty texts have no words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
STEM_BYTES = 4
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Words:
    """Word hashes of consecutive texts; text ``i`` has ``hashes[offsets[i]:offsets[i + 1]]``.

    ``stems`` holds the hash of each word's first STEM_BYTES bytes, equal for inflected forms.
    """

    first_row: int
    hashes: np.ndarray
    stems: np.ndarray
    offsets: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << int(n - 1).bit_length()
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hashes` gets the hash of any span of ``data``."""
    up, _ = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans, equal for equal bytes wherever they lie."""
    _, down = _Powers.upto(len(sums))
    return mixed((sums[ends] - sums[starts]) * down[starts])


def release_memory() -> None:
    """Hand freed memory back to the system: Python workers outlive their tasks and would hold it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, bytes, offsets) of about ``max_bytes``, whole texts only."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop
    release_memory()


def words_of(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Word hashes of every text, a slice of texts at a time."""
    for row, data, ends in text_slices(pc.utf8_lower(texts), max_bytes):
        inside = _WORD_BYTE[data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        cuts = ends[1:-1]
        before[cuts[cuts < len(data)]] = False
        after[cuts[cuts > 0] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        stops = np.flatnonzero(inside & ~after) + 1
        sums = prefix_hashes(data)
        stems = span_hashes(sums, starts, np.minimum(stops, starts + STEM_BYTES))
        yield Words(row, span_hashes(sums, starts, stops), stems, np.searchsorted(starts, ends))
