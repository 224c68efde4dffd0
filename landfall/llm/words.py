"""Words of whole texts as 64-bit hashes, computed for a batch of texts at once.

A word is a longest run of word bytes; every byte of a multi-byte character is
a word byte or none is, so texts need no decoding.  A-Z count as a-z.  The hash
of a word is a polynomial in random values of its bytes, taken from running
sums, so equal words have equal hashes in every batch and on every worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, unless one text alone is longer.
SLICE = 1 << 20
#: Bytes hashed at once.
RUN = 1 << 18

_rng = np.random.default_rng(20)
_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[65:91] = _VALUES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_JOIN = np.uint64(0xD1342543DE82EF95)

#: ASCII letters and digits and all characters beyond ASCII.
LETTERS_AND_DIGITS = np.array([48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123 or b >= 128 for b in range(256)])
#: Everything but ASCII white space.
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(count - 1, base)]), dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 2 * RUN), _powers(_INVERSE, 2 * RUN)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of texts stored back to back, and each text's first word as ``len(offsets)`` bounds."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    breaks = np.zeros(len(data) + 1, bool)  # a text begins here
    breaks[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | breaks))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + RUN, "right")))
        low, high = starts[first], ends[last - 1]
        up, down = (_UP, _DOWN) if high - low < 2 * RUN else (_powers(_BASE, high - low + 1), _powers(_INVERSE, high - low + 1))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_VALUES[data[low:high]] * up[:high - low], out=sums[1:])
        begin = starts[first:last] - low
        hashes[first:last] = (sums[ends[first:last] - low] - sums[begin]) * down[begin]
        first = last
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, by the position of the first; across texts too."""
    count = max(0, len(words) - size + 1)
    found = np.zeros(count, np.uint64)
    for i in range(size):
        found = found * _JOIN + words[i:i + count]
    return mix(found)


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive stretches of a text column: first row, row behind the last, their bytes and offsets."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if len(texts) and texts.buffers()[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE, "right")) - 1)
        yield row, end, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end
