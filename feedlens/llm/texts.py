"""UTF-8 text columns as numpy arrays, for the operators that work on bytes or hashed words.

Words are runs of anything but ASCII white space, compared in ASCII lower case. A null text
counts as an empty one everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once; bounds the working memory of a task whatever a text's length.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets where each begins and the last ends."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _word_hashes(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words in ``data``; a word ends where a text begins."""
    inside = ~_SPACE[data]
    before = np.concatenate(([False], inside[:-1]))
    before[first[first < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False]))
    cut = first[(first > 0) & (first <= len(data))] - 1
    after[cut] = False
    ends = np.flatnonzero(inside & ~after) + 1
    powers = np.full(len(data) + 1, _STEP)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    back = np.full(len(data) + 1, _BACK)
    back[0] = 1
    np.cumprod(back, out=back)
    return mix((sums[ends] - sums[starts]) * back[starts]), starts


def hashed_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per group of whole texts: index of its first text, all word hashes in order, and the
    offsets into them where each text's words begin and the last one's end."""
    data, bounds = utf8(column)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        stop = int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), rows)
        begin, end = bounds[row], bounds[stop]
        parts, offsets = [], []
        while begin < end:  # a text longer than a slice is cut at a space where one is near
            upto = min(end, begin + SLICE_BYTES)
            if upto < end:
                spaces = np.flatnonzero(_SPACE[data[begin:upto]])
                upto = begin + spaces[-1] + 1 if len(spaces) else end
            hashes, starts = _word_hashes(data[begin:upto], bounds[row:stop][bounds[row:stop] >= begin] - begin)
            parts.append(hashes)
            offsets.append(starts + begin)
            begin = upto
        hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        starts = np.concatenate(offsets) if offsets else np.zeros(0, np.int64)
        yield row, hashes, np.searchsorted(starts, bounds[row : stop + 1])
        row = stop
