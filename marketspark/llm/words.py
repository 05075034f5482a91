"""Words of many texts at once, as numbers, computed on the bytes of an Arrow column.

A word is a run of bytes between separators; its hash is a polynomial over random
64-bit values of its bytes.  A-Z count as a-z; all other characters stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Separators: ASCII white space only, or every ASCII character that is no letter or digit.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(separators: np.ndarray) -> np.ndarray:
    b = np.arange(256)
    lower = np.where((b >= 65) & (b <= 90), b + 32, b).astype(np.uint64)
    return np.where(separators, np.uint64(0), mix((lower + np.uint64(1)) * _BASE) | np.uint64(1))


@lru_cache(maxsize=1)
def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _BASE | np.uint64(1), dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``max_bytes`` each, one row at least."""
    size = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(size) - size) // max_bytes
    cuts = np.flatnonzero(np.diff(part)) + 1
    edges = [0, *cuts.tolist(), len(column)] if len(column) else [0]
    yield from zip(edges[:-1], edges[1:])


def word_hashes(column: pa.Array, separators: np.ndarray,
                prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """All words of the texts in order.

    Returns their hashes, their byte offsets in their text, the number of the first word of
    each text (with the total at the end), and for each length in ``prefixes`` the hashes of the
    words' first so many bytes.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or edges[-1] == edges[0]:
        none = np.zeros(0, dtype=np.uint64)
        return none, none.astype(np.int64), np.zeros(len(column) + 1, dtype=np.int64), [none for _ in prefixes]
    raw = np.frombuffer(data, dtype=np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    inside = ~separators[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = edges[:-1][edges[:-1] < edges[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, edges)
    if not len(starts):
        none = np.zeros(0, dtype=np.uint64)
        return none, starts, first, [none for _ in prefixes]
    raw = raw[starts[0]:]
    at = np.arange(len(raw)) - np.repeat(starts - starts[0], np.diff(np.append(starts, len(raw) + starts[0])))
    longest = int(at.max()) + 1
    values = _byte_values(separators)[raw] * _powers(1 << max(12, longest.bit_length()))[at]
    from_first = starts - starts[0]
    hashes = mix(np.add.reduceat(values, from_first))
    shorter = [mix(np.add.reduceat(np.where(at < n, values, np.uint64(0)), from_first)) for n in prefixes]
    text_of = np.repeat(np.arange(len(column)), np.diff(first))
    return hashes, starts - edges[text_of], first, shorter
