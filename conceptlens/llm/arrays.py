"""NumPy views of Arrow text columns: words, windows and their 64-bit names.

All helpers work on many texts at once, laid end to end in one byte array, and
never let a word or window cross from one text into the next. Names are
polynomials modulo 2**64 over randomised letters: equal content has an equal
name, and two different contents share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
#: The bytes that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
BASE = 0x9E3779B97F4A7C15 | 1
LETTERS = np.random.default_rng(20260101).integers(1, 2**63, 256).astype(U64)
#: The same letters with A-Z read as a-z.
FOLDED = LETTERS.copy()
FOLDED[65:91] = LETTERS[97:123]
#: Texts that are worked on at once; arrays of this many numbers stay in the processor's cache.
SLICE_BYTES = 1 << 17

_powers = [np.ones(1, U64), np.ones(1, U64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), SLICE_BYTES + 1)
        for k, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits, one to one."""
    x = x ^ (x >> U64(31))
    shifted = np.empty_like(x)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= np.right_shift(x, U64(29), out=shifted)
    x *= U64(0x94D049BB133111EB)
    x ^= np.right_shift(x, U64(32), out=shifted)
    return x


def span_names(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A name for each span [begin, end) of a sequence of 64-bit letters."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, U64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin] + (end - begin).astype(U64))


def step_names(values: np.ndarray, edges: np.ndarray, width: int) -> np.ndarray:
    """The names of the spans from each edge to the one `width` edges on; the same as `span_names` gives."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, U64)
    np.cumsum(values * up[:-1], out=total[1:])
    if len(edges) <= len(values):
        total, down = total[edges], down[edges]
    names = total[width:] - total[:-width]
    names *= down[:-width]
    names += (edges[width:] - edges[:-width]).astype(U64)
    return mix(names)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about `limit` bytes.

    Yields the first row, the bytes, and where each text starts in them (and the last one ends).
    Null texts count as empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, "right")) - 1)
        yield row, data[starts[row] : starts[stop]], starts[row : stop + 1] - starts[row]
        row = stop


def words(data: np.ndarray, starts: np.ndarray, blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and the index of its text; `blank` marks the bytes between words."""
    solid = ~blank[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[starts] = True
    begin, end = solid.copy(), solid.copy()
    begin[1:] &= ~solid[:-1] | fresh[1:-1]
    end[:-1] &= ~solid[1:] | fresh[1:-1]
    begin, end = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return begin, end, np.searchsorted(starts, begin, "right") - 1


def windows(names: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which a window of `length` letters of one text starts, and the windows' names."""
    if len(names) < length:
        return np.zeros(0, np.int64), np.zeros(0, U64)
    at = np.flatnonzero(owner[: len(names) - length + 1] == owner[length - 1 :])
    return at, span_names(names, at, at + length)


def running(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every `width` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values = best(values[:-done], values[done:])
        done *= 2
    return best(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def sampled(names: np.ndarray, owner: np.ndarray, span: int) -> np.ndarray:
    """Which windows have the smallest name among some `span` neighbouring windows of their text.

    Texts that share `span` windows in a row always share one that is chosen, in both.
    """
    chosen = np.zeros(len(names), bool)
    if len(names) < span:
        return chosen
    low = running(names, span, np.minimum)
    low[owner[: len(low)] != owner[span - 1 :]] = 0
    padded = np.zeros(len(names) + span - 1, U64)
    padded[span - 1 : span - 1 + len(low)] = low
    return running(padded, span, np.maximum) == names


def ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """begin, begin + 1, ... begin + count - 1 for each pair, one after the other."""
    total = int(count.sum())
    if not total:
        return np.zeros(0, np.int64)
    first = np.cumsum(count) - count
    return np.arange(total) - np.repeat(first - begin, count)


def covered(size: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of `size` places lie in one of the spans."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, begin, 1)
    np.add.at(edge, end, -1)
    return np.cumsum(edge[:-1]) > 0


def grouped(names: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The order by owner, then name; owners must be below 2**31."""
    order = np.argsort(names)
    kind = np.uint16 if len(owner) and owner.max() < 1 << 16 else np.int32
    return order[np.argsort(owner[order].astype(kind), kind="stable")]


def distinct(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The set of names of each owner, ordered by owner and name, and the owners."""
    order = grouped(names, owner)
    names, owner = names[order], owner[order]
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])
    return names[new], owner[new]
