"""Words and word n-grams of whole text batches as 64-bit hashes, without a loop per word.

Texts stay in the flat byte buffer that Arrow delivers. All separators are ASCII, so
splitting UTF-8 bytes gives the same words as splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; bounds the temporary arrays, never the texts.
WINDOW = 1 << 20

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_PRIME), -1, 1 << 64))


def word_bytes(separators: bytes) -> np.ndarray:
    """A table that is true for every byte that belongs to a word."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return inside


#: Words end at white space.
BY_SPACE = word_bytes(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
BY_PUNCTUATION = word_bytes(bytes(c for c in range(128) if not chr(c).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _PRIME)
_CODES[65:91] = _CODES[97:123]  # A to Z count as a to z


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_PRIME, WINDOW), _powers(_INVERSE, WINDOW)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base, and their inverses."""
    if n <= WINDOW:
        return _UP[:n], _DOWN[:n]
    return _powers(_PRIME, n), _powers(_INVERSE, n)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and the n + 1 offsets between them; a null has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or column.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _windows(data: np.ndarray, inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the buffer after separators, into windows of about WINDOW bytes."""
    low = 0
    while low < len(data):
        high = low + WINDOW
        while high < len(data):
            gaps = np.flatnonzero(~inside[data[low:high]])
            if len(gaps):
                high = low + int(gaps[-1]) + 1
                break
            high += WINDOW
        high = min(high, len(data))
        yield low, high
        low = high


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = BY_SPACE, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Find and hash every word, with A to Z in lower case.

    Returns where words begin and end, and hashes with one column for the whole word and
    one for its first bytes of each length in ``stems`` (the whole word, if not longer).
    """
    cuts = np.unique(offsets[:-1][np.diff(offsets) > 0])
    begins, ends, hashes = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty((0, 1 + len(stems)), np.uint64)]
    for low, high in _windows(data, inside):
        part = data[low:high]
        word = inside[part]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        own = cuts[np.searchsorted(cuts, low):np.searchsorted(cuts, high)] - low
        first[own] = word[own]
        before = own[own > 0] - 1
        last[before] = word[before]
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = powers(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * up, out=total[1:])
        begins.append(begin + low)
        ends.append(end + low)
        stops = [end, *[np.minimum(end, begin + k) for k in stems]]
        hashes.append(np.stack([mix((total[x] - total[begin]) * down[begin] + (x - begin).astype(np.uint64)) for x in stops], axis=1))
    return np.concatenate(begins), np.concatenate(ends), np.concatenate(hashes)


def word_hashes(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = BY_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and each text's word count."""
    begin, _, hashes = words(data, offsets, inside)
    return hashes[:, 0], np.diff(np.searchsorted(begin, offsets))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each run of ``size`` words of one buffer, by the position of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * _PRIME + hashes[k:k + n]
    return mix(total)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which keep temporary arrays small."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def whole_groups(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that never cut a group of equal values; rows come sorted by ``column``."""
    rest = None
    for batch in chain(batches, [None]):
        if batch is not None and not len(batch):
            continue
        rows = batch if rest is None else rest if batch is None else pa.concat_batches([rest, batch])
        if rows is None:
            return
        value = rows[column].to_numpy()
        end = len(value) if batch is None else int(np.searchsorted(value, value[-1]))
        rest = rows.slice(end)
        if end:
            yield rows.slice(0, end)


def text_groups(counts: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts whose counts add up to about ``limit``; one text is never split."""
    total, low = np.cumsum(counts), 0
    while low < len(counts):
        before = total[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield low, high
        low = high
