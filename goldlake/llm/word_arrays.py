"""Words of whole Arrow text columns as numpy arrays, hashed without a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
BLANKS = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def separator_table(separators: bytes) -> np.ndarray:
    """A 256-entry byte map that lower-cases A-Z and turns the separators into a space (and no other byte)."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = 32
    return table


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string or binary column, and the offset of each row in them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def hash_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, classes: np.ndarray | None = None,
               places: bool = False) -> tuple[np.ndarray, ...]:
    """(hash, row) of every word, in order; words are runs of bytes that ``table`` does not map to a space.

    With ``classes``, one row of 256 zeros and ones per class of bytes, a third
    array counts the bytes of each class in each word.  With ``places`` the last two
    arrays hold the first byte of each word and the one after its last.

    Works through the bytes in slices that end between words, so scratch memory
    does not depend on the batch or on the length of one text.
    """
    none = np.zeros(0, np.int64)
    hashes, rows, counted, begins, stops, lo, total = [], [], [], [none], [none], 0, len(data)
    up = down = np.zeros(0, np.uint64)
    while lo < total:
        hi = min(total, lo + SLICE_BYTES)
        while hi < total:
            end = int(offsets[np.searchsorted(offsets, hi)])
            gap = np.flatnonzero(table[data[hi:min(end, hi + SLICE_BYTES)]] == 32)
            if len(gap) or end - hi <= SLICE_BYTES:
                hi = hi + int(gap[0]) if len(gap) else end
                break
            hi += SLICE_BYTES
        part = table[data[lo:hi]]
        word = part != 32
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        begun = offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi)] - lo
        first[begun] |= word[begun]
        before = begun[begun > 0] - 1
        last[before] |= word[before]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        if len(up) < len(part):
            up, down = _powers(_BASE, len(part)), _powers(pow(_BASE, -1, 2**64), len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * up[:len(part)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        rows.append(np.searchsorted(offsets, starts + lo, side="right") - 1)
        if places:
            begins.append(starts + lo)
            stops.append(ends + lo)
        if classes is not None:
            running = np.zeros((len(classes), len(part) + 1), np.int32)
            for k, members in enumerate(classes):
                np.cumsum(members[data[lo:hi]], out=running[k, 1:])
            counted.append((running[:, ends] - running[:, starts]).T)
        lo = hi
    found = [np.concatenate([np.zeros(0, np.uint64), *hashes]), np.concatenate([none, *rows])]
    if classes is not None:
        found.append(np.concatenate([np.zeros((0, len(classes)), np.int32), *counted]))
    return (*found, np.concatenate(begins), np.concatenate(stops)) if places else tuple(found)
