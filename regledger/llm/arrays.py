"""Texts of an Arrow column as byte arrays: words, word hashes and shingles.

Everything works on a whole column at once, so the cost per byte is a few
array operations.  A word is a run of bytes other than space and the
controls 0x09 to 0x0D.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_U = np.uint64
_BYTE = np.random.default_rng(20240521).integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
_STEP = 0x9E3779B97F4A7C15
_LONG_WORD = 1 << 16  # longer words are hashed one by one


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared ... modulo 2**64."""
    p = np.full(n, base, dtype=np.uint64)
    p[:1] = 1
    return np.multiply.accumulate(p)


_POWERS = powers(_STEP, _LONG_WORD + 1)


def parts(batch: pa.RecordBatch, column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``most`` bytes of text, at least a row each."""
    if not batch.num_rows:
        return
    size = np.cumsum(np.diff(text_bytes(batch.column(column))[0]) + 64)
    start = 0
    while start < batch.num_rows:
        done = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, done + most, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and UTF-8 bytes of a text column; a null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offs - offs[0], raw[offs[0] : offs[-1]]


def words(offsets: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for every row the index of its first word (and the total)."""
    if not len(raw):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    gap = SPACE[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[offsets] = True
    before = np.empty(len(raw), dtype=bool)
    before[0], before[1:] = True, gap[:-1]
    after = np.empty(len(raw), dtype=bool)
    after[-1], after[:-1] = True, gap[1:]
    starts = np.flatnonzero(~gap & (before | edge[:-1]))
    ends = np.flatnonzero(~gap & (after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = 1 << 17) -> np.ndarray:
    """A 64-bit hash of every word; equal words have equal hashes in any table and on any machine."""
    out = np.empty(len(starts), dtype=np.uint64)
    for a in range(0, len(starts), block):
        s, e = starts[a : a + block], ends[a : a + block]
        size = e - s
        long = np.flatnonzero(size > _LONG_WORD)
        size = np.where(size > _LONG_WORD, 1, size)
        first = np.cumsum(size) - size
        inside = np.arange(int(size.sum())) - np.repeat(first, size)
        values = _BYTE[raw[np.repeat(s, size) + inside]] * _POWERS[inside]
        out[a : a + block] = mix(np.add.reduceat(values, first) + size.astype(np.uint64))
        for i in long:
            digest = hashlib.blake2b(raw[s[i] : e[i]].tobytes(), digest_size=8).digest()
            out[a + i] = int.from_bytes(digest, "little")
    return out


def shingles(hashes: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words, row by row, and each row's first index.

    A row with fewer words has one shingle, its whole sequence; a row
    without words has none.
    """
    n = np.diff(first)
    count = np.where(n >= k, n - k + 1, (n > 0).astype(n.dtype))
    at = np.concatenate([[0], np.cumsum(count)])
    pos = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], count)
    last = np.repeat(first[1:], count)
    out = np.full(len(pos), k, dtype=np.uint64)
    for j in range(k):
        i = pos + j
        inside = i < last
        word = hashes[np.minimum(i, max(len(hashes) - 1, 0))] if len(hashes) else hashes
        out = out * _U(_STEP) + np.where(inside, word, _U(j + 1))
    return mix(out), at


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
