"""Vectorised word and line hashing for whole Arrow batches of texts.

A word is a maximal run of bytes outside space, tab, newline, vertical tab,
form feed and carriage return.  Hashes are 64-bit, depend only on the bytes,
and are equal on every machine, so they can be shuffled and joined.  Texts are
hashed in pieces of about a megabyte, so scratch memory does not grow with the
length of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
PIECE = 1 << 20
_POWERS = 4096


def byte_set(chars: bytes) -> np.ndarray:
    """Lookup table of 256 booleans, true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


IS_SPACE = byte_set(SPACES)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_LOW = _powers(_STEP, _POWERS)
_HIGH_STEP = _powers(_STEP, _POWERS + 1)[-1]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, joined, and its n + 1 row offsets; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, ends, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Segments:
    """Words (or lines) of a batch, in order: hash, byte span, and each row's index range."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # n + 1 entries: row i holds segments first[i] to first[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def segments(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = IS_SPACE,
             fold_case: bool = False) -> Segments:
    """Split each row at the given bytes and hash what lies between."""
    table, found = _FOLDED if fold_case else _BYTE, []
    lo, n = 0, len(data)
    while lo < n:
        hi, look = min(n, lo + PIECE), 64
        while hi < n:  # end the piece at a break or a row's end
            stop = np.flatnonzero(breaks[data[hi:hi + look]])
            row_end = offsets[np.searchsorted(offsets, hi)]
            hi, look = int(min(row_end, hi + stop[0] if len(stop) else hi + look)), look * 2
            if len(stop) or hi == row_end:
                break
        inner = np.unique(offsets[slice(*np.searchsorted(offsets, [lo + 1, hi]))]) - lo
        found.append(_hash_piece(data[lo:hi], inner, breaks, table, lo))
        lo = hi
    if found:
        hashes, start, end = (np.concatenate(x) for x in zip(*found))
    else:
        hashes, start, end = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return Segments(hashes, start, end, np.searchsorted(start, offsets))


def _hash_piece(piece, inner, breaks, table, base):
    inside = ~breaks[piece]
    edge = np.empty(len(piece) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[0], edge[-1] = inside[0], inside[-1]
    cut = inner[inside[inner] & inside[inner - 1]]  # rows that touch: one ends, the next begins
    where = np.flatnonzero(edge)
    if len(cut):
        where = np.sort(np.concatenate([where, cut, cut]))
    start, end = where[0::2], where[1::2]
    if not len(start):
        return np.zeros(0, np.uint64), start, end
    size = end - start
    at = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(at, size)
    value = table[piece[inside]]
    value *= _LOW[place & (_POWERS - 1)] if size.max() > _POWERS else _LOW[place]
    if size.max() > _POWERS:
        value *= _powers(_HIGH_STEP, int(size.max()) // _POWERS + 1)[place // _POWERS]
    return mix(np.add.reduceat(value, at)), start + base, end + base


def runs(words: Segments, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of k consecutive words of one row, and the index of its first word."""
    n = len(words.hash) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    row = words.row
    at = np.flatnonzero(row[:n] == row[k - 1:])
    out = np.full(len(at), k, np.uint64)
    for j in range(k):
        out = (out ^ (out >> np.uint64(29))) * _STEP + words.hash[at + j]
    return mix(out), at


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a per-byte (or per-word) array over each row."""
    out = np.zeros(len(offsets) - 1, np.int64)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        out[filled] = np.add.reduceat(flags, offsets[filled], dtype=np.int64)
    return out


def repeated(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an equal key in their row at all, and which have one earlier in it."""
    tagged = mix(keys + mix(rows.astype(np.uint64) + np.uint64(1)))
    ordered = np.sort(tagged)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    any_ = among(tagged, twice)
    later = any_.copy()
    where = np.flatnonzero(any_)
    later[where[np.unique(tagged[where], return_index=True)[1]]] = False
    return any_, later


def among(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which keys are in a sorted array; most are ruled out by a small bit table first."""
    if not len(wanted):
        return np.zeros(len(keys), bool)
    bits = max(16, int(len(wanted)).bit_length() + 4)
    table = np.zeros(1 << bits, bool)
    table[wanted >> np.uint64(64 - bits)] = True
    out = table[keys >> np.uint64(64 - bits)]
    maybe = np.flatnonzero(out)
    place = np.minimum(np.searchsorted(wanted, keys[maybe]), len(wanted) - 1)
    out[maybe] = wanted[place] == keys[maybe]
    return out
