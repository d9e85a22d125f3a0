"""Hashes of the words and word windows of whole texts, computed on Arrow buffers.

A word is a run of characters other than the ASCII space and the control characters 9 to
13. The hash of a word is a polynomial over its bytes, read off running sums, so a batch of
texts needs a few vectorised passes and no Python code per word. Memory stays bounded for
texts of any length: bytes are handled in segments, and only 8 bytes per word are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (every input bit affects every output bit)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, 1)
_INVERSE = _POWERS


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _POWERS, _INVERSE
    if len(_POWERS) < n:
        size = max(n, SEGMENT_BYTES + 4096)
        _POWERS, _INVERSE = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _POWERS, _INVERSE


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` in a row and the offset of each text, nulls being empty."""
    column = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array, max_bytes: int = 4 * SEGMENT_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` of at most ``max_bytes`` each, or of one longer text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + max_bytes, "right")))
        yield start, end
        start = end


def word_hashes(raw: np.ndarray, bounds: np.ndarray, fold_case: bool = False,
                gaps: np.ndarray = _WHITE) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and for each text the index of its first word.

    ``fold_case`` reads A-Z as a-z. ``gaps`` tells for each byte whether it separates words.
    """
    hashes, first = [], np.zeros(len(bounds), np.int64)
    breaks = np.unique(bounds)
    done, start = 0, 0
    while start < len(raw):
        end = min(len(raw), start + SEGMENT_BYTES)
        while end < len(raw):  # a segment ends at white space or where a text ends
            stop = min(len(raw), end + 4096)
            white = np.flatnonzero(gaps[raw[end:stop]])
            end = end + int(white[0]) if len(white) else stop
            if len(white):
                break
        part = raw[start:end]
        inner = breaks[np.searchsorted(breaks, start, "right"):np.searchsorted(breaks, end)]
        word = np.zeros(len(part) + 2, bool)
        word[1:-1] = ~gaps[part]
        opens = word[1:-1] & ~word[:-2]
        closes = word[1:-1] & ~word[2:]
        opens[inner - start] = word[1:-1][inner - start]
        closes[inner - start - 1] = word[1:-1][inner - start - 1]
        begin, after = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        powers, inverse = _tables(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[fold_case][part] * powers[:len(part)], out=total[1:])
        hashes.append(mix((total[after] - total[begin]) * inverse[begin]))
        here = slice(np.searchsorted(bounds, start), np.searchsorted(bounds, end))
        first[here] = done + np.searchsorted(begin, bounds[here] - start)
        done += len(begin)
        start = end
    first[np.searchsorted(bounds, len(raw)):] = done
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), first


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` neighbouring words (ignoring where texts end)."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= np.uint64(_BASE)
        out += words[k:k + n]
    return mix(out)
