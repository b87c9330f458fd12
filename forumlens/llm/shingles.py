"""Hashed word shingles of whole texts, computed on Arrow buffers with numpy.

Words are runs of bytes outside ``[\\x20\\x09-\\x0D]`` after lower-casing A-Z. A word's
hash is a polynomial in its bytes modulo 2**64, read from prefix sums, so the cost does
not depend on the number of words; a shingle's hash mixes the hashes of its words in
order. A text with fewer words than the shingle size has one shingle, its whole word
sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 17
#: Texts copied at once; an Arrow batch may hold 10,000.
SLICE_TEXTS = 256
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Finalising bijection on 64-bit values: every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _slice_shingles(raw: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of texts lying end to end in ``raw``, and where each text's begin."""
    starts_text = np.zeros(len(raw) + 1, dtype=bool)
    starts_text[bounds] = True
    word = ~_SPACE[raw]
    before = np.empty_like(word)
    before[:1] = False
    before[1:] = word[:-1]
    first = np.flatnonzero(word & (~before | starts_text[:-1]))
    after = np.empty_like(word)
    after[-1:] = False
    after[:-1] = word[1:]
    last = np.flatnonzero(word & (~after | starts_text[1:])) + 1
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(raw) + 1)[:len(raw)],
              out=sums[1:])
    inverse = _power_table(pow(_BASE, -1, 1 << 64), len(raw) + 1)
    words = mix((sums[last] - sums[first]) * inverse[first])
    at = np.searchsorted(first, bounds)          # first word of each text, and the end
    counts = np.diff(at)
    joined = np.zeros(len(words), np.uint64)     # shingle starting at each word
    for k in range(min(size, len(words))):
        factor = np.uint64(pow(_BASE, 2 * k + 3, 1 << 64))
        joined[:len(words) - k] += words[k:] * factor
    joined = mix(joined)
    keep = np.ones(len(words), dtype=bool)
    for k in range(1, size):                     # no shingle starts in a text's last words
        ends = at[1:] - k
        keep[ends[(ends >= at[:-1])]] = False
    short = np.flatnonzero((counts > 0) & (counts < size))
    for t in short:
        own = words[at[t]:at[t + 1]]
        keep[at[t]] = True
        joined[at[t]] = mix(np.array([sum(int(w) * pow(_BASE, 2 * k + 3, 1 << 64) for k, w in enumerate(own))
                                      + len(own) & _MASK], np.uint64))[0]
    kept = np.zeros(len(words) + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    return joined[keep], kept[at]


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """One ascending array of distinct 64-bit shingle hashes for each text; a null is empty."""
    for start in range(0, len(texts), SLICE_TEXTS):
        yield from _part_sets(texts.slice(start, SLICE_TEXTS), size)


def _part_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + SLICE_BYTES, "right")) - 1)
        stop = min(stop, len(texts))
        lo, hi = int(bounds[start]), int(bounds[stop])
        if lo == hi:
            yield from (np.zeros(0, np.uint64) for _ in range(start, stop))
        else:
            hashes, at = _slice_shingles(raw[lo:hi], bounds[start:stop + 1] - lo, size)
            for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
                own = np.sort(hashes[a:b])
                if len(own) > 1:
                    own = own[np.concatenate(([True], own[1:] != own[:-1]))]
                yield own
        start = stop
