"""A range coder for token ids below 65,536, in blocks that share one model.

The model is fitted to the ids of a stripe and stored before its blocks. Two predictors guess
each id: the id that mostly follows the two previous ids, and the one that mostly follows the
previous id. The surer guess counts, and how often guesses that sure are right sets the share of
the range that it gets. Other ids take shares by how often they occur unguessed.

Each block carries the number and the checksum of its ids, so with the model it is read and
verified without the other blocks. The blocks of a stripe are coded side by side: one numpy
operation moves all of them by one id. Coding runs from the last id to the first (asymmetric
numeral systems), so that reading runs forwards.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 8192
STRIPE_BLOCKS = 1024
_HEADER = struct.Struct("<4sIII")            # mark, ids, checksum of the ids as 32-bit values, words
_MARK, _MODEL_MARK = b"TKB2", b"TKM2"
_PAIR_BITS = 18
_SURE_LEVELS = 64
#: Times that the guess of a pair must have been right to be stored.
_LEAST_RIGHT = 3
#: Shares of guesses are counted in 65,536ths, those of other ids in 1,048,576ths.
_GUESS_BITS, _OTHER_BITS = 16, 20
#: A state lies between this and 2 ** 63; words of 32 bits move in and out.
_LEAST_STATE = 1 << 31
#: Steps whose guesses are made at once when coding.
_STEPS = 128
#: Ids whose guesses are counted at once when fitting.
_COUNTED = 1 << 17


def _pair(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    return (last * 0x9E3779B1 + before * 0x85EBCA6B >> 15) & ((1 << _PAIR_BITS) - 1)


def _changes(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1))


def _successors(contexts: np.ndarray, ids: np.ndarray, size: int, least: int) -> np.ndarray:
    """For each context the id that mostly follows it, below how sure that is (``sure << 16 | id``)."""
    keys = contexts << 16 | ids
    keys.sort()
    first = _changes(keys)
    counts, keys = np.diff(first, append=len(keys)), keys[first]
    contexts = keys >> 16
    first = _changes(contexts)
    best = np.maximum.reduceat(counts << 16 | keys & 65535, first)
    right, total = best >> 16, np.add.reduceat(counts, first)
    found = np.where(right >= least, (right * _SURE_LEVELS // (total + 1)) << 16 | best & 65535, 0)
    table = np.zeros(size, np.int32)
    table[contexts[first]] = found
    return table


def _shares(counts: np.ndarray, total: int) -> np.ndarray:
    """Whole numbers that add up to ``total``, in proportion to ``counts``; none is zero where a count is not."""
    some = counts > 0
    if not some.any():
        counts, some = counts + (np.arange(len(counts)) == 0), np.arange(len(counts)) == 0
    shares = some + counts * (total - int(some.sum())) // int(counts.sum())
    shares[np.argmax(shares)] += total - int(shares.sum())
    return shares


class _Model:
    """The guesses and shares of a stripe."""

    def __init__(self, pairs: np.ndarray, singles: np.ndarray, widths: np.ndarray, others: np.ndarray):
        self.pairs, self.singles, self.widths, self.others = pairs, singles, widths, others.astype(np.int64)
        self.starts = np.cumsum(self.others) - self.others

    def guess(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        return np.maximum(self.pairs.take(_pair(last, before)), self.singles.take(last))

    @classmethod
    def fit(cls, ids: np.ndarray) -> _Model:
        """The model of a stripe; each block starts as if two zeros went before it."""
        ids = ids.astype(np.int64)
        last, before = np.zeros_like(ids), np.zeros_like(ids)
        last[1:], before[2:] = ids[:-1], ids[:-2]
        last[::BLOCK_IDS] = before[::BLOCK_IDS] = before[1::BLOCK_IDS] = 0
        model = cls(_successors(_pair(last, before), ids, 1 << _PAIR_BITS, _LEAST_RIGHT),
                    _successors(last, ids, 1 << 16, 1), np.zeros(0), np.zeros(0))
        hits, seen, others = (np.zeros(n, np.int64) for n in (_SURE_LEVELS, _SURE_LEVELS, 1 << 16))
        for part in (slice(k, k + _COUNTED) for k in range(0, len(ids), _COUNTED)):
            guess = model.guess(last[part], before[part])
            right, sure = (guess & 65535) == ids[part], guess >> 16
            hits += np.bincount(sure[right], minlength=_SURE_LEVELS)
            seen += np.bincount(sure, minlength=_SURE_LEVELS)
            others += np.bincount(ids[part][~right], minlength=1 << 16)
        widths = np.clip((hits << _GUESS_BITS) // np.maximum(seen, 1), 64, (1 << _GUESS_BITS) - 64)
        return cls(model.pairs, model.singles, widths, _shares(others, 1 << _OTHER_BITS))

    def to_bytes(self) -> bytes:
        body = zlib.compress(b"".join(part.astype("<i4").tobytes() for part in (self.pairs, self.singles, self.widths, self.others)), 1)
        return _HEADER.pack(_MODEL_MARK, 0, zlib.crc32(body), len(body)) + body

    @classmethod
    def from_bytes(cls, block: bytes) -> _Model:
        body = block[_HEADER.size:]
        if len(block) < _HEADER.size or _HEADER.unpack_from(block) != (_MODEL_MARK, 0, zlib.crc32(body), len(body)):
            raise ValueError("the model of a stripe of token ids is damaged")
        parts = np.frombuffer(zlib.decompress(body), "<i4")
        ends = np.cumsum([1 << _PAIR_BITS, 1 << 16, _SURE_LEVELS])
        pairs, singles, widths, others = np.split(parts, ends)
        return cls(pairs, singles, widths.astype(np.int64), others)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Code a run of ids: the model, then blocks of ``BLOCK_IDS``, of which the last may be shorter.

    Raises ``ValueError`` for an id of 65,536 or more, which the blocks cannot hold.
    """
    count = -(-len(ids) // BLOCK_IDS)
    if not count:
        return []
    if int(ids.max()) >> 16:
        raise ValueError(f"token id {int(ids.max())} does not fit the 16 bits of a block")
    steps, tail = min(len(ids), BLOCK_IDS), len(ids) - (count - 1) * BLOCK_IDS
    table = np.zeros((count, steps), np.uint16)
    table.reshape(-1)[:len(ids)] = ids
    table = np.concatenate((np.zeros((2, count), np.uint16), table.T))
    model = _Model.fit(ids)
    state = np.full(count, _LEAST_STATE, np.int64)
    words = np.zeros((count, steps + 4), np.uint32)          # filled from the end
    free = np.full(count, steps + 4)

    def put(own: np.ndarray, rows: np.ndarray, first: np.ndarray, width: np.ndarray, bits: int) -> None:
        """Take one share into the states ``own`` of the blocks ``rows``."""
        full = np.flatnonzero(own >> (63 - bits) >= width)
        if len(full):
            out = rows[full]
            free[out] -= 1
            words[out, free[out]] = own[full] & 0xFFFFFFFF
            own[full] >>= 32
        whole = own // width
        own += whole * ((1 << bits) - width)
        own += first

    rows = np.arange(count)
    for start in range((steps - 1) // _STEPS * _STEPS, -1, -_STEPS):
        now, last, before = (table[start + k:min(start + _STEPS, steps) + k].astype(np.int64) for k in (2, 1, 0))
        guess = model.guess(last, before)
        right = (guess & 65535) == now
        width = model.widths.take(guess >> 16)
        first, width = np.where(right, 0, width), np.where(right, width, (1 << _GUESS_BITS) - width)
        other_first, other_width = model.starts.take(now), model.others.take(now)
        for k in range(len(now) - 1, -1, -1):
            live = count if start + k < tail else count - 1
            other = np.flatnonzero(~right[k, :live])
            own = state[other]
            put(own, other, other_first[k].take(other), other_width[k].take(other), _OTHER_BITS)
            state[other] = own
            put(state[:live], rows[:live], first[k, :live], width[k, :live], _GUESS_BITS)
    out = [model.to_bytes()]
    for i in range(count):
        own = np.ascontiguousarray(ids[i * BLOCK_IDS:(i + 1) * BLOCK_IDS], "<u4")
        body = state[i:i + 1].astype("<i8").tobytes() + words[i, free[i]:].astype("<u4").tobytes()
        out.append(_HEADER.pack(_MARK, len(own), zlib.crc32(own), len(body) // 4) + body)
    return out


def decode_blocks(blocks: list[bytes]) -> np.ndarray:
    """The ids of a model's blocks, in order. Raises ``ValueError`` if the model or a block is damaged."""
    if not blocks:
        return np.zeros(0, "<u4")
    model, blocks = _Model.from_bytes(blocks[0]), blocks[1:]
    heads = [_HEADER.unpack_from(b) if len(b) >= _HEADER.size else (b"", 0, 0, 0) for b in blocks]
    if any(h[0] != _MARK or h[3] < 2 or len(b) != _HEADER.size + 4 * h[3] for h, b in zip(heads, blocks)):
        raise ValueError("a block of token ids has no valid header")
    count, steps = len(blocks), max((h[1] for h in heads), default=0)
    words = np.zeros((count, max((h[3] for h in heads), default=0) + 1), np.int64)
    for i, b in enumerate(blocks):
        words[i, :heads[i][3]] = np.frombuffer(b, "<u4", offset=_HEADER.size)
    state = words[:, 0] | words[:, 1] << 32
    flat, most = words.reshape(-1), words.size - 1
    at = np.arange(count) * words.shape[1] + 2
    symbols = np.repeat(np.arange(1 << 16, dtype=np.uint16), model.others)
    guess_mask, other_mask = (1 << _GUESS_BITS) - 1, (1 << _OTHER_BITS) - 1

    def refill() -> None:
        low = np.flatnonzero(state < _LEAST_STATE)
        if len(low):
            own = at[low]
            state[low] = state[low] << 32 | flat.take(np.minimum(own, most))
            at[low] = own + 1

    table = np.zeros((steps, count), np.uint16)
    last = before = np.zeros(count, np.int64)
    for step in range(steps):
        guess = model.guess(last, before)
        width = model.widths.take(guess >> 16)
        slot = state & guess_mask
        wrong = slot >= width
        state >>= _GUESS_BITS
        state *= np.where(wrong, (1 << _GUESS_BITS) - width, width)
        state += slot - wrong * width
        refill()
        now = (guess & 65535).astype(np.int64)
        other = np.flatnonzero(wrong)
        own = state[other]
        slot = own & other_mask
        found = symbols.take(slot)
        state[other] = (own >> _OTHER_BITS) * model.others.take(found) + slot - model.starts.take(found)
        refill()
        now[other] = found
        table[step] = now
        before, last = last, now
    parts = []
    for i, (_, n, checksum, _) in enumerate(heads):
        own = np.ascontiguousarray(table[:n, i], "<u4")
        if zlib.crc32(own) != checksum:
            raise ValueError("a block of token ids fails its checksum")
        parts.append(own)
    return np.concatenate(parts) if parts else np.zeros(0, "<u4")
