"""Static range asymmetric numeral system (rANS) over blocks of token ids, with numpy.

Token i of a block belongs to lane i % LANES; all lanes take a step together, so
a block is coded by array operations.  The frequency table is shared by all blocks
and each block can be decoded alone.  A checkpoint every CHECKPOINT_STEPS steps holds
the lanes' states and the place in the word stream, so that decoding can also start
inside a block.
"""

from __future__ import annotations

import numpy as np

LANES = 512
CHECKPOINT_STEPS = 256
TOTAL_BITS = 20  # frequencies of a table sum to 2**20
LOW = np.uint64(1 << 31)  # a state is in [2**31, 2**63)
WORD, SHIFT, MASK = np.uint64(32), np.uint64(TOTAL_BITS), np.uint64((1 << TOTAL_BITS) - 1)


def quantised(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to 2**20, in proportion to ``counts`` and at least 1 for each id that occurs."""
    total, seen = 1 << TOTAL_BITS, counts > 0
    if not seen.any() or seen.sum() > total:
        raise ValueError("a table takes from 1 to 2**20 different ids")
    spare = total - int(seen.sum())
    share = counts / counts.sum() * spare
    freqs = np.where(seen, np.floor(share).astype(np.int64) + 1, 0)
    most = np.argsort(-(share - np.floor(share)), kind="stable")[:total - int(freqs.sum())]
    freqs[most] += 1
    return freqs.astype(np.uint64)


class Coder:
    def __init__(self, freqs: np.ndarray):
        self.freqs = freqs.astype(np.uint64)
        self.begins = np.cumsum(self.freqs) - self.freqs
        self.symbols = np.repeat(np.arange(len(freqs), dtype=np.uint32), freqs.astype(np.int64))

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The word stream of a block and its checkpoints; the first checkpoint is the block's start."""
        freqs, begins = self.freqs[ids], self.begins[ids]
        if len(ids) and not freqs.all():
            raise ValueError("an id isn't in the frequency table")
        steps = -(-len(ids) // LANES)
        states, words, marks = np.full(LANES, LOW), [], []
        for step in range(steps - 1, -1, -1):
            f, b = freqs[step * LANES:(step + 1) * LANES], begins[step * LANES:(step + 1) * LANES]
            x = states[:len(f)]
            over = (x >> np.uint64(63 - TOTAL_BITS)) >= f
            words.append(x[over].astype(np.uint32))
            x = np.where(over, x >> WORD, x)
            div, mod = np.divmod(x, f)
            states[:len(f)] = (div << SHIFT) + mod + b
            if step % CHECKPOINT_STEPS == 0:
                marks.append((len(words), states.copy()))
        words.reverse()
        ends = np.cumsum([0, *map(len, words)])
        points = [np.concatenate([[np.uint64(ends[len(words) - n])], x]) for n, x in reversed(marks)]
        join = lambda parts, kind: np.concatenate(parts).astype(kind).tobytes() if parts else b""
        return join(words, "<u4"), join(points, "<u8")

    def decode(self, stream: bytes, checkpoints: bytes, n_ids: int, first: int = 0) -> np.ndarray:
        """The ids of a block from its checkpoint number ``first`` on."""
        if not n_ids:
            return np.empty(0, np.uint32)
        words = np.frombuffer(stream, "<u4").astype(np.uint64)
        point = np.frombuffer(checkpoints, "<u8").reshape(-1, LANES + 1)[first]
        at, states = int(point[0]), point[1:].copy()
        left = n_ids - first * CHECKPOINT_STEPS * LANES
        out = np.empty(left, np.uint32)
        for begin in range(0, left, LANES):
            n = min(LANES, left - begin)
            x = states[:n]
            slot = x & MASK
            ids = self.symbols[slot]
            out[begin:begin + n] = ids
            x = self.freqs[ids] * (x >> SHIFT) + slot - self.begins[ids]
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << WORD) | words[at:at + len(low)]
            at += len(low)
            states[:n] = x
        return out
