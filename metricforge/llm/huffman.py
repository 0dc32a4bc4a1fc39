"""Canonical length-limited Huffman coding of token ids.

A block holds the codes of its ids one after the other, and the bit offset of
every ``STRIDE``-th of them. Decoding starts at all of these offsets at once and
reads one id of each stretch per step by a table lookup.
"""

from __future__ import annotations

import numpy as np

#: The longest code in bits; the decoding table has 2 to this power entries.
MAX_BITS = 20
#: Ids between two bit offsets of a block.
STRIDE = 256
_ONE = np.uint64(1)


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for symbols with these
    counts (package-merge); 0 for symbols that don't occur."""
    out = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols don't fit codes of {max_bits} bits")
    if len(used) < 2:
        out[used] = 1
        return out
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(max_bits):
        order = np.argsort(np.concatenate([leaves, packages]), kind="stable")
        levels.append(order < len(leaves))
        merged = np.concatenate([leaves, packages])[order]
        packages = merged[0:len(merged) // 2 * 2:2] + merged[1::2]
    take, lengths = 2 * len(used) - 2, np.zeros(len(used), np.uint8)
    for is_leaf in reversed(levels):
        n = int(is_leaf[:take].sum())
        lengths[:n] += 1
        take = 2 * (take - n)
    out[used] = lengths
    return out


class Huffman:
    """The canonical code with given lengths: codes of one length are
    consecutive numbers in the order of their symbols."""

    def __init__(self, lengths: np.ndarray, max_bits: int = MAX_BITS) -> None:
        self.lengths, self.max_bits = lengths.astype(np.uint64), max_bits
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        width = _ONE << (np.uint64(max_bits) - self.lengths[used])
        start = np.cumsum(width) - width
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[used] = start >> (np.uint64(max_bits) - self.lengths[used])
        self.table = np.zeros(1 << max_bits, np.uint32)
        filled = np.repeat((used << 6 | lengths[used]).astype(np.uint32), width.astype(np.int64))
        self.table[:len(filled)] = filled

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded ids, and the bit offsets at which every stretch begins."""
        n = self.lengths[ids]
        ends = np.cumsum(n)
        at = ends - n
        bits = np.zeros((int(ends[-1]) if len(ids) else 0) // 64 + 2, np.uint64)
        word, over = (at >> np.uint64(6)).astype(np.int64), (at & np.uint64(63)) + n
        code, spill = self.codes[ids], over > 64
        fits = ~spill
        np.add.at(bits, word[fits], code[fits] << (np.uint64(64) - over[fits]))
        np.add.at(bits, word[spill], code[spill] >> (over[spill] - np.uint64(64)))
        np.add.at(bits, word[spill] + 1, code[spill] << (np.uint64(128) - over[spill]))
        return bits.astype(">u8").tobytes(), at[::STRIDE].astype(np.int64)

    def decode(self, data: bytes, offsets: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a block."""
        bits = np.concatenate([np.frombuffer(data, ">u8").astype(np.uint64), np.zeros(STRIDE * self.max_bits // 64 + 2, np.uint64)])
        at, out = offsets.astype(np.uint64), np.empty((STRIDE, len(offsets)), np.uint32)
        for step in range(min(STRIDE, count)):
            word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            window = bits[word] << shift | bits[word + 1] >> _ONE >> (np.uint64(63) - shift)
            found = self.table[window >> np.uint64(64 - self.max_bits)]
            out[step] = found >> 6
            at += found & 63
        return out.T.reshape(-1)[:count]
