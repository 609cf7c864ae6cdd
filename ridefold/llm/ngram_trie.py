"""Compact, memory-mapped level of an n-gram trie in Elias-Fano form."""

from __future__ import annotations

import numpy as np

#: Position of the k-th zero of a byte, lowest bit first, at [byte, k].
_ZERO_AT = np.array([([i for i in range(8) if not b >> i & 1] + [8] * 8)[:8] for b in range(256)], dtype=np.int64)
_ZEROS = np.array([8 - b.bit_count() for b in range(256)], dtype=np.int64)


def _mapped(values: np.ndarray, path: str) -> np.ndarray:
    """``values`` written to ``path`` and mapped from there."""
    values.tofile(path)
    return np.memmap(path, dtype=values.dtype, mode="r") if len(values) else values


class TrieLevel:
    """Ascending n-gram keys with a small code each.

    A key's upper bits name its context's slot, its lower bits the successor
    relative to that context. The slots' pointers into the successors ascend, so they
    are kept as one bit per n-gram and one per slot; successors keep their lower bits.
    """

    def __init__(self, keys: np.ndarray, codes: np.ndarray, first: int, universe: int, folder: str):
        """``keys`` lie in [first, first + universe) and are unique; files go to ``folder``."""
        self.n, self.first = len(keys), np.uint64(first)
        self.low_bits = min(56, max(1, (universe // max(1, self.n)).bit_length() - 1))
        values = keys - self.first
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        slots = (universe >> self.low_bits) + 2
        # A one for each key and a zero behind each slot's last one.
        bits = np.zeros(self.n + slots, dtype=bool)
        bits[high + np.arange(self.n)] = True
        upper = np.packbits(bits, bitorder="little")
        self.upper = _mapped(upper, f"{folder}/upper")
        self.zeros_before = _mapped(np.cumsum(_ZEROS[upper]) - _ZEROS[upper], f"{folder}/zeros")
        with open(f"{folder}/lower", "wb") as out:
            step = 1 << 16  # whole bytes for any number of bits
            for at in range(0, self.n, step):
                part = values[at:at + step].astype("<u8").view(np.uint8).reshape(-1, 8)
                out.write(np.packbits(np.unpackbits(part, axis=1, bitorder="little")[:, :self.low_bits],
                                      bitorder="little").tobytes())
            out.write(bytes(8))
        raw = np.memmap(f"{folder}/lower", dtype=np.uint8, mode="r")
        self.lower = np.ndarray((len(raw) - 7,), "<u8", raw, strides=(1,))  # eight bytes from any byte on
        self.codes = _mapped(codes, f"{folder}/codes")

    def _slot_end(self, slot: np.ndarray) -> np.ndarray:
        """How many keys lie in the slots up to this one."""
        byte = np.searchsorted(self.zeros_before, slot, side="right") - 1
        return 8 * byte + _ZERO_AT[self.upper[byte], slot - self.zeros_before[byte]] - slot

    def _successor(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.low_bits
        return self.lower[bit >> 3] >> (bit & 7).astype(np.uint64) & np.uint64((1 << self.low_bits) - 1)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The code of each key, 0 for unknown ones."""
        out = np.zeros(len(keys), dtype=self.codes.dtype)
        if not self.n:
            return out
        wanted = keys - self.first
        slot = (wanted >> np.uint64(self.low_bits)).astype(np.int64)
        wanted &= np.uint64((1 << self.low_bits) - 1)
        end = self._slot_end(slot)
        low, high = np.where(slot > 0, self._slot_end(np.maximum(slot - 1, 0)), 0), end.copy()
        open_ = np.flatnonzero(low < high)
        while len(open_):  # the first successor that is not below the wanted one
            middle = (low[open_] + high[open_]) >> 1
            below = self._successor(middle) < wanted[open_]
            low[open_[below]] = middle[below] + 1
            high[open_[~below]] = middle[~below]
            open_ = open_[low[open_] < high[open_]]
        found = np.flatnonzero(low < end)
        found = found[self._successor(low[found]) == wanted[found]]
        out[found] = self.codes[low[found]]
        return out
