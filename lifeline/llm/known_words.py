"""The token ids of words met so far, so that each is tokenized once.

Words are known by a 64-bit key.  All look-ups are on whole arrays.
"""

from __future__ import annotations

import numpy as np


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all spans, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class KnownWords:
    """Token ids by word key; starts anew when full."""

    LIMIT = 1 << 21

    def __init__(self):
        self.keys = np.zeros(0, np.uint64)
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.pieces = np.zeros(0, np.int32)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.ones(len(keys), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys

    def add(self, keys: np.ndarray, sizes: np.ndarray, pieces: np.ndarray) -> None:
        """``keys`` are new and in ascending order."""
        at = np.searchsorted(self.keys, keys)
        starts = len(self.pieces) + np.cumsum(sizes) - sizes
        self.keys, self.starts, self.sizes = (
            np.insert(old, at, new) for old, new in
            ((self.keys, keys), (self.starts, starts), (self.sizes, sizes)))
        self.pieces = np.concatenate([self.pieces, pieces.astype(np.int32)])

    def of(self, keys: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sizes, ids) of the words ``keys[order]``, all of them known."""
        at = np.searchsorted(self.keys, keys)[order]
        return self.sizes[at], self.pieces[spans(self.starts[at], self.sizes[at])]

    def make_room(self, n: int) -> None:
        if len(self.keys) + n > self.LIMIT:
            self.__init__()
