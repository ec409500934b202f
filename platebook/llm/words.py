"""Vectorised whitespace tokenization for batches of texts."""

from functools import cached_property

import numpy as np
from xxhash import xxh64_intdigest

from platebook.llm.arrays import HASH_MULTIPLIER, lengths_to_offsets, mix

# Word delimiters: the space, and the control characters from tab to carriage return.
WHITESPACE_BYTES = b" \t\n\v\f\r"

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
_LONG_WORD_BYTES = 4 * _LANE_BYTES


class Words:
    """The whitespace-delimited words in a list of UTF-8 texts, indexed consecutively across texts.

    Word `i` is `joined[starts[i]:ends[i]]`. Text `t` begins at `text_starts[t]` in `joined` and
    contains the words from `bounds[t]` up to, but excluding, `bounds[t + 1]`.
    """

    def __init__(self, texts: list[bytes]) -> None:
        self.joined = b" ".join([b"", *texts, b" " * _LANE_BYTES])
        self.data = np.frombuffer(self.joined, np.uint8)
        is_word_byte = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(boundaries, self.text_starts) // 2
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def whole_windows(self, width: int) -> np.ndarray:
        """Return a mask of the sliding windows of `width` words that lie within a single text."""
        last_word_text = self.text_of[width - 1 :]
        return self.text_of[: len(last_word_text)] == last_word_text

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` for each text."""
        return np.bincount(self.text_of, values, len(self.counts))

    def prefixes(self, size: int) -> np.ndarray:
        """Return each word's first `size` bytes (at most eight) packed into an integer."""
        return self._lanes(self.starts, np.minimum(self.ends - self.starts, size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        sizes = self.ends - self.starts
        hashes = mix(
            sizes.astype(np.uint64) * HASH_MULTIPLIER ^ self._lanes(self.starts, sizes)
        )
        remaining = np.flatnonzero(sizes > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _LONG_WORD_BYTES, _LANE_BYTES):
            lanes = self._lanes(
                self.starts[remaining] + offset, sizes[remaining] - offset
            )
            hashes[remaining] = mix(hashes[remaining] ^ lanes)
            remaining = remaining[sizes[remaining] > offset + _LANE_BYTES]
        for index in remaining:
            hashes[index] = xxh64_intdigest(
                self.joined[self.starts[index] : self.ends[index]]
            )
        return hashes

    def _lanes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(
            len(self.joined) - _LANE_BYTES + 1, "<u8", self.joined, strides=(1,)
        )
        return strided_view[starts] & _LANE_MASKS[np.minimum(sizes, _LANE_BYTES)]
