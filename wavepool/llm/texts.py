"""Represent a batch of texts as flat arrays of bytes, code points or word hashes."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wavepool.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    from_binary_array,
    mix64,
    ranges,
    sums,
)

_N_CODE_POINTS = 0x110000


def build_byte_class_table(classify: Callable[[bytes], int]) -> bytes:
    """Build a lookup table for ``Texts.words`` that maps each byte to its word class, or to 0 for separators."""
    return bytes(classify(bytes([value])) for value in range(256))


NON_SPACE = build_byte_class_table(lambda byte: not byte.isspace())
ALPHANUMERIC = build_byte_class_table(lambda byte: byte.isalnum() or not byte.isascii())


class Words(NamedTuple):
    """The words of a batch as 64-bit hashes, with their byte lengths and the offsets of each text."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def places(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.hashes)) - np.repeat(
            self.bounds[:-1], np.diff(self.bounds)
        )

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.hashes)
        )

    def ngrams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        remaining = self.remaining()
        ngram_hashes = self.hashes.copy()
        for shift in range(1, n):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes[:-shift] += self.hashes[shift:] * (remaining[:-shift] > shift)
        return mix64(ngram_hashes)


class Texts(NamedTuple):
    """The concatenated UTF-8 bytes of a batch of texts, with the offsets of each text."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create an instance from an Arrow column that contains no nulls."""
        values, offsets = from_binary_array(column)
        return cls(values.tobytes(), offsets)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return self._replace(data=self.data.lower())

    def translate(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all code points and the offsets of each text within them."""
        code_points = np.frombuffer(self.data.decode().encode("utf-32-le"), "<u4")
        continuation_indices = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        return code_points, self.bounds - np.searchsorted(
            continuation_indices, self.bounds
        )

    def runs(self, class_table: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each maximal run of bytes of the same class, excluding class 0."""
        byte_classes = self.translate(class_table)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
        return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]

    def words(self, class_table: bytes) -> Words:
        """Tokenize the texts into hashed words, one for each of the ``runs``."""
        starts, ends = self.runs(class_table)
        return Words(
            self.hash_spans(starts, ends),
            ends - starts,
            np.searchsorted(starts, self.bounds),
        )

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
        uint64_windows = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        n_reads = (ends - starts + 7) >> 3
        read_offsets = ranges(starts, n_reads, step=8)
        remaining_bytes = (np.repeat(ends, n_reads) - read_offsets).view(np.uint64)
        span_chunks = uint64_windows[read_offsets] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        prefix_sums = np.zeros(len(read_offsets) + 1, np.uint64)
        np.cumsum(
            mix64(span_chunks + remaining_bytes * GOLDEN_RATIO_64), out=prefix_sums[1:]
        )
        return np.diff(prefix_sums[lengths_to_offsets(n_reads)])

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that a table of zeros and ones maps to 1."""
        return sums(self.translate(class_table), self.bounds)


class CharacterTable:
    """A lookup table from code point to integer, filled lazily the first time a task sees each character."""

    def __init__(self, char_to_int: Callable[[str], int]):
        self._number_of = char_to_int
        self._numbers = None

    def __getitem__(self, code_points: np.ndarray) -> np.ndarray:
        if self._numbers is None:
            self._numbers = np.full(_N_CODE_POINTS, -1, np.int32)
        values = self._numbers.take(code_points)
        if values.min(initial=0) >= 0:
            return values
        for code_point in np.flatnonzero(np.bincount(code_points[values < 0])).tolist():
            self._numbers[code_point] = self._number_of(chr(code_point))
        return self._numbers.take(code_points)

    def __reduce__(self):
        return type(self), (self._number_of,)
