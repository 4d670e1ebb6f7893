"""Vectorized NumPy operations on ragged arrays, stored as flat ``values`` and list ``offsets``."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    starts = np.arange(len(values))
    starts[1:][values[1:] == values[:-1]] = 0
    return np.maximum.accumulate(starts)


def ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges with the given starts, lengths and step into one array."""
    offsets = lengths_to_offsets(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def histograms(bins: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    """Return a matrix of bin counts with one row per list."""
    n_lists = len(offsets) - 1
    return np.bincount(
        offsets_to_parent_indices(offsets) * n_bins + bins, minlength=n_lists * n_bins
    ).reshape(n_lists, n_bins)


def unique_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's distinct values in ascending order, their counts, and the new offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return (
        values[boundaries[:-1]],
        np.diff(boundaries),
        np.searchsorted(boundaries, offsets),
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode an array, returning its distinct values and each element's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default
) -> np.ndarray:
    """Return the value for each query key, or ``default`` if it is not found. ``keys`` must be sorted."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


class KeyIndex:
    """A reusable hash table of distinct 64-bit keys. Arrow would rebuild its hash table for every lookup."""

    def __init__(self, keys: np.ndarray):
        self._keys = np.append(keys.view(np.uint64), np.uint64(0))
        n_bits = (8 * len(keys) + 1).bit_length()
        self._shift = np.uint64(64 - n_bits)
        home_slots = self._homes(self._keys[:-1])
        ranks = np.arange(len(keys))
        order = np.argsort(home_slots, kind="stable")
        # Linear probing: each key takes the first free slot at or after its home slot. The last slot stays empty.
        slots = np.maximum.accumulate(home_slots[order] - ranks) + ranks
        self._places = np.full(
            slots.max(initial=1 << n_bits) + 2, len(keys), np.min_scalar_type(len(keys))
        )
        self._places[slots] = order

    def __len__(self) -> int:
        return len(self._keys) - 1

    def __getitem__(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the index of each query key, or ``len(self)`` if it is not found."""
        query_keys = query_keys.view(np.uint64)
        slots = self._homes(query_keys)
        indices, is_collision = self._probe(slots, query_keys)
        pending = np.flatnonzero(is_collision)
        while len(pending):
            slots[pending] += 1
            indices[pending], is_collision = self._probe(
                slots[pending], query_keys[pending]
            )
            pending = pending[is_collision]
        return indices.astype(np.int32)

    def as_dict(self) -> dict[int, int]:
        """Return a key-to-index dict for scalar lookups."""
        return {key: index for index, key in enumerate(self._keys[:-1].tolist())}

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys * GOLDEN_RATIO_64
        hashes >>= self._shift
        return hashes.view(np.int64)

    def _probe(
        self, slots: np.ndarray, query_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = self._places.take(slots)
        return indices, (indices < len(self)) & (self._keys.take(indices) != query_keys)

    def __reduce__(self):
        return type(self), (self._keys[:-1],)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert values and offsets to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list's raw bytes into an Arrow binary array, which Spark transfers much faster than lists."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a non-null binary or string column into values and offsets; the inverse of ``to_binary_array``."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(
        memoryview(data_buffer or b"")[offsets[0] : offsets[-1]], dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
