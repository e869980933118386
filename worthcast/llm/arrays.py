"""NumPy and Arrow helpers for processing a single size-bounded batch within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def slices_by_size(sizes, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lookup_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``queries`` found in ``sorted_values``, and their positions in that array."""
    positions = np.searchsorted(sorted_values, queries)
    match_indices = np.flatnonzero(positions < len(sorted_values))
    match_indices = match_indices[
        sorted_values[positions[match_indices]] == queries[match_indices]
    ]
    return match_indices, positions[match_indices]


def to_list_array(values, offsets) -> pa.ListArray:
    """Split ``values`` into lists at ``offsets``. Unsigned integers are reinterpreted as signed, as Spark requires."""
    if isinstance(values, np.ndarray) and values.dtype.kind == "u":
        values = values.view(f"i{values.itemsize}")
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


class HashGroups:
    """Sort-based grouping by hash. Groups are in ascending hash order, and input order is preserved within each group.

    ``secondary_hashes`` optionally extends the grouping key. ``firsts`` and ``sizes`` hold each group's first input
    index and size, and ``of`` maps each input element to its group index.
    """

    def __init__(self, hashes: np.ndarray, secondary_hashes: np.ndarray | None = None):
        # np.sort is much faster than np.argsort, so presort with the indices packed into the low bits.
        index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
        order = (
            np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
            & index_mask
        ).view(np.int64)
        order = order[np.argsort(hashes[order], kind="stable")]
        is_group_start = run_start_mask(hashes[order])
        if (
            secondary_hashes is not None
            and (run_start_mask(secondary_hashes[order]) & ~is_group_start).any()
        ):
            order = np.lexsort((secondary_hashes, hashes))
            is_group_start = run_start_mask(hashes[order]) | run_start_mask(
                secondary_hashes[order]
            )
        self._order = order
        self._starts = np.flatnonzero(is_group_start)
        self.firsts = order[self._starts]
        self.sizes = np.diff(self._starts, append=len(order))
        self.of = np.empty_like(order)
        self.of[order] = np.cumsum(is_group_start) - 1

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate ``values`` per group using ``ufunc``."""
        return ufunc.reduceat(values[self._order], self._starts)
