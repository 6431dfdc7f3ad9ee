"""NumPy and Arrow helpers for the work inside a task.

Many lists of different lengths are held as one flat array with `bounds`: list `i` is `flat[bounds[i] : bounds[i + 1]]`.
"""

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers."""
    values = (values ^ (values >> 30)) * _MIX_FACTORS[0]
    values = (values ^ (values >> 27)) * _MIX_FACTORS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_lists(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of lists of these sizes, the number of its list and its place in that list."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) - sizes_to_offsets(sizes)[owners]


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs of neighbours that are equal in all keys."""
    is_bound = np.ones(len(keys[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_bound)


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Half-open intervals in order, with those that overlap made into one."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(stops[order])
    is_bound = np.ones(len(starts) + 1, bool)
    is_bound[1:-1] = starts[1:] >= reach[:-1]
    return starts[is_bound[:-1]], reach[is_bound[1:]]


def label_connected_components(
    size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each of `size` nodes the smallest one that the edges from `left` to `right` connect it with."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(higher := roots[roots], roots):
            roots = higher
        apart = roots[left] != roots[right]
        left = roots[left[apart]]
        right = roots[right[apart]]
    return roots


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(bounds: np.ndarray, flat: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), flat)


def to_binary(matrix: np.ndarray) -> pa.Array:
    """The bytes of each row."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def from_binary(rows: pa.Array) -> np.ndarray:
    """Byte strings of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(rows.to_pylist()), np.uint8).reshape(len(rows), -1)
