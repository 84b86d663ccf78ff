"""Helpers for ragged arrays, stored as consecutive runs in a flat array or as rows of a binary column."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_offsets(lengths) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run: lengths 2, 3 give 0, 1, 0, 1, 2."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def pack_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each run of values as one row of a binary column."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_flat(column: pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary column into a flat array and its run offsets. Inverse of :func:`pack_runs`."""
    values = np.frombuffer(b"".join(column.to_numpy()), dtype)
    return values, run_offsets(pc.binary_length(column).to_numpy()) // values.itemsize


def unpack_runs(column: pa.Array | pa.ChunkedArray, dtype) -> list[np.ndarray]:
    """Deserialize a binary column into one array per row."""
    return [
        np.frombuffer(value, dtype) for value in column.to_numpy(zero_copy_only=False)
    ]
