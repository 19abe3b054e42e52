"""Helpers for converting between Arrow batches and NumPy arrays inside tasks."""

import gc
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# About 50 MB for 100-dimensional vectors.
VECTORS_PER_TASK = 60_000
# Schema for serialised batches that only Python tasks read, and the maximum rows packed into one Spark row.
PARCELS, PARCEL_ROWS = "parcel binary", 2_000


def freeze_worker_gc() -> None:
    """Exclude a worker's imported libraries from the post-task garbage collection, which can outlast a short task."""
    if gc.get_freeze_count() < 10_000:
        gc.freeze()


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a column of arrays."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Pack the rows of a matrix into a binary column, which avoids per-element processing in the JVM."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def unpack_matrix(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a non-empty column produced by ``pack_matrix`` into a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.cast(pa.large_binary()).buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data[start:stop], dtype).reshape(len(column), -1)


def to_parcels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise up to ``PARCEL_ROWS`` rows per compressed ``PARCELS`` row, to avoid per-row JVM overhead on each pass."""
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    for batch in batches:
        for chunk in slice_batch(batch, PARCEL_ROWS):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
                writer.write_batch(chunk)
            yield pa.record_batch(
                [pa.array([sink.getvalue().to_pybytes()])], ["parcel"]
            )


def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialise the output of ``to_parcels``, yielding one batch per serialised row."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for payload in batch["parcel"]:
            yield from pa.ipc.open_stream(payload.as_py(), options=options)


class ReferenceVectors:
    """Fixed vectors, preprocessed so that distances to a batch of rows take a single matrix multiplication."""

    def __init__(self, vectors: np.ndarray):
        self._terms = np.vstack(
            [-2 * vectors.T, np.ones(len(vectors)), np.vecdot(vectors, vectors)]
        )

    def squared_distances(self, rows: np.ndarray) -> np.ndarray:
        """Return the squared distance from each row to each reference vector. Equal vectors can round to just below 0."""
        return (
            np.column_stack([rows, np.vecdot(rows, rows), np.ones(len(rows))])
            @ self._terms
        )


def squared_distances(rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between ``rows`` and a small set of ``targets``."""
    return np.maximum(
        rows @ (-2 * targets.T)
        + np.vecdot(rows, rows)[:, None]
        + np.vecdot(targets, targets),
        0,
    )


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches wherever the key changes, yielding ``(key, slice)`` pairs."""
    for batch in batches:
        key_values = np.column_stack(
            [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        )
        boundaries = [
            0,
            *(np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1),
            len(batch),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            yield tuple(key_values[start].tolist()), batch.slice(start, stop - start)


def slice_batch(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most ``size`` rows."""
    return (batch.slice(start, size) for start in range(0, len(batch), size))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``size`` rows."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= size:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)
