"""Sending many small values through one shuffle as arrays.

A corpus has far more words than rows; a row for each would spend most of its
bytes on the row itself.  Here a task sorts its values by bucket and sends one
row of binary columns for each bucket, so a shuffle moves little but values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each 64-bit hash, by its upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def pack(bucket: np.ndarray, buckets: int, columns: dict[str, np.ndarray]) -> dict[str, list[bytes]]:
    """Each column cut into one byte string per bucket, in the given order within a bucket."""
    order = np.argsort(bucket.astype(np.uint16) if buckets < 65536 else bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(1, buckets))
    return {name: [x.tobytes() for x in np.split(values[order], cuts)] for name, values in columns.items()}


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    start = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)
    return start, np.diff(np.append(start, len(values)))


def batch(buckets: int, columns: dict[str, list[bytes]]) -> pa.RecordBatch:
    """A row for each bucket that has values in any column."""
    some = [i for i in range(buckets) if any(x[i] for x in columns.values())]
    return pa.RecordBatch.from_arrays(
        [pa.array(some, pa.int32()), *(pa.array([x[i] for i in some], pa.binary()) for x in columns.values())], ["bucket", *columns]
    )


def unpack(column: pd.Series, dtype: type) -> np.ndarray:
    """All values of a packed column, row after row."""
    return np.frombuffer(b"".join(column), dtype)


def planes(values: np.ndarray, kind: type = np.int64) -> bytes:
    """Integers, all low bytes first, so that small ones shrink when they are compressed."""
    return values.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes()


def from_planes(packed: bytes, kind: type = np.int64) -> np.ndarray:
    """The integers of one byte string of ``planes``."""
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack_rising(bucket: np.ndarray, buckets: int, values: np.ndarray) -> list[bytes]:
    """Rising integers, packed as steps so that they shrink when a shuffle compresses them."""
    order = np.argsort(bucket, kind="stable")
    parts = np.split(values[order].astype(np.int64), np.searchsorted(bucket[order], np.arange(1, buckets)))
    return [planes(np.diff(x, prepend=0)) for x in parts]


def unpack_rising(packed: bytes) -> np.ndarray:
    """The integers of one byte string of ``pack_rising``."""
    return np.cumsum(from_planes(packed))
