"""Blocks of text as flat numpy arrays, shared by the operators of this package.

A column of strings becomes one array of code points (or bytes) plus the offsets at which
each text starts, so every later step is a handful of array operations for a whole block
of texts instead of a Python loop over them.  Null texts read as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 21


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches into slices whose texts hold about ``limit`` bytes together.

    A single longer text forms a slice of its own; texts are never cut.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and ``len(texts) + 1`` offsets into it."""
    texts = texts.fill_null("" if pa.types.is_string(texts.type)
                            or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if wide else np.int32
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1]
    ends = ends.astype(np.int64)
    if data is None:
        return np.empty(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' code points in one array, and ``len(texts) + 1`` offsets into it."""
    data, ends = utf8(texts)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    if len(codes) == len(data):
        return codes, ends
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return codes, heads[ends]


def _lower_table() -> np.ndarray:
    table = np.arange(0x10000, dtype=np.uint32)
    for code in range(0x10000):
        low = chr(code).lower()
        if len(low) == 1:
            table[code] = ord(low)
    return table


_LOWER: list[np.ndarray] = []


def lower(codes: np.ndarray) -> np.ndarray:
    """Lower-cases code points one for one (those without a one-character form stay)."""
    if not _LOWER:
        _LOWER.append(_lower_table())
    return np.where(codes < 0x10000, _LOWER[0][np.minimum(codes, 0xFFFF)], codes)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-cases the bytes A to Z and leaves every other byte alone."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def ngram_buckets(codes: np.ndarray, orders: tuple[int, ...],
                  bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each order n, the hash bucket (below ``2**bits``) of the n-gram at each position.

    Every array is longer than ``codes`` by at least one entry; entries whose n-gram runs
    past its text are for the caller to leave out.
    """
    padded = np.concatenate([codes, np.zeros(max(orders) + 1, np.uint32)])
    rolling = padded + np.uint32(1)
    for n in range(1, max(orders) + 1):
        if n > 1:
            rolling = rolling[:-1] * np.uint32(0x01000193) + padded[n - 1:]
        if n in orders:
            mixed = rolling ^ (rolling >> np.uint32(15))
            mixed = (mixed + np.uint32(n)) * np.uint32(0x9E3779B1)
            yield n, mixed >> np.uint32(32 - bits)


def segment_sums(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Sums of ``values[start:stop]`` for ascending, disjoint segments (0 where empty).

    ``values`` must reach past the last stop by at least one entry.
    """
    if not len(starts):
        return np.zeros((0, *values.shape[1:]), values.dtype)
    stops = np.maximum(starts, stops)
    pairs = np.stack([starts, stops], axis=1).ravel()
    sums = np.add.reduceat(values, pairs, axis=0)[::2]
    sums[starts == stops] = 0
    return sums


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenates ``values[start:start + length]`` over all segments, in order."""
    total = int(lengths.sum())
    if not total:
        return values[:0]
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return values[shift + np.arange(total, dtype=shift.dtype)]


def added(docs: DataFrame, columns: str) -> T.StructType:
    """The schema of ``docs`` with further columns, given as DDL."""
    return T.StructType([*docs.schema.fields, *T.StructType.fromDDL(columns).fields])


def fold_of(key: Column, folds: int) -> Column:
    """A stable fold number from a key's text: crc32 modulo ``folds`` (null keys: fold 0)."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


_BASE = 0x9E3779B97F4A7C15


def span_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``values`` that depends on its contents alone.

    Running sums of the values, each mixed and weighted by a power of an odd base, give every
    span's polynomial hash with two look-ups and a multiplication.
    """
    size = len(values)
    mixed = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    up, down = _powers(size + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * up[:size], dtype=np.uint64)])
    out = (sums[stops] - sums[starts]) * down[starts]
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


_POWERS: list[np.ndarray] = []


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < size:
        room = max(size, 1 << 16)
        factors = [_BASE, pow(_BASE, -1, 1 << 64)]
        _POWERS[:] = [np.multiply.accumulate(np.concatenate(
            [np.ones(1, np.uint64), np.full(room, f, np.uint64)])) for f in factors]
    return _POWERS[0], _POWERS[1]
