"""Bounded training samples of labelled documents, with hashed n-gram counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.text import blocks, code_points, lower, ngram_buckets


def balanced_sample(labelled: DataFrame, key: str, label: str, size: int) -> DataFrame:
    """At most ``size`` distinct ``(key, label)`` rows, about equally many of each label.

    Every row draws a fixed pseudo-random number from its key, scaled by how common its
    label is; the smallest ones are kept.  Rare labels are therefore kept whole while
    common ones are thinned, and the choice is the same on every run.
    """
    rows = labelled.where(F.col(key).isNotNull() & F.col(label).isNotNull()) \
        .groupBy(key).agg(F.max(label).alias(label))
    sizes = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_rows"))
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 40)) * F.col("_rows")
    return rows.join(sizes, label).orderBy(draw, key).limit(size).select(key, label)


def ngram_counts(docs: DataFrame, label: str, orders: tuple[int, ...], bits: int) -> DataFrame:
    """``(label, buckets, counts)`` per document: its distinct n-gram buckets, packed as
    little-endian 32-bit integers.  Whole texts are read."""
    kind = docs.schema[label].dataType.simpleString()

    def count(batches):
        for block in blocks(batches):
            codes, ends = code_points(block.column("text"))
            codes = lower(codes)
            keys, values = [], []
            grams = dict(ngram_buckets(codes, orders, bits))
            for start, stop in zip(ends[:-1], ends[1:]):
                own = [g[start:max(start, stop - n + 1)] for n, g in grams.items()]
                found, times = np.unique(np.concatenate(own), return_counts=True)
                keys.append(found.astype("<u4").tobytes())
                values.append(times.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [block.column(label), pa.array(keys, pa.binary()), pa.array(values, pa.binary())],
                ["label", "buckets", "counts"])

    return docs.select("text", label).mapInArrow(
        count, f"label {kind}, buckets binary, counts binary")


def shuffled(rows: list, seed: int = 5) -> list:
    """Collected rows in a fixed random order, whatever order their tasks ended in."""
    rows = sorted(rows, key=lambda r: (str(r["label"]), r["buckets"], r["counts"]))
    return [rows[i] for i in np.random.default_rng(seed).permutation(len(rows))]


class SparseRows:
    """Collected n-gram counts as flat arrays: row ``i`` owns ``starts[i]:starts[i + 1]``.

    The list of rows is used up on the way, so that a sample is never held twice.
    """

    def __init__(self, rows: list) -> None:
        self.labels = [r["label"] for r in rows]
        self.lengths = np.array([len(r["buckets"]) // 4 for r in rows], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.buckets = np.empty(self.starts[-1], np.int32)
        self.shares = np.empty(self.starts[-1], np.float32)
        for i in range(len(rows)):
            row, rows[i] = rows[i], None
            counts = np.frombuffer(row["counts"], "<u4")
            self.buckets[self.starts[i]:self.starts[i + 1]] = np.frombuffer(row["buckets"], "<u4")
            self.shares[self.starts[i]:self.starts[i + 1]] = counts / max(counts.sum(), 1)

    def __len__(self) -> int:
        return len(self.labels)


def most_frequent(counted: DataFrame, size: int) -> DataFrame:
    """The rows of ``counted`` with the highest ``times``: at most ``size`` of them, ties at the
    limit left out.  Only the histogram of counts reaches the driver."""
    levels = counted.groupBy("times").agg(F.count(F.lit(1)).alias("rows")) \
        .orderBy(F.desc("times")).limit(size).collect()
    total, least = 0, None
    for level in levels:
        total += level["rows"]
        if total > size:
            break
        least = level["times"]
    return counted.where(F.col("times") >= least) if least is not None else counted.limit(0)
