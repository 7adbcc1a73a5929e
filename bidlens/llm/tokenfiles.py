"""Document lengths from flat token files that have no index.

A token file is one long run of token ids in which a separator ends each document.  It is read
as numbered blocks of bytes whose borders mean nothing: a document may begin in one block and
end many blocks later.  Each block is searched for separators on its own, as one array
comparison; running totals over the blocks' sizes and last separators then tell every block
where its first document began.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.session import checkpoint_root

GROUP_BLOCKS = 4096


def _scan(separator: int, width: int):
    def scan(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                raw = batch.column(2)[i].as_buffer() if batch.column(2)[i].is_valid else b""
                tokens = np.frombuffer(raw, f"<u{width}")
                found = np.flatnonzero(tokens == separator)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(i, 1), batch.column(1).slice(i, 1), pa.array([len(tokens)]),
                    pa.array([found.tolist()], pa.list_(pa.int64()))], ["file", "block", "size", "separators"])

    return scan


def document_lengths(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """``(file, block, place, start, n_tokens, closed)``: one row for each document.

    ``blocks`` has ``file``, ``block`` (numbered in the file's order) and ``tokens``, unsigned
    little-endian integers of ``width`` bytes.  ``block`` and ``place`` name the separator that
    ends the document (the how manieth of its block, from 0), ``start`` is its first token's
    position in the file, and ``n_tokens`` leaves out the separator.  Tokens after a file's last
    separator are a document with ``closed`` false and no block or place.  Null blocks hold no
    tokens; a separator right after another ends an empty document.
    """
    checkpoint_root(blocks.sparkSession)
    kind = blocks.schema["file"].dataType.simpleString()
    scanned = blocks.select("file", F.col("block").cast("bigint").alias("block"), "tokens").mapInArrow(
        _scan(separator, width), f"file {kind}, block bigint, size bigint, separators array<bigint>").checkpoint()
    # The prefix scan has two levels, so that no task goes through all blocks of a large file.
    sizes = scanned.select("file", "block", "size", F.try_element_at("separators", F.lit(-1)).alias("last"),
                           F.floor(F.col("block") / GROUP_BLOCKS).alias("group"))
    earlier = Window.partitionBy("file").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("file", "group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    groups = sizes.groupBy("file", "group").agg(F.sum("size").alias("size")) \
        .withColumn("base", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    placed = sizes.join(groups.select("file", "group", "base"), ["file", "group"]).withColumn(
        "offset", F.col("base") + F.coalesce(F.sum("size").over(inside), F.lit(0))) \
        .withColumn("after", F.col("offset") + F.col("last") + 1)
    borders = placed.groupBy("file", "group").agg(F.max("after").alias("after")) \
        .withColumn("before", F.max("after").over(earlier))
    begun = placed.join(borders.select("file", "group", "before"), ["file", "group"]).select(
        "file", "block", "offset", F.coalesce(F.max("after").over(inside), "before", F.lit(0)).alias("begun"))
    ended = scanned.join(begun, ["file", "block"]).select(
        "file", "block", "offset", "begun", "separators", F.posexplode("separators").alias("place", "at"))
    start = F.when(F.col("place") == 0, F.col("begun")).otherwise(
        F.col("offset") + F.get("separators", F.col("place") - 1) + 1)
    closed = ended.select("file", "block", "place", start.alias("start"),
                          (F.col("offset") + F.col("at") - start).alias("n_tokens"), F.lit(True).alias("closed"))
    tails = placed.groupBy("file").agg(F.max(F.col("offset") + F.col("size")).alias("end"),
                                       F.coalesce(F.max("after"), F.lit(0)).alias("start")) \
        .where("end > start").select(
            "file", F.lit(None).cast("bigint").alias("block"), F.lit(None).cast("int").alias("place"), "start",
            (F.col("end") - F.col("start")).alias("n_tokens"), F.lit(False).alias("closed"))
    return closed.unionByName(tails)
