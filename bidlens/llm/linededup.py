"""Removes lines that many documents share, such as menus, notices and signatures.

Every line is reduced to a key that ignores case and outer white space.  Two independent 64-bit
hashes stand for the key while distinct documents are counted, so neither texts nor lines gather
anywhere.  The documents then lose the lines whose key is too common, each by its position.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.llm.text import added, blocks
from bidlens.session import new_work_dir, ship_package

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_DOCUMENTS = 2
MIN_LENGTH = 10


def line_key(line: Column) -> Column:
    """What two lines must have in common to count as the same."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def _without_dropped(batches):
    for block in blocks(batches):
        texts, sizes, losses = [], [], []
        for text, dropped in zip(block.column("text").to_pylist(), block.column("_dropped").to_pylist()):
            lines = (text or "").split("\n")
            gone = set(dropped or ())
            sizes.append(len(lines))
            losses.append(len(gone))
            texts.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
        kept = {name: block.column(name) for name in block.schema.names if name != "_dropped"}
        kept["text"] = pa.array(texts, block.column("text").type)
        kept |= {"n_lines": pa.array(sizes, pa.int64()), "n_dropped": pa.array(losses, pa.int64())}
        yield pa.RecordBatch.from_pydict(kept)


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                      min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, and ``n_lines`` and ``n_dropped`` added.

    A line is shared when ``min_documents`` or more distinct ``doc_id`` hold its key, which must
    have ``min_length`` characters or more.  The smallest such id keeps all its lines with that key,
    every other document loses them.  An empty or null text is one empty line, and a null stays
    null.  Rows that share an id are one document.  Rows without an id belong to none: they lose
    nothing, and their lines do not count.  Columns already named ``n_lines`` or ``n_dropped`` are
    replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("n_lines", "n_dropped")
    version = F.xxhash64("text").alias("_version")  # tells apart rows that share an id
    lines = docs.where("doc_id is not null").select(
        "doc_id", version, F.posexplode(F.split("text", "\n", -1)).alias("_at", "_line")) \
        .withColumn("_line", line_key(F.col("_line"))).where(F.length("_line") >= min_length) \
        .select("doc_id", "_version", "_at", F.xxhash64("_line").alias("_key"),
                F.xxhash64(F.lit("second"), "_line").alias("_second"))
    # Stored, so that adaptive execution can split the tasks of a line that very many documents share.
    path = new_work_dir(spark, "shared-lines")
    lines.groupBy("_key", "_second").agg(F.count_distinct("doc_id").alias("_documents"),
                                         F.min("doc_id").alias("_first")) \
        .where(F.col("_documents") >= min_documents).drop("_documents").write.parquet(path)
    dropped = lines.join(spark.read.parquet(path), ["_key", "_second"]) \
        .where(F.col("doc_id") != F.col("_first")) \
        .groupBy("doc_id", "_version").agg(F.collect_list("_at").alias("_dropped"))
    marked = docs.withColumn("_version", F.xxhash64("text")).join(dropped, ["doc_id", "_version"], "left")
    return marked.select(*docs.columns, "_dropped").mapInArrow(
        _without_dropped, added(docs, "n_lines bigint, n_dropped bigint"))
