"""A Merkle manifest of a dataset: one digest that stands for all rows, and proofs for each of them.

The rows of each group, in the order of their keys, are the leaves of a binary hash tree; the roots of
the groups are the leaves of one more tree, whose root is the manifest's.  Trees are built and stored
in blocks of ``BLOCK_LEVELS`` levels: a record leads from a block's digest to the digests below it.

To prove rows, requests descend from the root.  The digits of a leaf's rank choose the way through each
block, and the digests not chosen are collected; requests that share their first digits travel as one.
The path, reversed, holds what is needed to compute the root from the leaf again.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.session import new_work_dir

BLOCK_LEVELS = 10


def digest_of(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row's values; lengths keep apart rows whose values join to the same text."""
    texts = [v.cast("string") for v in values]
    return digest_of(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                       for t in texts))


def folded(leaf: Column, rank: Column, proof: Column) -> Column:
    """The root that follows from a leaf, its rank and the other digests on its way up."""
    def up(state: Column, other: Column) -> Column:
        pair = F.when(state["rank"] % 2 == 1, F.concat(other, state["digest"])) \
            .otherwise(F.concat(state["digest"], other))
        return F.struct(digest_of(pair).alias("digest"), F.shiftright(state["rank"], 1).alias("rank"))

    start = F.struct(leaf.alias("digest"), rank.cast("bigint").alias("rank"))
    return F.aggregate(proof, start, up, lambda s: s["digest"])


@dataclass
class _Trees:
    """Trees built over numbered leaves, stored step by step from the leaves up."""

    leaves: DataFrame  # tree, rank, size, digest, and whatever else came along
    records: list[DataFrame] = field(default_factory=list)  # digest, nodes: all levels of the block
    roots: DataFrame | None = None  # tree, digest, height in blocks


@dataclass
class Manifest:
    """The stored trees of a dataset and their common root (none for an empty dataset)."""

    root: str | None
    rows: _Trees
    groups: _Trees


def _numbered(leaves: DataFrame, order: list[str], path: str) -> DataFrame:
    """Stores the leaves in order and adds each one's ``rank`` in its tree and the tree's ``size``.

    Ranks are counted within sorted ranges, and running totals join these, so a tree of any size is
    numbered without a task that sees all of it.
    """
    keys = ["tree", *order]
    leaves.repartitionByRange(*keys).sortWithinPartitions(*keys) \
        .withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    stored = leaves.sparkSession.read.parquet(path).withColumn("range", F.shiftright("place", 33))
    ranges = stored.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("tree", "range", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first"))
                           .alias("shift"), F.sum("rows").over(whole).alias("size"))
    return stored.join(ranges, ["tree", "range"]).withColumn("rank", F.col("place") + F.col("shift")) \
        .drop("place", "range", "shift")


def _levels(digests: Column, count: Column) -> Column:
    """The digests and ``count`` levels above them, each made of the pairs of the one below."""
    def grow(levels: Column, _: Column) -> Column:
        below = F.element_at(levels, -1)
        pairs = F.sequence(F.lit(0), F.shiftright(F.size(below) - 1, 1))
        return F.concat(levels, F.array(F.transform(pairs, lambda i: digest_of(
            F.get(below, i * 2), F.coalesce(F.get(below, i * 2 + 1), F.lit(""))))))

    return F.aggregate(F.sequence(F.lit(1), count), F.array(digests), grow)


def _build(leaves: DataFrame, path: str) -> _Trees:
    spark = leaves.sparkSession
    trees, nodes, width = _Trees(leaves), leaves.select("tree", "rank", "size", "digest"), 1 << BLOCK_LEVELS
    largest = nodes.agg(F.max("size")).first()[0] or 1
    done = [nodes.where("size = 1").select("tree", "digest", F.lit(0).alias("height"))]
    while largest > 1:
        height = len(trees.records) + 1
        blocks = nodes.where("size > 1").groupBy("tree", "size", F.shiftright("rank", BLOCK_LEVELS).alias("rank")) \
            .agg(F.sort_array(F.collect_list(F.struct(F.col("rank").alias("at"), "digest"))).alias("below"))
        # A tree's last block ends at its root; every other block has all its levels.
        count = F.least(F.length(F.bin(F.col("size") - 1)), F.lit(BLOCK_LEVELS))
        built = blocks.select("tree", "rank", F.shiftright(F.col("size") + (width - 1), BLOCK_LEVELS).alias("size"),
                              _levels(F.col("below.digest"), count).alias("nodes"))
        built.withColumn("digest", F.element_at("nodes", -1)[0]).write.parquet(f"{path}/{height}")
        stored = spark.read.parquet(f"{path}/{height}")
        trees.records.append(stored.select("digest", "nodes"))
        nodes = stored.select("tree", "rank", "size", "digest")
        done.append(nodes.where("size = 1").select("tree", "digest", F.lit(height).alias("height")))
        largest = (largest + width - 1) >> BLOCK_LEVELS
    trees.roots = reduce(DataFrame.unionByName, done)
    return trees


def build_manifest(leaves: DataFrame) -> Manifest:
    """Builds and stores the trees over ``leaves``: ``group`` (string), ``key``, ``digest`` and any
    further columns.

    Leaves ascend by key, null first, then by digest.  Groups ascend bytewise, null first.  A level's
    last digest, when it has no partner, is hashed alone.
    """
    path = new_work_dir(leaves.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))
    # Equal rows get different places, so that sorting can spread them over several tasks.
    leaves.withColumn("tree", tree).withColumn("spread", F.monotonically_increasing_id()) \
        .write.parquet(f"{path}/leaves")
    stored = leaves.sparkSession.read.parquet(f"{path}/leaves")
    rows = _build(_numbered(stored, ["key", "digest", "spread"], f"{path}/sorted"), f"{path}/rows")
    tops = rows.roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", "height")
    groups = _build(_numbered(tops, ["key"], f"{path}/groups-sorted"), f"{path}/groups")
    root = groups.roots.first()
    return Manifest(root and root["digest"], rows, groups)


def _chosen(request: Column, nodes: Column, path: Column) -> Column:
    """The path of one request through a block, with the digests beside its way added."""
    at = request["at"].bitwiseAND((1 << BLOCK_LEVELS) - 1)
    down = F.sequence(F.size(nodes) - 2, F.lit(0))
    beside = F.transform(down, lambda level: F.coalesce(F.get(
        F.get(nodes, level), F.call_function("shiftright", at, level).bitwiseXOR(F.lit(1)).cast("int")), F.lit("")))
    return F.struct(request.alias("request"), F.get(F.get(nodes, F.lit(0)), at.cast("int")).alias("digest"),
                    F.concat(path, beside).alias("path"))


def _descend(trees: _Trees, starts: DataFrame) -> DataFrame:
    """Every leaf's columns with ``path`` (the digests beside its way down) and ``above``.

    ``starts`` has each tree's root as ``tree``, ``digest``, ``height`` and ``above``.
    """
    own = [c for c in trees.leaves.columns if c not in ("tree", "rank", "size")]
    leaf = F.struct(F.col("rank").alias("at"), F.struct(*own).alias("leaf"))
    at = starts.select("tree", "digest", "height", "above", F.lit(0).cast("bigint").alias("at"),
                       F.array().cast("array<string>").alias("path"))
    single = trees.leaves.where("size = 1").select("tree", "rank", F.struct(*own).alias("leaf"))
    found = [at.where("height = 0").join(single, "tree").select("above", "rank", "path", "leaf")]
    for height in range(len(trees.records), 0, -1):
        block = F.shiftright("rank", BLOCK_LEVELS * height).alias("at")
        if height > 1:
            asked = trees.leaves.where("size > 1").select("tree", block, F.struct(
                F.shiftright("rank", BLOCK_LEVELS * (height - 1)).alias("at")).alias("request")).distinct()
        else:
            asked = trees.leaves.where("size > 1").select("tree", block, leaf.alias("request"))
        asked = asked.groupBy("tree", "at").agg(F.collect_list("request").alias("requests"))
        records = trees.records[height - 1].dropDuplicates(["digest"])
        opened = at.where(F.col("height") == height).join(records, "digest").join(asked, ["tree", "at"]).select(
            "tree", "above", F.inline(F.transform("requests", lambda r: _chosen(r, F.col("nodes"), F.col("path")))))
        if height == 1:
            found.append(opened.select("above", F.col("request.at").alias("rank"), "path", "request.leaf"))
        else:
            at = at.where(F.col("height") < height).unionByName(opened.select(
                "tree", "digest", F.lit(height - 1).alias("height"), "above", F.col("request.at").alias("at"), "path"))
    rows = reduce(DataFrame.unionByName, found)
    return rows.select("leaf.*", "rank", "path", "above")


def prove_rows(manifest: Manifest) -> DataFrame:
    """Every leaf's columns with its proof.

    Adds ``group_root``, ``root``, ``rank`` and ``proof`` (the way up to the group's root), and
    ``group_rank`` and ``group_proof`` (from there to the root).  A proof has one digest for each
    level, empty where a node has no partner.  :func:`folded` turns them into a root again.
    """
    none = F.lit(None).cast("string").alias("above")
    tops = _descend(manifest.groups, manifest.groups.roots.withColumn("above", none))
    starts = tops.select(F.col("key").alias("tree"), "digest", "height", F.struct(
        F.col("digest").alias("root"), "rank", F.reverse("path").alias("proof")).alias("above"))
    rows = _descend(manifest.rows, starts)
    return rows.select(
        *(c for c in rows.columns if c not in ("rank", "path", "above", "spread")),
        F.col("above.root").alias("group_root"), F.lit(manifest.root).alias("root"), "rank",
        F.reverse("path").alias("proof"), F.col("above.rank").alias("group_rank"),
        F.col("above.proof").alias("group_proof"))
