"""How important the vertices of a link graph are, and how closely their neighbours are linked.

Links have no direction: repeated edges and self-loops change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.session import new_work_dir
from bidlens.sinks.files import remove_own

DAMPING = 0.85
TOLERANCE = 1e-4
MAX_ROUNDS = 200
ROUNDS_PER_WRITE = 4


@dataclass
class _Links:
    """Every link in both directions, and every vertex with its number of neighbours, both stored."""

    links: DataFrame
    degrees: DataFrame
    root: str


def _links(vertices: DataFrame, edges: DataFrame) -> _Links:
    spark = edges.sparkSession
    root = new_work_dir(spark, "links")
    ends = edges.where("src is not null and dst is not null").select("src", "dst")
    both = ends.where("src <> dst").select(F.inline(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))))
    both.distinct().write.parquet(f"{root}/links")
    links = spark.read.parquet(f"{root}/links")
    every = vertices.select("id").unionByName(edges.select(F.explode(F.array("src", "dst")).alias("id"))) \
        .where("id is not null").select("id", F.lit(0).alias("n"))
    every.unionByName(links.select(F.col("src").alias("id"), F.lit(1).alias("n"))).groupBy("id") \
        .agg(F.sum("n").alias("degree")).write.parquet(f"{root}/degrees")
    return _Links(links, spark.read.parquet(f"{root}/degrees"), root)


def link_rank(vertices: DataFrame, edges: DataFrame, damping: float = DAMPING,
              tolerance: float = TOLERANCE, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(id, rank)``: the chance to be at a vertex when one follows links at random and, with chance
    ``1 - damping``, jumps to any vertex; ranks sum to 1.

    Unlinked vertices share one known rank.  The others follow by repeated propagation along links,
    sped up by Chebyshev's semi-iteration, which undirected links allow: each round also leans on the
    one before, and about a quarter of the usual rounds suffice.  Rounds stop when no vertex is out of
    balance by more than ``tolerance`` of the least possible rank, which bounds every rank's relative
    error by ``tolerance``; without that after ``max_rounds`` the job fails.
    """
    graph = _links(vertices, edges)
    spark = edges.sparkSession
    count, single, total = graph.degrees.agg(
        F.count(F.lit(1)), F.count_if(F.col("degree") == 0), F.sum("degree")).first()
    if not count:
        return graph.degrees.select("id", F.lit(0.0).alias("rank"))
    least = (1 - damping) / count / (1 - damping * single / count)
    linked = 1 - single * least
    # Every vertex also leads to itself, which carries its own state along in the same join.
    ways = graph.links.withColumn("own", F.lit(False)).unionByName(graph.degrees.where("degree > 0").select(
        F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(True).alias("own")))
    ways.write.parquet(f"{graph.root}/ways")
    ways = spark.read.parquet(f"{graph.root}/ways")

    def propagated(ranks: DataFrame, weight: float) -> DataFrame:
        def own(column: str):
            return F.max(F.when(F.col("own"), F.col(column))).alias(column)

        states = ways.join(ranks, F.col("src") == F.col("id")).groupBy(F.col("dst").alias("id")).agg(
            own("degree"), own("rank"), own("former"),
            F.sum(F.when(~F.col("own"), F.col("rank") / F.col("degree"))).alias("received"))
        balanced = F.col("received") * damping + least
        return states.select("id", "degree", ((balanced - F.col("former")) * weight + F.col("former")).alias("rank"),
                             F.col("rank").alias("former"), F.abs(balanced - F.col("rank")).alias("gap"))

    ranks = graph.degrees.where("degree > 0").select(
        "id", "degree", (F.col("degree") * F.lit(linked / max(total, 1))).alias("rank"),
        F.lit(0.0).alias("former"), F.lit(None).cast("double").alias("gap"))
    weight, gap, rounds, path = 1.0, float(total), 0, None
    while gap > tolerance * least:
        if rounds >= max_rounds:
            raise RuntimeError(f"ranks did not settle in {max_rounds} rounds")
        for _ in range(ROUNDS_PER_WRITE):
            ranks = propagated(ranks, weight)
            weight = 1 / (1 - damping ** 2 * (weight / 4 if rounds else 1 / 2))
            rounds += 1
        former, path = path, f"{graph.root}/ranks-{rounds}"
        ranks.write.parquet(path)
        ranks = spark.read.schema(ranks.schema).parquet(path)
        gap = ranks.agg(F.max("gap")).first()[0]
        if former:
            remove_own(spark, former)
    # ``former`` is the state whose balance was measured.
    found = ranks.select("id", F.col("former" if rounds else "rank").alias("rank"))
    scale = linked / (found.agg(F.sum("rank")).first()[0] or 1)
    return found.withColumn("rank", F.col("rank") * F.lit(scale)).unionByName(
        graph.degrees.where("degree = 0").select("id", F.lit(least).alias("rank")))


def link_triangles(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, neighbours, triangles)``: how many pairs of a vertex's neighbours are linked as well.

    Each link points from the end with fewer neighbours to the other.  A triangle then shows at exactly
    one of its corners, and no vertex points to more than the square root of twice the number of links,
    so a hub's neighbours are never paired with each other.
    """
    graph = _links(vertices, edges)
    spark = edges.sparkSession
    degree = graph.degrees.select(F.col("id").alias("src"), "degree")
    ranked = graph.links.join(degree, "src").select("dst", F.struct("degree", F.col("src").alias("id")).alias("one")) \
        .join(degree.withColumnRenamed("src", "dst"), "dst") \
        .select("one", F.struct("degree", F.col("dst").alias("id")).alias("other")).where("one < other")
    ranked.select(F.col("one.id").alias("src"), F.col("other.id").alias("dst"), F.col("other.degree").alias("degree")) \
        .write.parquet(f"{graph.root}/pointed")
    pointed = spark.read.parquet(f"{graph.root}/pointed")
    one = pointed.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.struct("degree", "dst").alias("first"))
    two = pointed.select(F.col("src").alias("a"), F.col("dst").alias("c"), F.struct("degree", "dst").alias("second"))
    corners = one.join(two, "a").where("first < second").select("a", "b", "c")
    closed = corners.join(pointed.select(F.col("src").alias("b"), F.col("dst").alias("c")), ["b", "c"])
    counts = closed.select(F.explode(F.array("a", "b", "c")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return graph.degrees.join(counts, "id", "left").select(
        "id", F.col("degree").alias("neighbours"), F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))
