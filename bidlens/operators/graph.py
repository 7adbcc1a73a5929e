"""Connected components with alternating large-star / small-star rounds.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014): each round
re-points every vertex's larger neighbours at the smallest id of its neighbourhood
(large-star), then re-points every vertex and its smaller neighbours at the smallest
of them (small-star).  The edge set shrinks to one star per component, centred on the
component's smallest id, in O(log^2 n) rounds; plain label propagation would need as
many rounds as the graph's diameter.

Each round is a few grouped minimums and joins on vertex id (never a collected
neighbour list).  Minimums are stored before they are joined: both sides of a join then
come straight from a shuffle, which is what adaptive execution needs to split a hub
vertex.  Stored tables also cut lineage, and each round's are removed once the next edge
set is written.  The loop stops as soon as the edges form one star per component (no vertex is both a centre and a
leaf, no leaf has two centres), which is exactly when a further round would change
nothing, and fails at the iteration cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.session import new_work_dir
from bidlens.sinks.files import remove_own

MAX_ROUNDS = 60


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges as distinct ``(hi, lo)`` pairs with ``hi > lo`` (self-loops dropped)."""
    return edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()


class _Stored:
    """Tables of one run under the shared checkpoint folder."""

    def __init__(self, edges: DataFrame) -> None:
        self.spark = edges.sparkSession
        self.root = new_work_dir(self.spark, "components")
        self.paths: list[str] = []
        self.written = 0

    def store(self, table: DataFrame) -> DataFrame:
        path = f"{self.root}/{self.written}"
        self.written += 1
        table.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def keep_last(self) -> None:
        for path in self.paths[:-1]:
            remove_own(self.spark, path)
        del self.paths[:-1]


def _large_star(edges: DataFrame, stored: _Stored) -> DataFrame:
    """Emits at most one edge per input edge; repeats are removed by the small-star step
    that always follows, which saves a shuffle here."""
    adj = edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")))
    low = stored.store(adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    upper = adj.where(F.col("v") > F.col("u")).join(low, "u")
    return upper.select(F.col("v").alias("hi"), F.col("m").alias("lo"))


def _small_star(edges: DataFrame, stored: _Stored) -> DataFrame:
    low = stored.store(edges.groupBy("hi").agg(F.min("lo").alias("m")))
    joined = edges.join(low, "hi")
    leaves = joined.where(F.col("lo") != F.col("m")).select(
        F.col("lo").alias("hi"), F.col("m").alias("lo"))
    centre = low.select("hi", F.col("m").alias("lo"))
    return leaves.unionByName(centre).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every vertex is either a centre (only a ``lo``) or a leaf with exactly
    one edge (a ``hi`` once): then each component is one star around its smallest id."""
    shared_leaf = edges.groupBy("hi").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    both = edges.select("lo").join(edges.select(F.col("hi").alias("lo")), "lo", "left_semi")
    return shared_leaf.isEmpty() and both.isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame, src: str = "src",
                         dst: str = "dst", id_col: str = "id",
                         max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(id, component)`` for every vertex id and every edge endpoint, the component being
    the smallest id connected to it.  Ids may be any orderable type."""
    stored = _Stored(edges)
    current = stored.store(_canonical(edges, src, dst))
    rounds = 0
    while not _is_star_forest(current):
        if rounds == max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        current = stored.store(_small_star(stored.store(_large_star(current, stored)), stored))
        stored.keep_last()
        rounds += 1
    labels = current.groupBy("hi").agg(F.min("lo").alias("component")) \
        .select(F.col("hi").alias("id"), "component")
    ids = vertices.select(F.col(id_col).alias("id")).unionByName(
        edges.select(F.col(src).alias("id"))).unionByName(
        edges.select(F.col(dst).alias("id"))).where(F.col("id").isNotNull()).distinct()
    return ids.join(labels, "id", "left") \
        .select("id", F.coalesce("component", "id").alias("component"))


def label_vertices(components: DataFrame, vertices: DataFrame) -> DataFrame:
    """Vertex attributes with their component; ids known only from edges drop out."""
    return vertices.join(components, "id", "inner").select("id", "component", "name", "age")


def component_members(labelled: DataFrame) -> DataFrame:
    """One row per component with its declared members ``(name, age)`` sorted by name,
    then age with null first.  A component's members form one array, so this suits
    components of bounded size; ``label_vertices`` serves giant ones row by row."""
    members = F.array_sort(F.collect_list(F.struct("name", "age")))
    return labelled.groupBy("component").agg(members.alias("members")).select(
        "component", F.size("members").cast("bigint").alias("member_count"), "members")


def component_size_histogram(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("components"))
