"""Graph jobs over the link graph and over device ids seen together in the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.identity import all_user_ids, is_identified
from bidlens.operators import graph as GR
from bidlens.operators import link_measures as LM
from bidlens.operators.lookups import app_dictionary_entries
from bidlens.operators.tags import user_tag_weights
from bidlens.session import checkpoint_root
from bidlens.sources.tables import (read_ad_log, read_app_dictionary_lines, read_edges,
                                    read_stop_words, read_vertices, table_path)


def graph_group_job(spark: SparkSession, vertices_path: str, edges_path: str) -> DataFrame:
    """Each component of the graph with the names and ages of its declared members."""
    vertices = read_vertices(spark, vertices_path)
    comps = GR.connected_components(vertices, read_edges(spark, edges_path))
    return GR.component_members(GR.label_vertices(comps, vertices))


def _graph(spark, d):
    return (read_vertices(spark, table_path(d, "link_vertices")),
            read_edges(spark, table_path(d, "link_edges")))


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    v, e = _graph(spark, tables_dir)
    return GR.connected_components(v, e)


def labeled_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    v, e = _graph(spark, tables_dir)
    return GR.label_vertices(GR.connected_components(v, e), v)


def graph_group_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_group_job(spark, table_path(tables_dir, "link_vertices"),
                           table_path(tables_dir, "link_edges"))


def component_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    v, e = _graph(spark, tables_dir)
    return GR.component_size_histogram(GR.connected_components(v, e))


def device_identity_components(log: DataFrame) -> DataFrame:
    """``(device_key, group_key)``: device ids linked by appearing in the same event, each
    group keyed by its smallest id.  An event links its first id to each other id (a
    star), which connects the same ids as all pairs without emitting them."""
    checkpoint_root(log.sparkSession)
    ids = log.where(is_identified()).select(all_user_ids().alias("ids")) \
        .where(F.size("ids") > 0).distinct().checkpoint()
    nodes = ids.select(F.explode("ids").alias("id"))
    edges = ids.where(F.size("ids") > 1).select(
        F.col("ids")[0].alias("src"), F.explode(F.slice("ids", 2, 1 << 30)).alias("dst"))
    comps = GR.connected_components(nodes, edges)
    return comps.select(F.col("id").alias("device_key"), F.col("component").alias("group_key"))


def device_identity_components_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_identity_components(read_ad_log(spark, table_path(tables_dir, "ad_log")))


def unified_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag weights merged over every device id of the same identity group."""
    log = read_ad_log(spark, table_path(tables_dir, "ad_log"))
    entries = app_dictionary_entries(
        read_app_dictionary_lines(spark, table_path(tables_dir, "app_dictionary")))
    weights = user_tag_weights(log, entries,
                               read_stop_words(spark, table_path(tables_dir, "stop_words")))
    groups = device_identity_components(log)
    joined = weights.join(groups, weights["user_id"] == groups["device_key"], "inner")
    return joined.groupBy("group_key", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))


def link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The importance of every vertex of the link graph; all ranks together make 1."""
    return LM.link_rank(*_graph(spark, tables_dir))


def link_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pairs of each vertex's neighbours are linked as well."""
    return LM.link_triangles(*_graph(spark, tables_dir))
