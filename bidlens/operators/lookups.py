"""The app dictionary and app-name resolution.

The app name of a log row is its own ``appname`` when that holds a non-blank
character; otherwise the dictionary's name for ``appid`` (even an empty one);
otherwise ``appid`` itself.

Two ways to attach dictionary names are offered:

- ``resolve_app_name`` joins every row (needed when rows stay rows, such as tags).
  The dictionary is broadcast only after its size is measured; past the bound it is
  materialised, so that both sides of the join come straight from a shuffle and adaptive
  execution can split the hot app id.
- ``app_lookup_keys`` + ``attach_app_name`` for reports: aggregate the log first by
  ``(own name, app id when the name is blank)``, then join that small aggregate to
  the dictionary.  The join then sees one row per key instead of one per event, so
  a hot app id costs nothing; adaptive execution broadcasts the smaller side when
  its runtime size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.parsing import is_not_blank
from bidlens.session import checkpoint_root

# Broadcast a lookup table only when it has at most this many rows and bytes of content.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 << 20

OWN_NAME = "_own_appname"
LOOKUP_ID = "_lookup_appid"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """A broadcast hint for a table measured as small; a larger one is materialised, without
    which adaptive execution could not split a hot key of the join."""
    content = F.octet_length(F.to_json(F.struct("*")))
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(content), F.lit(0))).first()
    if rows <= max_rows and size <= BROADCAST_MAX_BYTES:
        return F.broadcast(df)
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def app_dictionary_entries(lines: DataFrame) -> DataFrame:
    """One ``(appid, appname, line_no)`` per app id from tab-separated lines.

    Fields are cut at every tab keeping empty ones; lines with fewer than five fields
    are ignored; the id is field 4 and the name field 1 (0-based), both unchanged.
    For a repeated id the line with the largest ``line_no`` wins.
    """
    fields = lines.select("line_no", F.split("value", "\t", -1).alias("f"))
    kept = fields.where(F.size("f") >= 5).select(
        F.get("f", 4).alias("appid"), F.get("f", 1).alias("appname"), "line_no")
    latest = kept.groupBy("appid").agg(
        F.max(F.struct("line_no", "appname")).alias("last"))
    return latest.select("appid", "last.appname", "last.line_no")


def resolved_name(own: str, dict_name: str, appid: str):
    return (F.when(is_not_blank(F.col(own)), F.col(own))
            .otherwise(F.coalesce(F.col(dict_name), F.col(appid))))


def resolve_app_name(log: DataFrame, entries: DataFrame, out: str = "app_name",
                     max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Adds the resolved name of every row as column ``out``."""
    d = entries.select(F.col("appid").alias("_dict_appid"),
                       F.col("appname").alias("_dict_appname"))
    joined = log.join(broadcast_if_small(d, max_broadcast_rows),
                      F.col("appid") == F.col("_dict_appid"), "left")
    return joined.withColumn(out, resolved_name("appname", "_dict_appname", "appid")) \
        .drop("_dict_appid", "_dict_appname")


def app_lookup_keys(log: DataFrame) -> DataFrame:
    """Adds the two pre-aggregation keys: the own non-blank name, and the app id only for
    rows whose name is blank."""
    own = F.when(is_not_blank(F.col("appname")), F.col("appname"))
    return log.withColumn(OWN_NAME, own) \
        .withColumn(LOOKUP_ID, F.when(own.isNull(), F.col("appid")))


def attach_app_name(keyed: DataFrame, entries: DataFrame, out: str = "appname") -> DataFrame:
    """Resolve names on a table that carries ``app_lookup_keys`` columns.

    One left join: rows with an own name match nothing and are spread by that name, since
    a shared null key would send them all to one task.  (Splitting the rows into two filtered branches would make Catalyst
    push each filter below the upstream aggregate and scan the log twice.)
    """
    d = entries.select(F.col("appid").alias("_dict_appid"),
                       F.col("appname").alias("_dict_appname"))
    key = F.coalesce(F.col(LOOKUP_ID), F.col(OWN_NAME))
    joined = keyed.join(d, F.col(LOOKUP_ID).isNotNull() & (key == F.col("_dict_appid")), "left")
    name = F.when(F.col(LOOKUP_ID).isNull(), F.col(OWN_NAME)) \
        .otherwise(F.coalesce(F.col("_dict_appname"), F.col(LOOKUP_ID)))
    return joined.withColumn(out, name).drop(OWN_NAME, LOOKUP_ID, "_dict_appid", "_dict_appname")
