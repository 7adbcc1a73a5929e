"""Location jobs: reply reports, geohash cells, business areas and the area table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import geo as G
from bidlens.operators import replies as RP
from bidlens.operators import nearby as N
from bidlens.operators.lookups import app_dictionary_entries
from bidlens.operators.tags import user_tag_weights
from bidlens.session import new_work_dir
from bidlens.sources.tables import (read_ad_log, read_app_dictionary_lines, read_area_cells,
                                    read_geo_replies, read_stop_words, table_path)


def _log(spark, d):
    return read_ad_log(spark, table_path(d, "ad_log"))


def _cells(spark, d):
    return read_area_cells(spark, table_path(d, "area_cells"))


def _replies(spark, d):
    return read_geo_replies(spark, table_path(d, "geo_replies"))


def area_refresh_job(spark: SparkSession, log_path: str, area_table_path: str,
                     replies_path: str, output_path: str) -> DataFrame:
    """Writes the refreshed area table to ``output_path`` (a new folder; the input table
    is never modified) and returns it read back."""
    refreshed = G.refresh_area_table(read_ad_log(spark, log_path),
                                     read_area_cells(spark, area_table_path),
                                     read_geo_replies(spark, replies_path))
    refreshed.write.parquet(output_path)
    return read_area_cells(spark, output_path)


def poi_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.poi_rows(_replies(spark, tables_dir))


def poi_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.poi_count_report(_replies(spark, tables_dir))


def poi_type_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.poi_type_by_area(_replies(spark, tables_dir))


def response_area_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.response_area_report(_replies(spark, tables_dir))


def response_business_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.response_business_areas(_replies(spark, tables_dir))


def event_geo_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.event_geo_cells(_log(spark, tables_dir))


def event_business_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.event_business_areas(_log(spark, tables_dir), _cells(spark, tables_dir))


def unresolved_geo_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.unresolved_geo_cells(_log(spark, tables_dir), _cells(spark, tables_dir))


def area_cell_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.area_cell_coverage(_log(spark, tables_dir), _cells(spark, tables_dir))


def business_area_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.business_area_funnel(_log(spark, tables_dir), _cells(spark, tables_dir))


def business_area_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.business_area_tags(_log(spark, tables_dir), _cells(spark, tables_dir))


def profiles_with_area_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User tag weights with business-area tags merged in (equal tag texts add up)."""
    log = _log(spark, tables_dir)
    entries = app_dictionary_entries(
        read_app_dictionary_lines(spark, table_path(tables_dir, "app_dictionary")))
    stop = read_stop_words(spark, table_path(tables_dir, "stop_words"))
    return user_tag_weights(log, entries, stop, area_cells=_cells(spark, tables_dir))


def area_table_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_refresh_job(spark, table_path(tables_dir, "ad_log"),
                            table_path(tables_dir, "area_cells"),
                            table_path(tables_dir, "geo_replies"),
                            new_work_dir(spark, "area-table"))


def nearby_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored replies within 500 m of the centre of each cell that holds an event."""
    return N.nearby_replies(_log(spark, tables_dir), _replies(spark, tables_dir))
