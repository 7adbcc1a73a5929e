"""Comparison helpers: Spark results against DuckDB or hand-computed rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["ad_log", "raw_log_lines", "app_dictionary", "stop_words", "geo_replies",
          "area_cells", "profile_store", "link_vertices", "link_edges"]


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, dict):
        a = list(a.values())
    if isinstance(b, dict):
        b = list(b.values())
    if hasattr(a, "asDict"):
        a = list(a)
    if hasattr(b, "asDict"):
        b = list(b)
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, str(_norm(x))) for x in row)


def assert_same_rows(spark_rows, expected_rows):
    """Multiset equality with float tolerance."""
    got = sorted((tuple(r) for r in spark_rows), key=_key)
    exp = sorted((tuple(r) for r in expected_rows), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    for g, e in zip(got, exp):
        assert _close(list(g), list(e)), f"{g} != {e}"
