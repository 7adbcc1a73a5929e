import pytest
from pyspark.sql import functions as F

from bidlens.functions.geohash import geohash6_text
from bidlens.operators import geo as G
from bidlens.operators import replies as RP
from bidlens.plans import geo as P
from tests.test_reports import _log

# Made-up reverse-geocoding replies covering mixed types and malformed bodies.
BODIES = [
    '{"status":"1","regeocode":{"pois":[{"businessarea":[],"type":"food;cafe"},'
    '{"businessarea":"X","type":"food;"}]}}',
    '{"status":1,"regeocode":{"pois":[],"addressComponent":{"businessAreas":'
    '[{"name":"A"},[],{"name":"B"},{"id":"1"}]}}}',
    '{"status":"2","regeocode":{"pois":[{"businessarea":"Y","type":"shop"}]}}',
    '{"status":"0","regeocode":{"pois":[{"businessarea":"Z","type":"shop"}]}}',
    '{bad',
]


def _replies(spark, bodies=BODIES):
    return spark.createDataFrame([(i, "0", "0", b) for i, b in enumerate(bodies)],
                                 "reply_id bigint, lat string, long string, body string")


def test_poi_reports(spark):
    r = _replies(spark)
    counts = {(x.kind, x.name): x.ct for x in RP.poi_count_report(r).collect()}
    assert counts == {("area", "X"): 1, ("area", "Y"): 1, ("type", "food"): 2,
                      ("type", "cafe"): 1, ("type", "shop"): 1}
    labels = {x.businessarea: x.ct for x in RP.response_area_report(r).collect()}
    assert labels == {"X": 1, "none": 4}
    areas = {x.reply_id: x.areas for x in RP.response_business_areas(r).collect()}
    assert areas == {0: [], 1: ["A", "B"], 2: [], 3: [], 4: []}
    rows = sorted(tuple(x) for x in RP.poi_rows(r).collect())
    assert rows == [(0, 0, "[]", "food;cafe"), (0, 1, "X", "food;"), (2, 0, "Y", "shop")]


def test_type_pieces_and_odd_areas(spark):
    r = _replies(spark, ['{"status":"1","regeocode":{"pois":[{"type":"a;;b;;"},'
                         '{"businessarea":null,"type":";;"},{"businessarea":"Q","type":""},'
                         '{"businessarea":"Q"}]}}',
                         '{"status":"1"} trailing', '["x"]', '{"status":"","regeocode":{"pois":[{}]}}'])
    counts = {(x.kind, x.name): x.ct for x in RP.poi_count_report(r).collect()}
    assert counts == {("area", None): 2, ("area", "Q"): 2, ("type", "a"): 1, ("type", ""): 1,
                      ("type", "b"): 1}
    by_area = {(x.businessarea, x.type_piece): x.ct for x in RP.poi_type_by_area(r).collect()}
    assert by_area == {(None, "a"): 1, (None, ""): 1, (None, "b"): 1}


@pytest.mark.parametrize("lat,lon,cell", [
    ("39.991957", "116.310003", "wx4ew8"), ("57.64911", "10.40744", "u4pruy"),
    ("90", "180", "zzzzzz"), ("-90", "-180", "000000"), ("", "abc", "s00000"),
    ("91", "0", None), ("NaN", "1", None), (None, None, "s00000")])
def test_geohash(spark, lat, lon, cell):
    df = spark.createDataFrame([(lat, lon)], "lat string, lon string")
    assert df.select(geohash6_text(F.col("lat"), F.col("lon"))).first()[0] == cell


def test_geohash_matches_bisection(spark):
    import random
    rnd = random.Random(7)
    pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(300)]
    pts += [(0.0, 0.0), (45.0, 90.0), (-45.0, -90.0), (89.999999, 179.999999)]

    def bisect(lat, lon):
        chars, bits, even = "0123456789bcdefghjkmnpqrstuvwxyz", [], True
        la, lo = [-90.0, 90.0], [-180.0, 180.0]
        while len(bits) < 30:
            rng, v = (lo, lon) if even else (la, lat)
            mid = (rng[0] + rng[1]) / 2
            if v >= mid:
                bits.append(1)
                rng[0] = mid
            else:
                bits.append(0)
                rng[1] = mid
            even = not even
        return "".join(chars[int("".join(map(str, bits[i:i + 5])), 2)] for i in range(0, 30, 5))
    df = spark.createDataFrame([(repr(a), repr(b)) for a, b in pts], "lat string, lon string")
    got = [r[0] for r in df.select(geohash6_text(F.col("lat"), F.col("lon"))).collect()]
    assert got == [bisect(a, b) for a, b in pts]


def test_area_refresh(spark):
    log = _log(spark, [dict(sessionid="k", lat="39.991957", long="116.310003"),
                       dict(sessionid="n", lat="57.64911", long="10.40744"),
                       dict(sessionid="e", lat="-33.0", long="151.0")])
    cells = spark.createDataFrame([("wx4ew8", ["Known"])], "geohash string, areas array<string>")
    bodies = ['{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"New"}]}}}',
              '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"Other"}]}}}',
              '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[]}}}']
    replies = spark.createDataFrame(
        [(1, "39.991957", "116.310003", bodies[0]), (2, "57.64911", "10.40744", bodies[0]),
         (3, "57.649", "10.4074", bodies[1]), (4, "-33.0", "151.0", bodies[2])],
        "reply_id bigint, lat string, long string, body string")
    out = G.refresh_area_table(log, cells, replies)
    got = {r.geohash: r.areas for r in out.collect()}
    assert got == {"wx4ew8": ["Known"], "u4pruy": ["Other"]}
    again = {r.geohash: r.areas for r in G.refresh_area_table(log, out, replies).collect()}
    assert again == got


def test_refresh_parses_each_reply_once(spark):
    log = _log(spark, [dict(sessionid="a", lat="57.64911", long="10.40744"),
                       dict(sessionid="b", lat="-33.0", long="151.0")])
    cells = spark.createDataFrame([], "geohash string, areas array<string>")
    # Made-up replies; only the third one names areas.
    named = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}'
    replies = spark.createDataFrame(
        [(1, "57.649", "10.4074", None), (2, "57.649", "10.4074", named.replace('"1"', '"0"')),
         (3, "57.64911", "10.40744", named), (4, "57.649", "10.4074", "{}"), (5, None, None, named),
         (6, "-33.0", "151.0", "{}")], "reply_id bigint, lat string, long string, body string")
    out = G.refresh_area_table(log, cells, replies)
    assert [tuple(r) for r in out.collect()] == [("u4pruy", ["A"])]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert sum("parseJson" in line for line in plan.splitlines()) == 1


def test_area_reports(spark):
    log = _log(spark, [dict(sessionid="a", imei="1", lat="39.991957", long="116.310003",
                            requestmode=3, iseffective=1, provincename="P"),
                       dict(sessionid="b", imei="1", lat="91", long="0", provincename="P"),
                       dict(sessionid="c", imei="2", lat="57.64911", long="10.40744",
                            provincename="Q")])
    cells = spark.createDataFrame([("wx4ew8", ["A", "A", "B"]), ("u4pruy", [])],
                                  "geohash string, areas array<string>")
    tags = {(r.user_id, r.tag): r.weight for r in G.business_area_tags(log, cells).collect()}
    assert tags == {("IM: 1", "A"): 2, ("IM: 1", "B"): 1}
    funnel = {r.businessarea: r.clicks for r in G.business_area_funnel(log, cells).collect()}
    assert funnel == {"A": 1, "B": 1, None: 0}
    cov = {r.provincename: (r.events, r.located, r.resolved)
           for r in G.area_cell_coverage(log, cells).collect()}
    assert cov == {"P": (2, 1, 1), "Q": (1, 1, 0)}
    assert G.unresolved_geo_cells(log, cells).count() == 0


@pytest.mark.parametrize("name", ["poi_rows", "poi_count_report", "poi_type_by_area",
                                  "response_area_report", "response_business_areas",
                                  "event_geo_cells", "event_business_areas",
                                  "unresolved_geo_cells", "area_cell_coverage",
                                  "business_area_funnel", "business_area_tags",
                                  "profiles_with_area_tags", "area_table_refresh"])
def test_runs_on_tables(spark, sf001, name):
    assert getattr(P, name)(spark, sf001).count() > 0


def test_refresh_matches_sql(spark, sf001):
    from bidlens.plans.statements import load_sql
    from tests.helpers import assert_same_rows, duckdb_rows
    got = P.area_table_refresh(spark, sf001).collect()
    assert_same_rows(got, duckdb_rows(sf001, load_sql("area_table_refresh")))


def test_reply_json_lines_reader(spark, scratch):
    from bidlens.sources.tables import read_geo_reply_lines
    path = scratch + "/replies"
    spark.createDataFrame([(b,) for b in BODIES], "value string").coalesce(1).write.text(path)
    counts = {(x.kind, x.name): x.ct
              for x in RP.poi_count_report(read_geo_reply_lines(spark, path)).collect()}
    assert counts[("type", "food")] == 2 and counts[("area", "X")] == 1
