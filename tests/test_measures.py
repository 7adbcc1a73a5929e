"""Graph measures, places, audiences, paths and patterns against brute force."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidlens.operators import expansion
from bidlens.operators import link_measures as LM
from bidlens.operators import patterns
from bidlens.operators.audience import seconds_of
from bidlens.operators.carryover import audience_carryover, daily_audiences
from bidlens.operators.expansion import audience_expansion
from bidlens.operators.identity import identified_events
from bidlens.operators.lookups import app_dictionary_entries, resolve_app_name
from bidlens.operators.nearby import nearby_replies
from bidlens.operators.paths import slot_removal_effect
from bidlens.operators.tags import event_tags
from bidlens.plans import audience, graph
from bidlens.sources.tables import (read_ad_log, read_app_dictionary_lines, read_edges, read_stop_words,
                                    read_vertices, table_path)
from tests.test_audience import event, log_of


def graph_of(spark, edges, alone=()):
    return (spark.createDataFrame([(i,) for i in alone], "id bigint"), spark.createDataFrame(edges, "src bigint, dst bigint"))


def neighbours_of(vertices, edges):
    near = {r.id: set() for r in vertices.collect()}
    for a, b in edges.collect():
        near.setdefault(a, set()), near.setdefault(b, set())
        if a != b:
            near[a].add(b), near[b].add(a)
    return near


@pytest.fixture(scope="module")
def hub_graph(spark):
    rng = random.Random(5)
    edges = [(0, i) for i in range(1, 200)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(300)]
    edges += [(i, i + 1) for i in range(300, 340)] + [(400, 400), (5, 0), (0, 5)]
    return graph_of(spark, edges, [1, 2, 500, 501])


def test_ranks_match_a_dense_solution(hub_graph):
    near = neighbours_of(*hub_graph)
    ids = sorted(near)
    matrix = np.zeros((len(ids), len(ids)))
    for j, i in enumerate(ids):
        for k in near[i] or ids:
            matrix[ids.index(k), j] = 1 / len(near[i] or ids)
    dense = np.linalg.solve(np.eye(len(ids)) - 0.85 * matrix, np.full(len(ids), 0.15 / len(ids)))
    got = {r.id: r["rank"] for r in LM.link_rank(*hub_graph).collect()}
    assert sorted(got) == ids and math.isclose(sum(got.values()), 1, rel_tol=1e-12)
    assert max(abs(got[i] / x - 1) for i, x in zip(ids, dense)) < 1e-3


def test_unfinished_ranks_are_an_error(spark, hub_graph):
    with pytest.raises(RuntimeError):
        LM.link_rank(*hub_graph, max_rounds=3)
    assert sorted(map(tuple, LM.link_rank(*graph_of(spark, [(1, 1)], [2])).collect())) == [(1, 0.5), (2, 0.5)]
    assert LM.link_rank(*graph_of(spark, [])).count() == 0


def test_triangles_match_brute_force(spark, sf001, hub_graph):
    for tables in (hub_graph, (read_vertices(spark, table_path(sf001, "link_vertices")), read_edges(spark, table_path(sf001, "link_edges")))):
        near = neighbours_of(*tables)
        want = {i: (len(n), sum(len(near[k] & n) for k in n) // 2) for i, n in near.items()}
        assert {r.id: (r.neighbours, r.triangles) for r in LM.link_triangles(*tables).collect()} == want


def test_ranks_of_the_link_graph_sum_to_one(spark, sf001):
    ranks = graph.link_rank(spark, sf001)
    assert math.isclose(ranks.agg(F.sum("rank")).first()[0], 1, rel_tol=1e-9)


def metres(a, b):
    (p, l), (q, m) = (map(math.radians, x) for x in (a, b))
    x, y = ((math.cos(t) * math.cos(u), math.cos(t) * math.sin(u), math.sin(t)) for t, u in ((p, l), (q, m)))
    return 2 * 6371000 * math.asin(min(1, math.dist(x, y) / 2))


def test_nearby_replies_across_cells_poles_and_date_line(spark):
    rng = random.Random(3)
    spots = [(0, 0), (48.1, 11.5), (-33.9, 179.9999), (60, -180), (89.9995, 10), (-89.999, 0), (90, 180), (89.93, 5)]
    near = [(p + rng.uniform(-0.006, 0.006), m + rng.uniform(-0.012, 0.012) / max(math.cos(math.radians(p)), 1e-4))
            for p, m in spots for _ in range(40)]
    near = [(max(-90, min(90, p)), (m + 180) % 360 - 180) for p, m in near] + [(0.0, 180.0), (60, 180)]
    points = [(str(round(p, 6)), str(round(m, 6))) for p, m in near]
    log = log_of(spark, [event("", "01 10:00:00", lat=p, long=m) for p, m in points[::2] + [("NaN", "1"), ("91", "0"), (None, "x")]])
    replies = spark.createDataFrame([(i, p, m, "no reply") for i, (p, m) in enumerate(points + [("NaN", "0")])],
                                    "reply_id bigint, lat string, long string, body string")
    want = {}
    height, width = 180 / 2 ** 15, 360 / 2 ** 15
    for p, m in {(min(math.floor((float(p) + 90) / height), 2 ** 15 - 1), min(math.floor((float(m) + 180) / width), 2 ** 15 - 1))
                 for p, m in points[::2] + [("0", "0")]}:
        for i, (q, n) in enumerate(points):
            d = metres(((p + 0.5) * height - 90, (m + 0.5) * width - 180), (float(q), float(n)))
            if d <= 500:
                want[round(p), round(m), i] = d
    got = nearby_replies(log, replies).collect()
    assert len(got) == len(want) == len({(r.geohash, r.reply_id) for r in got}) > 100
    assert np.allclose(sorted(r.distance_m for r in got), sorted(want.values()), atol=1e-3)
    assert Counter(r.reply_id for r in got) == Counter(i for *_, i in want)


def test_carried_over_audiences_are_within_their_error(spark, scratch):
    shown = {"requestmode": 2}
    users = spark.range(60000).select(F.col("id").cast("string").alias("imei"), F.when(F.col("id") % 3 == 0, "2026-02-28 10:00:00")
                                      .when(F.col("id") % 3 == 1, "2026-03-01 10:00:00").alias("requestdate"))
    both = users.where("requestdate is null").select("imei", F.explode(F.array(F.lit("2026-02-28 23:00:00"), F.lit("2026-03-01 00:00:00"))).alias("requestdate"))
    few = log_of(spark, [event(u, t, **shown, advertisersid=None) for u, t in
                         [("a", "05 01:00:00"), ("a", "06 01:00:00"), ("b", "06 01:00:00"), ("a", "08 01:00:00"), ("c", "06 99:00:00")]])
    big = few.limit(1).drop("imei", "requestdate", "advertisersid").crossJoin(F.broadcast(users.dropna().unionByName(both))) \
        .withColumn("advertisersid", F.lit(7)).select(*few.columns)
    daily_audiences(big.unionByName(few)).write.parquet(scratch + "/audiences")
    got = {(r.advertisersid, r.day): (r.both_days, r.either_day) for r in audience_carryover(spark.read.parquet(scratch + "/audiences")).collect()}
    assert got.pop((None, "2026-03-05")) == (1, 2) and set(got) == {(7, "2026-02-28")}
    assert abs(got[7, "2026-02-28"][0] - 20000) < 3000 and abs(got[7, "2026-02-28"][1] - 60000) < 3000


def test_removal_effect_by_hand(spark):
    shown, click = {"requestmode": 2}, {"requestmode": 3}
    rows = [event("a", "01 10:00:00", **shown, adspacetype=1), event("a", "01 10:00:00", **click), event("a", "01 12:00:00", **shown),
            event("b", "01 10:00:00", **shown, adspacetype=1), event("b", "02 10:00:00", **shown, adspacetype=2), event("b", "03 10:00:00", **click),
            event("c", "01 10:00:00", **shown, adspacetype=2)]
    # From start: to 1 twice, to 2 and to the unnamed type once each; 1 leads to a click or to 2, 2 to a click or none.
    chance = 2 / 4 * (1 / 2 + 1 / 2 * 1 / 2) + 1 / 4 * 1 / 2
    without = {1: 1 / 4 * 1 / 2, 2: 2 / 4 * 1 / 2, None: chance}
    got = {r.adspacetype: (r.removal_effect, r.lost_clicks) for r in slot_removal_effect(log_of(spark, rows)).collect()}
    assert set(got) == set(without)
    for slot, p in without.items():
        assert np.allclose(got[slot], (1 - p / chance, 2 * (1 - p / chance)))
    none = slot_removal_effect(log_of(spark, rows[-1:])).collect()
    assert [tuple(r) for r in none] == [(2, None, None)]


def test_removal_effect_of_the_log(spark, sf001):
    log = read_ad_log(spark, table_path(sf001, "ad_log"))
    events = identified_events(log).withColumn("at", seconds_of(F.col("requestdate"))) \
        .where("user_id is not null and at is not null and iseffective = 1 and requestmode in (2, 3)")
    users = defaultdict(list)
    for r in events.select("user_id", "at", "requestmode", "adspacetype").collect():
        slot = r.adspacetype if r.requestmode == 2 else None
        users[r.user_id].append((r.at, r.requestmode, slot is not None, slot or 0, slot))
    steps = Counter()
    for own in users.values():
        state = "start"
        for _, mode, _, _, slot in sorted(own, key=lambda e: e[:4]):
            after = "click" if mode == 3 else slot
            steps[state, after] += 1
            state = "start" if mode == 3 else slot
        if state != "start":
            steps[state, "none"] += 1
    leaving = Counter()
    for (a, _), n in steps.items():
        leaving[a] += n

    def chance(removed="nothing"):
        p = dict.fromkeys(leaving, 0.0)
        for _ in range(500):
            p = {a: sum(n / leaving[a] * (1 if b == "click" else 0 if b in ("none", removed) else p[b])
                        for (x, b), n in steps.items() if x == a) for a in p}
        return p["start"]

    got = {r.adspacetype: r for r in audience.slot_removal_effect(spark, sf001).collect()}
    assert set(got) == set(leaving) - {"start"}
    clicks = sum(n for (_, b), n in steps.items() if b == "click")
    for slot, r in got.items():
        effect = 1 - chance(slot) / chance()
        assert math.isclose(r.removal_effect, effect, abs_tol=1e-9) and math.isclose(r.lost_clicks, effect * clicks, abs_tol=1e-5)


def test_keyword_rules_match_brute_force(spark, sf0001):
    log, stop = read_ad_log(spark, table_path(sf0001, "ad_log")), read_stop_words(spark, table_path(sf0001, "stop_words"))
    kept = event_tags(log.select(*(F.lit("").alias(c) if c == "appname" else c for c in log.columns)),
                      spark.createDataFrame([], "appid string, appname string, line_no bigint"), stop, keyword_prefix="\0")
    sessions = defaultdict(set)
    for r in kept.where(F.col("tag").startswith("\0")).collect():
        sessions[r.sessionid].add(r.tag[1:])
    n = len(sessions)
    least = max(5, 0.005 * n)
    frequent, size = {}, 1
    level = {frozenset([w]) for s in sessions.values() for w in s}
    while level:
        counts = {s: sum(s <= own for own in sessions.values()) for s in level}
        found = {s: c for s, c in counts.items() if c >= least}
        frequent |= found
        size += 1
        level = {a | b for a, b in itertools.combinations(found, 2) if len(a | b) == size}
    want = {(tuple(sorted(s - {w})), w): (c, c / frequent[s - {w}], c / frequent[s - {w}] * n / frequent[frozenset([w])])
            for s, c in frequent.items() if len(s) > 1 for w in s}
    got = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift) for r in patterns.keyword_rules(log, stop).collect()}
    assert want and got.keys() == want.keys()
    assert all(np.allclose(got[k], want[k]) for k in want)


def test_app_sequences_match_brute_force(spark, sf0001):
    log = read_ad_log(spark, table_path(sf0001, "ad_log"))
    entries = app_dictionary_entries(read_app_dictionary_lines(spark, table_path(sf0001, "app_dictionary")))
    events = resolve_app_name(identified_events(log), entries, "app").withColumn("at", seconds_of(F.col("requestdate")))
    users = defaultdict(set)
    for r in events.where("user_id is not null and app is not null and at is not null").select("user_id", "at", "app").collect():
        users[r.user_id].add((r["at"], r.app))
    least = max(5, 0.01 * len(users))

    def follows(own, apps):
        last = -math.inf
        for app in apps:
            last = min((t for t, a in own if a == app and t > last), default=None)
            if last is None:
                return False
        return True

    apps = [a for a, n in Counter(a for own in users.values() for a in {a for _, a in own}).items() if n >= least]
    level, want = [(a,) for a in apps], {}
    while level:
        level = [(*s, a) for s in level for a in apps]
        counts = {s: sum(follows(own, s) for own in users.values()) for s in level}
        level = [s for s in level if counts[s] >= least]
        want |= {s: counts[s] for s in level}
    got = {tuple(r.apps): r.users for r in patterns.app_sequences(log, entries).collect()}
    assert want and got == want


def most_alike(weights, clicks):
    """Cosine of every user with every advertiser's clickers, by the definition."""
    users = {u for u, _, _ in weights}
    held = Counter(t for _, t, _ in weights if t is not None)
    profiles = {u: {} for u in users}
    for u, t, w in weights:
        if t is not None:
            profiles[u][t] = w * math.log(len(users) / held[t])
    want = {}
    for a in {a for _, a in clicks}:
        model = Counter()
        for u in {u for u, b in clicks if b == a}:
            model.update(profiles.get(u, {}))
        for u in users - {u for u, b in clicks if b == a}:
            dot = sum(v * model[t] for t, v in profiles[u].items())
            if dot > 0:
                want[a, u] = dot / math.hypot(*profiles[u].values()) / math.hypot(*model.values())
    return want


@pytest.mark.parametrize("listed, at_once", [(5, 1_000_000), (7, 150), (10_000, 400)])
def test_expanded_audiences_match_brute_force(spark, listed, at_once):
    rng = random.Random(8)
    weights = [(f"IM: {u}", t, rng.randint(1, 9)) for u in range(120)
               for t in ["all", None, *{f"t{int(rng.expovariate(0.2))}" for _ in range(rng.randint(0, 9))}]]
    clicks = [(rng.randrange(130), rng.randrange(9)) for _ in range(60)]
    log = log_of(spark, [event(str(u), "01 10:00:00", requestmode=3, advertisersid=a) for u, a in clicks + clicks[:9]]
                 + [event("1", "01 10:00:00", requestmode=3, advertisersid=None), event("2", "01 10:00:00", requestmode=2, advertisersid=77),
                    event("3", "01 10:00:00", requestmode=3, advertisersid=78, iseffective=0), event("", "01 10:00:00", requestmode=3)])
    table = spark.createDataFrame(weights, "user_id string, tag string, weight bigint")
    want = most_alike(weights, [(f"IM: {u}", a) for u, a in clicks])
    got = {(r.advertisersid, r.user_id): r.similarity for r in audience_expansion(log, table, listed, at_once).collect()}
    for a in {a for a, _ in want}:
        scores = sorted((s for (b, _), s in want.items() if b == a), reverse=True)[:listed]
        assert np.allclose(sorted((s for (b, _), s in got.items() if b == a), reverse=True), scores, atol=1e-9)
    assert all(math.isclose(s, want[pair], abs_tol=1e-9) for pair, s in got.items())
    assert {a for a, _ in got} == {a for a, _ in want}


def test_no_clicks_expand_no_audience(spark):
    table = spark.createDataFrame([("IM: a", "x", 1)], "user_id string, tag string, weight bigint")
    assert audience_expansion(log_of(spark, [event("a", "01 10:00:00")]), table).count() == 0
    assert audience_expansion(log_of(spark, [event("a", "01 10:00:00")]).limit(0), table.limit(0)).count() == 0


def test_larger_audiences_are_not_sent_more_often():
    """Each user is sent once per piece of the models, and each model once per piece of the users."""
    small, large = (expansion._pieces(n, expansion.ENTRIES_AT_ONCE) for n in (1_000_000, 10_000_000))
    assert 1 < small == large
