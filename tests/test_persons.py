"""Persons from device ids: shared placeholder ids, merged profiles, stored history."""

from collections import defaultdict

from bidlens.functions.schema import LOG_SCHEMA
from bidlens.operators.persons import persons
from bidlens.plans import persons as plans
from bidlens.plans import profiles


def persons_by_hand(id_lists):
    """Device id -> person key, by plain union of the ids that are not shared."""
    partners = defaultdict(set)
    for ids in id_lists:
        for a in ids:
            for b in ids:
                if a != b:
                    partners[a, b.split(":")[0]].add(b)
    shared = {a for (a, _), others in partners.items() if len(others) > 5}
    group = {i: {i} for ids in id_lists for i in ids}
    for ids in id_lists:
        own = [i for i in ids if i not in shared]
        for other in own[1:]:
            if group[own[0]] is not group[other]:
                merged = group[own[0]] | group[other]
                for i in merged:
                    group[i] = merged
    return {i: min(members) for i, members in group.items()}, shared


def log_of(spark, events):
    rows = [tuple(e.get(f.name) for f in LOG_SCHEMA.fields) for e in events]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_a_placeholder_id_links_nobody(spark):
    events = [{"imei": "000", "mac": f"m{i}", "idfa": f"i{i}"} for i in range(6)]
    events += [{"mac": "m1", "androidid": "a1"}, {"imei": "000"}, {"imei": "111", "mac": "m1"}, {"imei": " "}, {}]
    devices, sets = persons(log_of(spark, events))
    got = {r.device_id: r.person_key for r in devices.collect()}
    assert got["IM: 000"] == "IM: 000"
    assert got["MC: m1"] == got["ID: i1"] == got["AD: a1"] == got["IM: 111"] == "AD: a1"
    assert got["MC: m2"] == got["ID: i2"] == "ID: i2"
    keys = sorted(r.person_key for r in sets.collect())
    assert keys == sorted(["ID: i0", "AD: a1", "ID: i2", "ID: i3", "ID: i4", "ID: i5", "AD: a1", "IM: 000", "AD: a1"])


def test_persons_of_the_log_match_a_plain_union(spark, sf001):
    log = profiles._log(spark, sf001)
    lists = [r.user_ids for r in profiles.event_all_user_ids(spark, sf001).collect() if r.user_ids]
    expected, shared = persons_by_hand(lists)
    assert shared
    assert {r.device_id: r.person_key for r in persons(log)[0].collect()} == expected


def test_person_profiles_keep_every_tag_and_all_history(spark, sf001):
    got = plans.person_profile_run(spark, sf001).collect()
    assert len({(r.person_key, r.tag) for r in got}) == len(got)
    expected, shared = persons_by_hand(
        [r.user_ids for r in profiles.event_all_user_ids(spark, sf001).collect() if r.user_ids])
    owners = {}
    for row in profiles.event_all_user_ids(spark, sf001).collect():
        if row.user_ids:
            first = next((i for i in row.user_ids if i not in shared), row.user_ids[0])
            owners.setdefault((row.sessionid, row.user_ids[0]), set()).add(expected[first])
    weights = defaultdict(lambda: [0, 0])
    unclear = set()
    for t in profiles.event_tags(spark, sf001).collect():
        keys = owners[t.sessionid, t.user_id]
        if len(keys) > 1:
            unclear |= {(k, t.tag) for k in keys}
        weights[min(keys), t.tag][0] += 1
    for t in profiles.PR.parse_profiles(profiles.read_store(spark, f"{sf001}/profile_store.parquet")).collect():
        if t.day < "20260301":
            weights[expected.get(t.user_id, t.user_id), t.tag][1] += t.n or 0
    found = {(r.person_key, r.tag): [r.log_weight, r.past_weight] for r in got}
    assert sum(w for w, _ in found.values()) == sum(w for w, _ in weights.values())
    assert {k: v for k, v in found.items() if k not in unclear} == {k: v for k, v in weights.items() if k not in unclear}


def test_a_repeated_run_replaces_the_day(spark, sf0001, scratch):
    paths = [f"{sf0001}/{t}.parquet" for t in ("ad_log", "app_dictionary", "stop_words", "profile_store")]
    runs = [sorted(map(str, plans.person_profile_job(
        spark, *paths, f"{scratch}/persons", f"{scratch}/profiles", "20260301").collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    assert spark.read.parquet(f"{scratch}/persons").groupBy("device_id").count().where("count > 1").isEmpty()
