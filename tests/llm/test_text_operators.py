"""The text operators against brute force, exact round trips and held-out texts.

All texts, labels, addresses and numbers are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidlens.llm import (bpe, decontaminate, language, modelling, neardup, neighbours, private,
                         sharding, tokenfiles, toxicity)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id bigint, text string"
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "no id here at all"),
       (5, "é" * 3000), (6, "word " * 4000), (7, "😀 中文 naïve　x"), (8, "x" * 20000)]


def words(rng, n, syllables=("ka", "lo", "mi", "ter", "un", "vas", "ro", "pel")):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    rude = ["blorgface", "snivelwort", "grumbag"]
    rows = []
    for i in range(600):
        text = words(rng, rng.randint(20, 60)).split()
        if i % 3 == 0:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), rng.choice(rude))
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, DOCS + ", toxic int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    got = toxicity.toxicity_scores(docs.withColumn("toxicity", F.lit("old")), model).where("doc_id >= 400").collect()
    assert np.mean([(r.toxicity >= 0.7) == bool(r.toxic) for r in got]) > 0.95


def test_few_toxic_labels_still_reach_the_cut(spark):
    rng = random.Random(4)
    rude = ["blorgface", "snivelwort", "grumbag"]
    rows = []
    for i in range(600):
        text = words(rng, 40).split()
        if i % 12 == 0:
            text[::8] = [rng.choice(rude) for _ in text[::8]]
        rows.append((i, " ".join(text), int(i % 12 == 0)))
    docs = spark.createDataFrame(rows, DOCS + ", toxic int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 300").select("doc_id", "toxic"))
    got = toxicity.toxicity_scores(docs, model).where("doc_id >= 300").collect()
    caught = [r.toxicity >= 0.7 for r in got if r.toxic]
    alarms = [r.toxicity >= 0.7 for r in got if not r.toxic]
    assert np.mean(caught) >= 0.9 and np.mean(alarms) <= 0.02


def test_parting_lies_between_both_kinds_of_text():
    assert toxicity._parting(np.array([-3.0, -2.0, 1.0, 2.0]), np.array([0.0, 0.0, 1.0, 1.0])) == -0.5
    many = np.concatenate([np.arange(100.0), [99.5, 200.0]])  # one toxic text lies among the others
    assert 99.5 <= toxicity._parting(many, np.concatenate([np.zeros(100), [0.0, 1.0]])) <= 200


def test_toxicity_without_labels_or_texts(odd, empty, spark):
    model = toxicity.fit_toxicity(odd, spark.createDataFrame([(1, None)], "doc_id bigint, toxic int"))
    assert {round(r.toxicity, 3) for r in toxicity.toxicity_scores(odd, model).collect()} == {0.5}
    assert toxicity.toxicity_scores(empty, model).count() == 0


def test_languages_on_held_out_texts(spark, odd, empty):
    rng = random.Random(2)
    sounds = {"aa": ("ka", "lo", "mi"), "bb": ("str", "ich", "eng"), "cc": ("eau", "oux", "ier")}
    rows = [(i, words(rng, 12, sounds[k]), k) for i in range(300) for k in [sorted(sounds)[i % 3]]]
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    model = language.fit_languages(docs.where("doc_id < 200"))
    got = language.identify_languages(docs, model).where("doc_id >= 200").collect()
    assert np.mean([r.lang_pred == r.lang and not r.lang_rejected for r in got]) > 0.97
    by_id = {r.doc_id: r for r in language.identify_languages(odd, model).collect()}
    assert all(by_id[i].lang_pred == "und" and by_id[i].lang_rejected and by_id[i].lang_score == 0 for i in (1, 2, 3))
    nothing = language.fit_languages(empty.withColumn("lang", F.lit("aa")))
    assert {r.lang_pred for r in language.identify_languages(odd, nothing).collect()} == {"und"}


def test_bpe_equals_the_tokenizers_library(spark, odd, empty):
    rng = random.Random(3)
    pool = ["a", "B", "é", "'s", "'t", "'re", "'ll", "'", "''", " ", "  ", "\n", "\t", "1", "٣", "!", "...", "中",
            "😀", "<|endoftext|>", "<|endoftext", " ", "aaaa", "̀", "\x00", "\x85", "Ᲊ", " '", " 's"]
    rows = ODD + [(100 + i, "".join(rng.choices(pool, k=rng.randint(0, 30)))) for i in range(1500)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("ids", F.lit("old"))
    library = Tokenizer.from_file(VOCABULARY)
    for lexicon in (0, 300):
        for r in bpe.encode_documents(docs, VOCABULARY, lexicon_words=lexicon).collect():
            expected = library.encode(r.text or "", add_special_tokens=False).ids
            assert np.frombuffer(r.ids, "<u4").tolist() == expected and r.n_tokens == len(expected)
            assert r.decoded == library.decode(expected, skip_special_tokens=False)
    assert bpe.encode_documents(empty, VOCABULARY).count() == 0


def test_lexicon_shares_endings():
    found = sorted({a + b for a in (b"walk", b"talk", b"jump") for b in (b"", b"s", b"ed", b"ing")})
    lexicon = bpe.compile_lexicon(found)
    data = np.frombuffer(b"".join(found) + b"walkin", np.uint8)
    ends = np.cumsum([0, *map(len, found), 6])
    assert bpe.look_up(data, ends[:-1], np.diff(ends), lexicon).tolist() == [*range(len(found)), -1]
    assert len(lexicon["edges"]) < 20


def brute_prints(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    parts = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(parts[i:i + 4]) for i in range(max(1, len(parts) - 3))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, empty):
    rng = random.Random(4)
    rows = list(ODD)
    for i in range(60):
        base = words(rng, 150).split()
        for j in range(rng.randint(1, 5)):
            own = list(base)
            for _ in range(j):
                own[rng.randrange(len(own))] = "changed"
            rows.append((1000 - i * 10 - j, " ".join(own)))
    docs = spark.createDataFrame(rows, DOCS).withColumn("fingerprint", F.lit("old"))
    got = neardup.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = [(i, brute_prints(t)) for i, t in rows]
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                if group[a] != group[b] and (prints[a][1] ^ prints[b][1]).bit_count() <= 4:
                    low, high = sorted((group[a], group[b]))
                    group = [low if g == high else g for g in group]
                    changed = True
    least = {g: min((i for (i, _), h in zip(prints, group) if h == g and i is not None), default=None) for g in set(group)}
    expected = sorted((str(i), p, str(least[g])) for (i, p), g in zip(prints, group))
    assert sorted((str(r.doc_id), r.fingerprint % (1 << 64), str(r.component_id)) for r in got) == expected
    assert neardup.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("distance", [1, 3, 4, 8])
def test_pigeonring_loses_no_link(spark, distance):
    rng = random.Random(distance)
    pairs = []
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(1, distance)):
            b ^= 1 << bit
        pairs.append((a, b))

    def signed(x):
        return x - (1 << 64) if x >> 63 else x

    prints = spark.createDataFrame([(signed(x),) for p in pairs for x in p], "fingerprint bigint")
    links = prints.mapInArrow(neardup._chain_keys(distance), "key bigint, fingerprint bigint") \
        .repartition("key").sortWithinPartitions("key").mapInArrow(neardup._links(distance), "src bigint, dst bigint")
    found = {frozenset((r.src, r.dst)) for r in links.collect()}
    assert all(frozenset(map(signed, p)) in found for p in pairs)


def test_fewest_edits_equals_dynamic_programming():
    rng = random.Random(5)
    for _ in range(500):
        item = [rng.randrange(4) for _ in range(rng.randint(1, 9))]
        text = [rng.randrange(4) for _ in range(rng.randint(0, 12))]
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontaminate.fewest_edits(np.array(item), np.array(text))[0] == min(row)


def test_benchmark_items_are_found_when_changed(spark, odd, empty):
    rng = random.Random(6)
    items = [(i, words(rng, rng.randint(15, 50))) for i in range(60)] + [(97, None), (98, ""), (99, "short one")]
    rows = []
    for i in range(200):
        own = items[i % 60][1].split()
        for _ in range(len(own) // 8 if i % 2 else 0):
            own[rng.randrange(len(own))] = "zzz"
        rows.append((i, f"{words(rng, 80)} {' '.join(own).upper()}, {words(rng, 80)}"))
    rows += [(i, words(rng, 200)) for i in range(1000, 1100)]
    known = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_items(spark.createDataFrame(rows, DOCS), known).collect()}
    expected = {(i, i % 60) for i in range(200)}
    assert found <= expected and {p for p in expected if p[0] % 2 == 0} <= found
    assert len(found) > 0.97 * len(expected)
    assert decontaminate.find_items(odd, known).count() == 0
    assert decontaminate.find_items(empty, known).count() == decontaminate.find_items(odd, known.limit(0)).count() == 0


def test_benchmark_items_cut_or_changed_at_both_ends_are_found(spark):
    rng = random.Random(16)
    items = [(i, words(rng, rng.randint(15, 59))) for i in range(60)]
    rows = []
    for i, text in items:
        own = text.split()
        edits = len(own) // 5
        head, tail = edits // 2, edits - edits // 2
        middle = own[head:len(own) - tail]
        rows.append((i, f"{words(rng, 80)} {' '.join(middle)} {words(rng, 80)}"))
        rows.append((100 + i, " ".join(["zzz"] * head + middle + ["zzz"] * tail)))
        rows.append((200 + i, " ".join(middle)))
    found = decontaminate.find_items(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i % 100) for i, _ in rows}


def test_benchmark_items_match_an_exhaustive_search_at_the_edit_limit(spark):
    rng = random.Random(17)
    items = [(i, words(rng, rng.randint(3, 59))) for i in range(80)]
    rows = []
    for i in range(240):
        own = items[i % 80][1].split()
        for _ in range(len(own) // 5 + (i % 5 == 0)):
            at = rng.randrange(len(own))
            own[at:at + rng.randint(0, 1)] = rng.choice([[], ["zzz"], [words(rng, 1)]])
        rows.append((i, f"{words(rng, 40)} {' '.join(own)} {words(rng, 40)}"))

    def fewest(item, text):
        row = np.zeros(len(text) + 1, int)
        for n, word in enumerate(item, 1):
            last, row = row, np.full(len(text) + 1, n)
            for j, other in enumerate(text, 1):
                row[j] = min(last[j - 1] + (word != other), last[j] + 1, row[j - 1] + 1)
        return row.min()

    found = {(r.doc_id, r.item_id): r.edits for r in decontaminate.find_items(
        spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    for i, text in rows:
        for item in {i % 80, (i + 1) % 80}:
            own = items[item][1].split()
            edits = fewest(own, text.split())
            assert found.get((i, item)) == (edits if edits <= len(own) // 5 else None)


def test_personal_data_spans(spark, empty):
    text = "😀 a.b@c.de_x@y.z.org 1.2.3.4.5.6.7.8 300.1.1.1 or 4111 1111 1111 1111, +1 (555) 010-9999 or 12345678901234"
    rows = ODD + [(20, text), (21, "9" * 50000 + "a@b"), (22, "a" * 50000)]
    got = {r.doc_id: r for r in private.find_personal_data(
        spark.createDataFrame(rows, DOCS).withColumn("spans", F.lit("old"))).collect()}
    assert [(s.kind, s.value) for s in got[20].base_spans] == [
        ("email", "a.b@c.de"), ("email", "_x@y.z.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert all(text[s.start:s.end] == s.value for s in got[20].base_spans)
    assert not got[1].spans and not got[21].spans and not got[22].spans
    assert private.find_personal_data(empty).count() == 0


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_equals_plain_patterns_on_random_texts(spark):
    def digits(value):
        return re.sub("[^0-9]", "", value)

    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    }
    # Random pieces made up for the test; they belong to nobody.
    rng = random.Random(12)
    pieces = [*"0123456789.-+@ ()%_aZ", "😀", "é", "٣", "\n", "1.2.3.4", "007.255.256", "a@b.c", "4111 1111 1111 1111", "+1 (555) 010-",
              "00000000000000", "@x-.y", "+49 30 123456"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(4000)]
    seen = set()
    for r in private.find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect():
        want = [(m.start(), at, m.end(), kind) for at, (kind, (pattern, valid)) in enumerate(plain.items())
                for m in re.finditer(pattern, texts[r.doc_id]) if valid(m.group())]
        assert [(s.start, s.end, s.kind) for s in r.base_spans] == [(a, b, kind) for a, _, b, kind in sorted(want)], texts[r.doc_id]
        seen |= {kind for *_, kind in want}
    assert seen == set(plain)


def test_terms_that_give_an_entity_away_are_masked(spark):
    rng = random.Random(7)
    rows = [(i, words(rng, 40)) for i in range(300)]
    rows += [(500 + i, f"{words(rng, 9)} Zanzibert jo@mail.example.com {words(rng, 9)}") for i in range(6)]
    found = private.find_personal_data(spark.createDataFrame(rows, DOCS))
    got = found.withColumn("safe", private.masked(F.col("text"), F.col("spans"))).collect()
    for r in got:
        terms = {s.value.lower() for s in r.spans if s.kind == "term"}
        assert terms == ({"zanzibert"} if r.doc_id >= 500 else set())
        assert ("[TERM] [EMAIL]" in r.safe) == (r.doc_id >= 500)


def test_shards_are_even_stable_and_gapless(spark, empty):
    rows = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("old").alias("slot"))
    rows = rows.unionByName(rows.where("doc_id < 10")).unionByName(rows.limit(1).withColumn("doc_id", F.lit(None)))
    got = sharding.assign_shards(rows, "doc_id", 9, rows_per_group=100).collect()
    grown = {(r.doc_id, r.shard) for r in sharding.assign_shards(rows, "doc_id", 10).collect()}
    sizes = np.bincount([r.shard for r in got])
    assert len(sizes) == 9 and sizes.min() > 0.9 * len(got) / 9
    for shard in range(9):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sizes[shard]))
    assert all(r.grown_shard in (r.shard, 9) for r in got) and {(r.doc_id, r.grown_shard) for r in got} == grown
    assert sharding.assign_shards(empty, "doc_id", 3).count() == 0


def test_likelihood(spark, odd, empty):
    rng = random.Random(8)
    rows = ODD + [(100 + i, words(rng, 50)) for i in range(100)]
    docs = spark.createDataFrame(rows, DOCS).withColumns({c: F.lit("old") for c in ("Score", "n_known", "_row", "lang")})
    got = modelling.score_texts(docs, F.col("doc_id") % 7 != 2).collect()
    assert len(got) == len(rows) and set(got[0].asDict()) == {"doc_id", "lang", *modelling.RESULTS}

    def split(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = {}
    for i, t in rows:
        if i is not None and i % 7 != 2:
            for w in [*split(t), None]:
                counts[w] = counts.get(w, 0) + 1
    total, kinds = sum(counts.values()), len(counts)
    expected = sorted((len(split(t)) + 1, sum(w in counts for w in [*split(t), None]),
                       sum(np.log10((counts.get(w, 0) + 1) / (total + kinds + 1)) for w in [*split(t), None])) for _, t in rows)
    for r, e in zip(sorted((r.n_tokens, r.n_known, r.base_score) for r in got), expected):
        assert r[:2] == e[:2] and abs(r[2] - e[2]) < 1e-6 * (1 + abs(e[2]))
    assert all(r.score < 0 for r in got) and np.mean([r.bits_per_byte for r in got if r.doc_id and r.doc_id >= 100]) < 3.5
    assert modelling.score_texts(empty, F.lit(True)).count() == 0
    unseen = modelling.score_texts(odd, F.lit(False)).where("doc_id = 4").first()
    assert round(unseen.bits_per_byte, 3) == 8


def test_context_tree_is_a_distribution():
    cells = np.zeros(modelling.CELLS, np.int64)
    cells[np.random.default_rng(1).integers(0, modelling.CELLS, 5000)] = 7
    table = 10 ** modelling.context_tree(cells).reshape(-1, 256).astype(float)
    assert np.allclose(table.sum(axis=1), 1, atol=1e-4)


def test_predictions_after_long_contexts_are_a_distribution():
    rng = np.random.default_rng(2)
    grams = np.unique(rng.integers(97, 100, (3000, modelling.REACH + 1)) @ (1 << 8 * np.arange(modelling.REACH + 1)))
    for context in [*(grams[:20] >> 8), 0, grams[0] >> 8 ^ 1]:
        wanted = (context << 8) + np.arange(256)
        chances = modelling.gram_chances(grams, np.full(len(grams), 3), wanted, np.full(256, 1 / 256))
        assert np.isclose((10 ** chances).sum(), 1, atol=1e-4)


@pytest.mark.parametrize("common", [1 << 22, 50])
def test_long_contexts_of_real_bytes_count(spark, monkeypatch, common):
    monkeypatch.setattr(modelling, "COMMON_GRAMS", common)
    # Made-up texts: what follows depends on a digit, an accent or a letter several bytes back.
    pairs = [("7-- ", "x"), ("8-- ", "y"), ("é ", "x"), ("è ", "y"), ("kabbb", "x"), ("labbb", "y")]
    rows = [(i, a + b) for i, (a, b) in enumerate(pairs * 40)]
    rows += [(1000 + i, a + b) for i, (a, b) in enumerate(pairs)]
    rows += [(2000 + i, a + ("y" if b == "x" else "x")) for i, (a, b) in enumerate(pairs)]
    got = {r.doc_id: r.score for r in modelling.score_texts(
        spark.createDataFrame(rows, DOCS), F.col("doc_id") < 1000).collect()}
    assert len(got) == len(rows)
    assert all(got[1000 + i] > got[2000 + i] + 1 for i in range(len(pairs)))


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[500:900] = vectors[500]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9000, None), (9010, [0.0] * 16), (9020, [float("nan")] * 16), (9030, [1.0]), (None, [1.0] * 16), (7, rows[7][1])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=10).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    exact, hits = vectors.astype(np.float64), 0
    assert sorted(got) == list(range(0, 3000, 50))
    for q, found in got.items():
        found.sort()
        assert [f[0] for f in found] == list(range(1, 11)) and q not in [f[1] for f in found]
        scores = exact @ exact[q]
        best = [i for i in sorted(range(3000), key=lambda i: (-round(scores[i], 9), i)) if i != q][:10]
        hits += len(set(best) & {f[1] for f in found})
        assert all(abs(s - scores[i]) < 1e-9 for _, i, s in found)
    assert hits >= 0.9 * 10 * len(got)
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_cells_bound_a_crowded_range():
    ids = np.random.default_rng(4).integers(-2 ** 62, 2 ** 62, 5000)
    place = np.where(np.arange(5000) < 4000, 1, 2)
    cells = neighbours.Cells([np.array([[0, 4000, 1000], [0, 900, 50]])], 300)
    held, asked = {}, {}
    for rows, table, query in ((ids, held, False), (ids[3100:4050], asked, True)):
        for row, cell in zip(*cells.of(0, place if not query else place[3100:4050], rows, query)):
            table.setdefault(int(cell), []).append(int(row))
    met = [(a, b) for cell, queries in asked.items() for a in queries for b in held[cell]]
    assert len(met) == len(set(met)) == 900 * 4000 + 50 * 1000
    assert max(map(len, held.values())) < 450 and max(map(len, asked.values())) < 450


@pytest.mark.parametrize("kind", ["float", "double"])
def test_crowded_ranges_are_searched_in_parts(spark, monkeypatch, kind):
    monkeypatch.setattr(neighbours, "TOGETHER", 200)
    rng = np.random.default_rng(2)
    vectors = np.concatenate([1 + rng.normal(size=(1500, 8)) * 1e-6, rng.normal(size=(500, 8))])
    vectors = vectors.astype(np.float32 if kind == "float" else np.float64).astype(np.float64)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], f"vec_id bigint, embedding array<{kind}>")
    got = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5, recall=1.0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.score
    for q in range(0, 2000, 20):
        best = np.sort(np.delete(vectors @ vectors[q], q))[::-1][:5]
        assert np.allclose([got[q][i] for i in range(1, 6)], best, rtol=0, atol=1e-12)


def test_document_lengths_across_blocks(spark):
    rng = random.Random(10)
    rows, expected = [], []
    for file in range(3):
        lengths = [rng.choice([0, 1, 5, 400]) for _ in range(40)]
        stream = [t for n in lengths for t in [1] * n + [9]] + [1] * file
        start = 0
        for n in lengths:
            expected.append((file, start, n, True))
            start += n + 1
        expected += [(file, start, file, False)] * (file > 0)
        flat = np.array(stream, "<u2")
        rows += [(file, i, flat[i * 64:(i + 1) * 64].tobytes()) for i in range(-(-len(flat) // 64))]
    blocks = spark.createDataFrame([*rows, (7, 0, None)], "file bigint, block bigint, tokens binary").repartition(5)
    got = tokenfiles.document_lengths(blocks, 9).collect()
    assert sorted((r.file, r.start, r.n_tokens, r.closed) for r in got) == sorted(expected)
