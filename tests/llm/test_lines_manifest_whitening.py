"""Shared lines, the dataset manifest and whitening against brute force, on made-up rows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidlens.llm import linededup, manifest, whitening


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def key_of(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def lines_left(rows, least, length):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key_of(line)) >= length:
                holders[key_of(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(holders[key_of(x)]) < least or min(holders[key_of(x)]) == i]
        out.append((i, "\n".join(kept) if len(kept) < len(lines) else text, len(lines), len(lines) - len(kept)))
    return out


@pytest.mark.parametrize("least,length", [(2, 10), (3, 4)])
def test_shared_lines_are_dropped_from_all_but_one(spark, least, length):
    rng = random.Random(least)
    pool = ["All rights reserved", "  ALL rights Reserved\t", "short", "Ünïcödé sign", "ÜNÏCÖDÉ sign", "", "\x0b", "menu | home | cart",
            "　wide space stays", "tab\tinside line"]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 7)) + [f"own line {i} of this"])) for i in range(60)]
    rows += [(3, "menu | home | cart\nsecond text of one id"), (None, "menu | home | cart"), (70, None), (71, ""), (72, "\n\n"),
             (5, rows[5][1]), (80, "menu | home | cart\n" * 5000), (81, "x" * 100_000 + "\nall rights reserved")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, n_dropped string, n_chars int")
    got = linededup.drop_shared_lines(table, least, length)
    assert got.columns == ["doc_id", "text", "n_chars", "n_lines", "n_dropped"]
    expected = lines_left(rows, least, length)
    assert sorted(map(repr, (tuple(r) for r in got.drop("n_chars").collect()))) == sorted(map(repr, expected))
    assert linededup.drop_shared_lines(table.limit(0)).count() == 0


def levels_of(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def way_up(levels, at):
    out = []
    for level in levels[:-1]:
        out.append(level[at ^ 1] if at ^ 1 < len(level) else "")
        at >>= 1
    return out


@pytest.mark.parametrize("block_levels", [1, 2, 10])
def test_every_row_is_proved(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    sizes = {None: 1, "": 2, "a": 21, "b": 8, "é": 5, "z": 1}
    rows = [(g, k, sha(f"{g}{k}")) for g, n in sizes.items() for k in range(n)]
    rows += [("a", 7, sha("a7")), ("a", None, sha("no key"))]
    leaves = spark.createDataFrame(rows, "group string, key bigint, digest string").repartition(3)
    built = manifest.build_manifest(leaves)
    expected, tops = {}, []
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    for g in groups:
        own = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        levels = levels_of([r[2] for r in own])
        tops.append(levels[-1][0])
        for at in range(len(own)):
            expected[g, at] = (own[at][2], levels[-1][0], way_up(levels, at))
    top = levels_of(tops)
    assert built.root == top[-1][0]
    proved = manifest.prove_rows(built)
    end = manifest.folded(manifest.folded(F.col("digest"), F.col("rank"), F.col("proof")), F.col("group_rank"), F.col("group_proof"))
    got = proved.withColumn("end", end).collect()
    assert {(r["group"], r["rank"]): (r["digest"], r["group_root"], r["proof"]) for r in got} == expected
    assert len(got) == len(rows) and {r["end"] for r in got} == {built.root}
    assert all(r["group_proof"] == way_up(top, groups.index(r["group"])) for r in got)


def test_manifest_of_nothing(spark):
    built = manifest.build_manifest(spark.createDataFrame([], "group string, key bigint, digest string"))
    assert built.root is None and manifest.prove_rows(built).count() == 0


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("a", "b"), ("ab", ""), (None, "ab"), ("-", "ab"), ("é", None)], "x string, y string")
    got = [r[0] for r in rows.select(manifest.row_digest(F.col("x"), F.col("y"))).collect()]
    assert got == [sha(x) for x in ("1:a1:b", "2:ab0:", "-2:ab", "1:-2:ab", "2:é-")]


def points(spark, rows):
    return spark.createDataFrame([(i, x, "old") for i, x in enumerate(rows)], "id int, x array<bigint>, whitened string")


def test_whitening_matches_a_dense_solution(spark):
    rng = np.random.default_rng(1)
    matrix = np.floor(rng.normal(size=(500, 12)) * 10.0 ** np.linspace(0, 5, 12)).astype(np.int64) + 10 ** 9
    odd = [None, [], [1] * 11 + [None], [1, 2, 3]]
    table = points(spark, matrix.tolist() + odd).repartition(5)
    model = whitening.fit_whitening(table, "x", 7)
    got = whitening.whiten(table, "x", model).orderBy("id").collect()
    assert [r.id for r in got] == list(range(500)) and model.identity_error < 1e-9
    centred = matrix - matrix.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 500)
    values, axes = values[::-1][:7], axes[:, ::-1][:, :7]
    ours, dense = np.array([r.whitened for r in got]), centred @ axes / np.sqrt(values)
    assert np.allclose(ours * np.sign((ours * dense).sum(axis=0)), dense, atol=1e-6)
    assert np.allclose(model.variances, values, rtol=1e-9)
    sums = matrix.sum(axis=0)
    assert [r.deviation for r in got] == [sum(int(v) ** 2 for v in 500 * row - sums) for row in matrix]


def test_whitening_leaves_out_flat_directions(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(-1000, 1000, size=(200, 3))
    flat = np.column_stack([base, base[:, 0] + base[:, 1], np.full(200, 5)])
    model = whitening.fit_whitening(points(spark, flat.tolist()), "x")
    assert model.components.shape == (5, 3) and model.identity_error < 1e-9
    for few in ([], [[3, 4]], [[3, 4]] * 5):
        table = points(spark, few)
        same = whitening.fit_whitening(table, "x")
        assert [list(r.whitened) for r in whitening.whiten(table, "x", same).collect()] == [[] for _ in few]


def test_deviations_beyond_64_bits_are_null(spark):
    table = points(spark, [[0, 0], [1 << 33, 0], [0, 1]])
    got = whitening.whiten(table, "x", whitening.fit_whitening(table, "x")).orderBy("id").collect()
    assert [r.deviation for r in got] == [None, None, None]
