"""Language-model scores of texts by a context tree that grows with the corpus.

The tree's top reads every byte as eight binary decisions.  For each decision a context tree over
the three bytes before it holds Krichevsky-Trofimov estimates at every depth, and weighting mixes
the depths in proportion to how well each explains the corpus (Willems, Shtarkov and Tjalkens,
1995).  Its context bytes are grouped into 32 classes (each letter its own), so it has a fixed size.

Below it stand the real bytes: every context of three to ``REACH`` bytes that occurs in the corpus
is a node.  A node blends what followed it with the prediction of the next shorter context, which
weighs as much as the node has seen different bytes follow.  These nodes are rows of a table that
grows with the corpus.  Each distinct context and byte is worked out once; frequent ones are looked
up in the tasks, all others joined.

Beside it stands a plain baseline: add-one smoothed frequencies of whole words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.llm.samples import most_frequent
from bidlens.llm.shared import SharedArrays
from bidlens.llm.text import added, blocks, lower_ascii, segment_sums, span_hashes, utf8
from bidlens.session import checkpoint_root, new_work_dir, ship_package

DEPTH = 3
CLASSES = 32
CELLS = CLASSES ** DEPTH * 256
REACH = 6
COMMON_WORDS = 1 << 18
COMMON_GRAMS = 1 << 22
GRAMS_AT_ONCE = 3 << 22
GRAMS_PER_BATCH = 1 << 18
GRAMS_PER_GROUP = 50_000
TEXT_AT_ONCE = 1 << 19
RESULTS = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
GRAM, WORD, TEXT = range(3)


def _byte_classes() -> np.ndarray:
    """White space, each letter, digits, signs, first and later bytes of other characters, controls."""
    table = np.full(256, 31, np.int32)
    table[33:127] = 28
    table[48:58] = 27
    table[97:123] = np.arange(1, 27)
    table[[9, 10, 11, 12, 13, 32]] = 0
    table[128:192] = 30
    table[192:] = 29
    return table


def _grams(data: np.ndarray, ends: np.ndarray):
    """Every byte, and an end mark after each text, with the ``REACH`` bytes before it: the nearest
    one in the highest place, the byte itself in the lowest.

    Texts are set apart by end marks, so that none is read in the context of another.
    Returns the grams with the bounds of each text's own.
    """
    n = len(ends) - 1
    spaced = np.zeros(len(data) + REACH * (n + 1), np.int64)
    owner = np.repeat(np.arange(n), np.diff(ends))
    spaced[np.arange(len(data)) + REACH * (owner + 1)] = data
    grams = spaced.copy()
    for back in range(1, REACH + 1):
        grams[back:] |= spaced[:-back] << (8 * (REACH + 1 - back))
    starts = ends[:-1] + REACH * np.arange(1, n + 1)
    return grams, starts, starts + np.diff(ends) + 1


def _cells(grams: np.ndarray) -> np.ndarray:
    """The cell (context and byte) of the tree's top that each gram falls into."""
    kinds = _byte_classes()
    context = np.zeros(len(grams), np.int64)
    for back in range(1, DEPTH + 1):
        context += kinds[grams >> (8 * (REACH + 1 - back)) & 255] * CLASSES ** (back - 1)
    return context * 256 + (grams & 255)


def _words(data: np.ndarray, ends: np.ndarray):
    """Hashes of the words (runs without ASCII white space), and how many lie before each text."""
    inner = (data != 32) & ((data < 9) | (data > 13))
    padded = np.concatenate([[False], inner, [False]])
    first, last = inner & ~padded[:-2], inner & ~padded[2:]
    full = ends[:-1][ends[:-1] < ends[1:]]
    first[full] = inner[full]
    tails = ends[1:][ends[:-1] < ends[1:]] - 1
    last[tails] = inner[tails]
    starts = np.flatnonzero(first)
    return span_hashes(data, starts, np.flatnonzero(last) + 1).view(np.int64), np.searchsorted(starts, ends)


def _count(batches):
    schema = ["kind", "key", "times"]
    held, size, texts = np.empty(GRAMS_AT_ONCE, np.int64), 0, 0

    def counted(grams):
        grams.sort()
        start = 0
        while start < len(grams):  # stretches that end where a gram's repetitions end
            stop = int(np.searchsorted(grams, grams[min(start + GRAMS_PER_BATCH, len(grams)) - 1], side="right"))
            part = grams[start:stop]
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            times = np.diff(np.append(first, len(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(times), GRAM)), pa.array(part[first]), pa.array(times)], schema)
            start = stop

    for block in blocks(batches, limit=TEXT_AT_ONCE):
        data, ends = utf8(block.column("text"))
        data = lower_ascii(data)
        grams, starts, stops = _grams(data, ends)
        own = np.zeros(len(grams) + 1, np.int8)
        own[starts], own[stops] = 1, own[stops] - 1
        grams = grams[np.cumsum(own[:-1], dtype=np.int8) > 0]
        while len(grams):
            part, grams = grams[:len(held) - size], grams[len(held) - size:]
            held[size:size + len(part)] = part
            size += len(part)
            if size == len(held):
                yield from counted(held)
                size = 0
        texts += block.num_rows
        keys, times = np.unique(_words(data, ends)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), WORD)), pa.array(keys), pa.array(times)], schema)
    yield from counted(held[:size])
    yield pa.RecordBatch.from_arrays([pa.array([TEXT]), pa.array([0]), pa.array([texts])], schema)


def _count_cells(batches):
    cells = np.zeros(CELLS, np.int64)
    for batch in batches:
        np.add.at(cells, _cells(np.asarray(batch.column("key"))), np.asarray(batch.column("times")))
    seen = np.flatnonzero(cells)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(cells[seen])], ["key", "times"])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    far = x + 8
    rising = np.log(x)
    for step in range(1, 8):
        rising += np.log(x + step)
    return (far - 0.5) * np.log(far) - far + 0.5 * np.log(2 * np.pi) + 1 / (12 * far) \
        - 1 / (360 * far ** 3) + 1 / (1260 * far ** 5) - rising


def context_tree(cells: np.ndarray) -> np.ndarray:
    """log10 of every byte's probability after every context, from the counts of all cells."""
    counts = cells.reshape(-1, 256).astype(np.float64)
    table = np.zeros((CLASSES ** DEPTH, 256), np.float32)
    for bit in range(8):
        ones = [counts.reshape(len(counts), 1 << bit, 2, -1).sum(axis=3)]
        for depth in range(DEPTH - 1, -1, -1):
            ones.append(ones[-1].reshape(CLASSES, CLASSES ** depth, 1 << bit, 2).sum(axis=0))
        ones = ones[::-1]
        # From the deepest contexts up: how much of a node's weight its own estimate carries.
        shares, below = {}, None
        for depth in range(DEPTH, -1, -1):
            n = ones[depth]
            own = _log_gamma(n[..., 0] + 0.5) + _log_gamma(n[..., 1] + 0.5) \
                - _log_gamma(n.sum(axis=-1) + 1) - np.log(np.pi)
            if below is None:
                below = own
                continue
            split = below.reshape(CLASSES, CLASSES ** depth, 1 << bit).sum(axis=0)
            mixed = np.logaddexp(own, split) - np.log(2)
            shares[depth] = np.exp(own - np.log(2) - mixed)[..., None]
            below = mixed
        chance = (ones[DEPTH] + 0.5) / (ones[DEPTH].sum(axis=-1, keepdims=True) + 1)
        for depth in range(DEPTH - 1, -1, -1):
            n = ones[depth]
            estimate = (n + 0.5) / (n.sum(axis=-1, keepdims=True) + 1)
            deeper = chance.reshape(-1, *n.shape)  # one layer for each longer context
            deeper *= 1 - shares[depth]
            deeper += shares[depth] * estimate
        parts = table.reshape(len(counts), 2 << bit, -1)
        parts += np.log10(chance).reshape(len(counts), -1, 1)
    return table.ravel()


def _packed(table: np.ndarray) -> dict[str, np.ndarray]:
    """The tree's top with equal rows held once: contexts that never occur share theirs."""
    rows: dict[bytes, int] = {}
    row_of = np.array([rows.setdefault(row.tobytes(), len(rows)) for row in table.reshape(-1, 256)], np.int32)
    return {"row_of": row_of, "rows": np.frombuffer(b"".join(rows), table.dtype)}


def _top_values(grams: np.ndarray, a: dict[str, np.ndarray]) -> np.ndarray:
    cells = _cells(grams)
    return a["rows"][a["row_of"][cells >> 8].astype(np.int64) * 256 + (cells & 255)].astype(np.float64)


def gram_chances(grams: np.ndarray, times: np.ndarray, wanted: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each wanted gram after the bytes before it.

    ``chance`` is its probability by the tree's top.  ``grams`` must hold all counted grams whose three nearest context bytes are those of a wanted one.
    """
    if not len(grams):
        return np.log10(chance)
    for depth in range(DEPTH, REACH + 1):
        below = 8 * (REACH + 1 - depth)
        pairs, at = np.unique((grams >> below) << 8 | grams & 255, return_inverse=True)
        seen = np.append(np.bincount(at, times), 0)
        contexts, first, kinds = np.unique(pairs >> 8, return_index=True, return_counts=True)
        total = np.add.reduceat(seen[:-1], first)
        context = wanted >> below
        node = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        pair = context << 8 | wanted & 255
        at = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
        own = np.where(pairs[at] == pair, seen[at], 0)
        blend = (own + kinds[node] * chance) / (total[node] + kinds[node])
        chance = np.where(contexts[node] == context, blend, chance)
    return np.log10(chance)


def _with_chances(grams: DataFrame, wanted: DataFrame, groups: int, shared: SharedArrays) -> DataFrame:
    """``(key, value, weight)``: the log10 probability of every wanted gram, and the bits of its count.
    Grams meet by their three nearest context bytes, below which they share no node."""
    def chances(rows):
        keys, times = np.asarray(rows["key"]), np.asarray(rows["times"])
        asked = keys[times == 0]
        value = gram_chances(keys[times > 0], times[times > 0], asked, 10 ** _top_values(asked, shared.open()))
        order = np.lexsort((times, keys))  # a wanted gram's count follows it
        keys, times = keys[order], times[order]
        own = times[np.searchsorted(keys, asked, side="right") - 1]
        return pa.table({"key": asked, "value": value, "weight": pa.array(np.frexp(own)[1].astype(np.int8))})

    group = F.pmod(F.xxhash64(F.shiftright("key", 8 * (REACH + 1 - DEPTH))), F.lit(groups))
    return grams.unionByName(wanted.select("key", F.lit(0).cast("bigint").alias("times"))) \
        .groupBy(group.alias("part")).applyInArrow(chances, "key bigint, value double, weight tinyint")


def _slots(grams: np.ndarray, count: int) -> np.ndarray:
    """The place of each gram among ``count`` slots, a power of two."""
    mixed = grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(32)).view(np.int64) & (count - 1)


def _known_values(grams: np.ndarray, a: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The values of frequent grams (0 for others), and which grams are not among them."""
    at = a["slots"][_slots(grams, len(a["slots"]))]
    rest = np.flatnonzero(a["grams"][at] != grams)
    rest = rest[np.argsort(grams[rest])]  # neighbouring searches then touch the same memory
    at[rest] = np.minimum(np.searchsorted(a["grams"], grams[rest]), len(a["grams"]) - 1)
    values = a["values"][at].astype(np.float64)
    rest = np.sort(rest[a["grams"][at[rest]] != grams[rest]])
    values[rest] = 0
    return values, rest


def _slot_table(grams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Where each slot's gram stands in ``grams``; of several that share a slot, the heaviest."""
    slots = np.zeros(1 << max(0, len(grams) - 1).bit_length(), np.int32)
    order = np.argsort(weights, kind="stable")
    slots[_slots(grams[order], len(slots))] = order
    return slots


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Scores every row of ``docs`` with models of the texts for which ``training`` holds.

    Returns the columns of ``docs`` without ``text``, and ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score``, ``score`` (log10 probability) and ``bits_per_byte``.
    Columns of ``docs`` with these names are replaced; those that begin with ``_`` are left out.
    A to Z are read in lower case; tokens are runs without ASCII white space, and an end mark
    after each text.  A null text counts as empty; a null ``training`` as false.  With nothing to
    learn from, every byte is equally likely.  Words are counted by 64-bit hashes.  Frequent words
    and contexts are looked up in the tasks, all others joined, so none is left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    counted = docs.where(training).select("text").mapInArrow(_count, "kind bigint, key bigint, times bigint") \
        .groupBy("kind", "key").agg(F.sum("times").alias("times"))
    path = new_work_dir(spark, "counts")  # columns take far less room than a checkpoint's rows
    counted.write.option("compression", "zstd").parquet(path)
    counted = spark.read.schema(counted.schema).parquet(path)
    words = counted.where(F.col("kind") == WORD).select("key", "times")
    sizes = {r["kind"]: r for r in counted.groupBy("kind").agg(
        F.sum("times").alias("times"), F.count(F.lit(1)).alias("keys")).collect()}
    texts = sizes[TEXT]["times"] if TEXT in sizes else 0
    tokens = texts + (sizes[WORD]["times"] if WORD in sizes else 0)
    distinct = (texts > 0) + (sizes[WORD]["keys"] if WORD in sizes else 0)
    grams = counted.where(F.col("kind") == GRAM).select("key", "times")
    groups = (sizes[GRAM]["keys"] if GRAM in sizes else 0) // GRAMS_PER_GROUP + 1
    seen = grams.mapInArrow(_count_cells, "key bigint, times bigint") \
        .groupBy("key").agg(F.sum("times").alias("times")).toArrow()
    cells = np.zeros(CELLS, np.int64)
    cells[np.asarray(seen["key"])] = np.asarray(seen["times"])
    top = SharedArrays(spark, _packed(context_tree(cells)))
    del cells, seen
    frequent = _with_chances(grams, most_frequent(grams, COMMON_GRAMS), groups, top) \
        .select("key", F.col("value").cast("float"), "weight").toArrow()
    order = np.argsort(np.asarray(frequent["key"]))
    keys, values = np.asarray(frequent["key"])[order], np.asarray(frequent["value"])[order]
    weights = np.asarray(frequent["weight"])[order]
    common = most_frequent(words, COMMON_WORDS).toArrow()
    order = np.argsort(np.asarray(common["key"]))
    shared = SharedArrays(spark, {
        "grams": keys, "values": values, "weights": weights, "keys": np.asarray(common["key"])[order],
        "times": np.asarray(common["times"])[order]})
    del frequent, keys, values, weights
    unit = float(tokens + distinct + 1)
    others = [c for c in docs.columns if c.lower() not in ("text", *RESULTS) and not c.startswith("_")]

    def scores(batches):
        a = shared.open()
        a["slots"] = _slot_table(a["grams"], a["weights"])
        for block in blocks(batches, limit=TEXT_AT_ONCE):
            data, ends = utf8(block.column("text"))
            data = lower_ascii(data)
            grams, starts, stops = _grams(data, ends)
            if len(a["grams"]):
                values, far = _known_values(grams, a)
            else:
                values, far = _top_values(grams, top.open()), np.empty(0, np.int64)
            value = segment_sums(np.append(values, 0), starts, stops)
            text = np.searchsorted(starts, far, side="right") - 1
            far = far[(text >= 0) & (far < stops[text])]
            far = pa.ListArray.from_arrays(
                pa.array(np.append(np.searchsorted(far, starts), len(far)).astype(np.int32)), pa.array(grams[far]))
            keys, before = _words(data, ends)
            at = np.minimum(np.searchsorted(a["keys"], keys), max(0, len(a["keys"]) - 1))
            hit = a["keys"][at] == keys if len(a["keys"]) else np.zeros(len(keys), bool)
            logs = np.zeros(len(keys) + 1)
            if hit.any():
                logs[:-1][hit] = np.log10((a["times"][at[hit]] + 1) / unit)
            hits = np.concatenate([[0], np.cumsum(hit)])[before]
            rare = pa.ListArray.from_arrays(pa.array((before - hits).astype(np.int32)), pa.array(keys[~hit]))
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in others), pa.array(np.diff(before) + 1),
                 pa.array(np.diff(hits) + int(texts > 0)),
                 pa.array(segment_sums(logs, before[:-1], before[1:]) + np.log10((texts + 1) / unit)),
                 pa.array(value), pa.array(np.diff(ends) + 1), rare, far],
                [*others, "n_tokens", "n_known", "base_score", "score", "_bytes", "_rare", "_far"])

    kept = docs.select(*others)
    scored = docs.mapInArrow(scores, added(
        kept, "n_tokens bigint, n_known bigint, base_score double, score double, "
        "_bytes bigint, _rare array<bigint>, _far array<bigint>")) \
        .withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("_row", F.explode("_rare").alias("key")).join(words, "key", "left") \
        .groupBy("_row").agg(F.count("times").alias("_known"),
                             F.sum(F.log10((F.coalesce("times", F.lit(0)) + 1) / unit)).alias("_score"))
    far = scored.select("_row", F.explode("_far").alias("key"))
    far = far.join(_with_chances(grams, far.select("key").distinct(), groups, top), "key") \
        .groupBy("_row").agg(F.sum("value").alias("_value"))
    score = F.col("score") + F.coalesce("_value", F.lit(0.0))
    return scored.drop("_rare", "_far").join(rare, "_row", "left").join(far, "_row", "left").select(
        *others, "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("_score", F.lit(0.0))).alias("base_score"),
        score.alias("score"), (-score / F.lit(float(np.log10(2))) / F.col("_bytes")).alias("bits_per_byte"))
