"""Approximate nearest neighbours by inner product, along shifted Hilbert curves.

Vectors are projected to a few dimensions, and a Hilbert curve through that space puts
neighbours near each other in one sorted order.  One curve separates some neighbours, so
several with their own projection and shift are used (Liao, Lopez and Leutenegger, 2001).  Each
order is cut into ranges; a query is compared with the vectors of its own range and of the
ranges next to it, and the best of all curves are kept.

How many ranges a query must visit depends on the data.  It is measured: for a sample of
queries the true neighbours are found by brute force, and the window is made wide enough to
reach the wanted recall on them.  Where vectors have no structure that a projection
preserves, that window covers most of the data and the search becomes exhaustive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.session import checkpoint_root, ship_package

CURVES = 4
AXES = 4
BITS = 12
RANGE_ROWS = 2048
WIDEST = 64
TOGETHER = 2 * WIDEST * RANGE_ROWS
PRODUCTS = 4_000_000
SAMPLE_QUERIES = 64
SAMPLE_KEYS = 200_000


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions of integer points (rows) on the Hilbert curve (Skilling, 2004)."""
    x = points.astype(np.int64).T.copy()
    axes = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(axes):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(axes):
            key = key << 1 | ((x[i] >> bit) & 1)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


class Curves:
    """Fixed random projections and shifts.  Candidates get one more coordinate that gives all
    the same length, so that the largest inner product is also the smallest distance."""

    def __init__(self, size: int, longest: float, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.longest = longest
        self.maps = [np.linalg.qr(rng.normal(size=(size + 1, size + 1)))[0][:, :AXES] for _ in range(CURVES)]
        self.shifts = rng.uniform(0, 0.25, (CURVES, AXES))

    def keys(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        vectors = vectors.astype(np.float64) / self.longest
        norms = np.linalg.norm(vectors, axis=1)
        if query:
            extra, vectors = np.zeros(len(vectors)), vectors / norms[:, None]
        else:
            extra = np.sqrt(np.maximum(0, 1 - norms ** 2))
        full = np.column_stack([vectors, extra])
        spread = 3 / np.sqrt(full.shape[1])
        out = []
        for turn, shift in zip(self.maps, self.shifts):
            place = np.clip((full @ turn / spread + 1) / 2 * 0.75 + shift, 0, 1 - 1e-9)
            out.append(hilbert_keys((place * (1 << BITS)).astype(np.int64), BITS))
        return np.stack(out)


def _best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, wanted: int):
    """For each query the ``wanted`` largest inner products: rows, ids and scores.

    A matrix product narrows the choice; the scores themselves are summed the same way for
    every pair, so equal vectors tie exactly.
    """
    rough = queries @ vectors.T
    if rough.shape[1] > wanted:
        limit = np.partition(rough, -wanted, axis=1)[:, -wanted][:, None]
        rows, columns = np.nonzero(rough >= limit - 1e-9 * (1 + np.abs(limit)))
    else:
        rows, columns = (a.ravel() for a in np.indices(rough.shape))
    scores = np.concatenate([(queries[rows[i:i + 50_000]] * vectors[columns[i:i + 50_000]]).sum(axis=1)
                             for i in range(0, len(rows), 50_000)] or [np.empty(0)])
    order = np.lexsort((ids[columns], -scores, rows))
    rows, columns, scores = rows[order], columns[order], scores[order]
    heads = np.searchsorted(rows, rows)
    keep = np.arange(len(rows)) - heads < wanted
    return rows[keep], ids[columns[keep]], scores[keep]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest other rows found.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which ``is_query`` holds are the
    queries, all rows are candidates.  Nearest means the largest inner product, ties to the
    smaller id.  Null or zero vectors, those with null, infinite or NaN components, those not
    as long as most, and null ids take no part; a repeated id counts once, with its smallest
    vector.  ``recall`` is what the window must reach on the sample.  Of equal vectors only the
    ``k + 1`` smallest ids can be among any query's nearest, so only these are searched.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()) \
        .where(finite & F.exists("embedding", lambda x: x != 0)) \
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    lengths = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if lengths is None:
        return spark.createDataFrame([], result)
    rows = usable.where(F.size("embedding") == lengths["size"]).select(
        "vec_id", "embedding", is_query.alias("query"), F.xxhash64("embedding").alias("same"),
        F.hash("embedding").alias("same2")).checkpoint()
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    longest = rows.agg(F.max(norm)).first()[0]
    copies = Window.partitionBy("same", "same2").orderBy("vec_id")
    candidates = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1) \
        .select("vec_id", "embedding").checkpoint()
    queries = rows.where("query").withColumn("copy", F.row_number().over(copies)).where("copy = 1") \
        .select("same", "same2", "embedding").checkpoint()
    curves = Curves(lengths["size"], longest)
    cuts, reach = _windows(candidates, queries, curves, k, recall)
    found = _search(candidates, queries, curves, cuts, reach, k)
    best = Window.partitionBy("same", "same2").orderBy(F.desc("score"), "vec_id")
    nearest = found.dropDuplicates(["same", "same2", "vec_id"]).withColumn("place", F.row_number().over(best)) \
        .where(F.col("place") <= k + 1).groupBy("same", "same2") \
        .agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near")).checkpoint()
    own = rows.where("query").select(F.col("vec_id").alias("query_id"), "same", "same2").join(nearest, ["same", "same2"])
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return own.select("query_id", F.posexplode(others).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")


def _windows(candidates, queries, curves, k, recall):
    """The cuts between ranges on each curve, and how many ranges to visit on either side."""
    total = candidates.count()
    share = min(1.0, SAMPLE_KEYS / max(1, total))

    def keys(batches):
        for batch in batches:
            if batch.num_rows:
                found = curves.keys(_matrix(batch.column("embedding")), query=False)
                yield pa.RecordBatch.from_arrays([pa.array(list(found.T))], ["keys"])

    sample = candidates.select("embedding").sample(share, 3).mapInArrow(keys, "keys array<bigint>").toArrow()
    ordered = np.sort(_matrix(sample["keys"].combine_chunks()), axis=0) if len(sample) else np.zeros((1, CURVES), np.int64)
    ranges = max(1, total // RANGE_ROWS)
    cuts = [ordered[(np.arange(1, ranges) * len(ordered)) // ranges, c] for c in range(CURVES)]
    asked = queries.orderBy("same", "same2").limit(SAMPLE_QUERIES).select("embedding").toArrow()
    if not len(asked):
        return cuts, 0
    asked = _matrix(asked["embedding"].combine_chunks()).astype(np.float64)
    home = np.stack([np.searchsorted(c, q) for c, q in zip(cuts, curves.keys(asked, query=True))])

    def truth(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("embedding")).astype(np.float64)
                rows, places, scores = _best(asked, vectors, np.arange(len(vectors)), k + 1)
                at = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, curves.keys(vectors, query=False))])
                away = np.abs(at[:, places] - home[:, rows]).min(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(scores), pa.array(away)], ["query", "score", "away"])

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    away = candidates.select("vec_id", "embedding").mapInArrow(truth, "query bigint, score double, away bigint") \
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).select("away").toArrow()
    reach = int(np.quantile(np.asarray(away["away"]), recall, method="higher"))
    # Ranges as wide as the window: a query then visits three on each curve, and returns as
    # many rows however wide the window is.
    wide = min(max(1, reach), WIDEST)
    return [c[wide - 1::wide] for c in cuts], -(-reach // wide)


class Cells:
    """Where rows of a range are compared.

    A range with more than ``most`` candidates or queries is split both ways into a grid of cells:
    a candidate goes to one row of cells, a query to one column, so every pair still meets once.
    ``counts`` holds, per curve, the candidates and the queries of each range.
    """

    def __init__(self, counts: list[np.ndarray], most: int) -> None:
        self.parts = [-(-np.maximum(c, 1) // most) for c in counts]
        self.begins = [np.cumsum(p[0] * p[1]) - p[0] * p[1] for p in self.parts]

    def of(self, curve: int, place: np.ndarray, ids: np.ndarray, query: bool) -> tuple[np.ndarray, np.ndarray]:
        """Which rows go to which cells, for rows with ``ids`` in the ranges ``place``."""
        down, across = self.parts[curve][:, place]
        mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
        times = down if query else across
        row = np.repeat(np.arange(len(place)), times)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
        cell = nth * across[row] + (mixed % across)[row] if query else (mixed % down)[row] * across[row] + nth
        return row, self.begins[curve][place][row] + cell


def _search(candidates, queries, curves, cuts, reach, k):
    """Compares queries and candidates that meet in a range; both are sent to its cells."""
    size = len(curves.maps[0]) - 1

    def ranges(vectors, query):
        """The rows of each range on each curve; a query belongs to those next to its own too."""
        for curve, (cut, key) in enumerate(zip(cuts, curves.keys(vectors, query=query))):
            home = np.searchsorted(cut, key)
            for step in range(-reach, reach + 1) if query else (0,):
                row = np.flatnonzero((home + step >= 0) & (home + step <= len(cut)))
                yield curve, row, home[row] + step

    def count(query):
        def rows_in(batches):
            for batch in batches:
                if batch.num_rows:
                    for curve, _, place in ranges(_matrix(batch.column(0)), query):
                        found, rows = np.unique(place, return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(found), curve)), pa.array(found), pa.array(rows)], ["curve", "range", "rows"])
        return rows_in

    # One number for each range, as many as there are cuts.
    counts = [np.zeros((2, len(cut) + 1), np.int64) for cut in cuts]
    for query, table in enumerate((candidates, queries)):
        sizes = table.select("embedding").mapInArrow(count(bool(query)), "curve bigint, range bigint, rows bigint") \
            .groupBy("curve", "range").agg(F.sum("rows").alias("rows")).where(F.col("rows") > TOGETHER).toArrow()
        for curve, place, rows in zip(*(c.to_pylist() for c in sizes.columns)):
            counts[curve][query, place] = rows
    cells = Cells(counts, TOGETHER)

    def spread(query):
        def place(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                ids = np.asarray(batch.column(0))
                for curve, row, at in ranges(_matrix(batch.column(2)), query):
                    pick, cell = cells.of(curve, at, ids[row], query)
                    part = batch.take(pa.array(row[pick]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cell * CURVES + curve), pa.array(np.full(len(cell), query)),
                         part.column(0), part.column(1), part.column(2)], ["cell", "query", "a", "b", "embedding"])
        return place

    def compare(batches):
        for number, asked, a, b, vectors in _runs(batches, size):
            known = np.flatnonzero(~asked)
            wanted = np.flatnonzero(asked)
            for part in np.array_split(wanted, len(wanted) * len(known) // PRODUCTS + 1):
                if len(part) and len(known):
                    rows, ids, scores = _best(vectors[part], vectors[known], a[known], k + 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a[part][rows]), pa.array(b[part][rows].astype(np.int32)), pa.array(ids), pa.array(scores)],
                        ["same", "same2", "vec_id", "score"])

    schema = f"cell bigint, query boolean, a bigint, b bigint, embedding {candidates.schema['embedding'].dataType.simpleString()}"
    one = candidates.select(F.col("vec_id").cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"), "embedding")
    two = queries.select(F.col("same").alias("a"), F.col("same2").cast("bigint").alias("b"), "embedding")
    return one.mapInArrow(spread(False), schema).unionByName(two.mapInArrow(spread(True), schema)) \
        .repartition("cell").sortWithinPartitions("cell") \
        .mapInArrow(compare, "same bigint, same2 int, vec_id bigint, score double")


def _runs(batches, size):
    """Groups sorted rows by cell."""
    held: list[list[np.ndarray]] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        number = np.asarray(batch.column(0))
        columns = [np.asarray(batch.column(1)).astype(bool), np.asarray(batch.column(2)), np.asarray(batch.column(3)),
                   _matrix(batch.column(4)).astype(np.float64)]
        edges = np.concatenate([[0], np.flatnonzero(np.diff(number)) + 1, [len(number)]])
        for start, stop in zip(edges[:-1], edges[1:]):
            if held and number[start] != current:
                yield current, *(np.concatenate(c) for c in zip(*held))
                held = []
            current = number[start]
            held.append([c[start:stop] for c in columns])
    if held:
        yield current, *(np.concatenate(c) for c in zip(*held))
