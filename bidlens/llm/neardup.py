"""Groups of near-duplicate texts by SimHash, with pigeonring filtering.

A text's fingerprint takes each of its 64 bits by majority vote over the hashes of its word
shingles (Charikar, 2002); texts whose fingerprints differ in few bits are linked.  Comparing
all fingerprints is out of the question, so candidates come from the pigeonring principle
(Qin and Xiao, 2018): cut the fingerprint into a ring of segments, and if two fingerprints
differ in at most t bits, then from some segment on every chain of consecutive segments has
at most its proportional share of t differences.  The start of such a chain is free of
differences and serves as the join key; the rest of the chain prunes candidates before the
full comparison.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.text import added, blocks, lower_ascii, utf8
from bidlens.operators.graph import connected_components
from bidlens.session import checkpoint_root, ship_package

SHINGLE = 4
SEED = 42
DISTANCE = 4
SEGMENT_BITS = 4
SEGMENTS = 64 // SEGMENT_BITS
BLOCK = 1 << 20


def _fingerprints(texts: pa.Array, words: int) -> np.ndarray:
    data, ends = utf8(texts)
    data = lower_ascii(data)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    inner = np.concatenate([~space, [False]])
    first = inner[:-1].copy()
    first[1:] &= ~inner[:-2]
    heads = ends[:-1][ends[:-1] < ends[1:]]
    first[heads] = inner[heads]
    last = inner[:-1] & ~inner[1:]
    tails = ends[1:][ends[:-1] < ends[1:]] - 1
    last[tails] = inner[tails]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    # Words joined by one space each, whatever stood between them.
    lengths = stops - starts + 1
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    joined = np.full(offsets[-1], 32, np.uint8)
    joined[np.arange(offsets[-1]) != np.repeat(offsets[1:] - 1, lengths)] = data[inner[:-1]]
    bounds = np.searchsorted(starts, ends)
    out = np.zeros(len(texts), np.uint64)
    view, at = memoryview(joined.tobytes()), offsets.tolist()
    for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if a == b:
            continue
        size = min(words, b - a)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, (
            view[x:y - 1] for x, y in zip(at[a:b - size + 1], at[a + size:b + 1])), repeat(SEED)),
            np.uint64, b - a - size + 1)
        votes = np.zeros(64, np.int64)
        for k in range(0, len(hashes), 4096):
            bits = np.unpackbits(hashes[k:k + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            votes += bits.sum(axis=0, dtype=np.int64)
        out[row] = np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0]
    return out


def with_fingerprints(docs: DataFrame, words: int = SHINGLE) -> DataFrame:
    """Adds ``fingerprint`` (bigint) to every row of ``docs``.

    Whole texts are read, with A to Z in lower case and words cut at ASCII white space.
    Repeated shingles vote each time.  A text of fewer than ``words`` words is one shingle;
    one without words, or a null text, has fingerprint 0.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop("fingerprint")

    def mark(batches):
        for block in blocks(batches, limit=BLOCK):
            prints = _fingerprints(block.column("text"), words).view(np.int64)
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(prints)],
                                             [*block.schema.names, "fingerprint"])

    return kept.mapInArrow(mark, added(kept, "fingerprint bigint"))


def _rotated(prints: np.ndarray, segment: np.ndarray | int) -> np.ndarray:
    """Fingerprints turned so that the given segment comes lowest."""
    low = np.asarray(segment, np.uint64) * np.uint64(SEGMENT_BITS)
    return (prints >> low) | (prints << ((np.uint64(64) - low) & np.uint64(63)))


def _chain_keys(distance: int):
    """Join keys of a fingerprint: the start of a chain from each segment.

    With budget ``distance * length / SEGMENTS``, the first segments of a viable chain agree
    fully and the following ones up to the second step of the budget differ in one bit at
    most, so one half of those agrees too.  Each segment therefore gives two keys.
    """
    exact = -(-SEGMENTS // distance) - 1
    loose = min(SEGMENTS, -(-2 * SEGMENTS // distance) - 1) - exact
    half = loose * SEGMENT_BITS // 2
    exact_bits = exact * SEGMENT_BITS

    def keys(batches):
        for batch in batches:
            prints = np.asarray(batch.column(0)).view(np.uint64)
            segment = np.tile(np.arange(SEGMENTS, dtype=np.uint64), len(prints))
            every = np.repeat(prints, SEGMENTS)
            turned = _rotated(every, segment)
            start = turned & np.uint64((1 << exact_bits) - 1)
            for side in (0, 1):
                part = (turned >> np.uint64(exact_bits + side * half)) & np.uint64((1 << half) - 1)
                key = (((start << np.uint64(half)) | part) * np.uint64(2) + np.uint64(side)) \
                    * np.uint64(SEGMENTS) + segment
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(every.view(np.int64))], ["key", "fingerprint"])

    return keys


def _viable(differing: np.ndarray, distance: int) -> np.ndarray:
    """Which differences, turned to their chain's start, keep every chain within budget."""
    ok = np.bitwise_count(differing) <= distance
    for allowed in range(distance):
        longest = -(-(allowed + 1) * SEGMENTS // distance) - 1
        mask = np.uint64((1 << (longest * SEGMENT_BITS)) - 1)
        ok &= np.bitwise_count(differing & mask) <= allowed
    return ok


def _forest(prints: np.ndarray, segment: int, distance: int) -> tuple[list, list]:
    """Links that connect what is connected among fingerprints sharing a key.

    Each fingerprint is compared only with those not reached yet, so a dense group costs a
    few passes and gives one link less than it has members.
    """
    turned = _rotated(prints, segment)
    rest, parents, children = np.arange(len(prints)), [], []
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            node = queue.pop()
            near = _viable(turned[rest] ^ turned[node], distance)
            if near.any():
                found = rest[near]
                parents.append(np.repeat(prints[node], len(found)))
                children.append(prints[found])
                queue.extend(found)
                rest = rest[~near]
    return parents, children


def _links(distance: int):
    """Links within each run of equal keys; the input is sorted by key."""

    def link(batches):
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                keys = np.concatenate([keys, np.asarray(batch.column(0))])
                prints = np.concatenate([prints, np.asarray(batch.column(1)).view(np.uint64)])
            edges = np.flatnonzero(np.diff(keys)) + 1
            bounds = np.concatenate([[0], edges, [len(keys)]])
            if batch is not None:
                bounds = bounds[:-1]
            starts, sizes = bounds[:-1], np.diff(bounds)
            two = starts[sizes == 2]
            segment = (keys[two].view(np.uint64) % np.uint64(SEGMENTS))
            near = _viable(_rotated(prints[two] ^ prints[two + 1], segment), distance)
            a, b = [prints[two][near]], [prints[two + 1][near]]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                more = _forest(prints[start:start + size], int(np.uint64(keys[start]) % np.uint64(SEGMENTS)), distance)
                a += more[0]
                b += more[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["src", "dst"])
            done = bounds[-1] if len(bounds) else 0
            keys, prints = keys[done:], prints[done:]

    return link


def _with_end(batches):
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, words: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: one row for each row of ``docs``.

    Texts are linked when their fingerprints differ in at most ``distance`` bits (1 to 8), and
    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own included.
    Null ids never serve as one (a group of nothing else has a null id).  Equal fingerprints
    meet as one, so only different ones are ever compared.
    """
    if not 1 <= distance <= 8:
        raise ValueError("distance must be between 1 and 8")
    checkpoint_root(docs.sparkSession)
    marked = with_fingerprints(docs.select("doc_id", "text"), words) \
        .select("doc_id", "fingerprint").checkpoint()
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    links = firsts.select("fingerprint").mapInArrow(_chain_keys(distance), "key bigint, fingerprint bigint") \
        .repartition("key").sortWithinPartitions("key") \
        .mapInArrow(_links(distance), "src bigint, dst bigint").distinct().checkpoint()
    groups = connected_components(links.select(F.col("src").alias("id")), links) \
        .withColumnRenamed("id", "fingerprint")
    grouped = firsts.join(groups, "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint")).checkpoint()
    # Stored, so that adaptive execution can split a large group in the join.
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id")).checkpoint()
    labels = grouped.join(smallest, "component").select("fingerprint", "component_id").checkpoint()
    return marked.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
