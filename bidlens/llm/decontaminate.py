"""Finding benchmark items inside documents, also where a few words were changed.

An item of which ``k`` words may change is cut into ``k + 1`` pieces.  Each edit touches one piece
at most, so every copy within the limit holds at least one piece unchanged, wherever its changes
lie.  Places where a document holds a piece are looked up by hash; the stretch around each is
compared with the whole item exactly.  No copy within the limit is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.text import blocks, code_points, lower, span_hashes
from bidlens.session import ship_package

EDITS = 0.2
LONGEST_KEY = 8
PAIRS_AT_ONCE = 1_000_000
ITEMS_PER_BLOCK = 20_000


@cache
def _letter_table() -> np.ndarray:
    return np.array([chr(c).isalnum() for c in range(0x110000)])


def word_sequence(texts: pa.Array, letters: np.ndarray):
    """Hashes of all words (runs of letters and digits, in lower case), how many lie before each
    text, and where each begins and ends in its text."""
    codes, ends = code_points(texts)
    inner = letters[codes]
    first, last = inner.copy(), inner.copy()
    first[1:] &= ~inner[:-1]
    last[:-1] &= ~inner[1:]
    full = ends[:-1] < ends[1:]
    first[ends[:-1][full]] = inner[ends[:-1][full]]
    last[ends[1:][full] - 1] = inner[ends[1:][full] - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    before = np.searchsorted(starts, ends)
    origin = np.repeat(ends[:-1], np.diff(before))
    return span_hashes(lower(codes), starts, stops), before, starts - origin, stops - origin


def _keys(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each length up to ``LONGEST_KEY``, a hash of that many words from each place on."""
    keys = words
    for size in range(1, LONGEST_KEY + 1):
        if size > 1:
            keys = keys[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[size - 1:]
        yield size, keys


class Pieces:
    """The pieces of all items by the hash of their first words."""

    def __init__(self, items: list[np.ndarray], edits: float) -> None:
        rows = []
        for number, item in enumerate(items):
            count = min(int(edits * len(item)) + 1, len(item))
            bounds = [i * len(item) // count for i in range(count + 1)] if count else []
            rows += [(min(stop - start, LONGEST_KEY), number, start) for start, stop in zip(bounds, bounds[1:])]
        sizes, owners, starts = np.array(rows, np.int64).reshape(-1, 3).T
        begins = np.cumsum([0, *map(len, items)])
        self.by_size = {}
        for size, keys in _keys(np.concatenate([*items, np.empty(0, np.uint64)])):
            own = np.flatnonzero(sizes == size)
            if len(own):
                known = keys[begins[owners[own]] + starts[own]]
                order = np.argsort(known, kind="stable")
                seen = np.zeros(1 << 20, bool)
                seen[(known >> np.uint64(44)).astype(np.int64)] = True
                self.by_size[size] = seen, known[order], owners[own][order], starts[own][order]

    def candidates(self, words: np.ndarray, before: np.ndarray) -> Iterator[np.ndarray]:
        """Rows of an item, the place in ``words`` where it would begin, and the text that holds
        the piece; about ``PAIRS_AT_ONCE`` at a time."""
        for size, keys in _keys(words):
            if size not in self.by_size:
                continue
            seen, known, owners, starts = self.by_size[size]
            place = np.flatnonzero(seen[(keys >> np.uint64(44)).astype(np.int64)])
            low, high = (np.searchsorted(known, keys[place], side=s) for s in ("left", "right"))
            text = np.searchsorted(before, place, side="right") - 1
            hit = (low < high) & (place + size <= before[text + 1])
            place, low, text, count = place[hit], low[hit], text[hit], (high - low)[hit]
            rounds = np.cumsum(count) // PAIRS_AT_ONCE
            for part in np.split(np.arange(len(place)), np.flatnonzero(np.diff(rounds)) + 1):
                times = count[part]
                pick = np.repeat(low[part] - (np.cumsum(times) - times), times) + np.arange(times.sum())
                yield np.column_stack([owners[pick], np.repeat(place[part], times) - starts[pick],
                                       np.repeat(text[part], times)])


def fewest_edits(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The least number of word edits between ``item`` and any stretch of ``words``, and where the
    first such stretch ends (Myers' bit-parallel search)."""
    size = len(item)
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    rises, falls, score, best = full, 0, size, (size, 0)
    for end, word in enumerate(words.tolist(), 1):
        same = places.get(word, 0)
        straight = same | falls
        level = (((same & rises) + rises) ^ rises) | same
        more, less = (falls | ~(level | rises)) & full, rises & level
        score += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        rises, falls = (less | ~(straight | more)) & full, more & straight
        if score < best[0]:
            best = score, end
    return best


def find_items(docs: DataFrame, items: DataFrame, edits: float = EDITS) -> DataFrame:
    """``(doc_id, item_id, edits, start, stop)``: benchmark items that documents contain.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  An item is
    contained when some stretch of the document is at most ``edits`` times the item's length in
    words away from it; ``start`` and ``stop`` are that stretch in characters.  A pair is given
    once for each row of ``docs``, with its best stretch.  Case, white space and punctuation do
    not count.  Null or wordless texts contain nothing and are contained in nothing.  Whole texts
    are searched for all items; items are sent to the tasks in blocks of fixed size.
    """
    spark = docs.sparkSession
    ship_package(spark)
    schema = "doc_id bigint, item_id bigint, edits int, start int, stop int"
    rows = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text is not null")
    found = None
    block: list = []
    for row in _and_end(rows.toLocalIterator()):
        if row is not None:
            block.append((row["item_id"], row["text"]))
        if block and (row is None or len(block) == ITEMS_PER_BLOCK):
            part = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text") \
                .mapInArrow(_search(spark.sparkContext.broadcast(block), edits), schema)
            found = part if found is None else found.unionByName(part)
            block = []
    return spark.createDataFrame([], schema) if found is None else found


def _and_end(rows):
    yield from rows
    yield None


def _search(shared, edits):
    def search(batches):
        letters = _letter_table()
        words, before, _, _ = word_sequence(pa.array([t for _, t in shared.value], pa.string()), letters)
        items = [words[a:b] for a, b in zip(before[:-1], before[1:])]
        pieces = Pieces(items, edits)
        for block in blocks(batches):
            words, before, starts, stops = word_sequence(block.column("text"), letters)
            pairs = [_promising(words, before, items, part, edits) for part in pieces.candidates(words, before)]
            pairs = np.unique(np.concatenate([*pairs, np.empty((0, 3), np.int64)]), axis=0)
            found = _verified(words, before, starts, stops, items, pairs, edits, block.column("doc_id"), shared.value)
            yield pa.RecordBatch.from_pylist(found, pa.schema([
                ("doc_id", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int32()),
                ("start", pa.int32()), ("stop", pa.int32())]))

    return search


def _promising(words, before, items, pairs, edits):
    """Leaves out places that hold too few of their item's words to be within its edits."""
    kept = []
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    for own in np.split(pairs, np.flatnonzero(np.diff(pairs[:, 0])) + 1):
        if len(own):
            item = items[own[0, 0]]
            slack, known = int(edits * len(item)), np.unique(item)
            for part in np.array_split(own, len(own) * (len(item) + 2 * slack) // 1_000_000 + 1):
                span = part[:, 1, None] + np.arange(-slack, len(item) + slack)
                inside = (span >= before[part[:, 2], None]) & (span < before[part[:, 2] + 1, None])
                held = words[np.clip(span, 0, len(words) - 1)]
                at = np.minimum(np.searchsorted(known, held), len(known) - 1)
                kept.append(part[((known[at] == held) & inside).sum(axis=1) >= len(item) - slack])
    return np.concatenate([*kept, np.empty((0, 3), np.int64)])


def _verified(words, before, starts, stops, items, pairs, edits, ids, known):
    """Compares each candidate with its item and keeps the best of each text and item."""
    best: dict[tuple[int, int], tuple] = {}
    for item, place, text in pairs.tolist():
        own = items[item]
        slack = int(edits * len(own))
        if best.get((text, item), (slack + 1,))[0] == 0:
            continue
        low, high = max(place - slack, before[text]), min(place + len(own) + slack, before[text + 1])
        distance, end = fewest_edits(own, words[low:high])
        if distance > slack or not end:
            continue
        back, length = fewest_edits(own[::-1], words[low:low + end][::-1])
        if distance < best.get((text, item), (slack + 1,))[0]:
            best[text, item] = distance, int(starts[low + end - length]), int(stops[low + end - 1])
    return [{"doc_id": ids[text].as_py(), "item_id": known[item][0], "edits": d, "start": a, "stop": b}
            for (text, item), (d, a, b) in sorted(best.items())]
