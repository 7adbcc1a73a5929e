"""Byte-level BPE encoding and decoding with a lexicon of frequent words.

Most words of a corpus are few and frequent, so their token ids are worked out once and
compiled into a minimal acyclic transducer: an automaton in which words share both their
beginnings and their endings, and whose edge outputs add up to the word's number (Lucchesi
and Kowaltowski, 1993).  Tasks map the automaton from one shared file.  Words outside it are
merged by the vocabulary's own merge list, so every text gets the exact ids that the
vocabulary prescribes.

Splitting, look-up and merging work on a whole block of texts at once.
"""

from __future__ import annotations

import json
import re
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.samples import most_frequent
from bidlens.llm.shared import SharedArrays
from bidlens.llm.text import added, blocks, code_points, ragged_take, span_hashes, utf8
from bidlens.session import checkpoint_root, ship_package

LEXICON_WORDS = 1 << 17
LONGEST = 32
NONE = np.int64(1) << np.int64(40)

OTHER, LETTER, NUMBER, SPACE = range(4)
# White space as Unicode defines it.
WHITE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
         0x205F, 0x3000]
# Letters and numbers that Unicode 16 added, for Python versions that do not know them yet.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65),
    (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B),
    (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1),
    (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D),
    (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)]
NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139),
    (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]


@cache
def character_classes() -> np.ndarray:
    """The splitting class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    for ranges, kind in ((NEW_LETTERS, LETTER), (NEW_NUMBERS, NUMBER)):
        for first, last in ranges:
            table[first:last + 1] = kind
    table[WHITE] = SPACE
    return table


def word_starts(codes: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the words of a block begin (indexes of code points).

    A word is a run of letters, of numbers or of other signs, with one space before it if there
    is one; white space left over forms words of its own; and the English endings 's, 't, 're,
    've, 'm, 'll and 'd stand alone.
    """
    kind = classes[codes]
    start = np.ones(len(codes), bool)
    start[1:] = kind[1:] != kind[:-1]
    heads = ends[:-1][ends[:-1] < ends[1:]]
    start[heads] = True
    after = start & (kind != SPACE)
    after[heads] = False
    after = np.flatnonzero(after)
    after = after[kind[after - 1] == SPACE]
    start[after - 1] = True
    start[after] = codes[after - 1] != 32
    quote = np.flatnonzero(start & (codes == 39))
    if len(quote):
        stop = ends[np.searchsorted(ends, quote, side="right")]
        far = np.concatenate([codes, np.zeros(3, np.uint32)])
        one, two = far[quote + 1], far[quote + 2]
        short = (quote + 1 < stop) & np.isin(one, [ord(c) for c in "stmd"])
        long = (quote + 2 < stop) & (((one == 114) | (one == 118)) & (two == 101) | (one == 108) & (two == 108))
        begin = np.concatenate([start, np.ones(3, bool)])
        begin[quote[short | long] + 1] = False
        begin[quote[short] + 2] = True
        begin[quote[long] + 3] = True
        begin[heads] = True
        start = begin[:len(codes)]
    return np.flatnonzero(start)


@dataclass
class Vocabulary:
    """A byte-level BPE vocabulary as flat arrays."""

    arrays: dict[str, np.ndarray]
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Reads a vocabulary in the JSON format of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    # Bytes are written as printable characters; those that are not get the next free ones.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(spare)}
    ids = stored["model"]["vocab"]
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    pieces = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for word, i in ids.items():
        if word not in special:
            pieces[i] = bytes(byte_of[c] for c in word)
    for word, i in special.items():
        pieces[i] = word.encode()
    merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
    keys = np.array([ids[a] << 20 | ids[b] for a, b in merges], np.int64)
    merged = np.array([ids[a + b] for a, b in merges], np.int64)
    order = np.argsort(keys, kind="stable")
    single = {b: ids[c] for c, b in byte_of.items()}
    return Vocabulary({
        "pair_keys": keys[order], "pair_ranks": order.astype(np.int64), "merged": merged,
        "byte_ids": np.array([single[b] for b in range(256)], np.int64),
        "piece_bytes": np.frombuffer(b"".join(pieces), np.uint8),
        "piece_ends": np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64),
    }, special)


def merge_words(data: np.ndarray, ends: np.ndarray, vocabulary: dict) -> tuple[np.ndarray, np.ndarray]:
    """Applies the merge list to words given as bytes with offsets; returns ids with offsets.

    In each round every word merges its best-ranked pair wherever it occurs, left to right.
    That is the order the merge list prescribes, since a merge never creates a better pair.
    """
    keys, ranks = vocabulary["pair_keys"], vocabulary["pair_ranks"]

    def rank(left, right):
        pair = left << 20 | right
        at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        return np.where(keys[at] == pair, ranks[at], NONE)

    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    symbols = vocabulary["byte_ids"][data]
    done_owner, done_symbols = [], []
    best = np.full(len(symbols), NONE)
    if len(symbols) > 1:
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        best[inside] = rank(symbols[inside], symbols[inside + 1])
    while len(symbols):
        heads = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        sizes = np.diff(np.concatenate([heads, [len(owner)]]))
        least = np.repeat(np.minimum.reduceat(best, heads), sizes)
        active = least < NONE
        if not active.all():
            done_owner.append(owner[~active])
            done_symbols.append(symbols[~active])
            owner, symbols, best, least = (x[active] for x in (owner, symbols, best, least))
            if not len(symbols):
                break
        hits = np.flatnonzero(best == least)
        # Of overlapping pairs (a run of one symbol) every other one merges.
        run = np.concatenate([[True], np.diff(hits) != 1])
        first = np.maximum.accumulate(np.where(run, np.arange(len(hits)), 0))
        hits = hits[(np.arange(len(hits)) - first) % 2 == 0]
        symbols[hits] = vocabulary["merged"][best[hits]]
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        at = (np.cumsum(keep) - 1)[hits]
        owner, symbols, best = owner[keep], symbols[keep], best[keep]
        again = np.unique(np.concatenate([at, at[at > 0] - 1]))
        last = again == len(symbols) - 1
        best[again[last]] = NONE
        again = again[~last]
        same = owner[again] == owner[again + 1]
        best[again[~same]] = NONE
        again = again[same]
        best[again] = rank(symbols[again], symbols[again + 1])
    owners = np.concatenate([*done_owner, np.empty(0, np.int64)])
    order = np.argsort(owners, kind="stable")
    counts = np.bincount(owners, minlength=len(ends) - 1)
    ids = np.concatenate([*done_symbols, np.empty(0, np.int64)])[order]
    return ids, np.concatenate([[0], np.cumsum(counts)])


def compile_lexicon(words: list[bytes]) -> dict[str, np.ndarray]:
    """The minimal acyclic transducer from each of the sorted, distinct words to its number.

    Prefixes of the sorted words are the nodes of a trie.  From the longest to the shortest,
    each gets a signature made of what follows it; nodes with equal signatures become one state.
    """
    if not words:
        return {"edges": np.full(1, -1, np.int64), "next": np.zeros(1, np.int64),
                "output": np.zeros(1, np.int64), "final": np.zeros(1, np.int64), "root": np.zeros(1, np.int64)}
    lengths = np.array([len(w) for w in words])
    letters = np.array([list(w.ljust(LONGEST, b"\0")) for w in words], np.uint8).reshape(-1, LONGEST)
    differ = letters[1:] != letters[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), LONGEST)
    common = np.concatenate([[-1], np.minimum(common, np.minimum(lengths[1:], lengths[:-1]))])
    nodes = {"sign": [], "final": [], "count": []}
    edges = []
    below = None
    for depth in range(int(lengths.max()), -1, -1):
        rows = np.flatnonzero((common < depth) & (lengths >= depth))
        if not len(rows):
            continue
        sign = np.where(lengths[rows] == depth, 0x51ED270B1, 0x2545F4914).astype(np.uint64)
        final = (lengths[rows] == depth).astype(np.int64)
        count = final.copy()
        if below is not None:
            parent = np.searchsorted(rows, below[0], side="right") - 1
            byte = letters[below[0], depth].astype(np.uint64)
            part = (below[1] ^ (byte + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
            part = (part ^ (part >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            np.add.at(sign, parent, part ^ (part >> np.uint64(29)))
            np.add.at(count, parent, below[2])
        for key, value in zip(nodes, (sign, final, count)):
            nodes[key].append(value)
        if below is not None:
            edges.append((sign[parent], byte, below[1], below[2]))
        below = rows, sign, count
    signs, first = np.unique(np.concatenate(nodes["sign"]), return_index=True)
    final = np.concatenate(nodes["final"])[first]
    source, byte, target, below_count = (np.concatenate([e[i] for e in edges]) for i in range(4))
    keys = np.searchsorted(signs, source) * 256 + byte.astype(np.int64)
    keys, pick = np.unique(keys, return_index=True)
    size = below_count[pick]
    earlier = np.cumsum(size) - size
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] >> 8 != keys[:-1] >> 8]))
    base = np.repeat(earlier[heads], np.diff(np.concatenate([heads, [len(keys)]])))
    return {"edges": keys, "next": np.searchsorted(signs, target[pick]),
            "output": earlier - base + final[keys >> 8], "final": final,
            "root": np.searchsorted(signs, below[1])}


def look_up(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, lexicon: dict) -> np.ndarray:
    """The number of each word in the lexicon, or -1: all words walk the automaton together."""
    number = np.full(len(starts), -1, np.int64)
    live = np.flatnonzero((lengths > 0) & (lengths <= LONGEST))
    state = np.repeat(lexicon["root"][:1], len(live))
    total = np.zeros(len(live), np.int64)
    edges = lexicon["edges"]
    for step in range(LONGEST + 1):
        over = lengths[live] == step
        number[live[over]] = np.where(lexicon["final"][state[over]] > 0, total[over], -1)
        live, state, total = live[~over], state[~over], total[~over]
        if not len(live):
            break
        key = state * 256 + data[starts[live] + step]
        at = np.minimum(np.searchsorted(edges, key), len(edges) - 1)
        hit = edges[at] == key
        live, at = live[hit], at[hit]
        state, total = lexicon["next"][at], total[hit] + lexicon["output"][at]
    return number


def _words(texts: pa.Array, classes: np.ndarray):
    """Bytes, word offsets in them, and the number of words before each text."""
    codes, ends = code_points(texts)
    data, _ = utf8(texts)
    begin = word_starts(codes, ends, classes)
    before = np.searchsorted(begin, ends)
    if len(codes) != len(data):
        begin = np.flatnonzero((data & 0xC0) != 0x80)[begin]
    return data, np.concatenate([begin, [len(data)]]), before


def _distinct(data: np.ndarray, bounds: np.ndarray):
    hashes = span_hashes(data, bounds[:-1], bounds[1:])
    _, first, inverse, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    return bounds[first], bounds[first + 1] - bounds[first], inverse, times


def _binary(data: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.Array.from_buffers(kind, len(ends) - 1, [
        None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])


def frequent_words(docs: DataFrame, size: int = LEXICON_WORDS) -> list[bytes]:
    """The most frequent words of all texts, at most ``size`` of them, in byte order."""
    ship_package(docs.sparkSession)

    def count(batches):
        classes = character_classes()
        for block in blocks(batches):
            data, bounds, _ = _words(block.column("text"), classes)
            starts, lengths, _, times = _distinct(data, bounds)
            short = lengths <= LONGEST
            starts, lengths = starts[short], lengths[short]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            yield pa.RecordBatch.from_arrays(
                [_binary(ragged_take(data, starts, lengths), ends, pa.binary()),
                 pa.array(times[short].astype(np.int64))], ["word", "times"])

    counted = docs.select("text").mapInArrow(count, "word binary, times bigint") \
        .groupBy("word").agg(F.sum("times").alias("times")).where(F.col("times") > 1)
    checkpoint_root(docs.sparkSession)
    return sorted(bytes(r["word"]) for r in most_frequent(counted.checkpoint(), size).collect())


class Codec:
    """Encodes and decodes blocks of texts in tasks."""

    def __init__(self, docs: DataFrame, vocabulary_path: str, lexicon_words: int = LEXICON_WORDS) -> None:
        vocabulary = read_vocabulary(vocabulary_path)
        words = frequent_words(docs, lexicon_words)
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
        lexicon = compile_lexicon(words)
        if words and (look_up(data, ends[:-1], np.diff(ends), lexicon) != np.arange(len(words))).any():
            raise RuntimeError("the lexicon does not return its own words")
        ids, id_ends = merge_words(data, ends, vocabulary.arrays)
        self.special = vocabulary.special
        self.shared = SharedArrays(docs.sparkSession, vocabulary.arrays | lexicon | {
            "ids": ids, "id_ends": id_ends, "classes": character_classes()})

    def open(self) -> None:
        self.arrays = self.shared.open()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, with offsets."""
        texts = texts.fill_null("")
        marked = np.zeros(len(texts), bool)
        for mark in self.special:
            marked |= np.asarray(pc.match_substring(texts, mark))
        if not marked.any():
            return self._encode_plain(texts)
        # Special tokens stand for themselves: encode what lies between them, then put them in.
        marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        parts = [marks.split(t) if m else [t] for t, m in zip(texts.to_pylist(), marked)]
        ids, ends = self._encode_plain(pa.array([p for own in parts for p in own[::2]], pa.string()))
        first = np.cumsum([0, *(len(own[::2]) for own in parts)])
        places, inserted = [], []
        for own, k in zip(parts, first):
            for i, mark in enumerate(own[1::2]):
                places.append(ends[k + i + 1])
                inserted.append(self.special[mark])
        more = np.cumsum([0, *(len(own) // 2 for own in parts)])
        return np.insert(ids, places, inserted), ends[first] + more

    def _encode_plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        a = self.arrays
        data, bounds, before = _words(texts, a["classes"])
        if not len(data):
            return np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        starts, lengths, inverse, _ = _distinct(data, bounds)
        number = look_up(data, starts, lengths, a)
        new = number < 0
        fresh_ends = np.concatenate([[0], np.cumsum(lengths[new])])
        fresh, fresh_at = merge_words(ragged_take(data, starts[new], lengths[new]), fresh_ends, a)
        ids = np.concatenate([fresh, ragged_take(a["ids"], a["id_ends"][number[~new]], np.diff(
            a["id_ends"])[number[~new]])]) if (~new).any() else fresh
        sizes, at = np.empty(len(starts), np.int64), np.empty(len(starts), np.int64)
        sizes[new], at[new] = np.diff(fresh_at), fresh_at[:-1]
        if (~new).any():
            sizes[~new] = np.diff(a["id_ends"])[number[~new]]
            at[~new] = len(fresh) + np.cumsum(sizes[~new]) - sizes[~new]
        counts = sizes[inverse]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return ragged_take(ids, at[inverse], counts), ends[before]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts of ids with offsets; bytes that are no valid UTF-8 become U+FFFD."""
        a = self.arrays
        starts, lengths = a["piece_ends"][ids], np.diff(a["piece_ends"])[ids]
        data = ragged_take(a["piece_bytes"], starts, lengths)
        stops = np.concatenate([[0], np.cumsum(lengths)])[ends]
        texts = _binary(data, stops, pa.string())
        try:
            texts.validate(full=True)
            return texts
        except pa.ArrowInvalid:
            return pa.array([b.decode("utf-8", "replace") for b in
                             _binary(data, stops, pa.binary()).to_pylist()], pa.string())


def encode_documents(docs: DataFrame, vocabulary_path: str, decode: bool = True,
                     lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Adds ``n_tokens`` and ``ids`` (little-endian 32-bit integers) to every row of ``docs``,
    and with ``decode`` the text decoded from these ids, as ``decoded``.

    The lexicon comes from the words of all texts; its size changes speed, never ids.  Whole
    texts are read and a null text counts as empty (no tokens).  Columns already carrying
    these names are replaced.
    """
    ship_package(docs.sparkSession)
    codec = Codec(docs, vocabulary_path, lexicon_words)
    kept = docs.drop("n_tokens", "ids", "decoded")

    def encode(batches):
        codec.open()
        for block in blocks(batches):
            ids, ends = codec.encode(block.column("text"))
            columns = [*block.columns, pa.array(np.diff(ends)), _binary(ids.astype("<u4").view(np.uint8), ends * 4, pa.binary())]
            names = [*block.schema.names, "n_tokens", "ids"]
            if decode:
                columns.append(codec.decode(ids, ends))
                names.append("decoded")
            yield pa.RecordBatch.from_arrays(columns, names)

    return kept.mapInArrow(encode, added(
        kept, "n_tokens bigint, ids binary" + (", decoded string" if decode else "")))
