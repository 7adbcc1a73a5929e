"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram is a feature whose value is its share of the text, scaled by its naive Bayes
log-count ratio between toxic and other texts (Wang and Manning, "Baselines and Bigrams",
2012); a logistic regression is fitted on top.  N-grams are hashed to a fixed table, so the
model has the same size whatever it was trained on, and scoring is one table look-up per
character and order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.samples import SparseRows, balanced_sample, ngram_counts, shuffled
from bidlens.llm.text import (added, blocks, code_points, lower, ngram_buckets,
                              segment_sums)
from bidlens.session import ship_package

ORDERS = (3, 4, 5)
BITS = 20
SMOOTHING = 1.0
SAMPLE = 3000
BATCH = 128
CUT = 0.7  # texts that score this or more are called toxic
FOLDS = 4
ALARM_COST = 5


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, epochs: int = 8,
                 cut: float = CUT) -> tuple[np.ndarray, float]:
    """Learns ``(weights, bias)`` from ``labels(doc_id, toxic)`` and the texts in ``docs``.

    At most ``sample`` labelled documents are used, balanced between the two labels; their
    whole texts are read.  Null labels are left out; a document labelled twice counts as
    toxic if either label says so.  With no labelled text, or one label only, the model
    gives every text that label's share (0.5 with none).

    Scores are placed so that ``cut`` parts toxic texts from others: few toxic labels would
    otherwise leave every score low.  Where to part them is read from texts that the scoring
    model had not seen, each part of the sample being scored by a model of the other parts.
    """
    ship_package(docs.sparkSession)
    chosen = balanced_sample(labels, "doc_id", "toxic", sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = SparseRows(shuffled(ngram_counts(texts, "toxic", ORDERS, BITS).collect()))
    y = np.array([float(x > 0) for x in rows.labels])
    if not len(y) or y.min() == y.max():
        share = y.mean() if len(y) else 0.5
        return np.zeros(1 << BITS, np.float32), float(np.log((share + 1e-3) / (1.001 - share)))
    weights, bias = _train(rows, y, [(0, len(y))], epochs)
    parting = _parting(_unseen_logits(rows, y, epochs), y)
    return weights, float(bias - parting + np.log(cut / (1 - cut)))


def _unseen_logits(rows: SparseRows, y: np.ndarray, epochs: int) -> np.ndarray:
    """Each text's logit from a model that was trained without its part of the sample."""
    found = np.zeros(len(y))
    bounds = np.linspace(0, len(y), FOLDS + 1).astype(int)
    for first, last in zip(bounds, bounds[1:]):
        weights, bias = _train(rows, y, [(0, first), (last, len(y))], epochs)
        for i in range(first, last):
            own = slice(rows.starts[i], rows.starts[i + 1])
            found[i] = bias + rows.shares[own] @ weights[rows.buckets[own]]
    return found


def _parting(logits: np.ndarray, y: np.ndarray) -> float:
    """The logit from which on texts are best called toxic, a false alarm costing ``ALARM_COST``
    times a miss (both as shares of their label); midway between the two texts it parts."""
    order = np.argsort(logits, kind="stable")
    z, toxic = logits[order], y[order]
    missed = np.concatenate([[0], np.cumsum(toxic)]) / toxic.sum()
    alarms = 1 - np.concatenate([[0], np.cumsum(1 - toxic)]) / (1 - toxic).sum()
    edges = np.concatenate([[z[0] - 1], (z[1:] + z[:-1]) / 2, [z[-1] + 1]])
    cost = missed + ALARM_COST * alarms
    return float(np.median(edges[cost <= cost.min() + 1e-9]))


def _train(rows: SparseRows, y: np.ndarray, parts: list[tuple[int, int]],
           epochs: int) -> tuple[np.ndarray, float]:
    """``(weights, bias)`` from the rows within ``parts``."""
    present = np.full((2, 1 << BITS), SMOOTHING)
    sizes = np.full(2, SMOOTHING)
    for first, last in parts:
        for i in range(first, last):
            present[int(y[i]), rows.buckets[rows.starts[i]:rows.starts[i + 1]]] += 1
            sizes[int(y[i])] += 1
    ratio = np.log(present[1] / sizes[1]) - np.log(present[0] / sizes[0])
    return _logistic(rows, y, parts, ratio, epochs)


def _logistic(rows, y, parts, ratio, epochs):
    """Adam over batches of documents; every weight starts from the plain ratio."""
    sums = [rows.shares[s:e] @ ratio[rows.buckets[s:e]] for a, b in parts
            for s, e in zip(rows.starts[a:b], rows.starts[a + 1:b + 1])]
    gain = 1.0 / max(1e-6, np.std(sums))
    scale = (ratio * gain).astype(np.float32)
    w, b = np.ones(len(ratio)), 0.0
    m, v, mb, vb, step = np.zeros_like(w), np.zeros_like(w), 0.0, 0.0, 0
    batches = [(at, min(at + BATCH, stop)) for start, stop in parts for at in range(start, stop, BATCH)]
    for epoch in range(epochs):
        rate = 0.5 * (1 - epoch / epochs)
        for first, last in batches:
            own = slice(rows.starts[first], rows.starts[last])
            idx = rows.buckets[own]
            x = rows.shares[own] * scale[idx]
            owner = np.repeat(np.arange(last - first), rows.lengths[first:last])
            z = b + np.bincount(owner, x * w[idx], last - first)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[first:last]) / (last - first)
            grad = np.bincount(idx, error[owner] * x, len(w))
            step += 1
            m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad ** 2
            mb, vb = 0.9 * mb + 0.1 * error.sum(), 0.99 * vb + 0.01 * error.sum() ** 2
            fix, fix2 = 1 - 0.9 ** step, 1 - 0.99 ** step
            w -= rate * (m / fix) / (np.sqrt(v / fix2) + 1e-9)
            b -= rate * (mb / fix) / (np.sqrt(vb / fix2) + 1e-9)
    return (w * ratio * gain).astype(np.float32), float(b)


def toxicity_scores(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Adds ``toxicity`` (0 to 1, higher: likelier toxic) to every row of ``docs``.

    Whole texts are scored.  A null or empty text, or one shorter than every n-gram, gets
    the model's score for no evidence.  A column already named ``toxicity`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kept = docs.drop("toxicity")

    def score(batches):
        weights, bias = shared.value
        for block in blocks(batches):
            codes, ends = code_points(block.column("text"))
            total, grams = np.full(block.num_rows, 0.0), np.zeros(block.num_rows)
            for n, buckets in ngram_buckets(lower(codes), ORDERS, BITS):
                stops = np.maximum(ends[:-1], ends[1:] - n + 1)
                total += segment_sums(weights[buckets], ends[:-1], stops)
                grams += stops - ends[:-1]
            z = np.clip(bias + total / np.maximum(grams, 1), -30, 30)
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.array(1 / (1 + np.exp(-z)))], [*block.schema.names, "toxicity"])

    return kept.mapInArrow(score, added(kept, "toxicity double"))
