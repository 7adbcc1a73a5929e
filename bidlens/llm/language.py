"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed character n-grams, and a linear
softmax turns the average into language probabilities (Joulin et al., "Bag of Tricks for
Efficient Text Classification", 2017).  Both layers are trained by stochastic gradient
descent in numpy.  A temperature is fitted on texts kept out of the descent, so that the
score is a calibrated probability, and the rejection threshold is set from the same texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.samples import SparseRows, balanced_sample, ngram_counts, shuffled
from bidlens.llm.text import (added, blocks, code_points, lower, ngram_buckets,
                              segment_sums)
from bidlens.session import ship_package

ORDERS = (1, 2, 3, 4)
BITS = 17
SAMPLE = 3000
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``table[bucket]`` holds an n-gram's contribution to each language's logit."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float


def fit_languages(labelled: DataFrame, sample: int = SAMPLE, width: int = 16, epochs: int = 5,
                  lost: float = 0.001, seed: int = 7) -> LanguageModel:
    """Learns from ``labelled(doc_id, text, lang)``; rows with a null in any of them are left out.

    At most ``sample`` documents are used, balanced between the languages; their whole texts
    are read.  ``lost`` is the share of correctly recognised texts that rejection may cost.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where(F.col("text").rlike(r"\p{L}"))
    chosen = balanced_sample(known, "doc_id", "lang", sample)
    texts = known.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = SparseRows(shuffled(ngram_counts(texts, "lang", ORDERS, BITS).collect()))
    languages = sorted(set(rows.labels))
    y = np.array([languages.index(x) for x in rows.labels], np.int64)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    held, train = order[:len(order) // 5], order[len(order) // 5:]
    embed = rng.normal(0, 0.1, (1 << BITS, width)).astype(np.float32)
    out = np.zeros((width, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = 1.0 * (1 - epoch / epochs)
        for i in rng.permutation(train):
            own = slice(rows.starts[i], rows.starts[i + 1])
            idx, share = rows.buckets[own], rows.shares[own]
            mean = share @ embed[idx]
            error = _softmax(mean @ out + bias)
            error[y[i]] -= 1
            back = out @ error
            out -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            embed[idx] -= (rate * 20) * share[:, None] * back
    table = embed @ out
    logits = np.array([rows.shares[s:e] @ table[rows.buckets[s:e]] + bias for s, e in
                       zip(rows.starts[held], rows.starts[held + 1])]).reshape(len(held), len(languages))
    temperature, threshold = _calibrate(logits, y[held], lost)
    return LanguageModel(languages, table.astype(np.float32), bias, temperature, threshold)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _calibrate(logits: np.ndarray, y: np.ndarray, lost: float) -> tuple[float, float]:
    """The temperature with the least log loss, and the score below which texts are rejected."""
    if not len(y) or logits.shape[1] < 2:
        return 1.0, 0.0
    grid = np.geomspace(0.2, 20, 60)
    losses = [-np.log(_softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean() for t in grid]
    temperature = float(grid[int(np.argmin(losses))])
    probs = _softmax(logits / temperature)
    right = probs.max(axis=1)[probs.argmax(axis=1) == y]
    # A text that one language claims more of than all others together is never rejected.
    return temperature, float(min(np.quantile(right, lost), 0.5)) if len(right) else 0.0


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred``, ``lang_score`` and ``lang_rejected`` to every row of ``docs``.

    Whole texts are read.  A null text, or one without a letter, is ``und`` with score 0 and
    is rejected; so is every text when nothing was learned.  Columns already carrying these
    names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "lang_score", "lang_rejected")
    names = kept.columns
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def identify(batches):
        m = shared.value
        for block in blocks(batches):
            n_rows = block.num_rows
            seen = np.asarray(block.column("_readable")).astype(bool) & bool(m.languages)
            best, score = np.zeros(n_rows, np.int64), np.zeros(n_rows)
            if m.languages:
                codes, ends = code_points(block.column("text"))
                total, grams = np.zeros((n_rows, len(m.languages))), np.zeros(n_rows)
                for n, buckets in ngram_buckets(lower(codes), ORDERS, BITS):
                    stops = np.maximum(ends[:-1], ends[1:] - n + 1)
                    total += segment_sums(m.table[buckets], ends[:-1], stops)
                    grams += stops - ends[:-1]
                logits = total / np.maximum(grams, 1)[:, None] + m.bias
                probs = _softmax(logits / m.temperature)
                best, score = probs.argmax(axis=1), probs.max(axis=1)
            found = [m.languages[b] if s else UNKNOWN for b, s in zip(best, seen)]
            score = np.where(seen, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in names), pa.array(found, pa.string()),
                 pa.array(score), pa.array(~seen | (score < m.threshold))],
                [*names, "lang_pred", "lang_score", "lang_rejected"])

    schema = added(kept, "lang_pred string, lang_score double, lang_rejected boolean")
    return kept.withColumn("_readable", readable).mapInArrow(identify, schema)
