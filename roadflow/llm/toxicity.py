"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The model is fitted with FTRL-proximal updates: every coordinate has its own
learning rate, and the L1 term keeps the weights of uninformative features at
exactly zero, so the fitted model is a few thousand (feature, weight) pairs
that fit into every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.words import Words, mixed, words_of

MAX_EXAMPLES = 12_000
"""Most labelled texts the model is fitted on, chosen by a hash of their id."""

REJECT_AT = 0.7
MIN_TEXTS = 5  # features in fewer training texts are not learnt
_KINDS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@dataclass(frozen=True)
class Model:
    """Non-zero weights by feature hash (sorted), and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, 32-bit feature) arrays: words, word stems, word pairs, and pairs with one word between."""
    counts = np.diff(words.offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    h = words.hashes
    yield text, (h >> np.uint64(32)).astype(np.uint32)
    yield text, (mixed(words.stems * _KINDS[2]) >> np.uint64(32)).astype(np.uint32)
    for gap, kind in ((1, _KINDS[0]), (2, _KINDS[1])):
        same = text[gap:] == text[:-gap]
        pair = mixed(h[:-gap] * kind + h[gap:])
        yield text[gap:][same], (pair[same] >> np.uint64(32)).astype(np.uint32)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def feature_sets(texts: pa.Array) -> pa.Array:
    """The distinct feature hashes of each text."""
    values, sizes = [], []
    for words in words_of(texts):
        parts = list(_features(words))
        text = np.concatenate([t for t, _ in parts]).astype(np.int64)
        keys = np.unique((text << 32) | np.concatenate([f for _, f in parts]).astype(np.int64))
        values.append(keys.astype(np.uint32).view(np.int32))
        sizes.append(np.bincount(keys >> 32, minlength=len(words.offsets) - 1))
    ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else np.zeros(1)
    flat = np.concatenate(values) if values else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def ftrl(
    examples: list[np.ndarray], labels: np.ndarray, size: int,
    rate: float = 2.0, smoothing: float = 1.0, l1: float = 4.0, l2: float = 0.0, epochs: int = 5,
) -> tuple[np.ndarray, float]:
    """FTRL-proximal fit over examples given as arrays of present coordinates; weights and intercept."""
    z, n = np.zeros(size), np.zeros(size)
    bias, bias_n = 0.0, 0.0

    def weights(at):
        push, seen = z[at], n[at]
        return np.where(np.abs(push) > l1, (np.sign(push) * l1 - push) / ((smoothing + np.sqrt(seen)) / rate + l2), 0.0)

    order = np.random.default_rng(1)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at = examples[i]
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -35, 35))) - labels[i]
            grown = n[at] + error * error
            z[at] += error - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
            bias_n += error * error
            bias -= rate * error / (smoothing + np.sqrt(bias_n))
    return weights(np.arange(size)), bias


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples, labels, order = [], [], []
    for batch in batches:
        column = batch.column("features")
        ends = column.offsets.to_numpy()
        flat = column.values.to_numpy().view(np.uint32)
        examples += [flat[a:b].copy() for a, b in zip(ends[:-1], ends[1:])]
        labels.append(batch.column("label").to_numpy())
        order.append(batch.column("order").to_numpy())
    if not examples:
        return
    every = np.concatenate(examples)
    every.sort()
    # In sorted features, one that recurs MIN_TEXTS - 1 places later is in enough texts.
    later = every[MIN_TEXTS - 1 :]
    common = np.unique(later[later == every[: len(later)]])
    del every, later
    for i, features in enumerate(examples):
        place = np.searchsorted(common, features)
        place[place == len(common)] = 0
        examples[i] = place[common[place] == features].astype(np.int32) if len(common) else place[:0]
    by_order = np.argsort(np.concatenate(order), kind="stable")  # the same model whatever order the rows arrive in
    weights, bias = ftrl([examples[i] for i in by_order], np.concatenate(labels)[by_order], len(common))
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_pydict({
        "feature": pa.array(np.append(common[used].astype(np.int64), -1), pa.int64()),
        "weight": pa.array(np.append(weights[used], bias), pa.float64()),
    })


def fit(labelled: DataFrame, id_column: str, text: str, label: str, max_examples: int = MAX_EXAMPLES) -> Model:
    """Fit a model on at most about ``max_examples`` of the labelled texts.

    Rows with a null label are left out, null texts count as empty.  With no
    labelled rows the model scores every text 0.  ``id_column`` only picks the
    sample and its order; it is never a feature.
    """
    labelled = labelled.filter(F.col(label).isNotNull())
    total = labelled.count()
    share = F.pmod(F.xxhash64(F.col(id_column)), F.lit(1 << 20)) / float(1 << 20)
    sample = labelled.filter(share < max_examples / max(total, 1)).select(
        F.xxhash64(F.col(id_column), F.col(text)).alias("order"),
        feature_sets(F.col(text)).alias("features"), F.col(label).cast("double").alias("label"),
    )
    fitted = sample.repartition(1).mapInArrow(_fit, "feature long, weight double").toArrow()
    feature, weight = fitted["feature"].to_numpy(), fitted["weight"].to_numpy()
    real = feature >= 0
    return Model(feature[real].astype(np.uint32), weight[real], float(weight[~real].sum()) if len(weight) else -35.0)


def score(model: Model, text: str | Column) -> Column:
    """Probability (0 to 1) that each whole text is toxic; null and empty texts get the intercept's."""
    low = (1 << 20) - 1
    known = np.zeros(low + 1, bool)
    known[model.features & np.uint32(low)] = True

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        out = np.full(len(texts), model.intercept)
        for words in words_of(texts):
            hits = []
            for number, feature in _features(words) if len(model.features) else ():
                near = known[feature & np.uint32(low)]
                number, feature = number[near], feature[near]
                place = np.minimum(np.searchsorted(model.features, feature), len(model.features) - 1)
                exact = model.features[place] == feature
                hits.append((number[exact].astype(np.int64) << 32) | place[exact])
            if hits:
                found = np.unique(np.concatenate(hits))
                out[words.first_row : words.first_row + len(words.offsets) - 1] += np.bincount(
                    found >> 32, model.weights[found & 0xFFFFFFFF], len(words.offsets) - 1)
        return pa.array(1 / (1 + np.exp(-np.clip(out, -35, 35))))

    return scored(F.col(text) if isinstance(text, str) else text)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def fit_on_tables(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Model:
    """Fit on the labelled documents that are not held out."""
    marks = labels.filter(~held_out() & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").alias("label"))
    share = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1 << 20)) / float(1 << 20)
    # The chosen marks are at most about max_examples rows, so they can go to every task.
    marks = marks.filter(share < max_examples / max(marks.count(), 1))
    return fit(documents.select("doc_id", "text").join(F.broadcast(marks), "doc_id"), "doc_id", "text", "label", max_examples)


def score_documents(spark, folder: str) -> DataFrame:
    """Score every document for toxicity: doc_id, held_out, score, predicted."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_on_tables(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = documents.select("doc_id", held_out().alias("held_out"), score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_AT).cast("int"))
