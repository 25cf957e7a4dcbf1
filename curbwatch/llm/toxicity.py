"""Toxicity categories by a classifier chain.

The categories are predicted one after the other.  Each one's linear model reads
the words of a document and the probabilities that the chain gave for the
earlier categories.  In training these probabilities are out-of-fold: a document
gets them from models that never saw its labels, as a new document will.

Spark reduces documents to hashed terms.  The models, a few megabytes, are
fitted on a bounded sample of labelled documents; then every document is scored
where it lies."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELLED = 20_000
FOLDS = 3
FEATURES = 1 << 18
STEMS = (4, 5)
EPOCHS = 8
STEP = 0.1
MIN_DOCUMENTS = 10
PRIOR = 5  # documents without news that a term's odds are mixed with
_BATCH = 256


def terms(text: Column) -> Column:
    """Hashes (below FEATURES) of the distinct lower-case words of a text and of
    the first letters of longer ones, which inflected and compound words share."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))
    hashed = [F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(FEATURES)).cast("int"))]
    hashed += [F.transform(F.filter(words, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.pmod(F.xxhash64(F.lit(n), F.substring(w, 1, n)), F.lit(FEATURES)).cast("int"))
               for n in STEMS]
    return F.array_distinct(F.concat(*hashed))


@dataclass
class Documents:
    """Terms of several documents, one after the other, and earlier probabilities."""
    terms: np.ndarray
    starts: np.ndarray  # one more than documents
    earlier: np.ndarray  # documents x categories so far

    @classmethod
    def of(cls, column: pa.ListArray) -> Documents:
        return cls(column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64),
                   np.zeros((len(column), 0)))

    def rows(self, chosen: np.ndarray) -> Documents:
        lengths = np.diff(self.starts)[chosen]
        starts = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(self.starts[:-1][chosen] - starts[:-1], lengths) + np.arange(starts[-1])
        return Documents(self.terms[at], starts, self.earlier[chosen])


    def renumbered(self, kept: np.ndarray) -> Documents:
        """Only the terms `kept`, as positions in it."""
        number = np.full(FEATURES, -1)
        number[kept] = np.arange(len(kept))
        terms = number[self.terms]
        before = np.concatenate([[0], np.cumsum(terms >= 0)])
        return Documents(terms[terms >= 0], before[self.starts], self.earlier)


@dataclass
class Linear:
    """Logistic regression on terms and earlier probabilities."""
    words: np.ndarray
    earlier: np.ndarray
    bias: float
    threshold: float = 0.5

    def predict(self, docs: Documents) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.words[docs.terms], dtype=np.float64)])
        z = sums[docs.starts[1:]] - sums[docs.starts[:-1]] + docs.earlier @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(docs: Documents, labels: np.ndarray) -> Linear:
    """Fit by stochastic gradients with a step size for each weight.

    A term counts by how much more often its documents have the label than
    others do; one in fewer than `MIN_DOCUMENTS` of them would only be learnt by
    heart and counts nothing.  Labels that are all equal, or none at all, give
    that value (or 0) for every document."""
    words, earlier = np.zeros(FEATURES, np.float32), np.zeros(docs.earlier.shape[1])
    if len(np.unique(labels)) < 2:
        return Linear(words, earlier, 30.0 if len(labels) and labels[0] else -30.0)
    kept = np.flatnonzero(np.bincount(docs.terms, minlength=FEATURES) >= MIN_DOCUMENTS)
    docs = docs.renumbered(kept)
    share = labels.mean()
    holders = np.bincount(docs.terms, minlength=len(kept))
    labelled = np.bincount(docs.terms, np.repeat(labels, np.diff(docs.starts)), len(kept))
    usual = np.log(share / (1 - share))
    scale = np.log((labelled + PRIOR * share) / (holders - labelled + PRIOR * (1 - share))) - usual
    model = Linear(np.zeros(len(kept)), earlier, float(usual))
    seen, seen_earlier = np.full(len(kept), 1e-6), np.full(len(earlier), 1e-6)
    random = np.random.default_rng(0)
    for _ in range(EPOCHS):
        order = random.permutation(len(labels))
        for k in range(0, len(order), _BATCH):
            batch = docs.rows(order[k:k + _BATCH])
            error = (model.predict(batch) - labels[order[k:k + _BATCH]]) / len(batch.earlier)
            slope = np.bincount(batch.terms, np.repeat(error, np.diff(batch.starts)), len(kept)) * scale
            seen += slope**2
            model.words -= STEP * scale * slope / np.sqrt(seen)
            slope = error @ batch.earlier
            seen_earlier += slope**2
            model.earlier -= STEP * slope / np.sqrt(seen_earlier)
    words[kept] = model.words
    model.words = words
    return model


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The probability from which on calling documents positive gives the best F1."""
    if not labels.any():
        return 1.0
    order = np.argsort(-scores)
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + labels.sum())
    at = int(f1.argmax())
    return float(scores[order[at:at + 2]].mean())


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], max_labelled: int = MAX_LABELLED) -> list[Linear]:
    """A model for each of the 0/1 columns `categories` of `labels` (by doc_id), in order.

    At most `max_labelled` labelled documents train, chosen by a hash of their
    id.  Out-of-fold predictions also set each model's threshold.  A null label leaves a document out of that category only; of repeated
    labels the largest counts."""
    chosen = (labels.where("doc_id is not null").groupBy("doc_id").agg(*[F.max(c).cast("double").alias(c) for c in categories])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    # At most max_labelled rows of a few numbers are broadcast, and as many with their terms collected.
    table = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", *categories, terms(F.col("text")).alias("terms")).toArrow().sort_by("doc_id")
    sample = Documents.of(table["terms"].combine_chunks())
    fold = np.random.default_rng(0).integers(0, FOLDS, table.num_rows)
    chain = []
    for category in categories:
        values = table[category].to_numpy()
        known = ~np.isnan(values)
        chain.append(fit(sample.rows(np.flatnonzero(known)), values[known]))
        unseen = np.zeros(table.num_rows)
        for k in range(FOLDS):
            others = np.flatnonzero(known & (fold != k))
            unseen[fold == k] = fit(sample.rows(others), values[others]).predict(sample.rows(np.flatnonzero(fold == k)))
        chain[-1].threshold = best_threshold(unseen[known], values[known])
        sample.earlier = np.column_stack([sample.earlier, unseen])
    return chain


def predict(docs: DataFrame, chain: list[Linear], carry: list[str]) -> DataFrame:
    """`carry` columns of all `docs`, as the struct `doc`, and `probabilities`, one
    for each category in order.  Null and empty texts are scored as having no words."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    @F.arrow_udf("array<double>")
    def score(column: pa.Array) -> pa.Array:
        batch = Documents.of(column)
        for model in shared.value:
            batch.earlier = np.column_stack([batch.earlier, model.predict(batch)])
        return pa.array(list(batch.earlier), pa.list_(pa.float64()))

    return docs.select(F.struct(*carry).alias("doc"), score(terms(F.col("text"))).alias("probabilities"))
