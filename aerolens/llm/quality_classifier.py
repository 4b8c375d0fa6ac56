"""A text quality classifier learned from trusted positives and unlabelled text.

Good documents are marked reliably, bad ones rarely and unevenly.  So the classifier
learns from marked good texts (positives), from texts as they come (unlabelled) and
from an estimate of the share of good texts, the class prior, which needs no marked
bad texts either.  It minimises the non-negative unbiased risk

    prior * E_pos[loss(+)] + max(0, E_unl[loss(-)] - prior * E_pos[loss(-)])

where the second term estimates the risk on bad texts without having any, and is
kept from turning negative, which would mean overfitting.

The score uses the text alone: how it is written, not what it is about.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.sources.tables import table_path

_BYTE_GROUPS = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    bytes(range(128, 256)),
    *(bytes([b]) for b in string.punctuation.encode()),
]
_GROUP_OF_BYTE = np.zeros((256, len(_BYTE_GROUPS)))
for _i, _group in enumerate(_BYTE_GROUPS):
    _GROUP_OF_BYTE[list(_group), _i] = 1.0

#: Feature names are positional: byte group shares, then the four word measures.
N_FEATURES = len(_BYTE_GROUPS) + 4


@dataclass(frozen=True)
class LearningSettings:
    """``sample`` bounds the positives and the unlabelled texts that are learned from, each."""

    sample: int = 20_000
    steps: int = 1500
    rate: float = 0.05
    decay: float = 1e-4
    prior_rounds: int = 2


@dataclass(frozen=True)
class QualityModel:
    """A linear score over standardised features, squashed to 0..1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def text_features(text: str) -> np.ndarray:
    """Shares of byte groups (as square roots), length, variety and doubled words of a whole text."""
    raw = text.encode()
    words = raw.split()
    n = len(words)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) if raw else np.zeros(256)
    shares = np.sqrt(counts @ _GROUP_OF_BYTE / max(1, len(raw)))
    doubled = sum(map(bytes.__eq__, words, words[1:])) / max(1, n)
    # Variety falls with length as running text repeats common words; Herdan's ratio allows for that.
    variety = np.log1p(len(set(words))) / np.log1p(n) if n else 1.0
    mean_length = np.log1p(sum(map(len, words)) / max(1, n))
    return np.concatenate([shares, [np.log1p(n) / 10, variety, doubled, mean_length]])


def learn(positive: np.ndarray, unlabelled: np.ndarray, prior: float, settings: LearningSettings) -> QualityModel:
    """Minimise the non-negative risk with the sigmoid loss by Adam."""
    everything = np.vstack([positive, unlabelled])
    mean, scale = everything.mean(0), everything.std(0) + 1e-3
    pos, unl = (np.clip((x - mean) / scale, -8, 8) for x in (positive, unlabelled))
    pos, unl = (np.hstack([x, np.ones((len(x), 1))]) for x in (pos, unl))
    w = np.zeros(pos.shape[1])
    w[-1] = 1.0
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, settings.steps + 1):
        # Sigmoid loss: loss(+) = 1 - s, loss(-) = s, with s the score; ds = s (1 - s).
        s_pos, s_unl = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (pos, unl))
        slope_pos = (s_pos * (1 - s_pos)) @ pos / len(pos)
        slope_unl = (s_unl * (1 - s_unl)) @ unl / len(unl)
        negative_risk = s_unl.mean() - prior * s_pos.mean()
        if negative_risk >= 0:
            gradient = -prior * slope_pos + slope_unl - prior * slope_pos
        else:
            gradient = prior * slope_pos - slope_unl
        gradient = gradient + settings.decay * w
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w = w - settings.rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, settings: LearningSettings) -> float:
    """The share of good texts among the unlabelled ones, without knowing any bad text.

    A classifier learns to tell positives from unlabelled texts on one half of both.  On
    the other half, the texts that it scores above some threshold are a share of the
    positives and a smaller one of the unlabelled.  Where only good texts score that high,
    the ratio of the two shares is the prior; elsewhere it is larger.  So the smallest ratio
    counts, after an allowance for chance that grows as the shares shrink.  A classifier
    learned with this prior separates better and gives the next estimate.  Each estimate
    is the mean over both ways to use the halves.
    """
    prior = 0.5  # equal weights for both kinds make the risk that of telling them apart
    if min(len(positive), len(unlabelled)) < 2:
        return prior
    for _ in range(settings.prior_rounds):
        found = []
        for own in (0, 1):
            model = learn(positive[own::2], unlabelled[own::2], prior, settings)
            pos, unl = (np.sort(model.score(x[1 - own :: 2])) for x in (positive, unlabelled))
            thresholds = np.unique(pos)
            share_pos, share_unl = (1 - np.searchsorted(x, thresholds) / len(x) for x in (pos, unl))
            chance = sum(np.sqrt(np.log(40) / (2 * len(x))) for x in (pos, unl))
            best = np.argmin((share_unl + chance) / share_pos)
            found.append(share_unl[best] / share_pos[best])
        prior = float(np.clip(np.mean(found), 0.01, 0.99))
    return prior


def held_out(doc_id: Column) -> Column:
    """The third of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def _features_of(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """Features of the documents with the given ids, a list whose length the settings bound."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"features": pa.array(rows, pa.list_(pa.float64()))})

    chosen = docs.join(F.broadcast(ids), "doc_id", "left_semi").select("text")
    rows = chosen.mapInArrow(run, "features array<double>").collect()
    return np.array([r["features"] for r in rows]).reshape(-1, N_FEATURES)


def learn_from_tables(docs: DataFrame, labels: DataFrame, settings: LearningSettings = LearningSettings()) -> QualityModel:
    """Learn from labelled good documents and from documents as they come.

    Both samples are the documents with the smallest hash, at most
    ``settings.sample`` of each, so they do not depend on order or partitioning.
    Held-out documents take no part, and neither do labels of bad documents.  Without
    any good document every score is 0.5.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    good = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality").where(~held_out(F.col("doc_id")) & (F.col("quality") == 1))

    def sample(ids: DataFrame) -> DataFrame:
        return ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.sample)

    positive = _features_of(docs, sample(good))
    if not len(positive):
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), 0.0)
    unlabelled = _features_of(docs, sample(docs.where(~held_out(F.col("doc_id")))))
    # The order of rows depends on their partitions, the halves of the estimate must not.
    positive, unlabelled = (x[np.lexsort(x.T)] for x in (positive, unlabelled))
    return learn(positive, unlabelled, estimate_prior(positive, unlabelled, settings), settings)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: better) to ``doc_id``; one row per input row.

    Null and empty texts are scored like any other, from zero counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_features(t.as_py() or "") for t in batch.column("text")])
            scores = model.score(rows.reshape(-1, N_FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, score double")


def keep_good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores 0.5 or more, all columns unchanged."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_features(t.as_py() or "") for t in batch.column(at)])
            yield batch.filter(pa.array(model.score(rows.reshape(-1, N_FEATURES)) >= 0.5))

    return docs.mapInArrow(run, docs.schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the labels of two thirds of the documents and score all documents."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    return score_documents(docs, learn_from_tables(docs, labels)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
