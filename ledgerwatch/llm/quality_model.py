"""A readable text quality classifier: an additive model with pairwise interactions.

A text becomes a dozen numbers (share of signs, of capitals, of repeated words and so on).
Each feature is cut into bins, and the model holds one value per bin: its lookup table. A
few pairs of features have a two-dimensional table too. A text's log-odds are the sum of the
values that its bins name, so every score can be read off as a list of contributions, and
scoring a batch is a handful of array lookups.

The tables are learned by cyclic boosting: the features take turns, each time a shallow tree
over the bins of one feature is fitted to what the model still gets wrong, and a small part
of it is added to that feature's table. Pairs are boosted the same way afterwards.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import read_corpus, texts_of

# Labelled texts that a model is trained on, at most; they are chosen by a hash of their id.
TRAINING_TEXTS = 20_000
BINS = 24
ROUNDS = 150
PAIR_ROUNDS = 60
PAIRS = 6
LEARNING_RATE = 0.15
# Added to each leaf's weight, which keeps leaves of few texts near zero.
SHRINKAGE = 2.0
THRESHOLD = 0.5

FEATURES = (
    "log_words",
    "word_length",
    "distinct_words",
    "same_as_previous_word",
    "commonest_word",
    "letters",
    "capitals",
    "digits",
    "signs",
    "sentence_ends",
    "words_per_line",
    "repeated_lines",
)
_DIGITS = b"0123456789"
_CAPITALS = bytes(range(65, 91))
_SMALL = bytes(range(97, 123))
_SPACES = b" \t\n\r\x0b\x0c"
_SENTENCE_SIGNS = b".,;:?'-\"()"
_LETTERS = _CAPITALS + _SMALL + bytes(range(128, 256))


def text_features(text: str) -> tuple[float, ...]:
    """The numbers behind a score, in the order of ``FEATURES``; an empty text has zeros."""
    octets = text.encode()
    words = octets.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, visible = len(words), len(octets) - _count(octets, _SPACES)
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    lines = [line for line in octets.split(b"\n") if line.strip()]
    letters = _count(octets, _LETTERS)
    signs = visible - letters - _count(octets, _DIGITS) - _count(octets, _SENTENCE_SIGNS)
    return (
        math.log1p(n),
        visible / n,
        len(counts) / n**0.8,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        max(counts.values()) / n,
        letters / visible,
        _count(octets, _CAPITALS) / max(1, letters),
        _count(octets, _DIGITS) / visible,
        signs / visible,
        sum(map(octets.count, (b". ", b".\n", b"! ", b"? "))) / n,
        math.log1p(n / len(lines)),
        1 - len(set(lines)) / len(lines),
    )


def _count(octets: bytes, of: bytes) -> int:
    return len(octets) - len(octets.translate(None, of))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + SHRINKAGE)


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """Where to cut a row of bins in two, and how much better the halves fit than the whole."""
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    if not len(left_g):
        return 0, 0.0
    all_g, all_w = gradient.sum(), weight.sum()
    gain = left_g * _leaf(left_g, left_w) + (all_g - left_g) * _leaf(all_g - left_g, all_w - left_w)
    best = int(np.argmax(gain))
    return best + 1, float(gain[best] - all_g * _leaf(all_g, all_w))


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow regression tree over neighbouring bins: the value of each bin."""
    cut, gain = _best_cut(gradient, weight) if depth else (0, 0.0)
    if gain <= 0:
        return np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))
    return np.concatenate(
        [_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)]
    )


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over two features: one cut along one of them, then one along the other in each half."""

    def split(g: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, float]:
        cut, _ = _best_cut(g.sum(axis=1), w.sum(axis=1))
        halves = [_tree(g[s].sum(axis=0), w[s].sum(axis=0), 1) for s in (slice(0, cut), slice(cut, None))]
        table = np.repeat(np.stack(halves), [cut, len(g) - cut], axis=0)
        return table, float((g * table).sum())

    (rows, row_gain), (columns, column_gain) = split(gradient, weight), split(gradient.T, weight.T)
    return rows if row_gain >= column_gain else columns.T


@dataclass
class AdditiveModel:
    """Lookup tables whose sum is a text's log-odds of being good."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=lambda: [np.empty(0)] * len(FEATURES))
    tables: list[np.ndarray] = field(default_factory=lambda: [np.zeros(1)] * len(FEATURES))
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(self.edges)])

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(bins.shape[1], self.base)
        for table, own in zip(self.tables, bins, strict=True):
            total += table[own]
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return total

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(self.bins(features))))


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables from features (one row per text) and 0/1 labels.

    Without labels of both kinds the model gives every text the share of label 1, or 0.5
    without any label.
    """
    good = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(base=float(np.log(good / (1 - good))))
    if len(np.unique(labels)) < 2:
        return model
    levels = np.linspace(0, 1, BINS + 1)[1:-1]
    model.edges = [np.unique(np.quantile(column, levels)) for column in features.T]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    bins = model.bins(features)
    odds = np.full(len(labels), model.base)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for j, table in enumerate(model.tables):
            error, weight = errors()
            step = LEARNING_RATE * _tree(
                np.bincount(bins[j], error, len(table)), np.bincount(bins[j], weight, len(table))
            )
            table += step
            odds += step[bins[j]]

    def grids(a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = len(model.tables[a]), len(model.tables[b])
        cell = bins[a] * shape[1] + bins[b]
        error, weight = errors()
        size = shape[0] * shape[1]
        return cell, np.bincount(cell, error, size).reshape(shape), np.bincount(cell, weight, size).reshape(shape)

    def gain(pair: tuple[int, int]) -> float:
        _, gradient, weight = grids(*pair)
        return float((gradient * _pair_tree(gradient, weight)).sum())

    candidates = [(a, b) for a in range(len(FEATURES)) for b in range(a)]
    for pair in sorted(candidates, key=gain, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros((len(model.tables[pair[0]]), len(model.tables[pair[1]])))
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            cell, gradient, weight = grids(*pair)
            step = LEARNING_RATE * _pair_tree(gradient, weight)
            table += step
            odds += step.ravel()[cell]
    return model


def held_out(doc_id: Column) -> Column:
    """True for the third of all ids whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int = TRAINING_TEXTS) -> DataFrame:
    """``text, label`` of at most ``limit`` labelled documents, none of them held out.

    They are chosen by a hash of the id, so each run over the same labels takes the same.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(limit)
    )
    # At most ``limit`` pairs of numbers, so every task can have them.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def train(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """A model of ``labels.quality`` from a bounded sample of labelled documents."""

    @F.arrow_udf("array<double>")
    def features_of(text: pa.Array) -> pa.Array:
        return pa.array([text_features(t) for t in texts_of(text)], pa.list_(pa.float64()))

    rows = labelled_sample(docs, labels, "quality").select(features_of("text").alias("x"), "label").toArrow()
    features = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return fit(features, rows["label"].to_numpy().astype(float))


def quality_scorer(model: AdditiveModel):
    """A function from a text column to its quality score (0 to 1); null counts as empty."""

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        features = np.array([text_features(t) for t in texts_of(text)]).reshape(-1, len(FEATURES))
        return pa.array(model.score(features))

    return score


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs``: ``doc_id, held_out, score, predicted``."""
    score = quality_scorer(train(docs, labels))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))
