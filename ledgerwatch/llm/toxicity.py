"""Toxicity scores from a weighted grammar of clauses.

A word is not toxic by itself: "you idiot" differs from "he said nobody is an idiot". So
texts are read clause by clause by a finite-state transducer that is composed of small ones:

* negation    -- a negation covers the few words that follow it;
* speech      -- a verb of saying makes the rest of its clause somebody else's words;
* threat      -- a verb of violence waits for a target to become a threat;
* aim         -- a target, or the start of a clause, aims the insults that follow at somebody;
* insult      -- an insult gives its weight to the clause, as direct, negated or reported, and a
  direct one that is aimed at somebody counts once more than one that is only mentioned.

What counts as an insult, in any language, is learned from labelled texts: a word's weight is
how much oftener it turns up in toxic texts than in others, counted over distinct preceding
words, so that a hundred copies of one text are no more evidence than one. A logistic model
of the weights that the clauses gave turns them into a score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import read_corpus, texts_of
from ledgerwatch.llm.quality_model import held_out, labelled_sample

# Labelled texts to learn from, at most, and the entries that the learned lexicon can have.
TRAINING_TEXTS = 10_000
LEXICON_WORDS = 5_000
# A word is an insult if its distinct contexts in toxic texts are at least so many, and it is
# at least so many times (as a logarithm) likelier there.
MIN_CONTEXTS = 3
MIN_WEIGHT = 2.5
THRESHOLD = 0.7

# Function words of English, German, French and Spanish.
NEGATIONS = frozenset("not no never nobody isn't nicht kein keine nie ne pas jamais nunca tampoco".split())
SPEECH_VERBS = frozenset("said says told wrote quoted sagte schrieb dit écrit dijo escribió".split())
TARGETS = frozenset("you your him her them dich dir euch ihn te vous toi lui usted ti le les".split())
VIOLENCE = frozenset("kill hurt murder shoot stab strangle töten erschießen tuer frapper matar golpear".split())

_TOKENS = re.compile(r"[^\W\d_]+(?:'t)?|[.!?;:\n]").findall
_CLAUSE_ENDS = frozenset(".!?;:\n")

# The small transducers: (state, symbol) -> next state; any other symbol leads to the state
# under None, or changes nothing. Every clause starts in the first state.
_NEGATION = {
    ("plain", "negation"): "negated",
    ("negated", None): "fading",
    ("fading", None): "last",
    ("last", None): "plain",
    ("fading", "negation"): "negated",
    ("last", "negation"): "negated",
}
_SPEECH = {("direct", "speech"): "reported"}
_THREAT = {("calm", "violence"): "armed", ("armed", "target"): "calm"}
_AIM = {("opening", None): "loose", ("opening", "target"): "aimed", ("opening", "insult"): "aimed", ("loose", "target"): "aimed"}
_SYMBOLS = ("word", "negation", "speech", "target", "violence", "insult")
# What an arc of the composed transducer can add to.
OUTPUTS = ("insult", "negated_insult", "reported_insult", "threat", "aimed_insult")
# The least that each output counts: an aimed insult always weighs more than a mention.
LEAST_FACTORS = np.array([0.0, 0.0, 0.0, 0.0, 0.25])


def _step(machine: dict, state: str, symbol: str) -> str:
    return machine.get((state, symbol), machine.get((state, None), state))


def _compose() -> dict[tuple[int, str], tuple[int, tuple[int, ...]]]:
    """The transducers side by side, as one: (state, symbol) -> (next state, outputs)."""
    states = list(product(("plain", "negated", "fading", "last"), ("direct", "reported"), ("calm", "armed"), ("opening", "loose", "aimed")))
    number = {state: i for i, state in enumerate(states)}
    arcs = {}
    for state, symbol in product(states, _SYMBOLS):
        negation, speech, threat, aim = state
        outputs = ()
        if symbol == "insult":
            direct = (0,) if aim == "loose" else (0, 4)
            outputs = (1,) if negation != "plain" else (2,) if speech == "reported" else direct
        elif symbol == "target" and threat == "armed" and negation == "plain" and speech == "direct":
            outputs = (3,)
        machines = (_NEGATION, _SPEECH, _THREAT, _AIM)
        after = tuple(_step(machine, part, symbol) for machine, part in zip(machines, state, strict=True))
        arcs[number[state], symbol] = number[after], outputs
    return arcs


_ARCS = _compose()
_FIXED_SYMBOLS = (
    dict.fromkeys(TARGETS, "target")
    | dict.fromkeys(VIOLENCE, "violence")
    | dict.fromkeys(SPEECH_VERBS, "speech")
    | dict.fromkeys(NEGATIONS, "negation")
)
THREAT_WEIGHT = 4.0


def tokens(text: str) -> list[str]:
    """Lower-case words and the signs that end a clause."""
    return _TOKENS(text.lower())


@dataclass
class ToxicityModel:
    """A lexicon of weighted insults, and how much each output of the grammar counts."""

    lexicon: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0
    factors: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.5, 0.5, 1.0, 0.5]))

    def clause_weights(self, text: str) -> tuple[float, ...]:
        """The summed weights of a text's clauses, by output."""
        totals = [0.0] * len(OUTPUTS)
        words = tokens(text)
        if self.lexicon.keys().isdisjoint(words) and VIOLENCE.isdisjoint(words):
            return tuple(totals)  # no arc that these words take has an output
        state = 0
        for word in words:
            if word in _CLAUSE_ENDS:
                state = 0
                continue
            weight = self.lexicon.get(word)
            symbol = "insult" if weight else _FIXED_SYMBOLS.get(word, "word")
            state, outputs = _ARCS[state, symbol]
            for output in outputs:
                totals[output] += weight or THREAT_WEIGHT
        return tuple(totals)

    def score(self, weights: np.ndarray) -> np.ndarray:
        """From 0 to 1, for one row of clause weights per text."""
        return 1 / (1 + np.exp(-(self.bias + np.log1p(weights) @ self.factors)))


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Weighted insults from ``text, label`` rows, by the distinct words that precede them."""

    @F.arrow_udf("array<string>")
    def words(text: pa.Array) -> pa.Array:
        return pa.array([["."] + tokens(t) for t in texts_of(text)], pa.list_(pa.string()))

    pairs = sample.select("label", words("text").alias("w")).select(
        "label", F.explode(F.arrays_zip(F.expr("slice(w, 2, size(w))").alias("word"), F.col("w").alias("before")))
    )
    contexts = (
        pairs.select("col.word", "col.before", "label")
        .where(F.col("word").isNotNull() & ~F.col("word").isin(*_CLAUSE_ENDS, *_FIXED_SYMBOLS))
        .groupBy("word", "before")
        .agg(F.max("label").alias("toxic"), F.min("label").alias("always"))
    )
    counts = contexts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("always")).alias("clean"))
    # Both kinds of text as if they were equally common; half a context more for each.
    balance = sample.agg(F.sum("label").alias("n"), F.count("*").alias("all")).first()
    toxic_texts = balance["n"] or 0
    if not 0 < toxic_texts < balance["all"]:
        return {}
    odds = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * ((balance["all"] - toxic_texts) / toxic_texts)
    rows = (
        counts.where(F.col("toxic") >= MIN_CONTEXTS)
        .select("word", F.log(odds).alias("weight"))
        .where(F.col("weight") >= MIN_WEIGHT)
        .orderBy(F.desc("weight"), "word")
        .limit(LEXICON_WORDS)
        .collect()
    )
    return {row.word: row.weight for row in rows}


def _logistic(x: np.ndarray, y: np.ndarray, start: np.ndarray, hold: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps; ``hold`` ties the result to ``start``.

    Long steps are shortened: where all texts are already told apart, they lead astray.
    """
    w = start.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w)))
        gradient = x.T @ (p - y) + hold * (w - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold * np.eye(len(w)), gradient)
        w -= step / max(1.0, np.linalg.norm(step))
    return w


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of ``labels.toxic`` from a bounded sample of labelled documents.

    Without toxic labels to learn from, only threats count.
    """
    sample = labelled_sample(docs, labels, "toxic", TRAINING_TEXTS)
    model = ToxicityModel(lexicon=learn_lexicon(sample))

    @F.arrow_udf("array<double>")
    def weigh(text: pa.Array) -> pa.Array:
        return pa.array([model.clause_weights(t) for t in texts_of(text)], pa.list_(pa.float64()))

    rows = sample.select(weigh("text").alias("x"), "label").toArrow()
    weights = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(OUTPUTS))
    columns = np.column_stack((np.ones(len(weights)), np.log1p(weights)))
    start = np.concatenate(([-2.0], model.factors * 2))
    model.bias, *factors = _logistic(columns, rows["label"].to_numpy().astype(float), start)
    model.factors = np.maximum(LEAST_FACTORS, factors)
    return model


def toxicity_scorer(model: ToxicityModel):
    """A function from a text column to its toxicity score (0 to 1); null counts as empty."""

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        weights = np.array([model.clause_weights(t) for t in texts_of(text)]).reshape(-1, len(OUTPUTS))
        return pa.array(model.score(weights))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs``: ``doc_id, held_out, score, predicted``."""
    score = toxicity_scorer(train(docs, labels))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, columns unchanged."""
    return docs.where(toxicity_scorer(train(docs, labels))(F.col("text")) < threshold)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    return score_toxicity(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))
