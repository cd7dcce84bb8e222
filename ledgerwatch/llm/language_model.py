"""Language-model scores of texts, from a probabilistic suffix tree over words.

A word's probability depends on the words before it, on as many of them as tell something:

* The root of the tree knows every word of the training texts, with one added to each count.
* A context (one word or more) becomes a state if what follows it differs enough from what
  follows its shorter suffix: the bits that it saves over the training texts must pay for the
  next words that it lists.
* A state's own counts are discounted, and what is left goes to its longest suffix that is a
  state too. So every state gives a probability to every word, and they add up to one.
* A text is scored word by word, each time in the state of the longest suffix so far.

Contexts are found length by length. A sequence of words can only be frequent if both its
parts without the first and without the last word are, so each pass over the texts counts few
new sequences. Frequent means a fixed share of all words. There can't be more frequent
sequences than the inverse of that share, whatever the size of the corpus, which is why they
fit into a broadcast. All other words stay in a table: texts meet it in a join, and as no rare
word has more than its small share of the rows, none makes a task large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import read_corpus, texts_of, written
from ledgerwatch.llm.words import SPACED_WORDS, Words, find, in_pieces

# Words of a context at most.
CONTEXT_WORDS = 2
# The share of all words from which a word's count is broadcast, and from which a sequence of
# words counts as frequent: at most a million and a hundred thousand of them.
WORD_SHARE = 1e-6
SEQUENCE_SHARE = 1e-5
# Taken off each count of a state, and the bits that each next word in a state must save.
DISCOUNT = 0.5
BITS_PER_WORD = 16.0
PIECE_CHARS = 4_000_000
# The number of the token that ends every text. A word has it only by a chance of one in 2^64.
END = np.uint64(0)


def _tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts, each text followed by the end token, and where the texts end."""
    words = Words(texts, SPACED_WORDS)
    return np.insert(words.codes, words.ends, END), words.ends + np.arange(1, len(texts) + 1)


def _previous(at: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """For each token what ``at`` has for the one before it; -1 at the start of a text."""
    before = np.concatenate(([-1], at[:-1]))
    before[1:][tokens[:-1] == END] = -1
    return before


@dataclass
class Level:
    """The frequent sequences of one length, sorted by key, and how often each occurs.

    A key is the number of the sequence without its last word, times the number of frequent
    words, plus the last word's number.
    """

    keys: np.ndarray
    counts: np.ndarray
    # The number of the same sequence without its first word, one level below.
    suffix: np.ndarray | None = None
    # log10 of the last word's probability after the others.
    log_p: np.ndarray | None = None
    # As a context: log10 of what it leaves to its suffix for other words; NaN if it is no state.
    log_rest: np.ndarray | None = None


@dataclass
class SuffixTree:
    """The part of the model that every task holds: words by their codes, and frequent sequences."""

    total: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    # For each word its number among the frequent ones, or -1.
    frequent: np.ndarray
    levels: list[Level] = field(default_factory=list)

    @property
    def log_whole(self) -> float:
        """log10 of all counts with one added to each, and one for all words that are not known."""
        return float(np.log10(self.total + self.distinct + 1))

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add the frequent sequences that are one word longer, and decide which contexts are states."""
        order = np.argsort(keys)
        longer = Level(keys[order], counts[order])
        if not self.levels:
            longer.log_p = np.log10(longer.counts + 1.0) - self.log_whole
            self.levels.append(longer)
            return
        context, base = self.levels[-1], len(self.levels[0].keys)
        sequence, last = np.divmod(longer.keys, max(base, 1))
        longer.suffix = last if context.suffix is None else find(context.keys, context.suffix[sequence] * base + last)
        count, whole, before = longer.counts.astype(float), context.counts.astype(float), 10 ** context.log_p[longer.suffix]

        def per_context(values: np.ndarray) -> np.ndarray:
            return np.bincount(sequence, values, len(whole))

        own = count / whole[sequence]
        entries, listed = per_context(np.ones(len(count))), per_context(own)
        # Bits saved on the listed words, and lost on all others together.
        other, other_before = np.maximum(1 - listed, 0), np.maximum(1 - per_context(before), 1e-12)
        saved = per_context(count * np.log2(own / before)) + whole * other * np.log2(np.maximum(other, 1e-300) / other_before)
        state = (entries > 0) & (saved >= BITS_PER_WORD * entries)
        rest = other + DISCOUNT * entries / whole
        context.log_rest = np.where(state, np.log10(np.where(state, rest, 1.0)), np.nan)
        smoothed = own - DISCOUNT / whole[sequence] + rest[sequence] * before
        longer.log_p = np.log10(np.where(state[sequence], smoothed, before))
        self.levels.append(longer)

    def endings(self, tokens: np.ndarray) -> list[np.ndarray]:
        """For each length the frequent sequence that ends at each token, or -1; last the keys one word longer."""
        place = find(self.words, tokens)
        found = [np.where(place >= 0, self.frequent[place], -1) if len(self.words) else place]
        for level in [*self.levels[1:], None]:
            before = _previous(found[-1], tokens)
            possible = (before >= 0) & (found[-1] >= 0)
            keys = np.where(possible, before * len(self.levels[0].keys) + found[0], -1)
            found.append(keys if level is None else find(level.keys, keys))
        return [place, *found]

    def score(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: whether it is in ``words``, and log10 of its probability by the root and by the tree.

        Both leave out the root's part (0) for a token that is not in ``words``.
        """
        place, *found, _ = self.endings(tokens)
        known = place >= 0
        if not known.any():
            return known, np.zeros(len(tokens)), np.zeros(len(tokens))
        root = np.where(known, np.log10(self.counts[place] + 1.0) - self.log_whole, 0.0)
        log_p = root
        for context, longer, at, sequence in zip(self.levels, self.levels[1:], found, found[1:]):
            before = _previous(at, tokens)
            rest = np.where(before >= 0, context.log_rest[before], np.nan)
            log_p = np.where(np.isnan(rest), log_p, log_p + rest)
            if len(longer.keys):
                log_p = np.where(sequence >= 0, longer.log_p[sequence], log_p)
        return known, root, log_p


def _counted(docs: DataFrame, keys_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``key, count`` over all texts; ``keys_of`` turns the tokens of some texts into keys."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in in_pieces(texts_of(batch.column(0)), PIECE_CHARS):
                keys, counts = np.unique(keys_of(_tokens(texts)[0]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "count"])

    return docs.select("text").mapInArrow(count, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))


def _collected(counts: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of at least ``least``, which is a share of all words and so bounds their number."""
    table = counts.where((F.col("count") >= least) & (F.col("key") != -1)).toArrow()
    return tuple(table[name].to_numpy() for name in ("key", "count"))


@dataclass
class LanguageModel:
    """A suffix tree, and the counts of all words (``key, count``) as a table."""

    tree: SuffixTree
    words: DataFrame


def train(docs: DataFrame, context_words: int = CONTEXT_WORDS) -> LanguageModel:
    """Learn a model from every text of ``docs``.

    The texts are read once for each length of a sequence. Null and empty texts are an end
    token only; without any text, every probability is one.
    """
    words = written(_counted(docs, lambda tokens: tokens), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    table = words.where(F.col("count") >= WORD_SHARE * total).toArrow()
    codes, counts = table["key"].to_numpy().view(np.uint64), table["count"].to_numpy()
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    often = counts >= SEQUENCE_SHARE * total
    tree = SuffixTree(total, distinct, codes, counts, np.where(often, np.cumsum(often) - 1, -1))
    tree.add(np.arange(often.sum()), counts[often])
    for _ in range(context_words):
        shared = docs.sparkSession.sparkContext.broadcast(tree)
        longer = _counted(docs, lambda tokens, shared=shared: shared.value.endings(tokens)[-1])
        tree.add(*_collected(longer, SEQUENCE_SHARE * total))
    return LanguageModel(tree, words)


def score(docs: DataFrame, model: LanguageModel, carried: dict[str, Column] | None = None) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_tokens, n_known, base_score, score``, and the ``carried`` columns.

    ``base_score`` is log10 of the text's probability by word counts alone, ``score`` by the
    whole tree; both include the end of the text. Null texts count as empty. Repeated rows
    each get their own; other columns of ``docs`` play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.tree)

    @F.arrow_udf("struct<n_tokens: long, n_known: long, base_score: double, score: double, rare: array<long>>")
    def scored(text: pa.Array) -> pa.Array:
        parts = []
        for texts in in_pieces(texts_of(text), PIECE_CHARS):
            tokens, ends = _tokens(texts)
            known, root, log_p = shared.value.score(tokens)
            starts = np.concatenate(([0], ends[:-1]))
            n_known, base, whole = (np.add.reduceat(values, starts) for values in (known.astype(np.int64), root, log_p))
            rare = pa.array(tokens[~known].view(np.int64))
            offsets = np.concatenate(([0], np.cumsum(ends - starts - n_known))).astype(np.int32)
            columns = [pa.array(ends - starts), pa.array(n_known), pa.array(base), pa.array(whole), pa.ListArray.from_arrays(offsets, rare)]
            parts.append(pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "base_score", "score", "rare"]))
        return pa.concat_arrays(parts) if parts else pa.array([], _SCORED)

    extra = F.struct(F.lit(0).alias("_"), *[column.alias(name) for name, column in (carried or {}).items()])
    found = docs.select("doc_id", extra.alias("extra"), scored(F.col("text")).alias("found"))
    found = written(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "extra", "found.*"), "scored-texts")
    # Words that are too rare for the broadcast get their counts from the table.
    rare = found.select("row", F.explode("rare").alias("key")).join(model.words, "key", "left")
    count = F.coalesce("count", F.lit(0))
    rest = rare.groupBy("row").agg(
        F.count("count").alias("also_known"), F.sum(F.log10(count + 1) - model.tree.log_whole).alias("log_p")
    )
    return found.join(rest, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("also_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("log_p", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("log_p", F.lit(0.0))).alias("score"),
        "extra.*",
    ).drop("_")


_SCORED = pa.struct({
    "n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64(), "rare": pa.list_(pa.int64()),
})


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of six in seven of them; the others are held out."""
    docs = read_corpus(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return score(docs, model, {"held_out": held_out}).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tree.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
