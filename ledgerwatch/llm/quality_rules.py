"""Rule-based quality filtering that asks the cheapest telling question first.

A text is kept if it passes every rule. Rules differ in what they cost (counting signs is
cheap, finding repeated phrases isn't) and in how many texts they reject. Both are measured
on a sample, and the rules are then asked in the order of rejections per cost; the first
failure settles a text and the rest is never computed. The order changes only the work, never
which texts are kept.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import read_corpus, sample_texts, texts_of

SAMPLE_TEXTS = 1_000
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
PHRASE_WORDS = 3


class TextFacts:
    """What the rules ask about a text, each worked out once when first asked.

    Words end at ASCII white space. A null text has no words.
    """

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, " \t\n\r\x0b\x0c"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_capitals(self) -> int:
        octets = self.text.encode()
        return len(octets) - len(octets.translate(None, bytes(range(65, 91))))

    @cached_property
    def n_lines(self) -> int:
        return sum(1 for line in self.text.encode().split(b"\n") if line.strip())

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.text.encode().split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word phrases that occur twice or more, the first time included."""
        words = self.words
        phrases = list(zip(words, words[1:], words[2:], strict=False))
        counts = Counter(phrases)
        if len(counts) == len(phrases):
            return 0
        repeated = bytearray(len(words))
        for i, phrase in enumerate(phrases):
            if counts[phrase] > 1:
                repeated[i : i + PHRASE_WORDS] = b"\1" * PHRASE_WORDS
        return repeated.count(1)


Rule = Callable[[TextFacts], bool]

# Each rule says whether a text fails it.
RULES: dict[str, Rule] = {
    "too_short": lambda t: len(t.words) < MIN_WORDS,
    "repeated_phrases": lambda t: 100 * t.n_repeat_words > 50 * len(t.words),
    "symbols": lambda t: t.n_symbols > 0.3 * len(t.words),
    "word_length": lambda t: not 2 * len(t.words) <= t.word_chars <= 15 * len(t.words),
    "capitals": lambda t: t.n_capitals > 0.5 * t.word_chars,
    "repeated_lines": lambda t: t.n_dup_lines > 0.5 * t.n_lines,
}
# Rules that every corpus needs; the others can be exchanged.
BASE_RULES = ("too_short", "repeated_phrases")


def rule_order(texts: DataFrame, rules: dict[str, Rule] = RULES) -> list[str]:
    """Rule names by rejections per second on a sample of a one-column DataFrame.

    Each rule is measured on its own: what it shares with others counts for each of them.
    Rules that reject nothing in the sample come last, cheapest first.
    """

    sample = sample_texts(texts, SAMPLE_TEXTS)
    measured = {}
    for name, fails in rules.items():
        facts = list(map(TextFacts, sample))
        start = time.perf_counter()
        rejected = sum(map(fails, facts))
        seconds = time.perf_counter() - start
        measured[name] = (-rejected / max(seconds, 1e-9), seconds)
    return sorted(rules, key=measured.__getitem__)


def first_failure(facts: TextFacts, order: list[str], rules: dict[str, Rule] = RULES) -> str | None:
    """The first rule in ``order`` that a text fails, or None; later rules are not asked."""
    return next((name for name in order if rules[name](facts)), None)


def keep_good(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, columns unchanged."""
    order = rule_order(docs.select("text"), rules)

    @F.arrow_udf("boolean")
    def passes(text: pa.Array) -> pa.Array:
        return pa.array([first_failure(TextFacts(t), order, rules) is None for t in texts_of(text)], pa.bool_())

    return docs.where(passes(F.col("text")))


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rule_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its counts, ``base_failed`` and ``kept``.

    The counts are part of the report, so all are computed here; the rules share them.
    """
    order = rule_order(docs.select("text"))

    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in _COUNTS)}, base_failed: boolean, kept: boolean>")
    def judge(text: pa.Array) -> pa.Array:
        rows = []
        for facts in map(TextFacts, texts_of(text)):
            failed = first_failure(facts, order)
            rows.append(
                {
                    "n_words": len(facts.words),
                    "word_chars": facts.word_chars,
                    "n_symbols": facts.n_symbols,
                    "n_dup_lines": facts.n_dup_lines,
                    "n_repeat_words": facts.n_repeat_words,
                    "base_failed": failed is not None and first_failure(facts, BASE_RULES) is not None,
                    "kept": failed is None,
                }
            )
        return pa.array(rows, pa.struct(dict.fromkeys(_COUNTS, pa.int64()) | {"base_failed": pa.bool_(), "kept": pa.bool_()}))

    return docs.select("doc_id", judge.asNondeterministic()(F.col("text")).alias("r")).select("doc_id", "r.*")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in every document, and whether they keep it."""
    return rule_report(read_corpus(spark, folder, "documents"))
