"""Token counts of whole texts, without shuffling a single pre-token.

A subword tokenizer cuts a text into pre-tokens (words, digits, runs of signs) and encodes
each one on its own, so a text's token count is a sum over its pre-tokens. Two map-side
tiers give the terms: a compact table of frequent pre-tokens and their token counts,
broadcast to every task, and a cache in each Python worker that encodes everything else
once. The table only saves work; counts are exact whatever it holds.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ledgerwatch.llm.corpus import read_corpus, sample_texts, texts_of

# Texts looked at to choose the frequent pre-tokens, and how many of those are broadcast.
SAMPLE_TEXTS = 2_000
FREQUENT_PRETOKENS = 50_000
# Pre-tokens that a worker remembers; it starts afresh when they are reached.
CACHE_ENTRIES = 500_000
TOKEN_LIMIT = 2_048


class PretokenCounter:
    """Counts tokens by looking up pre-tokens, for a tokenizer that splits by a pattern."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int] | None = None):
        spec = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self._specials = [t["content"] for t in spec["added_tokens"]]
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._frequent = frequent or {}
        self._seen: dict[str, int] = {}

    def pretokens(self, text: str) -> list[str]:
        # Lower-casing is all that normalization does to ASCII text that matters to the split.
        normal = text.lower() if text.isascii() else self._tokenizer.normalizer.normalize_str(text)
        return self._split(normal)

    def length(self, pretoken: str) -> int:
        """How many tokens one pre-token becomes."""
        ((mapped, _),) = self._bytes.pre_tokenize_str(pretoken)
        return len(self._tokenizer.model.tokenize(mapped))

    def count(self, text: str) -> int:
        if any(special in text for special in self._specials):
            # The tokenizer cuts its own special strings out before splitting.
            return len(self._tokenizer.encode(text, add_special_tokens=False))
        frequent, seen, total = self._frequent, self._seen, 0
        for pretoken in self.pretokens(text):
            n = frequent.get(pretoken) or seen.get(pretoken)
            if n is None:
                if len(seen) >= CACHE_ENTRIES:
                    seen.clear()
                n = seen[pretoken] = self.length(pretoken)
            total += n
        return total


def frequent_pretokens(texts: DataFrame, tokenizer_json: str) -> dict[str, int]:
    """The commonest pre-tokens of a bounded sample of texts, with their token counts."""
    counter, found = PretokenCounter(tokenizer_json), Counter()
    for text in sample_texts(texts, SAMPLE_TEXTS):
        found.update(counter.pretokens(text))
    return {pretoken: counter.length(pretoken) for pretoken, _ in found.most_common(FREQUENT_PRETOKENS)}


@lru_cache(maxsize=2)
def _worker_counter(shared: Broadcast) -> PretokenCounter:
    return PretokenCounter(*shared.value)


def token_counter(texts: DataFrame, tokenizer_file: str):
    """A function from a text column to its token counts (long; null and empty text: 0).

    ``texts`` is a one-column DataFrame from which the frequent pre-tokens are chosen.
    ``tokenizer_file`` is a ``tokenizers`` JSON file that splits by a pattern; it is read
    on the driver and shipped to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    shared = texts.sparkSession.sparkContext.broadcast((tokenizer_json, frequent_pretokens(texts, tokenizer_json)))

    @F.arrow_udf("long")
    def count(text: pa.Array) -> pa.Array:
        counter = _worker_counter(shared)
        return pa.array([counter.count(t) for t in texts_of(text)], pa.int64())

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    Null text counts as empty. Repeated rows each get their own row; other columns of
    ``docs`` play no part.
    """
    text: Column = F.coalesce(F.col("text"), F.lit(""))
    count = token_counter(docs.select("text"), tokenizer_file)
    return docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(F.col("text")).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document with the word-ending BPE vocabulary."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_corpus(spark, folder, "documents"), os.path.join(tokenizer_dir, "word_bpe_49k.json"))
