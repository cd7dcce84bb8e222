"""From raw documents to token ids: the steps that prepare a text corpus for training.

Each stage is ``(name, function)``; the function takes ``(spark, docs, folder)`` and returns
what is left of ``docs``, with the columns of the ``documents`` table. The last one returns
token ids. Every stage's result is written and read back before the next one starts, so a
lost executor costs at most one stage's work.

* ``toxicity``          -- drops toxic documents.
* ``near_duplicates``   -- keeps one document of each group of near copies.
* ``decontamination``   -- drops documents that hold benchmark passages.
* ``personal_data``     -- masks personal data and secrets.
* ``token_ids``         -- encodes the texts and checks that they decode to the same bytes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.byte_bpe import encode_documents
from ledgerwatch.llm.corpus import read_corpus, written
from ledgerwatch.llm.decontamination import drop_contaminated
from ledgerwatch.llm.near_duplicates import drop_near_duplicates
from ledgerwatch.llm.personal_data import mask_personal_data
from ledgerwatch.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_toxic(docs, read_corpus(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, read_corpus(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mask_personal_data(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, lang, source, ids, n_tokens, decodes``: the last says whether the ids give the text back."""
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return encoded.select(
        "doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), (F.col("decoded") == text).alias("decodes")
    )


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the ``documents`` table of ``folder`` through all stages."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
