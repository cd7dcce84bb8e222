"""Reading the text tables and keeping intermediate results."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.session import shared_root
from ledgerwatch.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the text tables with its declared columns."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def texts_of(column: pa.Array) -> list[str]:
    """A text column's values; null reads as empty text."""
    return [text or "" for text in column.to_pylist()]


def sample_texts(texts: DataFrame, limit: int, max_bytes: int = 20_000) -> list[str]:
    """Up to ``limit`` texts of a one-column DataFrame, none longer than ``max_bytes``.

    For measurements that affect only how fast a job runs. Spark reads no more partitions
    than it takes to find them.
    """
    column = F.col(texts.columns[0])
    return [row[0] for row in texts.where(F.octet_length(column) <= max_bytes).limit(limit).collect()]


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files, so a lost executor never makes Spark repeat the work
    behind them. Every call writes to a new folder.
    """
    path = f"{shared_root(df.sparkSession)}/ledgerwatch/work/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
