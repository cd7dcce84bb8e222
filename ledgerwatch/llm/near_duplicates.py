"""Near-duplicate texts by SimHash, with candidates from a Golay code.

A fingerprint has 64 bits, and two texts are linked when theirs differ in at most three.
To find the links without comparing all pairs:

* The 64 bits are four quarters. Three differing bits leave at least one quarter equal.
* The other 48 bits give two segments of 23 bits (two bits stay unused), and at most one
  of the segments can hold more than one of the three differing bits.
* The binary Golay code (23, 12) gives every 23-bit word exactly one codeword within three
  bits. If two words differ in one bit, each one's codeword is among those that the other
  reaches by flipping at most one bit: one codeword for some words, six for the rest.

So an equal quarter together with a segment's codeword is a key that linked fingerprints
share: one side files each fingerprint under its own codewords (8 keys), the other looks
under the nearby ones too (about 42 keys), and the join keeps pairs that really differ in
three bits or fewer. Only distinct fingerprints take part, so thousands of exact copies
cost as much as one text. Groups are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import read_corpus, texts_of, written

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
HASH_SEED = 42
# Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR = 0b101011100011
_CODE_BITS = 23


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, unsigned; 0 for a text without words.

    Letters A-Z count as lower case, words end at ASCII white space, and a shingle counts
    as often as it occurs. A text of fewer words is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in range(count)), np.uint64, count
    )
    ones = np.zeros(64, np.int64)
    for block in range(0, count, 65_536):
        octets = hashes[block : block + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprint_column(shingle_words: int = SHINGLE_WORDS):
    """A function from a text column to its fingerprints, as signed 64-bit numbers."""

    @F.arrow_udf("long")
    def fingerprints(text: pa.Array) -> pa.Array:
        values = [fingerprint(t, shingle_words) for t in texts_of(text)]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return fingerprints


@lru_cache(maxsize=1)
def _nearest_codeword() -> np.ndarray:
    """For each 23-bit word, the number (12 bits) of the codeword within three bits of it."""
    numbers = np.arange(1 << 12, dtype=np.int32)
    codewords = np.zeros_like(numbers)
    for bit in range(12):
        codewords ^= np.where(numbers >> bit & 1, _GENERATOR << bit, 0).astype(np.int32)
    nearest = np.empty(1 << _CODE_BITS, np.int16)
    flips = [0]
    flips += [1 << i for i in range(_CODE_BITS)]
    flips += [1 << i | 1 << j for i in range(_CODE_BITS) for j in range(i)]
    flips += [1 << i | 1 << j | 1 << k for i in range(_CODE_BITS) for j in range(i) for k in range(j)]
    for flip in flips:
        nearest[codewords ^ flip] = numbers
    return nearest


def _keys(prints: np.ndarray, nearby: bool) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints, and for each key the row that it belongs to.

    With ``nearby``, the codewords reached by flipping one bit of a segment count too.
    """
    nearest, rows, keys = _nearest_codeword(), [], []
    flips = np.array([0] + [1 << i for i in range(_CODE_BITS)] * nearby, np.uint64)
    low = np.uint64((1 << _CODE_BITS) - 1)
    own_rows = np.arange(len(prints), dtype=np.int64)
    for quarter in range(4):
        # Turn the fingerprint so that this quarter is on top; the rest is two segments.
        turn = np.uint64(16 * quarter)
        turned = prints << turn | prints >> np.uint64((64 - 16 * quarter) % 64) if quarter else prints
        for half in range(2):
            segment = turned >> np.uint64(_CODE_BITS * half) & low
            codes = np.sort(nearest[segment[:, None] ^ flips], axis=1)
            new = np.ones(codes.shape, bool)
            new[:, 1:] = codes[:, 1:] != codes[:, :-1]
            row, column = np.nonzero(new)
            block = np.uint64((quarter * 2 + half) << 28)
            keys.append(block | turned[row] >> np.uint64(48) << np.uint64(12) | codes[row, column].astype(np.uint64))
            rows.append(own_rows[row])
    return np.concatenate(keys).view(np.int64), np.concatenate(rows)


def _keyed(prints: DataFrame, nearby: bool, name: str) -> DataFrame:
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4_096):
                values = batch.column(0).slice(start, 4_096).to_numpy(zero_copy_only=False)
                keys, rows = _keys(values.view(np.uint64), nearby)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], ["key", name])

    return prints.mapInArrow(keyed, f"key long, {name} long")


def links(prints: DataFrame, max_distance: int = MAX_BIT_DISTANCE) -> DataFrame:
    """Pairs ``low < high`` of distinct fingerprints that differ in ``max_distance`` bits or fewer.

    ``prints`` has one column of distinct fingerprints. At most three bits can be asked
    for: that is what the keys are made for.
    """
    if not 0 <= max_distance <= MAX_BIT_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_BIT_DISTANCE}")
    filed, looked = _keyed(prints, False, "high"), _keyed(prints, True, "low")
    near = (F.col("low") < F.col("high")) & (F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_distance)
    return looked.join(filed, (looked.key == filed.key) & near).select("low", "high").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``low < high``; the root is the smallest node.

    Every round ties each node's larger neighbours, then its smaller ones, to the smallest
    node it knows, until the edges are stars around their roots. The number of rounds grows
    with the logarithm of a component's length. Each round ends in a checkpoint, so lost
    executors don't send Spark back to the first one.
    """
    edges = edges.select("low", "high").checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("high", "low")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        larger = both.where("other > node").join(smallest, "node").select(F.col("root").alias("low"), "other")
        larger = larger.toDF("low", "high").where("low < high").distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(smallest, "high").select(F.col("root").alias("low"), "high", F.col("low").alias("middle"))
        edges = (
            smaller.select("low", "high")
            .union(smaller.where("middle > low").select("low", "middle"))
            .distinct()
            .checkpoint()
        )
        # Edges only ever move to smaller roots, so equal sums and counts mean equal edges.
        state = edges.agg(F.count("*"), F.sum(F.col("low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_BIT_DISTANCE
) -> DataFrame:
    """Per row of ``docs``: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is a signed 64-bit number, ``component_id`` the smallest ``doc_id``
    that the row reaches over links. Null texts and texts without words have fingerprint
    0 and are linked like any other. Rows with a null ``doc_id`` are grouped too, but name
    no group unless it has no other id. An empty table gives no rows.
    """
    prints = fingerprint_column(shingle_words)
    signed = written(docs.select("doc_id", prints(F.col("text")).alias("fingerprint")), "fingerprints")
    firsts = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = components(links(firsts.select("fingerprint"), max_distance)).withColumnRenamed("node", "fingerprint")
    rooted = firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return signed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest ``doc_id``.

    The columns stay as they are. Rows without a ``doc_id`` are kept, as nothing tells
    them apart. Of rows that repeat the kept ``doc_id``, all stay.
    """
    groups = near_duplicate_groups(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_corpus(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
