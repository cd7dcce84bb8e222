"""Byte-level BPE encoding and decoding, exact for pre-tokens of any length.

BPE joins neighbouring parts of a pre-token, always the pair with the lowest merge rank and
of those the leftmost. Searching all pairs for it each time is quadratic in the pre-token's
length. Here the parts form a linked list, and a queue holds the positions of mergeable
pairs in one bucket per rank. Two levels of bits say which buckets hold something, so the
next rank is found by two find-first-set steps, and a run of a million equal letters is as
cheap per byte as a short word.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import read_corpus, texts_of

# Contractions, words, numbers, runs of other signs, and white space; a text's pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts that are all ASCII, which the standard library splits twice as fast.
_ASCII_SPLIT = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"
).findall
# Pre-tokens that a worker remembers; when they are reached, the next as many are kept
# beside them, so that frequent ones are never forgotten.
CACHE_ENTRIES = 350_000
# Longer pre-tokens are encoded each time, so that the cache stays small.
CACHED_CHARS = 64

# Ranks that share one word of bits, and the bits by their place.
_LEAF_BITS = 8
_LEAF_MASK = (1 << _LEAF_BITS) - 1
_BIT = [1 << i for i in range(1 << _LEAF_BITS)]


class ByteBpe:
    """Encodes and decodes texts by a table of merge ranks (bytes -> id)."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        # Every token's bytes one after another, and where each of them starts and how long it is.
        tokens = sorted(ranks, key=ranks.__getitem__)
        self._octets = np.frombuffer(b"".join(tokens), np.uint8)
        self._lengths = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        self._lengths[sorted(ranks.values())] = [len(token) for token in tokens]
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._split = regex.compile(SPLIT_PATTERN).findall
        # Ids are kept as 32-bit numbers in bytes: compact, joined without a loop, and of no
        # interest to Python's garbage collector.
        self._seen: dict[str, bytes] = {}
        self._seen_before = self._seen
        # The queue is empty after every pre-token, so all of them use the same one. A bucket
        # holds None, one position, or a heap of several.
        highest = max(ranks.values(), default=0)
        self._buckets: list[int | list[int] | None] = [None] * (highest + 1)
        self._leaves = [0] * ((highest >> _LEAF_BITS) + 1)

    def encode_pretoken(self, piece: bytes) -> list[int]:
        rank_of, buckets, leaves = self._ranks.get, self._buckets, self._leaves
        whole = rank_of(piece)
        if whole is not None:
            return [whole]
        size, top = len(piece), 0
        # Part i starts at byte i and ends where the next part starts.
        after = list(range(1, size + 2))
        before = list(range(-1, size))
        pair = [rank_of(piece[i : i + 2]) for i in range(size - 1)]
        pair.append(None)
        waiting = enumerate(pair)
        while True:
            for position, rank in waiting:
                if rank is None:
                    continue
                bucket = buckets[rank]
                if bucket is None:
                    buckets[rank] = position
                    leaf = rank >> _LEAF_BITS
                    leaves[leaf] |= _BIT[rank & _LEAF_MASK]
                    top |= 1 << leaf
                elif type(bucket) is list:
                    heappush(bucket, position)
                else:
                    buckets[rank] = [bucket, position] if bucket < position else [position, bucket]
            if not top:
                break
            # Find-first-set twice: the lowest leaf with a bit, and the lowest bit in it.
            leaf = (top & -top).bit_length() - 1
            bits = leaves[leaf]
            rank = (leaf << _LEAF_BITS) + (bits & -bits).bit_length() - 1
            left = buckets[rank]
            if type(left) is list:
                bucket, left = left, heappop(left)
                if len(bucket) == 1:
                    buckets[rank] = bucket[0]
            else:
                buckets[rank] = None
                leaves[leaf] = bits = bits & (bits - 1)
                if not bits:
                    top &= top - 1
            if pair[left] != rank:
                waiting = ()
                continue  # stale: a merge nearby has changed or swallowed this pair
            right = after[left]
            after[left] = end = after[right]
            pair[right] = None
            if end < size:
                before[end] = left
                new = pair[left] = rank_of(piece[left : after[end]])
            else:
                new = pair[left] = None
            previous = before[left]
            if previous < 0:
                waiting = ((left, new),)
            else:
                pair[previous] = earlier = rank_of(piece[previous:end])
                waiting = ((previous, earlier), (left, new))
        ids, start = [], 0
        while start < size:
            end = after[start]
            ids.append(rank_of(piece[start:end]))
            start = end
        return ids

    def encode(self, text: str) -> np.ndarray:
        pieces, seen = (_ASCII_SPLIT if text.isascii() else self._split)(text), self._seen
        known = list(map(seen.get, pieces))
        if None in known:
            if len(seen) >= CACHE_ENTRIES:
                self._seen_before, self._seen = seen, {}
                seen = self._seen
            for i, ids in enumerate(known):
                if ids is None:
                    piece = pieces[i]
                    known[i] = ids = seen.get(piece) or self._seen_before.get(piece) or self._ids(piece)
                    if len(piece) <= CACHED_CHARS:
                        seen[piece] = ids
        return np.frombuffer(b"".join(known), np.int32)

    def _ids(self, piece: str) -> bytes:
        return array("i", self.encode_pretoken(piece.encode())).tobytes()

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ids stand for, as one array."""
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        shift = np.repeat(self._starts[ids] - ends + lengths, lengths)
        return self._octets[shift + np.arange(len(shift))]

    def decoded_rows(self, rows: list[np.ndarray]) -> pa.BinaryArray:
        """What each array of ids decodes to."""
        octets = [self.decode(ids) for ids in rows]
        ends = np.cumsum([0, *map(len, octets)], dtype=np.int32)
        data = np.concatenate([*octets, np.empty(0, np.uint8)])
        return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def read_ranks(data: bytes) -> dict[bytes, int]:
    """A rank file's lines, each a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


@lru_cache(maxsize=2)
def _worker_bpe(shared: Broadcast) -> ByteBpe:
    return ByteBpe(read_ranks(shared.value))


def _shared_ranks(spark: SparkSession, rank_file: str) -> Broadcast:
    """A rank file's content (under a megabyte), read on the driver and shipped to the tasks."""
    with open(rank_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encoder(spark: SparkSession, rank_file: str):
    """A function from a text column to ``struct<ids: array<int>, decoded: binary>``.

    ``decoded`` is what the ids decode to. Null and empty texts have no ids.
    """
    shared = _shared_ranks(spark, rank_file)

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def encode(text: pa.Array) -> pa.Array:
        bpe = _worker_bpe(shared)
        ids = [bpe.encode(t) for start in range(0, len(text), 256) for t in texts_of(text.slice(start, 256))]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))
        return pa.StructArray.from_arrays([lists, bpe.decoded_rows(ids)], ["ids", "decoded"])

    return encode.asNondeterministic()


def decoder(spark: SparkSession, rank_file: str):
    """A function from an ``array<int>`` column of ids to the bytes that they stand for; null has none."""
    shared = _shared_ranks(spark, rank_file)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _worker_bpe(shared).decoded_rows([np.array(row or [], np.int32) for row in ids.to_pylist()])

    return decode


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with the columns ``ids`` (array<int>) and ``decoded`` (binary).

    Columns of these names that ``docs`` already has are replaced. Null and empty texts
    have no ids and decode to no bytes.
    """
    others = [F.col(f"`{name}`") for name in docs.columns if name.lower() not in ("ids", "decoded")]
    encode = encoder(docs.sparkSession, rank_file)
    return docs.select(*others, encode(F.col("text")).alias("decoded")).select(*others, "decoded.ids", "decoded.decoded")


def byte_bpe_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The digests let two encoders be compared over a whole corpus without storing ids:
    one of the comma-joined decimal ids, one of the decoded bytes.
    """
    encoded = encode_documents(docs.select("doc_id", "text"), rank_file)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_bpe_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level vocabulary."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return byte_bpe_digests(
        read_corpus(spark, folder, "documents"), os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )
