"""How two tokenizers cut the same texts: which tokens cover each other, and how often.

Both tokenizers' tokens are laid over the bytes of a text. Where tokens of both end at the
same byte, a group of tokens ends; within a group, every two tokens that share a byte are
linked. Over a whole corpus the links tell which token of one vocabulary stands for which of
the other.

All of it runs on Arrow tables. Token lists are flattened, with the index of the text that each
token belongs to; cumulative sums of token lengths, starting anew in each text, give the byte at
which a token ends. A full join on text and end puts both tokenizers' ends into one table: rows
with both tokens end a group, and filling the gaps backwards gives the links. Tasks count the
documents of each linked pair with ``Table.group_by``, and Spark adds their counts up.

No token of either tokenizer goes on over a space that follows another character. So texts
are cut there, and each distinct stretch of a batch is encoded and aligned once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerwatch.llm.corpus import read_corpus, texts_of, written
from ledgerwatch.llm.words import find, in_pieces

PIECE_CHARS = 1_000_000
# The share of all links (each counted once per document) from which a pair's count is
# broadcast: at most two million pairs have it.
PAIR_SHARE = 5e-7
# Stretches of text that are encoded together.
STRETCHES_AT_ONCE = 1_000
# Stretches that a worker remembers; it starts afresh when they are reached.
CACHE_ENTRIES = 100_000
_SPACE = "▁"
_cut_after_character = re.compile(r"(?<=\S) (?!\Z)").split
_TWO_SPACES = [chr(c) + " " for c in range(0x3001) if chr(c).isspace()]


@dataclass
class Vocabularies:
    """Two tokenizers of texts that start with a space: byte-level BPE (a) and SentencePiece BPE (b)."""

    byte_bpe_json: str
    piece_model: bytes

    def __getstate__(self) -> dict:
        return {"byte_bpe_json": self.byte_bpe_json, "piece_model": self.piece_model}

    @cached_property
    def a(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.byte_bpe_json)
        # The special tokens' strings are plain text within a text.
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.piece_model)

    @cached_property
    def a_bytes(self) -> pa.Array:
        """The bytes of each token of a, by id."""
        byte_of = _byte_characters()
        tokens = [""] * self.a.get_vocab_size()
        for token, i in json.loads(self.byte_bpe_json)["model"]["vocab"].items():
            tokens[i] = token
        return pa.array([bytes(byte_of[c] for c in token) for token in tokens], pa.binary())

    @cached_property
    def b_bytes(self) -> pa.Array:
        """The bytes of each token of b, by id."""
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        return pa.array(
            [
                bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(_SPACE, " ").encode()
                for i, piece in enumerate(pieces)
            ],
            pa.binary(),
        )

    @cached_property
    def can_cut(self) -> bool:
        """Whether no token of b goes on over a space that follows another character."""
        return not any(re.search(r"[^ ] ", piece.decode(errors="replace")) for piece in self.b_bytes.to_pylist())


def _byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for those from U+0100 on.
    """
    itself = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in itself)
    return {chr(byte): byte for byte in itself} | {chr(256 + i): byte for i, byte in enumerate(others)}


def _cut(text: str) -> list[str]:
    """The text cut at each space between another character and more text, without that space."""
    if text[0] == " " or text[-1] == " " or any(two in text for two in _TWO_SPACES):
        return _cut_after_character(text)
    return text.split(" ")


def _ends(tokens: pa.ListArray, bytes_of: pa.Array, name: str) -> pa.Table:
    """One row per token: the text and the byte at which it ends, as one number, and its id."""
    ids, text = tokens.flatten(), pc.list_parent_indices(tokens).to_numpy()
    total = np.cumsum(pc.binary_length(bytes_of.take(ids)).to_numpy(), dtype=np.int64)
    before = np.concatenate(([0], total))[tokens.offsets.to_numpy()[:-1]]
    return pa.table({"end": text << 32 | total - before[text], name: ids})


def _lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Consecutive values as one list for each count."""
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts))).astype(np.int32), values)


def _flat(lists: list[list[int]]) -> pa.ListArray:
    return _lists(pa.array(np.concatenate([np.array(ids, np.int64) for ids in lists] or [np.empty(0, np.int64)])), [*map(len, lists)])


class Alignment:
    """The alignment of stretches of text, each with a space in front.

    Arrays with one entry for each stretch: ``n_a``, ``n_b``, ``n_groups``, ``n_links``;
    ``groups``, the token ids of every group as text; ``links``, lists of pairs as
    ``a * 2**32 + b``; and ``whole``, whether both tokenizers give it back byte by byte. A
    stretch that does not come back has no tokens.
    """

    def __init__(self, stretches: list[str], vocabularies: Vocabularies):
        # White space at the end would run on into the next stretch.
        alone = np.array([_SPACE in s or not s[-1:].strip() for s in stretches], bool)
        while True:
            order = np.argsort(alone, kind="stable")
            usual = [stretches[i] for i in order[: len(order) - alone.sum()]]
            texts = [" ".join(usual[i : i + STRETCHES_AT_ONCE]) for i in range(0, len(usual), STRETCHES_AT_ONCE)]
            held = [len(usual[i : i + STRETCHES_AT_ONCE]) for i in range(0, len(usual), STRETCHES_AT_ONCE)]
            texts += [stretches[i] for i in order[len(usual) :]]
            text_of = np.repeat(np.arange(len(texts)), np.array(held + [1] * int(alone.sum()), int))
            a, b, came_back = self._encoded(texts, vocabularies)
            changed = ~came_back[text_of]
            if alone[order[changed]].all():
                break
            # Find out which of the stretches in these texts is changed.
            alone[order[changed]] = True
        ends = _ends(a, vocabularies.a_bytes, "a").join(_ends(b, vocabularies.b_bytes, "b"), "end", join_type="full outer")
        ends = ends.sort_by("end").combine_chunks()
        is_a, is_b = (ends[name].is_valid().to_numpy() for name in ("a", "b"))
        closes = is_a & is_b
        # From places in the texts to stretches, in the order in which they were encoded.
        lengths = np.array([len(stretches[i].encode()) + 1 for i in order], np.int64)
        stop = np.cumsum(lengths)
        start = (stop - lengths)[np.searchsorted(text_of, np.arange(len(texts)))]
        end = ends["end"].to_numpy()
        stretch = order[np.searchsorted(stop, start[end >> 32] + (end & 0xFFFFFFFF))]

        def per_stretch(rows: np.ndarray) -> np.ndarray:
            return np.bincount(rows, minlength=len(stretches))

        self.whole = np.ones(len(stretches), bool)
        self.whole[order[changed]] = False
        self.n_a, self.n_b, self.n_groups = (per_stretch(stretch[rows]) for rows in (is_a, is_b, closes))
        self.n_links = per_stretch(stretch)
        pair = pc.fill_null_backward(ends["a"]).to_numpy() << 32 | pc.fill_null_backward(ends["b"]).to_numpy()
        back = np.argsort(order)
        self.links = _lists(pa.array(pair), self.n_links[order]).take(pa.array(back))
        group, sides = np.cumsum(closes) - closes, []
        for name, valid in (("a", is_a), ("b", is_b)):
            ids = ends[name].drop_null().combine_chunks().cast(pa.string())
            sides.append(pc.binary_join(_lists(ids, np.bincount(group[valid], minlength=int(closes.sum()))), ","))
        groups = _lists(pc.binary_join_element_wise(*sides, "|"), self.n_groups[order])
        self.groups = pc.binary_join(groups, ";").take(pa.array(back))

    @staticmethod
    def _encoded(texts: list[str], vocabularies: Vocabularies) -> tuple[pa.ListArray, pa.ListArray, np.ndarray]:
        """Both tokenizers' ids, and whether both give the text back; no ids where not."""
        a = _flat([e.ids for e in vocabularies.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)])
        b = _flat(vocabularies.b.encode(texts, num_threads=1))
        expected, same = pa.array([(" " + t).encode() for t in texts], pa.binary()), np.ones(len(texts), bool)
        for tokens, bytes_of in ((a, vocabularies.a_bytes), (b, vocabularies.b_bytes)):
            joined = pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, bytes_of.take(tokens.flatten())), b"")
            same &= pc.equal(joined, expected).to_numpy(zero_copy_only=False)
        if not same.all():
            a, b = (
                _lists(x.flatten().filter(pa.array(same[pc.list_parent_indices(x).to_numpy()])), pc.list_value_length(x).to_numpy() * same)
                for x in (a, b)
            )
        return a, b, same


_ALIGNED = pa.struct({
    "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups": pa.string(),
    "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int64()),
})
ALIGNED = "struct<n_a: long, n_b: long, n_groups: long, n_links: long, groups: string, pairs: array<long>, times: array<long>>"


class Aligner:
    """Aligns texts, and remembers the stretches that they are made of."""

    def __init__(self, vocabularies: Vocabularies):
        self._vocabularies = vocabularies
        self._start_afresh()

    def _start_afresh(self) -> None:
        self._seen: dict[str, int] = {}
        self._known: list[pa.Table] = []

    def _stretches(self, distinct: list[str]) -> pa.Table:
        new = [s for s in distinct if s not in self._seen]
        if len(self._seen) + len(new) > CACHE_ENTRIES:
            self._start_afresh()
            new = distinct
        if new or not self._known:
            self._seen.update(zip(new, range(len(self._seen), len(self._seen) + len(new)), strict=True))
            table = pa.table(vars(Alignment(new, self._vocabularies)))
            self._known = [pa.concat_tables([*self._known, table]).combine_chunks()]
        return self._known[0].take(pa.array([self._seen[s] for s in distinct], pa.int64())).combine_chunks()

    def align(self, texts: list[str], digests: bool = False) -> pa.StructArray:
        """The alignment of each text: counts, ``groups`` (or its SHA-256), and its distinct links.

        ``pairs`` has each linked pair of token ids once, as ``a * 2**32 + b``, ``times`` how often
        it is linked in the text. Empty texts, and texts that a tokenizer changes, have no tokens.
        """
        cut = _cut if self._vocabularies.can_cut else lambda text: [text]
        stretches = [cut(text) if text else [] for text in texts]
        sizes = np.array([*map(len, stretches)], int)
        distinct = pa.array(list(chain.from_iterable(stretches)), pa.string()).dictionary_encode()
        aligned, at = self._stretches(distinct.dictionary.to_pylist()), distinct.indices.to_numpy()
        text = np.repeat(np.arange(len(texts)), sizes)
        changed = np.bincount(text, ~aligned["whole"].to_numpy()[at], len(texts)) > 0
        if changed.any():
            keep = ~changed[text]
            at, text, sizes = at[keep], text[keep], np.where(changed, 0, sizes)
        counts = [np.bincount(text, aligned[n].to_numpy()[at], len(texts)).astype(np.int64) for n in ("n_a", "n_b", "n_groups", "n_links")]
        groups, links = (aligned[name].chunk(0).take(pa.array(at)) for name in ("groups", "links"))
        groups = pc.binary_join(_lists(groups, sizes), ";")
        if digests:
            groups = pa.array([sha256(g.encode()).hexdigest() if g else "" for g in groups.to_pylist()], pa.string())
        links = pa.table({"text": np.repeat(np.arange(len(texts)), counts[3]), "pair": links.flatten()})
        links = links.group_by(["text", "pair"], use_threads=False).aggregate([("pair", "count")]).sort_by("text").combine_chunks()
        own = np.bincount(links["text"].to_numpy(), minlength=len(texts))
        pairs, times = (_lists(links[name].chunk(0) if len(links) else pa.array([], pa.int64()), own) for name in ("pair", "pair_count"))
        return pa.StructArray.from_arrays([*map(pa.array, counts), groups, pairs, times], fields=list(_ALIGNED))


@lru_cache(maxsize=2)
def _worker_aligner(shared: Broadcast) -> Aligner:
    return Aligner(shared.value)


def read_vocabularies(byte_bpe_file: str, piece_file: str) -> Vocabularies:
    """Read on the driver; the tasks get the files' contents."""
    with open(byte_bpe_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        return Vocabularies(a.read(), b.read())


def align_documents(docs: DataFrame, vocabularies: Vocabularies, digests: bool = False) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and the fields of ``Aligner.align``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)

    @F.arrow_udf(ALIGNED)
    def aligned(text: pa.Array) -> pa.Array:
        parts = [_worker_aligner(shared).align(texts, digests) for texts in in_pieces(texts_of(text), PIECE_CHARS)]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(parts) if parts else pa.array([], _ALIGNED)

    return docs.select("doc_id", aligned(F.col("text")).alias("found")).select("doc_id", "found.*")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, docs``: in how many documents each pair of tokens is linked."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The worker may still hold the stretches that it aligned.
        _worker_aligner.cache_clear()
        for batch in batches:
            pairs = pa.table({"pair": batch.column(0).flatten()})
            yield from pairs.group_by("pair").aggregate([("pair", "count")]).select(["pair", "pair_count"]).rename_columns(["pair", "docs"]).to_batches()

    return aligned.select("pairs").mapInArrow(counted, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))


def weigh_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned documents, given the pairs' counts as a table.

    ``count_sum`` adds up the counts of all links, ``n_best`` says how many links have the
    highest count of any pair with their first token. Counts of frequent pairs are broadcast;
    the others are joined, and as they are rare, no key has many rows.
    """
    best = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("docs").alias("best"))
    # One row for each token of a vocabulary.
    table = best.toArrow().sort_by("a")
    least = counts.agg(F.sum("docs")).first()[0] or 0
    often = counts.where(F.col("docs") >= PAIR_SHARE * least).toArrow().sort_by("pair")
    columns = [c.to_numpy() for c in (table["a"], table["best"], often["pair"], often["docs"])]
    shared = aligned.sparkSession.sparkContext.broadcast(columns)

    @F.arrow_udf("struct<n_best: long, count_sum: long, rare: array<struct<pair: long, times: long, best: long>>>")
    def weighed(pairs: pa.Array, times: pa.Array) -> pa.Array:
        a, highest, frequent, docs = shared.value
        row, pair, n = pc.list_parent_indices(pairs).to_numpy(), pairs.flatten().to_numpy(), times.flatten().to_numpy()
        best_of, at = highest[np.searchsorted(a, pair >> 32)] if len(a) else pair, find(frequent, pair)
        known = at >= 0
        count = docs[at[known]]
        sums = np.zeros((2, len(pairs)), np.int64)
        np.add.at(sums[0], row[known], n[known] * (count == best_of[known]))
        np.add.at(sums[1], row[known], n[known] * count)
        rare = pa.StructArray.from_arrays([pa.array(x[~known]) for x in (pair, n, best_of)], ["pair", "times", "best"])
        return pa.StructArray.from_arrays([*map(pa.array, sums), _lists(rare, np.bincount(row[~known], minlength=len(pairs)))], ["n_best", "count_sum", "rare"])

    found = aligned.withColumn("_found", weighed("pairs", "times")).drop("pairs", "times")
    found = written(found.select(F.monotonically_increasing_id().alias("_row"), *found.columns), "weighed-links")
    rare = found.select("_row", F.inline("_found.rare")).join(counts, "pair")
    rest = rare.groupBy("_row").agg(
        F.sum(F.when(F.col("docs") == F.col("best"), F.col("times")).otherwise(0)).alias("_best"),
        F.sum(F.col("times") * F.col("docs")).alias("_sum"),
    )
    return found.join(rest, "_row", "left").select(
        *[c for c in found.columns if c[0] != "_"],
        (F.col("_found.n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("_found.count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"),
    )


def token_alignment(docs: DataFrame, vocabularies: Vocabularies, digests: bool = False) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum``.

    Null and empty texts, and those that a tokenizer doesn't give back unchanged, have no tokens
    and no links. Repeated rows count as documents of their own. Other columns play no part.
    """
    aligned = written(align_documents(docs, vocabularies, digests), "aligned-texts")
    return weigh_links(aligned, written(pair_counts(aligned), "pair-counts"))


def token_alignment_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level and the SentencePiece vocabulary cut every document."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabularies = read_vocabularies(*[os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")])
    aligned = token_alignment(read_corpus(spark, folder, "documents"), vocabularies, digests=True)
    return aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
