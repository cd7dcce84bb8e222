"""Benchmark passages in training texts, found with suffix arrays.

The training texts are cut into shards of a few megabytes. Each shard gets a suffix array:
the word positions of its texts, ordered by the words that follow. Every suffix of every
benchmark item is binary-searched in it. A run of ten equal words (or a whole item, if it is
shorter) is a match; matches that follow each other give the longest verbatim passages and
where they are. Positions whose first few words no benchmark item holds can't match and are left
out of the array, and so are suffixes that the shard can't hold.

Training texts never move between tasks. The benchmark visits them in blocks of a fixed
size: tasks hold one block at a time, so its size is not limited by a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import read_corpus, texts_of
from ledgerwatch.llm.words import Words, find, in_pieces

WINDOW_WORDS = 10
# Text bytes of a suffix array, and of a benchmark block.
SHARD_BYTES = 4_000_000
BLOCK_BYTES = 8_000_000
# First words that must occur on both sides before a place or a suffix is searched.
FIRST_WORDS = 8
# Stands for a missing item id.
_NO_ID = np.iinfo(np.int64).min

FOUND = (
    "struct<n_words: long, n_hit: long, item_ids: array<long>, "
    "passages: array<struct<item_id: long, start: int, item_start: int, words: int>>>"
)
_PASSAGE_ARROW = pa.struct({"item_id": pa.int64(), "start": pa.int32(), "item_start": pa.int32(), "words": pa.int32()})
_FOUND_ARROW = pa.struct(
    {"n_words": pa.int64(), "n_hit": pa.int64(), "item_ids": pa.list_(pa.int64()), "passages": pa.list_(_PASSAGE_ARROW)}
)


class Suffixes:
    """Every suffix of a block of benchmark items that is long enough to match.

    Made from the items' ids, where the items end, and the codes of their words; only these
    travel to the tasks.
    """

    def __init__(self, item_ids: np.ndarray, ends: np.ndarray, codes: np.ndarray, window: int):
        self._made_from = item_ids, ends, codes, window
        counts = np.diff(ends, prepend=0)
        lengths = np.minimum(counts, window)
        per_item = np.where(counts > 0, counts - lengths + 1, 0)
        self.item = np.repeat(item_ids, per_item)
        self.length = np.repeat(lengths, per_item)
        first = np.repeat(np.cumsum(per_item) - per_item, per_item)
        self.offset = np.arange(len(self.item)) - first
        self.window, self._codes = window, np.concatenate((codes, np.zeros(window, np.uint64)))
        self._position = np.repeat(ends - counts, per_item) + self.offset
        # For each number of first words that are compared before the search: the suffixes, by their hash.
        self.first_words = {}
        for k in range(1, min(window, FIRST_WORDS) + 1):
            rows = np.flatnonzero(np.minimum(self.length, FIRST_WORDS) == k)
            if len(rows):
                hashes = _first_words(self._codes, k)[self._position[rows]]
                order = np.argsort(hashes)
                self.first_words[k] = hashes[order], rows[order]

    def __reduce__(self):
        return Suffixes, self._made_from

    def words(self, rows: np.ndarray) -> np.ndarray:
        """The first ``window`` words of some suffixes; those of short items go on into the next one."""
        return self._codes[self._position[rows, None] + np.arange(self.window)]


def _first_words(codes: np.ndarray, k: int) -> np.ndarray:
    """For each place with ``k`` words from there on, a number for these words in their order."""
    hashes = np.zeros(len(codes) - k + 1, np.uint64)
    for i in range(k):
        hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + codes[i : i + len(hashes)]
    return hashes


def _search(array: np.ndarray, codes: np.ndarray, words: np.ndarray, length: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of suffixes all at once, given by their ``words`` and ``length``: how many array
    entries sort before each match, or with ``after``, before or within it."""
    low, high = np.zeros(len(length), np.int64), np.full(len(length), len(array))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = array[np.minimum(middle, len(array) - 1)]
        smaller, undecided = np.zeros(len(low), bool), open_.copy()
        for k in range(words.shape[1]):
            undecided &= k < length
            mine, theirs = words[:, k], codes[at + k]
            smaller |= undecided & (theirs < mine)
            undecided &= theirs == mine
        if after:
            # What is equal up to the end of the suffix is a match.
            columns = np.arange(words.shape[1])
            smaller |= ((codes[at[:, None] + columns] == words) | (columns >= length[:, None])).all(axis=1)
        low = np.where(open_ & smaller, middle + 1, low)
        high = np.where(open_ & ~smaller, middle, high)
    return low


def matches(words: Words, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a suffix's window occurs within one text: (word position, suffix row).

    Only places and suffixes whose first words occur on the other side are sorted and searched.
    """
    none = np.empty(0, np.int64)
    codes = np.concatenate((words.codes, np.zeros(suffixes.window, np.uint64)))
    places, rows = [none], [none]
    for k, (hashes, of) in suffixes.first_words.items():
        here = _first_words(codes, k)[: len(words.codes)]
        places.append(np.flatnonzero(find(hashes, here) >= 0))
        rows.append(of[find(np.sort(here[places[-1]]), hashes) >= 0])
    positions, row = np.unique(np.concatenate(places)), np.concatenate(rows)
    if not len(row):
        return none, none
    array = positions[np.lexsort([codes[positions + k] for k in reversed(range(suffixes.window))])]
    own, length = suffixes.words(row), suffixes.length[row]
    low, high = (_search(array, codes, own, length, after) for after in (False, True))
    counts = high - low
    found = np.repeat(np.arange(len(counts)), counts)
    at = array[np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts) + low[found]]
    # The array runs over the texts of the shard as one; a match may not cross into the next text.
    within = at + length[found] <= words.ends[np.searchsorted(words.ends, at, side="right")]
    return at[within], row[found[within]]


def _passages(at: np.ndarray, row: np.ndarray, suffixes: Suffixes) -> np.ndarray:
    """Longest verbatim passages: matches one word apart in both the text and the item, as one.

    Columns: item, position in the shard, position in the item, words.
    """
    # Sorted so that the matches of one passage follow each other; repeated items count once.
    rows = np.stack((suffixes.item[row], at - suffixes.offset[row], at, suffixes.length[row]), axis=1)
    item, shift, at, length = np.unique(rows, axis=0).T
    offset = at - shift
    joins = (np.diff(at) == 1) & (np.diff(offset) == 1) & (np.diff(item) == 0)
    start = np.flatnonzero(np.concatenate(([True], ~joins)))
    stop = np.append(start[1:], len(at)) - 1
    return np.stack((item[start], at[start], offset[start], at[stop] - at[start] + length[stop]), axis=1)


def _opened(blocks: list[Broadcast]) -> Iterator[Suffixes]:
    """The blocks one by one; only a single block stays in memory for the next shard.

    ``Broadcast.value`` keeps what it has read for as long as the task runs, so several blocks
    are read from their files each time. An encrypted broadcast has no file to read.
    """
    for block in blocks:
        path = getattr(block, "_path", None) if len(blocks) > 1 else None
        yield block.load_from_path(path) if path else block.value


def _find(texts: list[str], blocks: list[Broadcast]) -> Iterator[dict]:
    words = Words(texts)
    found = []
    for suffixes in _opened(blocks):
        at, row = matches(words, suffixes)
        if len(at):
            found.append(_passages(at, row, suffixes))
        del suffixes
    passages = np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 4), np.int64)
    change = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(change, passages[:, 1], 1)
    np.add.at(change, passages[:, 1] + passages[:, 3], -1)
    hit = np.concatenate(([0], np.cumsum(np.cumsum(change)[:-1] > 0)))
    starts = np.concatenate(([0], words.ends[:-1])).astype(np.int64)
    text_of = np.searchsorted(words.ends, passages[:, 1], side="right")
    by_text = {int(t): passages[text_of == t] for t in np.unique(text_of)}
    for i, (start, end) in enumerate(zip(starts.tolist(), words.ends.tolist(), strict=True)):
        own = by_text.get(i, passages[:0])
        yield {
            "n_words": end - start,
            "n_hit": int(hit[end] - hit[start]),
            "item_ids": sorted(set(own[:, 0].tolist()) - {_NO_ID}),
            "passages": [
                {"item_id": None if item == _NO_ID else item, "start": at - start, "item_start": offset, "words": n}
                for item, at, offset, n in own.tolist()
            ],
        }


def _item_words(benchmark: DataFrame) -> DataFrame:
    """The benchmark's words as codes, worked out in tasks: a row for every few thousand items."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, ids = 0, batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            for texts in in_pieces(texts_of(batch.column(1)), BLOCK_BYTES):
                words = Words(texts)
                parts = (ids[start : start + len(texts)].astype(np.int64), words.ends.astype(np.int64), words.codes)
                start += len(texts)
                yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], ["ids", "ends", "codes"])

    return benchmark.select("item_id", "text").mapInArrow(coded, "ids binary, ends binary, codes binary")


def _benchmark_blocks(benchmark: DataFrame, window: int) -> list[Broadcast]:
    """The benchmark's words, broadcast in blocks of about ``BLOCK_BYTES`` of text.

    The driver holds one block at a time and only passes it on.
    """
    context, blocks, held = benchmark.sparkSession.sparkContext, [], []

    def block() -> Broadcast:
        ids, ends, codes = zip(*held, strict=True)
        before = np.cumsum([0, *map(len, codes[:-1])])
        ends = np.concatenate([own + start for own, start in zip(ends, before, strict=True)])
        return context.broadcast(Suffixes(np.concatenate(ids), ends, np.concatenate(codes), window))

    for row in _item_words(benchmark).toLocalIterator():
        held.append((np.frombuffer(row.ids, np.int64), np.frombuffer(row.ends, np.int64), np.frombuffer(row.codes, np.uint64)))
        # A code takes about as many bytes as its word and the space after it.
        if sum(codes.nbytes for _, _, codes in held) >= BLOCK_BYTES:
            blocks.append(block())
            held.clear()
    if held:
        blocks.append(block())
    return blocks


def passage_finder(benchmark: DataFrame, window: int = WINDOW_WORDS):
    """A function from a text column to what it shares with the benchmark.

    The result is a struct: ``n_words``, ``n_hit`` (words inside any match), ``item_ids``
    (items with a match, sorted) and ``passages`` (longest verbatim matches: item, first
    word in the text and in the item, number of words). Null and empty texts have no words
    and no match. Benchmark rows without an id count like any other, but ``item_ids`` leaves them out and
    ``passages`` has null for their id; repeated rows count once, and rows without text are none.
    """
    blocks = _benchmark_blocks(benchmark, window)

    @F.arrow_udf(FOUND)
    def find(text: pa.Array) -> pa.Array:
        rows: list[dict] = []
        shard, size = [], 0
        for t in texts_of(text):
            shard.append(t)
            size += len(t)
            if size >= SHARD_BYTES:
                rows.extend(_find(shard, blocks))
                shard, size = [], 0
        if shard:
            rows.extend(_find(shard, blocks))
        return pa.array(rows, _FOUND_ARROW)

    return find.asNondeterministic()


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs``, repeated rows included: ``doc_id, n_words, n_hit, item_ids, passages``."""
    find = passage_finder(benchmark, window)
    return docs.select("doc_id", find(F.col("text")).alias("found")).select("doc_id", "found.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark, columns unchanged."""
    find = passage_finder(benchmark, window)
    return docs.where(find(F.col("text"))["n_hit"] == 0)


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, with a digest of the items it holds."""
    found = benchmark_overlap(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "passages",
    )
