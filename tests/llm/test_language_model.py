"""The language model: word counts against plain Python, and probabilities that add up to one."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import language_model
from ledgerwatch.llm.corpus import read_corpus


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_counts_match_plain_python(spark, tiny):
    rows = {r.doc_id: r.text for r in read_corpus(spark, tiny, "documents").collect()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in rows}
    count = Counter(t for i, text in rows.items() if not held_out[i] for t in tokens(text))
    whole = sum(count.values()) + len(count) + 1
    got = language_model.language_model_job(spark, tiny).collect()
    assert sorted(r.doc_id for r in got) == sorted(rows)
    for r in got:
        own = tokens(rows[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[r.doc_id], len(own), sum(count.values()))
        assert r.n_known == sum(count[t] > 0 for t in own)
        assert r.base_score == pytest.approx(sum(math.log10((count[t] + 1) / whole) for t in own))
    assert sum(r.score for r in got if r.held_out) > sum(r.base_score for r in got if r.held_out)


@pytest.fixture(scope="module")
def small_docs(spark):
    """Texts with clear sequences, an odd one, and extra columns whose names clash."""
    texts = ["new york city hall " * 30 + "the new york times", "old town hall and old town wall " * 30, None, "", "\x1c É\n É"]
    rows = [(i, t, 0.5, "x", 7) for i, t in enumerate([*texts, texts[0]])]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, row string, n_known int")


def test_probabilities_add_up_to_one_after_every_context(small_docs):
    model = language_model.train(small_docs)
    tree = model.tree
    assert any((~np.isnan(level.log_rest)).any() for level in tree.levels[:-1])
    words = ["new", "york", "city", "hall", "the", "times", "old", "town", "and", "wall", "É", "\x1c"]
    codes = [language_model._tokens([w])[0][0] for w in words] + [language_model.END, np.uint64(12345)]
    for context in (["new", "york"], ["the", "new"], ["old", "town"], ["hall"], ["nowhere"], []):
        before = language_model._tokens([" ".join(context)])[0][:-1]
        total = 0.0
        for code in codes:
            known, _, log_p = tree.score(np.append(before, code))
            # A word without a count has the root's share for unknown words.
            total += 10 ** (log_p[-1] - (0 if known[-1] else tree.log_whole))
        assert total == pytest.approx(1.0), context


def test_contexts_raise_the_score_of_usual_sequences(small_docs, monkeypatch):
    docs = small_docs.select("doc_id", "text")
    whole = {r.doc_id: r for r in language_model.score(small_docs, language_model.train(small_docs)).collect()}
    assert len(whole) == 6 and whole[0].score > whole[0].base_score / 3 and whole[0].score == whole[5].score
    assert whole[2].n_tokens == whole[3].n_tokens == 1 and whole[4].n_tokens == 4
    # With fewer words in the broadcast, the others come from the table.
    monkeypatch.setattr(language_model, "WORD_SHARE", 0.05)
    tabled = language_model.score(docs, language_model.train(docs, context_words=0)).collect()
    assert all(r.base_score == pytest.approx(whole[r.doc_id].base_score) and r.n_known == r.n_tokens for r in tabled)


def test_without_training_texts(small_docs):
    model = language_model.train(small_docs.limit(0))
    assert {(r.n_known, r.score) for r in language_model.score(small_docs, model).collect()} == {(0, 0.0)}
    assert language_model.score(small_docs.where(F.lit(False)), model).count() == 0
