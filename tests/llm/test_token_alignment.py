"""Token alignment against plain loops over the bytes of each text."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerwatch.llm import token_alignment

# Odd texts, made up for the tests: empty, long, repeated, with special strings and stray white space.
ODD_TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "two  spaces", "line\n next\n\n", "tab\t x \t", "a▁b c", "▁", "it's 12,345.6!", "日本語 のテキスト",
    "é \xa0 x", "<|endoftext|> and <s> </s> <0x41> <unk>", "\x00 zero", "x\x1cy \x85z", "😀😀 ok", "same text", "same text", "ab" * 4_000, "  b", "é ﻿",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def plain(files):
    """Each tokenizer's tokens of a whole text, with their bytes."""
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    characters = token_alignment._byte_characters()

    def tokens(text):
        ours = [(i, bytes(characters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        theirs = []
        for i in b.encode(text):
            piece = b.id_to_piece(i)
            theirs.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        same = text and b"".join(t for _, t in ours) == whole == b"".join(t for _, t in theirs)
        return (ours, theirs) if same else ([], [])

    return tokens


def overlaps(tokens):
    """Groups as text, and all links between token occurrences."""
    ours, theirs = tokens
    spans = []
    for side in (ours, theirs):
        at, own = 0, []
        for i, piece in side:
            own.append((at, at + len(piece), i))
            at += len(piece)
        spans.append(own)
    links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]] if len(ours) < 1_000 else None
    shared = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
    groups, start = [], 0
    for end in shared:
        groups.append("|".join(",".join(str(i) for a, b, i in own if start <= a and b <= end) for own in spans))
        start = end
    return groups, links


def test_alignment_matches_plain_loops(spark, files, plain, monkeypatch):
    rnd = random.Random(3)
    texts = ODD_TEXTS + ["".join(rnd.choice("ab  \n\té▁'1.") for _ in range(30)) for _ in range(150)]
    # Few pairs are broadcast, so the join gives counts too.
    monkeypatch.setattr(token_alignment, "PAIR_SHARE", 0.01)
    rows = [(i if i else None, t, 1, "x", 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int, pairs string, _row int").repartition(3)
    vocabularies = token_alignment.read_vocabularies(*files)
    assert vocabularies.can_cut
    got = {r.doc_id or 0: r for r in token_alignment.token_alignment(docs, vocabularies).collect()}
    tokens = [plain(t or "") for t in texts]
    found = [overlaps(t) for t in tokens]
    known = [(groups, links) for groups, links in found if links is not None]
    long_text = found.index(next(f for f in found if f[1] is None)) if len(known) < len(found) else None
    count = Counter(pair for i, (_, links) in enumerate(found) if links is not None for pair in set(links))
    best = Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    assert len(got) == len(texts)
    for i, ((ours, theirs), (groups, links)) in enumerate(zip(tokens, found, strict=True)):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.groups) == (len(ours), len(theirs), len(groups), ";".join(groups)), texts[i]
        if links is None or long_text is not None:
            continue
        sums = (len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links))
        assert (r.n_links, r.n_best, r.count_sum) == sums, texts[i]


def test_digests_and_empty_tables(spark, files, plain, tmp_path):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in token_alignment.token_alignment_job(spark, str(tmp_path)).collect()}
    assert got[1].groups_sha256 == sha256(";".join(overlaps(plain("some text"))[0]).encode()).hexdigest()
    assert tuple(got[2])[1:] == (0, 0, 0, 0, 0, 0, "")
    assert token_alignment.token_alignment(docs.limit(0), token_alignment.read_vocabularies(*files)).count() == 0
