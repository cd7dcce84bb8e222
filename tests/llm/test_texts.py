"""Operators that look at one text at a time, against brute-force versions and known answers."""

import collections
import hashlib
import os
import re

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerwatch.llm import byte_bpe, decontamination, html_text, quality_rules, token_counts

DOCS = "doc_id long, text string, lang string, ids string, decoded string, score double, r string"
# Odd texts, made up for the tests: empty, very long, repeated, and with special strings.
ODD_TEXTS = [
    None, "", " \n\t", "a" * 30_000, "ab" * 2_000 + " x", "It's WE'LL 'S don't", "日本語" * 300, "é é ΣΑΣ İ ſ",
    "a<|endoftext|>b", "x\x1cy\x85z　", "😀 12345 #!?", "same text", "same text",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts with extra columns whose names clash with what the operators add."""
    rows = [(i if i else None, text, "en", "x", "y", 0.5, "z") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_token_counts_match_the_tokenizer(odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    expected = sorted(
        (len((t or "").encode()), n := len(whole.encode(t or "", add_special_tokens=False)), n > 100) for t in ODD_TEXTS
    )
    got = token_counts.count_tokens(odd_docs, path, limit=100).collect()
    assert sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in got) == expected
    assert token_counts.count_tokens(odd_docs.limit(0), path).count() == 0


def test_byte_bpe_matches_the_library_and_decodes(odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(odd_docs, path)
    assert sorted(encoded.columns) == sorted(odd_docs.columns)
    again = byte_bpe.decoder(odd_docs.sparkSession, path)(F.col("ids"))
    for r in encoded.select("text", "ids", "decoded", again.alias("again")).collect():
        assert r.ids == whole.encode_ordinary(r.text or "")
        assert r.decoded == r.again == (r.text or "").encode()


def test_benchmark_overlap_matches_brute_force(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    items = [(1, item), (2, "Only four words here"), (3, None), (4, "..."), (None, "lost item"), (1, item), (None, None)]
    texts = [
        None, "", "!!", item.upper(), f"start, {item} end", "x " + " ".join(item.split()[1:11]), " ".join(item.split()[:9]),
        "only FOUR words-here only four words here", "a lost item", "only four", "words here " * 3_000, "éone two",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    got = {r.doc_id: r for r in decontamination.benchmark_overlap(docs, benchmark).collect()}
    for doc_id, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item_id, item_text in items:
            w = words(item_text)
            size = min(10, len(w))
            for i in range(len(w) - size + 1 if w else 0):
                for j in range(len(own) - size + 1):
                    if own[j : j + size] == w[i : i + size]:
                        hit |= set(range(j, j + size))
                        found.add(item_id)
        assert (got[doc_id].n_words, got[doc_id].n_hit, got[doc_id].item_ids) == (len(own), len(hit), sorted(found - {None}))
    assert [p.asDict() for p in got[4].passages] == [{"item_id": 1, "start": 1, "item_start": 0, "words": 12}]
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {0, 1, 2, 6, 9, 10, 11}
    assert decontamination.benchmark_overlap(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_a_benchmark_of_several_blocks_is_searched_whole(spark, monkeypatch):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(12))) for i in range(5)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [f"start {items[0][1]} and {items[4][1]}", items[2][1], "nothing of it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 50)
    whole = sorted(decontamination.benchmark_overlap(docs, benchmark).collect())
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    assert len(decontamination._benchmark_blocks(benchmark, 10)) > 2
    assert sorted(decontamination.benchmark_overlap(docs, benchmark).collect()) == whole
    assert [r.item_ids for r in whole] == [[0, 4], [2], []]
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [2]


def test_rules_count_and_order_does_not_matter(odd_docs):
    text = "good words in a row number %d\n"
    facts = quality_rules.TextFacts("a b c x a b c\n\na b c x a b c\n#1")
    assert (len(facts.words), facts.word_chars, facts.n_symbols, facts.n_dup_lines) == (15, 16, 1, 1)
    assert facts.n_repeat_words == 14
    texts = ["", "short", " ".join(text % i for i in range(20)), "one two three " * 40, " ".join(f"w{i} #$%" for i in range(90))]
    for t in texts:
        verdicts = {
            quality_rules.first_failure(quality_rules.TextFacts(t), order) is None
            for order in (list(quality_rules.RULES), list(reversed(quality_rules.RULES)))
        }
        assert len(verdicts) == 1
    assert set(quality_rules.rule_order(odd_docs.select("text"))) == set(quality_rules.RULES)
    assert quality_rules.keep_good(odd_docs).columns == odd_docs.columns
    assert quality_rules.rule_report(odd_docs).where("kept AND base_failed").count() == 0
    assert quality_rules.rule_report(odd_docs.limit(0)).count() == 0


def test_main_text(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
    <nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies</div>
    <div id=content><h1>The&nbsp;title</h1><p>A long first paragraph with <b>bold</b> words &amp; more of them.
    <p>Yes.<p>Another long paragraph that closes the article with enough words in it.</div>
    <div class="comments"><p>Reader: nice article, I liked it very much indeed!</p></div>
    <script>var a = "<p>no</p>";</script><footer>&copy; us"""
    expected = (
        "The title\nA long first paragraph with bold words & more of them.\nYes.\n"
        "Another long paragraph that closes the article with enough words in it."
    )
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<nav><a>x</a></nav>"), (5, "u", "plain <b>text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_pages(pages).collect()}
    assert got == {1: (expected, len(expected)), 2: ("", 0), 3: ("", 0), 4: ("", 0), 5: ("plain text", 10)}


LONG = "A paragraph of the article with enough words in it to count as prose on any page."


@pytest.mark.parametrize("inner", [
    f"<section><h2>Part</h2>{f'<p>{LONG}</p>' * 12}</section>", f"<ul>{f'<li>{LONG}</li>' * 12}</ul>",
    f"<table>{f'<tr><td>{LONG}</td></tr>' * 12}</table>", f"<div><dl>{f'<dd>{LONG}</dd>' * 12}</dl></div>",
])
@pytest.mark.parametrize("outer", ["article", "main", "div"])
def test_an_article_keeps_what_stands_around_its_longest_part(inner, outer):
    page = f"<body><nav>Home</nav><{outer}><h1>Title</h1><p>{LONG} Intro.</p>{inner}<p>{LONG} End.</p></{outer}><footer>us</footer>"
    lines = html_text.main_text(page).split("\n")
    assert lines[:2] == ["Title", f"{LONG} Intro."] and lines[-1] == f"{LONG} End." and lines.count(LONG) == 12


def test_class_words_and_an_open_head_hide_no_article():
    text = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>"
    comments = f'<div id="comments"><article class="comment"><p>{LONG} Reader.</p></article>{f"<p>{LONG} Reader.</p>" * 9}</div>'
    sidebar = '<div class="sidebar"><p>Other pages that you may like</p></div>'
    for page in (
        f'<body><div class="layout with-sidebar"><article>{text}</article>{sidebar}</div>{comments}',
        f'<body><article class="post comments-open">{text}{comments}</article>{sidebar}',
        f'<body><div class="layout with-sidebar"><div>{text}</div>{sidebar}</div>',
        f"<html><head><title>T</title><body><article>{text}</article>",
        f"<html><head><title>T</title><div>{text}</div>",
        f'<body><div>{text}</div><div class="comments">{f"<p>{LONG}</p>" * 9}</div>',
    ):
        assert html_text.main_text(page) == f"Title\n{LONG}\n{LONG}", page


@pytest.mark.parametrize("page", [
    '<form id="f"><div class="menu"><a>Home</a></div><article>{text}</article><input></form>', "<form><div>{text}</div></form>",
    "<nav><a>Home</a><article>{text}</article>", "<nav><ul><li><a>Home</a></ul><div>{text}</div>",
    "<article>{text}</article><form><label>Name</label></form><footer><p>us</p><p>them</p>",
])
def test_elements_around_the_text_or_without_an_end_do_not_hide_it(page):
    text = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>"
    assert html_text.main_text("<body>" + page.replace("{text}", text)) == f"Title\n{LONG}\n{LONG}"


def test_an_open_aside_keeps_the_rest_of_the_article():
    page = f"<article><h1>Title</h1><p>{LONG}</p><aside>A note<p>{LONG} End.</p></article><footer>us</footer>"
    assert html_text.main_text(page) == f"Title\n{LONG}\n{LONG} End."


def test_elements_within_a_paragraph_do_not_cut_it():
    page = f"<article><p>{LONG} <math><mi>x</mi>=<mn>2</mn></math> <script>f()</script>and <x-y>more</x-y>.</p><p>{LONG}</p></article>"
    assert html_text.main_text(page) == f"{LONG} x=2 and more.\n{LONG}"


def test_deep_pages_take_time_in_proportion():
    import time

    start = time.process_time()
    text = html_text.main_text("<div>x" * 40_000 + f"<p>{LONG}</p>" + "</b></ul>" * 40_000)
    assert text.endswith(LONG) and time.process_time() - start < 10


def test_documents_digests_are_of_the_ids(odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    ids = collections.Counter(
        hashlib.sha256(",".join(map(str, r.ids)).encode()).hexdigest() for r in byte_bpe.encode_documents(odd_docs, path).collect()
    )
    assert ids == collections.Counter(r.ids_sha256 for r in byte_bpe.byte_bpe_digests(odd_docs, path).collect())
