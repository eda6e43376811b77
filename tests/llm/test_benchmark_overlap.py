"""Benchmark passages: words hit, items and clean texts against a brute-force search."""

import re

import pytest

from tablescope.llm import benchmark_overlap
from tablescope.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LONG = " ".join(f"w{i}" for i in range(30))
#: Made-up items: null, without words, short, repeated ids, no id, one passage in several items.
ITEMS = [(1, LONG), (2, "Two WORDS"), (2, "x " + LONG), (None, "zero one two three"), (3, None), (4, "?!"), (10, LONG),
         (5, "é́ 𝒳𝒴 ñ-É́"), (6, " ".join("abcdefghijklm"))]
TEXTS = [None, "", "...", "two-words, two\nwords", "before " + LONG.upper().replace(" ", ", ") + " after", LONG[:40],
         "a b c d e f g h i j", "a b c d e f g h i", "0 zero one two THREE é́ 𝒳𝒴 ñ É́", "a b c d e f g h i j k l m x " * 3,
         (LONG + " filler ") * 400 + "two words", "x" * 3_000_000 + " two words"]


def brute_force(text, items, width=10):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    hit, names = set(), set()
    places = {}
    for n in range(1, width + 1):
        for i in range(len(words) - n + 1):
            places.setdefault(tuple(words[i:i + n]), []).append(i)
    for item, item_text in items:
        own = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), item_text or ""))
        n = min(width, len(own))
        for i in range(len(own) - n + 1 if own else 0):
            for at in places.get(tuple(own[i:i + n]), []):
                hit |= set(range(at, at + n))
                names |= {str(item)} if item is not None else set()
    return len(words), len(hit), sorted(names)


@pytest.fixture(scope="module", params=["table", "made_up", "no_documents", "no_items"])
def tables(request, spark, data_root):
    if request.param == "table":
        folder = f"{data_root}/sf0.001"
        return read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    documents = [(i % 7 or None, text, "clash") for i, text in enumerate(TEXTS * 2)]
    return (spark.createDataFrame([] if request.param == "no_documents" else documents,
                                  "doc_id long, text string, n_words string"),
            spark.createDataFrame([] if request.param == "no_items" else ITEMS, "item_id long, text string"))


@pytest.mark.parametrize("block_bytes", [8 << 20, 100])
def test_hits_equal_brute_force(tables, block_bytes, monkeypatch):
    monkeypatch.setattr(benchmark_overlap, "BLOCK_BYTES", block_bytes)
    documents, benchmark = tables
    if block_bytes == 100:
        benchmark = benchmark.limit(12)
    items = [tuple(r) for r in benchmark.select("item_id", "text").collect()]
    rows = benchmark_overlap.find_overlaps(documents, benchmark).collect()
    assert len(rows) == documents.count()
    for r in rows:
        assert (r.overlap.n_words, r.overlap.n_hit, r.overlap["items"]) == brute_force(r.text, items)
        stretches = list(zip(r.overlap.first_words, r.overlap.last_words))
        assert sum(b - a + 1 for a, b in stretches) == r.overlap.n_hit
        if stretches:
            spans = [m.span() for m in re.finditer(r"[0-9A-Za-z\x80-\U0010FFFF]+", r.text)]
            kept, at = "", 0
            for a, b in stretches:
                kept, at = kept + r.text[at:spans[a][0]], spans[b][1]
            assert r.overlap.clean_text == kept + r.text[at:]
        else:
            assert r.overlap.clean_text is None


def test_long_items_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(benchmark_overlap, "_PART_WORDS", 7)
    documents = spark.createDataFrame([(1, LONG), (2, " ".join(LONG.split()[5:16])), (3, "w1 w2 w3")], "doc_id long, text string")
    found = benchmark_overlap.find_overlaps(documents, spark.createDataFrame([(9, LONG)], "item_id long, text string"))
    assert {r.doc_id: r.overlap.n_hit for r in found.collect()} == {1: 30, 2: 11, 3: 0}


def test_passages_or_whole_documents_go(spark):
    documents = spark.createDataFrame([(1, f"start {LONG} end " + "own " * 40), (2, LONG + " end"), (3, "clean"), (4, None)],
                                      "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, LONG)], "item_id long, text string")
    left = {r.doc_id: r.text for r in benchmark_overlap.remove_overlaps(documents, benchmark).collect()}
    assert left == {1: "start  end " + "own " * 40, 3: "clean", 4: None}
