"""Quality rules, line removal and source mixing against plain Python over the same rows."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablescope.llm import line_dedup, mixing, quality_rules, queries
from tablescope.sources.tables import read_table

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
#: Made-up texts: null, empty, blank lines, odd spaces, repeated words and lines, characters beyond ASCII.
ODD_TEXTS = [None, "", " ", "\n\n", "a\x0bb\x0c c\r\n a\tB ", "word " * 40, "x y z w v u t s " * 3, "é́ 𝒳𝒴 ñ\nÉ́ 𝒳𝒴 ñ",
             "one two three four five six seven eight nine\n" * 5, " wide space ", "|" * 50 + "$$ %%",
             "q " * 9 + "end", "A b c d e f g h i A b c d e f g h j"]


@pytest.fixture(scope="module", params=["table", "odd_table", "made_up", "empty"])
def documents(request, spark, data_root):
    if request.param in ("table", "odd_table"):
        return read_table(spark, f"{data_root}/{'sf0.001' if request.param == 'table' else 'odd'}", "documents")
    rows = [(i if i % 5 else None, t, None, "s" if i % 3 else None, 1) for i, t in enumerate(ODD_TEXTS * 2)]
    rows += [(7, "shared line \nown", "en", "", 0)] * 2 + [(100 + i, f"SHARED line\nown {i}", "en", "a", 0) for i in range(12)]
    return spark.createDataFrame(rows if request.param == "made_up" else [], DOCUMENT)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def measures(text):
    text, words = text or "", words_of(text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if words_of(line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def key(row):
    return tuple((x is None, str(x)) for x in row)


def test_quality_measures(documents):
    judged = quality_rules.apply_quality_rules(documents).collect()
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
           for r in judged]
    assert sorted(got, key=key) == sorted([(r.doc_id, *measures(r.text)) for r in documents.collect()], key=key)
    assert not any(r.kept and r.base_failed for r in judged)


def test_quality_rules_keep_prose_and_reject_junk(spark, data_root):
    labels = read_table(spark, f"{data_root}/sf0.01", "labels")
    judged = quality_rules.apply_quality_rules(read_table(spark, f"{data_root}/sf0.01", "documents"))
    share = {r.quality: r.kept for r in judged.where("n_words >= 20").join(labels, "doc_id").groupBy("quality")
             .agg(F.avg(F.col("kept").cast("double")).alias("kept")).collect()}
    assert share[1] > 0.98 and share[0] < 0.1


def test_notices_go_and_prose_that_mentions_them_stays(spark):
    notices = ["All rights reserved.", "© 2020 Some Site. All rights reserved.", "  Licensed under CC BY-NC 4.0.",
               "This work is licensed under the GNU General Public License, version 3.",
               "Read our terms of use and privacy policy.", "Terms of service: " + "you agree to every word of this " * 30]
    prose = ["She is licensed to practise medicine in two states.", "An ordinary line.",
             "The committee asked why the privacy policy had been changed without telling anyone who used the library."]
    lines = spark.createDataFrame([(line,) for line in notices + prose], "line string")
    assert [r.line for r in lines.where(quality_rules.line_passes(F.col("line"))).collect()] == prose


def test_navigation_goes_and_sentences_of_any_script_stay(spark):
    menus = ["Home > Products > Shoes > Sale", "Home Products About Contact Login", "News | Sport | Weather | More",
             "HOME · ABOUT · BLOG · SIGN IN", "### $$$ %%%"]
    text = ["Stop! Run!", "今天天气很好，我们去公园散步吧。", "¿Qué? ¡No!", "Search the shop, then contact support about the cart.",
            "The home page", "He ran / walked home", "क्या आप घर पर हैं।", "Chapter 1"]
    lines = spark.createDataFrame([(line,) for line in menus + text], "line string")
    assert [r.line for r in lines.where(quality_rules.line_passes(F.col("line"))).collect()] == text


@pytest.mark.parametrize("text,kept,clean", [
    ("An honest sentence about nothing in particular.\n" * 3 + "Home | About | Blog | Login", False, None),
    (" ".join(f"Word number {i} stands in its own sentence." for i in range(9)) + "\nHome | About | Blog | Login", True,
     " ".join(f"Word number {i} stands in its own sentence." for i in range(9))),
    ("\n".join(f"item{i} | price{i} | stock{i} | page{i}" for i in range(30)) + "\nOnly this line is text.", False,
     "Only this line is text.")])
def test_verdict_of_the_rules(spark, text, kept, clean):
    """Too many repeated words, one menu line under good text, and mostly menu lines."""
    judged = quality_rules.apply_quality_rules(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert judged.kept == kept and (clean is None or judged.clean_text == clean)


def lines_left(rows, min_documents, keep_first):
    line_key = lambda s: "".join(c.lower() if "A" <= c <= "Z" else c for c in s.strip(" \t\n\x0b\x0c\r"))
    ids = lambda r: (-(1 << 63) if r.doc_id is None else r.doc_id, r.text or "")
    seen, first = defaultdict(set), {}
    for row in rows:
        for i, line in enumerate(ids(row)[1].split("\n")):
            if k := line_key(line):
                seen[k].add(ids(row))
    out = []
    for row in rows:
        lines = ids(row)[1].split("\n")
        out.append((row.doc_id, len(lines), [x for x in lines if len(seen[line_key(x)]) < min_documents]))
    return out


@pytest.mark.parametrize("min_documents", [10, 2])
def test_repeated_lines(documents, min_documents):
    got = [(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in
           line_dedup.drop_repeated_lines(documents, min_documents).collect()]
    want = [(i, n, n - len(left), "\n".join(left)) for i, n, left in lines_left(documents.collect(), min_documents, False)]
    assert sorted(got, key=key) == sorted(want, key=key)


def test_lines_spread_over_partitions_are_counted_together(spark):
    # Made-up corpus in which one line is on every row, so that its run crosses many partitions.
    rows = [(i, f"common\nown {i // 3}\n{'twice' if i in (4, 250) else i}", None, None, 0) for i in range(400)]
    documents = spark.createDataFrame(rows, DOCUMENT).repartition(7)
    for keep_first in (False, True):
        left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents, 2, keep_first).collect()}
        first = lambda i, rest: "\n".join((["common"] if i == 0 and keep_first else []) + rest)
        own = lambda i: [f"own {i // 3}"] if keep_first and i % 3 == 0 or i == 399 else []
        last = lambda i: [] if i == 250 or i == 4 and not keep_first else ["twice" if i == 4 else str(i)]
        assert left == {i: first(i, own(i) + last(i)) for i in range(400)}


def test_only_ascii_white_space_is_stripped_from_line_ends(spark):
    """U+2028, U+2029 and U+0085 end a line for some pattern languages, but not here."""
    rows = [(i, f"a \u2028\nb \x85\nplain{' ' * (i % 3)}") for i in range(12)] + [(20 + i, "a\u2028\nb\x85") for i in range(5)]
    left = {r.doc_id: r.n_dropped for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string"), 10).collect()}
    assert left == {**{i: 3 for i in range(12)}, **{20 + i: 0 for i in range(5)}}


def test_one_text_with_very_many_equal_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_MOST_HELD", 100)
    many = "same\n" * 30_000
    rows = [(1, many + "end")] + [(i, f"same\nother {i}") for i in range(2, 6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.n_dropped for r in line_dedup.drop_repeated_lines(frame, 5).collect()} == {
        1: 30_000, **{i: 1 for i in range(2, 6)}}
    assert {r.n_dropped for r in line_dedup.drop_repeated_lines(frame, 6).collect()} == {0}


def test_line_digest(spark, data_root):
    rows = queries.line_deduplication(spark, f"{data_root}/sf0.001").collect()
    want = {i: hashlib.sha256("\n".join(left).encode()).hexdigest() for i, _, left in
            lines_left(read_table(spark, f"{data_root}/sf0.001", "documents").collect(), 10, False)}
    assert {r.doc_id: r.kept_sha256 for r in rows} == want


def targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, open_, target = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full
    return target


@pytest.mark.parametrize("block_words", [16, 512])
def test_mix_meets_its_targets(documents, block_words):
    n_words = F.size(quality_rules.split_words(F.coalesce("text", F.lit(""))))
    mixed = mixing.mix_sources(documents, n_words, block_words)
    rows, again = mixed.collect(), mixed.collect()
    given = documents.collect()
    assert sorted(map(tuple, rows), key=key) == sorted(map(tuple, again), key=key)
    assert sorted(((r.doc_id, r.size) for r in rows), key=key) == sorted(((r.doc_id, len(words_of(r.text))) for r in given), key=key)
    sizes, taken = Counter(), Counter()
    for r in given:
        sizes[r.source] += len(words_of(r.text))
    want = targets(sizes)
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        taken[r.source] += r.taken
    for source, words in want.items():
        assert abs(taken[source] - words) <= 1


def test_shards_hold_what_the_mix_takes(spark):
    """Made-up documents of many sizes; every stretch lies in its document, and shards differ in their sources."""
    rows = [(i, "abc"[i % 7 % 3], f"t{i}", 50 + i * 37 % 900) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, n long").checkpoint()
    held = mixing.mixed_passages(documents, documents.n, block_words=8).toPandas()
    taken = mixing.mix_sources(documents, documents.n, block_words=8).toPandas().set_index("doc_id")
    assert held.groupby("doc_id")["words"].sum().to_dict() == taken["taken"][taken["taken"] > 0].to_dict()
    assert held.groupby("doc_id")["shard"].min().to_dict() == taken["first_shard"].dropna().astype(int).to_dict()
    assert (held["first_word"] + held["words"] <= taken["size"].reindex(held["doc_id"]).to_numpy()).all()
    assert (held.groupby(["source", "slot"])["shard"].nunique() == 1).all()
    assert (held.groupby(["source", "slot"])["words"].sum() <= 8).all()
    counts = held.drop_duplicates(["source", "slot"]).groupby(["shard", "source"]).size().unstack()
    assert len(counts) > 5 and (counts.std() > 0).all()


def test_blocks_of_very_large_sources_are_permuted(spark):
    for n in (1, 2, 1000, 1048573, 5_000_000_000, 8_000_000_000_000):
        slots = spark.range(max(0, n - 1000), n)
        blocks = slots.select(mixing._block_of_slot(F.col("id"), F.lit(n), F.lit(12345)).alias("b")).toPandas()["b"]
        assert blocks.is_unique and blocks.between(0, n - 1).all()
