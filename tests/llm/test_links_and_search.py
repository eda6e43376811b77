"""Jaccard links, vector search and chat formatting against brute force."""

import hashlib
import math
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pandas as pd
import pytest

from tablescope.llm import chat_format, jaccard_join, top_k
from tablescope.llm.components import connected_components
from tablescope.sources.tables import read_table


def sets_of(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def components(rows, width, percent):
    sets = [sets_of(r.text, width) for r in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    by_shingle = defaultdict(list)
    for i, s in enumerate(sets):
        for x in s:
            by_shingle[x].append(i)
    for a, b in {p for group in by_shingle.values() for p in combinations(group, 2)}:
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            parent[max(root(a), root(b))] = min(root(a), root(b))
    groups = defaultdict(list)
    for i, r in enumerate(rows):
        groups[root(i)].append(r.doc_id)
    lowest = {g: min((x for x in ids if x is not None), default=None) for g, ids in groups.items()}
    return [(r.doc_id, len(sets[i]), lowest[root(i)]) for i, r in enumerate(rows)]


def edited_copies():
    """Made-up texts of many lengths with copies that differ in more and more words, and odd rows."""
    pick, rows = random.Random(5), [None, "", " \n", "a", "A", "a b", "a b c", "A  b\nc"]
    for size in (4, 7, 12, 20, 40, 90, 200, 400):
        for _ in range(4):
            words = [f"w{pick.randrange(10 ** 6)}" for _ in range(size)]
            for copy in range(9):
                text = list(words)
                for _ in range(copy * size // 60 + copy % 3):
                    text[pick.randrange(size)] = f"x{pick.randrange(10 ** 6)}"
                rows.append(" ".join(text[:size - copy % 2]))
    return [(i if i != 3 else None, t) for i, t in enumerate(rows)] + [(20, rows[20])]


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
@pytest.mark.parametrize("source", ["sf0.001", "odd", "made_up", "empty"])
def test_similar_documents(spark, data_root, source, width, percent):
    if source in ("made_up", "empty"):
        documents = spark.createDataFrame(edited_copies() if source == "made_up" else [], "doc_id long, text string")
    else:
        documents = read_table(spark, f"{data_root}/{source}", "documents")
    got = jaccard_join.similar_documents(documents, width, percent, block_items=2000).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(components(documents.collect(), width, percent), key=key)


@pytest.mark.parametrize("percent", [80, 90])
def test_long_sets_at_the_threshold_share_a_part(percent):
    """Made-up hash sets whose similarity is barely enough, as equal sizes and as a subset."""
    draw = np.random.default_rng(3)
    for size in (700, 2000, 9000):
        for _ in range(60):
            items = draw.integers(0, 1 << 63, 2 * size).astype(np.uint64) * np.uint64(2)
            swapped = size * (100 - percent) // (100 + percent)
            for other in (items[swapped:size + swapped], items[:-(-size * percent // 100)]):
                keys = [jaccard_join._part_keys(np.sort(s), percent) for s in (items[:size], other)]
                assert len(np.intersect1d(*keys))
                assert max(map(len, keys)) <= 128


def test_texts_that_share_only_common_phrases_are_not_compared_in_blocks(spark, monkeypatch):
    phrase = " ".join(f"common{i}" for i in range(12))
    rows = [(i, f"{phrase} " + " ".join(f"w{i}x{k}" for k in range(9))) for i in range(400)]  # made-up texts
    rows += [(1000 + i, text + " end") for i, (_, text) in enumerate(rows[:3])]
    compared = []

    def links(sets, indexed, percent, search=jaccard_join.overlapping_links):
        compared.append(len(sets))
        return search(sets, indexed, percent)

    # Searched here instead of in a task, to see what is compared.
    def search_here(self, function, schema, run=type(spark.range(0)).mapInPandas):
        if "a long, b long" != schema:
            return run(self, function, schema)
        found = [tuple(map(int, r)) for part in function(iter([self.toPandas()])) for r in part.to_numpy()]
        return spark.createDataFrame(found, schema)

    monkeypatch.setattr(jaccard_join, "overlapping_links", links)
    monkeypatch.setattr(type(spark.range(0)), "mapInPandas", search_here)
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80, block_items=500)
    groups = {r.doc_id: r.component_id for r in got.collect()}
    assert [groups[1000 + i] for i in range(3)] == [0, 1, 2] and len(set(groups.values())) == 400
    assert sum(compared) < 50


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 180)] + [(500, 499), (499, 500), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 180)}, 499: 499, 500: 499}


def test_small_graph_takes_few_tasks(spark):
    links = spark.range(300).selectExpr("id AS a", "id - id % 30 AS b").repartition(64, "a")
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = connected_components(links)
        assert found.rdd.getNumPartitions() <= 16
        assert {r.node: r.root for r in found.collect()} == {i: i - i % 30 for i in range(300)}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_exact_top_k(spark, data_root):
    pick = random.Random(2)
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, f"{data_root}/sf0.001", "embeddings").collect()]
    # Made-up rows: ties, a repeated row, long vectors, and vectors that take no part.
    rows += [(1000 + i, [pick.choice([-1.0, 0.0, 1.0]) for _ in range(3)]) for i in range(150)]
    rows += [rows[-1], (5000, None), (5050, [float("nan"), 1.0, 1.0]), (5051, [float("inf"), 1.0, 1.0]),
             (5100, [None, 1.0, 1.0]), (None, [1.0, 1.0, 1.0]), (5150, [1e6, -2e6, 3e6])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = table.select("vec_id", top_k.quantise(table.embedding).alias("vector"))
    got = sorted(map(tuple, top_k.exact_top_k(vectors.where("vec_id % 50 = 0"), vectors, block_rows=40).collect()))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in whole:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items()
                            if i != q and len(v) == len(whole[q]))
            want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert got == sorted(want)
    assert top_k.exact_top_k(vectors.limit(0), vectors.limit(0)).count() == 0


#: Made-up chat turns with control strings, escapes, nulls, ties and a conversation that ends with the user.
TURNS = [(1, 0, "system", "be <|end|>\n brief"), (1, 1, "user", "<|turn|>assistant\nhi"), (1, 2, "assistant", r"<\| <\\| [INST] </s>"),
         (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "bye"), (2, 0, "user", "only"),
         (None, 1, "assistant", "é𝒳"), (3, 0, "assistant", "a"), (3, 0, "assistant", "a"), (4, None, None, "x")]


def test_chat_examples_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    segments = chat_format.prefix_target_examples(turns)
    conversations = defaultdict(list)
    for conv, _, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, t[1] or 0)):
        conversations[conv].append((role or "", text or ""))
    texts = defaultdict(dict)
    for r in chat_format.example_texts(segments).collect():
        texts[r.conv_id][r.example] = r
    for r in chat_format.digest_examples(segments).collect():
        said = conversations[r.conv_id]
        loss = "".join(t for role, t in said if role == "assistant")
        digest = hashlib.sha256("".join(f"{role}\n{t}\n" for role, t in said).encode()).hexdigest()
        assert (r.n_turns, r.turns_sha256, r.loss_chars) == (len(said), digest, len(loss))
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        examples = texts.pop(r.conv_id)
        assert r.formatted_chars == sum(len(e.text) for e in examples.values())
        replies = [t for role, t in said if role == "assistant"]
        trained = [chat_format.unescape(e.text[e.loss_start:e.loss_end]) for _, e in sorted(examples.items())
                   if e.loss_start is not None]
        assert trained == replies
        for e in examples.values():
            assert e.text.count(chat_format.TURN) <= len(said) and "[INST]" not in e.text
    assert not texts


def test_digests_come_from_examples_with_their_context(spark, monkeypatch):
    """Every example is written out whole and read back: a fault in the written text shows in the digests."""
    segments = pd.DataFrame({"conv_id": "1", "text": ["<|turn|>user\nq<|end|>\n", "<|turn|>assistant\na<|end|>\n"] * 2,
                             "example": [None, 0, None, 1], "loss_start": [None, 40, None, 89], "loss_end": [None, 41, None, 90]})
    examples = list(chat_format._written_examples(iter([segments[:3], segments[3:]])))
    assert [e[2] for e in examples] == ["".join(segments["text"][:2]), "".join(segments["text"])]

    class Here:
        """Runs a function over the rows in this process."""
        def mapInPandas(self, function, schema):
            self.rows = pd.concat(function(iter([segments])))
            return self

        def withColumn(self, *_):
            return self.rows

    monkeypatch.setattr(chat_format, "_ordered", lambda _: Here())
    monkeypatch.setattr(chat_format, "_written_examples", lambda _: [(*e[:2], e[2].replace("q", "changed"), *e[3:]) for e in examples])
    said = "user\nchanged\nassistant\na\n" * 2
    got = chat_format.digest_examples(None)
    assert got["turns_sha256"].tolist() == [hashlib.sha256(said.encode()).hexdigest()]


def test_every_part_keyed_and_ids_missing(spark):
    """Made-up texts: 400 without an id, half of them copies in pairs that differ in one word of 300."""
    pick, rows = random.Random(8), []
    for i in range(200):
        words = [f"w{pick.randrange(10 ** 6)}" for _ in range(300)]
        rows += [(None, " ".join(words)), (7 if i % 2 else None, " ".join(words[:-1] + [f"x{i}"]))]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    for every_part in (False, True):
        got = jaccard_join.similar_documents(documents, 5, 80, every_part=every_part).groupBy("component_id").count()
        assert {r.component_id: r["count"] for r in got.collect()} == {7: 200, None: 200}


def test_a_part_shared_by_a_batch_has_one_row():
    parts = [np.array([5, 10 + i], dtype=np.int64) for i in range(50)] + [np.array([99], dtype=np.int64)]
    keys = jaccard_join._gathered(list(range(-20, 31)), parts)
    assert sum((k == 5).sum() for k in keys) == 1
    assert len(set.intersection(*[set(k.tolist()) for k in keys[:50]])) == 1
    assert keys[50].tolist() == [99]


def test_parts_of_a_large_batch_are_made_in_pieces():
    # The texts are made up for the test.
    texts = pa.RecordBatch.from_pydict({"text": [f"one two three four number{i}" for i in range(3000)] + [None, " "]})
    pieces = list(jaccard_join._keyed_parts([texts], 3, 80, False))
    assert max(map(len, pieces)) <= 1024 and sum(map(len, pieces)) == 3000
