"""Toxicity and quality models: exact nearest examples, held-out accuracy and odd texts."""

import numpy as np
import pandas as pd
import pytest

from tablescope.llm import queries, toxicity
from tablescope.llm.small_side import broadcast_if_small
from tablescope.sources.tables import read_table


def test_nearest_examples_equal_brute_force():
    draw = np.random.default_rng(4)
    vectors = []
    for size in draw.integers(0, 12, 700):
        terms = np.sort(draw.choice(90, size, replace=False))
        weights = draw.integers(1, 5, size).astype(float)
        vectors.append((terms, weights / max(1e-12, np.sqrt(weights @ weights))))
    index, whole = toxicity.BlockMaxIndex(vectors, 90), np.zeros((700, 90))
    for row, (terms, weights) in enumerate(vectors):
        whole[row, terms] = weights
    for terms, weights in vectors[:200]:
        scores = whole[:, terms] @ weights
        want = np.sort(scores[scores > 0])[::-1][:15]
        near, cosine = index.nearest(terms, weights, 15)
        assert np.allclose(cosine, want) and np.allclose(scores[near], cosine) and len(set(near)) == len(near)
    assert len(toxicity.BlockMaxIndex([], 3).nearest(np.array([1]), np.array([1.0]), 5)[0]) == 0


def test_only_near_copies_of_examples_go():
    """Made-up texts: a copy with one word changed, a text that shares a short passage, and two without words."""
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words), " ".join(["new", *words[1:]]), " ".join(words[:40] + [f"v{i}" for i in range(160)]), "", None]
    assert toxicity.without_copies(pd.DataFrame({"text": texts})).index.size == 3


@pytest.mark.parametrize("scores,label,recall,alarms", [(queries.toxicity_scores, "toxic", 0.85, 0.05),
                                                        (queries.quality_scores, "quality", 0.97, 0.05)])
def test_held_out_labels_are_recognised(spark, data_root, scores, label, recall, alarms):
    folder = f"{data_root}/sf0.1"
    got = scores(spark, folder).where("held_out").select("doc_id", "score", "predicted")
    rows = got.join(read_table(spark, folder, "labels").select("doc_id", label).distinct(), "doc_id").toPandas()
    assert rows["score"].between(0, 1).all() and len(rows) > 500
    assert rows["predicted"][rows[label] == 1].mean() >= recall
    assert rows["predicted"][rows[label] == 0].mean() <= alarms


@pytest.mark.parametrize("scores", [queries.toxicity_scores, queries.quality_scores])
def test_odd_tables_are_scored(spark, data_root, scores):
    rows = scores(spark, f"{data_root}/odd").toPandas()
    assert len(rows) == read_table(spark, f"{data_root}/odd", "documents").count()
    assert rows["score"].between(0, 1).all()


def test_sides_over_the_limit_join_by_shuffle(spark):
    side = spark.range(50).checkpoint()
    plans = [spark.range(90).join(broadcast_if_small(side, 8, limit), "id") for limit in (0, 1 << 20)]
    hints = [plan._jdf.queryExecution().analyzed().toString().count("broadcast") for plan in plans]
    assert hints == [0, 1] and [plan.count() for plan in plans] == [50, 50]
