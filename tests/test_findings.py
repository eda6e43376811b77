"""Findings rules on a table built to trigger each of them, checked against direct computation."""

import numpy as np
import pandas as pd
import pytest

from tablescope.operators import findings


@pytest.fixture(scope="module")
def table(spark):
    n = 300
    rng = np.random.default_rng(7)
    noise = rng.normal(0, 1, n)
    pdf = pd.DataFrame({
        "id": [f"id{i}" for i in range(n)],
        "gappy": [None if i % 10 < 3 else float(noise[i]) for i in range(n)],
        "skewed": np.exp(rng.normal(0, 1.5, n)),
        "flag": [1.0 if i == 0 else 0.0 for i in range(n)],
        "x": np.arange(n, dtype=float),
        "y": np.arange(n, dtype=float) * -2.0 + rng.normal(0, 1, n),
        "mostly_unique": [f"u{i % 280}" for i in range(n)],
        "group": [f"g{i % 3}" for i in range(n)],
    })
    return spark.createDataFrame(pdf), pdf


def test_engine_rules(table):
    df, pdf = table
    rows = [tuple(r) for r in findings.engine_findings(df).collect()]
    rules = [(r[1], r[2]) for r in rows]
    assert rules[0] == ("high_missing", "gappy") and rows[0][3] == pytest.approx(30.0)
    assert ("table_size", None) in rules
    skew = pdf["skewed"].skew()
    assert ("skew", "skewed") in rules
    assert [r[3] for r in rows if r[1] == "skew"][0] == pytest.approx(skew, rel=1e-9)
    assert ("identifier", "id") in rules
    assert ("high_cardinality", "mostly_unique") in rules
    assert ("high_cardinality", "group") not in rules
    # The rare flag has IQR 0, so it is never reported as outliers.
    assert ("outliers", "flag") not in rules
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))


def test_analyzer_rules(table):
    df, pdf = table
    rows = [tuple(r) for r in findings.analyzer_findings(df).collect()]
    by_rule = {r[1]: r for r in rows}
    assert rows[0][1] == "table_size" and rows[0][3] == "normal"
    assert by_rule["high_missing"][2] == "gappy"
    assert by_rule["skew"][3] == "right"
    strongest = by_rule["strongest_correlation"]
    assert (strongest[2], strongest[3]) == ("x", "y")
    assert strongest[4] == pytest.approx(pdf["x"].corr(pdf["y"]), rel=1e-9)
    assert {r[2] for r in rows if r[1] == "high_cardinality"} == {"id", "mostly_unique"}


def test_no_gaps_gives_an_all_clear(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, "b")], "v double, s string")
    rules = [r["rule"] for r in findings.analyzer_findings(df).collect()]
    assert "no_high_missing" in rules and "high_missing" not in rules
