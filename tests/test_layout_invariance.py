"""Results do not depend on how the input is partitioned."""

import os

import pytest

import oracle
from tablescope.operators import clean, quality, stats
from tablescope.plans import retail, rides
from tablescope.operators.timeseries import moving_average

OPERATORS = [
    ("invoice_lines", quality.dataset_summary),
    ("invoice_lines", quality.distinct_counts),
    ("rides", stats.value_counts),
    ("rides", clean.impute_median),
    ("transactions", stats.describe_numeric),
    ("invoice_lines", retail.retail_monthly_revenue),
    ("invoice_lines", lambda df: retail.retail_kpis(df, "2022-03", "2022-11")),
    ("rides", rides.ride_kpis),
    ("quotes", lambda df: moving_average(df, ["symbol"], "trade_date", "close")),
]


@pytest.mark.parametrize("table,op", OPERATORS, ids=[f"{t}-{i}" for i, (t, _) in enumerate(OPERATORS)])
def test_same_result_on_any_layout(spark, data_root, table, op):
    df = spark.read.parquet(os.path.join(data_root, "odd", f"{table}.parquet"))
    a = oracle.normalise([tuple(r) for r in op(df).collect()])
    b = oracle.normalise([tuple(r) for r in op(df.repartition(11)).collect()])
    assert len(a) == len(b) and all(oracle.close(x, y, 1e-9) for x, y in zip(a, b))
