"""Table health tells rows apart by their values alone, in little memory."""

from pyspark.sql import functions as F

from tablescope.operators import quality


def test_only_identical_rows_count_as_duplicates(spark):
    nan = float("nan")
    rows = [(None, "a", 1.0, [None, 1]), ("a", None, 1.0, [None, 1]), ("a", None, 1.0, [1, None]), ("a", None, nan, [1]),
            ("a", None, None, [1]), ("a", None, nan, [1]), ("ab", "", 0.0, None), ("ab", "", -0.0, None), ("a", "b", 0.0, None)]
    table = spark.createDataFrame(rows, "x string, y string, z double, list array<int>")
    got = quality.table_health(table).first()
    assert (got.n_rows, got.duplicate_rows, got.duplicate_groups) == (9, 2, 2)
    assert (got.missing, got.issues) == ([1, 5, 3, 3], [False, False, True, False])


def test_wide_rows_are_grouped_by_short_keys(spark):
    wide = spark.range(6).select(*[F.when(F.col("id") > i % 5, F.lit(f"text {i}")).alias(f"c{i}") for i in range(80)])
    got = quality.table_health(wide)
    assert got.first().missing == [i % 5 + 1 for i in range(80)] and got.first().duplicate_rows == 0
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    keys = [line for line in plan.splitlines() if "Aggregate [__key0" in line]
    assert len(keys) == 1 and "c79" not in keys[0]


def test_rows_are_dealt_out_before_they_are_grouped(spark):
    copies = spark.range(0, 40_000, 1, 4).select((F.col("id") % 20_000).alias("x"), F.lit("same").alias("y"))
    got = quality.table_health(copies)
    assert got.first()[:3] == (40_000, 20_000, 20_000)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [__key0") < plan.index("RebalancePartitions")
