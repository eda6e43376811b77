"""Display-label expressions."""

from pyspark.sql import functions as F

from tablescope.functions import formatting as fmt


def test_labels(spark):
    df = spark.createDataFrame([(1234567.0, 25_000_000.0, "2010-03", 1234567, 12.345, None)],
                               "a double, b double, m string, n bigint, p double, z double")
    r = df.select(fmt.compact_amount(F.col("a"), "$").alias("a"), fmt.compact_amount(F.lit(45600.0)).alias("k"),
                  fmt.compact_amount(F.lit(-950.0)).alias("s"), fmt.indian_amount(F.col("b")).alias("b"),
                  fmt.indian_amount(F.lit(450000.0)).alias("l"), fmt.month_label(F.col("m")).alias("m"),
                  fmt.thousands(F.col("n")).alias("n"), fmt.percent_label(F.col("p")).alias("p"),
                  fmt.compact_amount(F.col("z")).alias("z"), fmt.joined(F.array(F.lit("a"), F.lit("b"))).alias("j"),
                  fmt.records_json("a", "z").alias("json")).first()
    assert (r["a"], r["k"], r["s"]) == ("$1.2M", "45.6K", "-950")
    assert (r["b"], r["l"]) == ("2.50 Cr", "4.50 L")
    assert (r["m"], r["n"], r["p"], r["z"], r["j"]) == ("Mar 10", "1,234,567", "12.3%", None, "a, b")
    assert r["json"] == '{"a":1234567.0,"z":null}'
