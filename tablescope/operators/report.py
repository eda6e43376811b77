"""The exploratory report of a table: every profiling section as long rows.

The report computes one shared set of per-column facts (counts, gaps,
moments, quartiles, outlier counts, distinct counts), one correlation pass,
one duplicate pass and one frequent-value pass, and derives every section
from them: the summary, gaps, descriptive statistics, distributions,
correlations, outliers, frequent values and both findings lists. The result
is one frame of ``(section, column_name, metric, value, detail)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.operators import findings, quality, stats


def _long(df: DataFrame, key: str | None, metrics: list[str], detail: str | None = None) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct((F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("column_name"),
                 F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                 (F.col(detail).cast("string") if detail else F.lit(None).cast("string")).alias("detail"))
        for m in metrics
    ])).alias("s")).select("s.*")


def eda_report(df: DataFrame, max_columns: int | None = None) -> DataFrame:
    """Summary, missing, describe, distribution, correlations, outliers, values, findings."""
    spark = df.sparkSession
    numeric = [f.name for f in df.schema.fields if stats.role_of(f.dataType) == "numeric"]
    if max_columns:
        numeric = numeric[:max_columns]
    facts = findings.table_facts(df, numeric=numeric)
    n = facts.n_rows
    sections: list[tuple] = []
    for c in facts.columns:
        sections += [("missing", c, "missing", float(facts.missing[c]), None),
                     ("missing", c, "missing_pct", 100.0 * facts.missing[c] / n if n else 0.0, None)]
    for c in numeric:
        s = facts.stats[c]
        q = s["q"]
        for metric, value in [("count", s["n"]), ("mean", s["mean"]), ("std", s["std"]), ("min", s["min"]),
                              ("p25", q[0.25]), ("p50", q[0.5]), ("p75", q[0.75]), ("max", s["max"])]:
            sections.append(("describe", c, metric, None if value is None else float(value), None))
        skew = facts.skewness(c)
        kurt = stats.corrected_kurtosis(s["n"], s["g2"], s["var"])
        sections += [("distribution", c, "median", q[0.5], None), ("distribution", c, "skewness", skew, None),
                     ("distribution", c, "kurtosis", kurt, None)]
        f = facts.fences[c]
        if f is not None and f[1] - f[0] != 0:
            o, nn, _ = facts.outliers[c]
            for metric, value in [("q1", f[0]), ("q3", f[1]), ("lower", f[2]), ("upper", f[3]),
                                  ("outliers", float(o)), ("outlier_pct", 100.0 * o / nn)]:
                sections.append(("outliers", c, metric, value, None))
    for c in facts.text:
        sections.append(("distinct", c, "distinct_values", float(facts.distinct[c]), None))
    schema = "section string, column_name string, metric string, value double, detail string"
    out = spark.createDataFrame(sections, schema)
    summary = quality.dataset_summary(df)
    out = out.unionByName(_long(summary, None, ["n_rows", "n_columns", "numeric_columns", "categorical_columns",
                                                "missing_cells", "duplicate_rows", "quality_score"])
                          .select(F.lit("summary").alias("section"), "*"))
    corr = stats.correlation_matrix(df, numeric)
    out = out.unionByName(_long(corr.filter(F.col("i") < F.col("j")), "var1", ["correlation"], "var2")
                          .select(F.lit("correlation").alias("section"), "*"))
    out = out.unionByName(_long(stats.high_correlations(corr), "var1", ["correlation"], "var2")
                          .select(F.lit("high_correlation").alias("section"), "*"))
    out = out.unionByName(_long(stats.value_counts(df), "column_name", ["count"], "value")
                          .select(F.lit("value_counts").alias("section"), "*"))
    engine_facts = facts if len(facts.text) <= 5 else findings.TableFacts(
        facts.columns, facts.numeric, facts.text[:5], facts.n_rows, facts.missing, facts.non_null,
        facts.distinct, facts.stats, facts.fences, facts.outliers)
    out = out.unionByName(_long(findings.engine_findings(df, facts=engine_facts), "column_name", ["value"], "message")
                          .select(F.lit("engine_findings").alias("section"), "*"))
    out = out.unionByName(_long(findings.analyzer_findings(df, facts=engine_facts, corr=corr), "column_name",
                                ["value"], "message")
                          .select(F.lit("analyzer_findings").alias("section"), "*"))
    return out.select("section", "column_name", "metric", "value", "detail")
