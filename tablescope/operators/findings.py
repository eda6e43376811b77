"""Rule-based findings about a table, as ordered rows.

Two rule sets exist. The *engine* list reports gaps, size, skew, outliers and
identifier-like text columns, cut to 15 rows. The *analyzer* list reports
size, the worst gaps, skew direction, the strongest correlation and
high-cardinality text columns, uncut. Every rule reads ``TableFacts``: the
small per-column statistics of one shared set of aggregates (counts, gaps,
moments, quartiles, outlier counts, distinct counts), so a findings run, or a
whole exploratory report, costs a few passes over the table whatever its
width.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import CATEGORICAL_ROLE, NUMERIC_ROLE, col, missing, role_of
from tablescope.operators.quantiles import MOMENTS, summarize
from tablescope.operators.stats import (
    corrected_skewness, correlation_matrix, outlier_counts, strongest_correlation,
)

LARGE_TABLE_ROWS = 1_000_000
QUARTILES = [0.25, 0.5, 0.75]
# Skewness needs the count, the population variance and g1 only.
SKEW_MOMENTS = ("n", "var", "g1")


@dataclass
class TableFacts:
    """Per-column statistics shared by findings and reports."""

    columns: list[str]
    numeric: list[str]
    text: list[str]
    n_rows: int
    missing: dict[str, int]
    non_null: dict[str, int]
    distinct: dict[str, int]
    stats: dict[str, dict]
    fences: dict[str, tuple | None]
    outliers: dict[str, tuple[int, int, int]]

    def skewness(self, c: str) -> float | None:
        s = self.stats[c]
        return corrected_skewness(s["n"], s["g1"], s["var"])


def table_facts(df: DataFrame, numeric: list[str] | None = None, text: list[str] | None = None,
                k: float = 1.5, quartiles: bool = True, moments: tuple[str, ...] = MOMENTS) -> TableFacts:
    """Rows, gaps, moments, quartiles, IQR outlier counts and text cardinalities.

    One aggregate gives counts, gaps, moments and quantile brackets; a second
    resolves the quartiles; a third counts values outside the fences; one
    shuffle counts distinct text values. Without ``quartiles`` only the first
    aggregate and the distinct counts run.
    """
    fields = list(df.schema.fields)
    numeric = [f.name for f in fields if role_of(f.dataType) == NUMERIC_ROLE] if numeric is None else numeric
    text = [f.name for f in fields if role_of(f.dataType) == CATEGORICAL_ROLE] if text is None else text
    extra = {"__rows": F.count(F.lit(1))}
    extra.update({f"m:{f.name}": F.count_if(missing(f.name, f.dataType)) for f in fields})
    extra.update({f"nn:{c}": F.count(col(c)) for c in text})
    stats, facts = summarize(df, numeric, QUARTILES if quartiles else [], extra=extra, moments=moments)
    fences = {}
    for c in numeric if quartiles else []:
        q1, q3 = stats[c]["q"][0.25], stats[c]["q"][0.75]
        fences[c] = None if q1 is None else (q1, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    outliers = outlier_counts(df, fences) if fences else {}
    distinct = {}
    if text:
        from tablescope.operators.quality import distinct_counts
        distinct = {r["column_name"]: r["distinct_values"]
                    for r in distinct_counts(df.select([col(c) for c in text])).collect()}
    return TableFacts([f.name for f in fields], numeric, text, facts["__rows"],
                      {f.name: facts[f"m:{f.name}"] for f in fields}, {c: facts[f"nn:{c}"] for c in text},
                      distinct, stats, fences, outliers)


def engine_findings(df: DataFrame, limit: int = 15, facts: TableFacts | None = None) -> DataFrame:
    """Gaps, size, skew, outliers and identifier-like columns, in that order."""
    numeric = [f.name for f in df.schema.fields if role_of(f.dataType) == NUMERIC_ROLE][:10]
    facts = facts or table_facts(df, numeric=numeric, moments=SKEW_MOMENTS,
                                 text=[f.name for f in df.schema.fields if role_of(f.dataType) == CATEGORICAL_ROLE][:5])
    n_rows, miss = facts.n_rows, facts.missing
    rows = []
    gaps = [c for c in facts.columns if n_rows and 100.0 * miss[c] / n_rows > 20][:5]
    for c in gaps:
        pct = 100.0 * miss[c] / n_rows
        rows.append(("high_missing", c, pct, f"Column '{c}' is missing in {pct:.1f}% of rows."))
    rows.append(("table_size", None, float(n_rows),
                 f"The table has {n_rows:,} rows and {len(facts.columns)} columns."))
    for c in facts.numeric[:10]:
        skew = facts.skewness(c)
        if skew is not None and abs(skew) > 2:
            rows.append(("skew", c, skew, f"Column '{c}' is strongly skewed (skewness {skew:.2f})."))
    for c in facts.numeric[:5]:
        f = facts.fences[c]
        if f is None or f[1] - f[0] <= 0:
            continue
        o, _, total = facts.outliers[c]
        if o > 0:
            pct = 100.0 * o / total
            rows.append(("outliers", c, pct,
                         f"Column '{c}' has {o:,} values outside the IQR fences ({pct:.1f}% of rows)."))
    for c in facts.text[:5]:
        d, nn = facts.distinct[c], facts.non_null[c]
        if d == nn and d > 100:
            rows.append(("identifier", c, float(d), f"Column '{c}' looks like an identifier: every value is unique."))
        elif d > 0.9 * nn:
            rows.append(("high_cardinality", c, float(d), f"Column '{c}' has {d:,} distinct values."))
    rows = [(i + 1, *r) for i, r in enumerate(rows[:limit])]
    return df.sparkSession.createDataFrame(
        rows, "position int, rule string, column_name string, value double, message string")


def analyzer_findings(df: DataFrame, facts: TableFacts | None = None, corr: DataFrame | None = None) -> DataFrame:
    """Size, worst gaps, skew direction, strongest correlation, high cardinality."""
    numeric = [f.name for f in df.schema.fields if role_of(f.dataType) == NUMERIC_ROLE]
    facts = facts or table_facts(df, numeric=numeric[:5], quartiles=False, moments=SKEW_MOMENTS,
                                 text=[f.name for f in df.schema.fields if role_of(f.dataType) == CATEGORICAL_ROLE][:5])
    n_rows, miss = facts.n_rows, facts.missing
    rows = [("table_size", None, "large" if n_rows > LARGE_TABLE_ROWS else "normal", float(n_rows),
             f"The table has {n_rows:,} rows and {len(facts.columns)} columns.")]
    order = {c: i for i, c in enumerate(facts.columns)}
    pct = {c: (100.0 * miss[c] / n_rows if n_rows else 0.0) for c in facts.columns}
    worst = sorted([c for c in facts.columns if pct[c] > 20], key=lambda c: (-pct[c], order[c]))[:5]
    if worst:
        for c in worst:
            rows.append(("high_missing", c, None, pct[c], f"Column '{c}' is missing in {pct[c]:.1f}% of rows."))
    else:
        rows.append(("no_high_missing", None, None, None, "No column is missing in more than 20% of rows."))
    for c in facts.numeric[:5]:
        skew = facts.skewness(c)
        if skew is not None and abs(skew) > 2:
            side = "right" if skew > 0 else "left"
            rows.append(("skew", c, side, skew, f"Column '{c}' is {side}-skewed (skewness {skew:.2f})."))
    all_numeric = [f.name for f in df.schema.fields if role_of(f.dataType) == NUMERIC_ROLE]
    if len(all_numeric) > 1:
        corr = corr if corr is not None else correlation_matrix(df, all_numeric)
        for r in strongest_correlation(corr).collect():
            rows.append(("strongest_correlation", r["var1"], r["var2"], r["correlation"],
                         f"The strongest linear relation is between '{r['var1']}' and '{r['var2']}' "
                         f"(r = {r['correlation']:.2f})."))
    for c in facts.text[:5]:
        if facts.distinct[c] > 0.5 * n_rows:
            rows.append(("high_cardinality", c, None, float(facts.distinct[c]),
                         f"Column '{c}' has {facts.distinct[c]:,} distinct values, over half the rows."))
    rows = [(i + 1, *r) for i, r in enumerate(rows)]
    return df.sparkSession.createDataFrame(
        rows, "position int, rule string, column_name string, detail string, value double, message string")
