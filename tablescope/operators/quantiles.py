"""Exact, interpolated quantiles that stay bounded in memory at any size.

Spark's exact ``percentile`` keeps a map of every distinct value of a group in
one buffer, merged in a single task, which does not survive a column with
billions of distinct values. Here each wanted position is closed in instead:

1. every task builds a KLL sketch of fixed size; the sketches are merged in
   two levels (groups of tasks, then the groups), so no task receives more
   than a bounded number of them. They give a bracket ``[low, high]`` around
   each wanted position;
2. one aggregate counts the values below, at and between the edges. Ties at an
   edge are counted, never collected, so a value held by a third of all rows
   costs one counter. Where at most about ``max_collect`` values can lie inside,
   they are collected and the position is read off; otherwise both steps are
   repeated on the values inside, several hundred times fewer each time.

The position ``p * (n - 1)`` is read off exactly and its two neighbouring values
are interpolated linearly, as pandas and DuckDB's ``quantile_cont`` do.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import clean_double

SKETCH_SIZE = 4096
#: Values collected for one quantile, at most about.
MAX_COLLECT = 50_000
#: Tasks' sketches are merged in so many groups before the last merge.
MERGE_GROUPS = 512
MAX_ROUNDS = 40
MOMENTS = ("n", "mean", "std", "min", "max", "var", "g1", "g2")


def _ranks(n: int, p: float) -> tuple[int, int, float]:
    """0-based lower and upper positions around p*(n-1) and the weight."""
    pos = p * (n - 1)
    lower = math.floor(pos)
    upper = min(lower + 1, n - 1) if pos > lower else lower
    return lower, upper, pos - lower


_MOMENT_FUNCS = {"n": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max,
                 "var": F.var_pop, "g1": F.skewness, "g2": F.kurtosis}
BASIC = ("n", "mean", "std", "min", "max")


def _moment_exprs(x: Column, i: int, wanted: Sequence[str]) -> list[Column]:
    return [_MOMENT_FUNCS[m](x).alias(f"{m}_{i}") for m in wanted]


def summarize(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (),
              extra: Mapping[str, Column] | None = None, moments: Sequence[str] = MOMENTS,
              sketch_size: int = SKETCH_SIZE, max_collect: int = MAX_COLLECT) -> tuple[dict[str, dict], dict[str, object]]:
    """Moments and exact interpolated quantiles of numeric columns, plus extra aggregates.

    Returns ``(stats, extras)``: ``stats[column]`` holds ``n, mean, std, min,
    max, var`` (population variance), ``g1``/``g2`` (population skewness and
    excess kurtosis) and ``q`` (``{p: value}``, ``None`` without values);
    ``extras`` holds the values of the ``extra`` aggregates, evaluated in the
    same pass as the moments. ``moments`` names the moments to compute (``n`` is
    always included); asking only for what is needed keeps the aggregate small.
    """
    wanted = ["n"] + [m for m in moments if m != "n"]
    columns = list(columns)
    probs = [float(p) for p in probs]
    types = {f.name: f.dataType for f in df.schema.fields}
    # Project each column once as a clean DOUBLE; the aggregates then read plain columns.
    df = df.select("*", *[clean_double(c, types[c]).alias(f"__q{i}") for i, c in enumerate(columns)])
    xs = [F.col(f"__q{i}") for i in range(len(columns))]
    extra = dict(extra or {})
    stats: dict[str, dict] = {c: {} for c in columns}
    extras: dict[str, object] = {}
    # The sketches count the values too, so quantiles alone need no pass for moments.
    if extra or (columns and (len(wanted) > 1 or not probs)):
        exprs = [e.alias(f"extra_{k}") for k, e in enumerate(extra.values())]
        for i, x in enumerate(xs):
            exprs += _moment_exprs(x, i, wanted)
        row = df.agg(*exprs).first()
        extras = {k: row[f"extra_{j}"] for j, k in enumerate(extra)}
        stats = {c: {m: row[f"{m}_{i}"] for m in wanted} for i, c in enumerate(columns)}
    counts, quantiles = _quantiles(df.select(*xs), probs, sketch_size, max_collect) if columns and probs else ({}, {})
    for i, c in enumerate(columns):
        stats[c].setdefault("n", counts.get(i, 0))
        stats[c]["q"] = {p: quantiles.get((i, p)) for p in probs}
    return stats, extras


@dataclass
class _Search:
    """One wanted quantile: the open interval that still holds its positions, and the next bracket."""

    column: int
    p: float
    slack: float
    edges: tuple[float, float] | None = None
    below: int = 0
    size: int = 0
    n: int | None = None
    bracket: tuple[float, float] | None = None
    expected: float = 0.0
    values: dict[int, float] = field(default_factory=dict)

    def inside(self, edges: tuple[float, float] | None) -> Column:
        x = F.col(f"__q{self.column}")
        return x if edges is None else F.when((x > F.lit(edges[0])) & (x < F.lit(edges[1])), x)

    def missing(self) -> list[int]:
        return [r for r in _ranks(self.n, self.p)[:2] if r not in self.values]

    def shares(self) -> tuple[float, float]:
        """Where the missing positions lie among the values of the interval, as shares."""
        if self.n is None:
            return self.p, self.p
        missing = self.missing()
        return (missing[0] - self.below) / self.size, (missing[-1] - self.below) / self.size


def _quantiles(df: DataFrame, probs: Sequence[float], sketch_size: int,
               max_collect: int) -> tuple[dict[int, int], dict[tuple[int, float], float]]:
    """Value counts by column number and quantiles by (column number, p)."""
    # Twice the rank error that a sketch of this size keeps to in 99 of 100 cases.
    slack = 2 * 2.296 / sketch_size ** 0.9723
    searches = [_Search(i, p, slack) for i in range(len(df.columns)) for p in probs]
    todo = searches
    for _ in range(MAX_ROUNDS):
        _set_brackets(df, todo, sketch_size)
        todo = [s for s in todo if s.n]
        if todo:
            _close_in(df, todo, max_collect)
            todo = [s for s in todo if s.missing()]
        if not todo:
            break
    else:
        raise RuntimeError(f"no bracket found for {len(todo)} quantiles")
    found = {}
    for s in searches:
        if s.n:
            lower, upper, weight = _ranks(s.n, s.p)
            a = s.values[lower]
            found[s.column, s.p] = a if weight == 0 else a + weight * (s.values[upper] - a)
    return {s.column: s.n for s in searches}, found


def _set_brackets(df: DataFrame, searches: list[_Search], sketch_size: int) -> None:
    """Brackets around the missing positions, from sketches merged in two levels."""
    names = {}
    for s in searches:
        names.setdefault((s.column, s.edges), (f"s{len(names)}", s.inside(s.edges)))
    grouped = df.withColumn("__group", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))).groupBy("__group").agg(
        *[F.kll_sketch_agg_double(x, sketch_size).alias(name) for name, x in names.values()])
    merged = grouped.agg(*[F.kll_merge_agg_double(name).alias(name) for name, _ in names.values()])
    exprs = []
    for j, s in enumerate(searches):
        sketch = F.col(names[s.column, s.edges][0])
        n = F.kll_sketch_get_n_double(sketch)
        first, last = s.shares()
        wanted = [max(0.0, first - 2 * s.slack), min(1.0, last + 2 * s.slack), 0.0, 1.0]
        exprs += [n.alias(f"n{j}"), F.when(n > 0, F.kll_sketch_get_quantile_double(
            sketch, F.array(*map(F.lit, wanted)))).alias(f"b{j}")]
    row = merged.select(*exprs).first()
    for j, s in enumerate(searches):
        if s.n is None:
            s.n = s.size = row[f"n{j}"] or 0
        if s.size:
            low, high, smallest, largest = row[f"b{j}"]
            # Half of the reach covers the sketch's error, half the step to a neighbouring position.
            few = s.size * s.slack < 2
            s.bracket = (smallest, largest) if few else (low, high)
            s.expected = s.size if few else min(1.0, 6 * s.slack) * s.size


def _close_in(df: DataFrame, searches: list[_Search], max_collect: int) -> None:
    """Count the values around each bracket; read positions off, or go on inside it."""
    exprs = []
    for j, s in enumerate(searches):
        x, (low, high) = F.col(f"__q{s.column}"), s.bracket
        inside = s.inside(s.bracket)
        exprs += [F.count_if(x < F.lit(low)).alias(f"below{j}"), F.count_if(x == F.lit(low)).alias(f"low{j}"),
                  F.count(inside).alias(f"inside{j}"), F.count_if(x == F.lit(high)).alias(f"high{j}")]
        if s.expected <= max_collect:
            exprs.append(F.sort_array(F.collect_list(inside)).alias(f"values{j}"))
    row = df.agg(*exprs).first().asDict()
    for j, s in enumerate(searches):
        low, high = s.bracket
        start = row[f"below{j}"]
        first = start + row[f"low{j}"]
        last = first + row[f"inside{j}"]
        end = last + (row[f"high{j}"] if high > low else 0)
        missing = s.missing()
        if missing[0] < start or missing[-1] >= end:
            s.slack *= 2
            continue
        for r in missing:
            if r < first:
                s.values[r] = low
            elif r >= last:
                s.values[r] = high
            elif f"values{j}" in row:
                s.values[r] = row[f"values{j}"][r - first]
        s.edges, s.below, s.size = s.bracket, first, row[f"inside{j}"]


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], sketch_size: int = SKETCH_SIZE,
                    max_collect: int = MAX_COLLECT) -> dict[str, dict[float, float | None]]:
    """Interpolated quantiles ``{column: {p: value}}`` of non-null, non-NaN values."""
    stats, _ = summarize(df, columns, probs, moments=("n",), sketch_size=sketch_size, max_collect=max_collect)
    return {c: stats[c]["q"] for c in columns}
