"""Customer and basket reports over invoice lines: retention, products bought together, countries compared.

A purchase is a line with a positive quantity whose invoice is no cancellation
(those start with a capital C).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.plans.retail import revenue


def is_purchase() -> Column:
    return (F.col("quantity") > 0) & ~F.col("invoice").startswith("C")


def customer_retention(lines: DataFrame) -> DataFrame:
    """Customers by month of first purchase: how many buy again in every later month, and what they spend.

    Months without purchases get rows too, up to the latest month of all purchases.
    """
    monthly = (lines.where(is_purchase() & F.col("customer_id").isNotNull())
               .groupBy("customer_id", F.trunc("invoice_ts", "month").alias("month")).agg(F.sum(revenue()).alias("spent")))
    joined = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    # From here on there is one row per pair of months.
    active = (joined.groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count("*").alias("active"), F.sum("spent").alias("revenue")))
    latest = F.max(F.add_months("cohort_month", F.col("months_since"))).over(Window.partitionBy(F.lit(0)))
    cohorts = (active.withColumn("latest", latest).where("months_since = 0")
               .select("cohort_month", F.col("active").alias("customers"), F.explode(F.sequence(
                   F.lit(0), F.months_between("latest", "cohort_month").cast("int"))).alias("months_since")))
    bought = F.coalesce("active", F.lit(0))
    return (cohorts.join(active, ["cohort_month", "months_since"], "left")
            .select("cohort_month", "months_since", "customers", bought.alias("active"),
                    (100.0 * bought / F.col("customers")).alias("retention_pct"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def bought_together(lines: DataFrame, min_support_pct: float = 1.0) -> DataFrame:
    """Pairs of products in at least ``min_support_pct`` % of all baskets, with their lift over chance.

    A pair can only be that common if both products are, so all others are
    left out before pairs are made.
    """
    items = lines.where(is_purchase()).select("invoice", "stockcode").distinct()
    total = items.agg(F.countDistinct("invoice")).first()[0]
    common = F.col("baskets") * 100 >= F.lit(float(min_support_pct)) * total
    products = (items.where("stockcode is not null").groupBy("stockcode").agg(F.count("*").alias("baskets"))
                .where(common))
    baskets = (items.join(products.select("stockcode"), "stockcode").groupBy("invoice")
               .agg(F.array_sort(F.collect_list("stockcode")).alias("items")))
    pairs = (baskets.select("items", F.posexplode("items").alias("at", "item_a"))
             .select("item_a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.count("*").alias("baskets")).where(common))
    of = lambda side: products.select(F.col("stockcode").alias(f"item_{side}"), F.col("baskets").alias(f"baskets_{side}"))
    return (pairs.join(of("a"), "item_a").join(of("b"), "item_b")
            .select("item_a", "item_b", "baskets", "baskets_a", "baskets_b",
                    (100.0 * F.col("baskets") / total).alias("support_pct"),
                    (F.col("baskets").cast("double") * total / (F.col("baskets_a") * F.col("baskets_b"))).alias("lift")))


def country_focus(lines: DataFrame) -> DataFrame:
    """Every country against the rest: revenue, share, customers and spend per customer."""
    countries = lines.groupBy("country").agg(F.coalesce(F.sum(revenue()), F.lit(0.0)).alias("revenue"),
                                             F.countDistinct("customer_id").alias("customers"))
    everywhere = Window.partitionBy(F.lit(0))
    share = lambda part: F.when(F.col("total") == 0, 0.0).otherwise(100.0 * F.col(part) / F.col("total"))
    return (countries.withColumn("total", F.sum("revenue").over(everywhere))
            .withColumn("rest_revenue", F.when(F.count("*").over(everywhere) == 1, 0.0)
                        .otherwise(F.col("total") - F.col("revenue")))
            .select("country", "revenue", "rest_revenue", share("revenue").alias("pct"), share("rest_revenue").alias("rest_pct"),
                    "customers", F.when(F.col("customers") == 0, 0.0).otherwise(F.col("revenue") / F.col("customers"))
                    .alias("spend_per_customer")))


# Reference SQL over a view named ``invoice_lines``.
COHORT_RETENTION_SQL = """
WITH p AS (SELECT customer_id, date_trunc('month', invoice_ts)::DATE AS m, quantity * price AS r FROM invoice_lines
           WHERE customer_id IS NOT NULL AND quantity > 0 AND NOT starts_with(invoice, 'C')),
f AS (SELECT customer_id, min(m) AS c FROM p GROUP BY 1),
s AS (SELECT c, count(*) AS n FROM f GROUP BY 1),
g AS (SELECT c, n, unnest(range(0, date_diff('month', c, (SELECT max(m) FROM p)) + 1)) AS k FROM s),
a AS (SELECT c, date_diff('month', c, m) AS k, count(DISTINCT customer_id) AS n, sum(r) AS r
      FROM p JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT c AS cohort_month, k::INT AS months_since, g.n AS customers, coalesce(a.n, 0) AS active,
       100.0 * coalesce(a.n, 0) / g.n AS retention_pct, coalesce(a.r, 0.0)::DOUBLE AS revenue
FROM g LEFT JOIN a USING (c, k)
"""
PRODUCT_PAIRS_SQL = """
WITH i AS (SELECT DISTINCT invoice, stockcode FROM invoice_lines WHERE quantity > 0 AND NOT starts_with(invoice, 'C')),
t AS (SELECT count(DISTINCT invoice) AS n FROM i),
s AS (SELECT stockcode, count(*) AS n FROM i GROUP BY 1),
p AS (SELECT a.stockcode AS x, b.stockcode AS y, count(*) AS n
      FROM i a JOIN i b ON a.invoice = b.invoice AND a.stockcode < b.stockcode GROUP BY 1, 2)
SELECT x AS item_a, y AS item_b, p.n AS baskets, a.n AS baskets_a, b.n AS baskets_b, 100.0 * p.n / t.n AS support_pct,
       p.n::DOUBLE * t.n / (a.n * b.n) AS lift
FROM p, t, s a, s b WHERE a.stockcode = x AND b.stockcode = y AND 100 * p.n >= t.n
"""
COUNTRIES_AGAINST_THE_REST_SQL = """
WITH c AS (SELECT country, coalesce(sum(quantity * price), 0) AS r, count(DISTINCT customer_id) AS n
           FROM invoice_lines GROUP BY 1),
t AS (SELECT sum(r) AS total, count(*) AS k FROM c)
SELECT country, r AS revenue, CASE WHEN k = 1 THEN 0 ELSE total - r END::DOUBLE AS rest_revenue,
       CASE WHEN total = 0 THEN 0 ELSE 100 * r / total END::DOUBLE AS pct,
       CASE WHEN total = 0 OR k = 1 THEN 0 ELSE 100 * (total - r) / total END::DOUBLE AS rest_pct, n AS customers,
       CASE WHEN n = 0 THEN 0 ELSE r / n END::DOUBLE AS spend_per_customer
FROM c, t
"""
