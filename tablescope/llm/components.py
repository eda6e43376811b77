"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.session import shared_root

#: Up to so many links, a round is worked off in ``_FEW_TASKS`` tasks instead of one per shuffle partition.
_SMALL_GRAPH = 1_000_000
_FEW_TASKS = 8


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a`` and ``b``, long) with the smallest node it is linked to.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number
    of rounds grows with the logarithm of the longest chain, and the smallest
    neighbour is an aggregate, so a node with very many links stays cheap.
    Rounds have many small shuffles, so a small graph takes few tasks for each:
    hundreds of tiny files a shuffle would take more disk than the links.
    Returns ``node`` and ``root``.
    """
    shared_root(links.sparkSession)
    # A link is kept as (larger node a, smaller node b).
    links = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    small = links.count() <= _SMALL_GRAPH

    def gathered(rows: DataFrame) -> DataFrame:
        return rows.coalesce(_FEW_TASKS) if small else rows

    links = gathered(links)
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = gathered(both.groupBy("a").agg(F.min("b").alias("m"))).withColumn("m", F.least("a", "m"))
        wide = gathered(gathered(both.join(lowest, "a")).where("b > a")
                        .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = gathered(wide.groupBy("a").agg(F.min("b").alias("m")))
        passed = (gathered(wide.join(lowest, "a")).where("b != m")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")))
        links = gathered(passed.union(lowest.select("a", "m")).distinct()).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = gathered(links.select(F.col("b").alias("node")).distinct()).withColumn("root", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
