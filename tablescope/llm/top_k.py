"""Exact nearest vectors by inner product, with pivots to skip candidates.

The distances of every vector to a fixed set of pivots are computed once. For
a query the largest difference of such distances is a lower bound on its
distance to a candidate, hence an upper bound on the score. Candidates are
evaluated in order of that bound until no other can enter the top k.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tablescope.session import shared_root

_FIRST_LOOK = 64
#: Queries whose bounds are held at a time.
_QUERY_SLICE = 128


def quantise(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component, x as double; null for vectors with a null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~bad,
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Spread-out rows of ``sample``: each next pivot is the row farthest from those chosen."""
    chosen = [0]
    nearest = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


class _Block:
    """Vectors of one block with their squared norms and distances to the pivots."""

    def __init__(self, ids: bytes, vectors: bytes, pivots: np.ndarray):
        self.ids = np.frombuffer(ids, dtype=np.int64)
        self.exact = np.frombuffer(vectors, dtype=np.int64).reshape(len(self.ids), -1)
        self.values = self.exact.astype(np.float64)
        self.squares = (self.values ** 2).sum(axis=1)
        # Products of such vectors stay below 2 ** 52, where floating point is exact and much faster.
        self.small = bool((self.squares < 2.0 ** 52).all())
        apart = self.squares[:, None] + (pivots ** 2).sum(axis=1) - 2 * self.values @ pivots.T
        self.to_pivots = np.sqrt(np.maximum(apart, 0))


class _Best:
    """The k best candidates so far of every query of a block, by score, then smaller id."""

    def __init__(self, queries: _Block, k: int):
        self.queries, self.k = queries, k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]

    def add(self, block: _Block) -> None:
        for start in range(0, len(self.queries.ids), _QUERY_SLICE):
            self._add(block, slice(start, start + _QUERY_SLICE))

    def _add(self, block: _Block, part: slice) -> None:
        q = self.queries
        ids_of, squares, to_pivots = q.ids[part], q.squares[part], q.to_pivots[part]
        exact = q.small and block.small
        asked, given = (q.values[part], block.values) if exact else (q.exact[part], block.exact)
        apart, gap = np.zeros((len(ids_of), len(block.ids))), np.empty((len(ids_of), len(block.ids)))
        for i in range(to_pivots.shape[1]):
            np.subtract(to_pivots[:, i, None], block.to_pivots[:, i], out=gap)
            np.maximum(apart, np.abs(gap, out=gap), out=apart)
        bounds = (squares[:, None] + block.squares - apart ** 2) / 2
        bounds += 1e-9 * (squares[:, None] + block.squares) + 1  # above any rounding of the distances
        for i, query_id in enumerate(ids_of):
            ids, scores = self.found[part.start + i]
            bound = bounds[i]
            able = block.ids != query_id
            if len(ids) == self.k:
                able &= bound >= scores[-1]
            able = np.flatnonzero(able)
            look = _FIRST_LOOK
            while len(able):
                if len(able) > look:
                    able = able[np.argpartition(-bound[able], look)]
                now, able = able[:look], able[look:]
                ids = np.append(ids, block.ids[now])
                scores = np.append(scores, (given[now] @ asked[i]).astype(np.int64))
                best = np.lexsort((ids, -scores))[:self.k]
                ids, scores = ids[best], scores[best]
                if len(ids) == self.k:
                    able = able[bound[able] >= scores[-1]]
                look *= 4
            self.found[part.start + i] = ids, scores

    def rows(self) -> pd.DataFrame:
        counts = [len(ids) for ids, _ in self.found]
        return pd.DataFrame({"query_id": np.repeat(self.queries.ids, counts),
                             "vec_id": np.concatenate([ids for ids, _ in self.found]),
                             "score": np.concatenate([scores for _, scores in self.found])})


def _in_blocks(vectors: DataFrame, rows_per_block: int, name: str) -> DataFrame:
    """Gather vectors of one dimension into rows of up to about ``rows_per_block``, as packed bytes."""

    def gather(batches):
        for batch in batches:
            for dimension, part in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(part), rows_per_block):
                    rows = part[at:at + rows_per_block]
                    yield pd.DataFrame({"dimension": [dimension], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                                        "vectors": [np.stack(rows["vector"]).astype(np.int64).tobytes()]})

    return (vectors.mapInPandas(gather, "dimension int, ids binary, vectors binary")
            .withColumn(name, F.monotonically_increasing_id()).checkpoint())


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, pivots: int = 24, pivot_sample: int = 2000,
                block_rows: int = 4096, max_groups: int = 1024) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both tables hold ``vec_id`` and ``vector`` (integers); rows with a null in
    either take no part, rows that repeat both are one, and only vectors of
    one length are compared. A candidate with the query's id is left out.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties by
    smaller id. Blocks of candidates are dealt into up to ``max_groups`` groups
    and every block of queries visits each group once; the best of the groups
    are merged. The pivots come from a bounded sample, which changes only the speed.
    """
    shared_root(queries.sparkSession)
    usable = lambda t: t.where("vec_id is not null and vector is not null").select("vec_id", "vector").distinct()
    candidates, queries = usable(candidates), usable(queries)
    sample = {}
    for row in candidates.orderBy(F.xxhash64("vec_id")).limit(pivot_sample).collect():
        sample.setdefault(len(row["vector"]), []).append(row["vector"])
    spread = {n: choose_pivots(np.array(rows, dtype=np.float64), pivots) for n, rows in sample.items()}
    asked = _in_blocks(queries, block_rows, "asked").withColumnsRenamed({"ids": "query_ids", "vectors": "query_vectors"})
    given = _in_blocks(candidates, block_rows, "given")

    def search(batches):
        """A query block meets its group's blocks one after another; its best candidates lead from block to block."""
        best, current = None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                pivot = spread.get(row.dimension, np.zeros((1, row.dimension)))
                if row.asked != current:
                    if best:
                        yield best.rows()
                    current, best = row.asked, _Best(_Block(row.query_ids, row.query_vectors, pivot), k)
                best.add(_Block(row.ids, row.vectors, pivot))
        if best:
            yield best.rows()

    groups = max(1, min(max_groups, given.count()))
    given = given.withColumn("group", F.pmod(F.hash("given"), F.lit(groups)))
    asked = asked.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    # A merge join passes a group's blocks by each query block in turn, so pairs of blocks are never shuffled.
    # The search costs far more than its bytes suggest, so its number of tasks is set here.
    keys = [2 * groups, "dimension", "group"]
    found = (asked.repartition(*keys).join(given.repartition(*keys).hint("merge"), ["dimension", "group"])
             .mapInPandas(search, "query_id long, vec_id long, score long"))
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
