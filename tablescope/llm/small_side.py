"""Joining with a side that is small only on most inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20


def broadcast_if_small(side: DataFrame, row_bytes: Column | int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast of ``side`` when its measured size is within ``limit``; a larger one joins by shuffle.

    ``side`` should be a checkpointed or written table, since it is read here
    to add up ``row_bytes`` (a number or an expression).
    """
    size = side.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0] or 0
    return F.broadcast(side) if size <= limit else side
