"""Bounded samples of labelled documents to fit a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text, modulo ``folds``, is ``fold``."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column,
                    max_per_label: int) -> DataFrame:
    """Texts of up to ``max_per_label`` documents of each label 0 and 1: ``doc_id``, ``text``, ``label``, ``share``.

    ``share`` is the label's share of all usable labelled documents. The
    choice is a fixed pseudorandom one; rows with a null id or label are left out.
    """
    known = (labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .select("doc_id", F.col(label).cast("int").alias("label")).distinct())
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    total = sum(counts.values()) or 1
    chosen = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_label)
              .withColumn("share", F.lit(counts.get(value, 0) / total)) for value in (0, 1)]
    # The sample is bounded by its parameter, so this side of the join always fits.
    return documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
