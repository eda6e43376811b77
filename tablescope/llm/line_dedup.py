"""Remove lines that repeat across documents, by one keep bitmap per document.

Hashes of the lines are range-partitioned together with the document and the
position, so a line that fills the corpus spreads over many sorted partitions.
Each partition is streamed once: a run of equal hashes shows the first
occurrence and the number of documents. Only the runs at a partition's edges,
two at most, are settled afterwards by an aggregate. The text takes no part in
the sort; it meets the bitmaps at the end.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.quality_rules import SPACES
from tablescope.llm.small_side import broadcast_if_small
from tablescope.session import shared_root

_KEY = ["key", "key2"]
_DOCUMENT = ["id", "text_key"]
_NO_ID = -(1 << 63)
#: Rows of an open run that a task holds while it waits for enough documents; a longer run is counted by a later step.
_MOST_HELD = 50_000


def _line_key(line):
    """A line without white space at its ends and with A-Z lower-cased."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), upper, lower)


def _with_identity(documents: DataFrame) -> DataFrame:
    return documents.withColumns({"id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)),
                                  "text_key": F.xxhash64("text")})


def _mark_runs(batches, min_documents: int, keep_first: bool, passages: bool):
    """Stream lines sorted by key and document; yield the lines to drop.

    Lines of a run that may go on in another partition come out unsettled, as
    many documents of them as it takes to drop the key, where it has that many.
    With ``passages``, two documents are enough for keys with an odd ``key2``.
    """

    def dropped(rows: pd.DataFrame, keys: np.ndarray) -> np.ndarray:
        """Which rows belong to a key with enough documents, its first row aside if that one stays."""
        new_run = np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]
        documents = rows[_DOCUMENT].to_numpy()
        new_document = new_run | np.r_[True, (documents[1:] != documents[:-1]).any(axis=1)]
        run = np.cumsum(new_run) - 1
        enough = np.where(keys[:, 1] & 1, 2, min_documents) if passages else min_documents
        return (np.bincount(run, weights=new_document)[run] >= enough) & ~(new_run & keep_first)

    key, state, held = None, "edge", None  # the open run: at the partition's start, not yet frequent, or frequent
    for batch in batches:
        keys = batch[_KEY].to_numpy()
        key = keys[0] if key is None else key
        other = np.flatnonzero((keys != key).any(axis=1))
        n = other[0] if len(other) else len(batch)
        head, keys, batch = batch[:n], keys[n:], batch[n:]
        if state == "open":
            held = pd.concat([held, head])
            frequent = dropped(held, held[_KEY].to_numpy())
            if frequent.any():
                yield held[frequent].assign(settled=True)
                state = "frequent"
            elif len(held) > _MOST_HELD:
                yield held.assign(settled=False)
                state, held = "edge", None
        elif n:
            yield head.assign(settled=state == "frequent")
        if len(batch):
            last = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])[-1]
            if last:
                yield batch[:last][dropped(batch[:last], keys[:last])].assign(settled=True)
            key, state, held = keys[last], "open", batch[last:]
    if held is not None:
        yield held.assign(settled=False)


def repeated_lines(documents: DataFrame, min_documents: int = 10, keep_first: bool = False,
                   min_chars: int = 1, passage_words: int | None = None) -> DataFrame:
    """Lines to drop: those whose key is found in at least ``min_documents`` documents.

    A key is the line without white space at its ends and with A-Z
    lower-cased; keys shorter than ``min_chars`` never count. With
    ``keep_first`` a key's first occurrence, in order of document id and
    position, stays. Lines of ``passage_words`` words or more, if given, are
    dropped from two documents on. Rows that repeat both id and text are one
    document.
    Returns ``id`` (the smallest long for a null id), ``text_key``, ``line``.
    """
    key2, enough = F.xxhash64(F.lit(1), "value"), F.lit(min_documents)
    if passage_words is not None:  # the last bit tells passages from other lines
        is_passage = F.regexp_count("value", F.lit(SPACES + "+")) >= passage_words - 1
        key2 = key2.bitwiseAND(F.lit(-2)).bitwiseOR(is_passage.cast("long"))
        enough = F.when(F.col("key2").bitwiseAND(F.lit(1)) == 1, 2).otherwise(min_documents)
    lines = (_with_identity(documents).select(*_DOCUMENT, F.posexplode(F.split("text", "\n")).alias("line", "value"))
             .withColumn("value", _line_key(F.col("value"))).where(F.length("value") >= min_chars)
             .select(F.xxhash64("value").alias("key"), key2.alias("key2"), *_DOCUMENT, "line"))
    order = [*_KEY, *_DOCUMENT, "line"]
    shared_root(documents.sparkSession)
    lines = lines.checkpoint()  # the range partitioning reads its input twice
    marked = (lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        lambda batches: _mark_runs(batches, min_documents, keep_first, passage_words is not None),
        "key long, key2 long, id long, text_key long, line int, settled boolean").distinct().checkpoint())
    edges = marked.where("not settled")
    first = F.struct(*_DOCUMENT, "line")
    counted = (edges.groupBy(*_KEY, *_DOCUMENT).agg(F.min("line").alias("line"))
               .groupBy(*_KEY).agg(F.count("*").alias("n"), F.min(first).alias("first")).where(F.col("n") >= enough))
    # At most two keys per partition are open, so this side is small at any size of the corpus.
    late = edges.join(F.broadcast(counted), _KEY)
    late = late.where(first != F.col("first")) if keep_first else late
    return marked.where("settled").select(*_DOCUMENT, "line").union(late.select(*_DOCUMENT, "line")).distinct()


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """One compressed bitmap per document that loses lines; bit i says whether line i stays, lines beyond it stay."""

    @F.pandas_udf("binary")
    def compress(lines: pd.Series) -> pd.Series:
        def bitmap(at: np.ndarray) -> bytes:
            keep = np.ones((int(at.max()) // 8 + 1) * 8, dtype=bool)
            keep[at] = False
            return zlib.compress(np.packbits(keep).tobytes(), 1)

        return lines.map(bitmap)

    return (dropped.groupBy(*_DOCUMENT).agg(F.collect_list("line").alias("lines"))
            .select(*_DOCUMENT, F.size("lines").cast("long").alias("n_dropped"), compress("lines").alias("bitmap")))


def drop_repeated_lines(documents: DataFrame, min_documents: int = 10, keep_first: bool = False,
                        min_chars: int = 1, passage_words: int | None = None) -> DataFrame:
    """Documents without their repeated lines (see ``repeated_lines``), with ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before dropping. Null text counts as one
    empty line. Other columns stay; columns of the two names are replaced.
    """

    @F.pandas_udf("string")
    def keep(text: pd.Series, bitmap: pd.Series) -> pd.Series:
        def kept(value: str, bits: bytes | None) -> str:
            if bits is None:
                return value
            lines = value.split("\n")
            marks = np.unpackbits(np.frombuffer(zlib.decompress(bits), dtype=np.uint8))[:len(lines)].tolist()
            return "\n".join([line for line, mark in zip(lines, marks) if mark] + lines[len(marks):])

        return pd.Series([kept(*row) for row in zip(text, bitmap)], dtype=object)

    documents = documents.withColumn("text", F.coalesce("text", F.lit("")))
    bitmaps = keep_bitmaps(repeated_lines(documents, min_documents, keep_first, min_chars, passage_words)).checkpoint()
    small = broadcast_if_small(bitmaps, F.length("bitmap") + 64).select(
        F.struct(*_DOCUMENT).alias("_document"), F.col("n_dropped").alias("_n"), F.col("bitmap").alias("_bitmap"))
    identity = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"),
                        F.xxhash64("text").alias("text_key"))
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    return (documents.withColumn("_of", identity).join(small, F.col("_of") == F.col("_document"), "left")
            .withColumn("n_lines", (breaks + 1).cast("long"))
            .withColumn("n_dropped", F.coalesce("_n", F.lit(0).cast("long")))
            .withColumn("text", keep("text", "_bitmap")).drop("_of", "_document", "_n", "_bitmap"))
