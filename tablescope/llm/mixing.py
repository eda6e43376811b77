"""Mix sources to target weights by drawing fixed-length blocks of words.

Each source's documents are laid end to end and cut into blocks of a fixed
number of words. A source's share of the mix is a number of block slots; every
slot goes to a random output shard, so the counts of a source over the shards
are a multinomial draw, and names its block through a pseudorandom permutation
of the source's block indexes. Slots and blocks meet in a join by index.
``mixed_passages`` lists what every shard holds, ``mix_sources`` adds it up by
document. Everything is Spark SQL functions; reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tablescope.session import shared_root

#: Multiplying by a prime that does not divide the number of blocks permutes their indexes. No number below
#: 2 ** 43 is divisible by all of these, and its product with any of them fits a long.
PERMUTATION_PRIMES = (1048573, 1048571, 1048559, 1048549, 1048517, 1048507, 1048447)
_CHUNK = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), total_percent: int = 150,
                   max_repeats: int = 2) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in
    code-point order, null last, weigh ``weights``, repeating, and share
    ``total_percent`` % of all words. A target stops at ``max_repeats`` times
    its source's size; the excess is shared again by weight. Adds ``target``.
    """
    position = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position % len(weights) + 1).cast("int"))
    limit = (F.col("source_size") * max_repeats).cast("double")
    everything = W.partitionBy(F.lit(0))
    by_ratio = everything.orderBy("_ratio", F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(everything) * (total_percent / 100)
    # The level is the words per unit of weight once the sources before this one are full.
    level = ((total - (F.sum("_limit").over(by_ratio) - F.col("_limit")))
             / (F.sum("_weight").over(everything) - F.sum("_weight").over(by_ratio) + F.col("_weight")))
    return (sizes.withColumn("_weight", weight).withColumn("_limit", limit)
            .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
            .withColumn("_level", level)
            .withColumn("_settled", F.min(F.when(F.col("_level") <= F.col("_ratio"),
                                                 F.struct("_ratio", "_level"))).over(everything)["_level"])
            .withColumn("target", F.least("_limit", F.coalesce(F.col("_settled") * F.col("_weight"), "_limit")))
            .select("source", "source_size", "target"))


def _block_of_slot(slot: Column, full_blocks: Column, key: Column) -> Column:
    """Map a slot to a block: full blocks in pseudorandom order, the source's short last block at the end."""
    n = F.greatest(full_blocks, F.lit(1)).cast("long")
    able = F.filter(F.array(*[F.lit(p).cast("long") for p in PERMUTATION_PRIMES]), lambda p: n % p != 0)
    prime = F.get(able, F.pmod(key, F.size(able)).cast("int"))
    return F.when(slot < full_blocks, F.pmod(F.pmod(slot * F.pmod(prime, n), n) + F.pmod(key, n), n)).otherwise(slot)


def draw_slots(targets: DataFrame, block_words: int = 512, shard_slots: int = 4096, seed: int = 7) -> DataFrame:
    """One row per block slot of the mix: ``shard``, ``source``, ``slot``, ``block`` and ``take`` (words used of the block).

    A source's slots pass through all its blocks once per full repeat, then
    through as many as the rest of its target needs; the last slot is cut so
    that the words add up to the target.
    """
    n_blocks = F.ceil(F.col("source_size") / block_words)
    sized = (targets.where("source_size > 0")
             .withColumn("_words", F.floor(F.col("target") + 1e-6))
             .withColumn("_blocks", n_blocks)
             .withColumn("_repeats", F.floor(F.col("_words") / F.col("source_size")))
             .withColumn("_rest", F.col("_words") - F.col("_repeats") * F.col("source_size")))
    shards = F.greatest(F.ceil(F.sum("_slots").over(W.partitionBy(F.lit(0))) / shard_slots), F.lit(1))
    sized = (sized.withColumn("_slots", F.col("_repeats") * F.col("_blocks") + F.ceil(F.col("_rest") / block_words))
             .withColumn("_shards", shards).where("_slots > 0"))
    # Two steps keep each generated array short however many slots a source has.
    chunks = sized.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(
        (F.col("_slots") - 1) / _CHUNK))))
    slots = chunks.repartition("source", "_chunk").withColumn("_slot", F.explode(F.sequence(
        F.col("_chunk") * _CHUNK, F.least(F.col("_chunk") * _CHUNK + _CHUNK, "_slots") - 1)))
    repeat = F.floor(F.col("_slot") / F.col("_blocks"))
    place = F.col("_slot") - repeat * F.col("_blocks")
    left = F.when(repeat < F.col("_repeats"), F.lit(block_words)).otherwise(F.col("_rest") - place * block_words)
    return slots.select(
        F.pmod(F.xxhash64(F.lit(seed), "source", "_slot"), F.col("_shards")).alias("shard"), "source",
        F.col("_slot").alias("slot"),
        _block_of_slot(place, F.floor(F.col("source_size") / block_words),
                       F.xxhash64(F.lit(seed + 1), "source", repeat)).alias("block"),
        F.least(left, F.lit(block_words)).alias("take"))


def _drawn(documents: DataFrame, size: Column, block_words: int, weights: tuple[int, ...], total_percent: int,
           max_repeats: int) -> tuple[DataFrame, DataFrame]:
    """Every document's stretches by block and slot, with nulls where no slot takes the block, and the targets."""
    shared_root(documents.sparkSession)
    # A source may hold most rows, so its documents are laid out in parts whose totals give the starts.
    sized = documents.select(
        "doc_id", "source", F.xxhash64("text").alias("text_key"), size.cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(1024)).alias("_part")).checkpoint()
    parts = sized.groupBy("source", "_part").agg(F.sum("size").alias("_words"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("_words").alias("source_size")), weights,
                             total_percent, max_repeats).checkpoint()
    before = W.partitionBy("source").orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    starts = parts.select(F.col("source").alias("_source"), F.col("_part").alias("_at"),
                          F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_start"))
    in_part = W.partitionBy("source", "_part").orderBy("doc_id", "text_key")
    laid = (sized.withColumn("_row", F.row_number().over(in_part))
            .withColumn("_end", F.sum("size").over(in_part.rowsBetween(W.unboundedPreceding, 0)))
            .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_at")))
            .withColumn("_end", F.col("_end") + F.col("_start")))
    first = F.col("_end") - F.col("size")
    pieces = laid.withColumn("_first", first).withColumn("_block", F.explode(F.sequence(
        F.floor(first / block_words), F.floor(F.greatest(first, F.col("_end") - 1) / block_words))))
    slots = draw_slots(targets, block_words).withColumnRenamed("source", "_from")
    block_start = F.col("_block") * block_words
    begin = F.greatest(block_start, F.col("_first"))
    words = F.greatest(F.lit(0), F.least(F.col("_end"), block_start + F.col("take")) - begin)
    # Spark takes rows made by explode for as few as their source; both sides grow with the corpus, so they are sorted.
    drawn = pieces.join(slots.hint("merge"), F.col("source").eqNullSafe(F.col("_from"))
                        & (F.col("_block") == F.col("block")), "left")
    return drawn.select("source", "_part", "_row", "doc_id", "text_key", "size", "shard", "slot",
                        (begin - F.col("_first")).alias("first_word"),
                        F.when(F.col("slot").isNotNull(), words).alias("words")), targets


def mixed_passages(documents: DataFrame, size: Column, block_words: int = 512, weights: tuple[int, ...] = (5, 2, 1),
                   total_percent: int = 150, max_repeats: int = 2) -> DataFrame:
    """What every output shard holds: stretches of documents, in blocks of ``block_words``.

    Returns ``shard``, ``source``, ``slot`` (the block's number in the source's
    draw), ``doc_id``, ``text_key`` (a hash of the text), ``first_word`` (from
    0) and ``words``. The parameters are those of ``mix_sources``.
    """
    drawn, _ = _drawn(documents, size, block_words, weights, total_percent, max_repeats)
    return (drawn.where("words > 0")
            .select("shard", "source", "slot", "doc_id", "text_key", "first_word", "words"))


def mix_sources(documents: DataFrame, size: Column, block_words: int = 512, weights: tuple[int, ...] = (5, 2, 1),
                total_percent: int = 150, max_repeats: int = 2) -> DataFrame:
    """How many words of each document the mix takes.

    One row per row of ``documents``: ``doc_id``, ``source``, ``text_key``
    (a hash of the text), ``size`` (the given expression), ``source_size``,
    ``target`` of its source, ``taken``, repeats counted, and ``first_shard``,
    the lowest output shard with words of it (null if none). Documents of size
    0 and sources without words take part with 0. Repeated rows count as
    separate documents.
    """
    drawn, targets = _drawn(documents, size, block_words, weights, total_percent, max_repeats)
    taken = (drawn.groupBy("source", "_part", "_row", "doc_id", "text_key", "size")
             .agg(F.coalesce(F.sum("words"), F.lit(0)).alias("taken"),
                  F.min(F.when(F.col("words") > 0, F.col("shard"))).alias("first_shard")))
    goals = targets.select(F.col("source").alias("_goal"), "source_size", "target")
    return (taken.join(goals, F.col("source").eqNullSafe(F.col("_goal")))
            .select("doc_id", "source", "text_key", "size", "source_size", "target", "taken", "first_shard"))
