"""Exact n-gram Jaccard join: documents whose sets of word shingles overlap enough.

Equal sets are one class from the start. For the others the hash range is cut
into more parts than two similar sets can differ in, so a similar pair agrees
on a whole part; classes that share a part form a neighbourhood. Inside a
neighbourhood, in blocks of bounded size, a T-occurrence search finds every
pair that reaches the required overlap: short inverted lists are merged by
counting, long ones are probed by binary search only for documents that can
still reach it (DivideSkip). Each block reports a spanning forest of its links,
never all pairs of a group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tablescope.llm.components import connected_components
from tablescope.llm.small_side import broadcast_if_small
from tablescope.llm.text_hash import mix, shingles, word_hashes
from tablescope.session import shared_root

#: Above this many parts an agreeing part without shingles is never the only one two similar texts share.
_MANY_PARTS = 32
#: So many parts of a set get a key. Two similar sets agree on any one part with a chance above 0.36,
#: so both missing each other in 64 parts has a chance below 1e-12 even right at the threshold.
_KEYED_PARTS = 64
_LEVELS = 4
#: What probing a long list costs against merging it; the higher, the fewer lists count as long.
_PROBE_WEIGHT = 0.5
#: Counters that tell rare shingles from common ones; so many numbers are sent to every task.
_RARITY_SLOTS = 1 << 18


def _set_key(items: np.ndarray) -> int:
    """One 64-bit key for a whole set of shingle hashes."""
    if not len(items):
        return 0
    total = np.add.reduce(mix(items ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64) + np.uint64(len(items))
    return int(mix(np.array([total]))[0].astype(np.int64))


def _part_keys(items: np.ndarray, percent: int, every_part: bool = False) -> np.ndarray:
    """Keys of the parts of a sorted set; two sets of the required similarity share at least one.

    Sets of sizes a <= b with similarity t differ in at most a (1 - t) / t
    items. Sizes fall into bands a factor 1 / t wide, and a set is cut once
    for its own band and once for the band below, so that both sets of a pair
    are cut alike. Where parts are few, an empty part would join unrelated
    small sets; those sets are cut again with another hash instead. Of more
    than ``_KEYED_PARTS`` parts only the first so many get keys: hashes spread
    the differences evenly, so similar sets agree on a third of any parts.
    ``every_part`` gives all parts keys, empty ones too, which leaves nothing to chance.
    """
    ratio = 100 / percent
    band = int(math.log(len(items)) / math.log(ratio) + 1e-9)
    keys, cuts = [], {}
    for scheme in (band, band - 1):
        largest = math.floor(ratio ** (scheme + 1) + 1e-6)
        parts = largest * (100 - percent) // percent + 1
        if scheme < 0 or parts < 2:
            continue
        few = every_part or parts <= _MANY_PARTS
        names = np.arange(parts if every_part else min(parts, _KEYED_PARTS), dtype=np.uint64)
        for level in range(_LEVELS):
            if level not in cuts:
                values = np.sort(mix(items + np.uint64(level))) if level else items
                sums = np.zeros(len(values) + 1, dtype=np.uint64)
                np.cumsum(mix(values ^ np.uint64(0xD6E8FEB86659FD93)), out=sums[1:])
                cuts[level] = values, sums
            values, sums = cuts[level]
            edges = np.arange(len(names) + 1, dtype=np.uint64) * np.uint64((1 << 64) // parts)
            bounds = np.searchsorted(values, edges)
            if len(names) == parts:
                bounds[-1] = len(values)
            filled = bounds[1:] > bounds[:-1]
            name = (names + np.uint64((scheme * _LEVELS + level) << 32)) * np.uint64(0x9E3779B97F4A7C15)
            part = mix((sums[bounds[1:]] - sums[bounds[:-1]]) ^ name)
            if filled.all():
                keys.append(part)
                break
            keys.append(part if level == _LEVELS - 1 and few else part[filled])
            if not few:
                break
    return np.concatenate(keys).astype(np.int64) if keys else np.zeros(0, dtype=np.int64)


def _keyed_parts(batches, width: int, percent: int, every_part: bool):
    """Part keys of every set of shingles; a copy within a piece adds nothing, and a shared part one row.

    Texts and keys become Python objects for one piece at a time, so memory does not go by the batch.
    """
    for batch in _pieces(batches):
        sets = (shingles(word_hashes(text), width) for text in batch["text"].to_pylist())
        keys = {_set_key(s): _part_keys(s, percent, every_part) for s in sets if len(s)}
        parts = _gathered(list(keys), list(keys.values()))
        yield pa.RecordBatch.from_arrays([pa.array(list(keys), pa.int64()), pa.array(parts, pa.list_(pa.int64()))],
                                         names=["node", "parts"])


def _gathered(nodes: list[int], parts: list[np.ndarray]) -> list[np.ndarray]:
    """Let one set of a batch stand for each part that several of them share.

    The others get a key in common with that set instead, which no other batch
    uses. However many documents share a part, it has one row per batch.
    """
    if not nodes:
        return parts
    keys, owner = np.concatenate(parts), np.repeat(np.arange(len(nodes)), [len(p) for p in parts])
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    head = owner[first][group]
    ids = np.array(nodes, dtype=np.int64).astype(np.uint64)
    own = mix(ids ^ mix(np.array([np.add.reduce(ids)]))).astype(np.int64)
    joined = head != owner
    keys = np.where(joined, own[head], keys)
    heads = np.unique(head[joined])
    keys, owner = np.append(keys, own[heads]), np.append(owner, heads)
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    fresh = np.r_[True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])][:len(keys)]
    keys, owner = keys[fresh], owner[fresh]
    return np.split(keys, np.searchsorted(owner, np.arange(1, len(nodes))))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def overlapping_links(sets: list[np.ndarray], indexed: int, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between ``sets``, of which the first ``indexed`` are searched.

    With ``indexed`` equal to the number of sets all pairs count, otherwise
    only pairs of an indexed and a later set.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(indexed), sizes[:indexed])
    items = np.concatenate(sets[:indexed])
    order = np.argsort(items, kind="stable")
    postings = owner[order]
    terms, first = np.unique(items[order], return_index=True)
    lengths = np.diff(np.append(first, len(items)))
    listed = np.repeat(np.arange(len(terms)), lengths) * indexed + postings
    label, links = np.arange(len(sets)), []
    for query in range(0 if indexed == len(sets) else indexed, len(sets)):
        wanted = sets[query]
        need = -(-percent * len(wanted) // 100)
        at = np.searchsorted(terms, wanted)
        at = at[(at < len(terms)) & (terms[np.minimum(at, len(terms) - 1)] == wanted)]
        if len(at) < need:
            continue
        by_length = at[np.argsort(lengths[at], kind="stable")]
        n_long = min(need - 1, int(need / (_PROBE_WEIGHT * math.log(lengths[by_length[-1]] + 1) + 1)))
        short, long = by_length[:len(at) - n_long], by_length[len(at) - n_long:]
        counts = np.bincount(postings[_ranges(first[short], lengths[short])], minlength=indexed)
        found = np.flatnonzero(counts >= need - n_long)
        found = found[(label[found] != label[query]) & (found < query)]
        found = found[(100 * sizes[found] >= percent * len(wanted)) & (percent * sizes[found] <= 100 * len(wanted))]
        probes = long[:, None] * indexed + found
        place = np.minimum(np.searchsorted(listed, probes), len(listed) - 1)
        counts = counts[found] + (listed[place] == probes).sum(axis=0)
        union = len(wanted) + sizes[found] - counts
        found = found[100 * counts >= percent * union]
        for other in found:
            if label[other] != label[query]:
                links.append((query, int(other)))
                label[label == label[other]] = label[query]
    return links


def _neighbourhood_links(batches, percent: int):
    """Stream sets sorted by neighbourhood block pair and search each block pair on its own."""
    group = ["root", "low", "high"]
    held = None

    def search(rows: pd.DataFrame):
        rows = rows.drop_duplicates(["side", "node"]).sort_values("side", kind="stable")
        sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["items"]]
        nodes = rows["node"].to_numpy()
        indexed = len(sets) if rows["low"].iat[0] == rows["high"].iat[0] else int((rows["side"] == 0).sum())
        return [(nodes[a], nodes[b]) for a, b in overlapping_links(sets, indexed, percent)] if indexed else []

    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        keys = held[group].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        links = [x for a, b in zip(starts, starts[1:]) for x in search(held[a:b])]
        held = held[starts[-1]:]
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    if held is not None:
        yield pd.DataFrame(search(held), columns=["a", "b"], dtype="int64")


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80, block_items: int = 1 << 18,
                      every_part: bool = False) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Words are runs of characters other than ASCII white space, A-Z
    lower-cased. A text with fewer words is one shingle; one without words, or
    null, is linked with nothing. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``: the smallest document id reachable by links, the row's
    own included. Sets are told apart by 64-bit keys. Long texts miss a link
    with a chance far below one in a million; with ``every_part`` it is none,
    at several times the shuffle.
    """
    shared_root(documents.sparkSession)

    def describe(batches):
        for batch in _pieces(batches):
            sets = [shingles(word_hashes(text), width) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"], "n_shingles": [len(s) for s in sets],
                                "node": [_set_key(s) for s in sets]})

    described = (documents.select(F.col("doc_id").cast("string"), "text", F.xxhash64("text").alias("text_key"))
                 .mapInPandas(describe, "doc_id string, text_key long, n_shingles long, node long")
                 .withColumn("doc_id", F.col("doc_id").cast("long")).checkpoint())
    classes = (described.where("n_shingles > 0").groupBy("node")
               .agg(F.min("doc_id").alias("lowest"), F.first("n_shingles").alias("size"),
                    F.min(F.struct("doc_id", "text_key")).alias("sample")))
    # The parts are many; made in a pass of their own, they are shuffled once and stored nowhere.
    parts = documents.select("text").mapInArrow(
        lambda batches: _keyed_parts(batches, width, percent, every_part), "node long, parts array<long>")
    near = connected_components(_part_links(parts))
    wanted = near.join(classes, "node").checkpoint()
    links = _search(documents, wanted, width, percent, block_items)
    linked = connected_components(links).join(wanted.select("node", "lowest"), "node")
    groups = linked.groupBy("root").agg(F.min("lowest").alias("component_id"))
    of_node = (classes.select("node", "lowest").join(linked.join(groups, "root").select("node", "component_id"),
                                                     "node", "left")
               .select("node", F.coalesce("component_id", "lowest").alias("component_id")))
    return (described.select("doc_id", "n_shingles", "node").join(of_node, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _pieces(batches, rows: int = 1024):
    """Arrow batches in pieces of at most ``rows`` rows, so that a task holds the shingles of a few texts at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch[start:start + rows]


def _split_large(sets: DataFrame, percent: int) -> DataFrame:
    """Divide neighbourhoods (node, root, items) again, by the rarest shingles of their sets.

    Common phrases join many unrelated texts into one neighbourhood. With all
    shingles in one order, rare ones first, two similar sets share one among
    the first ``n - need + 1`` of each, where n is the set's size and need the
    part of it that must be shared. Any order is exact; counts in
    ``_RARITY_SLOTS`` slots put common phrases last. Returns ``node`` and the
    new ``root``; a set that is not returned is similar to no other.
    """
    def slots(batches):
        for batch in _pieces(batches):
            counts = np.bincount(np.frombuffer(b"".join(batch["items"]), dtype=np.uint64) % np.uint64(_RARITY_SLOTS))
            yield pd.DataFrame({"slot": np.flatnonzero(counts), "n": counts[counts > 0]})

    counted = sets.mapInPandas(slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    rarity = np.zeros(_RARITY_SLOTS, dtype=np.int64)
    rarity[counted["slot"]] = counted["n"]
    shared = sets.sparkSession.sparkContext.broadcast(rarity)

    def rarest(batches):
        for batch in batches:
            keys = []
            for root, items in zip(batch["root"], batch["items"]):
                items = np.frombuffer(items, dtype=np.uint64)
                first = len(items) - -(-percent * len(items) // 100) + 1
                order = np.lexsort((items, shared.value[items % np.uint64(_RARITY_SLOTS)]))[:first]
                keys.append(mix(items[order] ^ mix(np.array([root]))).astype(np.int64))
            yield pd.DataFrame({"node": batch["node"], "parts": _gathered(batch["node"].tolist(), keys)})

    return connected_components(_part_links(sets.mapInPandas(rarest, "node long, parts array<long>")))


def _part_links(parts: DataFrame) -> DataFrame:
    """Links from the lowest set of every shared part to its others.

    There are no more links than rows, whatever the group's size, and no long
    chains, so the components are found in few rounds.
    """
    lowest = F.first("node").over(W.partitionBy("part").orderBy("node").rowsBetween(W.unboundedPreceding, W.currentRow))
    return (parts.select("node", F.explode("parts").alias("part"))
            .select(F.col("node").alias("a"), lowest.alias("b")).where("a != b"))


def _search(documents: DataFrame, wanted: DataFrame, width: int, percent: int, block_items: int) -> DataFrame:
    """Links between the sets of ``wanted`` (node, root, size, a sample document), read again from their texts.

    A neighbourhood of more than ``block_items`` shingles is divided by its
    rare shingles first. What is still larger is cut into blocks of about that
    size; every pair of its blocks is searched by itself, so it spreads over
    many tasks of bounded memory.
    """
    small = broadcast_if_small(wanted, 80).select(F.col("sample.doc_id").alias("_sample"), "sample.text_key", "node", "root")
    # Ids can be missing or repeated, so a text is found by its id and its hash.
    same_text = F.col("doc_id").eqNullSafe(F.col("_sample")) & (F.xxhash64("text") == F.col("text_key"))

    def read(batches):
        for batch in _pieces(batches):
            found = [shingles(word_hashes(text), width) for text in batch["text"]]
            same = [_set_key(s) == node for s, node in zip(found, batch["node"])]
            yield batch[["node", "root"]].assign(items=[s.tobytes() for s in found])[same].drop_duplicates("node")

    sets = (documents.select(F.col("doc_id").cast("long"), "text")
            .join(small, same_text).select("text", "node", "root")
            .mapInPandas(read, "node long, root long, items binary").checkpoint())
    size = F.sum("size")
    large = wanted.groupBy("root").agg(size.alias("size")).where(F.col("size") > block_items).select("root").checkpoint()
    if not large.isEmpty():
        large = broadcast_if_small(large, 16)
        divided = _split_large(sets.join(large, "root"), percent).checkpoint()
        wanted = (wanted.join(large, "root", "left_anti").select("node", "root", "size")
                  .union(divided.join(wanted.select("node", "size"), "node").select("node", "root", "size")))
    total = wanted.groupBy("root").agg(F.ceil(size / block_items).alias("blocks"))
    placing = wanted.select("node", "root").join(total, "root")
    placed = (sets.select("node", "items").join(placing, "node")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      (F.col("block") > F.col("other")).cast("int").alias("side"), "node", "items"))
    keys = ["root", "low", "high"]
    return (placed.repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(lambda batches: _neighbourhood_links(batches, percent), "a long, b long"))
