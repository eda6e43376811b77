"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn. Turns are kept, given another role, deleted or inserted; the
cheapest way is found by Knuth's lightest-derivation agenda. An item says that
the turns up to some point can be brought into a state of the grammar, with the
cost and the edits so far. A deduction joins the item of a beginning with that
of its next part; costs add up and edits are appended, so a joined item is never
lighter than its parts, and the first one popped from the agenda is final.

Parts are single turns inside blocks of ``BLOCK`` turns, and whole blocks inside
a conversation. So a conversation of any length is repaired in parallel.
"""

from __future__ import annotations

import hashlib
import heapq
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.operators.timeseries import with_positions

BLOCK = 4096
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
#: The grammar: which role may follow in a state, and the state after it.
START, SYSTEM, USER, REPLIED = range(4)
MOVES = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": REPLIED}, REPLIED: {"u": USER}}
GOALS = (START, REPLIED)
NEW_ROLES = "ua"
SPACE = "\x20\x09\x0a\x0b\x0c\x0d"

Way = tuple[int, int, int, str]


def lightest_ways(parts: list[list[Way]], start: int, goals=tuple(MOVES)) -> dict[int, tuple[int, str]]:
    """Lightest (cost, edits) from ``start`` through all ``parts`` to every one of ``goals`` that can be reached.

    A part is a list of ways (state before, state after, cost, edits). User and
    assistant turns may be inserted between parts and at both ends.
    """
    agenda, done, missing = [(0, "", 0, start)], {}, set(goals)
    while agenda and missing:
        cost, edits, at, state = heapq.heappop(agenda)
        if (at, state) in done:
            continue
        done[at, state] = cost, edits
        if at == len(parts):
            missing.discard(state)
        else:
            for before, after, more, further in parts[at]:
                if before == state and (at + 1, after) not in done:
                    heapq.heappush(agenda, (cost + more, edits + further, at + 1, after))
        for role, after in MOVES[state].items():
            if role in NEW_ROLES and (at, after) not in done:
                heapq.heappush(agenda, (cost + COSTS[INSERT], edits + INSERT, at, after))
    return {goal: done[len(parts), goal] for goal in goals if (len(parts), goal) in done}


@lru_cache(maxsize=64)
def turn_ways(code: str) -> list[Way]:
    """All edits of one turn, told by its role's initial; a capital one is truncated, ``-`` must be deleted."""
    ways = [(state, state, COSTS[DELETE], DELETE) for state in MOVES]
    if code != "-":
        extra = TRUNCATED_COST if code.isupper() else 0
        for state, moves in MOVES.items():
            for role, after in moves.items():
                if role == code.lower():
                    ways.append((state, after, extra, KEEP))
                elif role in NEW_ROLES:
                    ways.append((state, after, COSTS[REROLE] + extra, REROLE))
    return ways


@lru_cache(maxsize=10_000)
def block_ways(codes: str, is_first: bool) -> list[Way]:
    """The lightest ways through a block of turns; the first block of a conversation has only one entry."""
    parts = [turn_ways(code) for code in codes]
    return [(before, after, *way) for before in ((START,) if is_first else MOVES)
            for after, way in lightest_ways(parts, before).items()]


def _faults(turns: DataFrame) -> DataFrame:
    """Number the turns of every conversation and add ``fault``: blank, duplicate, truncated or null."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    order = [F.col("turn").asc_nulls_first(), role, F.substring(text, 1, 100), F.xxhash64(text)]
    numbered = with_positions(turns.select("conv_id", "turn", "role", "text"), ["conv_id"], order, name="row")
    same = F.sha2(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.length(role), role, text)
                  .cast("binary"), 256)
    is_blank = ~text.rlike(r"[^\x20\x09-\x0D]")
    last = F.substring(F.rtrim(text, F.lit(SPACE)), -1, 1)
    marked = numbered.withColumns({"_same": same, "_blank": is_blank, "_cut": ~last.isin(".", "!", "?")})
    repeated = (marked.where(~F.col("_blank")).groupBy("_same").agg(F.min("row").alias("_first"), F.count("*").alias("_n"))
                .where("_n > 1").select(F.col("_same").alias("_key"), "_first"))
    fault = (F.when(F.col("_blank"), "blank").when(F.col("row") > F.col("_first"), "duplicate")
             .when(F.col("_cut"), "truncated"))
    return (marked.join(repeated, F.col("_same") == F.col("_key"), "left")
            .select("conv_id", "turn", "role", "text", "row", fault.alias("fault")))


def _plan_blocks(codes: pd.Series, block: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(("before", "after", "cost", "edits"), way)) for way in block_ways(code, number == 0)]
                      for code, number in zip(codes, block)])


def _join_blocks(blocks: pd.Series) -> pd.DataFrame:
    plans = []
    for found in blocks:
        parts = [[(w["before"], w["after"], w["cost"], w["edits"]) for w in block["ways"]] for block in found]
        plans.append(min(lightest_ways(parts, START, GOALS).values()))
    return pd.DataFrame(plans, columns=["cost", "audit"])


def _same_conversation(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def plan_repairs(faults: DataFrame) -> DataFrame:
    """Per conversation: ``gaps``, counts of each fault, ``illegal`` neighbours, ``cost`` and ``audit`` of its repair."""
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known))
            .otherwise(known))
    rows = faults.select("conv_id", "turn", "row", "fault", known.alias("_initial"), code.alias("_code"),
                         F.floor(F.col("row") / BLOCK).cast("int").alias("_block"))

    by_turn = rows.groupBy("conv_id", "turn").agg(
        *[F.count(F.when(F.col("fault") == fault, 1)).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    counts = by_turn.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])

    # A block also holds the initial before it, so that neighbours on both sides of a border meet.
    listed = F.array_sort(F.collect_list(F.struct("row", "_initial", "_code")))
    blocks = (rows.groupBy("conv_id", "_block").agg(listed.alias("_rows"))
              .select("conv_id", "_block", F.array_join("_rows._code", "").alias("_codes"),
                      F.array_join("_rows._initial", "").alias("_initials")))
    pairs = F.transform(F.sequence(F.lit(1), F.length("_initials")), lambda i: F.col("_initials").substr(i, F.lit(2)))
    legal = F.size(F.filter(pairs, lambda pair: pair.isin("su", "ua", "au")))
    ways = F.pandas_udf(_plan_blocks, "array<struct<before int, after int, cost long, edits string>>")
    block = F.struct("_block", ways("_codes", "_block").alias("ways"), F.substring("_initials", 1, 1).alias("first"),
                     F.substring("_initials", -1, 1).alias("last"),
                     (F.length("_initials") - 1 - legal).alias("illegal"))
    joined = blocks.select("conv_id", block.alias("_part")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("_part")).alias("_parts"))
    borders = F.filter(F.arrays_zip(F.slice("_parts.last", 1, F.size("_parts") - 1).alias("a"),
                                    F.slice("_parts.first", 2, F.size("_parts")).alias("b")),
                       lambda x: ~F.concat(x["a"], x["b"]).isin("su", "ua", "au"))
    inside = F.aggregate("_parts.illegal", F.lit(0), lambda total, n: total + n)
    plan = F.pandas_udf(_join_blocks, "cost long, audit string")
    planned = joined.select("conv_id", (inside + F.size(borders)).cast("long").alias("illegal"), plan("_parts").alias("_plan"))
    return (planned.join(counts, _same_conversation("conv_id", "_conv"))
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "_plan.cost", "_plan.audit"))


def _edit_rows(batches):
    """Turn every audit into one row per edit: the turn's number and the place in the repaired conversation."""
    for batch in batches:
        for i, audit in enumerate(batch.column("audit")):
            edits = np.frombuffer(audit.as_py().encode(), dtype=np.uint8)
            own, shown = edits != ord(INSERT), edits != ord(DELETE)
            row, place, total = np.cumsum(own) - 1, np.cumsum(shown) - 1, int(shown.sum())
            for at in range(0, len(edits), 1 << 16):
                part = slice(at, at + (1 << 16))
                chosen = np.flatnonzero(shown[part]) + at
                conv = batch.column("conv_id").take(pa.array(np.full(len(chosen), i)))
                # With an odd number of turns the first one is the system's.
                is_user = (place[chosen] + total) % 2 == 0
                yield pa.RecordBatch.from_arrays(
                    [conv, pa.array(row[chosen], mask=~own[chosen]), pa.array(place[chosen]),
                     pa.array(edits[chosen] == ord(KEEP)), pa.array(np.where(is_user, "user", "assistant"))],
                    names=["_conv", "_row", "position", "_kept", "_role"])


def apply_repairs(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` (from 0), ``role`` and ``text``."""
    kind = faults.schema["conv_id"].dataType.simpleString()
    edits = plans.select("conv_id", "audit").mapInArrow(
        _edit_rows, f"_conv {kind}, _row long, position long, _kept boolean, _role string")
    rows = faults.select("conv_id", "row", "role", "text")
    return (edits.join(rows, _same_conversation("_conv", "conv_id") & (F.col("_row") == F.col("row")), "left")
            .select(F.col("_conv").alias("conv_id"), "position",
                    F.when(F.col("_kept"), F.col("role")).otherwise(F.col("_role")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def digest_turns(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines: ``conv_id``, ``repaired_sha256``. Only a running digest is held."""

    def read(batches):
        current, digest = None, None
        for batch in batches:
            done = []
            for conv, place, role, text in batch.itertuples(index=False):
                if place == 0:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                digest.update(("\n" if place else "").encode() + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if digest:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])

    kind = repaired.schema["conv_id"].dataType
    return (repaired.select(F.col("conv_id").cast("string"), "position", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .mapInPandas(read, "conv_id string, repaired_sha256 string").withColumn("conv_id", F.col("conv_id").cast(kind)))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired turns (see ``apply_repairs``) and one report row per conversation (see ``plan_repairs``).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left out. Turns are taken by ``turn``, nulls first; ties by role, the text's
    first 100 characters and its hash. A turn's first fault counts: ``blank``
    (only white space), ``duplicate`` (role and text seen earlier in the
    conversation) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end).

    Keeping a turn costs 0, a new role 1, deletion 2, insertion of an empty turn
    5, a truncated turn that stays 5 more; blank and duplicate turns must go.
    ``audit`` has the initials of the edits in order, the first in ASCII order
    among the cheapest. Null roles are unknown ones, null texts are blank, rows
    without ``conv_id`` are one conversation.
    """
    faults = _faults(turns).checkpoint()
    plans = plan_repairs(faults).checkpoint()
    return apply_repairs(faults, plans), plans


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Report and digest of the repaired turns for every id in ``conversations``; one without turns has zeros."""
    repaired, plans = repair_conversations(turns)
    ids = conversations.select("conv_id").distinct()
    plans = plans.withColumnRenamed("conv_id", "_planned")
    digests = digest_turns(repaired).withColumnRenamed("conv_id", "_repaired")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (ids.join(plans, _same_conversation("conv_id", "_planned"), "left")
            .join(digests, _same_conversation("conv_id", "_repaired"), "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")))
