"""Conversation repair against a plain search over the same turns. All chat turns here are made up for the tests."""

import hashlib
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablescope.llm import turn_repair
from tablescope.sources.tables import read_table

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
WHITE = " \t\n\x0b\x0c\r"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def made_up_turns():
    """Conversations of every kind: sound, without rows to keep, with odd roles, gaps, ties and null fields."""
    chance = random.Random(5)
    texts = ["Hi.", "Hi.", "Why?", "cut off", "", " \n", None, "Yes!  ", "No . . ,", "é。"]
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (2, 0, None, None),
            (3, 5, "user", "Hi."), (3, 9, "user", "Hi."), (None, 1, "assistant", "So?"), (None, None, "tool", "x.")]
    for conv in range(10, 60):
        rows += [(conv, chance.choice([i, i, i, i + 3, None]), chance.choice(["user", "assistant"] * 4 + ["system", "", None]),
                  chance.choice(texts)) for i in range(chance.randint(1, 14))]
    return [(*row, "clash") for row in rows]


def expected(rows):
    """gaps, blank, duplicate, truncated, illegal, cost, audit and the repaired turns of one conversation."""
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=lambda r: (r[0] is not None, *r))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(WHITE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else
                      "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))

    def with_inserts(best):
        for _ in range(3):
            for state, (cost, audit, out) in list(best.items()):
                for role in set(NEXT[state]) & set("ua"):
                    best[role] = min(best.get(role, (9e9,)), (cost + 5, audit + "I", (*out, (NAMES[role], ""))))
        return best

    best = with_inserts({"": (0, "", ())})
    for (_, role, text), fault in zip(rows, faults):
        ways = defaultdict(list)
        for state, (cost, audit, out) in best.items():
            ways[state].append((cost + 2, audit + "D", out))
            more = 5 if fault == "truncated" else 0
            for new in NEXT[state] if fault not in ("blank", "duplicate") else "":
                if role[:1] == new:
                    ways[new].append((cost + more, audit + "K", (*out, (role, text))))
                elif new in NAMES:
                    ways[new].append((cost + more + 1, audit + "R", (*out, (NAMES[new], text))))
        best = with_inserts({state: min(found) for state, found in ways.items()})
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal,
            *min(best[state] for state in ("", "a") if state in best))


@pytest.mark.parametrize("table,block", [("made_up", 4096), ("made_up", 3), ("odd", 4096), ("empty", 4096)])
def test_reports_and_repaired_turns(spark, data_root, monkeypatch, table, block):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    turns = (read_table(spark, f"{data_root}/odd", "conversations") if table == "odd" else
             spark.createDataFrame(made_up_turns() if table == "made_up" else [], SCHEMA))
    rows = defaultdict(list)
    for r in turns.collect():
        rows[r.conv_id].append((r.turn, r.role, r.text))
    want = {conv: expected(found) for conv, found in rows.items()}
    repaired, plans = turn_repair.repair_conversations(turns)
    assert {r.conv_id: tuple(r)[1:] for r in plans.collect()} == {conv: found[:-1] for conv, found in want.items()}
    got = defaultdict(list)
    for r in repaired.orderBy("position").collect():
        assert r.position == len(got[r.conv_id])
        got[r.conv_id].append((r.role, r.text))
    assert got == {conv: list(found[-1]) for conv, found in want.items() if found[-1]}


def test_digests_cover_conversations_without_turns(spark):
    turns = spark.createDataFrame(made_up_turns(), SCHEMA)
    digests = {r.conv_id: r for r in turn_repair.repair_digests(turns.where("conv_id = 1"), turns).collect()}
    assert len(digests) == turns.select("conv_id").distinct().count()
    assert digests[1].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hi.\nassistant:Hello!").hexdigest()
    assert tuple(digests[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_one_very_long_conversation(spark):
    """20,000 made-up turns in one conversation: pairs with one turn in a hundred missing."""
    turns = (spark.range(20_000).where("id % 100 != 7")
             .select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
                     F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                     F.concat(F.col("id").cast("string"), F.lit(".")).alias("text")))
    repaired, plans = turn_repair.repair_conversations(turns)
    plan = plans.first()
    # Of a pair without its answer the question goes.
    assert (plan.gaps, plan.illegal, plan.cost, plan.audit.count("D")) == (200, 200, 400, 200)
    assert repaired.count() == 20_000 - 400
