"""Periodic runs of words against a search that tries every period."""

import hashlib
import random

import numpy as np
import pytest

from tablescope.llm import word_runs
from tablescope.sources.tables import read_table

SPACES = " \t\n\x0b\x0c\r"
#: Made-up texts: null, empty, repeats of one word, nested repeats, repeats that touch, a very long one.
TEXTS = [None, "", " \n ", "a b c", "a a a a a", "a a a a a a", "x " + "a b " * 4 + "a y", "é 𝒳\x0b" * 9 + "é  z",
         ("a " * 6 + "b ") * 5, "a b c " * 4 + "b c " * 5, "w1 w2 w3 w4 w5 " * 4000 + "end", "ends with a a a a a a",
         "a a a a a a starts"]


def every_period(words, min_length=6, min_repeats=4):
    """(start, length, period) of all runs, ordered by start and period."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(min_length, min_repeats * period):
                found.setdefault((at, end + period - at), period)
            at = max(at + 1, end)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_sequences():
    chance = random.Random(3)
    for _ in range(1500):
        letters = chance.choice([1, 2, 2, 3, 5])
        words = [chance.randrange(letters) for _ in range(chance.randint(0, 90))]
        for _ in range(chance.randint(0, 3)):
            phrase = [chance.randrange(letters) for _ in range(chance.randint(1, 30))]
            phrase = phrase[:3] * chance.randint(1, 6) + phrase[:2] if chance.random() < 0.4 else phrase
            at = chance.randint(0, len(words))
            words[at:at] = phrase * chance.randint(3, 8)
        runs = word_runs.find_runs(np.array([*words, 99]))
        assert [tuple(run) for run in runs.tolist()] == every_period(words)


@pytest.mark.parametrize("table", ["odd", "made_up", "empty"])
def test_collapsed_texts_and_digests(spark, data_root, table):
    documents = (read_table(spark, f"{data_root}/odd", "documents") if table == "odd" else spark.createDataFrame(
        [(i % 9 or None, text, 1) for i, text in enumerate(TEXTS * 2)] if table == "made_up" else [],
        "doc_id long, text string, length long"))
    rows = word_runs.collapse_repeats(documents).select("text", "repeats").collect()
    assert len(rows) == documents.count()
    wanted = []
    for text, found in rows:
        words = "".join(" " if c in SPACES else c for c in text or "").split(" ")
        words = [word for word in words if word]
        runs = every_period(words) if len(words) < 15_000 else [(0, 20_000, 5)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(word for i, word in enumerate(words) if i not in dropped)
        assert (found.n_words, [tuple(r) for r in found.runs], found.collapsed) == (len(words), runs, kept)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2])) if runs else None
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        wanted.append((len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                       *(hashlib.sha256(part.encode()).hexdigest() for part in (lines, kept))))
    digests = [tuple(r)[1:] for r in word_runs.repeat_digests(documents).collect()]
    assert sorted(digests, key=str) == sorted(wanted, key=str)
