"""Benchmark decontamination: find and remove passages of test items in training documents.

Every run of ten words of the test items goes into a hash set that is sent to
all tasks; the documents' own runs are looked up in it and each hit is compared
word for word. Only the items are ever broadcast, at most ``BLOCK_BYTES`` of
their text at a time: a larger benchmark is searched in several passes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.text_hash import LETTERS, mix, prefix_sums, span_hashes, windows, word_spans
from tablescope.session import shared_root

#: Item text searched for in one pass; its hash set takes about twenty times as much memory per worker.
BLOCK_BYTES = 8 << 20
_PART_WORDS = 100_000
_SLICE_BYTES = 1 << 20
_FILTER_BITS = 22
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FOUND = ("struct<n_words long, n_hit long, items array<string>, first_words array<long>, last_words array<long>, "
         "clean_text string>")


def words_in(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word (letters and digits) of lower-cased UTF-8 bytes."""
    hashes, starts, ends, base = [], [], [], 0
    for part in windows(data):
        codes = np.frombuffer(part, dtype=np.uint8)
        a, b = word_spans(codes, LETTERS)
        hashes.append(span_hashes(prefix_sums(codes), a, b))
        starts.append(a + base)
        ends.append(b + base)
        base += len(part)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words."""
    n = max(0, len(words) - width + 1)
    total = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        total = total * _MULTIPLIER + words[i:i + n]
        total ^= total >> np.uint64(29)
    return mix(total)


def item_parts(benchmark: DataFrame, width: int) -> DataFrame:
    """Items as lower-cased words joined by a space: ``item``, ``words``; very long ones in parts that overlap.

    Repeated rows count once, items without words are left out.
    """

    def cut(batches):
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"]):
                data = (text or "").encode("utf-8", "surrogatepass").lower()
                _, starts, ends = words_in(data)
                for first in range(0, max(1, len(starts) - width + 1), _PART_WORDS):
                    spans = slice(first, first + _PART_WORDS + width - 1)
                    rows.append((item, b" ".join(data[a:b] for a, b in zip(starts[spans], ends[spans]))))
            yield pd.DataFrame(rows, columns=["item", "words"])

    return (benchmark.select(F.col("item_id").cast("string"), "text").mapInPandas(cut, "item string, words binary")
            .where("length(words) > 0").distinct())


class RunSet:
    """Hash set of all word runs of a bounded number of items, with the items that hold each run."""

    def __init__(self, parts: pd.DataFrame, width: int):
        self.names, owner = np.unique(parts["item"].fillna("").to_numpy(str), return_inverse=True)
        self.unnamed = parts["item"].isna().to_numpy()
        self.text = b"\n".join(parts["words"])
        line_ends = np.cumsum([len(words) + 1 for words in parts["words"]])
        hashes, starts, ends = words_in(self.text)
        row = np.searchsorted(line_ends, starts, side="right")
        n_words = np.bincount(row, minlength=len(parts))
        self.by_length = {}
        for length in np.unique(np.minimum(n_words, width)):
            length = int(length)
            n = len(hashes) - length + 1
            # An item of fewer words than ``width`` is one run.
            at = np.flatnonzero((row[:n] == row[length - 1:]) & (np.minimum(n_words, width)[row[:n]] == length))
            runs, items = run_hashes(hashes, length)[at], np.where(self.unnamed[row[at]], -1, owner[row[at]])
            order = np.lexsort((items, runs))
            at, runs, items = at[order], runs[order], items[order]
            fresh = np.append(True, (runs[1:] != runs[:-1]) | (items[1:] != items[:-1]))
            at, runs, items = at[fresh], runs[fresh], items[fresh]
            first = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
            # Runs with the same items share one list, so a passage common to all items is listed once.
            marks = np.add.reduceat(mix(items.astype(np.uint64)), first)
            _, shown, listed = np.unique(marks, return_index=True, return_inverse=True)
            limits = np.append(first, len(items))
            lists = [items[limits[i]:limits[i + 1]] for i in shown]
            known = np.zeros(1 << _FILTER_BITS, dtype=bool)
            known[runs[first] >> np.uint64(64 - _FILTER_BITS)] = True
            self.by_length[length] = (known, runs[first], starts[at[first]], ends[at[first] + length - 1], listed,
                                      lists)

    def hits(self, data: bytes, hashes, starts, ends, owner):
        """First word, length and items of every run of the documents in ``data`` that is in the set."""
        for length, (known, runs, text_starts, text_ends, listed, lists) in self.by_length.items():
            found = run_hashes(hashes, length)
            n = len(found)
            at = np.flatnonzero(known[found >> np.uint64(64 - _FILTER_BITS)] & (owner[:n] == owner[length - 1:]))
            place = np.minimum(np.searchsorted(runs, found[at]), len(runs) - 1)
            same = runs[place] == found[at]
            for i, p in zip(at[same].tolist(), place[same].tolist()):
                words = b" ".join([data[a:b] for a, b in zip(starts[i:i + length], ends[i:i + length])])
                if words == self.text[text_starts[p]:text_ends[p]]:
                    yield i, length, (length, int(listed[p])), lists[listed[p]]


def _search(runs: RunSet, texts: list[bytes], before: list) -> list[tuple]:
    """One ``FOUND`` row for every text; ``before`` holds the rows of an earlier pass."""
    whole = b"\0".join(texts)
    data = whole.lower()
    limits = np.cumsum([len(text) + 1 for text in texts])
    hashes, starts, ends = words_in(data)
    owner = np.searchsorted(limits, starts, side="right")
    first_word = np.searchsorted(owner, np.arange(len(texts) + 1))
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    lists: dict[int, dict] = {}
    for i, length, mark, items in runs.hits(data, hashes, starts, ends, owner):
        edges[i] += 1
        edges[i + length] -= 1
        lists.setdefault(int(owner[i]), {})[mark] = items
    for row, old in enumerate(before):
        for a, b in zip(old["first_words"], old["last_words"]) if old else ():
            edges[first_word[row] + a] += 1
            edges[first_word[row] + b + 1] -= 1
    hit = np.cumsum(edges)[:-1] > 0
    out = []
    for row, (a, b) in enumerate(zip(first_word, first_word[1:])):
        old = before[row]["items"] if before[row] else []
        inside = np.zeros(b - a + 2, dtype=np.int8)
        inside[1:-1] = hit[a:b]
        steps = np.flatnonzero(np.diff(inside))
        first, last = steps[::2], steps[1::2] - 1
        if not len(first):
            out.append((b - a, 0, [], [], [], None))
            continue
        found = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *lists.get(row, {}).values()]))
        names = sorted({*old, *runs.names[found[found >= 0]].tolist()})
        begin = limits[row] - len(texts[row]) - 1
        cuts = [begin, *np.column_stack((starts[a + first], ends[a + last])).ravel().tolist(), limits[row] - 1]
        rest = b"".join(whole[x:y] for x, y in zip(cuts[::2], cuts[1::2])).decode("utf-8", "surrogatepass")
        out.append((b - a, int(hit[a:b].sum()), names, first.tolist(), last.tolist(), rest))
    return out


def find_overlaps(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Add the column ``overlap``: what each document's ``text`` shares with the benchmark (``item_id``, ``text``).

    Its fields: ``n_words``; ``n_hit``, the words inside any run of ``width``
    words of an item (an item with fewer words is one run); ``items``, the ids
    of those items as text, sorted; ``first_words`` and ``last_words``, the
    numbers of the first and last word of every hit stretch; ``clean_text``, the
    text without these stretches, null where nothing was hit. Words are runs of
    letters and digits, A-Z lower-cased; any character beyond ASCII is a letter.

    Null and empty texts have no words. An item without an id marks words but
    cannot be named; rows that repeat an id count as one item. A column called
    ``overlap`` is replaced, all others are kept.
    """
    spark = documents.sparkSession
    parts = item_parts(benchmark, width)
    passes = -(-int(parts.agg(F.sum(F.length("words"))).first()[0] or 1) // BLOCK_BYTES)
    found = documents.withColumn("overlap", F.lit(None).cast(FOUND))
    for number in range(passes):
        mine = parts.where(F.pmod(F.xxhash64("item", "words"), F.lit(passes)) == number)
        rows = mine.toPandas().sort_values(["item", "words"], ignore_index=True)
        shared = spark.sparkContext.broadcast(RunSet(rows, width) if len(rows) else None)
        if number:  # only one pass's set is held at a time
            shared_root(spark)
            found = found.checkpoint()
        found = found.withColumn("overlap", _searcher(shared)("text", "overlap"))
    return found


def _searcher(shared):
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows, held, size, start = [], [], 0, 0
        runs, old = shared.value or _EMPTY, before.to_pylist()
        for text in texts.cast(pa.binary()):
            held.append(text.as_py() or b"")
            size += len(held[-1])
            if size >= _SLICE_BYTES:
                rows += _search(runs, held, old[start:start + len(held)])
                start, held, size = start + len(held), [], 0
        rows += _search(runs, held, old[start:]) if held else []
        columns = list(zip(*rows)) if rows else [()] * 6
        names = pa.list_(pa.string())
        numbers = pa.list_(pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array(values, kind) for values, kind in
             zip(columns, (pa.int64(), pa.int64(), names, numbers, numbers, pa.string()))],
            ["n_words", "n_hit", "items", "first_words", "last_words", "clean_text"])

    return search


_EMPTY = RunSet(pd.DataFrame({"item": pd.Series([], dtype=object), "words": pd.Series([], dtype=object)}), 1)


def remove_overlaps(documents: DataFrame, benchmark: DataFrame, width: int = 10, max_share: float = 0.5) -> DataFrame:
    """Documents without benchmark passages; those with more than ``max_share`` of their words hit go altogether."""
    found = find_overlaps(documents, benchmark, width)
    return (found.where(F.col("overlap.n_hit") <= max_share * F.col("overlap.n_words"))
            .withColumn("text", F.coalesce("overlap.clean_text", "text")).drop("overlap"))
