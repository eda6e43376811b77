"""Periodic runs of words: passages that repeat one phrase again and again, found exactly.

A run is a stretch in which words a fixed period apart are equal. Texts are
searched by internal pattern matching. For each scale the text is cut into
blocks; a wavelet tree over the suffix array tells where a block occurs next
within a window after it. Occurrences so close to each other form an
arithmetic progression, from which at most two periods can come. Each is
checked and extended to both sides by comparing stretches of doubling length.

A text of n words takes about n log n steps whatever its repetitions are, and
memory in proportion to its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.llm.text_hash import NOT_SPACE, word_spans

_SLICE_BYTES = 1 << 20
REPEATS = "struct<n_words long, runs array<struct<start long, length long, period long>>, collapsed string>"


class SuffixIndex:
    """Suffix array of a sequence with the equality classes of all stretches of 1, 2, 4, ... symbols.

    ``classes[k][i] == classes[k][j]`` says that the 2^k symbols from i and from
    j are equal; the class is where the suffixes that start so begin in
    ``order``. The last symbol must be unique.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.order = np.argsort(symbols, kind="stable")
        keys, slots = symbols[self.order], np.arange(n)
        rank = np.empty(n, dtype=np.int64)
        self.classes = []
        while True:
            fresh = np.append(True, keys[1:] != keys[:-1])
            begins = slots[np.maximum.accumulate(np.where(fresh, np.arange(len(keys)), 0))]
            rank = rank.copy()
            rank[self.order[slots]] = begins
            self.classes.append(rank)
            shared = ~(fresh & np.append(fresh[1:], True))
            slots = slots[shared]
            if not len(slots):
                return
            # Suffixes alike so far are ordered by what follows; all others have their final place.
            at = self.order[slots]
            keys = rank[at] * n + rank[at + (1 << (len(self.classes) - 1))]
            by_next = np.argsort(keys, kind="stable")
            keys, self.order[slots] = keys[by_next], at[by_next]

    def common_after(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols from i on equal those from j on, for i < j."""
        same = np.zeros(len(i), dtype=np.int64)
        for k in reversed(range(len(self.classes))):
            same += (self.classes[k][i + same] == self.classes[k][j + same]).astype(np.int64) << k
        return same

    def common_before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols just before i equal those just before j, for i < j."""
        same = np.zeros(len(i), dtype=np.int64)
        for k in reversed(range(len(self.classes))):
            a = i - same - (1 << k)
            fits = np.maximum(a, 0)
            same += ((a >= 0) & (self.classes[k][fits] == self.classes[k][fits + j - i])).astype(np.int64) << k
        return same


class WaveletTree:
    """Range queries over an array of the numbers 0 to n-1, one bit per level from the highest."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(len(values) - 1).bit_length()))):
            low = (values >> bit & 1) == 0
            self.levels.append((bit, np.append(0, np.cumsum(low)), int(low.sum())))
            values = np.concatenate((values[low], values[~low]))

    def count_below(self, begin: np.ndarray, end: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many numbers in [begin, end) are smaller than ``bound``."""
        count = np.zeros(len(begin), dtype=np.int64)
        for bit, lows, total in self.levels:
            a, b = lows[begin], lows[end]
            high = (bound >> bit & 1) == 1
            count += np.where(high, b - a, 0)
            begin, end = np.where(high, total + begin - a, a), np.where(high, total + end - b, b)
        return count

    def smallest(self, begin: np.ndarray, end: np.ndarray, skip: np.ndarray) -> np.ndarray:
        """The smallest number in [begin, end) but for the ``skip`` smallest ones."""
        value = np.zeros(len(begin), dtype=np.int64)
        for bit, lows, total in self.levels:
            a, b = lows[begin], lows[end]
            high = skip >= b - a
            value += high.astype(np.int64) << bit
            skip = np.where(high, skip - (b - a), skip)
            begin, end = np.where(high, total + begin - a, a), np.where(high, total + end - b, b)
        return value


def find_runs(symbols: np.ndarray, min_length: int = 6, min_repeats: int = 4) -> np.ndarray:
    """All maximal runs of at least ``min_repeats`` (4 or more) periods and ``min_length`` (6 or more) symbols.

    The last symbol must be unique. Returns rows (start, length, smallest
    period), ordered by start and period.
    """
    n = len(symbols)
    index = SuffixIndex(symbols)
    tree = WaveletTree(index.order)
    from_, periods = [], []
    for k in range(1, len(index.classes)):
        # A run of four periods holds a block of this size and its copy one period on, for these periods.
        block = 1 << k
        nearest, farthest = -(-(2 * block - 1) // 3), -(-(4 * block - 1) // 3) - 1
        classes = index.classes[k]
        sizes = np.bincount(classes, minlength=n)
        at = np.arange(0, n - block - nearest, block)
        at = at[sizes[classes[at]] > 1]
        begin = classes[at]
        end = begin + sizes[begin]
        skip = tree.count_below(begin, end, np.minimum(at + nearest, n - 1))
        hits = []
        for more in range(3):
            left = np.flatnonzero(begin + skip + more < end)
            next_ = np.full(len(at), n + farthest)
            next_[left] = tree.smallest(begin[left], end[left], skip[left] + more)
            near = next_ - at <= farthest
            if not more:
                at, begin, end, skip, next_, near = (x[near] for x in (at, begin, end, skip, next_, near))
            hits.append(np.where(near, next_, -1))
        first, second, third = hits
        for copies, chosen in ((first, third < 0), (second, (second >= 0) & (third < 0))):
            from_.append(at[chosen])
            periods.append((copies - at)[chosen])
        # Three copies or more: the block repeats a short phrase itself. The ends of the two stretches of
        # that phrase lie one period of the run apart.
        many = third >= 0
        start, copy, step = at[many], first[many], (second - first)[many]
        period = copy + index.common_after(copy, copy + step) - start - index.common_after(start, start + step)
        from_.append(start[period > 0])
        periods.append(period[period > 0])
    at, period = (np.concatenate([np.zeros(0, dtype=np.int64), *parts]) for parts in (from_, periods))
    inside = at + period < n
    at, period = at[inside], period[inside]
    start = at - index.common_before(at, at + period)
    length = at + period + index.common_after(at, at + period) - start
    runs = np.column_stack((start, length, period))[length >= np.maximum(min_length, min_repeats * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # One stretch has several periods where one is a multiple of another.
    smallest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[bytes]) -> pa.Array:
    """One ``REPEATS`` row for every text, all searched as one sequence that no run can cross."""
    data = b"\n".join(texts) + b"\n"
    limits = np.cumsum([len(text) + 1 for text in texts])
    starts, ends = word_spans(np.frombuffer(data, dtype=np.uint8))
    owner = np.searchsorted(limits, starts, side="right")
    edges = np.append(np.column_stack((starts, ends)).ravel(), len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
    words = pieces.take(pa.array(np.arange(0, len(edges) - 1, 2)))
    codes = words.dictionary_encode()
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    # Every text is closed by a symbol of its own.
    symbols = np.empty(len(words) + len(texts), dtype=np.int64)
    symbols[np.arange(len(words)) + owner] = codes.indices.to_numpy()
    symbols[first[1:] + np.arange(len(texts))] = len(codes.dictionary) + np.arange(len(texts))
    runs = find_runs(symbols)
    of_text = np.searchsorted(first + np.arange(len(texts) + 1), runs[:, 0], side="right") - 1
    start, length, period = runs[:, 0] - of_text, runs[:, 1], runs[:, 2]
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    kept = np.cumsum(edges)[:-1] == 0
    kept_before = np.append(0, np.cumsum(kept))
    joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(kept_before[first]), words.filter(pa.array(kept))),
                            pa.scalar(b" ", pa.large_binary()))
    fields = pa.StructArray.from_arrays([pa.array(start - first[of_text]), pa.array(length), pa.array(period)],
                                        ["start", "length", "period"])
    found = pa.ListArray.from_arrays(pa.array(np.searchsorted(of_text, np.arange(len(texts) + 1)), pa.int32()), fields)
    return pa.StructArray.from_arrays([pa.array(np.diff(first)), found, joined.cast(pa.large_string()).cast(pa.string())],
                                      ["n_words", "runs", "collapsed"])


def _repeats(texts: pa.Array) -> pa.Array:
    done, held, size = [], [], 0
    for text in texts.cast(pa.binary()):
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= _SLICE_BYTES:
            done.append(_collapse(held))
            held, size = [], 0
    return pa.concat_arrays([*done, _collapse(held)] if held or not done else done)


def collapse_repeats(documents: DataFrame) -> DataFrame:
    """Add the column ``repeats`` with the periodic runs of each ``text``.

    Words are runs of characters other than ASCII white space. A run is a
    stretch of at least six words and four periods, as long as it can be, with
    its smallest period. ``repeats`` has ``n_words``; ``runs`` (``start``,
    ``length`` and ``period`` in words, ordered by start and period); and
    ``collapsed``, all words joined by one space but those that follow the first
    period of a run. Null and empty texts have no words. Repeated rows are
    searched one by one; a column called ``repeats`` is replaced.
    """
    return documents.withColumn("repeats", F.arrow_udf(_repeats, REPEATS)("text"))


def strongest_run(runs: Column) -> Column:
    """The run with the most repetitions (exact length/period); ties go to the smallest start, then period."""
    return F.aggregate(F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))), F.get(runs, F.lit(0)),
                       lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run)
                       .otherwise(best))


def repeat_digests(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, the strongest one, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is 1000 times length/period, rounded down. ``runs_sha256``
    covers every run's ``start,length,period`` and a line break.
    """
    runs, best = F.col("repeats.runs"), F.col("_best")
    lines = F.transform(runs, lambda r: F.concat_ws(",", *(r[f].cast("string") for f in ("start", "length", "period"))))
    return (collapse_repeats(documents).withColumn("_best", strongest_run(runs))
            .select("doc_id", F.size(runs).cast("long").alias("n_runs"), best["start"].alias("start"),
                    best["length"].alias("length"), best["period"].alias("period"),
                    F.expr("_best.length * 1000 div _best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
                           .cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("repeats.collapsed").cast("binary"), 256).alias("collapsed_sha256")))
