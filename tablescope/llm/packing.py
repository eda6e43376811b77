"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters to the plan, so it is made
from a histogram of at most ``capacity`` rows whatever the corpus size, by a
linear grouping scheme: large lengths are rounded up to the largest of their
equal-sized group, sequences are configured from these few sizes, the actual
pieces take their places, and the small pieces go where they fit best. Each
piece then finds its place by its number among the pieces of its length.
"""

from __future__ import annotations

import base64
import bisect
import json
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tablescope.session import shared_root

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Splitting a white-space run of about a million characters overflows tiktoken's stack.
LONG_SPACE = re.compile(r"(?<!\s)\s{100000}")
_encoders: dict[int, object] = {}


def _encoder(ranks: bytes, tokenizer: bytes):
    """The function from a text to its token ids by the contents of a rank file and its tokenizer file.

    Strings of special tokens get the special ids. Built once per Python worker.
    """
    import tiktoken

    key = zlib.crc32(tokenizer, zlib.crc32(ranks))
    if key not in _encoders:
        special = {token["content"]: token["id"] for token in json.loads(tokenizer)["added_tokens"]}
        merged = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merged, special_tokens=special)

        def encode(text: str) -> list[int]:
            if len(text) >= 100_000 and LONG_SPACE.search(text):
                from tokenizers import Tokenizer

                # Built only for such a text and dropped after it: it takes more memory than all the rest.
                return Tokenizer.from_buffer(tokenizer).encode(text, add_special_tokens=False).ids
            return fast.encode(text, allowed_special="all")

        _encoders[key] = encode
    return _encoders[key]


def tokenise(documents: DataFrame, vocabulary_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut every document's token ids, closed by ``end_id``, into pieces of at most ``capacity``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids before
    it), ``length`` and ``ids_crc32``. Only documents above the capacity are
    cut; all their pieces are full but the first. Null text counts as empty.
    The tokenizer file of the same name, ending in ``.json``, lies beside the
    rank file ``vocabulary_path``.
    """
    with open(vocabulary_path, "rb") as ranks, open(os.path.splitext(vocabulary_path)[0] + ".json", "rb") as tokenizer:
        vocabulary = documents.sparkSession.sparkContext.broadcast((ranks.read(), tokenizer.read()))

    def cut(batches):
        encode = _encoder(*vocabulary.value)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text")):  # one text at a time becomes a Python object
                ids = np.array([*encode(text.as_py() or ""), end_id], dtype="<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(row, i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            of_row, piece, start, length, crc = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(of_row)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), pa.array(crc)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def _equal_groups(lengths: list[tuple[int, int]], groups: int) -> list[list[list[int]]]:
    """Split (length, count) runs, longest first, into groups that hold equally many pieces."""
    share = -(-sum(count for _, count in lengths) // groups)
    out, room = [[]], share
    for length, count in lengths:
        while count:
            if not room:
                out.append([])
                room = share
            part = min(count, room)
            out[-1].append([length, part])
            count, room = count - part, room - part
    return [group for group in out if group]


def _fullest(sizes: list[int], counts: list[int], room: int) -> list[int]:
    """How many of each size fill ``room`` best, each size at most as often as it is left."""
    last = np.full(room + 1, -1, dtype=np.int64)
    last[0] = len(sizes)
    for i, size in enumerate(sizes):
        for _ in range(min(counts[i], room // size)):
            reached = np.flatnonzero((last[:room + 1 - size] >= 0) & (last[size:] < 0))
            if not len(reached):
                break
            last[reached + size] = i
        if last[room] >= 0:
            break
    total, chosen = int(np.flatnonzero(last >= 0)[-1]), [0] * len(sizes)
    while total:
        chosen[last[total]] += 1
        total -= sizes[last[total]]
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int = 2048, groups: int = 512,
                   small: int | None = None) -> tuple[np.ndarray, int]:
    """Place all pieces of a length histogram into sequences of ``capacity``.

    Returns an array of places and the number of sequences. A place (length,
    first, count, sequence, offset) says that the pieces numbered ``first`` to
    ``first + count - 1`` among those of this length go to the sequences from
    ``sequence`` on, one each, at ``offset``. Lengths up to ``small`` (a
    quarter of the capacity by default) are placed last, by best fit.
    """
    small = capacity // 4 if small is None else small
    large = sorted(((n, c) for n, c in histogram.items() if n > small and c), reverse=True)
    grouped = _equal_groups(large, groups) if large else []
    sizes = [group[0][0] for group in grouped]
    left = [sum(count for _, count in group) for group in grouped]
    numbered = defaultdict(int)
    spaces = defaultdict(list)  # room left -> runs of alike sequences: [count, [(length, first), ...]]

    def open_run(count: int, wanted: list[int]) -> None:
        """Fill ``count`` sequences of one configuration with actual pieces; runs end where a length changes."""
        need = Counter(wanted)
        while count:
            run = min(count, *(max(1, grouped[g][0][1] // n) for g, n in need.items()))
            content = []
            for g in wanted:
                head = grouped[g][0]
                content.append((head[0], numbered[head[0]]))
                numbered[head[0]] += run
                head[1] -= run
                if not head[1]:
                    grouped[g].pop(0)
            spaces[capacity - sum(length for length, _ in content)].append([run, content])
            count -= run

    for g in range(len(sizes)):
        while left[g]:
            left[g] -= 1
            rest = _fullest(sizes[g:], left[g:], capacity - sizes[g])
            rest[0] += 1
            left[g] += 1
            wanted = [g + i for i, n in enumerate(rest) for _ in range(n)]
            times = min(left[g + i] // n for i, n in enumerate(rest) if n)
            for i, n in enumerate(rest):
                left[g + i] -= n * times
            open_run(times, wanted)

    rooms = sorted(spaces)
    for length in sorted((n for n, c in histogram.items() if n <= small and c), reverse=True):
        count = histogram[length]
        while count:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                run, content = -(-count // each), []
                room = capacity
            else:
                room = rooms[at]
                run, content = spaces[room].pop()
                if not spaces[room]:
                    del spaces[room]
                    rooms.pop(at)
            used = min(run, count)
            each = min(room // length, count // used)
            placed = [(length, numbered[length] + i * used) for i in range(each)]
            numbered[length] += each * used
            count -= each * used
            for size, rest in ((room - each * length, [used, content + placed]),
                               (room, [run - used, [(n, first + used) for n, first in content]])):
                if rest[0] and (rest[1] or size < capacity):
                    if size not in spaces:
                        bisect.insort(rooms, size)
                    spaces[size].append(rest)

    places, sequences = [], 0
    for runs in spaces.values():
        for count, content in runs:
            offset = 0
            for length, first in content:
                places.append((length, first, count, sequences, offset))
                offset += length
            sequences += count
    return np.array(sorted(places), dtype=np.int64).reshape(-1, 5), sequences


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` ids; every sequence is gapless from 0."""
    spark = pieces.sparkSession
    shared_root(spark)
    # Pieces of one length may be most of the corpus; numbered in parts, no length meets in one task.
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(1024))).checkpoint()
    parts = pieces.groupBy("length", "_part").agg(F.count("*").alias("_count"))
    histogram = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("_count").alias("n")).collect()}
    plan, _ = plan_sequences(histogram, capacity)
    places = spark.sparkContext.broadcast(plan)
    before = W.partitionBy("length").orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    starts = parts.select("length", "_part", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_start"))
    in_part = W.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (pieces.withColumn("_row", F.row_number().over(in_part)).join(starts, ["length", "_part"])
                .withColumn("_number", F.col("_start") + F.col("_row") - 1)
                .select("doc_id", "piece", "start", "length", "ids_crc32", "_number"))

    def place(batches):
        table = places.value
        keys = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            number = batch.column("_number").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() << 44 | number, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(table[at, 3] + number - table[at, 1]), pa.array(table[at, 4])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return numbered.mapInArrow(place, PIECES + ", sequence_id long, offset long")


def pack_documents(documents: DataFrame, vocabulary_path: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenise and pack whole documents; see ``tokenise`` and ``pack_pieces``.

    ``vocabulary_path`` defaults to the 50k byte-pair rank file in the folder
    that ``TOKENIZER_DIR`` names. Repeated rows are packed as often as they
    occur; an empty table gives an empty result.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_pieces(tokenise(documents, path, capacity), capacity)
