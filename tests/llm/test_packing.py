"""Packing: token ids by the tokenizers library, gapless sequences, and their number against the lower bound."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablescope.llm import packing
from tablescope.sources.tables import read_table

#: Made-up texts: null, empty, a special token's string alone and within text, odd spaces, long texts.
ODD_TEXTS = [None, "", "<|endoftext|>", " \n\n\t x  y", "don't 𝒳é 123,456", "word and more " * 3000,
             "one  <|endoftext|>  two<|endoftext|><|endoftext|>\n", "<|endoftext|> a" + " " * 1_100_000 + "b"]


@pytest.fixture(scope="module", params=["table", "made_up", "empty"])
def documents(request, spark, data_root):
    if request.param == "table":
        return read_table(spark, f"{data_root}/sf0.001", "documents")
    rows = [(i % 5 or None, t, "clash") for i, t in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows if request.param == "made_up" else [], "doc_id long, text string, piece string")


def test_pieces_and_sequences(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for row in documents.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        start, end = 0, len(ids) % 2048 or 2048
        piece = 0
        while start < len(ids):
            crc = zlib.crc32(np.array(ids[start:end], dtype="<u4").tobytes())
            want[row.doc_id, piece, start, end - start, crc] += 1
            start, end, piece = end, end + 2048, piece + 1
    rows = packing.pack_documents(documents).collect()
    assert Counter(tuple(r)[:5] for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048


@pytest.mark.parametrize("kind", ["uniform", "large", "small", "one_length", "skewed"])
def test_plan_is_near_the_lower_bound(kind):
    pick = random.Random(3)
    draw = {"uniform": lambda: pick.randint(1, 2048), "large": lambda: pick.randint(700, 2048),
            "small": lambda: pick.randint(1, 90), "one_length": lambda: 600,
            "skewed": lambda: min(2048, int(pick.expovariate(1 / 500)) + 1)}[kind]
    histogram = Counter(draw() for _ in range(60_000))
    places, sequences = packing.plan_sequences(histogram)
    total = sum(n * c for n, c in histogram.items())
    # No two pieces over half a sequence share one.
    bound = max(-(-total // 2048), sum(c for n, c in histogram.items() if n > 1024))
    assert sequences <= {"one_length": 20_000, "large": 1.06 * bound}.get(kind, 1.004 * bound)
    for length, count in histogram.items():
        own = places[places[:, 0] == length]
        assert own[:, 2].sum() == count and (np.cumsum(own[:, 2])[:-1] == own[1:, 1]).all()
    filled = np.zeros(sequences, dtype=np.int64)
    for length, _, count, sequence, _ in places:
        filled[sequence:sequence + count] += length
    assert filled.max() <= 2048 and filled.min() > 0
