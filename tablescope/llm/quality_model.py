"""Supervised subword embeddings: learned vectors of words and character n-grams, averaged per document.

Words and byte n-grams are hashed into a table of vectors; a document is the
mean of its vectors, and a softmax layer turns that into label probabilities.
Both are trained together by stochastic gradient descent in NumPy on a bounded
sample. For scoring, every bucket's vector is folded with the output layer into
one number, so a text of any length costs one table look-up per n-gram.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.text_hash import prefix_sums, span_hashes, windows, word_spans

BUCKET_BITS = 17
NGRAM_BYTES = (3, 4)


def subword_buckets(text: str | None) -> np.ndarray:
    """Buckets of all words and byte n-grams of a text; a word that repeats the one before it counts as "repeated"."""
    found, shift = [], np.uint32(32 - BUCKET_BITS)
    for part in windows((text or "").encode("utf-8", "surrogatepass")):
        codes = np.frombuffer(part, dtype=np.uint8)
        words = span_hashes(prefix_sums(codes), *word_spans(codes))
        words[1:][words[1:] == words[:-1]] = 1
        found.append((words >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32))
        wide = codes.astype(np.uint32)
        for n in NGRAM_BYTES:
            if len(codes) >= n:
                packed = wide[:len(codes) - n + 1].copy()
                for i in range(1, n):
                    packed |= wide[i:len(codes) - n + 1 + i] << np.uint32(8 * i)
                found.append(packed * np.uint32(2654435761 + 2 * n) >> shift)
    return np.concatenate(found)


def train_embeddings(texts, labels, dimensions: int = 8, epochs: int = 8, rate: float = 0.5, seed: int = 1) -> np.ndarray:
    """Fit the vectors and the softmax layer; returns each bucket's log-odds of label 1, with the bias last."""
    pick = np.random.default_rng(seed)
    vectors = pick.uniform(-1, 1, (1 << BUCKET_BITS, dimensions)).astype(np.float32) / dimensions
    output = pick.normal(0, 0.1, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    labels = np.asarray(labels)
    examples = []
    for text in texts:
        buckets, counts = np.unique(subword_buckets(text), return_counts=True)
        examples.append((buckets, (counts / max(1, counts.sum())).astype(np.float32)))
    weight = len(labels) / (2 * np.maximum(1, np.bincount(labels, minlength=2)))
    steps = epochs * len(labels)
    for step, i in enumerate(np.concatenate([pick.permutation(len(labels)) for _ in range(epochs)]) if steps else []):
        buckets, share = examples[i]
        hidden = share @ vectors[buckets]
        logits = hidden @ output + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[i]] -= 1
        error *= np.float32(rate * (1 - step / steps) * weight[labels[i]])
        back = output @ error
        output -= hidden[:, None] * error
        bias -= error * np.float32(0.1)
        # Shares are small in long texts; scaled by their norm, every text moves its vectors alike.
        vectors[buckets] -= (share / max(float(share @ share), 1e-4) * np.float32(0.05))[:, None] * back
    return np.append(vectors @ (output[:, 1] - output[:, 0]), bias[1] - bias[0]).astype(np.float32)


def fit_quality_model(sample: DataFrame) -> np.ndarray:
    """Train in one task on a bounded sample (``text``, ``label``, ``share``); the model is 2**17 numbers."""

    def fit(batches):
        rows = pd.concat(list(batches) or [pd.DataFrame({"text": [], "label": []})]).sort_values(["doc_id", "text"])
        yield pd.DataFrame({"model": [train_embeddings(rows["text"], rows["label"].astype(int)).tobytes()]})

    models = sample.select("doc_id", "text", "label").coalesce(1).mapInPandas(fit, "model binary").collect()
    if not models:
        return np.zeros((1 << BUCKET_BITS) + 1, dtype=np.float32)
    return np.frombuffer(models[0]["model"], dtype=np.float32)


def score_quality(documents: DataFrame, model: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """Add ``score``, the probability of label 1 for the whole text, and ``predicted`` (1 from ``threshold`` on).

    Empty and null texts get the score of a text without features.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        odds, bias = shared.value[:-1], float(shared.value[-1])

        def logit(text: str | None) -> float:
            buckets = subword_buckets(text)
            return bias + (float(odds[buckets].mean(dtype=np.float64)) if len(buckets) else 0.0)

        return 1 / (1 + np.exp(-texts.map(logit).astype("float64").clip(-700, 700)))

    return (documents.withColumn("score", score("text"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
