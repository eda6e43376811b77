"""Toxicity by nearest labelled examples: exact TF-IDF cosine over a block-max inverted index.

The terms are words and word beginnings that tell the labels apart in a bounded
sample of examples; their document frequencies are counted over the whole
corpus. The examples' postings are kept in blocks with the highest weight of
each, so most blocks are passed over without missing a nearest example. Near
examples vote, closer ones more, and the votes are weighed back to the share
that each label has among all labelled documents.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.text_hash import (LETTERS, mix, prefix_sums, shingles, span_hashes, windows, word_hashes,
                                      word_spans)

BEGINNING_BYTES = (5, 6, 7, 8)
_BLOCK = 64


def terms_of(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased words of a text and of the beginnings of longer words, repeats kept."""
    found = []
    for part in windows((text or "").lower().encode("utf-8", "surrogatepass")):
        codes = np.frombuffer(part, dtype=np.uint8)
        starts, ends = word_spans(codes, LETTERS)
        sums = prefix_sums(codes)
        found.append(span_hashes(sums, starts, ends))
        for n in BEGINNING_BYTES:
            longer = starts[ends - starts > n]
            found.append(span_hashes(sums, longer, longer + n) + np.uint64(n))
    return np.concatenate(found)


class Vocabulary:
    """Chosen terms with a small filter in front, since most terms of a text are not among them."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms)
        self.filter = np.zeros(1 << 18, dtype=bool)
        self.filter[terms >> np.uint64(46)] = True

    def count(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the terms that a text has, and how often."""
        found = terms_of(text)
        found = found[self.filter[found >> np.uint64(46)]]
        at = np.searchsorted(self.terms, found)
        at = at[at < len(self.terms)][self.terms[at[at < len(self.terms)]] == found[at < len(self.terms)]]
        return np.unique(at, return_counts=True)


def choose_terms(texts, labels, max_terms: int = 4096, min_score: float = 20.0, min_lift: float = 4.0) -> np.ndarray:
    """Terms that go with label 1: the highest chi-squared values from ``min_score`` on.

    A term must be in at least three examples and half a per cent of those with
    label 1, and ``min_lift`` times as common there as in the others.
    """
    labels = np.asarray(labels)
    present = [np.unique(terms_of(text)) for text in texts]
    owner = np.repeat(labels, [len(p) for p in present])
    terms, at = np.unique(np.concatenate(present), return_inverse=True)
    n, n1 = len(labels), max(1, int(labels.sum()))
    both, with_one = np.bincount(at), np.bincount(at, weights=owner)
    expected = both * n1 / n
    score = (with_one - expected) ** 2 / np.maximum(expected * (1 - both / n) * (1 - n1 / n), 1e-9)
    lifted = with_one / n1 >= min_lift * (both - with_one) / max(1, n - n1)
    best = np.argsort(-score * lifted, kind="stable")[:max_terms]
    return terms[best[lifted[best] & (score[best] >= min_score) & (both[best] >= max(3, n1 / 200))]]


def without_copies(rows: pd.DataFrame, similarity: float = 0.8) -> pd.DataFrame:
    """Leave out examples that are near copies of an earlier one, so that a copied text does not lend its words weight.

    Copies share ``similarity`` of their 5-word shingles or more. Eight min-hashes
    name the earlier examples to compare with. Texts without words are copies of each other.
    """
    kept, fresh = defaultdict(list), []
    for text in rows["text"]:
        found = shingles(word_hashes(text), 5)
        marks = [(i, int(mix(found + np.uint64(i)).min())) for i in range(8)] if len(found) else [None]
        earlier = {id(other): other for mark in marks for other in kept[mark]}.values()
        fresh.append(not any(_similarity(found, other) >= similarity for other in earlier))
        if fresh[-1]:
            for mark in marks:
                kept[mark].append(found)
    return rows[np.array(fresh, dtype=bool)].reset_index(drop=True)


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class BlockMaxIndex:
    """Inverted index of example vectors: posting lists in blocks of examples, with every block's highest weight."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        self.n_blocks = -(-max(1, len(vectors)) // _BLOCK)
        terms = np.concatenate([np.zeros(0, np.int64), *(t for t, _ in vectors)])
        examples = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        order = np.lexsort((examples, terms))
        self.examples = examples[order]
        self.weights = np.concatenate([np.zeros(0), *(w for _, w in vectors)])[order]
        part = terms[order] * self.n_blocks + self.examples // _BLOCK
        parts, self.start = np.unique(part, return_index=True)
        self.length = np.diff(np.append(self.start, len(part)))
        self.block = parts % self.n_blocks
        self.highest = np.maximum.reduceat(self.weights, self.start) if len(parts) else np.zeros(0)
        self.first = np.searchsorted(parts, np.arange(n_terms + 1) * self.n_blocks)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples with the highest cosine above 0, exact, ties by position."""
        counts = self.first[terms + 1] - self.first[terms]
        parts, factor = _ranges(self.first[terms], counts), np.repeat(weights, counts)
        bounds = np.bincount(self.block[parts], factor * self.highest[parts], minlength=self.n_blocks)
        order = np.argsort(-bounds, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        rank = rank[self.block[parts]]
        examples, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        at, step = 0, 4
        while at < len(order) and bounds[order[at]] > 0 and (len(scores) < k or bounds[order[at]] >= scores[-1] - 1e-9):
            now = (rank >= at) & (rank < at + step)
            postings = _ranges(self.start[parts[now]], self.length[parts[now]])
            found, place = np.unique(self.examples[postings], return_inverse=True)
            gained = np.bincount(place, np.repeat(factor[now], self.length[parts[now]]) * self.weights[postings])
            examples, scores = np.append(examples, found), np.append(scores, gained)
            best = np.lexsort((examples, -scores))[:k]
            examples, scores = examples[best], scores[best]
            at, step = at + step, step * 2
        return examples, scores


class ToxicityModel:
    """Everything needed to score a text; bounded by the size of the sample and the number of terms."""

    def __init__(self, rows: pd.DataFrame, vocabulary: Vocabulary, frequencies: np.ndarray, total: int):
        self.vocabulary = vocabulary
        self.idf = np.log((total + 1) / (frequencies + 1)) + 1
        self.ids, self.labels = rows["doc_id"].to_numpy(), rows["label"].to_numpy()
        sampled = np.bincount(self.labels, minlength=2) / max(1, len(rows))
        self.votes = (rows["share"] / np.maximum(sampled[self.labels], 1e-9)).to_numpy(float)
        vectors = [self.vector(*vocabulary.count(text)) for text in rows["text"]]
        self.index = BlockMaxIndex(vectors, len(vocabulary.terms))
        bare = np.array([not len(terms) for terms, _ in vectors], dtype=bool)
        self.prior = float((self.votes * self.labels).sum() / max(self.votes.sum(), 1e-9))
        self.bare = float((self.votes * self.labels)[bare].sum() / max(self.votes[bare].sum(), 1e-9))

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return terms, weights / max(float(np.sqrt(weights @ weights)), 1e-12)

    def score(self, text: str | None, k: int) -> tuple[float, list[int]]:
        """Probability of label 1 and the nearest examples' ids, nearest first."""
        terms, weights = self.vector(*self.vocabulary.count(text))
        if not len(terms):
            return self.bare, []
        near, cosine = self.index.nearest(terms, weights, k)
        votes = self.votes[near] / (1.05 - np.minimum(cosine, 1))
        return (float((votes @ self.labels[near] + 0.2 * self.prior) / (votes.sum() + 0.2)), self.ids[near].tolist())


def fit_toxicity_model(documents: DataFrame, sample: DataFrame, max_terms: int = 4096) -> ToxicityModel:
    """Build the index from a bounded sample (see ``labelled_sample``), with term frequencies of all documents."""
    rows = without_copies(sample.toPandas().sort_values(["doc_id", "text"], na_position="first", ignore_index=True))
    terms = choose_terms(rows["text"], rows["label"], max_terms) if len(rows) else np.zeros(0, dtype=np.uint64)
    vocabulary = Vocabulary(terms)
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        total, found = 0, np.zeros(len(shared.value.terms), dtype=np.int64)
        for batch in batches:
            total += len(batch)
            for text in batch["text"]:
                found[shared.value.count(text)[0]] += 1
        yield pd.DataFrame({"term": np.arange(-1, len(found)), "documents": np.append(total, found)})

    counted = documents.select("text").mapInPandas(count, "term int, documents long").groupBy("term").sum("documents")
    frequencies = np.zeros(len(terms) + 1, dtype=np.int64)
    for term, n in counted.collect():
        frequencies[term + 1] = n
    return ToxicityModel(rows, vocabulary, frequencies[1:], int(frequencies[0]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, k: int = 15, threshold: float = 0.3) -> DataFrame:
    """Add ``score``, ``predicted`` (1 from ``threshold`` on) and ``evidence``, the ids of the nearest examples.

    A text without any of the model's terms, an empty or null one among them,
    gets the share of label 1 among such examples.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, evidence array<long>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.score(text, k) for text in texts], columns=["score", "evidence"])

    return (documents.withColumn("_judged", judge("text"))
            .withColumns({"score": F.col("_judged.score"), "evidence": F.col("_judged.evidence")}).drop("_judged")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
