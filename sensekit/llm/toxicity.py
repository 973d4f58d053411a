"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

Multiple-instance learning: a sentence is toxic with a probability from its words, and a document is toxic unless all
its sentences are clean (noisy-or). Only documents are labelled; the likelihood of their labels trains the sentence
model, which then points at the offending sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .batches import add_computed

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
CACHED_WORDS = 500_000


def word_features(word: str) -> list[str]:
    """The word and its beginnings; beginnings carry over to endings never seen with a label."""
    return [word, *[word[:n] + "-" for n in STEMS if len(word) >= n]]


@dataclass(frozen=True)
class SentenceModel:
    bias: float
    weights: dict[str, float]

    def scorer(self):
        """A function of a text: probability that it is toxic, and (start, end, probability) of suspect sentences."""
        known: dict[str, float] = {}
        weights, bias = self.weights, self.bias
        quiet = float(np.log1p(np.exp(bias)))

        def weigh(word: str) -> float:
            if len(known) > CACHED_WORDS:
                known.clear()
            known[word] = total = sum(weights.get(f, 0.0) for f in word_features(word))
            return total

        def score(text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
            doubt, suspects = 0.0, []  # doubt: -log of the probability that all sentences are clean
            for sentence in SENTENCE.finditer(text or ""):
                total = 0.0
                for word in WORD.findall(sentence[0].lower()):
                    w = known.get(word)
                    total += weigh(word) if w is None else w
                if total:
                    clean = float(np.logaddexp(0.0, bias + total))
                    if clean > 0.35:
                        suspects.append((*sentence.span(), 1 - float(np.exp(-clean))))
                    doubt += clean
                else:
                    doubt += quiet
            return 1 - float(np.exp(-doubt)), suspects

        return score


def train_sentences(texts: list[str], toxic: list[int], max_features: int = 20_000, steps: int = 300) -> SentenceModel:
    """Fit the sentence model to document labels by maximising their noisy-or likelihood.

    Features are the ``max_features`` words and stems most tied to either label, seen in three documents or more.
    Without texts of both labels the model knows no words and gives the share of toxic texts a score near 0 or 1.
    """
    y = np.asarray(toxic, dtype=float)
    if len(y) == 0 or y.min() == y.max():
        return SentenceModel(-12.0 if len(y) == 0 or y.max() == 0 else 12.0, {})
    seen = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, toxic):
        seen[label].update({f for w in set(WORD.findall(text.lower())) for f in word_features(w)})
    n1, n0 = y.sum(), len(y) - y.sum()
    tied = {f: abs(a / n1 - seen[0][f] / n0) / np.sqrt((a + seen[0][f]) / len(y)) for f, a in seen[1].items() if a + seen[0][f] >= 3}
    index = {f: i for i, f in enumerate(sorted(tied, key=lambda f: (-tied[f], f))[:max_features])}
    sentence_of, feature_of, doc_of, known = [], [], [], {}
    for d, text in enumerate(texts):
        for sentence in SENTENCE.findall(text.lower()) or [""]:
            for word in WORD.findall(sentence):
                if word not in known:
                    known[word] = [index[f] for f in word_features(word) if f in index]
                feature_of += known[word]
                sentence_of += [len(doc_of)] * len(known[word])
            doc_of.append(d)
    s, f, d = (np.asarray(x, dtype=np.int64) for x in (sentence_of, feature_of, doc_of))
    w, bias = np.zeros(len(index)), -6.0
    m, v = np.zeros(len(index) + 1), np.zeros(len(index) + 1)
    for step in range(1, steps + 1):  # Adam
        z = bias + np.bincount(s, w[f], len(d))
        clean = np.bincount(d, np.logaddexp(0, z), len(y))  # -log of the probability of a clean document
        pull = np.where(y == 1, -1 / np.expm1(np.clip(clean, 1e-9, 500)), 1.0)
        dz = pull[d] / (1 + np.exp(-z)) / len(y)
        grad = np.append(np.bincount(f, dz[s], len(w)) + 1e-5 * w + 3e-5 * np.sign(w), dz.sum())
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        move = 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w, bias = w - move[:-1], min(bias - move[-1], -6.0)
    return SentenceModel(float(bias), {x: float(w[i]) for x, i in index.items() if abs(w[i]) > 0.05})


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 4000) -> SentenceModel:
    """Train on at most ``max_documents`` labelled documents (doc_id, text and toxic), picked by a hash of their ids.

    The bound keeps the fit small whatever the corpus holds; rows without label or text are no use and left out.
    """
    chosen = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = docs.where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").orderBy("doc_id", "text").limit(max_documents).collect()
    return train_sentences([r.text for r in rows], [int(r.toxic) for r in rows])


def score_toxicity(docs: DataFrame, model: SentenceModel, text: str = "text") -> DataFrame:
    """``docs`` plus the struct ``toxicity``: score (0 to 1) and sentences (start, end in code points, score).

    Only the text is read. A null or empty text has no sentence and scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        score = shared.value.scorer()

        def one(body: str | None) -> tuple:
            total, suspects = score(body)
            return total, [{"start": a, "end": b, "score": p} for a, b, p in suspects]

        return one

    schema = "score double, sentences array<struct<start: int, end: int, score: double>>"
    return add_computed(docs.drop("toxicity"), "toxicity", schema, [text], setup)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of their id, whose labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, with the model fitted to labels of documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    score = F.col("toxicity.score")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"), F.col("toxicity.sentences").alias("sentences"),
    )
