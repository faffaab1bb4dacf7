"""Toxicity of documents and of their sentences, learnt from labels of whole documents.

A sentence's score is a logistic function of the summed weights of its words. A
document is toxic if any of its sentences is, so sentence scores are combined by
noisy-or, and the weights are fitted to the documents' labels through it. The
same weights then show which sentences gave a document its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.llm.shingles import batches_of_rows

SLOTS = 2**18
_SENTENCE = re.compile(r"[^.!?\n]+")
_MARKS = ".,;:!?\"'()[]{}<>*#$%&|-_/"


def _slots(word: str) -> tuple[int, ...]:
    """The weights a word uses: its own and that of its first four letters."""
    word = word.strip(_MARKS).lower()
    return tuple(_hash(part) for part in ((word, word[:4] + "*") if len(word) > 4 else (word,)) if part)


def _hash(part: str) -> int:
    value = 0xCBF29CE484222325
    for byte in part.encode(errors="replace"):
        value = (value ^ byte) * 0x100000001B3 % 2**64
    return (value ^ value >> 32) % SLOTS


class _Slots(dict):
    def __missing__(self, word: str) -> tuple[int, ...]:
        self[word] = found = _slots(word)
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights and the log-odds of a sentence without any."""

    weights: np.ndarray
    bias: float


def train(docs: DataFrame, labels: DataFrame, max_per_label: int = 2_000, steps: int = 150) -> ToxicityModel:
    """Fit the model to ``docs`` (doc_id, text) and their ``labels`` (doc_id, toxic 0 or 1).

    Of each label at most ``max_per_label`` documents are used, those with the
    lowest hashed id. Without documents of both labels every text scores 0.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    ranked = F.xxhash64("doc_id"), "doc_id"
    chosen = [known.where(F.col("toxic") == y).orderBy(*ranked).limit(max_per_label) for y in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("toxic", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = _Slots()
        for batch in batches_of_rows(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            sentences = [[[i for w in set(s.split()) for i in slots[w]] for s in _SENTENCE.findall(t)] for t in texts]
            yield pa.record_batch({"toxic": batch.column("toxic"), "sentences": pa.array(
                sentences, pa.list_(pa.list_(pa.int32())))})

    rows = sample.mapInArrow(features, "toxic int, sentences array<array<int>>").toArrow()
    label = rows["toxic"].to_numpy().astype(bool)
    if label.all() or not label.any():
        return ToxicityModel(np.zeros(SLOTS, np.float32), -100.0)
    docs_of = rows["sentences"].combine_chunks()
    return _fit(docs_of, label, steps)


def _fit(docs: pa.ListArray, label: np.ndarray, steps: int) -> ToxicityModel:
    doc_of = np.repeat(np.arange(len(docs)), docs.value_lengths().fill_null(0).to_numpy())
    sentences = docs.flatten()
    sentence_of = np.repeat(np.arange(len(sentences)), sentences.value_lengths().fill_null(0).to_numpy())
    slots = sentences.flatten().to_numpy()
    # A weight that only one document uses would learn that document by heart.
    found_in = np.bincount(np.unique(doc_of[sentence_of] * SLOTS + slots) % SLOTS, minlength=SLOTS)
    common = found_in[slots] > 1
    sentence_of, slots = sentence_of[common], slots[common]
    used, slots = np.unique(slots, return_inverse=True)
    weight, bias, speed = np.zeros(len(used)), -4.0, np.zeros(len(used) + 1)
    # Both labels count alike, however rare one of them is.
    share = np.where(label, 0.5 / label.sum(), 0.5 / (~label).sum())
    for _ in range(steps):
        odds = bias + np.bincount(sentence_of, weight[slots], len(sentences))
        clean = np.exp(-np.bincount(doc_of, np.logaddexp(0, odds), len(docs)))
        pull = share * np.where(label, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        by_sentence = pull[doc_of] / (1 + np.exp(-np.clip(odds, -50, 50)))
        weight_pull = np.bincount(slots, by_sentence[sentence_of], len(used)) + 1e-5 * weight
        speed = 0.9 * speed + np.append(weight_pull, by_sentence.sum())
        weight, bias = weight - 5 * speed[:-1], bias - speed[-1]
    weights = np.zeros(SLOTS, np.float32)
    weights[used] = weight
    return ToxicityModel(weights, float(bias))


class _Weights(dict):
    """The summed weight of each word, worked out once."""

    def __init__(self, weights: np.ndarray) -> None:
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        self[word] = found = float(sum(self.weights[i] for i in _slots(word)))
        return found


class _Judge:
    """Sentence log-odds and document scores under a model."""

    def __init__(self, model: ToxicityModel, most_words: int = 400_000) -> None:
        self.bias, self.known, self.most_words = model.bias, _Weights(model.weights), most_words

    def sentences(self, text: str | None) -> np.ndarray:
        if len(self.known) > self.most_words:
            self.known.clear()
        weight = self.known.__getitem__
        return np.array([self.bias + sum(map(weight, set(s.split()))) for s in _SENTENCE.findall(text or "")])

    @staticmethod
    def document(odds: np.ndarray) -> float:
        return float(-np.expm1(-np.logaddexp(0, odds).sum()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by its whole text.

    Returns doc_id, score (0 to 1), predicted (1 from ``threshold`` on) and, for
    those, offending: the sentences likelier toxic than not as (start, end,
    score) in code points. Null and empty texts score 0. Equal rows get equal
    results; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _Judge(shared.value)
        for batch in batches_of_rows(batches):
            scores, offending = [], []
            for value in batch.column("text"):
                text = value.as_py()
                odds = judge.sentences(text)
                scores.append(judge.document(odds))
                offending.append([] if scores[-1] < threshold else [
                    {"start": m.start(), "end": m.end(), "score": float(1 / (1 + np.exp(-o)))}
                    for m, o in zip(_SENTENCE.finditer(text), odds, strict=True) if o > 0])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64()),
                "predicted": pa.array([int(s >= threshold) for s in scores], pa.int32()),
                "offending": pa.array(offending, spans)})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, score double, predicted int, offending array<struct<start:int,end:int,score:double>>")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``.

    Null and empty texts score 0 and stay. Equal rows stay or go together; an
    empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _Judge(shared.value)
        for batch in batches_of_rows(batches):
            texts = batch.column(at)
            yield batch.filter(pa.array([judge.document(judge.sentences(t.as_py())) < threshold for t in texts]))

    return docs.mapInArrow(run, docs.schema)
