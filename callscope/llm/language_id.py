"""Language identification by averaged subword embeddings and a linear softmax.

Every run of two or three characters of a word (its edges count as characters) is hashed to an
embedding. A text is the average of its embeddings; a linear softmax turns that into language
probabilities. Embeddings and classifier are trained together by stochastic gradient descent on
a bounded sample. A held-back part of the sample calibrates the probabilities (temperature) and
the score below which a prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.text import map_batches
from callscope.sources.tables import read_table

UNKNOWN = "und"
#: Training texts per language, at most (expected number; the sample holds no more than twice as many).
SAMPLE_PER_LANGUAGE = 600
BUCKETS = 1 << 16
DIMENSIONS = 16
EPOCHS = 12
LEARNING_RATE = 0.5
#: Share of wrong predictions allowed among those that calibration accepts.
MAX_ERROR = 0.01
#: Characters handled at a time, so a very long text needs little memory.
SLICE = 1 << 20

_LETTERS = np.array([chr(c).isalpha() for c in range(0x110000)])


def subwords(text: str) -> np.ndarray:
    """Embedding numbers of the two- and three-character runs of a text's words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate([[0], np.where(_LETTERS[codes], codes, 0), [0]]).astype(np.uint32)
    letter = codes > 0
    first = codes * np.uint32(0x9E3779B1)
    two = (first[:-1] ^ codes[1:]) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ codes[2:]) * np.uint32(0xC2B2AE35)
    found = np.concatenate([two[letter[:-1] | letter[1:]], three[letter[1:-1]]])
    return (found >> np.uint32(16)).astype(np.int32)


def slices(text: str) -> list[str]:
    return [text[i : i + SLICE] for i in range(0, len(text), SLICE)]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    """``scores[b]`` is what embedding ``b`` adds to each language's (averaged) score."""

    languages: list[str]
    scores: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, text: str) -> np.ndarray | None:
        """Averaged scores of the languages; None for a text without letters."""
        total, n = np.zeros(len(self.languages)), 0
        for part in slices(text):
            found = subwords(part)
            total += self.scores[found].sum(0, dtype=np.float64)
            n += len(found)
        return total / n if n else None

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, calibrated probability, and whether the prediction is accepted."""
        found = self.logits(text or "")
        if found is None:
            return UNKNOWN, 0.0, False
        chances = _softmax(found / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] >= self.threshold)


def train(texts: list[str], labels: list[str], seed: int = 1) -> LanguageModel:
    """Fit on four fifths of the labelled texts and calibrate on the rest. The result is repeatable."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    examples = []
    for text, label in zip(texts, labels):
        found, counts = np.unique(np.concatenate([subwords(s) for s in slices(text)] or [[]]), return_counts=True)
        if len(found):
            examples.append((found.astype(np.int32), (counts / counts.sum()).astype(np.float32), languages.index(label)))
    order = rng.permutation(len(examples))
    held = len(order) // 5
    embeddings = rng.normal(0, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(order[held:]):
            found, share, label = examples[i]
            mean = share @ embeddings[found]
            gradient = _softmax(mean @ weights)
            gradient[label] -= 1
            back = weights @ gradient
            weights -= rate * np.outer(mean, gradient)
            embeddings[found] -= rate * len(found) * share[:, None] * back
    model = LanguageModel(languages, embeddings @ weights)
    if held:
        calibrate(model, [examples[i] for i in order[:held]])
    return model


def calibrate(model: LanguageModel, examples: list[tuple]) -> None:
    """Choose the temperature with the best likelihood and the lowest score that keeps errors rare."""
    logits = np.array([share @ model.scores[found] for found, share, _ in examples])
    labels = np.array([label for *_, label in examples])
    loss = lambda t: -np.log(_softmax(logits / t)[range(len(labels)), labels] + 1e-12).mean()
    model.temperature = min(np.geomspace(0.05, 20, 60).tolist(), key=loss)
    chances = _softmax(logits / model.temperature)
    best, right = chances.max(1), chances.argmax(1) == labels
    order = np.argsort(-best)
    errors = np.cumsum(~right[order]) / np.arange(1, len(order) + 1)
    allowed = np.flatnonzero(errors <= MAX_ERROR)
    model.threshold = float(best[order[allowed[-1]]]) if len(allowed) else 1.0


def training_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], list[str]]:
    """Texts and labels of about ``per_language`` documents of each language, picked by hash."""
    docs = docs.filter("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return [], []
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    rate = F.create_map(*(F.lit(x) for s, n in sizes.items() for x in (s, per_language / n)))
    rows = docs.filter(draw < rate[F.col("lang")]).select("text", "lang").limit(2 * per_language * len(sizes)).collect()
    rows.sort(key=lambda r: (r.lang, r.text))
    return [r.text for r in rows], [r.lang for r in rows]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: predicted language and score, learned from three quarters of the documents.

    A document is held out from learning if the CRC-32 of its id leaves remainder 2 by 4. Null
    texts and texts without letters get ``und`` with score 0. Without any label all do.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    texts, labels = training_sample(docs.filter(~held_out))
    model = train(texts, labels) if texts else None

    def convert(batch: pa.RecordBatch) -> list:
        found = [model.predict(t) if model else (UNKNOWN, 0.0, False) for t in batch.column("text").to_pylist()]
        return [batch.column("doc_id"), batch.column("held_out"), *(zip(*found) if found else [[]] * 3)]

    return map_batches(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text"),
        "doc_id long, held_out boolean, lang_pred string, score double, accepted boolean", convert,
    )
