"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Only whole documents carry labels.  Each sentence gets a probability from its words,
and a document is toxic if at least one sentence is (noisy-or).  Fitting the documents'
labels through that rule teaches the sentence model which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daycast.llm.tables import fold, table
from daycast.llm.words import ALPHANUMERIC, LOWER, SpanHashes, Words, slices, words_of

#: Labelled documents used to fit the model: clean and toxic ones at most.
SAMPLE_DOCUMENTS = (4000, 2000)
#: Most text of either kind that is sent to the driver, where the model is fitted.
SAMPLE_BYTES = 32 << 20
#: Hashed word features; a word counts only if it occurs in this many sampled documents.
FEATURES = 1 << 18
MIN_DOCUMENTS = 4
#: Bytes of the word beginnings that count as features, which catch inflected forms.
BEGINNINGS = (5, 7)
STEPS = 80
HELD_OUT = 0
_ENDS = bytes(b in b".!?\n" for b in range(256))


def _sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of each sentence, and the text it belongs to."""
    ended = np.append(0, np.cumsum(np.frombuffer(words.data.tobytes().translate(_ENDS), bool)))
    rows, place = words.rows(), ended[words.starts]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (place[1:] != place[:-1])
    first = np.flatnonzero(new)
    return first, rows[first]


def _features(words: Words) -> np.ndarray:
    """Hashed features of each word, one row for each kind: the word itself and its beginnings."""
    data = np.frombuffer(words.data.tobytes().translate(LOWER), np.uint8)
    span = SpanHashes(data.astype(np.uint64) + np.uint64(1))
    begun = [span(words.starts, np.minimum(words.starts + size, words.ends)) + np.uint64(size) for size in BEGINNINGS]
    return (np.stack([words.hashes, *begun]) % np.uint64(FEATURES)).astype(np.int64)


class SentenceModel:
    """Logistic sentence scores from hashed words and word beginnings, combined by noisy-or."""

    def __init__(self):
        self.weights, self.bias = np.zeros(FEATURES, np.float32), -4.0

    def sentence_scores(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        if not len(first):
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(np.add.reduceat(sum(self.weights[kind] for kind in features), first) + self.bias, -30, 30)))

    @staticmethod
    def combined(scores: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """1 - product of (1 - score) over each text's sentences; 0 for a text without any."""
        return -np.expm1(np.bincount(owner, np.log1p(-np.minimum(scores, 1 - 1e-12)), n))

    def fit(self, texts: pa.Array, labels: np.ndarray, steps: int = STEPS, rate: float = 0.3, decay: float = 1e-4) -> None:
        """Adam on the log likelihood of the documents' labels."""
        parts, begins, owners, read, done = [], [], [], 0, 0
        for batch in slices([pa.record_batch([texts], ["text"])], "text"):
            words = words_of(batch.column(0), ALPHANUMERIC, fold=True)
            first, owner = _sentences(words)
            parts.append(_features(words).astype(np.int32))
            begins.append(first + read)
            owners.append(owner + done)
            read, done = read + len(words.starts), done + batch.num_rows
        features, first, owner = np.concatenate(parts, axis=1), np.concatenate(begins), np.concatenate(owners)
        sizes = np.diff(np.append(first, features.shape[1]))
        text_of = np.repeat(owner, sizes)
        usual = np.zeros(FEATURES, bool)
        for kind in features:
            usual |= np.bincount(np.unique(text_of * FEATURES + kind) % FEATURES, minlength=FEATURES) >= MIN_DOCUMENTS
        m, v, mb, vb = np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 0.0
        for step in range(1, steps + 1):
            p = self.sentence_scores(features, first)
            whole = np.clip(self.combined(p, owner, len(labels)), 1e-6, 1 - 1e-9)
            pull = p * ((labels - whole) / whole)[owner] / len(labels)
            each = np.repeat(pull, sizes)
            g = sum(np.bincount(kind, each, FEATURES) for kind in features) * usual - decay * self.weights
            m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
            mb, vb = 0.9 * mb + 0.1 * pull.sum(), 0.99 * vb + 0.01 * pull.sum() ** 2
            a, b = 1 - 0.9**step, 1 - 0.99**step
            self.weights += (rate * (m / a) / (np.sqrt(v / b) + 1e-6)).astype(np.float32)
            self.bias += rate * (mb / a) / (np.sqrt(vb / b) + 1e-6)


def fit_sentences(
    docs: DataFrame, labels: DataFrame, documents: tuple[int, int] = SAMPLE_DOCUMENTS, sample_bytes: int = SAMPLE_BYTES
) -> SentenceModel:
    """Fit to texts of `docs` (doc_id, text) that `labels` (doc_id, toxic) mark as 0 or 1.

    Documents are drawn by a hash of their id, up to `documents` clean and toxic ones and, of either kind, up to
    `sample_bytes` of text.  Only the drawn texts leave the executors.  Rows without id, label or text teach nothing.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("draw")).filter("doc_id is not null")
    clean, toxic = (marked.filter(F.col("toxic") == kind).orderBy("draw", "doc_id").limit(documents[kind]) for kind in (0, 1))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).filter("text is not null")
    found = texts.join(F.broadcast(clean.union(toxic)), "doc_id")
    order = Window.partitionBy("toxic").orderBy("draw", "doc_id", F.xxhash64("text"))
    read = found.withColumn("read", F.sum(F.octet_length("text")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    sample = read.filter(F.col("read") <= sample_bytes).orderBy("toxic", "read").select("text", "toxic").toArrow().combine_chunks()
    model = SentenceModel()
    if sample.num_rows:
        model.fit(pa.concat_arrays(sample["text"].chunks), np.asarray(sample["toxic"]).astype(float))
    return model


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Score every row of `docs` by its text alone.

    Returns doc_id, score (0 to 1) and offending, the positions (from 0) of the
    sentences that score 0.5 or more.  Texts that are null or without words score 0.
    Repeated rows are all kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"), ALPHANUMERIC, fold=True)
            first, owner = _sentences(words)
            p = model.sentence_scores(_features(words), first)
            n = batch.num_rows
            counts = np.bincount(owner, minlength=n)
            place = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
            bad = p >= 0.5
            ends = np.append(0, np.cumsum(np.bincount(owner[bad], minlength=n))).astype(np.int32)
            offending = pa.ListArray.from_arrays(pa.array(ends), pa.array(place[bad].astype(np.int32)))
            score = np.clip(model.combined(p, owner, n), 0, 1)
            yield pa.record_batch([batch.column("doc_id"), pa.array(score), offending], ["doc_id", "score", "offending"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double, offending array<int>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold in five is held out of fitting."""
    docs = table(spark, folder, "documents")
    learned = table(spark, folder, "labels").filter(fold(F.col("doc_id"), 5) != HELD_OUT).select("doc_id", "toxic")
    scored = score_toxicity(docs, fit_sentences(docs, learned))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
