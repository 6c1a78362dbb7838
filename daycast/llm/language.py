"""Language identification with a bidirectional gated recurrent network over bytes.

Texts are read as UTF-8 bytes in blocks of `BLOCK`.  One network reads each block
forwards, another backwards, and their joint state labels every byte with a language;
a document's language is the one with the highest mean probability over its
letters.  The network is trained in numpy by backpropagation through time on a bounded
sample of labelled documents and then reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daycast.llm.tables import fold, table
from daycast.llm.words import slices, text_bytes

UNKNOWN = "und"
#: Bytes read as one sequence.
BLOCK = 64
#: State size of either direction.
STATE = 6
#: Training documents per language, and passages taken from anywhere in each.
SAMPLE_DOCUMENTS = 300
SAMPLE_PASSAGES = 4
STEPS = 200
_BATCH = 256
_LETTERS = bytes(b >= 0x80 or chr(b).isalpha() for b in range(256))
#: Blocks read at once; keeps the state in the processor's cache.
_AT_ONCE = 4096


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), in place: a bounded activation several times cheaper than tanh."""
    below = np.abs(x)
    below += 1
    x /= below
    return x


def _gate(x: np.ndarray) -> np.ndarray:
    """The same curve between 0 and 1, in place."""
    _squash(x)
    x *= 0.5
    x += 0.5
    return x


def _slope(y: np.ndarray) -> np.ndarray:
    """Derivative of _squash where its value is y."""
    return (1 - np.abs(y)) ** 2


class ByteReader:
    """Gated recurrent units in both directions and a softmax over languages at every byte."""

    def __init__(self, languages: list[str], state: int = STATE, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.languages, self.state = languages, state
        self.weights = {
            "in": draw(2, 3 * state, 256, scale=0.3),
            "again": draw(2, 3 * state, state, scale=state**-0.5),
            "out": draw(len(languages), 2 * state, scale=0.3),
            "bias": np.zeros((len(languages), 1), np.float32),
        }

    def _states(self, blocks: np.ndarray, way: int, trace: list | None = None) -> np.ndarray:
        """States (length, state, blocks) after each byte of blocks (length, blocks); way 1 reads backwards."""
        n, k = self.state, blocks.shape[1]
        into, again = self.weights["in"][way], self.weights["again"][way]
        out = np.empty((len(blocks), n, k), np.float32)
        h = np.zeros((n, k), np.float32)
        indices = blocks.astype(np.intp)
        for t in range(len(blocks))[:: -1 if way else 1]:
            x, own = np.take(into, indices[t], axis=1, mode="clip"), again @ h
            gates, new = x[: 2 * n], x[2 * n :]
            gates += own[: 2 * n]
            _gate(gates)
            new += gates[n:] * own[2 * n :]
            _squash(new)
            if trace is not None:
                trace.append((t, h, gates, new, own[2 * n :]))
            h = new + gates[:n] * (h - new)
            out[t] = h
        return out

    def probabilities(self, blocks: np.ndarray, traces: tuple[list, list] | tuple[None, None] = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities (length, languages, blocks) of every byte, and the joint states."""
        states = np.concatenate([self._states(blocks, way, traces[way]) for way in (0, 1)], axis=1)
        p = self.weights["out"] @ states
        p += self.weights["bias"]
        p -= p.max(axis=1, keepdims=True)
        np.exp(p, out=p)
        p /= p.sum(axis=1, keepdims=True)
        return p, states

    def gradients(self, blocks: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Loss and its gradients, by backpropagation through time; `weight` (length, blocks) weighs the bytes."""
        n, traces = self.state, ([], [])
        p, states = self.probabilities(blocks, traces)
        each = np.arange(blocks.shape[1])
        loss = -float((np.log(p[:, labels, each] + 1e-12) * weight).sum())
        p[:, labels, each] -= 1
        p *= weight[:, None]
        back = self.weights["out"].T @ p
        grads = {k: np.zeros_like(v) for k, v in self.weights.items()}
        grads["out"] = np.einsum("tkb,tsb->ks", p, states, optimize=True)
        grads["bias"] = p.sum(axis=(0, 2))[:, None]
        for way in (0, 1):
            again, carry = self.weights["again"][way], 0.0
            entering = np.empty((len(blocks), 3 * n, blocks.shape[1]), np.float32)
            for t, before, gates, new, own in reversed(traces[way]):
                keep, reset = gates[:n], gates[n:]
                d = back[t, way * n : way * n + n] + carry
                d_new = d * (1 - keep) * _slope(new)
                d_gates = np.concatenate([d * (before - new), d_new * own]) * 0.5 * _slope(2 * gates - 1)
                entering[t] = np.concatenate([d_gates, d_new])
                inner = np.concatenate([d_gates, d_new * reset])
                grads["again"][way] += inner @ before.T
                carry = d * keep + again.T @ inner
            flat = blocks.ravel()
            for row in range(3 * n):
                grads["in"][way, row] = np.bincount(flat, entering[:, row].ravel(), 256)
        return loss, grads

    def train(self, blocks: np.ndarray, labels: np.ndarray, steps: int = STEPS, rate: float = 0.02, seed: int = 0) -> None:
        """Fit blocks (length, n) to their labels with Adam; languages are drawn equally often."""
        rng = np.random.default_rng(seed)
        letters = np.frombuffer(blocks.tobytes().translate(_LETTERS), bool).reshape(blocks.shape)
        share = 1.0 / np.bincount(labels, minlength=len(self.languages))[labels]
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = rng.choice(len(labels), min(_BATCH, len(labels)), p=share / share.sum())
            weight = letters[:, pick].astype(np.float32)
            _, grads = self.gradients(blocks[:, pick], labels[pick], weight / max(1.0, weight.sum()))
            for k, g in grads.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] -= (rate * (1 - step / steps) + 1e-3) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)

    def read(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean language probabilities over the letters of each text (texts, languages)."""
        sizes = np.diff(offsets)
        blocks = -(-sizes // BLOCK)
        owner = np.repeat(np.arange(len(sizes)), blocks)
        begin = offsets[owner] + BLOCK * (np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        sums = np.zeros((len(sizes), len(self.languages)))
        padded = np.append(data, np.zeros(BLOCK, np.uint8))
        for at in range(0, len(owner), _AT_ONCE):
            b, o = begin[at : at + _AT_ONCE], owner[at : at + _AT_ONCE]
            where = b + np.arange(BLOCK)[:, None]
            part = np.where(where < offsets[o + 1], padded[where], 0).astype(np.uint8)
            letters = np.frombuffer(part.tobytes().translate(_LETTERS), bool).reshape(part.shape)
            p, _ = self.probabilities(part)
            np.add.at(sums, o, (p * letters[:, None]).sum(axis=0).T)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def train_reader(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, passages: int = SAMPLE_PASSAGES, steps: int = STEPS) -> ByteReader | None:
    """Train on (doc_id, text, lang) rows: `documents` of each language, drawn by id hash.

    Rows without text or language are left out; no rows give None.
    """
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), F.xxhash64("text"))
    rows = labelled.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")).filter("lang is not null and length(text) > 0")
    rows = rows.withColumn("_n", F.row_number().over(drawn)).filter(F.col("_n") <= documents)
    place = lambda i: 1 + F.pmod(F.xxhash64("doc_id", F.lit(i)), F.greatest(F.lit(1), F.length("text") - BLOCK + 1))
    rows = rows.select("lang", F.explode(F.array(*(F.substring("text", place(i), BLOCK) for i in range(passages)))).alias("passage"))
    sample = sorted((r.lang, r.passage.encode()[:BLOCK].ljust(BLOCK, b"\0")) for r in rows.collect())
    if not sample:
        return None
    languages = sorted({lang for lang, _ in sample})
    reader = ByteReader(languages)
    blocks = np.frombuffer(b"".join(x for _, x in sample), np.uint8).reshape(-1, BLOCK).T
    reader.train(np.ascontiguousarray(blocks), np.array([languages.index(lang) for lang, _ in sample]), steps)
    return reader


def identify(docs: DataFrame, reader: ByteReader | None) -> DataFrame:
    """Add lang_pred and score (its mean probability, 0 to 1) to every document.

    All columns and rows stay; columns of those two names are replaced.  A text that is null,
    empty or without any letter gets `und` with score 0, and so does every text if there is no reader.
    Equal texts get equal results, whatever their other columns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 19):
            data, offsets = text_bytes(batch.column("text"))
            found, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            if reader:
                p = reader.read(data, offsets)
                letters = np.append(0, np.cumsum(np.frombuffer(data.tobytes().translate(_ASCII_LETTERS), bool)))
                known = letters[offsets[1:]] > letters[offsets[:-1]]
                for i in np.flatnonzero(~known & (np.diff(offsets) > 0)):
                    known[i] = any(map(str.isalpha, batch.column("text")[i].as_py()))
                best = p.argmax(axis=1)
                found[known] = np.array(reader.languages, object)[best[known]]
                score[known] = p[np.arange(len(p)), best][known]
            yield pa.record_batch([batch.column("row"), batch.column("text"), pa.array(found, pa.string()), pa.array(np.clip(score, 0, 1))], ["row", "text", "lang_pred", "score"])

    results = ["lang_pred", "score"]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *(docs[c] for c in docs.columns if c not in ("text", *results))).alias("row"), F.col("text").cast("string"))
    read = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string, lang_pred string, score double")
    return read.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in results), *results)


_ASCII_LETTERS = bytes(b < 0x80 and chr(b).isalpha() for b in range(256))
HELD_OUT = 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one fold in four is held out of training."""
    docs = table(spark, folder, "documents").withColumn("held_out", fold(F.col("doc_id"), 4) == HELD_OUT)
    reader = train_reader(docs.filter(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), reader).select("doc_id", "held_out", "lang_pred", "score")
