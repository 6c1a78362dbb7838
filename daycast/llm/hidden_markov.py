"""A hidden Markov language model that scores whole texts.

Hidden states emit word classes (a word's ending, hashed), and a class emits its words by
their counts.  Class and transition probabilities come from Baum-Welch: every
partition of the training texts adds up its expected counts, and Spark sums them.  Word
counts cover the whole training corpus and never leave Spark: a bounded table of frequent
words travels to the tasks, all other words meet their counts in a join.  A text's
likelihood is exact, by the scaled forward recursion over all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.llm.tables import fold, stored, table
from daycast.llm.words import LOWER, NOT_WHITE, Words, mixed, slices, words_of

STATES = 6
#: Word classes; class 0 is the end of a text.
CLASSES = 2048
#: Words whose counts every task holds.
FREQUENT = 1 << 16
#: Words read as one sequence in training.
SEGMENT = 64
#: Texts, and rounds over them, that give the first guess; then rounds over all texts.
FIRST_TEXTS = 1000
FIRST_ROUNDS = 30
ROUNDS = 2
HELD_OUT = 1
_END = np.uint64(0x5EED0FE11D)


def _classes(words: Words) -> np.ndarray:
    """Class of each word, from its last three bytes with A-Z as a-z."""
    data = np.frombuffer(words.data.tobytes().translate(LOWER), np.uint8).astype(np.uint64)
    size, key = words.ends - words.starts, np.zeros(len(words.starts), np.uint64)
    for back in (1, 2, 3):
        key = key << np.uint64(8) | np.where(size >= back, data[np.maximum(words.ends - back, 0)], 0).astype(np.uint64)
    return (1 + mixed(key) % np.uint64(CLASSES - 1)).astype(np.int64)


def _with_ends(words: Words, values: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Values of all tokens, with one end after each text's words, and the texts' offsets."""
    return np.insert(values, words.first[1:], end), words.first + np.arange(len(words.first))


class ClassChain:
    """Hidden Markov chain over word classes: start, move (from, to) and emit (state, class)."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.start = np.full(STATES, 1 / STATES)
        self.move = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
        self.emit = rng.gamma(1.0, size=(STATES, CLASSES)) + 0.5
        self.emit /= self.emit.sum(axis=1, keepdims=True)

    def expected(self, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Expected counts of the texts' states and moves, one row for each state.

        Columns: CLASSES emissions, STATES moves, one start.  Texts are read in segments.
        """
        sizes = np.diff(offsets)
        parts = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(sizes)), parts)
        begin = offsets[owner] + SEGMENT * (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts))
        length = np.minimum(SEGMENT, offsets[owner + 1] - begin)
        order = np.argsort(-length, kind="stable")
        begin, length = begin[order], length[order]
        live = np.searchsorted(-length, -np.arange(SEGMENT), "left")
        out = np.zeros((STATES, CLASSES + STATES + 1))
        emit, move = self.emit.astype(np.float32), self.move.astype(np.float32)
        ahead, scale, seen = [], [], []
        for t in range(SEGMENT):
            n = live[t]
            if not n:
                break
            seen.append(classes[begin[:n] + t])
            a = (move.T @ ahead[-1][:, :n] if t else self.start[:, None].astype(np.float32)) * np.take(emit, seen[t], axis=1)
            scale.append(a.sum(axis=0))
            ahead.append(a / scale[t])
        behind = np.ones((STATES, 0), np.float32)
        for t in range(len(ahead))[::-1]:
            n = live[t]
            b = np.ones((STATES, n), np.float32)
            if behind.shape[1]:
                k = behind.shape[1]
                onward = np.take(emit, seen[t + 1], axis=1) * behind / scale[t + 1]
                out[:, CLASSES:-1] += move * (ahead[t][:, :k] @ onward.T)
                b[:, :k] = move @ onward
            share = ahead[t] * b
            for s in range(STATES):
                out[s, :CLASSES] += np.bincount(seen[t], share[s], CLASSES)
            behind = b
        out[:, -1] = share.sum(axis=1) if len(ahead) else 0
        return out

    def update(self, counts: np.ndarray) -> None:
        """New probabilities from expected counts, a little smoothed so that none is zero."""
        emit, move, start = counts[:, :CLASSES] + 0.01, counts[:, CLASSES:-1] + 0.01, counts[:, -1] + 0.01
        self.emit, self.move, self.start = emit / emit.sum(axis=1, keepdims=True), move / move.sum(axis=1, keepdims=True), start / start.sum()

    def log10_likelihood(self, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Exact log10 probability of each text's class sequence, by the scaled forward recursion."""
        length = np.diff(offsets)
        order = np.argsort(-length, kind="stable")
        begin, down = offsets[:-1][order], -length[order]
        total, a = np.zeros(len(order)), np.repeat(self.start[:, None], len(order), axis=1)
        for t in range(int(length.max(initial=0))):
            n = int(np.searchsorted(down, -t, "left"))
            a = (self.move.T @ a[:, :n] if t else a) * np.take(self.emit, classes[begin[:n] + t], axis=1)
            scale = a.sum(axis=0)
            a /= scale
            total[:n] += np.log10(scale)
        out = np.empty(len(order))
        out[order] = total
        return out


def word_counts(docs: DataFrame) -> DataFrame:
    """Count of every token (word hash and class) in all texts, ends included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            words = words_of(batch.column("text"), NOT_WHITE, fold=True)
            found, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
            found, kind, n = np.append(found, _END), np.append(_classes(words)[at], 0), np.append(n, batch.num_rows)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(kind.astype(np.int32)), pa.array(n)], ["word", "class", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "word long, class int, n long").groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n"))


def train_chain(docs: DataFrame, first_texts: int = FIRST_TEXTS, first_rounds: int = FIRST_ROUNDS, rounds: int = ROUNDS) -> ClassChain:
    """Baum-Welch over all texts, from a first guess made on a bounded number of them."""
    chain = ClassChain()
    texts = docs.select(F.col("text").cast("string"))
    few = texts.filter("text is not null").orderBy(F.xxhash64("text")).limit(first_texts).toArrow().combine_chunks()
    if few.num_rows:
        words = words_of(pa.concat_arrays(few["text"].chunks), NOT_WHITE, fold=True)
        sequence = _with_ends(words, _classes(words), 0)
        for _ in range(first_rounds):
            chain.update(chain.expected(*sequence))
    for _ in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], chain: ClassChain = chain) -> Iterator[pa.RecordBatch]:
            total = np.zeros((STATES, CLASSES + STATES + 1))
            for batch in slices(batches, "text", 1 << 20):
                words = words_of(batch.column("text"), NOT_WHITE, fold=True)
                total += chain.expected(*_with_ends(words, _classes(words), 0))
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array(at.astype(np.int32)), pa.array(total.ravel()[at])], ["cell", "value"])

        sums = texts.mapInArrow(run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        counts = np.zeros(STATES * (CLASSES + STATES + 1))
        counts[np.asarray(sums["cell"])] = np.asarray(sums["value"])
        chain.update(counts.reshape(STATES, -1))
    return chain


def score_texts(docs: DataFrame, counts: DataFrame, chain: ClassChain) -> DataFrame:
    """Score every row of `docs` under word counts and a chain learned elsewhere.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (add-half unigram) and score, both
    log10 probabilities.  A word never counted takes its class's share of one unseen word.
    Null texts are empty: one end token.  Without any training text every token is unseen.
    """
    size, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    by_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    room = np.full(CLASSES, 0.5)
    for r in by_class:
        room[r["class"]] = r.n + 0.5 * (r.words + 1)
    room = np.log10(room)
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "n").toArrow()
    order = np.argsort(np.asarray(top["word"]))
    known, often = np.asarray(top["word"])[order], np.append(np.asarray(top["n"])[order], 0)
    names = ["row", "doc_id", "word", "n_tokens", "n_known", "words", "chain"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 21):
            words = words_of(batch.column("text"), NOT_WHITE, fold=True)
            classes, offsets = _with_ends(words, _classes(words), 0)
            tokens, _ = _with_ends(words, words.hashes, _END)
            tokens, rows = tokens.view(np.int64), np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            at = np.searchsorted(known, tokens)
            common = np.append(known, 0)[at] == tokens
            common &= at < len(known)
            sums = lambda x, pick=slice(None): np.bincount(rows[pick], x, batch.num_rows).astype(float)
            chained = chain.log10_likelihood(classes, offsets) - sums(room[classes])
            seen = sums(np.log10(often[at[common]] + 0.5), common)
            # A row for each text; its word is a hash of the row, which no count has, to spread the rows evenly.
            spread = mixed(np.asarray(batch.column("row")).astype(np.uint64) + np.uint64(1)).view(np.int64)
            yield pa.record_batch([batch.column("row"), batch.column("doc_id"), pa.array(spread), pa.array(np.diff(offsets)), pa.array(np.bincount(rows[common], minlength=batch.num_rows)), pa.array(seen), pa.array(chained)], names)
            rare = ~common
            n, owner = int(rare.sum()), pa.array(rows[rare])
            yield pa.record_batch([batch.column("row").take(owner), pa.nulls(n, pa.int64()), pa.array(tokens[rare]), *(pa.nulls(n, t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64()))], names)

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = texts.mapInArrow(run, "row long, doc_id long, word long, n_tokens long, n_known long, words double, chain double")
    met = parts.join(counts.select("word", "n"), "word", "left")
    rare = F.col("n_tokens").isNull()
    scored = met.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        F.sum(F.when(rare, F.col("n").isNotNull().cast("long")).otherwise(F.col("n_known"))).alias("n_known"),
        F.sum(F.when(rare, F.log10(F.coalesce("n", F.lit(0)) + 0.5)).otherwise(F.col("words"))).alias("words"),
        F.max("chain").alias("chain"),
    )
    base = F.col("words") - F.col("n_tokens") * F.log10(F.lit(total + 0.5 * (size + 1)))
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("words") + F.col("chain")).alias("score"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; one fold in five is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    training = docs.filter(fold(F.col("doc_id"), 5) != HELD_OUT)
    counts = stored(word_counts(training), "word-counts")
    scored = score_texts(docs, counts, train_chain(training))
    return scored.withColumn("held_out", fold(F.col("doc_id"), 5) == HELD_OUT).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
