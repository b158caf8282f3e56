"""Toxicity from subword-bag embeddings and a linear softmax.

A word is the mean of the vectors of its character n-grams, a passage of a few
words the mean of its words, and one linear layer with a softmax turns it into
the probability of each label.  Vectors and layer are trained together.  A
misspelt word that training never saw shares most n-grams with the known one, and
so its vector.  A text is as toxic as its worst passage: a short insult in a long
text isn't averaged away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.tables import read_table, sliced, text_bytes, with_columns

BUCKETS = 1 << 16  # n-grams share vectors by hash
PASSAGE = 4  # words
MOST_WORDS = 200_000  # words whose scores a task remembers
WORD_BYTES = 32  # a longer run without white space is read in parts of this size


def ngrams(word: bytes) -> list[int]:
    """The buckets of a word's n-grams of 3 to 5 bytes, with marks at both ends, in lower case and without outer punctuation."""
    word = b"<" + word.lower().strip(b".,;:!?\"'()[]{}*#$%&") + b">"
    return [crc32(word[i : i + n]) % BUCKETS for n in (3, 4, 5) for i in range(max(1, len(word) - n + 1))]


def split_words(text: bytes) -> list[bytes]:
    """The words of a text; a word repeated at once counts once, or it would fill a passage alone."""
    words = text.split()
    if any(len(w) > WORD_BYTES for w in words):
        words = [w[i : i + WORD_BYTES] for w in words for i in range(0, len(w), WORD_BYTES)]
    return [w for w, last in zip(words, [b"", *words]) if w != last]


def passage_means(values: np.ndarray, size: int = PASSAGE) -> np.ndarray:
    """Means over every run of ``size`` values, or of all if there are fewer."""
    sums = np.concatenate((np.zeros_like(values[:1]), np.cumsum(values, axis=0)))
    size = min(size, len(values))
    return (sums[size:] - sums[:-size]) / size


@dataclass
class Model:
    """``vectors``: of the n-gram buckets; ``layer`` and ``bias``: of the softmax over (clean, toxic)."""

    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def bucket_scores(self) -> np.ndarray:
        """What each n-gram adds to the log odds of toxic: everything before the softmax is linear."""
        return self.vectors @ (self.layer[:, 1] - self.layer[:, 0])

    def odds(self) -> float:
        return float(self.bias[1] - self.bias[0])


class WordScores(dict):
    """Log odds that each word adds, remembered."""

    def __init__(self, model: Model) -> None:
        super().__init__()
        self.buckets = model.bucket_scores().tolist()
        self.odds = model.odds()

    def __missing__(self, word: bytes) -> float:
        found = [self.buckets[g] for g in ngrams(word)]
        self[word] = score = sum(found) / len(found)
        return score

    def score(self, text: bytes) -> float:
        """The probability that a text is toxic: that of its worst passage."""
        if len(self) > MOST_WORDS:
            self.clear()
        words = split_words(text)
        if not words:
            return 0.0
        values = np.fromiter(map(self.__getitem__, words), np.float64, len(words))
        worst = passage_means(values).max() + self.odds
        return float(1 / (1 + np.exp(-np.clip(worst, -50, 50))))


def train(texts: list[bytes], labels: list[int], size: int = 8, epochs: int = 20, rate: float = 0.02, decay: float = 1e-4, seed: int = 1) -> Model:
    """Fit vectors and softmax layer together by Adam on the worst passage of each text.

    Which passage that is follows from the model itself, and is found anew in each epoch.
    """
    rng = np.random.default_rng(seed)
    vocabulary: dict[bytes, int] = {}
    docs = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in split_words(t)], np.int64) for t in texts]
    y = np.array(labels, np.float64)
    grams = [np.array(ngrams(w), np.int64) for w in vocabulary]
    starts = np.cumsum([0, *(len(g) for g in grams)])
    flat = np.concatenate(grams) if grams else np.zeros(0, np.int64)
    model = Model(rng.normal(0, 0.1, (BUCKETS, size)), rng.normal(0, 1, (size, 2)), np.zeros(2))
    params = [model.vectors, model.layer, model.bias]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    order = np.array([i for i, d in enumerate(docs) if len(d)], np.int64)
    for _ in range(epochs):
        rng.shuffle(order)
        scores = np.add.reduceat(model.bucket_scores()[flat], starts[:-1]) / np.diff(starts) if len(flat) else flat
        for batch in np.array_split(order, max(8, len(order) // 250)):
            if not len(batch):
                continue
            bags = []
            for i in batch:
                worst = int(passage_means(scores[docs[i]]).argmax())
                bags.append(docs[i][worst : worst + PASSAGE])
            ids = np.concatenate([np.concatenate([grams[w] for w in bag]) for bag in bags])
            share = np.concatenate([np.repeat(1 / (len(grams[w]) * len(bag)), len(grams[w])) for bag in bags for w in bag])
            owner = np.repeat(np.arange(len(batch)), [sum(len(grams[w]) for w in bag) for bag in bags])
            means = np.zeros((len(batch), size))
            np.add.at(means, owner, model.vectors[ids] * share[:, None])
            logits = means @ model.layer + model.bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            error = (p - np.stack([1 - y[batch], y[batch]], axis=1)) / len(batch)
            vectors = np.zeros_like(model.vectors)
            np.add.at(vectors, ids, (error @ model.layer.T)[owner] * share[:, None])
            step += 1
            for param, m, v, g in zip(params, first, second, [vectors + decay * model.vectors, means.T @ error, error.sum(axis=0)]):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                param -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> tuple[list[bytes], list[int]]:
    """Texts and labels of at most ``most`` documents of each label, chosen by a hash of the id.

    Takes (doc_id, text) and (doc_id, toxic).  Of rows with one id, the smallest text counts.
    """
    once = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [once.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for kind in (0, 1)]
    # At most 2 * most ids and labels, so the sample is small enough to broadcast.
    rows = docs.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic")).toArrow()
    found = sorted(zip([t.encode() for t in rows["text"].fill_null("").to_pylist()], rows["toxic"].to_pylist()))
    return [t for t, _ in found], [k for _, k in found]


def score_toxicity(docs: DataFrame, model: Broadcast, text: str = "text", score: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` and ``score``, from 0 to 1; 1: surely toxic.

    Null and empty texts score 0.  Repeated rows score alike; an empty table
    gives no rows; a column named like ``score`` is replaced.
    """
    docs = docs.drop(score)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordScores(model.value)
        for batch in sliced(batches):
            yield with_columns(batch, names, {score: pa.array(map(words.score, text_bytes(batch, text)), pa.float64())})

    return docs.mapInArrow(run, docs.withColumn(score, F.lit(None).cast("double")).schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def trained_model(docs: DataFrame, labels: DataFrame, most: int = 1500) -> Broadcast:
    """A model from labelled documents that aren't held out; fitted on at most ``most`` of each label."""
    sample = labelled_sample(docs.select("doc_id", "text"), labels.filter(~held_out(F.col("doc_id"))).select("doc_id", "toxic"), most)
    return docs.sparkSession.sparkContext.broadcast(train(*sample))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, with the verdict at 0.5."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = trained_model(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model, score="score").select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
