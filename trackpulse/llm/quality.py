"""Document quality from supervised subword embeddings.

A word's vector is the mean of the learned vectors of its hashed parts: the
word itself and its character n-grams. A document's vector is the mean over
its words, and a softmax layer turns it into the probability of each label.
All of it is trained together by stochastic gradient descent on a bounded
number of labelled documents; every document is then scored on Spark.

For two labels the softmax is linear in the document vector, so scoring needs
one number per hashed part; workers keep those of words they have met.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.llm.tables import documents, texts

AGAIN = "\n"            # no word of a text
MOST_LABELLED = 2_000   # labelled documents that training reads at most
GOOD = 0.7              # score from which a document is predicted to be good
CACHED = 600_000        # words a worker's cache may hold before it starts anew
LONGEST = 64            # characters; longer words are not kept


def words_of(text: str | None) -> list[str]:
    """Words of a text; one that repeats the word before it counts as the word
    pair "the same again", whatever the word."""
    words = (text or "").split()
    return [AGAIN if word == last else word for last, word in zip([None, *words], words)]


def parts(word: str, buckets: int, shortest: int = 3, longest: int = 5) -> Iterator[int]:
    """Hash buckets of a word and its character n-grams, ends marked.

    One by one, as a text without white space is a single word.
    """
    data = f"<{word}>".encode()
    yield zlib.crc32(data[1:]) % buckets
    for n in range(shortest, longest + 1):
        for i in range(len(data) - n + 1):
            yield zlib.crc32(data[i:i + n]) % buckets


class WordWeights(dict):
    """Each word's share of a document's log odds, computed when first met."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights.tolist()

    def __missing__(self, word: str) -> float:
        total, n = 0.0, 0
        for n, part in enumerate(parts(word, len(self.weights)), 1):
            total += self.weights[part]
        value = total / n
        if len(self) >= CACHED:
            self.clear()
        if len(word) <= LONGEST:
            self[word] = value
        return value


def train(batch_texts: list[str], labels: list[int], buckets: int = 1 << 17, size: int = 8, epochs: int = 4,
          rate: float = 0.3, batch: int = 32, seed: int = 0) -> tuple[np.ndarray, float]:
    """Fit embeddings and the softmax layer; return one weight per bucket and
    the bias, which together give the log odds of label 1.

    Steps are scaled per parameter by the gradients seen so far. A text
    without words trains the bias alone.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (buckets, size))
    layer, bias = np.zeros((size, 2)), np.zeros(2)
    seen_v, seen_l, seen_b = np.full(buckets, 1e-8), np.full((size, 2), 1e-8), np.full(2, 1e-8)
    ids: dict[str, np.ndarray] = {}
    counted = [Counter(words_of(text)) for text in batch_texts]
    target = np.eye(2)[np.array(labels, dtype=int)] if labels else np.zeros((0, 2))

    for _ in range(epochs):
        order = rng.permutation(len(counted))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            words = list({w for r in rows for w in counted[r]})
            place = {w: i for i, w in enumerate(words)}
            new = {w: np.fromiter(parts(w, buckets), int) for w in words if w not in ids}
            ids |= {w: x for w, x in new.items() if len(w) <= LONGEST}
            found = [new[w] if w in new else ids[w] for w in words]
            share = np.zeros((len(rows), len(words)))
            for i, r in enumerate(rows):
                total = counted[r].total()
                for w, n in counted[r].items():
                    share[i, place[w]] = n / total
            sizes = np.array([len(x) for x in found], dtype=int)
            flat = np.concatenate(found) if words else np.zeros(0, int)
            owner = np.repeat(np.arange(len(words)), sizes)
            word_vectors = np.zeros((len(words), size))
            for k in range(size):
                word_vectors[:, k] = np.bincount(owner, vectors[flat, k], len(words)) / np.maximum(sizes, 1)
            hidden = share @ word_vectors
            logits = hidden @ layer + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - target[rows]) / len(rows)

            to_words = share.T @ (error @ layer.T) / np.maximum(sizes, 1)[:, None]
            touched, slot = np.unique(flat, return_inverse=True)
            gradient = np.stack([np.bincount(slot, to_words[owner, k], len(touched)) for k in range(size)], axis=1)
            to_layer, to_bias = hidden.T @ error, error.sum(axis=0)
            seen_v[touched] += (gradient ** 2).mean(axis=1)
            seen_l += to_layer ** 2
            seen_b += to_bias ** 2
            vectors[touched] -= rate * gradient / np.sqrt(seen_v[touched])[:, None]
            layer -= rate * to_layer / np.sqrt(seen_l)
            bias -= rate * to_bias / np.sqrt(seen_b)
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def held_out(doc_id="doc_id"):
    """Whether a document's label is kept from training: one in four, by id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def learn_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED):
    """A function of a text column: the probability of quality 1. None if the
    usable labels don't show both qualities, as nothing tells them apart then.

    ``labels`` has ``doc_id`` and ``quality``; null labels, held-out ids, ids
    labelled both ways and those of no document are not learned from, and of the
    rest at most ``most_labelled`` ids are, picked by a hash. A text without
    words, or a null one, gets the bias, that is about the share of label 1.
    """
    usable = (labels.filter("doc_id is not null and quality in (0, 1)").filter(~held_out())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
              .filter("quality = other").join(docs.select("doc_id"), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
              .select("doc_id", F.col("quality").cast("int")))
    sample = (texts(docs).join(F.broadcast(usable), "doc_id").dropDuplicates(["doc_id"])
              .orderBy("doc_id").toPandas())
    if sample["quality"].nunique() < 2:
        return None
    weights, bias = train(sample["text"].tolist(), sample["quality"].tolist())
    model = docs.sparkSession.sparkContext.broadcast(weights.astype("float32"))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordWeights(model.value)
        for batch in batches:
            split = map(words_of, batch.tolist())
            odds = np.array([sum(map(known.__getitem__, words)) / len(words) if words else 0.0 for words in split])
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds + bias, -500, 500))))

    return score


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = GOOD) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from ``threshold`` on). Only the text enters the score,
    which is 0.5 for all if nothing can be learned."""
    score = learn_quality(docs, labels)
    return (docs.select("doc_id", held_out().alias("held_out"), (score("text") if score else F.lit(0.5)).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the ``labels`` table."""
    return score_quality(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
