"""Toxicity: a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

A document's features count, for each hashed n-gram of letters, how many of its distinct words hold
it. Each feature is multiplied by the log ratio of its shares in toxic and other labelled texts; a
logistic regression is fitted on the result. Since the score is a sum over words, every word is
scored once per batch of texts, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from velostar.llm.common import free_name, lower_words, small_batches, split_words

BUCKET_BITS = 18
NGRAMS = (3, 4, 5)
#: Text that is turned into words at a time.
BATCH_BYTES = 4 << 20


def word_ngrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of all words, word edges included, and the number of the word of each."""
    letters = np.frombuffer(b"".join(b"\x02" + word + b"\x03" for word in words), np.uint8).astype(np.uint64)
    word_of = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
    buckets, owners = [], []
    for n in NGRAMS:
        if len(letters) < n:
            continue
        last = len(letters) - n + 1
        hashed = np.full(last, n, np.uint64)
        for i in range(n):
            hashed = (hashed ^ letters[i : i + last]) * np.uint64(0x100000001B3)
        inside = word_of[:last] == word_of[n - 1 :]
        mixed = hashed[inside] * np.uint64(0x9E3779B97F4A7C15)
        buckets.append((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
        owners.append(word_of[:last][inside])
    return np.concatenate(buckets or [np.empty(0, np.int64)]), np.concatenate(owners or [np.empty(0, np.int64)])


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        buckets, owners = word_ngrams(words)
        return np.bincount(owners, self.weights[buckets], len(words))


def fit(
    texts: Iterable[str | None], toxic: np.ndarray, weights: np.ndarray | None = None, steps: int = 100, rate: float = 0.05, penalty: float = 3e-3
) -> Model:
    """Fit the classifier by gradient descent with momentum and per-feature steps.

    ``weights`` says how many rows each text stands for (one by default).
    """
    size = 1 << BUCKET_BITS
    slots: dict[bytes, int] = {}
    found = [np.array([slots.setdefault(word, len(slots)) for word in sorted(set(lower_words(text)))], np.int64) for text in texts]
    doc_of = np.repeat(np.arange(len(found)), list(map(len, found)))
    words_of = np.concatenate(found or [np.empty(0, np.int64)])
    buckets, owners = word_ngrams(list(slots))
    toxic = np.asarray(toxic, float)
    weights = np.ones(len(toxic)) if weights is None else weights / weights.mean()
    n_toxic = (weights * toxic).sum()

    def totals(per_doc: np.ndarray) -> np.ndarray:
        """Sum of the features of all documents, each document weighted."""
        per_word = np.bincount(words_of, per_doc[doc_of], len(slots))
        return np.bincount(buckets, per_word[owners], size)

    bias = float(np.log((n_toxic + 0.5) / (len(toxic) - n_toxic + 1.5)))
    if toxic.sum() in (0, len(toxic)):
        return Model(np.zeros(size), bias)
    pos, neg = totals(toxic) + 1, totals(1 - toxic) + 1
    ratio = np.log(pos / pos.sum()) - np.log(neg / neg.sum())
    value, momentum, spread = np.zeros((3, size + 1))
    value[-1] = bias
    for step in range(1, steps + 1):
        per_word = np.bincount(owners, (ratio * value[:-1])[buckets], len(slots))
        miss = 1 / (1 + np.exp(-np.clip(value[-1] + np.bincount(doc_of, per_word[words_of], len(toxic)), -30, 30))) - toxic
        miss *= weights
        slope = np.append(ratio * totals(miss), miss.sum()) / len(toxic) + penalty * np.append(value[:-1], 0)
        momentum += 0.1 * (slope - momentum)
        spread += 0.01 * (slope**2 - spread)
        value -= rate * (momentum / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Model(ratio * value[:-1], float(value[-1]))


def train(docs: DataFrame, labels: DataFrame, max_toxic: int = 2_000, max_others: int = 6_000) -> Model:
    """Learn from the labelled rows of ``docs``: at most ``max_toxic`` toxic ones
    and ``max_others`` others.

    ``labels`` has doc_id and toxic (0 or 1); a document labelled more than once counts as toxic if
    any label says so, and labels without a value or a document are ignored. The sample is the same
    in every run, and each of its rows stands for as many as its class has labels per row, so that the
    classes keep their shares however much is labelled. Without toxic or without other examples every document gets the same low or high
    score. Fitting runs in one task, on these rows only.
    """
    labelled = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    sample = None
    for toxic, most in ((0, max_others), (1, max_toxic)):
        rows = labelled.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        rows = rows.withColumn("weight", F.lit(max(1.0, counts.get(toxic, 0) / most)))
        sample = rows if sample is None else sample.unionByName(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic", "weight")

    def fit_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"])
        model = fit(rows["text"], rows["toxic"].to_numpy(), rows["weight"].to_numpy())
        return pd.DataFrame({"weights": [model.weights.astype("<f4").tobytes()], "bias": [model.bias]})

    fitted = texts.groupBy().applyInPandas(fit_group, "weights binary, bias double").first()
    if fitted is None:
        return fit([], np.empty(0))
    return Model(np.frombuffer(fitted.weights, "<f4").astype(float), fitted.bias)


def score(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """Add ``name``, the probability from 0 to 1 that the text is toxic, to the columns of ``docs``.

    A column of that name is replaced. A null or empty text gets the score of a text without words.
    """
    kept = [field for field in docs.schema.fields if field.name != name]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BATCH_BYTES):
            words, starts = split_words(pc.ascii_lower(batch.column("text")))
            found = words.dictionary_encode()
            per_word = sent.value.word_scores(found.dictionary.cast(pa.binary()).to_pylist())
            # Each distinct word of a text counts once.
            n = max(len(per_word), 1)
            pairs = np.unique(np.repeat(np.arange(batch.num_rows), np.diff(starts)) * n + found.indices.to_numpy())
            sums = np.bincount(pairs // n, per_word[pairs % n], batch.num_rows)
            chance = 1 / (1 + np.exp(-np.clip(sent.value.bias + sums, -700, 700)))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(chance)], [*(f.name for f in kept), name])

    return docs.select(*[f.name for f in kept]).mapInArrow(score_batches, StructType([*kept, StructField(name, DoubleType())]))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier, trained on their labels, does not call toxic."""
    name = free_name(docs, "toxicity")
    return score(docs, train(docs, labels), name).where(F.col(name) < 0.5).drop(name)
