"""Quality filter: hashed n-gram likelihood ratio between trusted text and the raw corpus.

Words and word pairs are hashed into a fixed number of buckets. Two multinomials over the buckets
are estimated, one from trusted texts and one from the whole corpus; a document's score is the mean
log ratio of its n-grams under the two. A document stays when its score reaches a fixed threshold,
so equal texts always get equal verdicts. Only DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import SPACE_RUN, SPACES

SYMBOLS = "#*$%&|<>"
WINDOW = 8


def joined_hashes(hashes: Column, apart: int) -> Column:
    """Hash each element with the one ``apart`` places on, which doubles the words it stands for."""
    n = F.greatest(F.size(hashes) - apart, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, 1 + apart, n), lambda a, b: F.xxhash64(a, b))


def bucket(gram: Column, buckets: int) -> Column:
    return F.pmod(gram, F.lit(buckets)).cast("int")


def with_ngrams(docs: DataFrame) -> DataFrame:
    """Add the hashes of all words (_hashes) and word pairs (_pairs), and of both in a row (_grams)."""
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))
    return (
        docs.withColumn("_hashes", F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn("_pairs", joined_hashes(F.col("_hashes"), 1))
        .withColumn("_grams", F.concat("_hashes", "_pairs"))
    )


def bucket_weights(sample: DataFrame, buckets: int) -> list[float]:
    """log(share in trusted text / share in the corpus) per bucket, from all n-grams of ``sample``."""
    grams = with_ngrams(sample.select("text", F.coalesce("trusted", F.lit(False)).cast("int").alias("trusted")))
    found = grams.select("trusted", F.explode("_grams").alias("gram")).groupBy(bucket(F.col("gram"), buckets).alias("bucket")).agg(F.count(F.lit(1)).alias("corpus"), F.sum("trusted").alias("trusted"))
    corpus, trusted = [1] * buckets, [1] * buckets
    for row in found.collect():
        corpus[row["bucket"]] += row["corpus"]
        trusted[row["bucket"]] += row["trusted"]
    scale = sum(corpus) / sum(trusted)
    return [math.log(scale * t / c) for t, c in zip(trusted, corpus)]


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to documents with _pairs.

    A line repeats when it holds a word and equals an earlier line. A word repeats when it lies in
    an eight-word window that the text holds at least twice, the first time included.
    """
    text = F.coalesce("text", F.lit(""))
    full_lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    windows = joined_hashes(joined_hashes(F.col("_pairs"), 2), 4)
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    same = lambda x, i, j: F.coalesce(x["h"] == F.get("_placed", j)["h"], F.lit(False))
    twice = F.filter("_placed", lambda x, i: same(x, i, i - 1) | same(x, i, i + 1))
    covered = F.aggregate(
        F.array_sort(F.transform(twice, lambda x: x["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda sofar, at: F.struct((sofar["n"] + F.least(F.lit(WINDOW), at - sofar["last"])).alias("n"), at.alias("last")),
        lambda sofar: sofar["n"],
    )
    return (
        docs.withColumn("n_words", F.size("_hashes").cast("bigint"))
        .withColumn("word_chars", F.char_length(F.translate(text, SPACES, "")).cast("bigint"))
        .withColumn("n_symbols", (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("bigint"))
        .withColumn("_lines", full_lines)
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"))
        .withColumn("_windows", windows)
        .withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint"))
        .drop("_lines", "_windows", "_placed")
    )


def quality_scores(docs: DataFrame, sample: DataFrame, threshold: float = -0.05, buckets: int = 10_000) -> DataFrame:
    """Score every document by how much its n-grams resemble trusted text, and decide what stays.

    ``docs`` has a text column; ``sample`` has the texts to learn from and says which are ``trusted``
    (null: not). Null texts have no words. Adds the counts of
    :func:`with_text_counts`, ``score`` (mean log likelihood ratio per n-gram, 0 without words),
    ``base_failed`` (fewer than 20 words, or more than 30% of them in repeated passages) and
    ``kept`` to the columns of ``docs``, replacing columns of those names. Rows are never dropped.
    """
    weights = F.split(F.lit(",".join(f"{w:.9g}" for w in bucket_weights(sample, buckets))), ",").cast("array<double>")
    total = F.aggregate("_grams", F.lit(0.0), lambda sofar, gram: sofar + F.get(weights, bucket(gram, buckets)))
    counted = with_text_counts(with_ngrams(docs))
    return (
        counted.withColumn("score", total / F.greatest(F.size("_grams"), F.lit(1)))
        .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
        .drop("_hashes", "_pairs", "_grams")
    )
