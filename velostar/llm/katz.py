"""A Katz backoff language model over words and word pairs, and the scores it gives to texts.

Word pairs seen in training get their Good-Turing discounted share; the rest of a context's
probability goes to the other words in proportion to their own, with a weight that makes the whole
sum to one. Every word seen in training has its own pairs, however rare it is.

Counts are kept in partitioned tables. A text is scored where its counts are: the most frequent
words and pairs, up to a fixed number, travel with the tasks; all others go to the partition of the
table that holds them, packed into one array per batch of texts and partition. How many travel
changes the cost, not the scores. Rare words, those that do not travel, are known by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import small_batches, staged

MAX_WORDS = 1 << 20
MAX_PAIRS = 1 << 19
PART_TOKENS = 1_500_000
#: Text taken at a time, to keep a worker's arrays small.
BATCH_BYTES = 1 << 20
DISCOUNTED = 5
ADDED = 0.1
SHIFT = 21
#: Keys of rare words have the highest bit that a signed integer leaves; pairs with one have the next, too.
WORD_BIT = 1 << 62
PAIR_BIT = 1 << 61


def mixed(keys: np.ndarray) -> np.ndarray:
    keys = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(20)


def rare_pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of pairs in which one word or both are rare, from the words' own keys or ids."""
    both = context.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.astype(np.uint64)
    both = (both ^ (both >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((both ^ (both >> np.uint64(29))) >> np.uint64(3)).astype(np.int64) | WORD_BIT | PAIR_BIT


def pack(values: np.ndarray) -> bytes:
    """Integers byte by byte, the highest bytes of all first, which compresses well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=0))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.int64))


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands among sorted keys, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Words:
    """The tokens of a batch: hashes of its distinct words, and where they stand."""

    hashes: np.ndarray
    at: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        found = split.flatten().dictionary_encode()
        known = found.dictionary.to_numpy(zero_copy_only=False)
        hashes = (pd.util.hash_array(known, categorize=False) >> np.uint64(3)).astype(np.int64) if len(known) else np.empty(0, np.int64)
        text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
        at = found.indices.to_numpy()
        full = (known != "")[at] if len(known) else np.empty(0, bool)
        return cls(hashes, at[full], np.bincount(text_of[full], minlength=len(texts)))


@dataclass
class Katz:
    """What tasks need to know of the model: the most frequent words, as contexts too, and pairs."""

    n_tokens: int
    n_distinct: int
    n_texts: int
    hashes: np.ndarray
    counts: np.ndarray
    n_parts: int
    discounts: np.ndarray = field(default_factory=lambda: np.ones(DISCOUNTED + 1))
    shares: np.ndarray = field(default_factory=lambda: np.empty(0))
    backoff: np.ndarray = field(default_factory=lambda: np.empty(0))
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    pair_counts: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def __post_init__(self):
        self.rare, self.end = len(self.hashes), len(self.hashes) + 1
        self.whole = self.n_tokens + ADDED * (self.n_distinct + 1)
        own = np.append(self.counts, [0, self.n_texts]) + ADDED
        own[self.rare] = max(ADDED, self.whole - own[: self.rare].sum() - own[self.end])
        self.word_chance = np.log10(own / self.whole)

    def tokens(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all tokens, ends of texts included; the text of each; and hashes of rare words."""
        at, known = find(self.hashes, words.hashes)
        ids = np.full(int(words.n_words.sum()) + len(words.n_words), self.end, np.int64)
        is_word = np.ones(len(ids), bool)
        is_word[np.cumsum(words.n_words + 1) - 1] = False
        ids[is_word] = np.where(known, at, self.rare)[words.at]
        hashes = np.zeros(len(ids), np.int64)
        hashes[is_word] = words.hashes[words.at]
        return ids, np.repeat(np.arange(len(words.n_words)), words.n_words + 1), hashes

    def contexts(self, ids: np.ndarray) -> np.ndarray:
        """What stands before each token; a text begins after the end of another."""
        return np.concatenate([[self.end], ids[:-1]])[: len(ids)]

    def rare_pairs(self, ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which tokens end a pair with a rare word, and both words of these: ids, or keys if rare."""
        words = np.where(ids == self.rare, hashes | WORD_BIT, ids)
        contexts = self.contexts(words)
        where = (words >= WORD_BIT) | (contexts >= WORD_BIT)
        return where, contexts[where], words[where]

    def parts(self, keys: np.ndarray) -> np.ndarray:
        """The table partition of each key. Pairs of a context lie together, unless it is so frequent
        that it fills partitions by itself: then they are spread by their second word."""
        is_word = keys >= WORD_BIT
        context = np.where(is_word, 0, keys >> SHIFT)
        spread = 1 + np.append(self.counts, [self.n_tokens, self.n_texts])[context] * self.n_parts // max(1, self.n_tokens)
        group = np.where(is_word, keys, context << SHIFT | (keys & (1 << SHIFT) - 1) % spread)
        return (mixed(group) % np.uint64(self.n_parts)).astype(np.int32)

    def rise(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 of a word's chance in its context over its chance alone."""
        context, word = keys >> SHIFT, keys & (1 << SHIFT) - 1
        seen = counts > 0
        kept = self.discounts[np.where(counts > DISCOUNTED, 0, counts)] * counts * self.shares[context]
        return np.where(seen, np.log10(np.where(seen, kept, 1)) - self.word_chance[word], self.backoff[context])


@contextmanager
def sent_along(model: Katz, df: DataFrame) -> Iterator[Broadcast]:
    """The model as tasks read it. Its copies on the executors' disks go when the steps inside are done."""
    sent = df.sparkSession.sparkContext.broadcast(model)
    try:
        yield sent
    finally:
        sent.destroy()


def by_part(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(parts, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(parts[order])) + 1):
        if len(rows):
            yield int(parts[rows[0]]), rows


def count_words(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BATCH_BYTES):
            words = Words.of(batch.column("text"))
            counts = np.bincount(words.at, minlength=len(words.hashes))
            yield pa.RecordBatch.from_arrays([pa.array(words.hashes[counts > 0]), pa.array(counts[counts > 0])], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> float:
    """The lowest count such that at most ``most`` rows have it or more, to a thousandth."""
    step = F.floor(1000 * F.log("n"))
    sizes = sorted(((row["step"], row["rows"]) for row in counts.groupBy(step.alias("step")).agg(F.sum("rows").alias("rows")).collect()), reverse=True)
    total, lowest = 0, float("inf")
    for at, rows in sizes:
        total += rows
        if total > most:
            break
        lowest = np.exp(at / 1000) - 1e-9
    return lowest


def fetched(rows: DataFrame, names: list[str]) -> list[np.ndarray]:
    """Columns of integers as arrays sorted by the first; for tables whose size has a bound."""
    found = rows.select(*names).toArrow()
    columns = [found.column(name).to_numpy() for name in names]
    order = np.argsort(columns[0])
    return [column[order] for column in columns]


def count_ngrams(docs: DataFrame, sent: Broadcast) -> DataFrame:
    """Counts of pairs of frequent words, and of single rare words, one row per partition."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BATCH_BYTES):
            ids, _, hashes = sent.value.tokens(Words.of(batch.column("text")))
            rare, contexts = ids == sent.value.rare, sent.value.contexts(ids)
            pairs = (contexts << SHIFT | ids)[~rare & (contexts != sent.value.rare)]
            keys, counts = np.unique(np.concatenate([pairs, hashes[rare] | WORD_BIT]), return_counts=True)
            for part, rows in by_part(sent.value.parts(keys)):
                packed = [[part], [pack_sorted(keys[rows])], [pack(counts[rows].astype(np.int64))]]
                yield pa.RecordBatch.from_arrays([pa.array(packed[0], pa.int32()), pa.array(packed[1]), pa.array(packed[2])], ["part", "keys", "counts"])

    def add_up(rows: pa.Table) -> pa.Table:
        keys = np.concatenate([unpack_sorted(k) for k in rows.column("keys").to_pylist()])
        counts = np.concatenate([unpack(c, np.int64) for c in rows.column("counts").to_pylist()])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        part = rows.column("part")[0].as_py()
        return pa.table({"part": pa.array([part], pa.int32()), "keys": [pack_sorted(keys[first])], "counts": [pack(np.add.reduceat(counts, first))]})

    table = "part int, keys binary, counts binary"
    return docs.select("text").mapInArrow(count, table).groupBy("part").applyInArrow(add_up, table)


def pair_rows(ngrams: DataFrame, least: float) -> DataFrame:
    """The pairs that occur at least so often, one row each."""

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed_keys, packed_counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
                keys, counts = unpack_sorted(packed_keys), unpack(packed_counts, np.int64)
                chosen = (keys < WORD_BIT) & (counts >= least)
                yield pa.RecordBatch.from_arrays([pa.array(keys[chosen]), pa.array(counts[chosen])], ["key", "n"])

    return ngrams.select("keys", "counts").mapInArrow(unpacked, "key bigint, n bigint")


def count_sizes(ngrams: DataFrame) -> DataFrame:
    """How many pairs occur n times, for each n."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed_keys, packed_counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
                n, rows = np.unique(unpack(packed_counts, np.int64)[unpack_sorted(packed_keys) < WORD_BIT], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(n), pa.array(rows)], ["n", "rows"])

    return ngrams.select("keys", "counts").mapInArrow(sizes, "n bigint, rows bigint").groupBy("n").agg(F.sum("rows").alias("rows"))


def good_turing(sizes: dict[int, int]) -> np.ndarray:
    """Katz's factors for counts from 1 to 5; the first entry, 1, is for all higher counts.

    How many pairs occur r times is uneven in any corpus, so the numbers are first smoothed by a straight
    line through their logarithms. If that line falls faster than 1 / r, as it does in text, every factor
    lies between 0 and 1. Otherwise, and where fewer than two counts occur, half an occurrence is taken
    off each count.
    """
    seen = [r for r in range(1, DISCOUNTED + 2) if sizes.get(r, 0) > 0]
    factors = np.array([1.0, *[(r - 0.5) / r for r in range(1, DISCOUNTED + 1)]])
    if len(seen) > 1:
        slope = np.polyfit(np.log(seen), np.log([sizes[r] for r in seen]), 1)[0]
        if slope < -1:
            r = np.arange(1, DISCOUNTED + 1)
            top = (DISCOUNTED + 1.0) ** (slope + 1)
            factors[1:] = ((1 + 1 / r) ** (slope + 1) - top) / (1 - top)
    return factors


def context_sums(ngrams: DataFrame, sent: Broadcast, discounts: np.ndarray) -> DataFrame:
    """For each context its count, the discounted count, and the chances of the words seen after it."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed_keys, packed_counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
                keys, counts = unpack_sorted(packed_keys), unpack(packed_counts, np.int64)
                counts, keys = counts[keys < WORD_BIT], keys[keys < WORD_BIT]
                if not len(keys):
                    continue
                context = keys >> SHIFT
                first = np.flatnonzero(np.diff(context, prepend=-1))
                kept = counts * discounts[np.where(counts > DISCOUNTED, 0, counts)]
                seen = 10 ** sent.value.word_chance[keys & (1 << SHIFT) - 1]
                columns = [context[first], *[np.add.reduceat(values, first) for values in (counts, kept, seen)]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["context", "n", "kept", "seen"])

    rows = ngrams.select("keys", "counts").mapInArrow(sums, "context bigint, n bigint, kept double, seen double")
    return rows.groupBy("context").agg(F.sum("n").alias("n"), F.sum("kept").alias("kept"), F.sum("seen").alias("seen"))


def context_weights(n: np.ndarray, kept: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each context the factor for its seen pairs, and log10 of the backoff weight for all other words.

    A context without discounted pairs leaves nothing for other words; it is then treated as if it
    had been seen once more, with a new word. If no other word is left, the seen ones get it all.
    """
    nothing_left = n - kept < 1e-6
    whole = np.where(nothing_left, n + 1.0, n)
    nobody_left = 1 - seen < 1e-9
    whole = np.where(nobody_left, kept, whole)
    rest = np.where(nobody_left, 1.0, (1 - kept / whole) / np.where(nobody_left, 1.0, 1 - seen))
    return 1 / whole, np.log10(rest)


def count_rare_pairs(docs: DataFrame, sent: Broadcast, words: DataFrame, whole: float) -> DataFrame:
    """Pairs with a rare word: context and word (ids, or keys if rare), n, and the word's own chance."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BATCH_BYTES):
            ids, _, hashes = sent.value.tokens(Words.of(batch.column("text")))
            _, contexts, words = sent.value.rare_pairs(ids, hashes)
            chance = 10 ** sent.value.word_chance[np.where(words < WORD_BIT, words, sent.value.rare)]
            yield pa.RecordBatch.from_arrays([pa.array(contexts), pa.array(words), pa.array(chance)], ["context", "word", "chance"])

    pairs = docs.select("text").mapInArrow(count, "context bigint, word bigint, chance double")
    pairs = staged(pairs.groupBy("context", "word").agg(F.count(F.lit(1)).alias("n"), F.first("chance").alias("chance")), "rare-pairs")
    own = words.select(F.col("word").bitwiseOR(F.lit(WORD_BIT)).alias("word"), ((F.col("n") + ADDED) / whole).alias("chance"))
    is_rare = F.col("word") >= WORD_BIT
    return staged(pairs.where(~is_rare).unionByName(pairs.where(is_rare).drop("chance").join(own, "word")), "rare-pair-chances")


def rare_context_sums(pairs: DataFrame, discounts: np.ndarray) -> DataFrame:
    """What context_sums gives, from pairs with a rare word."""
    factor = F.get(F.array(*map(F.lit, discounts.tolist())), F.when(F.col("n") > DISCOUNTED, 0).otherwise(F.col("n")).cast("int"))
    return pairs.groupBy("context").agg(F.sum("n").alias("n"), F.sum(F.col("n") * factor).alias("kept"), F.sum("chance").alias("seen"))


def rare_values(pairs: DataFrame, sent: Broadcast, discounts: np.ndarray) -> DataFrame:
    """What rare words add to log10 of a text's chance, one row per partition.

    The key of a rare word has the backoff weight for what follows it. The key of a pair has what its
    own chance is above that of the backoff, so a pair that is not there needs no value.
    """
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share, backoff = context_weights(*(batch.column(name).to_numpy() for name in ("n", "kept", "seen")))
            yield pa.RecordBatch.from_arrays([batch.column("context"), pa.array(share), pa.array(backoff)], ["context", "share", "backoff"])

    def rows(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(sent.value.parts(keys)), pa.array(keys), pa.array(values)], ["part", "key", "value"])

    def of_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield rows(batch.column("context").to_numpy(), batch.column("backoff").to_numpy())

    def of_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, word, n, chance, share, backoff = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("context", "word", "n", "chance", "share", "backoff"))
            frequent = context < WORD_BIT
            at = np.where(frequent, context, 0)
            share, backoff = np.where(frequent, sent.value.shares[at], share), np.where(frequent, sent.value.backoff[at], backoff)
            kept = discounts[np.where(n > DISCOUNTED, 0, n)] * n * share
            yield rows(rare_pair_keys(context, word), np.log10(kept) - np.log10(chance) - backoff)

    def packed(rows: pa.Table) -> pa.Table:
        keys, values = rows.column("key").to_numpy(), rows.column("value").to_numpy()
        order = np.argsort(keys)
        return pa.table({"part": rows.column("part")[:1], "keys": [pack_sorted(keys[order])], "counts": [pack(values[order])]})

    is_rare = F.col("context") >= WORD_BIT
    weights = "context bigint, share double, backoff double"
    contexts = staged(rare_context_sums(pairs.where(is_rare), discounts).mapInArrow(weigh, weights), "rare-contexts")
    none = F.lit(None).cast("double")
    full = pairs.where(is_rare).join(contexts, "context").unionByName(pairs.where(~is_rare).withColumns({"share": none, "backoff": none}))
    values = "part int, key bigint, value double"
    return contexts.mapInArrow(of_contexts, values).unionByName(full.mapInArrow(of_pairs, values)).groupBy("part").applyInArrow(packed, "part int, keys binary, counts binary")


def train(docs: DataFrame) -> tuple[Katz, DataFrame]:
    """Learn from the ``text`` of all rows (null: empty); returns the model and its table of counts."""
    words = staged(count_words(docs), "word-counts")
    totals = words.agg(F.count(F.lit(1)).alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    n_texts = docs.count()
    least = most_frequent(words.select("n", F.lit(1).alias("rows")), MAX_WORDS)
    hashes, counts = fetched(words.where(F.col("n") >= F.lit(least)), ["word", "n"])
    n_tokens = totals["n"] + n_texts
    model = Katz(n_tokens, totals["distinct"] + (n_texts > 0), n_texts, hashes, counts, 8 + n_tokens // PART_TOKENS)
    with sent_along(model, docs) as sent:
        ngrams = staged(count_ngrams(docs, sent), "ngram-counts")
        pairs = count_rare_pairs(docs, sent, words, model.whole) if totals["distinct"] > len(hashes) else None
        sizes = all_sizes = staged(count_sizes(ngrams), "pair-sizes")
        if pairs is not None:
            all_sizes = sizes.unionByName(pairs.groupBy("n").agg(F.count(F.lit(1)).alias("rows"))).groupBy("n").agg(F.sum("rows").alias("rows"))
        model.discounts = good_turing({row["n"]: row["rows"] for row in all_sizes.where(F.col("n") <= DISCOUNTED + 1).collect()})
        sums = context_sums(ngrams, sent, model.discounts)
        if pairs is not None:
            rare = rare_context_sums(pairs.where(F.col("context") < WORD_BIT), model.discounts)
            sums = sums.unionByName(rare).groupBy("context").agg(*[F.sum(name).alias(name) for name in ("n", "kept", "seen")])
        bits = lambda name: F.expr(f"cast({name} * 1e12 as bigint)").alias(name)
        contexts, n, kept, seen = fetched(sums.select("context", "n", F.round(F.col("kept") * 1e6).cast("bigint").alias("kept"), bits("seen")), ["context", "n", "kept", "seen"])
    model.shares, model.backoff = np.ones(model.end + 1), np.zeros(model.end + 1)
    model.shares[contexts], model.backoff[contexts] = context_weights(n, kept / 1e6, seen / 1e12)
    table = ngrams.withColumn("is_value", F.lit(False))
    if pairs is not None:
        with sent_along(model, docs) as sent:
            values = staged(rare_values(pairs, sent, model.discounts), "rare-values")
        table = table.unionByName(values.withColumn("is_value", F.lit(True)))
    model.pairs, model.pair_counts = fetched(pair_rows(ngrams, most_frequent(sizes, MAX_PAIRS)), ["key", "n"])
    return model, table


SENT = "part int, chunk bigint, keys binary, texts binary, doc_ids array<bigint>, flags array<boolean>, sums binary"
SUMS = "chunk bigint, doc_ids array<bigint>, flags array<boolean>, texts binary, sums binary"


def score(docs: DataFrame, flag: str, model: Katz, ngrams: DataFrame) -> DataFrame:
    """Score the whole texts of ``docs`` (doc_id, text and a boolean column named by ``flag``).

    Returns doc_id, the flag, n_tokens (words and the end), n_known (those seen in training),
    base_score (log10 chance by single words) and score (log10 chance by the model). A null text
    counts as empty and has only its end. Other columns are ignored; repeated rows are scored each.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        schema = pa.schema([("part", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()), ("texts", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("flags", pa.list_(pa.bool_())), ("sums", pa.binary())])
        for number, batch in enumerate(small_batches(batches, BATCH_BYTES)):
            chunk = TaskContext.get().partitionId() << 24 | number
            ids, text_of, hashes = model.tokens(Words.of(batch.column("text")))
            size, rare = batch.num_rows, ids == model.rare
            contexts = model.contexts(ids)
            keys = contexts << SHIFT | ids
            in_rare, *rare_words = model.rare_pairs(ids, hashes)
            at, frequent = find(model.pairs, keys)
            add = lambda where, values=None: np.bincount(text_of[where], values, size)
            sums = [add(slice(None)), add(~rare), add(~rare, model.word_chance[ids[~rare]])]
            sums.append(add(frequent, model.rise(keys[frequent], model.pair_counts[at[frequent]])))
            after_frequent = in_rare & (contexts != model.rare)
            sums[3] = sums[3] + add(after_frequent, model.backoff[contexts[after_frequent]])
            row = [[-1 - chunk % (1 << 30)], [chunk], [None], [None], [batch.column("doc_id").to_pylist()], [batch.column(flag).to_pylist()], [np.array(sums, float).tobytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(row, schema)], schema=schema)
            others = ~frequent & ~in_rare
            keys = np.concatenate([keys[others], hashes[rare] | WORD_BIT, rare_pair_keys(*rare_words)])
            texts = np.concatenate([text_of[others], text_of[rare], text_of[in_rare]]).astype(np.int32)
            order = np.argsort(keys, kind="stable")
            keys, texts = keys[order], texts[order]
            for part, rows in by_part(model.parts(keys)):
                row = [[part], [chunk], [pack_sorted(keys[rows])], [pack(texts[rows])], [None], [None], [None]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(row, schema)], schema=schema)

    def add_counts(wanted: pa.Table, table: pa.Table) -> pa.Table:
        """Sums per text of what a partition's counts say; rows about the texts pass through."""
        model, out = sent.value, []
        known = counts = valued = np.empty(0, np.int64)
        values = np.empty(0)
        for row in table.to_pylist():
            if row["is_value"]:
                valued, values = unpack_sorted(row["keys"]), unpack(row["counts"], np.float64)
            else:
                known, counts = unpack_sorted(row["keys"]), unpack(row["counts"], np.int64)
        for row in wanted.to_pylist():
            if row["keys"] is None:
                out.append({name: row[name] for name in ("chunk", "doc_ids", "flags", "texts", "sums")})
                continue
            keys, texts = unpack_sorted(row["keys"]), unpack(row["texts"], np.int32)
            at, found = find(known, keys)
            n = np.where(found, counts[at] if len(counts) else 0, 0)
            touched, text = np.unique(texts, return_inverse=True)
            single, pair = (keys >= WORD_BIT) & (keys < WORD_BIT | PAIR_BIT), keys < WORD_BIT
            add = lambda where, values: np.bincount(text[where], values, len(touched))
            sums = [np.zeros(len(touched)), add(single, (n[single] > 0).astype(float)), add(single, np.log10((n[single] + ADDED) / model.whole))]
            at, found = find(valued, keys)
            sums.append(add(pair, model.rise(keys[pair], n[pair])) + add(found, values[at[found]]))
            out.append({"chunk": row["chunk"], "doc_ids": None, "flags": None, "texts": pack(touched), "sums": np.array(sums).astype(np.float32).tobytes()})
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.binary(), pa.binary()]
        return pa.Table.from_pylist(out, pa.schema(list(zip(["chunk", "doc_ids", "flags", "texts", "sums"], kinds))))

    def finish(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        own = next(row for row in rows if row["doc_ids"] is not None)
        sums = np.frombuffer(own["sums"], float).reshape(4, -1).copy()
        for row in sorted((row for row in rows if row["doc_ids"] is None), key=lambda row: row["texts"]):
            sums[:, unpack(row["texts"], np.int32)] += np.frombuffer(row["sums"], np.float32).reshape(4, -1)
        whole = sums[:2].round().astype(np.int64)
        columns = [pa.array(own["doc_ids"], pa.int64()), pa.array(own["flags"], pa.bool_()), *map(pa.array, (*whole, sums[2], sums[2] + sums[3]))]
        return pa.table(columns, names=["doc_id", flag, "n_tokens", "n_known", "base_score", "score"])

    wanted = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), flag, "text").mapInArrow(look_up, SENT)
    sums = wanted.groupBy("part").cogroup(ngrams.groupBy("part")).applyInArrow(add_counts, SUMS)
    return sums.groupBy("chunk").applyInArrow(finish, f"doc_id bigint, {flag} boolean, n_tokens bigint, n_known bigint, base_score double, score double")
