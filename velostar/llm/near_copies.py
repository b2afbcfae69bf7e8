"""Near copies: a Jaccard join on five-word shingles with PartEnum signatures.

The shingle domain is partitioned by hash, finely enough for the size band of a set that a partition
holds about one of its shingles. Partitions come in groups of three; a signature is what a set has
in two partitions of a group, so a group gives three. Two sets that differ in few shingles agree on
most partitions, and so share many signatures; only sets that share one are compared. Very small sets
may fall into so few partitions that one shingle changes them all; they have signatures of their own.

Links form components, which need no further links inside. So the sets of a signature are first linked
each with its most similar one and with a common leader; then all those still in different components
are compared. A signature's sets are dealt over blocks of bounded size, and tasks compare blocks. A
sketch of each set tells how far two of them differ at least; the pairs it leaves are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import free_name, small_batches, staged

SHINGLE = 5
GROUPS, PARTS = 16, 3
#: Bits of a sketch. Sets of more than 2^(FULL_BAND + 1) shingles enter it with a sample of their shingles.
SKETCH_BITS, FULL_BAND = 1024, 8
#: Sets of one signature that a task takes together, on average.
BLOCK = 512
#: Text whose shingles a task holds at a time; a word of it costs a few hundred bytes meanwhile.
BATCH_BYTES = 1 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that sums and remainders of them behave like random ones."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts in a row, sorted within each text, and each text's
    number of them. A text of fewer than five words has its whole sequence as one shingle."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    found = split.flatten().dictionary_encode()
    known = found.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(known, categorize=False) if len(known) else np.empty(0, np.uint64)
    at = found.indices.to_numpy()
    text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    full = (known != "")[at] if len(known) else np.empty(0, bool)
    word, text_of = hashes[at[full]], text_of[full]
    n_words = np.bincount(text_of, minlength=len(texts))
    starts = np.cumsum(n_words) - n_words
    last = max(0, len(word) - SHINGLE + 1)
    rolled = np.zeros(last, np.uint64)
    for i in range(SHINGLE):
        rolled = mixed(rolled + word[i : i + last]) if last else rolled
    inside = text_of[:last] == text_of[SHINGLE - 1 :] if last else np.empty(0, bool)
    shingles, owners = [rolled[inside]], [text_of[:last][inside]]
    for text in np.flatnonzero((n_words > 0) & (n_words < SHINGLE)):
        whole = np.array([n_words[text]], np.uint64)
        for i in range(starts[text], starts[text] + n_words[text]):
            whole = mixed(whole + word[i : i + 1])
        shingles.append(whole)
        owners.append(np.array([text]))
    shingle, owner = np.concatenate(shingles), np.concatenate(owners)
    order = np.lexsort((shingle, owner))
    shingle, owner = shingle[order], owner[order]
    first = np.ones(len(shingle), bool)
    first[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
    return shingle[first], np.bincount(owner[first], minlength=len(texts))


def sums_by(owner: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.uint64)
    np.add.at(sums, owner, values)
    return sums


def small_set_signatures(shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sets of three to five shingles, and the set of each.

    Similar sets of these sizes are equal but for one shingle that the larger one has more. So sets of
    three and four are marked as a whole, sets of four and five without each of their shingles.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    value = mixed(shingles ^ (ODD << np.uint64(2)))
    sums = sums_by(owner, value, len(sizes))
    whole = np.flatnonzero((sizes == 3) | (sizes == 4))
    without = (sizes[owner] == 4) | (sizes[owner] == 5)
    found = np.concatenate([sums[whole], sums[owner[without]] - value[without]])
    return mixed(found ^ ODD), np.concatenate([whole, owner[without]])


def signatures(shingles: np.ndarray, sizes: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """The signatures of the given sets, the set of each, and the sketches of all sets; each for the
    sets' own size bands and for the bands below.

    A set of size n is in band floor(log2 n). It also has the signatures of the band below if that
    band can hold a set similar to it.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    band = np.frexp(np.maximum(sizes, 1))[1] - 1
    placed = mixed(shingles ^ ODD)
    all_found, all_owners, sketches = [], [], []
    for below in (0, 1):
        own_band = band - below
        takes_part = (sizes > 0) & (own_band >= 0) & ((below == 0) | (0.75 * sizes < np.exp2(band)))
        parts = np.maximum(GROUPS * PARTS, np.exp2(own_band + 2) / 3).astype(np.uint64)
        part = (placed % parts[owner]).astype(np.int64)
        used = takes_part[owner] & (part < GROUPS * PARTS)
        content = sums_by(owner[used] * GROUPS * PARTS + part[used], shingles[used] | np.uint64(1), len(sizes) * GROUPS * PARTS)
        content = content.reshape(len(sizes), GROUPS, PARTS)
        small = [small_set_signatures(shingles, sizes)] if below == 0 else []
        found, owners = [signature for signature, _ in small], [owner for _, owner in small]
        for left_out in range(PARTS):
            a, b = content[:, :, (left_out + 1) % PARTS], content[:, :, (left_out + 2) % PARTS]
            label = np.arange(GROUPS, dtype=np.uint64) * np.uint64(PARTS) + np.uint64(left_out)
            signature = mixed(mixed(mixed(a) + b) + label[None, :] + (own_band.astype(np.uint64) << np.uint64(32))[:, None])
            there = (a != 0) | (b != 0)
            found.append(signature[there])
            owners.append(np.nonzero(there)[0])
        owners = np.concatenate(owners)
        order = np.argsort(owners, kind="stable")
        all_found.append(np.concatenate(found)[order])
        all_owners.append(owners[order])
        sketches.append(parity_sketches(shingles, owner, np.maximum(own_band - FULL_BAND, 0), len(sizes)))
    return all_found, all_owners, sketches


def parity_sketches(shingles: np.ndarray, owner: np.ndarray, halvings: np.ndarray, size: int) -> np.ndarray:
    """Per set, whether an odd number of its shingles falls on each of SKETCH_BITS places.

    Two sketches differ in at most as many bits as their sets differ in shingles. ``halvings`` says how
    many times a set's shingles are halved by hash before.
    """
    place = mixed(shingles + (ODD << np.uint64(1)))
    sampled = (place >> np.uint64(32)) & ((np.uint64(1) << halvings.astype(np.uint64)) - np.uint64(1))[owner] == 0
    on = np.zeros(size * SKETCH_BITS, np.uint8)
    np.add.at(on, owner[sampled] * SKETCH_BITS + (place[sampled] % np.uint64(SKETCH_BITS)).astype(np.int64), np.uint8(1))
    return np.packbits(on & 1).reshape(size, SKETCH_BITS // 8)


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set: its size, a hash that stands for it (``node``), signatures and sketches."""
    for batch in small_batches(batches, BATCH_BYTES):
        shingles, sizes = shingle_sets(batch.column("text"))
        columns = [batch.column("doc_id"), batch.column("key"), pa.array(sizes, pa.int64())]
        columns.append(pa.array(set_hash(shingles, sizes), pa.int64(), mask=sizes == 0))
        for found, owners, sketches in zip(*signatures(shingles, sizes)):
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(sizes)))])
            columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.view(np.int64))))
            columns.append(pa.array([sketch.tobytes() for sketch in sketches], pa.binary()))
        yield pa.RecordBatch.from_arrays(columns, [column.split()[0] for column in DESCRIBED.split(", ")])


DESCRIBED = "doc_id bigint, key bigint, n_shingles bigint, node bigint, own array<bigint>, own_sketch binary, below array<bigint>, below_sketch binary"


def set_hash(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    sums = sums_by(np.repeat(np.arange(len(sizes)), sizes), mixed(shingles + ODD), len(sizes))
    return mixed(sums + sizes.astype(np.uint64)).view(np.int64)


def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, BATCH_BYTES):
        shingles, sizes = shingle_sets(batch.column("text"))
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.array(shingles.view(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(set_hash(shingles, sizes)), lists], ["node", "shingles"])


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it is connected to.

    Alternates two steps until nothing changes: hang a node's larger neighbours on its smallest one,
    then its smaller neighbours. Both only group and join, so no component is gathered in one place.
    """
    edges, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        small = small.select("a", F.col("low").alias("b")).unionByName(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = staged(small.distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before = now


def close_pairs(rows: pa.Table, percent: int, every: bool) -> pa.RecordBatch:
    """Pairs of sets in ``rows`` with equal keys and different labels that may be similar by their
    sketches: all of them, or each set's closest and its pair with the first set of the key."""
    key, node, label, size, halvings, block, other = (rows[c].to_numpy() for c in ("key", "node", "label", "n_shingles", "halvings", "block", "other"))
    sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(key), -1)
    first = np.searchsorted(key, key)
    closest, least = np.full(len(key), -1), np.full(len(key), SKETCH_BITS + 1)
    left, right = [], []
    a, apart = np.arange(len(key)), 0
    while True:
        apart += 1
        a = a[a + apart < len(key)]
        a = a[key[a] == key[a + apart]]
        if not len(a):
            break
        compared = label[a] != label[a + apart]
        if every:
            compared &= (block[a] == other[a]) | (block[a] != block[a + apart])
        one = a[compared]
        two = one + apart
        differ = np.bitwise_count(sketch[one] ^ sketch[two]).sum(axis=1, dtype=np.int64)
        most = (size[one] + size[two]) * (100 - percent) / (100 + percent) * np.exp2(-halvings[one])
        # A sample may hold more of the difference than its share: allow for six standard deviations.
        near = differ <= most + np.where(halvings[one] > 0, 6 * np.sqrt(most) + 6, 1e-6)
        one, two, differ = one[near], two[near], differ[near]
        taken = every | (first[two] == one)
        left.append(one[taken])
        right.append(two[taken])
        closer = differ < least[two]
        closest[two[closer]], least[two[closer]] = one[closer], differ[closer]
    if not every:
        right.append(np.flatnonzero(closest >= 0))
        left.append(closest[right[-1]])
    pairs = [node[np.concatenate(side)] if side else node[:0] for side in (left, right)]
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(*pairs)), pa.array(np.maximum(*pairs))], ["a", "b"])


def compare_blocks(rows: DataFrame, percent: int, every: bool) -> DataFrame:
    """The :func:`close_pairs` of ``rows``, brought together by key."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*held, batch])
            if len(table):
                key = table["key"].to_numpy()
                whole = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
                yield close_pairs(table.slice(0, whole), percent, every)
                held = table.slice(whole).to_batches()
        if held:
            yield close_pairs(pa.Table.from_batches(held), percent, every)

    return rows.repartition("key").sortWithinPartitions("key", "node").mapInArrow(compare, "a bigint, b bigint").distinct()


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` of their union."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    sizes = F.size("of_a") + F.size("of_b")
    both = F.size(F.array_intersect("of_a", "of_b"))
    fits = 100 * F.least(F.size("of_a"), F.size("of_b")) >= percent * F.greatest(F.size("of_a"), F.size("of_b"))
    joined = pairs.join(right, "b").join(left, "a").where(fits)
    return joined.where(100 * both >= percent * (sizes - both)).select("a", "b").distinct()


def linked_sets(rows: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame | None:
    """Component labels of the sets in ``rows`` (signature, node, is_below), or None if no two are similar."""
    links = labels = None
    for every in (False, True):
        own = F.col("node") if labels is None else F.coalesce("label", "node")
        labelled = (rows if labels is None else rows.join(labels, "node", "left")).withColumn("label", own)
        counted = labelled.groupBy("signature").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("leader"), F.min("label").alias("low"), F.max("label").alias("high"))
        unsettled = counted.where("low <> high").select("signature", "leader", F.ceil(F.col("n") / BLOCK).cast("int").alias("n_blocks"))
        block = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
        all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
        dealt = labelled.join(unsettled, "signature").withColumn("block", block)
        met = all_blocks if every else F.when(F.col("node") == F.col("leader"), all_blocks).otherwise(F.array("block"))
        dealt = dealt.withColumn("other", F.explode(met))
        places = [F.least("block", "other"), F.greatest("block", "other")] if every else ["other"]
        band = F.floor(F.log2("n_shingles") + 1e-9).cast("int") - F.col("is_below").cast("int")
        compared = dealt.join(nodes, "node").select(
            F.xxhash64("signature", *places).alias("key"), "node", "label", "n_shingles", "block", "other",
            F.greatest(band - FULL_BAND, F.lit(0)).alias("halvings"),
            F.when(F.col("is_below"), F.col("below_sketch")).otherwise(F.col("own_sketch")).alias("sketch"),
        )
        found = staged(similar(compare_blocks(compared, percent, every), sets, percent), "links")
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            labels = components(links)
    return labels


def document_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))


def near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose texts are near copies, directly or in a chain.

    Texts are compared as sets of five-word shingles, A-Z lower-cased; two are linked when they share
    at least ``percent`` (75 or more) of all their shingles. Null and blank texts have no shingles
    and stay alone. A pair just at the threshold shares no signature with a chance below one in ten
    million. Candidates are compared exactly, but for those that their sketches show to differ too much;
    for texts of more than 511 shingles that is judged by a sample, with a margin of six standard
    deviations. Other columns are ignored.

    Returns one row per input row: doc_id, n_shingles, and component_id, the smallest doc_id of the
    group (null only if no row of the group has an id).
    """
    keyed = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), document_key().alias("key"), "text")
    described = staged(keyed.mapInArrow(describe, DESCRIBED), "sets")
    distinct_sets = described.where("node is not null").groupBy("node").agg(F.min("key").alias("key"), F.min_by(F.struct("own", "below"), "key").alias("of"))
    marked = lambda column, is_below: F.transform(column, lambda s: F.struct(s.alias("signature"), F.lit(is_below).alias("is_below")))
    all_signatures = F.explode(F.concat(marked("of.own", False), marked("of.below", True)))
    exploded = distinct_sets.select("node", "key", all_signatures.alias("s")).select("node", "key", "s.*")
    met = exploded.groupBy("signature").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("signature")
    shared = staged(exploded.join(met, "signature", "left_semi"), "shared-signatures")
    keys = shared.select("key").distinct()
    texts = keyed.join(keys, "key", "left_semi").select("text")
    sets = staged(texts.mapInArrow(list_shingles, "node bigint, shingles array<bigint>"), "shingles")
    nodes = described.join(keys, "key", "left_semi").select("node", "n_shingles", "own_sketch", "below_sketch").dropDuplicates(["node"])
    labels = linked_sets(shared.select("signature", "node", "is_below"), staged(nodes, "sketches"), sets, percent)
    member = described.select("doc_id", "n_shingles", "node")
    if labels is not None:
        member = member.join(labels, "node", "left").withColumn("node", F.coalesce("label", "node")).drop("label")
    smallest = member.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("smallest"))
    return member.join(smallest, "node", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` that stand for their group: those with its smallest doc_id.

    Rows without a doc_id stay.
    """
    name = free_name(docs, "gone")
    gone = near_copies(docs, percent).where("doc_id <> component_id").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(gone, F.col("doc_id") == F.col(name), "left_anti")
