"""Interleaving the sources of a corpus so that every stretch of it has the target weights.

Each source's documents are cut into blocks, and every block has a release time and a deadline that
follow from the source's weight: of a source that should fill a quarter of the corpus, one block is
due in every four. Taking the earliest deadline among the released blocks keeps each source less than
one block from its due share at any time, as long as it has documents (proportionate fair scheduling).

Time is counted in documents, so the last, shorter block of a source disturbs no other. A large corpus
is cut into sections that hold the same share of every source, and all follow one schedule.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import free_name, staged
from velostar.operators.keys import surrogate_keys


def schedule(sizes: Mapping[str, int], block_docs: int) -> list[tuple[str, int, int]]:
    """The order of all blocks of sources with these numbers of documents: the source, the block's number
    within it, and the documents before it.

    A block is released once its source has had no more than its share, and due when the source's share
    reaches the block's end. As the shares sum to one, some block is always released.
    """
    total, now = sum(sizes.values()), 0
    waiting = [(0, source, 0) for source in sorted(sizes) if sizes[source]]
    ready: list[tuple[int, str, int]] = []
    order = []
    while waiting or ready:
        # Times are whole numbers of documents: a share reaches n documents at ceil(n * total / size).
        while waiting and waiting[0][0] <= now:
            _, source, block = heapq.heappop(waiting)
            end = min((block + 1) * block_docs, sizes[source])
            heapq.heappush(ready, (-(-end * total // sizes[source]), source, block))
        _, source, block = heapq.heappop(ready)
        order.append((source, block, now))
        end = min((block + 1) * block_docs, sizes[source])
        now += end - block * block_docs
        if end < sizes[source]:
            heapq.heappush(waiting, (-(-end * total // sizes[source]), source, block + 1))
    return order


def source_sizes(docs: DataFrame) -> dict[str, int]:
    """The number of rows of each source; a null source counts as the empty name."""
    return {r["source"]: r["n"] for r in docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.count(F.lit(1)).alias("n")).collect()}


def flattened_weights(docs: DataFrame, power: float = 0.7) -> dict[str, float]:
    """Weights that lift small sources: each source's size to a power below one."""
    return {source: size**power for source, size in source_sizes(docs).items()}


def planned_sizes(sizes: Mapping[str, int], weights: Mapping[str, float] | None) -> dict[str, int]:
    """How many places each source has in a mixture that is just long enough to hold all documents."""
    if weights is None:
        return dict(sizes)
    if missing := sorted(source for source in sizes if not weights.get(source, 0) > 0):
        raise ValueError(f"no weight for sources {missing}")
    length = max((size / weights[source] for source, size in sizes.items()), default=0)
    return {source: max(size, round(weights[source] * length)) for source, size in sizes.items()}


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, block_docs: int = 32, section_blocks: int = 1 << 16, repeat: bool = False) -> DataFrame:
    """Give every row of ``docs`` (doc_id, source) its place in the mixture.

    By default the weights are the sources' sizes, so that the shares hold to the end and all sources
    end together.

    Other ``weights`` are relative, above zero, and must name all sources. As no row is dropped, they
    hold only until the first source runs out; its places then stay empty and the others go on. With
    ``repeat``, finished sources start again until each has been placed once, and the weights hold
    throughout; the column ``repeat`` numbers the passes from 0.

    A null source counts as the empty name; an empty table gives an empty mixture. Rows with the same
    doc_id have a place each. Documents of a source come in a random order that is the same in every
    run. Returns doc_id, source, block (number within the source), slot (number of the block in the
    mixture) and position, which sorts the mixture and may have gaps. Other columns are ignored.
    ``section_blocks`` bounds the schedule, which is made in one place and sent to all tasks.
    """
    keys = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("source", F.lit("")).alias("source"))
    keys = keys.withColumn("_order", F.xxhash64("source", "doc_id"))
    numbered = surrogate_keys(keys, ["source", "_order", "doc_id"], "_n")
    found = numbered.groupBy("source").agg(F.min("_n").alias("first"), F.count(F.lit(1)).alias("size")).collect()
    planned = planned_sizes({row["source"]: row["size"] for row in found}, weights)
    sections = max(1, -(-sum(planned.values()) // (block_docs * section_blocks)))
    in_section = {source: -(-size // sections) for source, size in planned.items()}
    order = schedule(in_section, block_docs)
    length = sum(in_section.values())

    spark = docs.sparkSession
    plan = [(row["source"], row["first"], row["size"], planned[row["source"]], -(-in_section[row["source"]] // block_docs)) for row in found]
    sources = spark.createDataFrame(plan, "source string, first bigint, size bigint, planned bigint, blocks bigint")
    slots = spark.createDataFrame([(*block, slot) for slot, block in enumerate(order)], "source string, _block bigint, _begin bigint, _slot bigint")

    placed = numbered.join(F.broadcast(sources), "source").withColumn("_nth", F.col("_n") - F.col("first"))
    if repeat:
        passes = F.sequence(F.lit(0).cast("bigint"), F.expr("(planned - 1 - _nth) div size"))
        placed = placed.withColumn("repeat", F.explode(passes)).withColumn("_nth", F.col("_nth") + F.col("repeat") * F.col("size"))
    placed = placed.withColumn("_section", F.expr(f"_nth * {sections} div planned"))
    # The first document of a section is the first whose number leads to it.
    placed = placed.withColumn("_in", F.expr(f"_nth - (_section * planned + {sections - 1}) div {sections}"))
    placed = placed.withColumn("_block", F.expr(f"_in div {block_docs}")).join(F.broadcast(slots), ["source", "_block"])
    return placed.select(
        "doc_id",
        "source",
        (F.col("_section") * F.col("blocks") + F.col("_block")).alias("block"),
        (F.col("_section") * len(order) + F.col("_slot")).alias("slot"),
        (F.col("_section") * length + F.col("_begin") + F.col("_in") % block_docs).alias("position"),
        *["repeat"] * repeat,
    )


def with_positions(docs: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """The rows of ``docs`` with their ``position`` in the mixture; a column of that name is replaced.

    Rows with the same doc_id get the first of their positions.
    """
    docs = docs.drop("position")
    placed = free_name(docs, "placed")
    places = staged(mix(docs, weights).groupBy(F.col("doc_id").alias(placed)).agg(F.min("position").alias("position")), "mixture")
    return docs.join(places, F.col("doc_id").cast("bigint").eqNullSafe(F.col(placed)), "left").drop(placed)


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """Rows that have a ``position``, dealt so that the files written from them follow each other in its order.

    Readers may take files in another order, so the column stays.
    """
    return docs.repartitionByRange("position").sortWithinPartitions("position")
