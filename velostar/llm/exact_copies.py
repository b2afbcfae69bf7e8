"""Exact deduplication by merging sorted digest runs in a tree.

Every partition of the corpus becomes one run: the digests of its texts in order, one entry per
digest with the smallest document id and the number of rows. In each round, groups of runs are
merged: Spark brings the entries of one group together by slice of the digest space, sorts them,
and neighbours with equal digests become one entry. A text repeated in a third of all rows
therefore shrinks to one entry per partition before anything moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from velostar.llm.common import SPACE_RUN, free_name, staged

RUN_DDL = "run int, digest binary, n_chars int, keep_id bigint, keep_row bigint, group_size bigint"


def text_digest(text: str = "text"):
    """SHA-256 of a text whose white-space runs are single spaces; null counts as empty."""
    return F.unhex(F.sha2(normal_text(text).cast("binary"), 256))


def normal_text(text: str = "text"):
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE_RUN, " ")


def in_run_order(entries: DataFrame) -> DataFrame:
    return entries.sortWithinPartitions("run", "digest", "n_chars", F.col("keep_id").asc_nulls_last(), "keep_row")


def merge_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One entry per digest from sorted entries: the first, with the group sizes added up."""
    held = None
    for entries in batches:
        if held is not None:
            entries = pd.concat([held, entries], ignore_index=True)
        if entries.empty:
            continue
        key = entries[["run", "digest", "n_chars"]]
        group = (key != key.shift()).any(axis=1).cumsum()
        merged = entries[~group.duplicated()].copy()
        merged["group_size"] = entries.groupby(group.to_numpy())["group_size"].sum().to_numpy()
        held = merged.tail(1)
        yield merged.iloc[:-1]
    if held is not None:
        yield held


def merge_runs(entries: DataFrame, fan_in: int) -> DataFrame:
    """Merge the runs ``fan_in`` at a time until one is left, spread over digest slices."""
    last_run = entries.agg(F.max("run")).first()[0] or 0
    runs = in_run_order(entries).mapInPandas(merge_neighbours, RUN_DDL)
    while last_run > 0:
        last_run //= fan_in
        exchanged = runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")).repartition("run", "digest")
        runs = in_run_order(exchanged).mapInPandas(merge_neighbours, RUN_DDL)
    return runs


def exact_copies(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by equal text and name the row that stays.

    Texts are equal when they match after each run of white space becomes one space; equality is
    checked on the SHA-256 digest and the length. The smallest doc_id of a group stays. Null texts
    count as empty; a null doc_id ranks after all others; of rows that repeat both id and text one
    stays. Other columns are ignored. An empty table gives an empty result.

    Returns doc_id, keep_id, group_size, kept, text_sha256, one row per input row.
    """
    normal = docs.select("doc_id", normal_text().alias("normal"))
    rows = staged(
        normal.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.monotonically_increasing_id().alias("row"),
            F.spark_partition_id().alias("run"),
            F.unhex(F.sha2(F.col("normal").cast("binary"), 256)).alias("digest"),
            F.char_length("normal").alias("n_chars"),
        ),
        "digests",
    )
    entries = rows.select(
        "run", "digest", "n_chars", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.lit(1).cast("bigint").alias("group_size")
    )
    repeated = merge_runs(entries, fan_in).where("group_size > 1").drop("run")
    return rows.join(repeated, ["digest", "n_chars"], "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_copies` keeps, with all their columns."""
    key = lambda doc_id, digest: F.concat_ws(":", doc_id, digest)
    copies = exact_copies(docs, fan_in).where("not kept and not doc_id <=> keep_id")
    same, nth = free_name(docs, "copy_key"), free_name(docs, "copy_nth")
    gone = copies.select(key("doc_id", "text_sha256").alias(same)).distinct()
    marked = docs.withColumn(same, key(F.col("doc_id").cast("bigint"), F.lower(F.hex(text_digest()))))
    once = Window.partitionBy(same).orderBy(same)
    return marked.join(gone, same, "left_anti").withColumn(nth, F.row_number().over(once)).where(F.col(nth) == 1).select(*docs.columns)
