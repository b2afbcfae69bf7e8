"""Keyed row operators: newest row per key, insert-if-absent, and dense surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.operators.schema import evolve_schema


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key in the given order.

    ``row_number() == 1`` lets Spark insert a partial WindowGroupLimit before the shuffle, so
    each map task forwards at most one row per key: a key with a third of all rows costs one
    row per task on the wire, not its full weight.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def insert_missing(target: DataFrame, incoming: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Add the incoming rows whose key is absent from the target; target rows never change.

    Loading the same incoming rows twice adds nothing the second time. Columns that a target of an
    earlier layout lacks are added to it, with NULL in its own rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    target = evolve_schema(target, add={f.name: f.dataType.simpleString() for f in incoming.schema.fields})
    fresh = incoming.join(target.select(*keys).distinct(), on=keys, how="left_anti")
    return target.unionByName(fresh.select(*target.columns))


def surrogate_keys(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..N in the order of ``order_by``, which must be a unique key of ``df``.

    The rows are range-partitioned on the sort key, so a hot value is spread over tasks, then
    sorted within partitions and checkpointed to the session's checkpoint folder so partition
    contents are fixed. Each partition's row count (one small row per partition) gives its
    offset; a row's number is its offset plus its position inside the partition. No step moves
    all rows to one task, and the numbering is the same under any partitioning.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    positioned = (
        ordered.withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = positioned.join(F.broadcast(offsets), on="_part", how="inner").withColumn(
        name,
        (
            F.col("_offset")
            + (F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33))
            + F.lit(1)
        ).cast("long"),
    )
    return numbered.drop("_part", "_pos", "_offset")
