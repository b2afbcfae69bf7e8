"""Exact ranks over all rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_below(df: DataFrame, column: str, name: str) -> DataFrame:
    """Each distinct value of ``column`` with the number of rows that have a lower one (null is lowest).

    Rows are first counted per value, so a value that most rows share costs no more than any other. The
    values are then dealt to tasks by range; each task adds up its own counts, and one total per task
    says how many rows lie in the ranges before. Needs a checkpoint folder.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    dealt = counts.repartitionByRange(n, column).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = lambda window: F.coalesce(F.sum("_rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = dealt.groupBy("_part").agg(F.sum("_rows").alias("_rows"))
    offsets = totals.select("_part", before(Window.orderBy("_part")).alias("_offset"))
    own = dealt.withColumn("_own", before(Window.partitionBy("_part").orderBy(column)))
    return own.join(F.broadcast(offsets), "_part").select(column, (F.col("_own") + F.col("_offset")).alias(name))


def with_fifths(df: DataFrame, scores: dict[str, str]) -> DataFrame:
    """Score rows from 1 to 5 by their rank in each column (column -> name of its score).

    A score is 1 + the whole part of 5 x (rows with a lower value) / (all rows): equal values always
    score the same, and a score may stay unused. ``df`` is read several times, so it should be stored.
    """
    rows = df.count()
    for column, score in scores.items():
        below = rows_below(df, column, "_below").withColumnRenamed(column, "_value")
        df = df.join(below, F.col(column).eqNullSafe(F.col("_value"))).withColumn(score, (1 + F.floor(5 * F.col("_below") / rows)).cast("int")).drop("_value", "_below")
    return df
