"""Distinct customers over any period, from one mergeable summary per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: log2 of the counters of a daily summary: 16 KB a day at most, for a standard error of 0.8%.
SUMMARY_BITS = 14


def daily_summaries(orders: DataFrame, bits: int = SUMMARY_BITS) -> DataFrame:
    """One summary of the distinct customers of each calendar day with orders: day, customers (a sketch)."""
    return orders.groupBy(F.to_date("order_date").alias("day")).agg(F.hll_sketch_agg("customer_id", F.lit(bits)).alias("customers"))


def merged(a: str, b: str) -> Column:
    return F.coalesce(F.hll_union(a, b), F.col(a), F.col(b))


def active_customers(summaries: DataFrame, periods: list[int]) -> DataFrame:
    """Distinct customers in the periods of so many days that end with each day of ``summaries``.

    Summaries of 2, 4, 8, ... days are merged from two of half the length. As merging a day twice changes
    nothing, any period is covered by two of them that may overlap, so a year takes nine small joins
    instead of merging 365 summaries for every day. Needs a checkpoint folder.
    """
    whole = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = whole.select(F.explode(F.sequence("first", "last")).alias("day"))
    days = calendar.join(summaries, "day", "left")

    def with_earlier(longer: DataFrame, days_before: int) -> DataFrame:
        """Merge each day's summary with that of so many days before."""
        earlier = longer.select(F.date_add("day", days_before).alias("day"), F.col("customers").alias("earlier"))
        return longer.join(earlier, "day", "left").select("day", merged("customers", "earlier").alias("customers"))

    found, length = summaries.select("day"), 1
    for period in sorted(periods):
        while 2 * length <= period:
            days, length = with_earlier(days, length).checkpoint(), 2 * length
        covered = with_earlier(days, period - length) if period > length else days
        counts = covered.select("day", F.hll_sketch_estimate("customers").alias(f"active_{period}_day{'s' * (period > 1)}"))
        found = found.join(counts, "day")
    return found
