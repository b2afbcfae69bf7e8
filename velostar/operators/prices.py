"""List prices over time: validity periods, versions, and what price changes did to sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def by_time() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy("start_date")


def price_periods(price_history: DataFrame) -> DataFrame:
    """product_id, start_date, list_price and next_start: a price holds until the next one starts.

    Rows equal in product_id and start_date are copies. The stored end dates are not used; the last
    period of a product has no next_start.
    """
    starts = price_history.groupBy("product_id", "start_date").agg(F.min("list_price").alias("list_price"))
    return starts.withColumn("next_start", F.lead("start_date").over(by_time()))


def price_versions(price_history: DataFrame) -> DataFrame:
    """The price history of each product with one row per change: neighbouring periods with equal
    prices become one version, numbered from 1, and a price that returns later is a new version."""
    before = F.lag("list_price").over(by_time())
    changed = price_periods(price_history).withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != F.col("list_price")))
    return changed.select(
        "product_id",
        F.row_number().over(by_time()).alias("version"),
        "list_price",
        F.col("start_date").alias("valid_from"),
        F.lead("start_date").over(by_time()).alias("valid_to"),
    )


def month_number(moment: Column) -> Column:
    return F.year(moment) * 12 + F.month(moment)


def sales_in_periods(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Each sale (product_id, order_date, ...) with the start_date of the period that holds it.

    ``periods`` has bounded periods (product_id, start_date, begin, until). Periods are listed once per
    calendar month they touch, and sales look for theirs among those of their product and month. That
    keeps the join an equality join, spreads a popular product over its months, and compares a sale with
    a handful of periods at most, however long the price history is.
    """
    last_moment = F.expr("until - INTERVAL '0.000001' SECOND")
    months = F.sequence(month_number(F.col("begin")), month_number(last_moment))
    by_month = periods.select("product_id", "start_date", "begin", "until", F.explode(months).alias("month"))
    placed = sales.withColumn("month", month_number(F.col("order_date")))
    held = (F.col("order_date") >= F.col("begin")) & (F.col("order_date") < F.col("until"))
    return placed.join(by_month, ["product_id", "month"]).where(held).drop("month", "begin", "until")


def price_change_impact(sales: DataFrame, price_history: DataFrame) -> DataFrame:
    """Daily sales volume in each price period, beside that of the product's period before.

    ``sales`` has product_id, order_date, quantity and revenue, and should be a stored table. Periods are
    cut to the span from the first to the last day with a sale of any product; those outside drop out.
    """
    ends = sales.agg(*[F.to_date(f("order_date")).cast("string") for f in (F.min, F.max)]).first()
    first, last = (F.lit(day).cast("timestamp_ntz") for day in ends)
    bounded = (
        price_periods(price_history)
        .withColumn("begin", F.greatest(F.col("start_date"), first))
        .withColumn("until", F.least(F.col("next_start"), last + F.expr("INTERVAL '1' DAY")))
        .where((F.col("begin") < F.col("until")) & first.isNotNull())
    )
    sold = sales_in_periods(sales, bounded.select("product_id", "start_date", "begin", "until")).groupBy("product_id", "start_date").agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))
    observed = F.expr("timestampdiff(MICROSECOND, begin, until)") / 86_400_000_000
    rows = (
        bounded.join(sold, ["product_id", "start_date"], "left")
        .withColumn("observed_days", observed)
        .withColumn("quantity", F.coalesce("quantity", F.lit(0)).cast("bigint"))
        .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(38,6)"))
        .withColumn("daily_quantity", F.col("quantity") / F.col("observed_days"))
    )

    def over_before(name: str) -> Column:
        value = F.col(name).cast("double")
        before = F.lag(value).over(by_time())
        return value / F.when(before != 0, before)

    return rows.select(
        "product_id", "start_date", "list_price", "observed_days", "quantity", "revenue", "daily_quantity",
        over_before("list_price").alias("price_ratio"), over_before("daily_quantity").alias("volume_ratio"),
    )
