"""The sales fact: order lines summed per order timestamp, customer and product.

Representatives are attributed two ways. ``by order`` (the default) gives each fact row the
lowest sales person id among the orders it sums. ``legacy`` reproduces the original warehouse
load: a representative picked by order day, then overwritten where the fact id happens to equal
an order id. The legacy way is kept for comparison and audit, not because it is right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.functions import cents, date_key
from velostar.operators.dimensions import (
    UNKNOWN_EMPLOYEE_KEY,
    UNKNOWN_EMPLOYEE_NAME,
    employee_names,
)
from velostar.operators.keys import surrogate_keys

FACT_COLUMNS = [
    "fact_sales_id",
    "order_date_key",
    "customer_key",
    "product_key",
    "total_sales_amount",
    "quantity_sold",
    "SalesRepID",
    "SalesRepName",
]
GRAIN = ["order_date", "customer_key", "product_key"]


def sales_grain(clean_headers: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """Lines joined to their current header and summed per (order_date, customer, product).

    Lines without a header drop out; every status counts. The amount is rounded to cents once
    per row. ``order_rep`` is the lowest non-NULL sales person of the row's orders, or NULL.
    The sums are partial-aggregated before the shuffle, so a hot product costs one row per
    task on the wire.
    """
    heads = clean_headers.select("sales_order_id", "order_date", "customer_id", "sales_person_id")
    lines = clean_lines.select("sales_order_id", "product_id", "order_qty", "line_total")
    return (
        lines.join(heads, on="sales_order_id", how="inner")
        .groupBy(
            F.col("order_date"),
            F.col("customer_id").alias("customer_key"),
            F.col("product_id").alias("product_key"),
        )
        .agg(
            F.sum("line_total").alias("_amount"),
            F.sum("order_qty").alias("_qty"),
            F.min("sales_person_id").alias("order_rep"),
        )
        .select(
            "order_date",
            date_key("order_date").alias("order_date_key"),
            "customer_key",
            "product_key",
            cents("_amount").alias("total_sales_amount"),
            F.col("_qty").cast("int").alias("quantity_sold"),
            "order_rep",
        )
    )


def number_fact(grain: DataFrame, partitions: int | None = None) -> DataFrame:
    """Give each grain row its fact_sales_id, 1..N ordered by order_date, customer, product."""
    return surrogate_keys(grain, GRAIN, "fact_sales_id", partitions)


def rep_name_backfill(fact: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """SalesRepName = the dimension's name for SalesRepID; NULL where the key is absent."""
    names = employee_names(dim_employee)
    return (
        fact.drop("SalesRepName")
        .join(names, fact["SalesRepID"] == names["employee_key"], "left")
        .withColumnRenamed("employee_name", "SalesRepName")
        .drop("employee_key")
    )


def unknown_rep_default(fact: DataFrame) -> DataFrame:
    """Where SalesRepID is NULL, set it to the Unknown member (0, 'Unknown').

    A known id whose name is missing keeps its NULL name. Both columns are computed from the
    old id in one projection.
    """
    missing = F.col("SalesRepID").isNull()
    return fact.withColumns(
        {
            "SalesRepID": F.when(missing, F.lit(UNKNOWN_EMPLOYEE_KEY).cast("long")).otherwise(F.col("SalesRepID")),
            "SalesRepName": F.when(missing, F.lit(UNKNOWN_EMPLOYEE_NAME)).otherwise(F.col("SalesRepName")),
        }
    )


def rep_by_order_undefaulted(numbered_grain: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """The order-attributed fact before Unknown is filled in: SalesRepID may be NULL."""
    fact = numbered_grain.withColumn("SalesRepID", F.col("order_rep"))
    return rep_name_backfill(fact, dim_employee)


def rep_by_order(numbered_grain: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """The published fact: each row carries the lowest sales person of its orders, else 0."""
    fact = numbered_grain.withColumn(
        "SalesRepID", F.coalesce(F.col("order_rep"), F.lit(UNKNOWN_EMPLOYEE_KEY).cast("long"))
    )
    return rep_name_backfill(fact, dim_employee)


def known_rep_days(clean_headers: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Per order day, the headers' sales persons that are employees of the dimension.

    Columns: order_date_key, sales_person_id. Used by the day-based attribution and its audit.
    """
    keys = dim_employee.select(F.col("employee_key").alias("sales_person_id")).distinct()
    return clean_headers.select(
        date_key("order_date").alias("order_date_key"), "sales_person_id"
    ).join(keys, on="sales_person_id", how="left_semi")


def rep_by_date(fact: DataFrame, clean_headers: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Legacy step 1: SalesRepID = the lowest known employee who sold on the row's order day.

    Headers are reduced to one row per day before joining, so the join is one fact row to at
    most one day row; the per-day table has one row per distinct order day.
    """
    per_day = (
        known_rep_days(clean_headers, dim_employee)
        .groupBy("order_date_key")
        .agg(F.min("sales_person_id").alias("SalesRepID"))
    )
    return fact.drop("SalesRepID").join(per_day, on="order_date_key", how="left")


def rep_by_fact_id(fact: DataFrame, clean_headers: DataFrame) -> DataFrame:
    """Legacy step 2: where fact_sales_id equals a sales_order_id, take that header's sales
    person, even when it is NULL. Rows with no such header keep their id."""
    heads = clean_headers.select(
        F.col("sales_order_id").alias("_order_id"),
        F.col("sales_person_id").alias("_order_rep"),
        F.lit(True).alias("_matched"),
    )
    return (
        fact.join(heads, fact["fact_sales_id"] == heads["_order_id"], "left")
        .withColumn(
            "SalesRepID",
            F.when(F.col("_matched"), F.col("_order_rep")).otherwise(F.col("SalesRepID")),
        )
        .drop("_order_id", "_order_rep", "_matched")
    )


def legacy_undefaulted(numbered_grain: DataFrame, clean_headers: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Legacy attribution after its two rep updates, before names and defaults."""
    by_day = rep_by_date(numbered_grain, clean_headers, dim_employee)
    return rep_by_fact_id(by_day, clean_headers)


def legacy_attribution(numbered_grain: DataFrame, clean_headers: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """The legacy fact: day-based rep, overwritten by fact id = order id, named, defaulted."""
    updated = legacy_undefaulted(numbered_grain, clean_headers, dim_employee)
    return unknown_rep_default(rep_name_backfill(updated, dim_employee))


def fact_columns(fact: DataFrame) -> DataFrame:
    return fact.select(*FACT_COLUMNS)
