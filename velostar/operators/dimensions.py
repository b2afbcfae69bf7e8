"""Dimension loads: calendar, customer, product and employee."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.functions import date_key, full_name, sunday_week_of_year
from velostar.operators.keys import latest_per_key

DIM_DATE_COLUMNS = ["date_key", "full_date", "day", "month", "year", "quarter", "day_of_week", "week"]
DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_name", "address", "city", "state", "country", "phone", "email",
]
DIM_PRODUCT_COLUMNS = [
    "product_key", "product_name", "product_category", "product_subcategory", "price",
    "product_description",
]
DIM_EMPLOYEE_COLUMNS = ["employee_key", "employee_name", "job_title", "department", "hire_date"]

# The member that sales without a known representative are attributed to.
UNKNOWN_EMPLOYEE_KEY = 0
UNKNOWN_EMPLOYEE_NAME = "Unknown"
UNKNOWN_EMPLOYEE_TITLE = "Sales Representative"


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_dim(spark: SparkSession, start: str | dt.date = "2000-01-01", end: str | dt.date | None = None) -> DataFrame:
    """One row per calendar day from start to end, both included; empty if start > end.

    Weekdays count from Sunday = 1 and weeks start on Sunday, with week 1 holding 1 January.
    The row count is known before anything runs, so the calendar is a bounded table that joins
    may broadcast.
    """
    first = _as_date(start)
    last = _as_date(end) if end is not None else dt.date.today()
    days = max((last - first).days + 1, 0)
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("full_date")).select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.dayofmonth("full_date").alias("day"),
        F.month("full_date").alias("month"),
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.dayofweek("full_date").alias("day_of_week"),
        sunday_week_of_year("full_date").alias("week"),
    )


def date_dim_days(start: str | dt.date, end: str | dt.date) -> int:
    """Number of rows date_dim(start, end) holds."""
    return max((_as_date(end) - _as_date(start)).days + 1, 0)


def newest_email(email_addresses: DataFrame) -> DataFrame:
    """Newest email row per person: latest modified_date, then email_address (NULL first),
    then email_address_id. Exact repeated rows change nothing."""
    return latest_per_key(
        email_addresses,
        ["business_entity_id"],
        [
            F.col("modified_date").desc(),
            F.col("email_address").asc_nulls_first(),
            F.col("email_address_id").asc(),
        ],
    ).select("business_entity_id", "email_address_id", "email_address", "modified_date")


def customer_dim(
    buyers: DataFrame,
    persons: DataFrame,
    email_addresses: DataFrame,
    addresses: DataFrame,
    state_provinces: DataFrame,
) -> DataFrame:
    """One row per customer that has a person, an email, a phone and an address in a known state.

    Of all (email, phone, address) combinations a customer has, the one kept has the newest
    email, then the lowest email text (NULL first), then the lowest phone number (NULL first),
    then the lowest address id. Because that order looks at the email first, then the phone,
    then the address, the best combination is the best of each, chosen separately per person;
    the cross product of a person's emails, phones and addresses is never built.
    """
    best_email = newest_email(email_addresses).select(
        F.col("business_entity_id").alias("person_id"), F.col("email_address").alias("email")
    )
    numbers = F.transform("phones", lambda p: p["phone_number"])
    people = persons.where(F.size("phones") > 0).select(
        F.col("business_entity_id").alias("person_id"),
        full_name("first_name", "last_name").alias("customer_name"),
        F.when(F.exists(numbers, lambda n: n.isNull()), F.lit(None).cast("string"))
        .otherwise(F.array_min(numbers))
        .alias("phone"),
    )
    located = addresses.join(
        state_provinces.select(
            "state_province_id", F.col("name").alias("state"), F.col("country_name").alias("country")
        ),
        on="state_province_id",
        how="inner",
    )
    best_address = (
        located.groupBy(F.col("business_entity_id").alias("person_id"))
        .agg(F.min(F.struct("address_id", "address_line1", "city", "state", "country")).alias("a"))
        .select(
            "person_id",
            F.col("a.address_line1").alias("address"),
            F.col("a.city").alias("city"),
            F.col("a.state").alias("state"),
            F.col("a.country").alias("country"),
        )
    )
    return (
        buyers.select(F.col("customer_id").alias("customer_key"), "person_id")
        .join(people, on="person_id", how="inner")
        .join(best_email, on="person_id", how="inner")
        .join(best_address, on="person_id", how="inner")
        .select(*DIM_CUSTOMER_COLUMNS)
    )


def newest_price(price_history: DataFrame) -> DataFrame:
    """Newest price row per product: latest modified_date, then lowest list_price, then
    earliest start_date. Exact repeated rows change nothing."""
    return latest_per_key(
        price_history,
        ["product_id"],
        [F.col("modified_date").desc(), F.col("list_price").asc(), F.col("start_date").asc()],
    ).select("product_id", "start_date", "end_date", "list_price", "modified_date")


def product_dim(products: DataFrame, price_history: DataFrame, culture: str = "en") -> DataFrame:
    """Sold products (with a subcategory) that have a price row and a text in ``culture``.

    The price is the newest price row's list price rounded to cents; the description is the
    matching text with the lowest description id. Culture codes are compared after removing
    trailing blanks. Products sharing a name stay separate rows.
    """
    texts = F.filter("descriptions", lambda d: F.rtrim(d["culture_id"]) == F.lit(culture))
    described = products.where(F.col("product_subcategory_id").isNotNull()).select(
        F.col("product_id").alias("product_key"),
        F.col("name").alias("product_name"),
        F.col("category_name").alias("product_category"),
        F.col("subcategory_name").alias("product_subcategory"),
        F.array_min(
            F.transform(texts, lambda d: F.struct(d["description_id"].alias("id"), d["description"].alias("text")))
        ).alias("_text"),
    ).where(F.col("_text").isNotNull())
    price = newest_price(price_history).select(
        F.col("product_id").alias("product_key"), F.col("list_price").cast("decimal(10,2)").alias("price")
    )
    return described.join(price, on="product_key", how="inner").select(
        "product_key",
        "product_name",
        "product_category",
        "product_subcategory",
        "price",
        F.col("_text.text").alias("product_description"),
    )


def employee_rows(employees: DataFrame) -> DataFrame:
    """One row per employee and open department stint (end_date NULL); not deduplicated."""
    return (
        employees.select(
            F.col("business_entity_id").alias("employee_key"),
            full_name("first_name", "last_name").alias("employee_name"),
            "job_title",
            "hire_date",
            F.explode(F.filter("department_history", lambda s: s["end_date"].isNull())).alias("stint"),
        )
        .select(
            "employee_key",
            "employee_name",
            "job_title",
            F.col("stint.department_name").alias("department"),
            "hire_date",
        )
    )


def unknown_member(employee_dim_rows: DataFrame) -> DataFrame:
    """Add the Unknown representative (key 0) with no department or hire date."""
    spark = employee_dim_rows.sparkSession
    unknown = spark.range(1).select(
        F.lit(UNKNOWN_EMPLOYEE_KEY).cast("long").alias("employee_key"),
        F.lit(UNKNOWN_EMPLOYEE_NAME).alias("employee_name"),
        F.lit(UNKNOWN_EMPLOYEE_TITLE).alias("job_title"),
        F.lit(None).cast("string").alias("department"),
        F.lit(None).cast("date").alias("hire_date"),
    )
    return employee_dim_rows.unionByName(unknown)


def employee_dim(employees: DataFrame) -> DataFrame:
    """Employee dimension: open department stints plus the Unknown member."""
    return unknown_member(employee_rows(employees)).select(*DIM_EMPLOYEE_COLUMNS)


def employee_names(dim_employee: DataFrame) -> DataFrame:
    """One name per employee key, for looking names up without repeating fact rows."""
    return dim_employee.groupBy("employee_key").agg(F.min("employee_name").alias("employee_name"))
