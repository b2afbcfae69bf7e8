"""Keyed operators and the calendar, checked against brute-force Python."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from velostar.operators import clean
from velostar.operators.dimensions import date_dim, date_dim_days
from velostar.operators.keys import insert_missing, latest_per_key, surrogate_keys
from velostar.sources.schemas import ORDER_HEADERS, ORDER_LINES


def test_surrogate_keys_follow_the_sort_order_under_any_partitioning(spark):
    # A third of the rows share one day, to exercise a hot sort-key prefix.
    rows = [(dt.datetime(2024, 1, 1), c, p) for c in range(40) for p in range(5)]
    rows += [(dt.datetime(2024, 1, 2 + i % 20, i % 24), i, 1) for i in range(400)]
    df = spark.createDataFrame(rows, "order_date timestamp_ntz, customer_key long, product_key long")
    expected = {r: i + 1 for i, r in enumerate(sorted(rows))}
    for parts in (1, 3, 8, 17):
        out = surrogate_keys(df.repartition(parts), ["order_date", "customer_key", "product_key"], "id", parts)
        got = {(r.order_date, r.customer_key, r.product_key): r.id for r in out.collect()}
        assert got == expected


def test_surrogate_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert surrogate_keys(df, ["k"], "id").count() == 0


def test_latest_per_key_takes_the_first_row_in_order(spark):
    df = spark.createDataFrame(
        [(1, 3, "a"), (1, 5, "b"), (1, 5, "b"), (2, 1, None), (2, 1, "c")], "k int, v int, s string"
    )
    out = latest_per_key(df, ["k"], [F.col("v").desc(), F.col("s").asc_nulls_first()])
    assert sorted(map(tuple, out.collect()), key=lambda r: r[0]) == [(1, 5, "b"), (2, 1, None)]


def test_insert_missing_keeps_existing_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old"), (2, "old")], "k int, v string")
    incoming = spark.createDataFrame([(2, "new"), (3, "new"), (3, "new")], "k int, v string")
    once = insert_missing(target, incoming.dropDuplicates(), "k")
    twice = insert_missing(once, incoming.dropDuplicates(), "k")
    assert sorted(map(tuple, once.collect())) == [(1, "old"), (2, "old"), (3, "new")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def _sunday_week(d: dt.date) -> int:
    """Count Sunday-started weeks from 1 January, which is always in week 1."""
    week, day = 1, dt.date(d.year, 1, 1)
    while day < d:
        day += dt.timedelta(days=1)
        if day.isoweekday() == 7:
            week += 1
    return week


def test_calendar_matches_a_day_by_day_count(spark):
    start, end = dt.date(2015, 12, 20), dt.date(2017, 1, 10)
    rows = date_dim(spark, start, end).collect()
    assert len(rows) == date_dim_days(start, end) == (end - start).days + 1
    for r in rows:
        d = r.full_date
        assert r.date_key == d.year * 10000 + d.month * 100 + d.day
        assert (r.year, r.month, r.day) == (d.year, d.month, d.day)
        assert r.quarter == (d.month - 1) // 3 + 1
        assert r.day_of_week == d.isoweekday() % 7 + 1
        assert r.week == _sunday_week(d)


def test_calendar_is_empty_when_bounds_are_reversed(spark):
    assert date_dim(spark, "2020-01-02", "2020-01-01").count() == 0


def test_conform_inserts_by_name_with_missing_columns_null(spark):
    from velostar.operators.schema import conform, evolve_schema

    df = spark.createDataFrame([(2, "x", 1.5)], "b int, a string, extra double")
    out = conform(df, "a string, b bigint, c date")
    assert out.dtypes == [("a", "string"), ("b", "bigint"), ("c", "date")]
    assert tuple(out.collect()[0]) == ("x", 2, None)
    evolved = evolve_schema(out, add={"SalesRepID": "bigint", "b": "string"}, drop=["c"])
    assert evolved.dtypes == [("a", "string"), ("b", "bigint"), ("SalesRepID", "bigint")]
    assert tuple(evolved.collect()[0]) == ("x", 2, None)


def test_insert_missing_adds_columns_that_an_older_table_lacks(spark):
    older = spark.createDataFrame([(1, "a")], "k int, v string")
    incoming = spark.createDataFrame([(1, "x", 5), (2, "b", 6)], "k int, v string, rank int")
    loaded = insert_missing(older, incoming, "k")
    assert {tuple(r) for r in loaded.collect()} == {(1, "a", None), (2, "b", 6)}


@pytest.mark.parametrize("cleaned, schema", [(clean.clean_order_lines, ORDER_LINES), (clean.clean_order_headers, ORDER_HEADERS)])
def test_order_feeds_are_sorted_once_and_only_after_they_are_dealt(spark, cleaned, schema):
    plan = cleaned(spark.createDataFrame([], schema))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and plan.count("Exchange ") == 1
    assert plan.index("Sort [") < plan.index("Exchange ")
