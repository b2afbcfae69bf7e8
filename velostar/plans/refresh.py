"""The recurring refresh of a warehouse: extend, add what is missing, correct what came late.

A refresh sees the raw rows that had been written by the end of its run day. Dimension members that are
stored already never change, new ones are added, the calendar grows to the run day, and the sales fact is
rebuilt from all visible rows, so that late lines and revisions correct earlier facts. The five tables and
a record of what changed are published as one version; a refresh that stops half way leaves nothing that
a reader or a later refresh would see.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.operators import clean, dimensions
from velostar.operators.keys import insert_missing
from velostar.plans.star import CALENDAR_START, STAR_DDL, calendar_end, shuffles_for, write_fact
from velostar.plans.storage import VersionedTables, new_version, shared_dir, write_table, write_tables
from velostar.sources.raw import Sources

DIMENSION_KEYS = {"dim_customer": "customer_key", "dim_product": "product_key", "dim_employee": "employee_key"}
#: The refreshed fact keeps the time of day of its orders, by which its rows are told apart.
FACT_DDL = f"order_date timestamp_ntz, {STAR_DDL['fact_sales']}"
FACT_KEY = ["order_date", "customer_key", "product_key"]
FACT_VALUES = ["total_sales_amount", "quantity_sold", "SalesRepID", "SalesRepName"]
CHANGES_DDL = "run_day date, table_name string, row_count bigint, rows_added bigint, rows_changed bigint, rows_removed bigint"


class VisibleSources:
    """The raw rows that had been written by the end of a day."""

    def __init__(self, src: Sources, day: dt.date):
        self.src, self.day = src, day

    def __getattr__(self, name: str) -> DataFrame:
        return self.src.table(name).where(F.to_date("modified_date") <= F.lit(self.day))


def fact_changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """One row that compares two versions of the fact: row_count, rows_added, rows_changed, rows_removed.

    Rows match on order time, customer and product. Fact ids may shift when rows are added and do not count.
    """
    sides = [df.select(F.struct(*FACT_KEY).alias("key"), F.struct(*FACT_VALUES).alias(name)) for df, name in ((now, "now"), (before, "before"))]
    both = sides[0].join(sides[1], "key", "full")
    kept = F.col("now").isNotNull() & F.col("before").isNotNull()
    return both.agg(
        F.count("now").alias("row_count"),
        F.count_if(F.col("before").isNull()).alias("rows_added"),
        F.count_if(kept & ~F.col("now").eqNullSafe(F.col("before"))).alias("rows_changed"),
        F.count_if(F.col("now").isNull()).alias("rows_removed"),
    )


def refresh_star(spark: SparkSession, raw_dir: str, warehouse: str | None = None, run_day: str | dt.date | None = None) -> DataFrame:
    """Refresh the warehouse from ``raw_dir`` as of ``run_day`` (today by default) and say what changed.

    The first refresh fills an empty warehouse; running one again changes nothing. Returns one row per
    table: run_day, table_name, row_count, rows_added, rows_changed, rows_removed.
    """
    day, shared = calendar_end(run_day), shared_dir(spark)
    store = VersionedTables(spark, warehouse or f"{shared}/velostar/refreshed")
    src, version, last = VisibleSources(Sources(spark, raw_dir), day), new_version(), store.latest()

    built = {
        "dim_customer": dimensions.customer_dim(src.buyers, src.persons, src.email_addresses, src.addresses, src.state_provinces),
        "dim_product": dimensions.product_dim(src.products, src.price_history),
        "dim_employee": dimensions.employee_dim(src.employees),
    }
    if last:
        built = {name: insert_missing(store.read(last.version, name, STAR_DDL[name]), rows, DIMENSION_KEYS[name]) for name, rows in built.items()}
    built["dim_date"] = dimensions.date_dim(spark, CALENDAR_START, day)
    stored = write_tables({name: (rows, store.table_path(version, name), STAR_DDL[name]) for name, rows in built.items()})
    with shuffles_for(src.order_lines):
        headers, lines = clean.clean_order_headers(src.order_headers), clean.clean_order_lines(src.order_lines)
        fact = write_fact(store, version, headers, lines, dimensions.employee_dim(src.employees), ddl=FACT_DDL)

    before = dict(last.row_counts) if last else {}
    counts, changes = {}, []
    for name, rows in stored.items():
        counts[name] = rows.count()
        grown = counts[name] - before.get(name, 0)
        changes.append((name, counts[name], max(grown, 0), 0, max(-grown, 0)))
    old_fact = store.read(last.version, "fact_sales", FACT_DDL) if last else fact.limit(0)
    changes.append(("fact_sales", *fact_changes(fact, old_fact).first()))
    counts["fact_sales"] = changes[-1][1]
    record = spark.createDataFrame([(day, *change) for change in changes], CHANGES_DDL).coalesce(1)
    report = write_table(record, store.table_path(version, "changes"), CHANGES_DDL)
    store.commit(version, day.isoformat(), counts)
    return report


def replay_refreshes(spark: SparkSession, raw_dir: str, run_days: Sequence[str | dt.date]) -> DataFrame:
    """Fill a new warehouse by refreshes on several days in turn, and return what each of them changed.

    This is how a warehouse gets the history that it would have had with regular refreshes.
    """
    warehouse = f"{shared_dir(spark)}/velostar/replayed/{new_version()}"
    return reduce(DataFrame.unionByName, [refresh_star(spark, raw_dir, warehouse, day) for day in run_days])
