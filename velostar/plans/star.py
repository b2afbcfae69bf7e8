"""The warehouse load: raw extracts in, one published version of the star out.

``build_star`` cleans the order feeds, builds the calendar, the customer, product and
employee dimensions and the sales fact, audits them against the declared keys and lengths,
and publishes all of them as one version. ``published_star`` returns the version built from
the current inputs, building it first if there is none, so reports run on stored tables
instead of re-deriving the star each time.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.operators import audits, clean, dimensions, facts
from velostar.plans.storage import (
    VersionedTables,
    inputs_fingerprint,
    new_version,
    shared_dir,
    write_table,
    write_tables,
)
from velostar.sources.raw import Sources, table_path
from velostar.sources.schemas import ORDER_HEADERS, ORDER_LINES

log = logging.getLogger(__name__)

# So many a task of the load can sort and sum in its memory.
ROWS_PER_TASK = 1_000_000

# First day of the calendar; it runs to the day of the run unless told otherwise.
CALENDAR_START = "2000-01-01"

STAR_TABLES = ["dim_date", "dim_customer", "dim_product", "dim_employee", "fact_sales"]
STAGED_TABLES = ["clean_order_headers", "clean_order_lines"]
# Stored schemas of the published tables, so reading them back needs no footer scan.
STAR_DDL = {
    "dim_date": "date_key int, full_date date, day int, month int, year int, quarter int, day_of_week int, week int",
    "dim_customer": "customer_key bigint, customer_name string, address string, city string, state string, "
    "country string, phone string, email string",
    "dim_product": "product_key bigint, product_name string, product_category string, product_subcategory string, "
    "price decimal(10,2), product_description string",
    "dim_employee": "employee_key bigint, employee_name string, job_title string, department string, hire_date date",
    "fact_sales": "fact_sales_id bigint, order_date_key int, customer_key bigint, product_key bigint, "
    "total_sales_amount decimal(10,2), quantity_sold int, SalesRepID bigint, SalesRepName string",
    "clean_order_headers": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_HEADERS.fields),
    "clean_order_lines": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_LINES.fields),
    "constraint_violations": "table_name string, rule string, violations bigint",
}
GRAIN_DDL = (
    "order_date timestamp_ntz, order_date_key int, customer_key bigint, product_key bigint, "
    "total_sales_amount decimal(10,2), quantity_sold int, order_rep bigint"
)

STAR_INPUTS = [
    "order_headers", "order_lines", "buyers", "persons", "email_addresses", "addresses",
    "state_provinces", "employees", "products", "price_history",
]


@dataclass(frozen=True)
class Star:
    """The five star tables, plus the cleaned feeds they were built from."""

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_employee: DataFrame
    fact_sales: DataFrame
    clean_order_headers: DataFrame
    clean_order_lines: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}


def calendar_end(end: str | dt.date | None) -> dt.date:
    """The calendar's last day: the given one, or today."""
    if end is None:
        return dt.datetime.now(dt.timezone.utc).date()
    return dt.date.fromisoformat(end) if isinstance(end, str) else end


def shuffle_parts(spark: SparkSession, rows: int) -> int:
    """One partition for every ``ROWS_PER_TASK`` rows, and at least the session's usual number."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


@contextmanager
def shuffles_for(feed: DataFrame) -> Iterator[None]:
    """Inside, shuffles start with as many partitions as the rows of a raw feed need.

    A task then sorts no more rows of a large feed than of a small one, and does not spill them.
    Adaptive execution still merges partitions that turn out small.
    """
    conf, name = feed.sparkSession.conf, "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = conf.get(name, None)
    conf.set(name, str(max(int(before or 0), shuffle_parts(feed.sparkSession, feed.count()))))
    try:
        yield
    finally:
        if before is None:
            conf.unset(name)
        else:
            conf.set(name, before)


def write_fact(
    store: VersionedTables,
    version: str,
    headers: DataFrame,
    lines: DataFrame,
    employees: DataFrame,
    attribution: str = "order",
    ddl: str = STAR_DDL["fact_sales"],
) -> DataFrame:
    """Build the sales fact from written tables and write it into a version, with the columns of ``ddl``.

    The grain is staged so that numbering it (a range-partition sample, then a checkpoint) reads
    stored rows instead of running the join and aggregation twice.
    """
    grain = write_table(facts.sales_grain(headers, lines), store.table_path(version, "_fact_grain"), GRAIN_DDL)
    numbered = facts.number_fact(grain, shuffle_parts(grain.sparkSession, grain.count()))
    if attribution == "order":
        fact = facts.rep_by_order(numbered, employees)
    elif attribution == "legacy":
        fact = facts.legacy_attribution(numbered, headers, employees)
    else:
        raise ValueError(f"attribution must be 'order' or 'legacy', not {attribution!r}")
    return write_table(fact, store.table_path(version, "fact_sales"), ddl)


def build_star(
    spark: SparkSession,
    raw_dir: str,
    warehouse: str,
    start: str | dt.date = CALENDAR_START,
    end: str | dt.date | None = None,
    attribution: str = "order",
    fingerprint: str = "",
) -> tuple[str, dict[str, int]]:
    """Load the star from the raw extracts in ``raw_dir`` and publish it under ``warehouse``.

    The cleaned feeds are written first and the fact is built from those written tables, so
    its plan does not reach back into the raw scans. The constraint audit runs on the written
    star before the commit; violations are stored beside the tables and logged. Returns the
    version id and the row count of each published table.
    """
    shared_dir(spark)  # the fact's ids are numbered over a checkpoint in the shared folder
    store = VersionedTables(spark, warehouse)
    version = new_version()
    src = Sources(spark, raw_dir)
    # A fact that was published alone from the same feeds is copied instead of built again.
    sales_print = fingerprint and attribution == "order" and sales_fingerprint(spark, raw_dir)
    sales = store.latest(sales_print) if sales_print else None
    feeds = {
        "clean_order_headers": lambda: clean.clean_order_headers(src.order_headers),
        "clean_order_lines": lambda: clean.clean_order_lines(src.order_lines),
    }

    with shuffles_for(src.order_lines):
        # The cleaned feeds and the dimensions do not depend on one another: they are written as
        # concurrent jobs.
        parts = {
            **{name: store.read(sales.version, name, STAR_DDL[name]) if sales else cleaned() for name, cleaned in feeds.items()},
            "dim_date": dimensions.date_dim(spark, start, calendar_end(end)),
            "dim_customer": dimensions.customer_dim(
                src.buyers, src.persons, src.email_addresses, src.addresses, src.state_provinces
            ),
            "dim_product": dimensions.product_dim(src.products, src.price_history),
            "dim_employee": dimensions.employee_dim(src.employees),
        }
        written = write_tables({name: (df, store.table_path(version, name), STAR_DDL[name]) for name, df in parts.items()})
        stored_headers = written.pop("clean_order_headers")
        stored_lines = written.pop("clean_order_lines")
        stored = written

        if sales:
            fact = store.read(sales.version, "fact_sales", STAR_DDL["fact_sales"])
            stored["fact_sales"] = write_table(fact, store.table_path(version, "fact_sales"), STAR_DDL["fact_sales"])
        else:
            stored["fact_sales"] = write_fact(store, version, stored_headers, stored_lines, stored["dim_employee"], attribution)

        audit_path = store.table_path(version, "_table_audit")
        audits.table_audit(stored).write.parquet(audit_path)
        audit = spark.read.schema(STAR_DDL["constraint_violations"]).parquet(audit_path)
        audit.where(F.col("rule") != audits.ROW_COUNT).write.parquet(
            store.table_path(version, "constraint_violations")
        )
    counts = {}
    for row in audit.where((F.col("rule") == audits.ROW_COUNT) | (F.col("violations") > 0)).collect():
        if row.rule == audits.ROW_COUNT:
            counts[row.table_name] = row.violations
        else:
            log.warning("star %s: %s %s has %d violations", version, row.table_name, row.rule, row.violations)

    store.commit(version, fingerprint, counts)
    if sales_print and not sales:
        store.commit(version, sales_print, counts)
    return version, counts


def star_fingerprint(spark: SparkSession, raw_dir: str, attribution: str, inputs: list[str] = STAR_INPUTS) -> str:
    """Identifies the input files of a load. The calendar is not part of it: a new day does not
    make the fact old."""
    return inputs_fingerprint(spark, [table_path(raw_dir, name) for name in inputs], attribution)


def sales_fingerprint(spark: SparkSession, raw_dir: str) -> str:
    """Identifies the input files that the sales fact alone is built from."""
    return star_fingerprint(spark, raw_dir, "order sales", ["order_headers", "order_lines", "employees"])


@dataclass(frozen=True)
class PublishedStar:
    """A committed star version, read back from the warehouse."""

    star: Star
    version: str
    row_counts: dict[str, int]
    constraint_violations: DataFrame


def published_star(
    spark: SparkSession,
    raw_dir: str,
    warehouse: str | None = None,
    start: str | dt.date = CALENDAR_START,
    end: str | dt.date | None = None,
    attribution: str = "order",
) -> PublishedStar:
    """The committed star built from the current files in ``raw_dir``, built first if needed.

    ``warehouse`` defaults to a folder under the session's shared checkpoint folder. The calendar
    runs to ``end``, by default today. It follows from its bounds alone, so where the stored one ends
    on another day it is made afresh, and no other table is touched.
    """
    last_day = calendar_end(end)
    first_day = dt.date.fromisoformat(start) if isinstance(start, str) else start
    root = warehouse or f"{shared_dir(spark)}/velostar/star"
    store = VersionedTables(spark, root)
    fingerprint = star_fingerprint(spark, raw_dir, attribution)
    cache_key = (f"{spark.sparkContext.applicationId}:{id(spark)}", root, f"{fingerprint}|{start}|{end}|{last_day}")
    if cache_key in _OPENED:
        return _OPENED[cache_key]
    commit = store.latest(fingerprint)
    if commit is None:
        build_star(spark, raw_dir, root, start, end, attribution, fingerprint)
        commit = store.latest(fingerprint)
    version = commit.version
    tables = {name: store.read(version, name, STAR_DDL[name]) for name in STAR_TABLES + STAGED_TABLES}
    counts = dict(commit.row_counts)
    days = max((last_day - first_day).days + 1, 0)
    if counts["dim_date"] != days:
        tables["dim_date"], counts["dim_date"] = dimensions.date_dim(spark, start, last_day), days
    opened = PublishedStar(
        star=Star(**tables),
        version=version,
        row_counts=counts,
        constraint_violations=store.read(version, "constraint_violations", STAR_DDL["constraint_violations"]),
    )
    _OPENED[cache_key] = opened
    return opened


SALES_TABLES = ["clean_order_headers", "clean_order_lines", "dim_employee", "fact_sales"]


@dataclass(frozen=True)
class Sales:
    """The sales fact with what it is built from; needs the order feeds and employees only."""

    clean_order_headers: DataFrame
    clean_order_lines: DataFrame
    dim_employee: DataFrame
    fact_sales: DataFrame


def published_sales(spark: SparkSession, raw_dir: str) -> Sales:
    """The committed sales fact of the current order files, built first if needed.

    It lies in the same warehouse as the star, whose versions serve it too.
    """
    root = f"{shared_dir(spark)}/velostar/star"
    store = VersionedTables(spark, root)
    fingerprint = sales_fingerprint(spark, raw_dir)
    cache_key = (f"{spark.sparkContext.applicationId}:{id(spark)}", root, fingerprint)
    if cache_key in _OPENED:
        return _OPENED[cache_key]
    commit = store.latest(fingerprint)
    if commit is None:
        version, src = new_version(), Sources(spark, raw_dir)
        with shuffles_for(src.order_lines):
            parts = {
                "clean_order_headers": clean.clean_order_headers(src.order_headers),
                "clean_order_lines": clean.clean_order_lines(src.order_lines),
                "dim_employee": dimensions.employee_dim(src.employees),
            }
            written = write_tables({name: (df, store.table_path(version, name), STAR_DDL[name]) for name, df in parts.items()})
            write_fact(store, version, *written.values())
        store.commit(version, fingerprint, {"fact_sales": 0})
        commit = store.latest(fingerprint)
    _OPENED[cache_key] = Sales(**{name: store.read(commit.version, name, STAR_DDL[name]) for name in SALES_TABLES})
    return _OPENED[cache_key]


# Published stars and facts already opened in this process, by session, warehouse and input fingerprint.
# A changed input file changes the fingerprint, so a stale star is never returned.
_OPENED: dict[tuple[str, str, str], PublishedStar | Sales] = {}


def star_row_counts(published: PublishedStar) -> DataFrame:
    """One row per published table: table_name, row_count."""
    spark = published.star.fact_sales.sparkSession
    rows = [
        F.struct(F.lit(name).alias("table_name"), F.lit(int(published.row_counts[name])).cast("long").alias("row_count"))
        for name in STAR_TABLES
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))
