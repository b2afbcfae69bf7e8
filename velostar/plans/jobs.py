"""Runnable jobs: each takes a SparkSession and the folder of raw extracts.

Report and audit jobs run on the published star built from that folder (building and
publishing it first if the inputs changed), so a run of many reports loads the star once.
Jobs that write tables put them under the session's shared folder (spark.checkpoint.dir).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.operators import audits as audit_ops
from velostar.operators import clean, dimensions, facts
from velostar.operators.keys import insert_missing
from velostar.plans import forecasts, reports
from velostar.plans.star import (
    STAR_DDL,
    Sales,
    Star,
    published_sales,
    published_star,
    shuffles_for,
    star_row_counts,
)
from velostar.plans.storage import VersionedTables, new_version, shared_dir, write_table, write_tables
from velostar.sources.raw import Sources


def _star(spark: SparkSession, raw_dir: str, calendar_end: str | None = None) -> Star:
    """The published star; its calendar runs to ``calendar_end``, by default the day of the run."""
    return published_star(spark, raw_dir, end=calendar_end).star


def _inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Sources(spark, raw_dir).inventory


# --- Loads -----------------------------------------------------------------------------------


def build_star(spark: SparkSession, raw_dir: str, calendar_end: str | None = None) -> DataFrame:
    """Publish the star for ``raw_dir`` (if not yet published) and report its row counts.

    The calendar runs to ``calendar_end``, by default the day of the run.
    """
    return star_row_counts(published_star(spark, raw_dir, end=calendar_end))


def _written(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write a job's table as a new version of its own and read it back."""
    return write_table(rows, f"{shared_dir(spark)}/velostar/{name}/v={new_version()}", STAR_DDL[name])


def clean_order_headers(spark: SparkSession, raw_dir: str) -> DataFrame:
    feed = Sources(spark, raw_dir).order_headers
    with shuffles_for(feed):
        return _written(spark, "clean_order_headers", clean.clean_order_headers(feed))


def clean_order_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    feed = Sources(spark, raw_dir).order_lines
    with shuffles_for(feed):
        return _written(spark, "clean_order_lines", clean.clean_order_lines(feed))


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    src = Sources(spark, raw_dir)
    customers = dimensions.customer_dim(src.buyers, src.persons, src.email_addresses, src.addresses, src.state_provinces)
    return _written(spark, "dim_customer", customers)


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    src = Sources(spark, raw_dir)
    return _written(spark, "dim_product", dimensions.product_dim(src.products, src.price_history))


def dim_employee(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _written(spark, "dim_employee", dimensions.employee_dim(Sources(spark, raw_dir).employees))


def fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return published_sales(spark, raw_dir).fact_sales


def _numbered_grain(star: Star | Sales) -> DataFrame:
    """The published fact's grain rows and ids, with the lowest rep of their orders
    (``order_rep``, NULL if none) recovered from the stored fact."""
    return star.fact_sales.select(
        "fact_sales_id",
        "order_date_key",
        "customer_key",
        "product_key",
        "total_sales_amount",
        "quantity_sold",
        F.when(F.col("SalesRepID") != dimensions.UNKNOWN_EMPLOYEE_KEY, F.col("SalesRepID")).alias("order_rep"),
    )


def fact_sales_legacy_attribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The fact with representatives assigned the legacy way (by order day, then by fact id
    equal to order id), written as its own table."""
    sales = published_sales(spark, raw_dir)
    legacy = facts.fact_columns(
        facts.legacy_attribution(_numbered_grain(sales), sales.clean_order_headers, sales.dim_employee)
    )
    path = f"{shared_dir(spark)}/velostar/fact_sales_legacy/v={new_version()}"
    legacy.write.parquet(path)
    return spark.read.parquet(path)


def _incremental(spark: SparkSession, name: str, target: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    merged = insert_missing(target, incoming, key)
    path = f"{shared_dir(spark)}/velostar/{name}/v={new_version()}"
    merged.write.parquet(path)
    return spark.read.parquet(path)


def load_dim_customer_incremental(spark: SparkSession, raw_dir: str, target: DataFrame) -> DataFrame:
    """Add to an existing customer dimension the customers built from ``raw_dir`` whose key it
    lacks; existing rows stay as they are. Written as a new table version."""
    src = Sources(spark, raw_dir)
    incoming = dimensions.customer_dim(src.buyers, src.persons, src.email_addresses, src.addresses, src.state_provinces)
    return _incremental(spark, "dim_customer", target, incoming, "customer_key")


def load_dim_product_incremental(spark: SparkSession, raw_dir: str, target: DataFrame) -> DataFrame:
    """Add products whose key the existing dimension lacks; existing rows keep their price."""
    src = Sources(spark, raw_dir)
    incoming = dimensions.product_dim(src.products, src.price_history)
    return _incremental(spark, "dim_product", target, incoming, "product_key")


def load_dim_employee_incremental(spark: SparkSession, raw_dir: str, target: DataFrame) -> DataFrame:
    """Add every employee row whose key does not occur in the existing dimension."""
    incoming = dimensions.employee_dim(Sources(spark, raw_dir).employees)
    return _incremental(spark, "dim_employee", target, incoming, "employee_key")


# --- Audits ----------------------------------------------------------------------------------


def latest_email_per_person(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dimensions.newest_email(Sources(spark, raw_dir).email_addresses)


def latest_list_price(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dimensions.newest_price(Sources(spark, raw_dir).price_history)


def rep_name_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    sales = published_sales(spark, raw_dir)
    undefaulted = facts.rep_by_order_undefaulted(_numbered_grain(sales), sales.dim_employee)
    return audit_ops.rep_name_lookup(undefaulted, sales.dim_employee)


def unassigned_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    sales = published_sales(spark, raw_dir)
    return audit_ops.unassigned_sales(facts.rep_by_order_undefaulted(_numbered_grain(sales), sales.dim_employee))


def unassigned_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    sales = published_sales(spark, raw_dir)
    legacy = facts.legacy_undefaulted(_numbered_grain(sales), sales.clean_order_headers, sales.dim_employee)
    return audit_ops.unassigned_orders(sales.clean_order_headers, legacy)


def constraint_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The constraint audit stored with the published star."""
    return published_star(spark, raw_dir).constraint_violations


def audit_order_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    src = Sources(spark, raw_dir)
    return audit_ops.audit_order_totals(clean.clean_order_headers(src.order_headers), clean.clean_order_lines(src.order_lines))


def orphan_order_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    src = Sources(spark, raw_dir)
    return audit_ops.orphan_order_lines(clean.clean_order_lines(src.order_lines), src.order_headers, src.products)


def audit_fact_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    sales = published_sales(spark, raw_dir)
    return audit_ops.audit_fact_reconciliation(sales.clean_order_headers, sales.clean_order_lines, sales.fact_sales)


def order_feed_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write every raw order row that breaks a rule to the quarantine table, once per rule,
    and return the count per table, row id and rule."""
    src = Sources(spark, raw_dir)
    path = f"{shared_dir(spark)}/velostar/quarantine/v={new_version()}"
    clean.quarantine_rows(src.order_headers, src.order_lines).write.parquet(path)
    return (
        spark.read.parquet(path)
        .groupBy("table_name", "row_id", "rule")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def dates_with_several_reps(spark: SparkSession, raw_dir: str) -> DataFrame:
    src = Sources(spark, raw_dir)
    return audit_ops.dates_with_several_reps(clean.clean_order_headers(src.order_headers), dimensions.employee_dim(src.employees))


def fact_rows_outside_dimensions(spark: SparkSession, raw_dir: str, calendar_end: str | None = None) -> DataFrame:
    star = _star(spark, raw_dir, calendar_end)
    return audit_ops.fact_rows_outside_dimensions(
        star.fact_sales, star.dim_customer, star.dim_product, star.dim_employee, star.dim_date
    )


def attribution_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue and rows per representative under order-based and legacy attribution."""
    sales = published_sales(spark, raw_dir)
    legacy = facts.legacy_attribution(_numbered_grain(sales), sales.clean_order_headers, sales.dim_employee)

    def per_rep(fact: DataFrame, revenue: str, rows: str) -> DataFrame:
        return fact.groupBy("SalesRepID").agg(
            F.sum("total_sales_amount").alias(revenue), F.count(F.lit(1)).alias(rows)
        )

    both = per_rep(sales.fact_sales, "_or", "_on").join(per_rep(legacy, "_lr", "_ln"), "SalesRepID", "full")
    return both.select(
        "SalesRepID",
        F.coalesce("_or", F.lit(0)).cast("decimal(20,2)").alias("Order_Revenue"),
        F.coalesce("_lr", F.lit(0)).cast("decimal(20,2)").alias("Legacy_Revenue"),
        F.coalesce("_on", F.lit(0)).cast("long").alias("Order_Rows"),
        F.coalesce("_ln", F.lit(0)).cast("long").alias("Legacy_Rows"),
    ).orderBy("SalesRepID")


# --- Reports ---------------------------------------------------------------------------------


def sales_by_product_city_rep(spark, raw_dir):
    return reports.sales_by_product_city_rep(_star(spark, raw_dir))


def top_selling_products(spark, raw_dir):
    return reports.top_selling_products(_star(spark, raw_dir))


def daily_sales(spark, raw_dir):
    return reports.daily_sales(_star(spark, raw_dir))


def sales_by_city(spark, raw_dir):
    return reports.sales_by_city(_star(spark, raw_dir))


def top_customers(spark, raw_dir):
    return reports.top_customers(_star(spark, raw_dir))


def purchase_patterns(spark, raw_dir):
    return reports.purchase_patterns(_star(spark, raw_dir))


def orders_by_location(spark, raw_dir):
    return reports.orders_by_location(_star(spark, raw_dir))


def customers_by_location(spark, raw_dir):
    return reports.customers_by_location(_star(spark, raw_dir))


def approx_customers_by_location(spark, raw_dir):
    return reports.approx_customers_by_location(_star(spark, raw_dir))


def inventory_levels(spark, raw_dir):
    src = Sources(spark, raw_dir)
    return reports.inventory_levels(dimensions.product_dim(src.products, src.price_history), src.inventory)


def high_turnover_products(spark, raw_dir):
    return reports.high_turnover_products(_star(spark, raw_dir))


def category_performance(spark, raw_dir):
    return reports.category_performance(_star(spark, raw_dir))


def pricing_impact(spark, raw_dir):
    return reports.pricing_impact(_star(spark, raw_dir))


def country_stock_and_sales(spark, raw_dir):
    return reports.country_stock_and_sales(_star(spark, raw_dir), _inventory(spark, raw_dir))


def low_stock_best_sellers(spark, raw_dir):
    return reports.low_stock_best_sellers(_star(spark, raw_dir), _inventory(spark, raw_dir))


def stock_and_pricing(spark, raw_dir):
    return reports.stock_and_pricing(_star(spark, raw_dir), _inventory(spark, raw_dir))


def rep_performance(spark, raw_dir):
    return reports.rep_performance(_star(spark, raw_dir))


def top_reps(spark, raw_dir):
    return reports.top_reps(_star(spark, raw_dir))


def department_sales(spark, raw_dir):
    return reports.department_sales(_star(spark, raw_dir))


def bottom_reps(spark, raw_dir):
    return reports.bottom_reps(_star(spark, raw_dir))


def rep_productivity(spark, raw_dir):
    return reports.rep_productivity(_star(spark, raw_dir))


def rep_sales_by_country(spark, raw_dir):
    return reports.rep_sales_by_country(_star(spark, raw_dir))


def rep_monthly_trend(spark, raw_dir, calendar_end=None):
    return reports.rep_monthly_trend(_star(spark, raw_dir, calendar_end))


def yearly_revenue(spark, raw_dir, calendar_end=None):
    return reports.yearly_revenue(_star(spark, raw_dir, calendar_end))


def quarterly_revenue(spark, raw_dir, calendar_end=None):
    return reports.quarterly_revenue(_star(spark, raw_dir, calendar_end))


def monthly_revenue(spark, raw_dir, calendar_end=None):
    return reports.monthly_revenue(_star(spark, raw_dir, calendar_end))


def peak_months(spark, raw_dir, calendar_end=None):
    return reports.peak_months(_star(spark, raw_dir, calendar_end))


def revenue_history(spark, raw_dir, calendar_end=None):
    return reports.revenue_history(_star(spark, raw_dir, calendar_end))


def revenue_moving_average(spark, raw_dir, calendar_end=None):
    return forecasts.revenue_moving_average(reports.monthly_revenue(_star(spark, raw_dir, calendar_end)))


def revenue_forecast_linear(spark, raw_dir, calendar_end=None):
    return forecasts.revenue_forecast_linear(reports.monthly_revenue(_star(spark, raw_dir, calendar_end)))


def revenue_seasonal_forecast(spark, raw_dir, calendar_end=None):
    return forecasts.revenue_seasonal_forecast(reports.monthly_revenue(_star(spark, raw_dir, calendar_end)))


def approx_monthly_active_customers(spark: SparkSession, raw_dir: str, rsd: float = 0.02) -> DataFrame:
    """Distinct buying customers per order month (HyperLogLog++, relative standard deviation
    ``rsd``) and the exact number of orders, cancelled orders excluded."""
    headers = clean.clean_order_headers(Sources(spark, raw_dir).order_headers)
    return (
        headers.where(F.col("status") != 6)
        .groupBy(F.year("order_date").alias("Year"), F.month("order_date").alias("Month"))
        .agg(
            F.approx_count_distinct("customer_id", rsd).cast("long").alias("Customers"),
            F.count(F.lit(1)).alias("Orders"),
        )
        .orderBy("Year", "Month")
    )


def approx_order_value_quantiles(spark: SparkSession, raw_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of total_due per order month, taken from the
    data (rank error at most 1/accuracy of the month's orders), with the exact order count."""
    headers = clean.clean_order_headers(Sources(spark, raw_dir).order_headers)
    return (
        headers.groupBy(F.year("order_date").alias("Year"), F.month("order_date").alias("Month"))
        .agg(
            F.count(F.lit(1)).alias("Orders"),
            F.percentile_approx("total_due", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "Year",
            "Month",
            "Orders",
            F.col("_q")[0].cast("decimal(19,4)").alias("Median_Total_Due"),
            F.col("_q")[1].cast("decimal(19,4)").alias("P90_Total_Due"),
        )
        .orderBy("Year", "Month")
    )


DASHBOARD_REPORTS = {
    "sales_by_product_city_rep": sales_by_product_city_rep,
    "top_selling_products": top_selling_products,
    "daily_sales": daily_sales,
    "sales_by_city": sales_by_city,
    "top_customers": top_customers,
    "purchase_patterns": purchase_patterns,
    "orders_by_location": orders_by_location,
    "customers_by_location": customers_by_location,
    "inventory_levels": inventory_levels,
    "high_turnover_products": high_turnover_products,
    "category_performance": category_performance,
    "pricing_impact": pricing_impact,
    "country_stock_and_sales": country_stock_and_sales,
    "low_stock_best_sellers": low_stock_best_sellers,
    "stock_and_pricing": stock_and_pricing,
    "rep_performance": rep_performance,
    "top_reps": top_reps,
    "department_sales": department_sales,
    "bottom_reps": bottom_reps,
    "rep_productivity": rep_productivity,
    "rep_sales_by_country": rep_sales_by_country,
    "rep_monthly_trend": rep_monthly_trend,
    "yearly_revenue": yearly_revenue,
    "quarterly_revenue": quarterly_revenue,
    "monthly_revenue": monthly_revenue,
    "peak_months": peak_months,
    "revenue_history": revenue_history,
}


def dashboard_extracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh the result sets desktop dashboards read: every report is written under one new
    extract version, which is committed only after all of them are written. Returns one row
    per report with its row count and the version."""
    store = VersionedTables(spark, f"{shared_dir(spark)}/velostar/dashboards")
    version = new_version()
    star_version = published_star(spark, raw_dir).version
    # The reports are planned here, on the published star opened above, and written as
    # concurrent jobs.
    written = write_tables(
        {name: (job(spark, raw_dir), store.table_path(version, name), None) for name, job in DASHBOARD_REPORTS.items()}
    )
    counts = {name: df.count() for name, df in written.items()}
    store.commit(version, star_version, counts)
    rows = [
        F.struct(F.lit(name).alias("report"), F.lit(int(n)).cast("long").alias("row_count"), F.lit(version).alias("version"))
        for name, n in counts.items()
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))
