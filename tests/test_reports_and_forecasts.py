"""Reports on a made-up extract, forecasts against numpy, and plan shape checks."""

import contextlib
import io
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

import rawdata as R
from velostar.plans import jobs, reports
from velostar.plans.star import published_star


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    """A made-up extract: two reps (one with two open departments), a mis-titled rep,
    one product stocked at three locations, two with equal stock."""
    folder = str(tmp_path_factory.mktemp("extract"))
    T = R.TS
    R.write(spark, folder, "order_headers", [
        R.header(1, order_date=T(2024, 1, 5), customer=1, rep=4),
        R.header(2, order_date=T(2024, 1, 6), customer=2, rep=6),
        R.header(3, order_date=T(2024, 2, 7), customer=1, rep=8),
        R.header(4, order_date=T(2024, 2, 8), customer=2, rep=None),
    ])
    R.write(spark, folder, "order_lines", [
        R.line(1, 1, 100, 200, "400.00"), R.line(2, 2, 100, 150, "300.00"),
        R.line(3, 3, 200, 5, "50.00"), R.line(4, 4, 200, 1, "10.00"),
    ])
    R.write(spark, folder, "employees", [
        R.employee(4, "Ana", "Ray", "Sales Representative", [("Sales", None), ("Marketing", None)]),
        R.employee(6, "Bo", "Lind", "Sales Representative", [("Sales", None)]),
        R.employee(8, "Cy", "Moe", "Sales Representative ", [("Sales", None)]),
    ])
    person = lambda pid: {"business_entity_id": pid, "person_type": "IN", "first_name": f"F{pid}", "last_name": "L",
                          "email_promotion": 0, "phones": [{"phone_number": f"555-{pid}", "phone_type": "Cell"}],
                          "modified_date": T(2020, 1, 1)}
    R.write(spark, folder, "persons", [person(1), person(2)])
    R.write(spark, folder, "buyers", [
        {"customer_id": c, "person_id": c, "territory_id": 1, "account_number": str(c), "modified_date": T(2020, 1, 1)}
        for c in (1, 2)
    ])
    R.write(spark, folder, "email_addresses", [
        {"business_entity_id": c, "email_address_id": c, "email_address": f"{c}@x", "modified_date": T(2020, 1, 1)}
        for c in (1, 2)
    ])
    R.write(spark, folder, "addresses", [
        {"address_id": c, "business_entity_id": c, "address_type": "Home", "address_line1": f"{c} Elm",
         "city": "Oa", "state_province_id": c, "postal_code": "1", "modified_date": T(2020, 1, 1)}
        for c in (1, 2)
    ])
    R.write(spark, folder, "state_provinces", [
        {"state_province_id": s, "state_province_code": "X", "country_region_code": "X", "country_name": f"Land{s}",
         "name": f"State{s}", "territory_id": 1, "modified_date": T(2020, 1, 1)}
        for s in (1, 2)
    ])
    prod = lambda pid: {"product_id": pid, "name": f"P{pid}", "product_number": str(pid), "make_flag": True,
                        "finished_goods_flag": True, "product_subcategory_id": 1, "subcategory_name": "S",
                        "category_name": "C", "standard_cost": Decimal("1"), "list_price": Decimal("1"),
                        "sell_start_date": T(2020, 1, 1), "modified_date": T(2020, 1, 1),
                        "descriptions": [{"description_id": 1, "culture_id": "en    ", "description": "d"}]}
    R.write(spark, folder, "products", [prod(100), prod(200)])
    R.write(spark, folder, "price_history", [
        {"product_id": p, "start_date": T(2020, 1, 1), "list_price": Decimal("9.99"), "modified_date": T(2020, 1, 1)}
        for p in (100, 200)
    ])
    R.write(spark, folder, "inventory", [
        {"product_id": 100, "location_id": loc, "location_name": "L", "shelf": "A", "bin": 1, "quantity": q,
         "modified_date": T(2020, 1, 1)}
        for loc, q in ((1, 4), (2, 4), (3, 50))
    ])
    return published_star(spark, folder, f"{folder}/warehouse").star, folder


def test_stock_fan_out_multiplies_sums_of_equal_stock_levels(spark, tiny):
    star, folder = tiny
    inv = spark.read.parquet(f"{folder}/inventory.parquet")
    got = {(r.Product, r.CurrentStock): (r.TotalQuantitySold, r.TotalSales)
           for r in reports.low_stock_best_sellers(star, inv).collect()}
    # Product 100 sold 350 units for 700.00; two locations hold 4, so that group counts twice.
    assert got == {("P100", 4): (700, Decimal("1400.00"))}


def test_rep_reports_filter_the_title_byte_for_byte_and_count_two_departments_twice(spark, tiny):
    star, _ = tiny
    perf = {r.Sales_Representative: (r.Total_Sales_Amount, r.Total_Orders) for r in reports.rep_performance(star).collect()}
    assert perf == {"Ana Ray": (Decimal("800.00"), 2), "Bo Lind": (Decimal("300.00"), 1), "Unknown": (Decimal("10.00"), 1)}
    prod = reports.rep_productivity(star).collect()[0]
    assert prod.Total_Sales_Representatives == 3
    assert prod.Average_Sales_Per_Employee == Decimal("370.000000")
    assert prod.Average_Quantity_Sold_Per_Employee == (400 + 150 + 1) // 3
    depts = {r.Department: r.Total_Sales_Amount for r in reports.department_sales(star).collect()}
    assert depts == {"Sales": Decimal("750.00"), "Marketing": Decimal("400.00"), None: Decimal("10.00")}


def test_rep_productivity_with_no_rep_sales(spark, tiny):
    star, _ = tiny
    empty = star.__class__(**{**star.__dict__, "fact_sales": star.fact_sales.where(F.lit(False))})
    row = reports.rep_productivity(empty).collect()[0]
    assert tuple(row) == (0, None, None)


def test_top_k_orders_and_breaks_ties_by_name(spark, tiny):
    star, _ = tiny
    assert [r.Sales_Representative for r in reports.bottom_reps(star, k=2).collect()] == ["Unknown", "Bo Lind"]
    assert [r.Month_Year for r in reports.peak_months(star, k=5).collect()] == ["1/2024", "2/2024"]


def test_daily_sales_sort_is_year_month_then_day_descending(spark, tiny):
    star, _ = tiny
    days = [(r.Year, r.Month, r.Day) for r in reports.daily_sales(star).collect()]
    assert days == [(2024, 1, 6), (2024, 1, 5), (2024, 2, 8), (2024, 2, 7)]


def test_revenue_totals_agree_across_time_reports(spark, sf_small):
    total = lambda df, c: sum(r[c] for r in df.collect())
    star = published_star(spark, sf_small).star
    in_calendar = total(reports.yearly_revenue(star), "Total_Revenue")
    assert in_calendar == total(reports.quarterly_revenue(star), "Total_Revenue")
    assert in_calendar == total(reports.monthly_revenue(star), "Total_Revenue")
    assert sorted(map(tuple, reports.revenue_history(star).collect())) == sorted(map(tuple, reports.monthly_revenue(star).collect()))


def test_approximate_counts_stay_within_five_percent(spark, data_root):
    raw = f"{data_root}/sf0.01"
    exact = {(r.City, r.State, r.Country): r.NumberOfCustomers for r in jobs.customers_by_location(spark, raw).collect()}
    approx = {(r.City, r.State, r.Country): r.NumberOfCustomers for r in jobs.approx_customers_by_location(spark, raw).collect()}
    assert exact.keys() == approx.keys()
    close = sum(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    headers = jobs.clean_order_headers(spark, raw).where(F.col("status") != 6)
    months = headers.groupBy(F.year("order_date").alias("Year"), F.month("order_date").alias("Month")).agg(
        F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("orders"))
    truth = {(r.Year, r.Month): (r.n, r.orders) for r in months.collect()}
    got = {(r.Year, r.Month): (r.Customers, r.Orders) for r in jobs.approx_monthly_active_customers(spark, raw).collect()}
    assert got.keys() == truth.keys()
    assert all(got[k][1] == truth[k][1] for k in truth)
    assert sum(abs(got[k][0] - truth[k][0]) <= 0.05 * truth[k][0] for k in truth) >= 0.95 * len(truth)


def test_quantiles_are_values_from_the_data_within_one_percent_of_rank(spark, data_root):
    raw = f"{data_root}/sf0.01"
    headers = jobs.clean_order_headers(spark, raw)
    by_month = {}
    for r in headers.select(F.year("order_date").alias("y"), F.month("order_date").alias("m"), "total_due").collect():
        by_month.setdefault((r.y, r.m), []).append(r.total_due)
    for r in jobs.approx_order_value_quantiles(spark, raw).collect():
        values = sorted(by_month[(r.Year, r.Month)])
        assert r.Orders == len(values)
        for q, got in ((0.5, r.Median_Total_Due), (0.9, r.P90_Total_Due)):
            assert got in values
            lo = values.index(got) + 1
            hi = len(values) - values[::-1].index(got)
            target = q * len(values)
            slack = 0.01 * len(values) + 1
            assert lo - slack <= target <= hi + slack


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(jobs.DASHBOARD_REPORTS))
def test_report_plans_have_no_python_or_cartesian_steps(spark, sf_small, name):
    plan = _plan(jobs.DASHBOARD_REPORTS[name](spark, sf_small))
    for bad in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_report_scans_read_only_the_columns_they_need(spark, sf_small):
    plan = _plan(jobs.top_selling_products(spark, sf_small))
    scans = plan.split("Scan parquet")[1:]
    fact = [s for s in scans if "/fact_sales]" in s]
    assert fact, plan
    read_schema = fact[0].split("ReadSchema: ")[1].splitlines()[0]
    assert read_schema == "struct<product_key:bigint,total_sales_amount:decimal(10,2),quantity_sold:int>"


def test_fact_quantities_reconcile_with_source_lines(spark, sf_small):
    rows = jobs.audit_fact_reconciliation(spark, sf_small).collect()
    assert rows and all(r.source_quantity == r.fact_quantity for r in rows)
    assert all(abs(r.source_amount - r.fact_amount) <= Decimal("0.01") * 1000 for r in rows)


def test_daily_series_total_equals_monthly_when_all_sales_are_in_the_calendar(spark, sf_small):
    star = published_star(spark, sf_small).star
    outside = {r.dimension: r.fact_rows for r in jobs.fact_rows_outside_dimensions(spark, sf_small).collect()}
    assert outside["dim_date"] == 0
    daily = sum(r.Total_Sales_Amount for r in reports.daily_sales(star).collect())
    monthly = sum(r.Total_Revenue for r in reports.monthly_revenue(star).collect())
    assert daily == monthly


def test_dashboard_extracts_store_every_report_under_one_committed_version(spark, sf_small):
    from compare import normalise

    from velostar.plans.storage import VersionedTables, shared_dir

    summary = jobs.dashboard_extracts(spark, sf_small).collect()
    assert sorted(r.report for r in summary) == sorted(jobs.DASHBOARD_REPORTS)
    (version,) = {r.version for r in summary}
    store = VersionedTables(spark, f"{shared_dir(spark)}/velostar/dashboards")
    commit = store.latest()
    assert commit.version == version
    assert commit.fingerprint == published_star(spark, sf_small).version
    for r in summary:
        stored = store.read(version, r.report)
        expected = jobs.DASHBOARD_REPORTS[r.report](spark, sf_small)
        assert stored.columns == expected.columns
        assert r.row_count == commit.row_counts[r.report] == stored.count()
        assert normalise(map(tuple, stored.collect())) == normalise(map(tuple, expected.collect()))
