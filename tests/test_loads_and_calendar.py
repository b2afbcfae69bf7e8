"""Jobs read only the tables they need, the calendar follows the run date, and totals are exact."""

import datetime as dt
import shutil

import pytest

from rawdata import D, TS, employee, frame, header, line, write
from velostar.operators import clean
from velostar.plans import jobs, star


@pytest.mark.parametrize(
    "job, tables",
    [
        ("clean_order_headers", ["order_headers"]),
        ("clean_order_lines", ["order_lines"]),
        ("dim_employee", ["employees"]),
        ("dim_product", ["products", "price_history"]),
        ("fact_sales", ["order_headers", "order_lines", "employees"]),
        ("unassigned_orders", ["order_headers", "order_lines", "employees"]),
        ("audit_order_totals", ["order_headers", "order_lines"]),
        ("dates_with_several_reps", ["order_headers", "employees"]),
        ("inventory_levels", ["inventory", "products", "price_history"]),
        ("approx_monthly_active_customers", ["order_headers"]),
    ],
)
def test_a_job_needs_only_its_own_tables(spark, sf_small, scratch_dir, job, tables):
    for name in tables:
        shutil.copyfile(f"{sf_small}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    getattr(jobs, job)(spark, scratch_dir).collect()


def test_a_sale_of_today_is_in_the_revenue_reports(spark, sf_small, scratch_dir):
    today = dt.datetime.combine(dt.datetime.now(dt.timezone.utc).date(), dt.time())
    for name in ("buyers", "persons", "email_addresses", "addresses", "state_provinces", "products", "price_history"):
        shutil.copyfile(f"{sf_small}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    write(spark, scratch_dir, "order_headers", [header(1, order_date=today)])
    write(spark, scratch_dir, "order_lines", [line(1, 1, 870, 1, "12.50")])
    write(spark, scratch_dir, "employees", [employee(1, "A", "B", "Sales Representative", [("Sales", None)])])
    rows = jobs.monthly_revenue(spark, scratch_dir).collect()
    assert [tuple(r) for r in rows] == [(today.year, today.month, D("12.50"))]


def test_order_line_totals_are_compared_to_the_last_digit(spark):
    lines = [
        line(1, 1, 1, 1, "0.000200", price="1.0020", discount="0.9998"),  # 0.00020040
        line(1, 2, 1, 1, "0.500000", price="1.0000", discount="0.5000"),
        line(1, 3, 1, 2, "400000000000000.000000", price="200000000000000.0000"),
        line(1, 4, 1, 2, "400000000000000.010000", price="200000000000000.0000"),
        line(1, 5, 1, 1, "5001.000000", price="1.0000", discount="-5000.0000"),
        line(1, 6, 1, 1, "5002.000000", price="1.0000", discount="-5000.0000"),
    ]
    bad = clean.quarantine_rows(frame(spark, "order_headers", [header(1, order_date=TS(2024, 1, 1))]), frame(spark, "order_lines", lines))
    assert sorted(r.row_id for r in bad.collect() if r.rule == "bad_total") == [1, 4, 6]


def test_a_task_of_the_load_gets_no_more_rows_of_a_larger_feed(spark, sf_small, scratch_dir, monkeypatch):
    monkeypatch.setattr(star, "ROWS_PER_TASK", 100)
    for name in ("order_headers", "order_lines", "employees"):
        shutil.copyfile(f"{sf_small}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    before = dict(spark.conf.getAll)
    fact = jobs.fact_sales(spark, scratch_dir)
    assert len(fact.inputFiles()) > fact.count() / 200 > int(before["spark.sql.shuffle.partitions"])
    with star.shuffles_for(star.Sources(spark, scratch_dir).order_lines):
        dealt = clean.clean_order_lines(star.Sources(spark, scratch_dir).order_lines)
        assert "hashpartitioning(sales_order_detail_id" in (plan := dealt._jdf.queryExecution().executedPlan().toString())
        assert f", {-(-star.Sources(spark, scratch_dir).order_lines.count() // 100)})" in plan
    assert dict(spark.conf.getAll) == before
