"""The recurring refresh against a warehouse kept in plain Python."""

import datetime as dt

import duckdb

from compare import normalise
from rawdata import TS, employee, header, line, write
from velostar.plans.reference_sql import reference_sql
from velostar.plans.refresh import refresh_star, replay_refreshes
from velostar.sources.schemas import RAW_SCHEMAS

DAYS = ["2022-12-31", "2024-06-30", "2025-06-30"]
KEYED = {"dim_customer": 1, "dim_product": 1, "dim_employee": 1}
FACT = "SELECT order_date, customer_key, product_key, total_sales_amount, quantity_sold, coalesce(order_rep, 0) AS rep, min(employee_name) AS name FROM fact_numbered LEFT JOIN dim_employee ON employee_key = coalesce(order_rep, 0) GROUP BY ALL"


def visible_tables(raw_dir, day):
    """The star tables over the raw rows written by the end of a day."""
    con = duckdb.connect()
    for name in RAW_SCHEMAS:
        dated = "" if name == "inventory" else f"WHERE modified_date::DATE <= DATE '{day}'"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{raw_dir}/{name}.parquet') {dated}")
    prelude = reference_sql("fact_sales").rsplit("SELECT", 1)[0]
    tables = {name: con.execute(f"{prelude} SELECT * FROM {name}").fetchall() for name in KEYED}
    return tables, {row[:3]: row[3:] for row in con.execute(f"{prelude} {FACT}").fetchall()}


def expected_changes(raw_dir, days):
    kept, fact, last_day = {name: [] for name in KEYED}, {}, None
    for day in map(dt.date.fromisoformat, days):
        tables, now = visible_tables(raw_dir, day)
        for name, rows in tables.items():
            known = {row[0] for row in kept[name]}
            added = [row for row in rows if row[0] not in known]
            kept[name] += added
            yield day, name, len(kept[name]), len(added), 0, 0
        changed = sum(now[key] != fact[key] for key in now.keys() & fact.keys())
        yield day, "fact_sales", len(now), len(now.keys() - fact.keys()), changed, len(fact.keys() - now.keys())
        first = dt.date(2000, 1, 1)
        yield day, "dim_date", (day - first).days + 1, (day - (last_day or first - dt.timedelta(1))).days, 0, 0
        fact, last_day = now, day


def test_refreshes_in_turn(spark, sf_small):
    found = [tuple(r) for r in replay_refreshes(spark, sf_small, DAYS).collect()]
    assert normalise(found) == normalise(expected_changes(sf_small, DAYS))


def test_late_rows_correct_the_fact_and_a_repeated_refresh_changes_nothing(spark, sf_small, scratch_dir):
    import shutil

    for name in ("buyers", "persons", "email_addresses", "addresses", "state_provinces", "products", "price_history"):
        shutil.copyfile(f"{sf_small}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    write(spark, scratch_dir, "employees", [employee(7, "A", "B", "Sales Representative", [("Sales", None)])])
    march, april = TS(2024, 3, 1), TS(2024, 4, 10)
    # Order 1 gets a late line, order 2 moves to another day in its second revision, order 3 is new.
    write(spark, scratch_dir, "order_headers", [
        header(1, order_date=march), header(2, order_date=march, customer=2), header(3, order_date=april),
        header(2, revision=2, order_date=TS(2024, 3, 2), customer=2, modified=april),
    ])
    write(spark, scratch_dir, "order_lines", [
        line(1, 1, 870, 1, "5.00"), line(1, 2, 870, 1, "5.00", modified=april), line(2, 3, 870, 1, "1.00"), line(3, 4, 870, 1, "1.00", modified=april),
    ])
    warehouse = f"{scratch_dir}/warehouse"

    def fact(day):
        changes = {r.table_name: tuple(r)[2:] for r in refresh_star(spark, scratch_dir, warehouse, day).collect()}
        return changes.pop("fact_sales"), changes

    assert fact("2024-03-31")[0] == (2, 2, 0, 0)
    assert fact("2024-04-30")[0] == (3, 2, 1, 1)
    again, others = fact("2024-04-30")
    assert again == (3, 0, 0, 0) and all(row[1:] == (0, 0, 0) for row in others.values())
