"""A small hand-worked extract with expected results worked out by hand. All rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest

import rawdata as R
from velostar.operators import audits, dimensions, facts
from velostar.plans import reports
from velostar.plans.star import published_star

T = R.TS
D = Decimal


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand"))
    R.write(spark, folder, "order_headers", [
        R.header(1, order_date=T(2001, 1, 5), customer=10, rep=1),
        R.header(2, order_date=T(2001, 1, 5), customer=11, rep=None),
        R.header(3, order_date=T(2001, 1, 5), customer=10, rep=2),
        R.header(8, order_date=T(2001, 2, 1), customer=11, rep=3),
        R.header(9, order_date=T(2001, 2, 1), customer=12, rep=2),
    ])
    R.write(spark, folder, "order_lines", [
        R.line(1, 11, 100, 200, "100.0025"), R.line(3, 12, 100, 101, "50.0025"), R.line(1, 13, 101, 1, "10"),
        R.line(2, 14, 100, 2, "20"), R.line(8, 15, 101, 3, "30"), R.line(9, 16, 102, 4, "40"),
    ])
    R.write(spark, folder, "employees", [
        R.employee(1, "Ana", "Ray", "Sales Representative", [("Sales", None)]),
        R.employee(2, "Bo", "Lind", "Sales Representative", [("Sales", None)]),
        R.employee(3, "Cy", "Moe", "Marketing Manager", [("Marketing", None)]),
    ])
    person = lambda pid: {"business_entity_id": pid, "person_type": "IN", "first_name": f"F{pid}", "last_name": "L",
                          "email_promotion": 0, "phones": [{"phone_number": f"555-{pid}", "phone_type": "Cell"}],
                          "modified_date": T(2000, 1, 1)}
    R.write(spark, folder, "persons", [person(10), person(11)])
    R.write(spark, folder, "buyers", [
        {"customer_id": c, "person_id": c, "territory_id": 1, "account_number": str(c), "modified_date": T(2000, 1, 1)}
        for c in (10, 11, 12)
    ])
    R.write(spark, folder, "email_addresses", [
        {"business_entity_id": c, "email_address_id": c, "email_address": f"{c}@x", "modified_date": T(2000, 1, 1)}
        for c in (10, 11)
    ])
    R.write(spark, folder, "addresses", [
        {"address_id": c, "business_entity_id": c, "address_type": "Home", "address_line1": f"{c} Elm",
         "city": "Springfield", "state_province_id": s, "postal_code": "1", "modified_date": T(2000, 1, 1)}
        for c, s in ((10, 1), (11, 2))
    ])
    R.write(spark, folder, "state_provinces", [
        {"state_province_id": s, "state_province_code": "X", "country_region_code": "X", "country_name": "Land",
         "name": name, "territory_id": 1, "modified_date": T(2000, 1, 1)}
        for s, name in ((1, "North"), (2, "South"))
    ])

    def product(pid, name, sub):
        return {"product_id": pid, "name": name, "product_number": str(pid), "make_flag": True,
                "finished_goods_flag": True, "product_subcategory_id": sub, "subcategory_name": "S",
                "category_name": "C", "standard_cost": D("1"), "list_price": D("1"),
                "sell_start_date": T(2000, 1, 1), "modified_date": T(2000, 1, 1),
                "descriptions": [{"description_id": 1, "culture_id": "en    ", "description": "d"}]}

    R.write(spark, folder, "products", [product(100, "Bike", 1), product(101, "Bell", 1), product(102, "Lamp", None)])
    R.write(spark, folder, "price_history", [
        {"product_id": p, "start_date": T(2000, 1, 1), "list_price": D("9.99"), "modified_date": T(2000, 1, 1)}
        for p in (100, 101, 102)
    ])
    R.write(spark, folder, "inventory", [
        {"product_id": p, "location_id": loc, "location_name": "L", "shelf": "A", "bin": 1, "quantity": q,
         "modified_date": T(2000, 1, 1)}
        for p, loc, q in ((100, 1, 5), (100, 2, 5), (100, 3, 11), (101, 1, 10))
    ])
    star = published_star(spark, folder, f"{folder}/warehouse", start="2000-01-01", end="2001-12-31").star
    return star, spark.read.parquet(f"{folder}/inventory.parquet")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_fact_rows_and_both_attributions(spark, extract):
    star, _ = extract
    fact = {r.fact_sales_id: (r.order_date_key, r.customer_key, r.product_key, r.total_sales_amount, r.quantity_sold, r.SalesRepID)
            for r in star.fact_sales.collect()}
    assert fact == {
        1: (20010105, 10, 100, D("150.01"), 301, 1),
        2: (20010105, 10, 101, D("10.00"), 1, 1),
        3: (20010105, 11, 100, D("20.00"), 2, 0),
        4: (20010201, 11, 101, D("30.00"), 3, 3),
        5: (20010201, 12, 102, D("40.00"), 4, 2),
    }
    grain = star.fact_sales.select(
        "fact_sales_id", "order_date_key", "customer_key", "product_key", "total_sales_amount", "quantity_sold",
    )
    by_day = facts.rep_by_date(grain, star.clean_order_headers, star.dim_employee)
    assert {r.fact_sales_id: r.SalesRepID for r in by_day.collect()} == {1: 1, 2: 1, 3: 1, 4: 2, 5: 2}
    step2 = facts.rep_by_fact_id(by_day, star.clean_order_headers)
    assert {r.fact_sales_id: r.SalesRepID for r in step2.collect()} == {1: 1, 2: None, 3: 2, 4: 2, 5: 2}
    legacy = facts.legacy_attribution(grain, star.clean_order_headers, star.dim_employee)
    assert {r.fact_sales_id: r.SalesRepID for r in legacy.collect()} == {1: 1, 2: 0, 3: 2, 4: 2, 5: 2}
    named = facts.rep_name_backfill(step2, star.dim_employee)
    assert [r.fact_sales_id for r in audits.unassigned_sales(named).collect()] == [2]
    assert [r.sales_order_id for r in audits.unassigned_orders(star.clean_order_headers, step2).collect()] == [2]


def test_reports(spark, extract):
    star, inventory = extract
    assert _rows(reports.top_selling_products(star)) == [("Bike", D("170.01"), 303), ("Bell", D("40.00"), 4)]
    assert _rows(reports.sales_by_city(star)) == [("Springfield", D("210.01"), 307)]
    assert _rows(reports.customers_by_location(star)) == [
        ("Springfield", "North", "Land", 1, D("160.01"), D("80.005000")),
        ("Springfield", "South", "Land", 1, D("50.00"), D("25.000000")),
    ]
    assert _rows(reports.low_stock_best_sellers(star, inventory)) == [("Bike", 606, D("340.02"), 5)]
    assert {r.Department: r.Total_Sales_Amount for r in reports.department_sales(star).collect()} == {
        "Sales": D("200.01"), "Marketing": D("30.00"), None: D("20.00"),
    }
    assert _rows(reports.rep_productivity(star)) == [(3, D("73.336667"), 102)]
    assert _rows(reports.peak_months(star)) == [("1/2001", D("180.01")), ("2/2001", D("70.00"))]


def test_week_and_weekday_cases(spark):
    days = {r.full_date: (r.week, r.day_of_week) for r in dimensions.date_dim(spark, "2000-01-01", "2001-01-01").collect()}
    assert days[dt.date(2000, 1, 1)] == (1, 7)
    assert days[dt.date(2000, 1, 2)] == (2, 1)
    assert days[dt.date(2000, 2, 29)] == (10, 3)
    assert days[dt.date(2000, 12, 31)] == (54, 1)
    assert days[dt.date(2001, 1, 1)] == (1, 2)
