"""Hand-worked cases for the dimension and fact loads. All rows are made up for the tests."""

import itertools
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from rawdata import TS, employee, frame, header, line
from velostar.operators import clean, dimensions, facts
from velostar.operators.keys import surrogate_keys
from velostar.sources.raw import SchemaMismatch, read_source


def test_clean_headers_keep_the_highest_revision_whatever_the_arrival_order(spark):
    rows = [
        header(1, revision=2, rep=7, modified=TS(2024, 3, 5)),
        header(1, revision=1, rep=5, modified=TS(2024, 3, 9)),
        header(1, revision=2, rep=7, modified=TS(2024, 3, 5)),
        header(2, revision=1),
    ]
    out = clean.clean_order_headers(frame(spark, "order_headers", rows))
    got = {r.sales_order_id: (r.revision_number, r.sales_person_id) for r in out.collect()}
    assert got == {1: (2, 7), 2: (1, None)}
    again = clean.clean_order_headers(out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_fact_grain_keeps_two_times_of_one_day_apart_and_rounds_once(spark):
    heads = frame(spark, "order_headers", [
        header(1, order_date=TS(2024, 3, 1, 9), customer=1, rep=None),
        header(2, order_date=TS(2024, 3, 1, 17), customer=1, rep=9),
        header(3, order_date=TS(2024, 3, 1, 17), customer=1, rep=4),
    ])
    lines = frame(spark, "order_lines", [
        line(1, 10, 100, 1, "1.004"),
        line(2, 20, 100, 2, "1.0025"),
        line(3, 30, 100, 3, "1.0025"),
        line(99, 40, 100, 5, "7"),  # no header: dropped
    ])
    grain = facts.sales_grain(clean.clean_order_headers(heads), clean.clean_order_lines(lines))
    got = sorted((r.order_date.hour, r.total_sales_amount, r.quantity_sold, r.order_rep) for r in grain.collect())
    # 1.0025 + 1.0025 = 2.005 rounds half away from zero to 2.01; 1.004 rounds to 1.00.
    assert got == [(9, Decimal("1.00"), 1, None), (17, Decimal("2.01"), 5, 4)]
    assert {r.order_date_key for r in grain.collect()} == {20240301}


def _grain(spark, rows):
    df = spark.createDataFrame(
        rows,
        "order_date timestamp_ntz, order_date_key int, customer_key long, product_key long, "
        "total_sales_amount decimal(10,2), quantity_sold int, order_rep long",
    )
    return surrogate_keys(df, facts.GRAIN, "fact_sales_id")


def test_order_attribution_defaults_to_unknown_and_names_reps(spark):
    emps = dimensions.employee_dim(frame(spark, "employees", [
        employee(4, "Ana", "Ray", "Sales Representative", [("Sales", None)]),
    ]))
    grain = _grain(spark, [
        (TS(2024, 1, 1), 20240101, 1, 1, Decimal("1.00"), 1, 4),
        (TS(2024, 1, 2), 20240102, 1, 1, Decimal("1.00"), 1, None),
        (TS(2024, 1, 3), 20240103, 1, 1, Decimal("1.00"), 1, 9999),
    ])
    got = {r.fact_sales_id: (r.SalesRepID, r.SalesRepName) for r in facts.rep_by_order(grain, emps).collect()}
    assert got == {1: (4, "Ana Ray"), 2: (0, "Unknown"), 3: (9999, None)}


def test_legacy_attribution_overwrites_with_null_and_then_defaults(spark):
    emps = dimensions.employee_dim(frame(spark, "employees", [
        employee(4, "Ana", "Ray", "Sales Representative", [("Sales", None)]),
        employee(6, "Bo", "Lind", "Sales Representative", [("Sales", None)]),
    ]))
    heads = clean.clean_order_headers(frame(spark, "order_headers", [
        header(1, order_date=TS(2024, 1, 1), rep=None),  # order id 1 = fact id 1: overwrites with NULL
        header(5, order_date=TS(2024, 1, 1), rep=6),
        header(7, order_date=TS(2024, 1, 1), rep=4),
        header(8, order_date=TS(2024, 1, 2), rep=9999),  # not an employee: ignored by day
    ]))
    grain = _grain(spark, [
        (TS(2024, 1, 1), 20240101, 1, 1, Decimal("1.00"), 1, None),
        (TS(2024, 1, 1), 20240101, 2, 1, Decimal("1.00"), 1, None),
        (TS(2024, 1, 2), 20240102, 1, 1, Decimal("1.00"), 1, None),
    ])
    undefaulted = {r.fact_sales_id: r.SalesRepID for r in facts.legacy_undefaulted(grain, heads, emps).collect()}
    assert undefaulted == {1: None, 2: 4, 3: None}
    final = {r.fact_sales_id: (r.SalesRepID, r.SalesRepName) for r in facts.legacy_attribution(grain, heads, emps).collect()}
    assert final == {1: (0, "Unknown"), 2: (4, "Ana Ray"), 3: (0, "Unknown")}


def test_employee_dimension_keeps_every_open_department_and_adds_unknown(spark):
    emps = frame(spark, "employees", [
        employee(1, "Ana", "Ray", "Sales Representative", [("Sales", None), ("Marketing", None)]),
        employee(2, "Bo", "Lind", "Buyer", [("Purchasing", TS(2020, 1, 1).date())]),
        employee(3, "Cy", None, "Buyer", [("Purchasing", None)]),
    ])
    got = sorted(map(tuple, dimensions.employee_dim(emps).select("employee_key", "employee_name", "department").collect()),
                 key=lambda r: (r[0], r[2] or ""))
    assert got == [(0, "Unknown", None), (1, "Ana Ray", "Marketing"), (1, "Ana Ray", "Sales"), (3, None, "Purchasing")]


def test_customer_dimension_equals_the_best_of_all_combinations(spark):
    persons = [
        {"business_entity_id": 1, "person_type": "IN", "first_name": "Ana", "last_name": "Ray", "email_promotion": 0,
         "phones": [{"phone_number": "555-2", "phone_type": "Cell"}, {"phone_number": "555-1", "phone_type": "Home"}],
         "modified_date": TS(2020, 1, 1)},
        {"business_entity_id": 2, "person_type": "IN", "first_name": "Bo", "last_name": "Lind", "email_promotion": 0,
         "phones": [{"phone_number": None, "phone_type": "Cell"}, {"phone_number": "555-3", "phone_type": "Home"}],
         "modified_date": TS(2020, 1, 1)},
        {"business_entity_id": 3, "person_type": "IN", "first_name": "Cy", "last_name": "Moe", "email_promotion": 0,
         "phones": [], "modified_date": TS(2020, 1, 1)},
    ]
    emails = [
        {"business_entity_id": 1, "email_address_id": 1, "email_address": "b@x", "modified_date": TS(2021, 1, 1)},
        {"business_entity_id": 1, "email_address_id": 2, "email_address": "a@x", "modified_date": TS(2021, 1, 1)},
        {"business_entity_id": 1, "email_address_id": 3, "email_address": "z@x", "modified_date": TS(2019, 1, 1)},
        {"business_entity_id": 2, "email_address_id": 4, "email_address": "c@x", "modified_date": TS(2021, 1, 1)},
        {"business_entity_id": 2, "email_address_id": 5, "email_address": None, "modified_date": TS(2021, 1, 1)},
        {"business_entity_id": 3, "email_address_id": 6, "email_address": "d@x", "modified_date": TS(2021, 1, 1)},
    ]
    addresses = [
        {"address_id": 12, "business_entity_id": 1, "address_type": "Home", "address_line1": "12 Elm", "city": "Oa",
         "state_province_id": 1, "postal_code": "1", "modified_date": TS(2020, 1, 1)},
        {"address_id": 11, "business_entity_id": 1, "address_type": "Home", "address_line1": "11 Elm", "city": "Ob",
         "state_province_id": 999, "postal_code": "1", "modified_date": TS(2020, 1, 1)},
        {"address_id": 13, "business_entity_id": 2, "address_type": "Home", "address_line1": "13 Elm", "city": "Oc",
         "state_province_id": 1, "postal_code": "1", "modified_date": TS(2020, 1, 1)},
        {"address_id": 14, "business_entity_id": 3, "address_type": "Home", "address_line1": "14 Elm", "city": "Od",
         "state_province_id": 1, "postal_code": "1", "modified_date": TS(2020, 1, 1)},
    ]
    states = [{"state_province_id": 1, "state_province_code": "ST ", "country_region_code": "PL",
               "country_name": "Palencia", "name": "North", "territory_id": 1, "modified_date": TS(2020, 1, 1)}]
    buyers = [
        {"customer_id": 100, "person_id": 1, "territory_id": 1, "account_number": "A", "modified_date": TS(2020, 1, 1)},
        {"customer_id": 101, "person_id": 2, "territory_id": 1, "account_number": "B", "modified_date": TS(2020, 1, 1)},
        {"customer_id": 102, "person_id": 3, "territory_id": 1, "account_number": "C", "modified_date": TS(2020, 1, 1)},
        {"customer_id": 103, "person_id": None, "territory_id": 1, "account_number": "D", "modified_date": TS(2020, 1, 1)},
        {"customer_id": 104, "person_id": 77, "territory_id": 1, "account_number": "E", "modified_date": TS(2020, 1, 1)},
    ]
    dim = dimensions.customer_dim(
        frame(spark, "buyers", buyers), frame(spark, "persons", persons), frame(spark, "email_addresses", emails),
        frame(spark, "addresses", addresses), frame(spark, "state_provinces", states),
    )
    got = {r.customer_key: (r.email, r.phone, r.address) for r in dim.collect()}

    # Brute force: every combination of the person's emails, phones and located addresses.
    def best(person):
        combos = itertools.product(
            [e for e in emails if e["business_entity_id"] == person],
            [p["phone_number"] for q in persons if q["business_entity_id"] == person for p in q["phones"]],
            [a for a in addresses if a["business_entity_id"] == person and a["state_province_id"] == 1],
        )
        key = lambda c: (-c[0]["modified_date"].timestamp(), c[0]["email_address"] is not None,
                         c[0]["email_address"] or "", c[1] is not None, c[1] or "", c[2]["address_id"])
        ranked = sorted(combos, key=key)
        return (ranked[0][0]["email_address"], ranked[0][1], ranked[0][2]["address_line1"]) if ranked else None

    expected = {c["customer_id"]: best(c["person_id"]) for c in buyers}
    assert got == {k: v for k, v in expected.items() if v is not None}
    assert got[101] == (None, None, "13 Elm")


def test_product_dimension_needs_a_subcategory_a_price_and_an_english_text(spark):
    def product(pid, sub, texts):
        return {"product_id": pid, "name": f"P{pid}", "product_number": str(pid), "make_flag": True,
                "finished_goods_flag": True, "product_subcategory_id": sub, "subcategory_name": "S",
                "category_name": "C", "standard_cost": Decimal("1"), "list_price": Decimal("1"),
                "sell_start_date": TS(2020, 1, 1), "modified_date": TS(2020, 1, 1),
                "descriptions": [{"description_id": i, "culture_id": c, "description": t} for i, c, t in texts]}

    products = frame(spark, "products", [
        product(1, 5, [(9, "en    ", "nine"), (3, "en", "three"), (1, "fr    ", "un")]),
        product(2, None, [(1, "en    ", "x")]),
        product(3, 5, [(1, "EN    ", "x"), (2, " en", "y")]),
        product(4, 5, [(1, "en    ", "four")]),
    ])
    prices = frame(spark, "price_history", [
        {"product_id": 1, "start_date": TS(2020, 1, 1), "list_price": Decimal("10.005"), "modified_date": TS(2021, 1, 1)},
        {"product_id": 1, "start_date": TS(2019, 1, 1), "list_price": Decimal("12.5"), "modified_date": TS(2021, 1, 1)},
        {"product_id": 1, "start_date": TS(2018, 1, 1), "list_price": Decimal("1"), "modified_date": TS(2020, 1, 1)},
        {"product_id": 2, "start_date": TS(2018, 1, 1), "list_price": Decimal("1"), "modified_date": TS(2020, 1, 1)},
        {"product_id": 3, "start_date": TS(2018, 1, 1), "list_price": Decimal("1"), "modified_date": TS(2020, 1, 1)},
    ])
    got = {r.product_key: (r.price, r.product_description) for r in dimensions.product_dim(products, prices).collect()}
    assert got == {1: (Decimal("10.01"), "three")}


def test_a_raw_file_with_another_schema_is_rejected(spark, scratch_dir):
    spark.createDataFrame([(1, "x")], "sales_order_id string, comment string").write.parquet(
        f"{scratch_dir}/order_headers.parquet"
    )
    with pytest.raises(SchemaMismatch):
        read_source(spark, scratch_dir, "order_headers")


@pytest.mark.parametrize("odd_one", ["a", "z"])
@pytest.mark.parametrize("change", ["missing", "other type"])
def test_one_file_with_another_schema_is_rejected_wherever_it_is_listed(spark, scratch_dir, odd_one, change):
    good = frame(spark, "inventory", [{"product_id": 1}])
    bad = good.drop("product_id") if change == "missing" else good.withColumn("product_id", good.product_id.cast("string"))
    for name in ("a", "m", "z"):
        rows = (bad if name == odd_one else good).toArrow()
        os.makedirs(f"{scratch_dir}/inventory.parquet", exist_ok=True)
        pq.write_table(rows, f"{scratch_dir}/inventory.parquet/{name}.parquet")
    with pytest.raises(SchemaMismatch):
        read_source(spark, scratch_dir, "inventory")
