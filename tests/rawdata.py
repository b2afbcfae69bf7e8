"""Builds small raw extracts for tests. All names, places and amounts are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from velostar.sources.schemas import RAW_SCHEMAS

TS = dt.datetime
D = Decimal


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[name]
    tuples = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(tuples, schema)


def write(spark: SparkSession, folder: str, name: str, rows: list[dict]) -> None:
    frame(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def header(order_id, revision=1, order_date=TS(2024, 3, 1), customer=1, rep=None, status=5, sub_total="0", modified=None, ship=None):
    return {
        "sales_order_id": order_id, "revision_number": revision, "order_date": order_date,
        "due_date": order_date, "ship_date": ship, "status": status, "online_order_flag": rep is None,
        "account_number": f"AC-{customer}", "customer_id": customer, "sales_person_id": rep,
        "territory_id": 1, "ship_method_id": 1, "sub_total": D(sub_total), "tax_amt": D("0"),
        "freight": D("0"), "total_due": D(sub_total), "modified_date": modified or order_date,
    }


def line(order_id, detail_id, product, qty, total, price=None, discount="0", modified=TS(2024, 3, 1)):
    return {
        "sales_order_id": order_id, "sales_order_detail_id": detail_id, "order_qty": qty,
        "product_id": product, "special_offer_id": 1,
        "unit_price": D(price if price is not None else total), "unit_price_discount": D(discount),
        "line_total": D(total), "modified_date": modified,
    }


def employee(key, first, last, title, departments, hired=dt.date(2010, 1, 1)):
    history = [
        {"department_id": i, "department_name": name, "group_name": "G", "shift_id": 1,
         "start_date": dt.date(2010, 1, 1), "end_date": end}
        for i, (name, end) in enumerate(departments)
    ]
    return {
        "business_entity_id": key, "national_id_number": str(key), "login_id": f"u{key}",
        "first_name": first, "last_name": last, "job_title": title, "birth_date": dt.date(1980, 1, 1),
        "hire_date": hired, "salaried_flag": True, "current_flag": True,
        "department_history": history, "modified_date": TS(2020, 1, 1),
    }
