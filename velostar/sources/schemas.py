"""Declared schemas of the raw extracts the warehouse load receives.

A raw file is accepted only if every declared column is present with the declared type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(19, 4)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDER_HEADERS = _schema(
    ("sales_order_id", LongType()),
    ("revision_number", IntegerType()),
    ("order_date", TimestampNTZType()),
    ("due_date", TimestampNTZType()),
    ("ship_date", TimestampNTZType()),
    ("status", IntegerType()),
    ("online_order_flag", BooleanType()),
    ("purchase_order_number", StringType()),
    ("account_number", StringType()),
    ("customer_id", LongType()),
    ("sales_person_id", LongType()),
    ("territory_id", IntegerType()),
    ("ship_method_id", IntegerType()),
    ("sub_total", MONEY),
    ("tax_amt", MONEY),
    ("freight", MONEY),
    ("total_due", MONEY),
    ("comment", StringType()),
    ("modified_date", TimestampNTZType()),
)

ORDER_LINES = _schema(
    ("sales_order_id", LongType()),
    ("sales_order_detail_id", LongType()),
    ("carrier_tracking_number", StringType()),
    ("order_qty", IntegerType()),
    ("product_id", LongType()),
    ("special_offer_id", IntegerType()),
    ("unit_price", MONEY),
    ("unit_price_discount", MONEY),
    ("line_total", DecimalType(38, 6)),
    ("modified_date", TimestampNTZType()),
)

BUYERS = _schema(
    ("customer_id", LongType()),
    ("person_id", LongType()),
    ("store_id", LongType()),
    ("territory_id", IntegerType()),
    ("account_number", StringType()),
    ("modified_date", TimestampNTZType()),
)

PHONE = StructType(
    [StructField("phone_number", StringType(), True), StructField("phone_type", StringType(), True)]
)

PERSONS = _schema(
    ("business_entity_id", LongType()),
    ("person_type", StringType()),
    ("title", StringType()),
    ("first_name", StringType()),
    ("middle_name", StringType()),
    ("last_name", StringType()),
    ("suffix", StringType()),
    ("email_promotion", IntegerType()),
    ("phones", ArrayType(PHONE, True)),
    ("modified_date", TimestampNTZType()),
)

EMAIL_ADDRESSES = _schema(
    ("business_entity_id", LongType()),
    ("email_address_id", LongType()),
    ("email_address", StringType()),
    ("modified_date", TimestampNTZType()),
)

ADDRESSES = _schema(
    ("address_id", LongType()),
    ("business_entity_id", LongType()),
    ("address_type", StringType()),
    ("address_line1", StringType()),
    ("address_line2", StringType()),
    ("city", StringType()),
    ("state_province_id", IntegerType()),
    ("postal_code", StringType()),
    ("modified_date", TimestampNTZType()),
)

STATE_PROVINCES = _schema(
    ("state_province_id", IntegerType()),
    ("state_province_code", StringType()),
    ("country_region_code", StringType()),
    ("country_name", StringType()),
    ("name", StringType()),
    ("territory_id", IntegerType()),
    ("modified_date", TimestampNTZType()),
)

DEPARTMENT_STINT = StructType(
    [
        StructField("department_id", IntegerType(), True),
        StructField("department_name", StringType(), True),
        StructField("group_name", StringType(), True),
        StructField("shift_id", IntegerType(), True),
        StructField("start_date", DateType(), True),
        StructField("end_date", DateType(), True),
    ]
)

EMPLOYEES = _schema(
    ("business_entity_id", LongType()),
    ("national_id_number", StringType()),
    ("login_id", StringType()),
    ("first_name", StringType()),
    ("middle_name", StringType()),
    ("last_name", StringType()),
    ("job_title", StringType()),
    ("birth_date", DateType()),
    ("hire_date", DateType()),
    ("salaried_flag", BooleanType()),
    ("current_flag", BooleanType()),
    ("department_history", ArrayType(DEPARTMENT_STINT, True)),
    ("modified_date", TimestampNTZType()),
)

DESCRIPTION = StructType(
    [
        StructField("description_id", LongType(), True),
        StructField("culture_id", StringType(), True),
        StructField("description", StringType(), True),
    ]
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("name", StringType()),
    ("product_number", StringType()),
    ("make_flag", BooleanType()),
    ("finished_goods_flag", BooleanType()),
    ("color", StringType()),
    ("size", StringType()),
    ("weight", DecimalType(8, 2)),
    ("product_subcategory_id", IntegerType()),
    ("subcategory_name", StringType()),
    ("category_name", StringType()),
    ("product_model_id", IntegerType()),
    ("standard_cost", MONEY),
    ("list_price", MONEY),
    ("sell_start_date", TimestampNTZType()),
    ("sell_end_date", TimestampNTZType()),
    ("descriptions", ArrayType(DESCRIPTION, True)),
    ("modified_date", TimestampNTZType()),
)

PRICE_HISTORY = _schema(
    ("product_id", LongType()),
    ("start_date", TimestampNTZType()),
    ("end_date", TimestampNTZType()),
    ("list_price", MONEY),
    ("modified_date", TimestampNTZType()),
)

INVENTORY = _schema(
    ("product_id", LongType()),
    ("location_id", IntegerType()),
    ("location_name", StringType()),
    ("shelf", StringType()),
    ("bin", IntegerType()),
    ("quantity", IntegerType()),
    ("modified_date", TimestampNTZType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "buyers": BUYERS,
    "persons": PERSONS,
    "email_addresses": EMAIL_ADDRESSES,
    "addresses": ADDRESSES,
    "state_provinces": STATE_PROVINCES,
    "employees": EMPLOYEES,
    "products": PRODUCTS,
    "price_history": PRICE_HISTORY,
    "inventory": INVENTORY,
}
