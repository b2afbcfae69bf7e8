"""Audits of the raw feeds, the fact's representative attribution and the built star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.operators.clean import HEADER_COLUMNS
from velostar.operators.facts import FACT_COLUMNS, known_rep_days

# Declared maximum lengths of the star's text columns, in characters.
COLUMN_LIMITS: dict[str, dict[str, int]] = {
    "dim_customer": {
        "customer_name": 100, "address": 255, "city": 100, "state": 50, "country": 50,
        "phone": 20, "email": 100,
    },
    "dim_product": {
        "product_name": 100, "product_category": 50, "product_subcategory": 50,
        "product_description": 255,
    },
    "dim_employee": {"employee_name": 255, "job_title": 100, "department": 100},
    "fact_sales": {"SalesRepName": 255},
}

# Primary key of each star table.
TABLE_KEYS: dict[str, str] = {
    "dim_date": "date_key",
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_employee": "employee_key",
    "fact_sales": "fact_sales_id",
}


def rep_name_lookup(fact_undefaulted: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Each fact row's SalesRepID beside the matching employee name, matched or not."""
    emp = dim_employee.select("employee_key", "employee_name")
    return fact_undefaulted.select("SalesRepID").join(
        emp, F.col("SalesRepID") == emp["employee_key"], "left"
    ).select("SalesRepID", "employee_name")


def unassigned_sales(fact_undefaulted: DataFrame) -> DataFrame:
    """Fact rows with no representative before Unknown is filled in."""
    return fact_undefaulted.where(F.col("SalesRepID").isNull()).select(*FACT_COLUMNS)


def unassigned_orders(clean_headers: DataFrame, legacy_undefaulted: DataFrame) -> DataFrame:
    """Headers whose order id equals the fact id of a legacy row left without a rep.

    Matching an order id to a fact id is the legacy key mix-up; this audit makes it visible.
    """
    ids = legacy_undefaulted.where(F.col("SalesRepID").isNull()).select(
        F.col("fact_sales_id").alias("sales_order_id")
    )
    return clean_headers.join(ids, on="sales_order_id", how="left_semi").select(*HEADER_COLUMNS)


ROW_COUNT = "row_count"


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and rule, how many rows break the star's declared keys and lengths.

    Rules: null_key, duplicate_key (key values on more than one row) and too_long:COLUMN
    (values longer than the declared characters). Zero counts are reported too.
    """
    return table_audit(tables).where(F.col("rule") != ROW_COUNT)


def table_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """The constraint rules plus each table's row count (rule ``row_count``).

    Each table is scanned once for its row count, NULL and length rules, and once, grouped by
    key, for duplicates.
    """
    parts = []
    for table, key in TABLE_KEYS.items():
        df = tables[table]
        limits = COLUMN_LIMITS.get(table, {})
        row_rules = {ROW_COUNT: F.lit(True), "null_key": F.col(key).isNull()}
        row_rules.update({f"too_long:{c}": F.length(c) > n for c, n in limits.items()})
        counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(rule) for rule, cond in row_rules.items()])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(f"`{rule}`").alias("violations")) for rule in row_rules])
            ).alias("r")
        ).select(F.lit(table).alias("table_name"), "r.rule", "r.violations")
        dupes = (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .count()
            .agg(F.count_if(F.col("count") > 1).alias("violations"))
            .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"), "violations")
        )
        parts.extend([stacked, dupes])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", F.col("violations").cast("long"))


def audit_order_totals(clean_headers: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """Headers whose sub_total differs from the sum of their lines (0 if none), to 4 places."""
    sums = clean_lines.groupBy("sales_order_id").agg(
        F.sum("line_total").alias("_sum"), F.count(F.lit(1)).alias("line_count")
    )
    return (
        clean_headers.select("sales_order_id", "sub_total")
        .join(sums, on="sales_order_id", how="left")
        .select(
            "sales_order_id",
            "sub_total",
            F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(19,4)").alias("line_sum"),
            F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        )
        .where(F.col("sub_total") != F.col("line_sum"))
    )


def orphan_order_lines(clean_lines: DataFrame, raw_headers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose order has no header ('no_header') or whose product is unknown
    ('unknown_product'); a line failing both appears twice."""
    lines = clean_lines.select("sales_order_detail_id", "sales_order_id", "product_id")
    no_header = lines.join(
        raw_headers.select("sales_order_id").distinct(), on="sales_order_id", how="left_anti"
    ).withColumn("reason", F.lit("no_header"))
    unknown = lines.join(
        products.select("product_id").distinct(), on="product_id", how="left_anti"
    ).withColumn("reason", F.lit("unknown_product"))
    cols = ["sales_order_detail_id", "sales_order_id", "product_id", "reason"]
    return no_header.select(*cols).unionByName(unknown.select(*cols))


def audit_fact_reconciliation(clean_headers: DataFrame, clean_lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Per order month, source line totals against the fact's totals.

    Source amounts are rounded to cents once per month, fact amounts once per fact row, so the
    amounts may differ by that rounding; quantities are equal.
    """
    heads = clean_headers.select("sales_order_id", "order_date")
    source = (
        clean_lines.select("sales_order_id", "order_qty", "line_total")
        .join(heads, on="sales_order_id", how="inner")
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.sum("order_qty").alias("source_quantity"), F.sum("line_total").alias("_src"))
        .select(
            "year",
            "month",
            F.col("source_quantity").cast("long"),
            F.col("_src").cast("decimal(38,2)").alias("source_amount"),
        )
    )
    facts = (
        fact.groupBy("order_date_key")
        .agg(F.sum("quantity_sold").alias("_q"), F.sum("total_sales_amount").alias("_a"))
        .groupBy(
            (F.col("order_date_key") / 10000).cast("int").alias("year"),
            ((F.col("order_date_key") % 10000) / 100).cast("int").alias("month"),
        )
        .agg(F.sum("_q").alias("fact_quantity"), F.sum("_a").alias("_fa"))
    )
    return source.join(facts, on=["year", "month"], how="left").select(
        "year",
        "month",
        "source_quantity",
        F.coalesce(F.col("fact_quantity"), F.lit(0)).cast("long").alias("fact_quantity"),
        "source_amount",
        F.coalesce(F.col("_fa"), F.lit(0)).cast("decimal(20,2)").alias("fact_amount"),
    )


def dates_with_several_reps(clean_headers: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Order days on which two or more known employees sold: day-based attribution is
    ambiguous there."""
    return (
        known_rep_days(clean_headers, dim_employee)
        .groupBy("order_date_key")
        .agg(
            F.count_distinct("sales_person_id").alias("reps"),
            F.min("sales_person_id").alias("smallest_rep"),
        )
        .where(F.col("reps") >= 2)
        .select("order_date_key", F.col("reps").cast("long"), "smallest_rep")
    )


def fact_rows_outside_dimensions(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_employee: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Per dimension, the fact rows its inner join would drop and their amount (0.00 if none).

    For each dimension the fact is first summed per that dimension's key (partial aggregation,
    so the anti join sees one row per key value, not one per fact row).
    """
    checks = [
        ("dim_customer", "customer_key", dim_customer.select(F.col("customer_key").alias("_k"))),
        ("dim_product", "product_key", dim_product.select(F.col("product_key").alias("_k"))),
        ("dim_employee", "SalesRepID", dim_employee.select(F.col("employee_key").alias("_k"))),
        ("dim_date", "order_date_key", dim_date.select(F.col("date_key").alias("_k"))),
    ]
    parts = []
    for name, col, keys in checks:
        per_key = fact.groupBy(F.col(col).alias("_k")).agg(
            F.count(F.lit(1)).alias("_rows"), F.sum("total_sales_amount").alias("_amount")
        )
        missing = per_key.join(keys.distinct(), on="_k", how="left_anti")
        parts.append(
            missing.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("fact_rows"),
                F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(20,2)").alias("amount"),
            ).select(F.lit(name).alias("dimension"), "fact_rows", "amount")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
