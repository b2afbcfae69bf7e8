"""Cleaning the raw order feeds: current header revisions, repeated lines, quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.operators.keys import latest_per_key
from velostar.sources.schemas import ORDER_HEADERS, ORDER_LINES

HEADER_COLUMNS = [f.name for f in ORDER_HEADERS.fields]
LINE_COLUMNS = [f.name for f in ORDER_LINES.fields]


def clean_order_headers(headers: DataFrame) -> DataFrame:
    """One row per sales_order_id: the row with the highest revision_number.

    Rows equal in (sales_order_id, revision_number) are copies, so exact repeats collapse.
    Values are kept as stored. Running it on its own output gives the same rows.

    The feed is dealt by order before it is sorted. An order has few revisions, so sorting what each
    task reads first would drop little and would not fit its memory when files are large.
    """
    dealt = headers.repartition("sales_order_id")
    current = latest_per_key(dealt, ["sales_order_id"], [F.col("revision_number").desc()])
    return current.select(*HEADER_COLUMNS)


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """One row per sales_order_detail_id; rows equal in that id are copies.

    Orphan lines and lines of unknown products are kept; other jobs report them. The first
    row per id is kept with a ranking window rather than ``dropDuplicates``: with text columns
    the latter plans a sort-based aggregate on either side of the shuffle. A line has few copies, so
    here too the feed is dealt by its key before it is sorted.
    """
    dealt = lines.repartition("sales_order_detail_id")
    return latest_per_key(dealt, ["sales_order_detail_id"], [F.col("modified_date")]).select(*LINE_COLUMNS)


def _total_differs() -> Column:
    """Whether line_total is not order_qty x unit_price x (1 - unit_price_discount), to the last digit.

    The product is an exact decimal(38,8); it equals a total of six places when it rounds to it and
    has no further digits. A discount so far off that the factor needs more than three digits before
    the point leaves no room for that; those products are compared to twelve significant digits.
    Whether a value is missing does not count here.
    """
    factor = F.lit(1) - F.col("unit_price_discount")
    gross = F.col("order_qty").cast("decimal(10,0)") * F.col("unit_price")
    product = gross * factor.try_cast("decimal(7,4)")
    rounded = product.cast("decimal(38,6)")
    exact = (F.col("line_total") != rounded) | (product % F.lit("0.000001").cast("decimal(6,6)") != 0)
    rough = gross.cast("double") * factor.cast("double")
    return F.when(product.isNotNull(), exact).otherwise(F.abs(F.col("line_total").cast("double") - rough) > F.abs(rough) * 1e-12)


def quarantine_rows(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every raw row that breaks a validation rule, once per broken rule, before deduplication.

    Columns: table_name, row_id, rule, then the row itself as a JSON string so both feeds fit
    one table.
    """
    header_rules = [
        (
            "null_required",
            F.col("sales_order_id").isNull()
            | F.col("order_date").isNull()
            | F.col("customer_id").isNull()
            | F.col("modified_date").isNull(),
        ),
        ("ship_before_order", F.col("ship_date") < F.col("order_date")),
        ("bad_status", ~F.col("status").between(1, 6)),
    ]
    line_rules = [
        (
            "null_required",
            F.col("sales_order_id").isNull()
            | F.col("sales_order_detail_id").isNull()
            | F.col("product_id").isNull()
            | F.col("order_qty").isNull(),
        ),
        ("bad_quantity", F.col("order_qty") < 1),
        (
            "bad_total",
            _total_differs(),
        ),
    ]

    def flagged(df: DataFrame, table: str, id_col: str, rules) -> DataFrame:
        broken = F.array_compact(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in rules])
        )
        return (
            df.withColumn("_broken", broken)
            .where(F.size("_broken") > 0)
            .select(
                F.lit(table).alias("table_name"),
                F.col(id_col).alias("row_id"),
                F.explode("_broken").alias("rule"),
                F.to_json(F.struct(*df.columns)).alias("row"),
            )
        )

    return flagged(headers, "order_headers", "sales_order_id", header_rules).unionByName(
        flagged(lines, "order_lines", "sales_order_detail_id", line_rules)
    )
