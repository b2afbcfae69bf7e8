"""Products that are bought together: counting pairs inside orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of one order that are paired in one row; larger orders are cut into blocks of about this size.
BLOCK = 100


def order_products(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """The distinct products of each order that has a header. Repeated rows change nothing."""
    known = headers.select("sales_order_id")
    return lines.select("sales_order_id", "product_id").join(known, "sales_order_id", "left_semi").distinct()


def pairs_in_orders(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair of products of every order (sales_order_id, product_a < product_b), once per order.

    An order with more than ``block`` products is cut into blocks by a hash of the product, and each
    two blocks are paired on their own, so that the pairs of a huge order are made by many tasks. Its
    products are copied once per block; other orders are gathered once.
    """
    size = F.count("product_id")
    large = baskets.groupBy("sales_order_id").agg(size.alias("n")).where(F.col("n") > block).select("sales_order_id", F.ceil(F.col("n") / block).alias("blocks"))
    placed = (
        baskets.where("product_id is not null")
        .join(large, "sales_order_id", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    )
    # A few bytes make thousands of pairs, so tasks must not be merged by the size of their input: a fixed
    # number of partitions rules that out.
    tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = placed.repartition(tasks, "sales_order_id", "low", "high")
    groups = dealt.groupBy("sales_order_id", "low", "high").agg(F.collect_list(F.struct("product_id", "own")).alias("items"))

    # Two different blocks are paired across only; pairs inside a block are made where it meets itself.
    one_block = F.col("low") == F.col("high")
    pairs = F.flatten(
        F.transform(
            "items",
            lambda a: F.transform(
                F.filter("items", lambda b: (b["product_id"] > a["product_id"]) & (one_block | (a["own"] != b["own"]))),
                lambda b: F.struct(a["product_id"].alias("product_a"), b["product_id"].alias("product_b")),
            ),
        )
    )
    return groups.select("sales_order_id", F.inline(pairs))


def pair_lift(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """How many orders hold each pair of products, and how much more often than chance.

    ``lift`` is the share of orders with both products over the product of their single shares. Reads
    ``baskets`` several times, so it should be a stored table.
    """
    n_orders = baskets.select("sales_order_id").distinct().count()
    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    both = pairs_in_orders(baskets, block).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
    return (
        both.join(held.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(held.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .withColumn("lift", F.col("orders_both").cast("double") * n_orders / (F.col("orders_a").cast("double") * F.col("orders_b")))
        .select("product_a", "product_b", "orders_both", "orders_a", "orders_b", "lift")
    )
