"""Analyses whose results no reference SQL states, against plain restatements over made-up rows."""

import datetime as dt
import random
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rawdata import D, TS, frame, header
from velostar.operators import activity, baskets, groups, prices, ranks
from velostar.sources.raw import Sources


@pytest.fixture()
def store(scratch_dir):
    def write(df, name):
        path = f"{scratch_dir}/{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    return write


@pytest.mark.parametrize("block", [3, 100])
def test_pairs_of_a_huge_order_are_made_in_blocks(spark, block):
    orders = {1: range(40), 2: [5, 6], 3: [5], 4: [6, 39, 7]}
    held = spark.createDataFrame([(order, p) for order, products in orders.items() for p in products] + [(5, None)], "sales_order_id int, product_id int")
    found = sorted(tuple(r) for r in baskets.pairs_in_orders(held, block).collect())
    assert found == sorted((order, a, b) for order, products in orders.items() for a in products for b in products if a < b)
    lift = {(r.product_a, r.product_b): r for r in baskets.pair_lift(held, block).collect()}[5, 6]
    assert tuple(lift)[2:] == (2, 3, 3, 2 * 5 / 9)


def test_pairs_of_one_order_are_spread(spark):
    held = spark.range(3000).selectExpr("1 + id div 3000 AS sales_order_id", "id AS product_id")
    large = baskets.pairs_in_orders(held, 100)
    assert large.count() == 3000 * 2999 // 2
    per_task = large.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_task) < 3000 * 2999 // 2 * 0.5


def test_sales_on_a_price_change_belong_to_the_new_price(spark):
    day = lambda d, hour=0: TS(2024, 3, d, hour)
    history = [{"product_id": 1, "start_date": day(1), "list_price": D(10)}, {"product_id": 1, "start_date": day(3, 12), "list_price": D(20)}, {"product_id": 1, "start_date": day(9), "list_price": D(5)}]
    sales = [(1, day(2), 4, D(40)), (1, day(3, 12), 3, D(60)), (2, day(5, 23), 1, D(1))]
    table = spark.createDataFrame(sales, "product_id bigint, order_date timestamp_ntz, quantity bigint, revenue decimal(38,6)")
    found = prices.price_change_impact(table, frame(spark, "price_history", history + history)).orderBy("start_date").collect()
    # The span runs from 2 March to the end of 5 March, so the third price is outside it.
    assert [(r.observed_days, r.quantity, r.revenue) for r in found] == [(1.5, 4, D(40)), (2.5, 3, D(60))]
    assert (found[0].price_ratio, found[1].price_ratio) == (None, 2.0)
    assert found[1].volume_ratio == pytest.approx((3 / 2.5) / (4 / 1.5))


def test_a_price_that_returns_is_a_new_version(spark):
    steps = [(1, 10), (2, 10), (3, 12), (4, 10), (5, 10)]
    history = frame(spark, "price_history", [{"product_id": 1, "start_date": TS(2024, 1, d), "list_price": D(p)} for d, p in steps] * 2)
    found = prices.price_versions(history).orderBy("version").collect()
    assert [(r.version, int(r.list_price), r.valid_from.day, r.valid_to and r.valid_to.day) for r in found] == [(1, 10, 1, 3), (2, 12, 3, 4), (3, 10, 4, None)]


def test_scores_count_lower_values_only(spark, scratch_dir):
    values = [None, 1, 1, 1, 1, 1, 1, 2, 3, 3] + list(range(10, 50))
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(6)
    below = {r.v: r.n for r in ranks.rows_below(df, "v", "n").collect()}
    order = lambda v: (v is not None, v or 0)
    assert below == {v: sum(order(w) < order(v) for w in values) for v in values}
    assert all(r.score == 1 + 5 * below[r.v] // len(values) for r in ranks.with_fifths(df, {"v": "score"}).collect())
    plan = ranks.rows_below(df, "v", "n")._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def union_find(members):
    label = {}

    def root(x):
        while label.setdefault(x, x) != x:
            label[x] = label[label[x]]
            x = label[x]
        return x

    for id, key in members:
        if id is not None and key is not None:
            label[root(("key", key))] = root(("id", id))
    found = defaultdict(list)
    for node in list(label):
        if node[0] == "id":
            found[root(node)].append(node[1])
    return {id: min(ids) for ids in found.values() if len(ids) > 1 for id in ids}


@pytest.mark.parametrize("seed", range(3))
def test_linked_groups_equal_union_find(spark, store, seed):
    rng = random.Random(seed)
    members = [(rng.randrange(300), str(rng.randrange(260))) for _ in range(400)] + [(None, "1"), (5, None)]
    # A long chain, and one key that very many ids share.
    chain = [(1000 + i + j, f"c{i}") for i in range(60) for j in (0, 1)]
    members += rng.sample(chain, len(chain)) + [(5000 + i, "switchboard") for i in range(500)]
    found = groups.linked_groups(spark.createDataFrame(members, "id int, key string"), store)
    assert {r.id: r.group_id for r in found.collect()} == union_find(members)


def test_customers_of_one_person(spark, store):
    """Names, numbers and addresses are made up."""
    person = lambda i, first, last, *phones: {"business_entity_id": i, "first_name": first, "last_name": last, "phones": [{"phone_number": p, "phone_type": "Cell"} for p in phones]}
    persons = [
        person(1, "Ana", "Lund", "555-0100"), person(2, " ANA", "lund\t", "(555) 0100"), person(3, "Bo", "Ek", "555-0100"), person(4, "Ána", "Lund", "555-0100"),
        person(5, "Ana", "Lund", "none"), person(6, "Cy", None, "1"), person(7, "Cy", None, "1"),
    ]
    emails = [{"business_entity_id": i, "email_address": e} for i, e in ((3, "x@example.com"), (6, " X@EXAMPLE.com "), (7, None), (7, " "), (99, "x@example.com"))]
    places = [{"business_entity_id": i, "address_line1": "1 Elm St", "postal_code": "10"} for i in (1, 3, 5)]
    owners = {10: 1, 11: 1, 12: 2, 13: 3, 14: 4, 15: 5, 16: 6, 17: 7, 18: 99, 19: None, 20: 99}
    buyers = frame(spark, "buyers", [{"customer_id": c, "person_id": p} for c, p in owners.items()])
    keys = groups.contact_keys(frame(spark, "persons", persons), frame(spark, "email_addresses", emails * 2), frame(spark, "addresses", places))
    found = {r.customer_id: (r.group_id, r.group_size) for r in groups.duplicate_customers(buyers, keys, store).collect()}
    ana, shared = dict.fromkeys((10, 11, 12, 15), (10, 4)), dict.fromkeys((13, 16), (13, 2))
    assert found == ana | shared | {c: (c, 1) for c in (14, 17, 18, 19, 20)}


def test_summaries_of_days_far_apart(spark, scratch_dir):
    orders = frame(spark, "order_headers", [header(i, customer=i % 3, order_date=TS(2024, month, 1)) for i, month in enumerate((1, 1, 2, 12))])
    found = activity.active_customers(activity.daily_summaries(orders), [31, 400]).orderBy("day").collect()
    assert [tuple(r)[1:] for r in found] == [(2, 2), (1, 3), (1, 3)]
