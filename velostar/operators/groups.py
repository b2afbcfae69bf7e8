"""Groups of rows that are linked through shared keys, and customer accounts of the same person."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Store = Callable[[DataFrame, str], DataFrame]


def linked_groups(members: DataFrame, store: Store) -> DataFrame:
    """Groups of ids that are linked through shared keys, directly or over others.

    ``members`` has one row per id and key it holds. Returns ``id`` and ``group_id``, the lowest id of its
    group, for all ids that share a key with another; the others are left out. ``store`` writes a table
    under a name and reads it back; each round starts from stored tables, so a lost executor costs only
    its own tasks.

    Every id begins with its own label. In a round, each key takes the lowest label of its ids and each
    id the lowest of its keys; then labels follow the labels of their labels, which halves the length of
    chains. No pairs of ids are ever made: a key that a third of all ids share adds one row per id, and is
    summed up before it moves.
    """
    distinct = store(members.where("id is not null and key is not null").distinct(), "members")
    shared = distinct.groupBy("key").agg(F.count(F.lit(1)).alias("ids"), F.min("id").alias("label"))
    shared = store(shared.where("ids > 1"), "shared-keys")
    links = store(distinct.join(shared.select("key"), "key", "left_semi"), "links")
    by_key = shared.select("key", "label")
    labels = None
    while True:
        lowest = links.join(by_key, "key").groupBy("id").agg(F.min("label").alias("label"))
        # A label is an id of the same group; its own label may be lower still.
        onward = lowest.select(F.col("id").alias("label"), F.col("label").alias("next"))
        found = store(lowest.join(onward, "label", "left").select("id", F.coalesce("next", "label").alias("label")), "labels")
        if labels is not None:
            before = labels.select("id", F.col("label").alias("before"))
            if found.join(before, "id").where("label < before").isEmpty():
                return found.withColumnRenamed("label", "group_id")
        labels = found
        by_key = store(links.join(labels, "id").groupBy("key").agg(F.min("label").alias("label")), "key-labels")


def plain_text(text: Column) -> Column:
    """Text for comparison: no blanks, tabs or line breaks at its ends, in lower case; null if empty."""
    trimmed = F.lower(F.btrim(text, F.lit(" \t\r\n")))
    return F.when(trimmed != "", trimmed)


def contact_keys(persons: DataFrame, email_addresses: DataFrame, addresses: DataFrame) -> DataFrame:
    """What identifies a person: business_entity_id and key, one row per key.

    Only ids in ``persons`` have keys: the person's own id, each email address, and their name together with each phone number
    (its digits) or each address (first line and postal code).
    """
    person = F.col("business_entity_id")

    def key(kind: str, *parts: Column) -> Column:
        """A digest of all parts; null if one of them is."""
        known = parts[0].isNotNull()
        for part in parts[1:]:
            known &= part.isNotNull()
        return F.when(known, F.sha2(F.to_json(F.array(F.lit(kind), *parts)).cast("binary"), 256)).alias("key")

    names = persons.select(person, plain_text(F.col("first_name")).alias("first"), plain_text(F.col("last_name")).alias("last"), "phones").where("first is not null and last is not null")
    digits = F.regexp_replace("phone", "[^0-9]", "")
    phones = names.select(person, "first", "last", F.explode("phones.phone_number").alias("phone")).select(
        person, key("phone", F.col("first"), F.col("last"), F.when(digits != "", digits))
    )
    places = addresses.select(person, plain_text(F.col("address_line1")).alias("line"), plain_text(F.col("postal_code")).alias("postal"))
    homes = places.join(names.drop("phones"), "business_entity_id").select(person, key("address", F.col("first"), F.col("last"), F.col("line"), F.col("postal")))
    known = persons.select("business_entity_id")
    emails = email_addresses.join(known, "business_entity_id", "left_semi").select(person, key("email", plain_text(F.col("email_address"))))
    own = persons.select(person, key("person", person.cast("string")))
    return own.unionByName(emails).unionByName(phones).unionByName(homes).where("key is not null").distinct()


def duplicate_customers(buyers: DataFrame, keys: DataFrame, store: Store) -> DataFrame:
    """Every customer with the lowest customer_id of the accounts that belong to the same person, and
    their number. ``keys`` is what :func:`contact_keys` returns."""
    held = buyers.select(F.col("customer_id").alias("id"), F.col("person_id").alias("business_entity_id")).join(keys, "business_entity_id").select("id", "key")
    groups = linked_groups(held, store)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    grouped = groups.join(sizes, "group_id").withColumnRenamed("id", "customer_id")
    return buyers.select("customer_id").join(grouped, "customer_id", "left").select(
        "customer_id", F.coalesce("group_id", "customer_id").alias("group_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size")
    )
