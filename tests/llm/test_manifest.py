"""The dataset manifest against trees built in memory, over made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import brute
from velostar.llm import merkle

DDL = "doc_id bigint, source string, lang string, n_chars int, text string, digest string, tree int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    # One source holds enough documents for three bands of levels; others hold one, 16 or 17 documents.
    sources = ["large"] * 700 + [None] * 17 + ["é"] * 16 + ["alone"] + [""] + [f"s{i}" for i in range(300)]
    texts = [None, "", "Aa", "a:b-", "ß" * 50]
    made = [(i, source, rng.choice(["en", None]), rng.choice([None, 3]), rng.choice(texts)) for i, source in enumerate(sources)]
    rng.shuffle(made)
    return made


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 0) for row in rows], DDL).repartition(5)


def test_proofs_of_whole_and_altered_documents(spark, rows):
    now = {row[0]: row if row[0] % 5 else (*row[:4], row[4] and row[4].lower()) for row in rows}
    found = merkle.verify(merkle.write_manifest(table(spark, rows)), table(spark, now.values()))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(tuple(r) for r in found.collect()) == sorted(brute.manifest(rows, now))


def test_missing_repeated_and_empty(spark):
    one = (1, "a", "en", 2, "Hi")
    rows = [one, one, (2, "a", "en", 2, "gone"), (None, None, None, None, None)]
    written = merkle.write_manifest(table(spark, rows))
    found = merkle.verify(written, table(spark, [one, rows[3]])).collect()
    assert sorted((r.doc_id, r.verified) for r in found if r.doc_id) == [(1, True), (1, True), (2, False)]
    assert [r.verified for r in found if r.doc_id is None] == [True]
    nothing = merkle.write_manifest(table(spark, rows).where("false"))
    assert nothing.root is None and merkle.verify(nothing, table(spark, rows)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 16, 17, 31, 33, 240, 255, 256])
def test_positions_in_postorder(size):
    leaves = [str(i) for i in range(size)]
    levels = merkle.height(size)
    log, tree = merkle.postorder_log(leaves, levels), brute.hash_tree(leaves)
    assert len(log) == sum(map(len, tree)) and log[-1] == tree[-1][0]
    for level, nodes in enumerate(tree):
        assert [log[merkle.position(size, levels, level, i)] for i in range(len(nodes))] == nodes
