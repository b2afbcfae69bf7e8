"""Table writes and versioned publishing."""

import pytest
from pyspark.errors import AnalysisException

from velostar.plans.storage import VersionedTables, write_table, write_tables


def test_concurrent_writes_return_every_table(spark, scratch_dir):
    tables = {
        f"t{i}": (spark.range(i * 100).selectExpr("id", "id % 7 as g"), f"{scratch_dir}/t{i}", "id bigint, g bigint")
        for i in range(1, 7)
    }
    stored = write_tables(tables, concurrency=3)
    assert sorted(stored) == sorted(tables)
    for i in range(1, 7):
        df = stored[f"t{i}"]
        assert df.count() == i * 100
        assert df.agg({"id": "sum"}).first()[0] == sum(range(i * 100))


def test_a_failed_write_is_raised_and_others_finish(spark, scratch_dir):
    write_table(spark.range(3), f"{scratch_dir}/taken")
    tables = {
        "fresh": (spark.range(5), f"{scratch_dir}/fresh", None),
        "taken": (spark.range(5), f"{scratch_dir}/taken", None),
    }
    with pytest.raises(AnalysisException):
        write_tables(tables)
    assert spark.read.parquet(f"{scratch_dir}/fresh").count() == 5
    assert spark.read.parquet(f"{scratch_dir}/taken").count() == 3  # never overwritten


def test_only_committed_versions_are_visible(spark, scratch_dir):
    store = VersionedTables(spark, f"{scratch_dir}/wh")
    assert store.latest() is None
    write_table(spark.range(4), store.table_path("v1", "t"))
    assert store.latest() is None  # written but not committed
    store.commit("v1", "f1", {"t": 4})
    write_table(spark.range(9), store.table_path("v2", "t"))
    latest = store.latest()
    assert latest.version == "v1" and latest.row_counts == {"t": 4}
    store.commit("v2", "f2", {"t": 9})
    assert store.latest().version == "v2"
    assert store.latest("f1").version == "v1"
