"""Work on the elements of arrays is done once for each, since Spark doesn't share it between uses."""

from pyspark.sql import functions as F

from velostar.llm.line_runs import line_hashes
from velostar.llm.quality import with_ngrams


def test_each_line_is_trimmed_once(spark):
    lines = spark.sql("select array(' Made UP ', '  ', 'made up') as lines").select(line_hashes(F.col("lines")).alias("h"))
    plan = lines._jdf.queryExecution().analyzed().toString()
    assert plan.count("trim(") == 1
    first, blank, last = lines.first()["h"]
    assert first == last and blank is None


def test_buckets_of_ngrams_need_no_array_of_their_own(spark):
    grams = with_ngrams(spark.sql("select 'a b a' as text"))
    assert "pmod" not in grams._jdf.queryExecution().analyzed().toString()
    row = grams.first()
    assert row["_grams"] == row["_hashes"] + row["_pairs"] and len(row["_grams"]) == 5
