"""Removal of lines that many documents share, over levelled sorted runs of line hashes.

Documents arrive in batches. Each batch is merge-joined against the runs stored so far, so lines
already known to be common are not counted again, and adds one run of its own: the hashes of its
other lines in order, with the number of documents that hold each. When ``fan_in`` runs of one
level have gathered they are merged into one run of the next level, so that a corpus of any age is
described by a few runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm.common import SPACES, free_name, lower_ascii, staged

KEY = ["h1", "h2"]


def text_lines(text: str = "text") -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_hashes(lines: Column) -> Column:
    """128 bits of each line's key (trimmed, A-Z lower-cased), or null for a line without a key.

    Each step has its own pass: a function of array elements computes an expression anew wherever it stands.
    """
    keys = F.transform(F.transform(lines, lambda line: F.btrim(line, F.lit(SPACES))), lower_ascii)
    return F.transform(keys, lambda key: F.when(key != "", F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))))


def hashed_lines(docs: DataFrame) -> DataFrame:
    """Each document's distinct line hashes, one row each, with a key that finds the document again.

    A missing doc_id is replaced by a hash of the text: which lines go depends on the line alone, so
    documents that share a key may share the answer.
    """
    keyed = docs.select(document_key().alias("doc"), line_hashes(text_lines()).alias("hashes"))
    return keyed.select("doc", F.explode(F.array_distinct("hashes")).alias("line")).where("line is not null").select("doc", "line.*")


def document_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))


class LineRuns:
    """The runs of one corpus, kept as Parquet tables in the cluster's shared folder."""

    def __init__(self, spark: SparkSession, min_docs: int = 10, fan_in: int = 4):
        self.spark, self.min_docs, self.fan_in = spark, min_docs, fan_in
        self.levels: list[list[DataFrame]] = [[]]

    @property
    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, docs: DataFrame) -> None:
        """Count the lines of a batch of documents that no earlier batch held."""
        counts = hashed_lines(docs).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"))
        for run in self.runs:
            counts = counts.join(run.where(F.col("n_docs") >= self.min_docs).select(*KEY), KEY, "left_anti")
        self._store(counts, 0)

    def _store(self, counts: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(staged(counts.sortWithinPartitions(*KEY), f"line-run-{level}"))
        if len(self.levels[level]) == self.fan_in:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._store(merged, level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        return rows.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"))

    def common_lines(self) -> DataFrame:
        """Hashes of the lines found in at least ``min_docs`` documents of all batches."""
        if not self.runs:
            return self.spark.createDataFrame([], "h1 bigint, h2 bigint")
        return self._merged(self.runs).where(F.col("n_docs") >= self.min_docs).select(*KEY)


def drop_common_lines(docs: DataFrame, runs: LineRuns) -> DataFrame:
    """Take the lines that ``runs`` knows as common out of every document.

    A text is split at newlines (a null or empty text is one empty line); the lines that stay are
    joined by newlines again. Blank lines have no key and always stay. Every occurrence of a common
    line goes, also the first. Adds n_lines, n_dropped and clean_text to the columns of ``docs``,
    replacing columns of those names.
    """
    common = staged(runs.common_lines(), "common-lines")
    found = hashed_lines(docs).join(common, KEY, "left_semi")
    key, doc, gone, lines, kept = (free_name(docs, name) for name in ("line_key", "line_doc", "lines_gone", "lines_all", "lines_kept"))
    per_doc = found.groupBy("doc").agg(F.collect_set(F.struct(*KEY)).alias(gone)).withColumnRenamed("doc", doc)
    marked = F.arrays_zip(F.col(lines).alias("line"), line_hashes(F.col(lines)).alias("hash"))
    stay = F.filter(marked, lambda m: ~F.coalesce(F.array_contains(gone, m["hash"]), F.lit(False)))["line"]
    return (
        docs.withColumn(key, document_key())
        .join(per_doc, F.col(key) == F.col(doc), "left")
        .withColumn(lines, text_lines())
        .withColumn(kept, F.when(F.col(gone).isNull(), F.col(lines)).otherwise(stay))
        .withColumn("n_lines", F.size(lines).cast("bigint"))
        .withColumn("n_dropped", (F.size(lines) - F.size(kept)).cast("bigint"))
        .withColumn("clean_text", F.array_join(kept, "\n"))
        .drop(key, doc, gone, lines, kept)
    )
