"""Where jobs keep their tables, and how a set of tables is published as one version.

Every version is written under its own folder; a version becomes visible only when one row
describing it is appended to the commit log. A load that stops half way leaves an
uncommitted folder that no reader looks at, and a rerun writes a fresh version, so readers
never see a mix of old and new tables and nothing is duplicated.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from velostar.operators.schema import conform


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    This is the session's ``spark.checkpoint.dir``, or the folder given to
    ``SparkContext.setCheckpointDir`` (not the subfolder that Spark makes in it for each context,
    so that later sessions find the same tables and stream states).
    When neither is set, a folder under the session's ``spark.sql.warehouse.dir`` is made the
    checkpoint folder, since checkpoints and written tables must outlive any one executor. On a
    cluster that folder must not be a local one; then an error asks for the setting.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    own = spark.sparkContext.getCheckpointDir()
    if not folder and own:
        folder = own.rstrip("/").rpartition("/")[0]
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = warehouse.rstrip("/") + "/_velostar_shared"
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_version() -> str:
    """A version id that sorts by creation time and never repeats."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def inputs_fingerprint(spark: SparkSession, paths: list[str], params: str = "") -> str:
    """A digest of the input files' paths, sizes and modification times, and job parameters.

    File metadata comes from the binaryFile source with the content column pruned, so no data
    is read; the per-file hashes are folded on the executors into one row, so the file list
    never travels to the driver.
    """
    meta = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    folded = meta.agg(
        F.count(F.lit(1)).alias("files"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("x"),
        F.bit_xor(F.hash("path", "modificationTime", "length")).alias("h"),
        F.sum(F.col("length").cast("decimal(38,0)")).alias("bytes"),
    ).first()
    digest = hashlib.sha256(f"{params}|{folded.files}|{folded.x}|{folded.h}|{folded.bytes}".encode())
    return digest.hexdigest()


def write_table(df: DataFrame, path: str, schema: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write a typed table as Parquet and return the stored rows, read back.

    By default the path must not exist yet: jobs write each version to a fresh folder.

    With ``schema`` (a DDL string) the rows are inserted by column name: they are conformed to
    the schema, columns they lack are written as NULL, and the read back uses the schema.
    """
    if schema:
        df = conform(df, schema)
    df.write.mode(mode).parquet(path)
    reader = df.sparkSession.read.schema(schema) if schema else df.sparkSession.read
    return reader.parquet(path)


def write_tables(tables: Mapping[str, tuple[DataFrame, str, str | None]], concurrency: int = 4) -> dict[str, DataFrame]:
    """Write independent tables (name -> (rows, path, DDL)) as concurrent Spark jobs.

    Each table is its own job; submitting them together lets the scheduler fill executors
    that one small job would leave idle. Returns each table read back, as ``write_table``.
    The first failure is raised once all submitted writes have ended.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(concurrency, len(tables)))) as pool:
        futures = {name: pool.submit(write_table, df, path, ddl) for name, (df, path, ddl) in tables.items()}
    return {name: f.result() for name, f in futures.items()}


COMMIT_DDL = "version string, fingerprint string, row_counts map<string,bigint>, committed_at timestamp_ntz"


class VersionedTables:
    """Tables published together under ``root``: ``root/v=<version>/<table>`` plus a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def table_path(self, version: str, table: str) -> str:
        return f"{self.root}/v={version}/{table}"

    def commit(self, version: str, fingerprint: str, counts: Mapping[str, int]) -> None:
        """Make a fully written version visible by appending its commit row."""
        pairs = []
        for name, n in counts.items():
            pairs += [F.lit(name), F.lit(int(n)).cast("long")]
        row = self.spark.range(1).select(
            F.lit(version).alias("version"),
            F.lit(fingerprint).alias("fingerprint"),
            F.create_map(*pairs).cast("map<string,bigint>").alias("row_counts"),
            F.localtimestamp().alias("committed_at"),
        )
        row.write.mode("append").parquet(self.log_path)

    def latest(self, fingerprint: str | None = None):
        """The newest committed version (optionally for given inputs), or None."""
        try:
            log = self.spark.read.schema(COMMIT_DDL).parquet(self.log_path)
        except AnalysisException:
            return None
        if fingerprint is not None:
            log = log.where(F.col("fingerprint") == fingerprint)
        rows = log.orderBy(F.col("version").desc()).limit(1).collect()
        return rows[0] if rows else None

    def read(self, version: str, table: str, ddl: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(ddl) if ddl else self.spark.read
        return reader.parquet(self.table_path(version, table))
