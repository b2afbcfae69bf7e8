"""Reading the raw extracts with their declared schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from velostar.sources.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A raw file lacks a declared column or stores it with another type."""


def _shape(dtype: DataType) -> DataType:
    """The type with nullability stripped, so only names and types are compared."""
    if isinstance(dtype, StructType):
        return StructType([type(f)(f.name, _shape(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return ArrayType(_shape(dtype.elementType), True)
    return dtype


def check_schema(actual: StructType, declared: StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column is present with its declared type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif _shape(found[field.name]) != _shape(field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_files(df: DataFrame, declared: StructType, name: str, at_once: int = 16) -> None:
    """Raise SchemaMismatch unless every Parquet file behind ``df`` has the declared columns.

    Spark takes the schema of a folder from one of its files, and reads a column that another file
    lacks as NULL. So each file's footer is looked at, ``at_once`` of them at a time.
    """
    check_schema(df.schema, declared, name)
    files = df.inputFiles()
    if len(files) < 2:
        return
    # Columns that only the folders' names hold are no file's own.
    in_files = StructType([f for f in declared.fields if f"/{f.name}=" not in files[0]])

    def check(file: str) -> None:
        check_schema(df.sparkSession.read.parquet(file).schema, in_files, f"{name}, file {file}")

    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(check, files))


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one raw table, check all its files against its declared schema, and keep the declared columns.

    Only Parquet footers are read to check the schema; rows are scanned lazily, so Catalyst
    still prunes columns and pushes filters into the scan.
    """
    declared = RAW_SCHEMAS[name]
    df = spark.read.parquet(table_path(location, name))
    check_files(df, declared, name)
    return df.select(*[f.name for f in declared.fields])


@dataclass(frozen=True)
class Sources:
    """The raw tables of one extract, read lazily by name."""

    spark: SparkSession
    location: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_source(self.spark, self.location, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.location, name)
