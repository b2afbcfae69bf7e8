"""Typed tables: conforming a DataFrame to a declared schema, and changing a schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Columns of ``schema`` in its order, matched by name and cast to its types; columns the
    DataFrame lacks are NULL, columns the schema lacks are dropped."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def evolve_schema(df: DataFrame, add: Mapping[str, str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Drop the named columns and add new ones as typed NULLs, e.g. ``add={"SalesRepID": "bigint"}``.

    Adding a column that exists already keeps its values.
    """
    out = df.drop(*drop)
    new = {name: F.lit(None).cast(dtype) for name, dtype in (add or {}).items() if name not in out.columns}
    return out.withColumns(new) if new else out
