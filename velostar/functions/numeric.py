"""Exact decimal arithmetic for money.

Amounts are never summed as doubles. Rounding is half away from zero, which is what a
Spark decimal cast does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column | str, precision: int = 10) -> Column:
    """Round an exact decimal to cents, half away from zero, as decimal(precision, 2)."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return c.cast(f"decimal({precision},2)")


def ratio_six_places(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as decimal(38,6), rounded half up; NULL when dividing by zero."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    exact = n.cast("decimal(38,2)") / F.when(d != 0, d).cast("decimal(20,0)")
    return exact.cast("decimal(38,6)")
