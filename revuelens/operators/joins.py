"""Joins with cardinality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CardinalityError(ValueError):
    """Raised when join keys repeat on a side that must be unique."""


def _assert_unique(df: DataFrame, on: list[str], side: str) -> None:
    # A grouped count that combines map-side; only the first repeated key reaches the driver.
    dup = df.groupBy(*on).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).limit(1).collect()
    if dup:
        raise CardinalityError(f"{side} keys {on} repeat, e.g. {dup[0].asDict()}")


def validated_left_join(left: DataFrame, right: DataFrame, on: str | list[str], validate: str = "1:m") -> DataFrame:
    """Left join that first fails unless the keys are unique on the right ('1:m', many reviews
    to one member) or on both sides ('1:1')."""
    keys = [on] if isinstance(on, str) else list(on)
    _assert_unique(right, keys, "right")
    if validate == "1:1":
        _assert_unique(left, keys, "left")
    elif validate != "1:m":
        raise ValueError(f"unknown validation {validate!r}")
    return left.join(right, keys, "left")
