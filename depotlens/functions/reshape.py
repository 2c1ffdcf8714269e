"""Reshaping helpers: turn one wide aggregate row into long rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_structs(df: DataFrame, keep: list[str], structs: list[Column], alias: str = "s") -> DataFrame:
    """Explode an array of same-typed structs into rows, keeping ``keep`` columns."""
    return df.select(*keep, F.explode(F.array(*structs)).alias(alias)).select(*keep, f"{alias}.*")


def comparable(col: str, data_type) -> Column:
    """A groupable form of a column: maps become key-sorted entry arrays."""
    from pyspark.sql import types as T
    if isinstance(data_type, T.MapType):
        return F.array_sort(F.map_entries(F.col(col))).alias(col)
    return F.col(col)
