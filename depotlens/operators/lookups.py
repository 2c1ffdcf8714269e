"""Lookups and filters: point lookup, paging, case-insensitive filters, any-column
search, and output clean-up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def point_lookup(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` equals ``value`` (pushed down to the scan)."""
    return df.where(F.col(key) == F.lit(value))


def page(df: DataFrame, order: list[Column], limit: int = 50, offset: int = 0) -> DataFrame:
    """Rows offset+1..offset+limit in ``order`` with their position and the total row count."""
    head = df.orderBy(*order).offset(offset).limit(limit)
    numbered = head.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + offset).cast("bigint"))
    return numbered.crossJoin(df.agg(F.count(F.lit(1)).alias("total")))


def equals_ignore_case(df: DataFrame, filters: dict[str, str | None]) -> DataFrame:
    """Keep rows whose columns equal the given values, ignoring case and surrounding spaces."""
    out = df
    for col, value in filters.items():
        if value:
            out = out.where(F.lower(F.trim(F.col(col))) == value.strip().lower())
    return out


def contains_any_column(df: DataFrame, text: str, columns: list[str] | None = None) -> DataFrame:
    """Rows where any of the columns, as lower-case text, contains ``text`` (case-insensitive)."""
    needle = text.strip().lower()
    if not needle:
        return df
    cols = columns or df.columns
    hit = reduce(lambda a, b: a | b, [F.coalesce(F.lower(F.col(c).cast("string")).contains(needle), F.lit(False))
                                      for c in cols])
    return df.where(hit)


def clean_output(df: DataFrame) -> DataFrame:
    """Dates and timestamps as yyyy-MM-dd text and NaN as null, for display."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            cols.append(F.date_format(c, "yyyy-MM-dd").alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(F.isnan(c), F.lit(None)).otherwise(c).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)
