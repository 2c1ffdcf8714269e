"""Running totals that stay distributed when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(t)`` puts every row of a key in one
task. ``prior_totals`` splits each key's rows into ordered buckets (for
example the day of the timestamp), totals every bucket, turns the bucket
totals into offsets with a window over the small (key, bucket) table, and
finishes with a window partitioned by (key, bucket). The result equals the
single-window running sum; no task holds more than one bucket of one key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prior_totals(df: DataFrame, keys: list[str], bucket: Column, order: list[Column],
                 values: dict[str, Column]) -> DataFrame:
    """Add ``prior_count`` and ``prior_<name>`` (sums over earlier rows of the same key).

    ``bucket`` must be non-decreasing along ``order`` within a key (a coarser
    version of the leading order column); rows are ordered by ``order``.
    """
    data = df.withColumn("__bucket", bucket)
    for name, expr in values.items():
        data = data.withColumn(f"__v_{name}", expr.cast("double"))
    vcols = [f"__v_{n}" for n in values]
    per_bucket = data.groupBy(*keys, "__bucket").agg(
        F.count(F.lit(1)).alias("__bn"), *[F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(f"__bs{c}") for c in vcols])
    wb = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys, "__bucket", F.coalesce(F.sum("__bn").over(wb), F.lit(0)).alias("__off_n"),
        *[F.coalesce(F.sum(f"__bs{c}").over(wb), F.lit(0.0)).alias(f"__off{c}") for c in vcols])
    wr = Window.partitionBy(*keys, "__bucket").orderBy(*order)
    before = wr.rowsBetween(Window.unboundedPreceding, -1)
    within = data.select(
        "*", (F.row_number().over(wr) - 1).alias("__in_n"),
        *[F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0.0))).over(before), F.lit(0.0)).alias(f"__in{c}")
          for c in vcols])
    # null keys form a group of their own, so they join as equals
    by = [*keys, "__bucket"]
    offsets = offsets.withColumnsRenamed({k: f"__o_{k}" for k in by})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__o_{k}")) for k in by])
    joined = within.join(offsets, same, "inner").drop(*[f"__o_{k}" for k in by])
    out = joined.withColumn("prior_count", (F.col("__off_n") + F.col("__in_n")).cast("long"))
    for name, c in zip(values, vcols):
        out = out.withColumn(f"prior_{name}", F.col(f"__off{c}") + F.col(f"__in{c}"))
    drop = ["__bucket", "__off_n", "__in_n", *vcols, *[f"__off{c}" for c in vcols], *[f"__in{c}" for c in vcols]]
    return out.drop(*drop)
