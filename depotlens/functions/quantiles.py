"""Exact quantiles (linear interpolation between order statistics) without
gathering a group's values in one task.

Spark's ``percentile`` merges a map of every distinct value of a group in a
single task. Here each group's distinct values are first cut into ordered
buckets: equal-width buckets of asinh(x) between the group's minimum and
maximum (monotone, defined for negative values, and even for long-tailed
measures). Bucket totals give every bucket its rank offset through a window
over the small (group, bucket) table, and a window per (group, bucket) then
gives each distinct value its exact rank range. The values at ranks floor(h)
and ceil(h), h = (n - 1) p, are picked with ordinary aggregates and
interpolated. Bucketing only spreads the work; the result equals
``percentile`` exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def exact_percentiles(df: DataFrame, keys: list[str], value: Column | str, probs: list[float],
                      buckets: int = BUCKETS) -> DataFrame:
    """Per group of ``keys``: columns ``n`` and ``p0, p1, ...`` (one per probability), nulls ignored."""
    x = F.col(value) if isinstance(value, str) else value
    vals = df.select(*keys, x.cast("double").alias("__x")).where(F.col("__x").isNotNull())
    counts = vals.groupBy(*keys, "__x").agg(F.count(F.lit(1)).alias("__c"))
    sketch = counts.groupBy(*keys).agg(F.sum("__c").alias("n"), F.min(F.asinh("__x")).alias("__lo"),
                                       F.max(F.asinh("__x")).alias("__hi"))
    tagged = counts.join(sketch, keys, "inner") if keys else counts.crossJoin(F.broadcast(sketch))
    pos = (F.asinh("__x") - F.col("__lo")) / (F.col("__hi") - F.col("__lo"))
    bucket = F.when(F.col("__hi") > F.col("__lo"), F.least(F.floor(pos * buckets), F.lit(buckets - 1))).otherwise(0)
    tagged = tagged.withColumn("__b", bucket.cast("int")).drop("__lo", "__hi")
    per_bucket = tagged.groupBy(*keys, "__b").agg(F.sum("__c").alias("__bc"))
    wb = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "__b", F.coalesce(F.sum("__bc").over(wb), F.lit(0)).alias("__off"))
    wv = Window.partitionBy(*keys, "__b").orderBy("__x").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (tagged.join(offsets, [*keys, "__b"], "inner")
              .withColumn("__lo", F.col("__off") + F.coalesce(F.sum("__c").over(wv), F.lit(0)))
              .withColumn("__hi", F.col("__lo") + F.col("__c")))
    picks = []
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * p
        for side, r in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            hit = (F.col("__lo") <= r) & (r < F.col("__hi"))
            picks.append(F.min(F.when(hit, F.col("__x"))).alias(f"__{side}{i}"))
    agg = ranked.groupBy(*keys, "n").agg(*picks)
    out = [F.col(k) for k in keys] + [F.col("n")]
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * p
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        out.append((lo + (h - F.floor(h)) * (hi - lo)).alias(f"p{i}"))
    return agg.select(*out)
