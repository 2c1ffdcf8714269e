"""Samples of exact size without sorting all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 12  # rows are dealt to 2^12 ranges of their hash


def balanced_sample(rows: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """As many rows with ``label`` true as false: all of the rarer class, and equally many of the other.

    ``key`` is unique. Every row has a hash of its key and the seed, and those with
    the smallest hashes are drawn, so the same rows come whatever their order.
    Counts per hash range tell how many each range gives; only ranks within a
    range are ever computed. Without rows of one class the sample is empty.
    """
    hashed = F.xxhash64(F.lit(seed), key)
    dealt = rows.withColumn("__hash", hashed).withColumn("__range", F.shiftrightunsigned(hashed, 64 - HASH_BITS))
    counts = dealt.groupBy(label, "__range").agg(F.count(F.lit(1)).alias("__n"))
    size = counts.agg(F.least(*[F.coalesce(F.sum(F.when(F.col(label) == v, F.col("__n"))), F.lit(0)) for v in (True, False)]).alias("__size"))
    before = F.coalesce(F.sum("__n").over(Window.partitionBy(label).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    quotas = counts.withColumn("__before", before).crossJoin(F.broadcast(size)).select(
        label, "__range", (F.col("__size") - F.col("__before")).alias("__quota")).where(F.col("__quota") > 0)
    place = F.row_number().over(Window.partitionBy(label, "__range").orderBy("__hash", key))
    return (dealt.join(F.broadcast(quotas), [label, "__range"], "inner").withColumn("__place", place)
            .where(F.col("__place") <= F.col("__quota")).select(*rows.columns))
