import pytest

from depotlens.operators import suppliers as sup_ops


def test_risk_drivers(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(0.9, 0.9, 0.9, 0.9), (0.2, 0.5, 0.9, 0.6), (0.5, 0.1, 0.1, 0.1)],
                               "r double, lts double, lvs double, cs double")
    sev = [1 - F.col("r"), 1 - F.col("r"), 1 - F.col("lts"), 1 - F.col("lvs"), 1 - F.col("r"), 1 - F.col("cs")]
    got = [r[0] for r in df.select(sup_ops.risk_drivers(sev)).collect()]
    assert got[0] == "on-time delivery"  # nothing at 0.30: the worst (first of the tied)
    assert got[1] == "on-time delivery, reliability, quality"
    assert got[2] == "lead-time performance, lead-time variability, cost"
