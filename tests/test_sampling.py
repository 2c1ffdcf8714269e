"""Balanced samples. Rows are made up for the test."""

from collections import Counter

from depotlens.operators.sampling import balanced_sample


def test_balanced_sample(spark):
    rows = spark.range(5000).selectExpr("id", "id % 7 = 0 AS late", "'x' AS other")
    ids = {r.id for r in balanced_sample(rows, "id", "late").collect()}
    got = Counter(i % 7 == 0 for i in ids)
    assert got == {True: 715, False: 715}
    again = balanced_sample(rows.orderBy("other", "late").repartition(5), "id", "late")
    assert again.columns == rows.columns and {r.id for r in again.collect()} == ids
    assert {r.id for r in balanced_sample(rows, "id", "late", seed=1).collect()} != ids
    halves = Counter(i < 2500 for i in ids if i % 7)
    assert abs(halves[True] - halves[False]) < 150
    assert balanced_sample(rows.where("not late"), "id", "late").isEmpty() and balanced_sample(rows.where("false"), "id", "late").isEmpty()
