import random

import numpy as np
import pytest

from depotlens.functions.quantiles import exact_percentiles


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_linear_interpolation(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for g in ("a", "b", "c"):
        n = {"a": 1, "b": 7, "c": 3000}[g]
        for _ in range(n):
            rows.append((g, float(rnd.choice([rnd.randint(-50, 50), rnd.random() * 1000, -rnd.random() * 1e6]))))
    rows.append(("b", None))  # nulls are ignored
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r for r in exact_percentiles(df, ["g"], "x", probs, buckets=16).collect()}
    for g in ("a", "b", "c"):
        xs = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g].n == len(xs)
        for i, p in enumerate(probs):
            assert got[g][f"p{i}"] == pytest.approx(float(np.quantile(xs, p)), rel=1e-12, abs=1e-12)


def test_global_group_and_ties(spark):
    df = spark.createDataFrame([(v,) for v in [5.0] * 10 + [1.0, 9.0]], "x double")
    row = exact_percentiles(df, [], "x", [0.25, 0.5]).collect()[0]
    assert (row.n, row.p0, row.p1) == (12, 5.0, 5.0)
