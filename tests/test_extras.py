import datetime as dt

import pytest
from pyspark.sql import functions as F

from depotlens.operators import analysis as ana
from depotlens.operators import lookups
from depotlens.operators.monitoring import monitoring_report, prediction_drift
from depotlens.sources import files


def test_csv_round_trip_with_declared_schema(spark, tmp_path):
    # made-up rows for the test, one with a bad number
    df = spark.createDataFrame([("WH-1", "x", "1.5", "2.5", "10", "1.0", "primary"),
                                ("WH-2", "y", "bad", "3.0", "20", "2.0", "extended")],
                               "warehouse_id string, city string, latitude string, longitude string, "
                               "capacity_units string, operating_cost_per_unit string, network string")
    path = str(tmp_path / "warehouse_sites.csv")
    files.write_csv(df, path)
    back = {r.warehouse_id: r for r in files.read_csv(spark, path, files.schema_of("warehouse_sites")).collect()}
    assert back["WH-1"].latitude == 1.5 and back["WH-2"].latitude is None and back["WH-2"].capacity_units == 20
    found = {r.name: r.present for r in files.discover(spark, str(tmp_path), ["warehouse_sites", "zip_geo"], "csv")
             .collect()}
    assert found == {"warehouse_sites": True, "zip_geo": False}
    staged = files.stage_csv_folder(spark, str(tmp_path), str(tmp_path / "staged"), ["warehouse_sites"]).collect()
    assert [r.name for r in staged] == ["warehouse_sites"]
    assert spark.read.parquet(staged[0].path).count() == 2


def test_preview_and_column_errors(spark):
    df = spark.range(500).withColumn("y", F.col("id") * 2)
    assert files.preview(df, 1000).count() == 100
    with pytest.raises(ValueError):
        files.preview(df, 5, ["nope"])
    assert [r.column_name for r in files.column_info(df).collect()] == ["id", "y"]


def test_lookups(spark):
    df = spark.createDataFrame([("a", " SP ", 1.0, dt.date(2024, 1, 2)), ("b", "rj", float("nan"), None)],
                               "id string, state string, v double, d date")
    assert [r.id for r in lookups.equals_ignore_case(df, {"state": "sp"}).collect()] == ["a"]
    assert [r.id for r in lookups.contains_any_column(df, "RJ").collect()] == ["b"]
    clean = {r.id: r for r in lookups.clean_output(df).collect()}
    assert clean["a"].d == "2024-01-02" and clean["b"].v is None
    page = lookups.page(spark.range(30), [F.col("id").desc()], limit=5, offset=10).collect()
    assert [r.id for r in page] == [19, 18, 17, 16, 15] and page[0].position == 11 and page[0].total == 30
    assert lookups.point_lookup(df, "id", "b").count() == 1


def test_domains_and_samples(spark):
    df = spark.createDataFrame([("p1", "2024-01-01", 2.0), ("p1", "2024-02-10", 0.0), ("p2", "2024-06-30", 5.0),
                                ("p2", None, None)], "product string, expiry_date string, loss double")
    e = ana.expiry_domain(df, "expiry_date", "2024-01-15").collect()[0]
    assert (e.expired, e.within_30_days, e.within_90_days, e.later) == (1, 1, 0, 1)
    loss = ana.loss_domain(df, "loss", "product").collect()[0]
    assert loss.total_loss == 7.0 and loss.rows_with_loss == 2 and loss.top_entity == "p2"
    samples = ana.sample_values(df, "t", per_column=1).collect()
    assert len(samples) == 3 and all(s.rank == 1 for s in samples)
    nbc = ana.numeric_by_category(df, "product", "loss").collect()
    assert [r.value for r in nbc] == ["p2", "p1"]


def test_drift_and_report(spark):
    preds = spark.createDataFrame([("baseline", 0.2), ("baseline", 0.4), ("current", 0.6)],
                                  "period string, p double")
    d = prediction_drift(preds, "p").collect()[0]
    assert d.mean_shift_pct == pytest.approx(100.0) and d.drift
    feats = spark.createDataFrame([("x", 1.0, 1.1, 10.0, False)],
                                  "feature string, baseline_mean double, current_mean double, mean_shift_pct double, "
                                  "drift boolean")
    rows = {r.name: r for r in monitoring_report(feats, prediction_drift(preds, "p")).collect()}
    assert rows["drifting_signals"].drift and rows["drifting_signals"].value == 1.0
    assert rows["drifting_signals"].mean_shift_pct == pytest.approx(100.0)
    assert rows["drifted_features"].value == 0.0 and rows["total_features"].value == 1.0
