from pyspark.sql import functions as F

from depotlens.operators import reports as ops
from depotlens.plans import reports as jobs
from tests.oracle import assert_matches, duck


def test_column_answers_small(spark):
    df = spark.createDataFrame([("s1", "a", 10.0), ("s1", "a", 20.0), ("s2", "b", 40.0), ("s3", None, None)],
                               "seller_id string, category string, price double")
    got = {(r.question, r.rank): (r.label, r.value) for r in ops.column_answers(df, "price", "seller_id", "category", 7, top=2).collect()}
    assert got == {("rows", 1): (None, 4), ("columns", 1): (None, 7), ("mean", 1): (None, 70 / 3), ("sum", 1): (None, 70), ("distinct", 1): (None, 3),
                   ("max", 1): (None, 40), ("min", 1): (None, 10), ("median", 1): (None, 20), ("top_category", 1): ("b", 40),
                   ("top_category", 2): ("a", 15), ("top_entities", 1): ("s2", 40), ("top_entities", 2): ("s1", 15)}


def test_column_answers_match_sql(spark, any_dir):
    assert_matches(jobs.column_question_answers(spark, any_dir), duck(any_dir), jobs.COLUMN_QUESTION_ANSWERS_SQL)


def test_operational_insights_rules(spark):
    scores = spark.createDataFrame([("Critical",), ("High",), ("High",), ("Low",)], "risk_level string")
    costs = spark.createDataFrame([(90.0, 100.0, 100.0, 6.0)], "plan_cost double, baseline_cost double, demand_units double, unmet_units double")
    counts = ops.risk_rows(scores, "supplier").unionByName(ops.plan_rows(costs))
    assert [tuple(r) for r in ops.operational_insights(counts).collect()] == [
        ("supplier_critical", "Suppliers", "critical", 1), ("supplier_high", "Suppliers", "high", 2),
        ("plan_stockout_risk", "Optimization", "high", 1), ("plan_savings", "Optimization", "info", 1)]
    assert [tuple(r) for r in ops.operational_insights(counts.where("false")).collect()] == [("none", "System", "info", 0)]


def test_report_jobs_run(spark, any_dir):
    assert jobs.dataset_insights(spark, any_dir).where(F.col("insight") == "stockout_share").count() == 1
    report = jobs.analyzer_report(spark, any_dir)
    tables = {r.table_name for r in report.where(F.col("section") == "profile").collect()}
    assert len(tables) == 12
    geo = report.where((F.col("table_name") == "zip_geo") & (F.col("section") == "geography")).collect()
    assert geo and geo[0].available
    assert {"trends", "outliers", "routes"} <= {r.section for r in report.where("item is not null and value is not null").collect()}
    assert jobs.operational_insights(spark, any_dir).count() >= 1


def test_dashboard_summary(spark, sf_dir):
    row = jobs.dashboard_summary(spark, sf_dir).collect()
    assert len(row) == 1
    r = row[0]
    want = duck(sf_dir).sql("SELECT COUNT(DISTINCT order_id) FROM order_headers").fetchall()[0][0]
    assert r.orders == want and 0 <= r.forecast_accuracy <= 1 and 0 <= r.plan_service_level <= 1
