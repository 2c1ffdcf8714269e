import datetime as dt

import pytest
from pyspark.sql import functions as F

from depotlens.operators import analysis as ops
from depotlens.operators import profile as prof
from depotlens.plans import analysis as jobs
from depotlens.plans import analysis_sql as sql
from tests.oracle import assert_matches, duck

CASES = [
    (jobs.column_profile, sql.COLUMN_PROFILE_SQL),
    (jobs.category_top_values, sql.CATEGORY_TOP_VALUES_SQL),
    (jobs.overview_kpis, sql.OVERVIEW_KPIS_SQL),
    (jobs.numeric_kpis, sql.NUMERIC_KPIS_SQL),
    (jobs.descriptive_statistics, sql.DESCRIPTIVE_STATISTICS_SQL),
    (jobs.outlier_summary, sql.OUTLIER_SUMMARY_SQL),
    (jobs.trend_periods, sql.TREND_PERIODS_SQL),
    (jobs.trend_fit, sql.TREND_FIT_SQL),
    (jobs.state_routes, sql.STATE_ROUTES_SQL),
    (jobs.geo_grid_histogram, sql.GEO_GRID_HISTOGRAM_SQL),
    (jobs.top_products_by_revenue, sql.TOP_PRODUCTS_BY_REVENUE_SQL),
    (jobs.top_bottom_sellers, sql.TOP_BOTTOM_SELLERS_SQL),
    (jobs.groupby_summary, sql.GROUPBY_SUMMARY_SQL),
    (jobs.category_frequency, sql.CATEGORY_FREQUENCY_SQL),
    (jobs.numeric_correlations, sql.NUMERIC_CORRELATIONS_SQL),
    (jobs.supplier_domain_metrics, sql.SUPPLIER_DOMAIN_METRICS_SQL),
    (jobs.feature_drift_report, sql.FEATURE_DRIFT_REPORT_SQL),
    (jobs.entity_search, sql.ENTITY_SEARCH_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, any_dir, job, query):
    assert_matches(job(spark, any_dir), duck(any_dir), query)


def test_approx_buyers_within_error(spark, any_dir):
    got = {r.state: r for r in jobs.approx_distinct_buyers_by_state(spark, any_dir).collect()}
    exact = duck(any_dir).sql("""
        SELECT COALESCE(UPPER(TRIM(s.customer_state)), 'UNKNOWN') AS state,
               COUNT(DISTINCT s.customer_unique_id) AS b, COUNT(DISTINCT o.order_id) AS o
        FROM order_headers o JOIN shoppers s ON o.customer_id = s.customer_id GROUP BY 1""").fetchall()
    assert set(got) == {r[0] for r in exact}
    for state, b, o in exact:
        assert abs(got[state].buyers - b) <= max(0.1 * b, 1) and abs(got[state].orders - o) <= max(0.1 * o, 1)


def test_approx_quantiles_rank_error(spark, sf_dir):
    got = {r.category: r for r in jobs.approx_price_quantiles_by_category(spark, sf_dir).collect()}
    prices = duck(sf_dir).sql("""
        SELECT COALESCE(LOWER(TRIM(p.product_category_name)), 'unknown') AS c, l.price
        FROM order_lines l JOIN catalog_products p ON l.product_id = p.product_id WHERE l.price IS NOT NULL""").df()
    for cat, grp in prices.groupby("c"):
        vals = sorted(grp.price)
        n = len(vals)
        assert got[cat].lines == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90)):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_seeded_sample_is_stable(spark, sf_dir):
    a = jobs.seeded_row_sample(spark, sf_dir).collect()
    b = jobs.seeded_row_sample(spark, sf_dir).repartition(3).collect()
    assert len(a) == 100 and sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    lines = spark.read.parquet(f"{sf_dir}/order_lines.parquet")
    other = ops.seeded_sample(lines.repartition(7), 100, 42).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, other), key=str)


def test_types_roles_capabilities(spark):
    df = spark.createDataFrame(
        [("1", "yes", "2024-01-05", "12.5", "abc", 1.0, 0.0, -10.0, 5.0),
         ("2", "no", "2024-02-01", "7", "abd", 2.0, 10.0, -11.0, 0.0),
         ("3", "yes", "2024-03-09", "x", "abc", 3.0, 20.0, -12.0, 3.0)],
        "order_id string, is_active string, created string, amount string, category string, "
        "latitude double, longitude double, lng_neg double, stock_level double")
    types = {r.column_name: r.inferred_type for r in prof.inferred_types(df, "t").collect()}
    assert types == {"order_id": "numeric", "is_active": "boolean", "created": "datetime", "amount": "string",
                     "category": "string"}
    facts = prof.column_facts(df, "t")
    roles = {(r.column_name, r.role) for r in prof.semantic_roles(facts).collect()}
    assert ("order_id", "id_key") in roles and ("latitude", "latitude") in roles
    assert ("longitude", "longitude") in roles and ("stock_level", "inventory_stock") in roles
    caps = {r.capability: r for r in prof.capabilities(facts, prof.semantic_roles(facts)).collect()}
    assert caps["geospatial_analysis"].available and caps["inventory_analysis"].available
    assert not caps["route_analysis"].available and caps["route_analysis"].confidence == 0.0


def test_roles_follow_names_and_types(spark):
    df = spark.createDataFrame([("W1", "primary", 2.0, 3.0, 1.5, dt.datetime(2024, 1, 1)), ("W1", "primary", 2.0, 3.0, 1.5, None)],
                               "warehouse_id string, network string, price double, unit_cost double, freight_value double, "
                               "created_at timestamp")
    roles = {(r.column_name, r.role): r.confidence for r in prof.semantic_roles(prof.column_facts(df, "t")).collect()}
    assert set(roles) == {("warehouse_id", "id_key"), ("network", "category"), ("price", "price_revenue_value"),
                          ("unit_cost", "price_revenue_value"), ("freight_value", "price_revenue_value"),
                          ("created_at", "date_time")}
    assert roles["price", "price_revenue_value"] == 1.0 and roles["created_at", "date_time"] == 0.8


def test_trend_fit_small(spark):
    start = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(start + dt.timedelta(days=i), float(i + 1)) for i in range(5)], "t timestamp, y double")
    periods = ops.trend_periods(rows)
    assert [r.period for r in periods.collect()] == ["D"] * 5
    fit = ops.trend_fit(periods).collect()[0]
    assert fit.available and fit.slope == pytest.approx(1.0) and fit.direction == "increasing"
    assert fit.r_squared == pytest.approx(1.0)
    one = ops.trend_fit(ops.trend_periods(rows.limit(1))).collect()[0]
    assert not one.available and one.slope is None


def test_outliers_exact_rows(spark):
    vals = [10.0] * 20 + [11.0, 9.0, 500000.0]
    df = spark.createDataFrame([("t", "c", v) for v in vals], "table_name string, column_name string, x double")
    got = {r.method: r for r in ops.outlier_summary(df).collect()}
    assert got["iqr"].outliers == 3 and got["robust_z"].outliers == 0  # MAD is 0
    assert got["standard_z"].outliers == 1


def test_periods_join_their_series_without_gathering_it(spark):
    rows = spark.range(40).selectExpr("concat('s', id % 2) series", "timestamp'2024-01-01' + make_dt_interval(id) t", "id * 1.0D y")
    periods = ops.trend_periods(rows, ["series"])
    assert "rightHint=(strategy=broadcast)" in periods._jdf.queryExecution().optimizedPlan().toString()
    assert {r.series: r.n for r in periods.groupBy("series").agg(F.sum("count").alias("n")).collect()} == {"s0": 20, "s1": 20}
