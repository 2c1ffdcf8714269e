"""Dashboard, insights and report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.text import norm_lower
from depotlens.operators import demand as demand_ops
from depotlens.operators import inventory as inv_ops
from depotlens.operators import profile as prof
from depotlens.operators import quality as q_ops
from depotlens.operators import reports as ops
from depotlens.operators import sales as sales_ops
from depotlens.operators import suppliers as sup_ops
from depotlens.plans import analysis, columns, delivery, planning, stockout
from depotlens.plans.demand import split_rows
from depotlens.plans.storage import write_table
from depotlens.session import checkpoint_dir
from depotlens.sources.tables import RAW_TABLES, SupplyTables


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: sales, inventory value and counts, forecast accuracy, risk counts and plan savings.

    Risk and plan figures are computed from the current tables.
    """
    t = SupplyTables(spark, data_dir)
    sales = sales_ops.sales_metrics(t.orders(), t.lines())
    value = inv_ops.inventory_value(t.raw("stock_snapshots"), t.raw("po_lines")).select("inventory_value")
    stats = inv_ops.inventory_snapshot_stats(t.raw("stock_snapshots")).select(
        "snapshot_date", F.col("total_rows").alias("stock_rows"), "zero_stock_rows",
        F.col("distinct_products").alias("stocked_products"), F.col("distinct_warehouses").alias("warehouses"))
    # both forecasts read the split several times
    split = write_table(split_rows(spark, data_dir), data_dir, "dashboard_demand_split")
    acc = (demand_ops.accuracy_metrics(demand_ops.naive_forecast(split), "Naive")
           .unionByName(demand_ops.accuracy_metrics(demand_ops.moving_average_forecast(split), "Moving Average"))
           .agg(F.max("accuracy").alias("forecast_accuracy")))
    scored = stockout.current_scores(spark, data_dir)
    stock_risk = scored.agg(F.count_distinct(F.when(F.col("risk_level").isin("High", "Critical"),
                                                    F.struct("warehouse_id", "product_id")))
                            .alias("high_or_critical_stockout_pairs"))
    sup = sup_ops.supplier_risk_counts(sup_ops.supplier_intelligence(t.raw("supplier_master"), t.raw("po_lines")),
                                       t.raw("supplier_links")).select("high_risk_suppliers", "critical_risk_suppliers")
    costs = planning.plan_costs(planning.current_plan(spark, data_dir)["warehouses"])
    plan_cost = costs.select("plan_cost", (F.col("demand_units") - F.col("unmet_units")).alias("__served"), F.col("demand_units").alias("__d"))
    base = planning.plan_cost_baseline(spark, data_dir).agg(F.sum("total_cost").alias("baseline_cost"))
    row = (sales.crossJoin(value).crossJoin(stats).crossJoin(acc).crossJoin(stock_risk).crossJoin(sup)
           .crossJoin(plan_cost).crossJoin(base))
    return row.select("revenue", "orders", "average_order_value", "inventory_value", "snapshot_date", "stock_rows",
                      "zero_stock_rows", "stocked_products", "warehouses", "forecast_accuracy",
                      "high_or_critical_stockout_pairs", "high_risk_suppliers", "critical_risk_suppliers",
                      "baseline_cost", "plan_cost", (F.col("baseline_cost") - F.col("plan_cost")).alias("plan_savings"),
                      F.when(F.col("__d") > 0, F.col("__served") / F.col("__d")).otherwise(1.0)
                      .alias("plan_service_level"))


def operational_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stockout, delivery and supplier risk, zero stock and the plan's outcome as insights by severity."""
    t = SupplyTables(spark, data_dir)
    suppliers = sup_ops.supplier_intelligence(t.raw("supplier_master"), t.raw("po_lines"))
    zero = inv_ops.inventory_snapshot_stats(t.raw("stock_snapshots")).select(F.lit("zero_stock").alias("insight"), F.col("zero_stock_rows").alias("count"))
    costs = planning.plan_costs(planning.current_plan(spark, data_dir)["warehouses"]).crossJoin(
        planning.plan_cost_baseline(spark, data_dir).agg(F.sum("total_cost").alias("baseline_cost")))
    return ops.operational_insights(prof.union_all([
        ops.risk_rows(stockout.current_scores(spark, data_dir), "stockout"), ops.risk_rows(delivery.current_scores(spark, data_dir), "delivery"),
        ops.risk_rows(suppliers, "supplier"), zero, ops.plan_rows(costs)]))


def dataset_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stockout share, supplier diversity and concentration, duplicates, missingness, variability."""
    t = SupplyTables(spark, data_dir)
    names = ("stock_snapshots", "po_lines", "supplier_master")
    tables = {n: t.raw(n) for n in names}
    nulls = prof.union_all([q_ops.null_share(tables[n], n) for n in names])
    dups = prof.union_all([q_ops.duplicate_rows(tables[n], n) for n in names])
    cv = [("po_lines", "unit_cost"), ("po_lines", "quantity"), ("stock_snapshots", "on_hand")]
    return ops.dataset_insights(tables["stock_snapshots"], tables["po_lines"], tables["supplier_master"], cv, tables,
                                nulls, dups).orderBy("severity_rank", "table_name", "insight")


def analyzer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined report over every raw table: profile, roles, KPIs and each analysis section with
    its availability and the reason when unavailable."""
    t = SupplyTables(spark, data_dir)
    frames = {n: t.raw(n) for n in RAW_TABLES}
    # one row per column: a small table, materialised once for its several uses
    checkpoint_dir(spark)
    facts = prof.union_all([prof.column_facts(df, n) for n, df in frames.items()]).checkpoint()
    roles = prof.semantic_roles(facts)
    caps = prof.capabilities(facts, roles)
    overview = prof.union_all([prof.overview_kpis(df, n) for n, df in frames.items()])
    kpis = prof.union_all([k for k in (prof.numeric_kpis(df, n) for n, df in frames.items()) if k is not None])
    return ops.analyzer_report(overview, roles, caps, kpis, _analysis_results(spark, data_dir))


def _analysis_results(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Trends, outliers, routes and geography of the tables that have them, as report rows."""
    trends = columns.measure_trends(spark, data_dir).where("available")
    outliers = columns.column_anomalies(spark, data_dir)
    routes = analysis.state_routes(spark, data_dir).where(F.col("rank") <= 10).withColumn("table_name", F.lit("order_lines"))
    cells = analysis.geo_grid_histogram(spark, data_dir).orderBy(F.desc("rows"), "lat_bin", "lng_bin").limit(10).withColumn("table_name", F.lit("zip_geo"))
    return [
        ops.report_rows(trends, "trends", F.format_string("%s by %s", "measure_column", "date_column"), F.format_string(
            "%s: slope %.6g per period (%s), r2 %.3f", "direction", "slope", "period", "r_squared")),
        ops.report_rows(outliers, "outliers", F.col("column_name"), F.format_string(
            "%d of %d outside %.6g to %.6g (%s)", "outliers", "values", "lower", "upper", "method")),
        ops.report_rows(routes, "routes", F.col("route"), F.format_string("%d lines", "lines")),
        ops.report_rows(cells, "geography", F.format_string("%.3f to %.3f, %.3f to %.3f", "lat_from", "lat_to", "lng_from", "lng_to"),
                        F.format_string("%d rows", "rows"))]


COLUMN_QUESTION_ANSWERS_SQL = """
WITH l AS (SELECT price, seller_id, LOWER(TRIM(product_category_name)) AS category FROM order_lines LEFT JOIN catalog_products USING (product_id)),
a AS (SELECT COUNT(*)::DOUBLE AS rows, 7.0 AS columns, AVG(price) AS mean, SUM(price) AS sum, COUNT(DISTINCT price)::DOUBLE AS distinct,
             MAX(price) AS max, MIN(price) AS min, QUANTILE_CONT(price, 0.5) AS median FROM l),
t AS (SELECT 'top_category' AS question, category AS label, AVG(price) AS value FROM l WHERE price IS NOT NULL AND category <> '' GROUP BY category
      UNION ALL SELECT 'top_entities', seller_id, AVG(price) FROM l WHERE price IS NOT NULL AND seller_id IS NOT NULL GROUP BY seller_id)
SELECT question, 1 AS rank, NULL AS label, value FROM (UNPIVOT a ON COLUMNS(*) INTO NAME question VALUE value)
UNION ALL SELECT question, CAST(ROW_NUMBER() OVER (PARTITION BY question ORDER BY value DESC, label) AS INT) AS rank, label, value FROM t QUALIFY rank <= 10
"""


def column_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named answers about line prices: figures, and the categories and sellers with the highest mean price."""
    t = SupplyTables(spark, data_dir)
    lines = t.raw("order_lines")
    categories = t.raw("catalog_products").select("product_id", norm_lower(F.col("product_category_name")).alias("category"))
    return ops.column_answers(lines.join(categories, "product_id", "left"), "price", "seller_id", "category", len(lines.columns))


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift of the mean predicted late-delivery probability between 2023 and 2024 purchases."""
    from depotlens.operators.monitoring import prediction_drift as drift
    t = SupplyTables(spark, data_dir)
    year = F.year("order_purchase_timestamp")
    periods = t.orders().select("order_id", F.when(year == 2023, "baseline").when(year == 2024, "current")
                                .alias("period"))
    return drift(delivery.current_scores(spark, data_dir).join(periods, "order_id", "inner"), "late_delivery_probability")


def monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature drift of order lines and prediction drift of delivery risk in one report."""
    from depotlens.operators.monitoring import monitoring_report as report
    from depotlens.plans.analysis import feature_drift_report
    return report(feature_drift_report(spark, data_dir), prediction_drift(spark, data_dir))


def operations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated long report (section, metric, value) of sales, stock, suppliers and the plan."""
    summary = dashboard_summary(spark, data_dir)
    sections = {"sales": ["revenue", "orders", "average_order_value"],
                "inventory": ["inventory_value", "stock_rows", "zero_stock_rows", "stocked_products", "warehouses"],
                "forecast": ["forecast_accuracy"],
                "risk": ["high_or_critical_stockout_pairs", "high_risk_suppliers", "critical_risk_suppliers"],
                "plan": ["baseline_cost", "plan_cost", "plan_savings", "plan_service_level"]}
    entries = [F.struct(F.lit(sec).alias("section"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
               for sec, metrics in sections.items() for m in metrics]
    return summary.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
