"""Reports: rule-based insights, operational insights, the combined analyzer report and
named answers about a column. Inputs are small aggregate frames (one row per
metric, column or table); the rules are expressions over them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.functions.quantiles import exact_percentiles
from depotlens.operators.profile import union_all

SEVERITY_ORDER = {"critical": 1, "high": 2, "medium": 3, "warning": 3, "low": 4, "info": 5}

# Zero-stock share thresholds of the stockout insight.
ZERO_STOCK_HIGH, ZERO_STOCK_MEDIUM = 0.30, 0.10
# Null share above which a column is reported as largely missing.
MISSING_SHARE = 0.20


def _severity_rank(col: Column) -> Column:
    expr = F.lit(9)
    for name, rank in sorted(SEVERITY_ORDER.items(), key=lambda kv: -kv[1]):
        expr = F.when(col == name, F.lit(rank)).otherwise(expr)
    return expr


def insight_row(df: DataFrame, insight: str, severity: Column, value: Column, message: Column,
                table: str = "", keep: Column | None = None) -> DataFrame:
    """One insight row from a one-row aggregate frame."""
    out = df.select(F.lit(table).alias("table_name"), F.lit(insight).alias("insight"), severity.alias("severity"),
                    value.cast("double").alias("value"), message.alias("message"))
    return out if keep is None else out.where(keep)


def dataset_insights(stock: DataFrame, po_lines: DataFrame, suppliers: DataFrame, cv_columns: list[tuple[str, str]],
                     tables: dict[str, DataFrame], null_shares: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Stockout share, supplier diversity and concentration, duplicates, missingness, variability."""
    zero = stock.agg((F.count_if(F.col("on_hand") == 0) / F.count("on_hand")).alias("v"))
    z = F.col("v")
    parts = [insight_row(zero, "stockout_share",
                         F.when(z > ZERO_STOCK_HIGH, "high").when(z > ZERO_STOCK_MEDIUM, "medium").otherwise("low"), z,
                         F.format_string("%.1f%% of stock rows have zero on hand", z * 100), "stock_snapshots")]
    per_sup = po_lines.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(F.count(F.lit(1)).alias("n"))
    conc = per_sup.agg(F.count(F.lit(1)).alias("k"), (F.max("n") / F.sum("n")).alias("v"))
    parts.append(insight_row(conc, "supplier_diversity",
                             F.when(F.col("k") < 3, "high").when(F.col("k") < 10, "medium").otherwise("low"),
                             F.col("k"), F.format_string("%d suppliers appear in purchase lines", F.col("k")),
                             "po_lines"))
    parts.append(insight_row(conc, "supplier_concentration",
                             F.when(F.col("v") > 0.5, "high").when(F.col("v") > 0.25, "medium").otherwise("low"),
                             F.col("v"), F.format_string("the largest supplier holds %.1f%% of purchase lines",
                                                         F.col("v") * 100), "po_lines"))
    known = suppliers.select("supplier_id").distinct()
    unknown = po_lines.join(known, "supplier_id", "left_anti").agg(F.count(F.lit(1)).alias("v"))
    parts.append(insight_row(unknown, "unknown_suppliers",
                             F.when(F.col("v") > 0, "medium").otherwise("low"), F.col("v"),
                             F.format_string("%d purchase lines name a supplier missing from the master",
                                             F.col("v")), "po_lines"))
    parts.append(duplicates.select(
        "table_name", F.lit("duplicate_rows").alias("insight"),
        F.when(F.col("duplicate_rows") > 0, "medium").otherwise("low").alias("severity"),
        F.col("duplicate_rows").cast("double").alias("value"),
        F.format_string("%d exact duplicate rows", F.col("duplicate_rows")).alias("message")))
    parts.append(null_shares.where(F.col("null_share") > MISSING_SHARE).select(
        "table_name", F.lit("missing_values").alias("insight"),
        F.when(F.col("null_share") > 0.5, "high").otherwise("medium").alias("severity"),
        F.col("null_share").alias("value"),
        F.format_string("column %s is %.1f%% null", F.col("column_name"), F.col("null_share") * 100)
        .alias("message")))
    for table, col in cv_columns:
        x = F.col(col).cast("double")
        cv = tables[table].agg((F.stddev_samp(x) / F.abs(F.avg(x)) * 100).alias("v"))
        parts.append(insight_row(cv, "variability",
                                 F.when(F.col("v") > 100, "high").when(F.col("v") > 50, "medium").otherwise("low"),
                                 F.col("v"), F.format_string("coefficient of variation of %s is %.1f%%",
                                                             F.lit(col), F.col("v")), table,
                                 keep=F.col("v").isNotNull()))
    out = union_all(parts)
    return out.withColumn("severity_rank", _severity_rank(F.col("severity")))


# Operational insights: category and severity, in the order in which they are listed.
OPERATIONAL_INSIGHTS = {
    "stockout_critical": ("Inventory", "critical"), "delivery_critical": ("Logistics", "critical"),
    "supplier_critical": ("Suppliers", "critical"), "stockout_high": ("Inventory", "high"), "delivery_high": ("Logistics", "high"),
    "supplier_high": ("Suppliers", "high"), "zero_stock": ("Inventory", "high"), "plan_stockout_risk": ("Optimization", "high"),
    "plan_cost_increase": ("Optimization", "warning"), "plan_savings": ("Optimization", "info"),
}
NONE_FOUND = ("none", "System", "info", 0)
UNMET_SHARE = 0.05


def risk_rows(scores: DataFrame, subject: str) -> DataFrame:
    """(insight, count) for the rows of ``scores`` at Critical and at High risk."""
    counts = scores.agg(*[F.count_if(F.col("risk_level") == level).alias(level) for level in ("Critical", "High")])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(f"{subject}_{level.lower()}").alias("insight"), F.col(level).alias("count")) for level in ("Critical", "High")]))
        .alias("r")).select("r.*")


def plan_rows(costs: DataFrame) -> DataFrame:
    """(insight, count) on the plan, from one row of plan_cost, baseline_cost, demand_units and unmet_units."""
    tests = {"plan_savings": F.col("plan_cost") < F.col("baseline_cost"), "plan_cost_increase": F.col("plan_cost") > F.col("baseline_cost"),
             "plan_stockout_risk": F.col("unmet_units") > UNMET_SHARE * F.col("demand_units")}
    return costs.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("insight"), F.coalesce(test, F.lit(False)).cast("bigint").alias("count")) for name, test in tests.items()]))
        .alias("r")).select("r.*")


def operational_insights(counts: DataFrame) -> DataFrame:
    """The insights (insight, count) that apply, with category and severity, the most severe first.

    Where nothing applies there is one row that says so.
    """
    spark: SparkSession = counts.sparkSession
    known = spark.createDataFrame([(i, name, *about) for i, (name, about) in enumerate(OPERATIONAL_INSIGHTS.items())],
                                  "place int, insight string, category string, severity string")
    found = known.join(counts.where(F.col("count") > 0), "insight", "inner").select("place", "insight", "category", "severity", "count")
    none = spark.createDataFrame([(len(OPERATIONAL_INSIGHTS), *NONE_FOUND)], found.schema)
    # at most one row per known insight
    listed = found.unionByName(none).withColumn("first", F.min("place").over(Window.partitionBy()))
    return (listed.where((F.col("insight") != NONE_FOUND[0]) | (F.col("first") == F.col("place"))).orderBy("place")
            .select("insight", "category", "severity", "count"))


# Report sections backed by a capability: (section, capability).
REPORT_SECTIONS = [("trends", "trend_analysis"), ("inventory", "inventory_analysis"), ("expiry", "expiry_analysis"),
                   ("geography", "geospatial_analysis"), ("routes", "route_analysis"),
                   ("suppliers", "supplier_analysis"), ("loss", "loss_analysis"),
                   ("statistics_and_outliers", "statistical_analysis"), ("categories", "categorical_analysis")]


def report_rows(df: DataFrame, section: str, item: Column, value: Column) -> DataFrame:
    """Results of one analysis as rows of the combined report."""
    return df.select("table_name", F.lit(section).alias("section"), item.alias("item"), value.alias("value"),
                     F.lit(True).alias("available"), F.lit(None).cast("string").alias("reason"))


def analyzer_report(overview: DataFrame, roles: DataFrame, capabilities: DataFrame, kpis: DataFrame,
                    results: list[DataFrame] = []) -> DataFrame:
    """Long report (table_name, section, item, value, available, reason) over the profiled tables.

    ``results`` are further rows, made with ``report_rows``.
    """
    prof = overview.select("table_name", F.explode(F.array(
        F.struct(F.lit("rows").alias("item"), F.col("rows").cast("string").alias("value")),
        F.struct(F.lit("columns").alias("item"), F.col("columns").cast("string").alias("value")),
        F.struct(F.lit("missing_pct").alias("item"), F.format_number("missing_pct", 2).alias("value")),
        F.struct(F.lit("duplicate_rows").alias("item"), F.col("duplicate_rows").cast("string").alias("value"))))
        .alias("s")).select("table_name", F.lit("profile").alias("section"), "s.item", "s.value",
                            F.lit(True).alias("available"), F.lit(None).cast("string").alias("reason"))
    role_rows = (roles.groupBy("table_name", "role").agg(F.sort_array(F.collect_list("column_name")).alias("c"))
                 .select("table_name", F.lit("roles").alias("section"), F.col("role").alias("item"),
                         F.array_join("c", ", ").alias("value"), F.lit(True).alias("available"),
                         F.lit(None).cast("string").alias("reason")))
    kpi_rows = kpis.select("table_name", F.lit("kpis").alias("section"), F.col("column_name").alias("item"),
                           F.format_string("sum=%s mean=%s median=%s", F.col("sum"), F.col("mean"), F.col("median"))
                           .alias("value"), F.lit(True).alias("available"), F.lit(None).cast("string").alias("reason"))
    spark: SparkSession = overview.sparkSession
    sec = spark.createDataFrame(REPORT_SECTIONS, "section string, capability string")
    cap_rows = (capabilities.join(F.broadcast(sec), "capability", "inner")
                .select("table_name", "section", F.col("capability").alias("item"),
                        F.format_number("confidence", 2).alias("value"), "available", "reason"))
    tables_with_kpis = kpis.select("table_name").distinct().withColumn("__k", F.lit(True))
    kpi_missing = (overview.select("table_name").join(tables_with_kpis, "table_name", "left")
                   .where(F.col("__k").isNull())
                   .select("table_name", F.lit("kpis").alias("section"), F.lit("numeric").alias("item"),
                           F.lit(None).cast("string").alias("value"), F.lit(False).alias("available"),
                           F.lit("no numeric non-id column").alias("reason")))
    return union_all([prof, role_rows, kpi_rows, kpi_missing, cap_rows, *results])


def column_answers(df: DataFrame, measure: str, entity: str, category: str, columns: int, top: int = 10) -> DataFrame:
    """Answers (question, rank, label, value) about ``measure``: its figures, and the categories and entities
    with the highest mean (ties by label). ``columns`` is the number of columns of the table."""
    x = F.col(measure).cast("double")
    figures = df.agg(F.count(F.lit(1)).alias("rows"), F.avg(x).alias("mean"), F.sum(x).alias("sum"), F.count_distinct(x).alias("distinct"),
                     F.max(x).alias("max"), F.min(x).alias("min")).withColumn("columns", F.lit(columns))
    figures = figures.join(exact_percentiles(df, [], x, [0.5]).select(F.col("p0").alias("median")), how="left")
    answers = figures.select(F.explode(F.array(*[
        F.struct(F.lit(q).alias("question"), F.lit(1).alias("rank"), F.lit(None).cast("string").alias("label"), F.col(q).cast("double").alias("value"))
        for q in ("rows", "columns", "mean", "sum", "distinct", "max", "min", "median")])).alias("a")).select("a.*")

    def best(question: str, column: str) -> DataFrame:
        means = df.where(F.col(column).isNotNull() & x.isNotNull()).groupBy(F.col(column).alias("label")).agg(F.avg(x).alias("value"))
        order = [F.desc("value"), F.asc("label")]
        return means.orderBy(*order).limit(top).select(
            F.lit(question).alias("question"), F.row_number().over(Window.orderBy(*order)).alias("rank"), "label", "value")

    return union_all([answers, best("top_category", category), best("top_entities", entity)])
