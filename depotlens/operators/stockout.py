"""Stockout risk: point-in-time demand features, the labelled dataset, the classifier,
scoring, importance and risk summaries.

Demand is related to snapshot dates through small calendar tables (each
snapshot date expanded to the days of its look-back or look-ahead window),
which turns the range condition into a broadcast equi-join on the demand date
instead of a loop over dates or a cartesian product.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.functions.joins import broadcast_if_small
from depotlens.functions.levels import RISK_LEVELS, stockout_risk_level
from depotlens.functions.stats import clip
from depotlens.functions.training import spread

FEATURES = ["on_hand", "reserved", "demand_7d", "demand_30d", "demand_std_30d", "forecast_7d", "lead_time_days",
            "supplier_reliability", "sales_growth", "seasonality", "lead_time_demand", "inventory_gap",
            "demand_velocity", "demand_volatility", "snapshot_month_sin", "snapshot_month_cos", "snapshot_progress"]
LOOKBACK_DAYS = 60
MIN_LABEL_HORIZON = 7


def snapshot_days(dates: DataFrame, start_offset: int, length: F.Column | int) -> DataFrame:
    """(snapshot_date, day, offset) for days snapshot_date + start_offset ... (length days).

    ``dates`` holds one row per snapshot date (bounded by the calendar)."""
    n = F.lit(length) if isinstance(length, int) else length
    return dates.select("snapshot_date", F.explode(F.sequence(F.lit(0), n - 1)).alias("__k")).select(
        "snapshot_date", F.date_add("snapshot_date", F.col("__k") + start_offset).alias("day"),
        (-(F.col("__k") + start_offset)).alias("days_before"))


def history_features(pairs: DataFrame, demand: DataFrame) -> DataFrame:
    """Point-in-time features per (snapshot_date, product_id) of ``pairs`` from demand strictly before."""
    dates = pairs.select("snapshot_date").distinct()
    window = broadcast_if_small(snapshot_days(dates, -LOOKBACK_DAYS, LOOKBACK_DAYS))
    hist = (demand.select(F.col("date").alias("day"), "product_id", F.col("demand").cast("double").alias("d"))
            .join(window, "day", "inner")
            .join(pairs.select("snapshot_date", "product_id").distinct(), ["snapshot_date", "product_id"],
                  "left_semi"))
    last30 = F.col("days_before") <= 30
    agg = hist.groupBy("snapshot_date", "product_id").agg(
        F.sum(F.when(F.col("days_before") <= 7, F.col("d"))).alias("demand_7d"),
        F.sum(F.when(last30, F.col("d"))).alias("demand_30d"),
        F.stddev_samp(F.when(last30, F.col("d"))).alias("demand_std_30d"),
        F.sum(F.when(~last30, F.col("d"))).alias("prev_30d"))
    f = pairs.select("snapshot_date", "product_id").distinct().join(agg, ["snapshot_date", "product_id"], "left")
    zero = F.lit(0.0)
    d7, d30 = F.coalesce("demand_7d", zero), F.coalesce("demand_30d", zero)
    std, prev = F.coalesce("demand_std_30d", zero), F.coalesce("prev_30d", zero)
    f = f.select("snapshot_date", "product_id", d7.alias("demand_7d"), d30.alias("demand_30d"),
                 std.alias("demand_std_30d"), prev.alias("prev_30d"))
    growth = F.when(F.col("prev_30d") > 0, (F.col("demand_30d") - F.col("prev_30d")) / F.col("prev_30d")).otherwise(zero)
    return f.select(
        "*", clip(growth, -10.0, 10.0).alias("sales_growth"),
        (F.col("demand_30d") / 30.0 * 7.0).alias("forecast_7d"),
        (F.col("demand_7d") / 7.0).alias("demand_velocity"),
        clip(F.col("demand_std_30d") / F.greatest(F.col("demand_30d") / 30.0, F.lit(1e-6)), 0.0, 100.0)
        .alias("demand_volatility"))


def clean_stock(stock: DataFrame) -> DataFrame:
    """All snapshots: ids trimmed, quantities null as 0 and clipped, reserved at most on hand,
    rows of one key summed."""
    on_hand = F.greatest(F.coalesce("on_hand", F.lit(0)), F.lit(0))
    reserved = F.least(F.greatest(F.coalesce("reserved", F.lit(0)), F.lit(0)), on_hand)
    rows = stock.select("snapshot_date", F.trim("warehouse_id").alias("warehouse_id"),
                        F.trim("product_id").alias("product_id"), on_hand.alias("on_hand"),
                        reserved.alias("reserved"))
    rows = rows.where(F.col("snapshot_date").isNotNull() & F.col("warehouse_id").isNotNull()
                      & F.col("product_id").isNotNull())
    return rows.groupBy("snapshot_date", "warehouse_id", "product_id").agg(
        F.sum("on_hand").cast("double").alias("on_hand"), F.sum("reserved").cast("double").alias("reserved"))


def calendar_features(stock: DataFrame) -> DataFrame:
    """Per snapshot date: month sine/cosine and progress through the snapshot range."""
    dates = stock.select("snapshot_date").distinct()
    bounds = dates.agg(F.min("snapshot_date").alias("__lo"), F.max("snapshot_date").alias("__hi"))
    angle = 2.0 * math.pi * (F.month("snapshot_date") - 1) / 12.0
    total = F.greatest(F.datediff("__hi", "__lo"), F.lit(1))
    return dates.crossJoin(F.broadcast(bounds)).select(
        "snapshot_date", F.sin(angle).alias("snapshot_month_sin"), F.cos(angle).alias("snapshot_month_cos"),
        clip(F.datediff("snapshot_date", "__lo") / total, 0.0, 1.0).alias("snapshot_progress"))


def future_demand(rows: DataFrame, demand: DataFrame) -> DataFrame:
    """Demand per (snapshot, product) over [s, s + H), H = max(7, ceil(median lead time of the snapshot rows))."""
    horizon = rows.groupBy("snapshot_date").agg(
        F.greatest(F.lit(MIN_LABEL_HORIZON), F.ceil(F.percentile("lead_time_days", 0.5)).cast("int")).alias("__h"))
    days = broadcast_if_small(snapshot_days(horizon, 0, F.col("__h")))
    fut = (demand.select(F.col("date").alias("day"), "product_id", F.col("demand").cast("double").alias("d"))
           .join(days, "day", "inner")
           .join(rows.select("snapshot_date", "product_id").distinct(), ["snapshot_date", "product_id"], "left_semi"))
    return fut.groupBy("snapshot_date", "product_id").agg(F.sum("d").alias("future_demand"))


def stockout_dataset(stock: DataFrame, demand: DataFrame, attributes: DataFrame) -> DataFrame:
    """Rows of ``stock_features`` with their stockout label."""
    return with_label(stock_features(stock, demand, attributes), demand)


def stock_features(stock: DataFrame, demand: DataFrame, attributes: DataFrame) -> DataFrame:
    """Per (snapshot, warehouse, product): 17 features, available stock and days of cover.

    ``attributes`` is (product_id, lead_time_days, supplier_reliability) with
    global defaults already applied to products without links.
    """
    inv = clean_stock(stock)
    hist = history_features(inv.select("snapshot_date", "product_id"), demand)
    defaults = attributes.agg(F.percentile("lead_time_days", 0.5).alias("__dl"),
                              F.percentile("supplier_reliability", 0.5).alias("__dr"))
    x = (inv.join(hist, ["snapshot_date", "product_id"], "left")
         .join(attributes, "product_id", "left")
         .crossJoin(F.broadcast(defaults))
         .join(broadcast_if_small(calendar_features(inv)), "snapshot_date", "inner"))
    x = x.withColumn("lead_time_days", F.coalesce("lead_time_days", "__dl", F.lit(7.0))).withColumn(
        "supplier_reliability", F.coalesce("supplier_reliability", "__dr", F.lit(0.85))).drop("__dl", "__dr")
    available = F.greatest(F.col("on_hand") - F.col("reserved"), F.lit(0.0))
    x = x.withColumn("available_inventory", available).withColumn("seasonality", F.col("snapshot_month_sin"))
    x = x.withColumn("lead_time_demand", F.col("demand_30d") / 30.0 * F.col("lead_time_days"))
    safety = F.greatest(F.col("demand_std_30d") * F.sqrt(F.greatest(F.col("lead_time_days"), F.lit(1.0))),
                        F.lit(0.0))
    x = x.withColumn("inventory_gap", F.col("available_inventory") - F.col("lead_time_demand") - safety)
    return x.withColumn("days_of_cover", clip(F.col("available_inventory")
                                              / F.greatest(F.col("demand_30d") / 30.0, F.lit(1e-6)), 0.0, 3650.0)).select(
        "snapshot_date", "warehouse_id", "product_id", *FEATURES, "available_inventory", "days_of_cover")


def with_label(features: DataFrame, demand: DataFrame) -> DataFrame:
    """Add the stockout label to rows of ``stock_features``.

    Both tables are read several times, so they should be read from files.
    """
    fut = future_demand(features.select("snapshot_date", "product_id", "lead_time_days"), demand)
    x = features.join(fut, ["snapshot_date", "product_id"], "left").withColumn(
        "future_demand", F.coalesce("future_demand", F.lit(0.0)))
    required = F.col("future_demand") + F.greatest(F.col("future_demand") * 0.10, F.lit(1.0))
    label = ((F.col("future_demand") > 0) & (F.col("available_inventory") < required)).cast("int")
    return x.withColumn("stockout", label).select(
        "snapshot_date", "warehouse_id", "product_id", *FEATURES, "available_inventory", "days_of_cover", "stockout")


def choose_cutoff(date_counts: list[tuple], share: float = 0.75):
    """Smallest cutoff index at ``share`` of the sorted dates, moved later until train and test
    both hold both classes where possible. ``date_counts`` is [(date, negatives, positives)]."""
    dates = sorted(date_counts)
    n = len(dates)
    if n < 2:
        raise ValueError("at least two snapshot dates are needed for a chronological split")
    start = min(max(1, int(n * share)), n - 1)

    def classes(part):
        return (sum(r[1] for r in part) > 0) + (sum(r[2] for r in part) > 0)

    for i in range(start, n):
        if classes(dates[:i]) == 2 and classes(dates[i:]) == 2:
            return dates[i][0]
    for i in range(start, n):
        if classes(dates[:i]) == 2:
            return dates[i][0]
    return dates[start][0]


def class_weighted(df: DataFrame, label: str) -> DataFrame:
    """Balanced class weights n / (2 n_class) in column ``weight``."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__nc"))
    total = counts.agg(F.sum("__nc").alias("__n"), F.count(F.lit(1)).alias("__k"))
    w = counts.crossJoin(total).select(label, (F.col("__n") / (F.col("__k") * F.col("__nc"))).alias("weight"))
    return df.join(F.broadcast(w), label, "inner")


def fit_classifier(train: DataFrame, seed: int = 42):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    rf = RandomForestClassifier(featuresCol="features", labelCol="stockout", weightCol="weight", numTrees=160,
                                maxDepth=10, minInstancesPerNode=4, seed=seed)
    return Pipeline(stages=[assembler, rf]).fit(spread(class_weighted(train.select(*FEATURES, "stockout"), "stockout")))


def positive_probability(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("probability_1", vector_to_array("probability")[1])


def binary_metrics(scored: DataFrame, label: str, prob: str = "probability_1", threshold: float = 0.5) -> dict:
    """Precision, recall and F1 at ``threshold``, ROC-AUC and PR-AUC."""
    scored = scored.select(prob, label).persist()  # every metric reads the rows again, which need not be scored again
    pred = (F.col(prob) >= threshold).cast("int")
    c = scored.agg(F.count_if((pred == 1) & (F.col(label) == 1)).alias("tp"),
                   F.count_if((pred == 1) & (F.col(label) == 0)).alias("fp"),
                   F.count_if((pred == 0) & (F.col(label) == 1)).alias("fn")).first()
    precision = c.tp / (c.tp + c.fp) if c.tp + c.fp else 0.0
    recall = c.tp / (c.tp + c.fn) if c.tp + c.fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    ev = scored.select(F.col(prob).alias("rawPrediction"), F.col(label).cast("double").alias("label"))
    roc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(ev)
    pr = BinaryClassificationEvaluator(metricName="areaUnderPR").evaluate(ev)
    scored.unpersist()
    return {"precision": precision, "recall": recall, "f1": f1, "roc_auc": roc, "pr_auc": pr}


def score(model, rows: DataFrame) -> DataFrame:
    """Probability, risk level, days of cover and expected stockout date per (warehouse, product)."""
    scored = positive_probability(model, rows)
    p = clip(F.col("probability_1"), 0.0, 1.0)
    start = F.unix_micros(F.col("snapshot_date").cast("timestamp"))
    expected = F.timestamp_micros((start + F.round(F.col("days_of_cover") * 86_400_000_000.0)).cast("long"))
    return scored.select("warehouse_id", "product_id", p.alias("stockout_probability"),
                         stockout_risk_level(p).alias("risk_level"), "days_of_cover",
                         expected.alias("expected_stockout_date"))


def risk_counts(scored: DataFrame, key: list[str], count_name: str, distinct_name: str, total_name: str
                ) -> DataFrame:
    """Rows per risk level (all four levels), distinct keys at High or Critical, all rows."""
    spark = scored.sparkSession
    levels = spark.createDataFrame([(lv,) for lv in RISK_LEVELS], "risk_level string")
    per = scored.groupBy("risk_level").agg(F.count(F.lit(1)).alias(count_name))
    hot = F.when(F.col("risk_level").isin("High", "Critical"), F.struct(*key))
    totals = scored.agg(F.count_distinct(hot).alias(distinct_name), F.count(F.lit(1)).alias(total_name))
    return (levels.join(per, "risk_level", "left").crossJoin(totals)
            .select("risk_level", F.coalesce(count_name, F.lit(0)).cast("bigint").alias(count_name),
                    distinct_name, total_name))


def risk_page(scored: DataFrame, limit: int = 50, offset: int = 0, risk_level: str | None = None) -> DataFrame:
    """Rows offset+1..offset+limit by probability desc, then ids; exact total of matching rows."""
    rows = scored if risk_level is None else scored.where(F.col("risk_level") == risk_level)
    order = [F.col("stockout_probability").desc(), F.col("warehouse_id").asc(), F.col("product_id").asc()]
    page = rows.orderBy(*order).offset(offset).limit(limit)
    from pyspark.sql import Window
    numbered = page.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + offset).cast("bigint"))
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    return numbered.crossJoin(total).select("position", "warehouse_id", "product_id", "stockout_probability",
                                            "risk_level", "total")
