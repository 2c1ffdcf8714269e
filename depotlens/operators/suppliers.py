"""Supplier intelligence: purchase aggregates, scores, ranks, risk drivers, offers.

The supplier master is a reference table whose size does not grow with order
volume; its global min/max and rank windows run over that small table only.
Purchase lines are pre-aggregated per supplier before they meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotlens.functions.joins import broadcast_if_small
from depotlens.functions.levels import supplier_risk_level
from depotlens.functions.stats import clip

# Score weights of the supplier score: on-time delivery, reliability, lead time,
# lead-time variability, quality, cost. On-time delivery and quality are both
# derived from reliability, so reliability carries 0.30 + 0.20 + 0.15.
WEIGHT_ON_TIME, WEIGHT_RELIABILITY, WEIGHT_LEAD_TIME = 0.30, 0.20, 0.15
WEIGHT_LEAD_VARIABILITY, WEIGHT_QUALITY, WEIGHT_COST = 0.10, 0.15, 0.10

# Risk driver names, in tie-break order.
RISK_DRIVERS = ("on-time delivery", "reliability", "lead-time performance", "lead-time variability",
                "quality", "cost")
DRIVER_MIN_SEVERITY = 0.30
MAX_DRIVERS = 3

STOCKOUT_PENALTY = 25.0


def purchase_aggregates(suppliers: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Per supplier_master row: distinct purchase orders, procurement cost, units ordered."""
    per_supplier = po_lines.groupBy("supplier_id").agg(
        F.count_distinct("po_id").alias("order_frequency"),
        F.sum(F.coalesce(F.col("quantity") * F.col("unit_cost"), F.lit(0.0))).alias("procurement_cost"),
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("double").alias("units_ordered"))
    return (suppliers.select("supplier_id").join(per_supplier, "supplier_id", "left")
            .select("supplier_id",
                    F.coalesce("order_frequency", F.lit(0)).cast("bigint").alias("order_frequency"),
                    F.coalesce("procurement_cost", F.lit(0.0)).alias("procurement_cost"),
                    F.coalesce("units_ordered", F.lit(0.0)).alias("units_ordered")))


def normalized_reliability(suppliers: DataFrame) -> DataFrame:
    """Reliability as a 0-1 fraction: percentages divided by 100, null as 0.5, clipped."""
    scale = suppliers.agg(F.max("reliability").alias("__max_rel"))
    r = F.when(F.col("__max_rel") > 1.0, F.col("reliability") / 100.0).otherwise(F.col("reliability"))
    return (suppliers.crossJoin(F.broadcast(scale))
            .withColumn("reliability", clip(F.coalesce(r, F.lit(0.5)), 0.0, 1.0)).drop("__max_rel"))


def _minmax_inverted(col: str) -> F.Column:
    lo, hi = F.col(f"__min_{col}"), F.col(f"__max_{col}")
    scaled = clip((F.col(col) - lo) / (hi - lo), 0.0, 1.0)
    return F.when(hi == lo, F.lit(0.5)).otherwise(F.lit(1.0) - scaled)


def risk_drivers(severities: list[F.Column]) -> F.Column:
    """Up to three drivers with severity >= 0.30, worst first, ties in driver order; else the worst."""
    items = F.array(*[F.struct((-s).alias("neg"), F.lit(i).alias("i"), F.lit(n).alias("name"))
                      for i, (n, s) in enumerate(zip(RISK_DRIVERS, severities))])
    ranked = F.array_sort(items)
    strong = F.slice(F.filter(ranked, lambda x: x["neg"] <= -DRIVER_MIN_SEVERITY), 1, MAX_DRIVERS)
    chosen = F.when(F.size(strong) > 0, strong).otherwise(F.slice(ranked, 1, 1))
    return F.array_join(F.transform(chosen, lambda x: x["name"]), ", ")


def supplier_intelligence(suppliers: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Score, rank and classify every supplier with its main risk drivers."""
    base = normalized_reliability(suppliers).select(
        "supplier_id", "reliability",
        *[F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0)).alias(c)
          for c in ("lead_time_days", "lead_time_std_days", "unit_cost")])
    bounds = base.agg(*[f(c).alias(f"__{n}_{c}") for c in ("lead_time_days", "lead_time_std_days", "unit_cost")
                        for n, f in (("min", F.min), ("max", F.max))])
    scored = base.crossJoin(F.broadcast(bounds)).select(
        "supplier_id", "reliability",
        _minmax_inverted("lead_time_days").alias("lead_time_score"),
        _minmax_inverted("lead_time_std_days").alias("lead_time_variability_score"),
        _minmax_inverted("unit_cost").alias("cost_score"))
    r = F.col("reliability")
    score = clip(100.0 * (WEIGHT_ON_TIME * r + WEIGHT_RELIABILITY * r
                          + WEIGHT_LEAD_TIME * F.col("lead_time_score")
                          + WEIGHT_LEAD_VARIABILITY * F.col("lead_time_variability_score")
                          + WEIGHT_QUALITY * r + WEIGHT_COST * F.col("cost_score")), 0.0, 100.0)
    scored = scored.withColumn("supplier_score", score).withColumn(
        "risk_score", clip(100.0 - F.col("supplier_score"), 0.0, 100.0))
    drivers = risk_drivers([1.0 - r, 1.0 - r, 1.0 - F.col("lead_time_score"),
                            1.0 - F.col("lead_time_variability_score"), 1.0 - r, 1.0 - F.col("cost_score")])
    # the supplier master is a small reference table: one global rank window over it
    rank_w = Window.orderBy(F.col("supplier_score").desc(), F.col("supplier_id").asc())
    n_w = Window.partitionBy()
    ranked = (scored.withColumn("risk_level", supplier_risk_level(F.col("risk_score")))
              .withColumn("risk_drivers", drivers)
              .withColumn("supplier_rank", F.row_number().over(rank_w))
              .withColumn("__n", F.count(F.lit(1)).over(n_w)))
    pct = clip(1.0 - (F.col("supplier_rank") - 1) / F.greatest(F.col("__n") - 1, F.lit(1)), 0.0, 1.0)
    return (ranked.withColumn("supplier_rank_percentile", pct)
            .join(purchase_aggregates(suppliers, po_lines), "supplier_id", "left")
            .select("supplier_id", "reliability", "order_frequency", "procurement_cost", "units_ordered",
                    "lead_time_score", "lead_time_variability_score", "cost_score", "supplier_score",
                    "risk_score", "risk_level", "risk_drivers",
                    F.col("supplier_rank").cast("int").alias("supplier_rank"), "supplier_rank_percentile"))


def supplier_output_violations(scores: DataFrame) -> DataFrame:
    """One row of rule violations on scored suppliers (nulls, duplicate ids, out-of-range scores)."""
    any_null = F.lit(False)
    for c in scores.columns:
        any_null = any_null | F.col(c).isNull()
    return scores.agg(
        F.count_if(any_null).alias("rows_with_nulls"),
        (F.count(F.lit(1)) - F.count_distinct("supplier_id")).alias("duplicate_ids"),
        F.count_if(~F.col("supplier_score").between(0.0, 100.0) | ~F.col("risk_score").between(0.0, 100.0))
        .alias("scores_out_of_range"),
        F.count_if(~F.col("risk_level").isin("Low", "Medium", "High", "Critical")).alias("bad_risk_levels"))


def supplier_risk_counts(scores: DataFrame, links: DataFrame) -> DataFrame:
    """Suppliers at High and Critical risk and the distinct products they supply."""
    risky = scores.where(F.col("risk_level").isin("High", "Critical")).select("supplier_id")
    exposed = (links.join(broadcast_if_small(risky), "supplier_id", "left_semi")
               .select(F.trim("product_id").alias("product_id")).where(F.col("product_id").isNotNull())
               .agg(F.count_distinct("product_id").alias("exposed_products")))
    counts = scores.agg(
        F.count(F.lit(1)).alias("suppliers"),
        F.count_if(F.col("risk_level") == "High").alias("high_risk_suppliers"),
        F.count_if(F.col("risk_level") == "Critical").alias("critical_risk_suppliers"))
    return counts.crossJoin(exposed)


def clean_links(links: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Distinct trimmed (supplier_id, product_id) links to suppliers that exist."""
    known = suppliers.select(F.trim("supplier_id").alias("supplier_id")).where(F.col("supplier_id").isNotNull())
    return (links.select(F.trim("supplier_id").alias("supplier_id"), F.trim("product_id").alias("product_id"))
            .where(F.col("supplier_id").isNotNull() & F.col("product_id").isNotNull())
            .join(broadcast_if_small(known.distinct()), "supplier_id", "left_semi").distinct())


def supplier_terms(suppliers: DataFrame, stockout_penalty: float = STOCKOUT_PENALTY) -> DataFrame:
    """Supplier terms with defaults: nulls as 0 (reliability 0.5), negatives raised to 0."""
    rel = clip(F.coalesce(F.col("reliability"), F.lit(0.5)), 0.0, 1.0)
    def nonneg(c: str, t: str) -> F.Column:
        return F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast(t)

    return suppliers.select(
        F.trim("supplier_id").alias("supplier_id"), nonneg("unit_cost", "double").alias("unit_cost"),
        rel.alias("reliability"), nonneg("capacity_units", "bigint").alias("capacity_units"),
        nonneg("moq", "bigint").alias("moq"), nonneg("lead_time_days", "double").alias("lead_time_days"),
    ).withColumn("risk_adjusted_unit_cost",
                 F.col("unit_cost") + F.lit(stockout_penalty) * (1.0 - F.col("reliability")))


def supplier_offers(suppliers: DataFrame, links: DataFrame, stockout_penalty: float = STOCKOUT_PENALTY) -> DataFrame:
    """Per supplier-product link: terms, risk-adjusted unit cost and whether MOQ fits capacity."""
    terms = supplier_terms(suppliers, stockout_penalty)
    return (clean_links(links, suppliers).join(broadcast_if_small(terms), "supplier_id", "inner")
            .select("supplier_id", "product_id", "unit_cost", "reliability", "capacity_units", "moq",
                    "lead_time_days", "risk_adjusted_unit_cost",
                    (F.col("moq") <= F.col("capacity_units")).alias("eligible")))


def product_supplier_attributes(products: DataFrame, suppliers: DataFrame, links: DataFrame) -> DataFrame:
    """Per product: median lead time and best reliability of linked suppliers, global medians otherwise."""
    sup = suppliers.select(F.trim("supplier_id").alias("supplier_id"), "lead_time_days", "reliability")
    per_product = (clean_links(links, suppliers).join(broadcast_if_small(sup), "supplier_id", "inner")
                   .groupBy("product_id").agg(
                       F.percentile("lead_time_days", 0.5).alias("__lead"),
                       F.max("reliability").alias("__rel")))
    defaults = suppliers.agg(F.percentile("lead_time_days", 0.5).alias("__dlead"),
                             F.percentile("reliability", 0.5).alias("__drel"))
    linked = clean_links(links, suppliers).select("product_id").distinct().withColumn("__linked", F.lit(True))
    return (products.join(per_product, "product_id", "left").join(linked, "product_id", "left")
            .crossJoin(F.broadcast(defaults))
            .select("product_id",
                    F.coalesce("__lead", "__dlead").alias("lead_time_days"),
                    F.coalesce("__rel", "__drel").alias("supplier_reliability"),
                    F.coalesce("__linked", F.lit(False)).alias("has_supplier")))
