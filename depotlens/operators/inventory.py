"""Stock snapshots: the newest snapshot, its validation, warehouse metrics and value.

Snapshots are point-in-time and never summed over dates. The newest date is a
one-row aggregate joined back as a broadcast filter, so a table partitioned by
snapshot_date is pruned to that date's files at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.functions.joins import broadcast_if_small


def newest_date_rows(stock: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Rows of the table's maximum date (a one-row broadcast join, no driver round trip)."""
    newest = stock.agg(F.max(date_col).alias("__newest"))
    return stock.join(F.broadcast(newest), F.col(date_col) == F.col("__newest"), "inner").drop("__newest")


def stock_rule_violation():
    """Name of the first rule a stock row breaks, null when valid."""
    on_hand, reserved = F.col("on_hand"), F.coalesce(F.col("reserved"), F.lit(0))
    return (F.when(F.col("warehouse_id").isNull() | F.col("product_id").isNull(), "null_key")
            .when(on_hand.isNull(), "on_hand_null")
            .when(on_hand < 0, "on_hand_negative")
            .when(reserved < 0, "reserved_negative")
            .when(reserved > on_hand, "reserved_above_on_hand"))


def checked_stock(stock: DataFrame) -> DataFrame:
    """Stock rows with trimmed ids and the rule each breaks (``failed_rule``)."""
    rows = stock.select(
        "snapshot_date", F.trim("warehouse_id").alias("warehouse_id"), F.trim("product_id").alias("product_id"),
        "on_hand", "reserved")
    return rows.withColumn("failed_rule", stock_rule_violation())


def checked_newest_stock(stock: DataFrame) -> DataFrame:
    """The rows of the newest date, checked."""
    return checked_stock(newest_date_rows(stock))


def latest_snapshot(checked: DataFrame) -> DataFrame:
    """Valid rows summed per date, warehouse and product; available = max(on_hand - reserved, 0)."""
    valid = checked.where(F.col("failed_rule").isNull())
    return (valid.groupBy("snapshot_date", "warehouse_id", "product_id")
            .agg(F.sum("on_hand").cast("bigint").alias("on_hand"),
                 F.sum(F.coalesce("reserved", F.lit(0))).cast("bigint").alias("reserved"))
            .withColumn("available", F.greatest(F.col("on_hand") - F.col("reserved"), F.lit(0)).cast("bigint")))


def quarantined_stock(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("failed_rule").isNotNull())


def trimmed_warehouses(warehouses: DataFrame) -> DataFrame:
    return warehouses.withColumn("warehouse_id", F.trim("warehouse_id"))


def warehouse_metrics(warehouses: DataFrame, snapshot: DataFrame, demand: DataFrame | None = None) -> DataFrame:
    """Per warehouse: stock units, reserved, available, free capacity, utilisation, volumes, cost.

    ``demand`` (warehouse_id, demand_served) is optional; without it the
    served and outbound volumes are 0.
    """
    per_wh = snapshot.groupBy("warehouse_id").agg(
        F.sum("on_hand").alias("inventory_units"), F.sum("reserved").alias("reserved_units"),
        F.max("snapshot_date").alias("__date"))
    newest = snapshot.agg(F.max("snapshot_date").alias("snapshot_date"))
    wh = trimmed_warehouses(warehouses)
    out = wh.join(broadcast_if_small(per_wh), "warehouse_id", "left").crossJoin(F.broadcast(newest))
    if demand is not None:
        out = out.join(demand.groupBy("warehouse_id").agg(F.sum("demand_served").alias("demand_served")),
                       "warehouse_id", "left")
    else:
        out = out.withColumn("demand_served", F.lit(0.0))
    inv = F.coalesce("inventory_units", F.lit(0)).cast("bigint")
    res = F.coalesce("reserved_units", F.lit(0)).cast("bigint")
    served = F.coalesce(F.col("demand_served"), F.lit(0.0)).cast("double")
    return out.select(
        "warehouse_id", "city", "latitude", "longitude", "capacity_units", "operating_cost_per_unit",
        "snapshot_date", inv.alias("inventory_units"), res.alias("reserved_units"),
        F.greatest(inv - res, F.lit(0)).cast("bigint").alias("available_inventory_units"),
        (F.col("capacity_units") - inv).cast("bigint").alias("free_capacity_units"),
        F.when(F.col("capacity_units") > 0, inv / F.col("capacity_units")).otherwise(F.lit(0.0)).alias("utilization"),
        res.alias("inbound_volume"), served.alias("outbound_volume"), served.alias("demand_served"),
        (inv * F.col("operating_cost_per_unit")).alias("operating_cost"))


def warehouse_site_violations(warehouses: DataFrame) -> DataFrame:
    """One row: duplicate warehouse ids and negative or null capacities."""
    wh = trimmed_warehouses(warehouses)
    dupes = wh.groupBy("warehouse_id").count().agg(F.count_if(F.col("count") > 1).alias("duplicate_ids"))
    caps = wh.agg(F.count_if(F.col("capacity_units") < 0).alias("negative_capacity"),
                  F.count_if(F.col("capacity_units").isNull()).alias("null_capacity"))
    return dupes.crossJoin(caps)


def inventory_snapshot_stats(stock: DataFrame) -> DataFrame:
    """Counts over the newest snapshot rows as they are."""
    rows = newest_date_rows(stock)
    return rows.agg(
        F.max("snapshot_date").alias("snapshot_date"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("on_hand") == 0).alias("zero_stock_rows"),
        F.count_distinct(F.trim("product_id")).alias("distinct_products"),
        F.count_distinct(F.trim("warehouse_id")).alias("distinct_warehouses"),
    )


def product_costs(po_lines: DataFrame) -> DataFrame:
    """Mean purchase unit cost per product (rows with a cost, repeats counted)."""
    return (po_lines.where(F.col("unit_cost").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.avg("unit_cost").alias("cost")))


def inventory_value(stock: DataFrame, po_lines: DataFrame, full_coverage: float = 0.95) -> DataFrame:
    """Newest stock valued at mean purchase cost; unpriced rows add the mean product cost once each
    when fewer than ``full_coverage`` of the rows are priced."""
    costs = product_costs(po_lines)
    mean_cost = costs.agg(F.avg("cost").alias("mean_cost"))
    rows = (newest_date_rows(stock).where(F.col("on_hand").isNotNull())
            .select("snapshot_date", F.trim("product_id").alias("product_id"), "on_hand"))
    priced = rows.join(costs, "product_id", "left")
    agg = priced.agg(
        F.max("snapshot_date").alias("snapshot_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count("cost").alias("priced_rows"),
        F.sum(F.col("on_hand") * F.col("cost")).alias("priced_value"),
    ).crossJoin(F.broadcast(mean_cost))
    share = F.when(F.col("rows") > 0, F.col("priced_rows") / F.col("rows"))
    value = (F.when(F.col("rows") == 0, F.lit(None).cast("double"))
             .when((share < full_coverage) & F.col("mean_cost").isNotNull(),
                   F.coalesce("priced_value", F.lit(0.0)) + (F.col("rows") - F.col("priced_rows")) * F.col("mean_cost"))
             .otherwise(F.coalesce("priced_value", F.lit(0.0))))
    return agg.select("snapshot_date", "rows", "priced_rows", share.alias("priced_share"),
                      value.alias("inventory_value"))


def inventory_map_points(warehouses: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per mapped warehouse with stock: products, stock sums and zero-stock products."""
    per_wh = snapshot.groupBy("warehouse_id").agg(
        F.count_distinct("product_id").alias("products"),
        F.sum("on_hand").cast("bigint").alias("on_hand"),
        F.sum("reserved").cast("bigint").alias("reserved"),
        F.count_distinct(F.when(F.col("on_hand") == 0, F.col("product_id"))).alias("zero_stock_products"))
    wh = trimmed_warehouses(warehouses).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (wh.join(per_wh, "warehouse_id", "inner")
            .select("warehouse_id", "city", "latitude", "longitude", "products", "on_hand", "reserved",
                    "zero_stock_products"))


def inventory_domain_metrics(stock: DataFrame) -> DataFrame:
    """Per snapshot date over all rows as they are: totals, zero-stock share, products, warehouses."""
    return (stock.where(F.col("snapshot_date").isNotNull()).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("on_hand").cast("bigint").alias("total_on_hand"),
        F.avg("on_hand").alias("mean_on_hand"),
        F.count_if(F.col("on_hand") == 0).alias("zero_stock_rows"),
        F.count("on_hand").alias("__nn"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("warehouse_id").alias("warehouses"),
    ).select("snapshot_date", "rows", "total_on_hand", "mean_on_hand", "zero_stock_rows",
             F.when(F.col("__nn") > 0, 100.0 * F.col("zero_stock_rows") / F.col("__nn")).alias("zero_stock_pct"),
             "products", "warehouses"))
