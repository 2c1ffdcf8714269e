"""Dataset analyzer jobs over the raw tables: profiles, roles, capabilities, KPIs and analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.operators import analysis as ops
from depotlens.operators import profile as prof
from depotlens.session import checkpoint_dir
from depotlens.sources.tables import RAW_TABLES, SupplyTables

# Tables whose text columns are profiled for top values and types.
TEXT_TABLES = ("order_headers", "order_lines", "shoppers", "merchants", "catalog_products", "po_lines",
               "supply_events")
# Tables whose numeric columns get KPIs.
KPI_TABLES = ("order_lines", "catalog_products", "zip_geo", "warehouse_sites", "supplier_master", "po_lines",
              "stock_snapshots")
# Numeric columns analysed for statistics and outliers.
MEASURE_COLUMNS = [("order_lines", "price"), ("order_lines", "freight_value"), ("po_lines", "quantity"),
                   ("po_lines", "unit_cost"), ("stock_snapshots", "on_hand")]
# Product attributes correlated with each other, in pair order.
PRODUCT_ATTRIBUTES = ["product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
                      "product_length_cm", "product_height_cm", "product_width_cm"]
# Main categorical columns.
CATEGORY_COLUMNS = [("order_headers", "order_status"), ("po_lines", "status"),
                    ("catalog_products", "product_category_name"), ("supply_events", "event_type")]


def _union(frames) -> DataFrame:
    return prof.union_all([f for f in frames if f is not None])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of every column of every raw table: nulls, distinct values, statistics, time range."""
    t = SupplyTables(spark, data_dir)
    frames = {n: t.raw(n) for n in RAW_TABLES}
    # one quantile pass over the numeric columns of all tables, shared by the per-table profiles
    checkpoint_dir(spark)
    quartiles = prof.tables_quartiles(frames).checkpoint()
    return _union([prof.column_profile(df, n, quartiles.where(F.col("table_name") == n).drop("table_name"))
                   for n, df in frames.items()])


def category_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most frequent values of every text column, with counts and shares."""
    t = SupplyTables(spark, data_dir)
    return _union([prof.category_top_values(t.raw(n), n) for n in TEXT_TABLES])


def inferred_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semantic type (boolean, datetime, numeric, string, unknown) of every text column."""
    t = SupplyTables(spark, data_dir)
    return _union([prof.inferred_types(t.raw(n), n) for n in TEXT_TABLES])


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, missing-cell share and duplicate rows per raw table."""
    t = SupplyTables(spark, data_dir)
    return _union([prof.overview_kpis(t.raw(n), n) for n in RAW_TABLES])


def numeric_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, mean, median, min and max of every numeric, non-id column."""
    t = SupplyTables(spark, data_dir)
    return _union([prof.numeric_kpis(t.raw(n), n) for n in KPI_TABLES])


def column_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SupplyTables(spark, data_dir)
    return _union([prof.column_facts(t.raw(n), n) for n in RAW_TABLES])


def semantic_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semantic roles of every column of every raw table, with confidence."""
    return prof.semantic_roles(column_facts(spark, data_dir))


def analysis_capabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which analyses each raw table supports, with a confidence and the reason when not."""
    # one row per column: a small table, materialised once for its two uses
    checkpoint_dir(spark)
    facts = column_facts(spark, data_dir).checkpoint()
    return prof.capabilities(facts, prof.semantic_roles(facts))


def _measures(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SupplyTables(spark, data_dir)
    return ops.long_values([(tb, t.raw(tb), c) for tb, c in MEASURE_COLUMNS])


def descriptive_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: n, sample variance, range, IQR, adjusted skewness and kurtosis, mode."""
    return ops.descriptive_statistics(_measures(spark, data_dir))


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds and counts per column for the IQR rule, robust z-score (MAD) and standard z-score."""
    return ops.outlier_summary(_measures(spark, data_dir))


def _price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = SupplyTables(spark, data_dir).raw("order_lines")
    return (lines.where(F.col("shipping_limit_date").isNotNull() & F.col("price").isNotNull())
            .select(F.col("shipping_limit_date").alias("t"), F.col("price").alias("y")))


def trend_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean of ``y`` per period of ``t``, the period length chosen from the data."""
    return ops.trend_periods(_price_series(spark, data_dir))


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line over period means in period order (x = 0, 1, 2, ...)."""
    return ops.trend_fit(ops.trend_periods(_price_series(spark, data_dir)))


def state_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller-state to customer-state routes: lines, orders, value and rank by lines."""
    t = SupplyTables(spark, data_dir)
    return ops.state_routes(t.lines(), t.orders(), t.raw("shoppers"), t.raw("merchants"))


def geo_grid_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-D histogram of valid (lat, lng) over their bounding box; the ``top`` fullest cells."""
    z = SupplyTables(spark, data_dir).raw("zip_geo")
    return ops.geo_grid_histogram(z.select(F.col("geolocation_lat").alias("lat"),
                                           F.col("geolocation_lng").alias("lng")))


def top_products_by_revenue(spark: SparkSession, data_dir: str, min_lines: int = 1) -> DataFrame:
    """The ``top`` products by mean line price among those with at least ``min_lines`` lines."""
    return ops.top_products_by_revenue(SupplyTables(spark, data_dir).lines(), min_lines)


def top_bottom_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sellers with the highest and the ten with the lowest mean line price."""
    return ops.top_bottom_sellers(SupplyTables(spark, data_dir).raw("order_lines"))


def seeded_row_sample(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A reproducible sample of exactly n order lines chosen by a seeded row hash."""
    return ops.seeded_sample(SupplyTables(spark, data_dir).raw("order_lines"), n, seed)


def groupby_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sum, min and max of each measure per value of each group column."""
    return ops.groupby_summary(SupplyTables(spark, data_dir).raw("po_lines"), ["status", "supplier_id"],
                               ["quantity", "unit_cost"])


def category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of every value (null included) of one column."""
    t = SupplyTables(spark, data_dir)
    return _union([ops.category_frequency(t.raw(tb), tb, c) for tb, c in CATEGORY_COLUMNS])


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every column pair on complete rows; the ``top`` pairs by |r| (ties in list order)."""
    return ops.numeric_correlations(SupplyTables(spark, data_dir).raw("catalog_products"), PRODUCT_ATTRIBUTES)


def supplier_domain_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers, purchase orders, lines, units and the share of the busiest supplier."""
    return ops.supplier_domain_metrics(SupplyTables(spark, data_dir).raw("po_lines"))


def approx_distinct_buyers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct buyers and orders per customer state."""
    t = SupplyTables(spark, data_dir)
    return ops.approx_distinct_by_state(t.raw("order_headers"), t.raw("shoppers"))


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact line counts and approximate median and 90th percentile price per category."""
    t = SupplyTables(spark, data_dir)
    return ops.approx_price_quantiles(t.raw("order_lines"), t.raw("catalog_products"))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean shift of order-line features between 2023 and 2024 purchases, flagged at 20 percent."""
    t = SupplyTables(spark, data_dir)
    year = F.year("order_purchase_timestamp")
    periods = t.orders().select("order_id", F.when(year == 2023, "baseline").when(year == 2024, "current")
                                .alias("period")).where(F.col("period").isNotNull())
    rows = t.lines().join(periods, "order_id", "inner")
    return ops.feature_drift(rows, ["price", "freight_value", "order_item_id"])


def entity_search(spark: SparkSession, data_dir: str, q: str = "ab") -> DataFrame:
    """Case-insensitive substring search; up to ``per_kind`` distinct hits per kind, by id columns."""
    t = SupplyTables(spark, data_dir)
    return ops.entity_search([
        ("SKU", t.raw("stock_snapshots"), ["product_id", "warehouse_id"]),
        ("Supplier", t.raw("supplier_master"), ["supplier_id", "supplier_name"]),
        ("Warehouse", t.raw("warehouse_sites"), ["warehouse_id", "city"]),
        ("Shipment", t.raw("order_headers"), ["order_id", "order_status"]),
    ], q)


def unit_cost_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase unit cost per purchase-line status: count, mean, std, min, max, by mean."""
    return ops.numeric_by_category(SupplyTables(spark, data_dir).raw("po_lines"), "status", "unit_cost")


def column_sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten seeded sample values per column of every raw table."""
    t = SupplyTables(spark, data_dir)
    return _union([ops.sample_values(t.raw(n), n) for n in RAW_TABLES])


def route_endpoint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct seller states, customer states and state routes over all order lines."""
    return ops.route_endpoint_counts(state_routes(spark, data_dir))
