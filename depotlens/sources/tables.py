"""Declared schemas of the raw marketplace and supply-chain tables and their reader.

Tables are Parquet files named ``<table>.parquet`` in one data folder. Reading
applies the declared schema with ``try_cast``: a value that does not fit its
declared type becomes null instead of failing the job, a missing column is
null, and zone-less timestamps are taken as UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DT = T.TimestampType(), T.DateType()
_MAP = T.MapType(T.StringType(), T.StringType())

# Declared columns of the raw tables, in load order (parents before children).
RAW_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "zip_geo": [("geolocation_zip_code_prefix", _L), ("geolocation_lat", _D), ("geolocation_lng", _D),
                ("geolocation_city", _S), ("geolocation_state", _S)],
    "shoppers": [("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _L),
                 ("customer_city", _S), ("customer_state", _S)],
    "merchants": [("seller_id", _S), ("seller_zip_code_prefix", _L), ("seller_city", _S), ("seller_state", _S)],
    "catalog_products": [("product_id", _S), ("product_category_name", _S), ("product_name_lenght", _I),
                         ("product_description_lenght", _I), ("product_photos_qty", _I),
                         ("product_weight_g", _D), ("product_length_cm", _D), ("product_height_cm", _D),
                         ("product_width_cm", _D)],
    "warehouse_sites": [("warehouse_id", _S), ("city", _S), ("latitude", _D), ("longitude", _D),
                        ("capacity_units", _L), ("operating_cost_per_unit", _D), ("network", _S)],
    "supplier_master": [("supplier_id", _S), ("supplier_name", _S), ("lead_time_days", _D),
                        ("lead_time_std_days", _D), ("reliability", _D), ("capacity_units", _L),
                        ("unit_cost", _D), ("moq", _L)],
    "order_headers": [("order_id", _S), ("customer_id", _S), ("order_status", _S),
                      ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
                      ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
                      ("order_estimated_delivery_date", _TS)],
    "order_lines": [("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
                    ("shipping_limit_date", _TS), ("price", _D), ("freight_value", _D)],
    "supplier_links": [("supplier_id", _S), ("product_id", _S)],
    "po_lines": [("po_id", _S), ("supplier_id", _S), ("product_id", _S), ("quantity", _L), ("unit_cost", _D),
                 ("status", _S), ("created_at", _TS)],
    "stock_snapshots": [("snapshot_date", _DT), ("warehouse_id", _S), ("product_id", _S), ("on_hand", _L),
                        ("reserved", _L)],
    "goods_receipts": [("receipt_id", _L), ("po_id", _S), ("supplier_id", _S), ("product_id", _S), ("warehouse_id", _S),
                       ("received_at", _TS), ("received_units", _L), ("damaged_units", _L), ("inspected", T.BooleanType()),
                       ("expiry_date", _DT)],
    "supply_events": [("event_id", _S), ("event_type", _S), ("occurred_at", _TS), ("entity_id", _S),
                      ("payload", _MAP)],
}

# The twelve raw tables that every installation has; goods receipts are optional.
RAW_TABLES: tuple[str, ...] = tuple(t for t in RAW_COLUMNS if t != "goods_receipts")

# The eleven tables loaded as core tables (the event log is streamed instead).
CORE_TABLES: tuple[str, ...] = tuple(t for t in RAW_TABLES if t != "supply_events")


def schema_of(name: str) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS[name]])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared names and types, bad values as null."""
    present = {f.name: f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name].dataType == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (a plain Parquet scan plus casts)."""
    df = spark.read.parquet(table_path(data_dir, name))
    if name in RAW_COLUMNS:
        return conform(df, schema_of(name))
    return df


def read_any(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read any Parquet table of the folder as it is, zone-less timestamps as UTC timestamps."""
    df = spark.read.parquet(table_path(data_dir, name))
    cols = [F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, T.TimestampNTZType)
            else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


class SupplyTables:
    """The raw tables of one data folder, read lazily with declared schemas.

    ``orders()`` and ``lines()`` drop exact copies by their keys: two order rows
    with the same order_id (or line rows with the same order_id and
    order_item_id) are copies, so a keyed de-duplication equals a whole-row
    one, shuffles only the key and leaves the data hash-partitioned by
    order_id for the join that usually follows.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def orders(self) -> DataFrame:
        return self.raw("order_headers").dropDuplicates(["order_id"])

    def lines(self) -> DataFrame:
        # hash-partition by order_id alone: the keyed de-duplication then needs no
        # second exchange, and neither do per-order aggregates or the join to orders
        return (self.raw("order_lines").repartition("order_id")
                .dropDuplicates(["order_id", "order_item_id"]))

    def events(self) -> DataFrame:
        return self.raw("supply_events")
