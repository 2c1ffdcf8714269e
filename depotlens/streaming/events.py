"""Supply event stream: validation, quarantine, de-duplication, counters, hourly counts
and stock deltas, with restart-safe sinks.

Every sink writes one partition per micro-batch id and overwrites it when the
batch is replayed after a failure, so results are exactly once. Running
counters are the sum of per-batch partial counts; keyed tables (hourly counts,
stock deltas) keep, per key, the value of the latest batch that updated it.
Redelivered events are removed with streaming de-duplication on event_id
before anything is counted; no watermark is set, so late events are never
dropped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The event types a valid event may carry (exact, case-sensitive).
VALID_EVENT_TYPES = ("new_order", "inventory_update", "shipment_dispatch", "shipment_delay", "supplier_delay",
                     "warehouse_capacity_change", "stockout_warning")
# Event types that raise an alert.
ALERT_EVENT_TYPES = ("shipment_delay", "supplier_delay", "stockout_warning")
EVENT_FILE = "supply_events.parquet"
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"


EVENT_FILE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()), T.StructField("event_type", T.StringType()),
    T.StructField("occurred_at", T.TimestampNTZType()), T.StructField("entity_id", T.StringType()),
    T.StructField("payload", T.MapType(T.StringType(), T.StringType()))])


def event_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                 file_glob: str = EVENT_FILE) -> DataFrame:
    """The event files of ``data_dir`` matching ``file_glob`` as a stream with the declared event schema.

    Files are read with the schema they are written in (zone-less
    timestamps) and cast to the declared types, UTC timestamps included.
    """
    reader = spark.readStream.schema(EVENT_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # a pattern in the path finds the table both as one file and as a folder of part files
    raw = reader.parquet(f"{data_dir}/{{{file_glob}}}")
    return raw.select(F.col("event_id").cast("string"), F.col("event_type").cast("string"),
                      F.col("occurred_at").cast("timestamp"), F.col("entity_id").cast("string"),
                      F.col("payload").cast(T.MapType(T.StringType(), T.StringType())))


def rejection_reason() -> Column:
    """Why an event is rejected; null for a valid event."""
    return (F.when(F.col("event_id").isNull(), "missing event_id")
            .when(F.col("event_type").isNull(), "missing event_type")
            .when(~F.col("event_type").isin(*VALID_EVENT_TYPES), "unknown event_type"))


def valid_events(events: DataFrame) -> DataFrame:
    return events.where(rejection_reason().isNull())


def distinct_valid_events(events: DataFrame) -> DataFrame:
    """Valid events, one per event_id (streaming state keyed by event_id)."""
    return valid_events(events).dropDuplicates(["event_id"])


def batch_counters(batch: DataFrame) -> DataFrame:
    """Counters of one batch of distinct valid events."""
    t = F.col("event_type")
    return batch.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(t.isin(*ALERT_EVENT_TYPES)).alias("alerts"),
        F.count_if(t == "inventory_update").alias("inventory_updates"),
        F.count_if(t == "shipment_delay").alias("shipment_delays"),
        F.max("occurred_at").alias("last_event_at"))


def _write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/batch_id={epoch}")


def run_intake(spark: SparkSession, data_dir: str, root: str) -> None:
    """Run the intake until the available events are consumed (restartable from its checkpoints).

    Writes ``rejected`` (with reason), ``events`` (distinct valid events) and
    ``counters`` (per-batch partial counters) under ``root``.
    """
    events = event_stream(spark, data_dir)

    def quarantine(batch: DataFrame, epoch: int) -> None:
        rejects = batch.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
        _write_epoch(rejects, f"{root}/rejected", epoch)

    def accept(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        _write_epoch(batch, f"{root}/events", epoch)
        _write_epoch(batch_counters(batch), f"{root}/counters", epoch)
        batch.unpersist()

    q1 = (events.writeStream.foreachBatch(quarantine).trigger(availableNow=True)
          .option("checkpointLocation", f"{root}/_checkpoints/rejected").start())
    q2 = (distinct_valid_events(events).writeStream.foreachBatch(accept).trigger(availableNow=True)
          .option("checkpointLocation", f"{root}/_checkpoints/events").start())
    q1.awaitTermination()
    q2.awaitTermination()


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def accepted_events(spark: SparkSession, root: str) -> DataFrame:
    """All distinct valid events that the intake has written under ``root``."""
    return _read_or_empty(spark, f"{root}/events", "event_id string, event_type string, occurred_at timestamp, "
                          "entity_id string, payload map<string,string>, batch_id int")


def stream_summary(spark: SparkSession, root: str) -> DataFrame:
    """Final counters: sum of batch partials plus the rejected rows."""
    counters = _read_or_empty(spark, f"{root}/counters", "processed bigint, alerts bigint, inventory_updates bigint, "
                              "shipment_delays bigint, last_event_at timestamp, batch_id int")
    rejected = _read_or_empty(spark, f"{root}/rejected", "event_id string, batch_id int")
    totals = counters.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                            for c in ("processed", "alerts", "inventory_updates", "shipment_delays")],
                          F.max("last_event_at").alias("last_event_at"))
    return totals.crossJoin(rejected.agg(F.count(F.lit(1)).alias("rejected"))).select(
        "processed", "alerts", "inventory_updates", "shipment_delays", "rejected", "last_event_at")


def run_keyed_counts(spark: SparkSession, data_dir: str, root: str, name: str, keyed: DataFrame) -> None:
    """Run a streaming aggregation in update mode; each batch's updated keys go to its own partition."""
    def upsert(batch: DataFrame, epoch: int) -> None:
        _write_epoch(batch, f"{root}/{name}", epoch)

    q = (keyed.writeStream.outputMode("update").foreachBatch(upsert).trigger(availableNow=True)
         .option("checkpointLocation", f"{root}/_checkpoints/{name}").start())
    q.awaitTermination()


def latest_per_key(spark: SparkSession, path: str, keys: list[str], values: list[str], schema: str) -> DataFrame:
    """Per key, the values written by the latest batch that updated it."""
    df = _read_or_empty(spark, path, schema)
    latest = F.max_by(F.struct(*values), "batch_id").alias("__v")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def hourly_counts(events: DataFrame) -> DataFrame:
    """Distinct valid events with a time, counted per type and hour of occurrence (no watermark)."""
    dated = distinct_valid_events(events).where(F.col("occurred_at").isNotNull())
    return dated.groupBy("event_type", F.window("occurred_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("events")).select(
        "event_type", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events")


def update_quantity() -> Column:
    """The quantity of an inventory update; null unless it is an integer."""
    text = F.col("payload")["quantity"]
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("bigint"))


def inventory_deltas(events: DataFrame) -> DataFrame:
    """Net stock change of inventory-update events per (warehouse, product)."""
    p = F.col("payload")
    upd = (distinct_valid_events(events).where(F.col("event_type") == "inventory_update")
           .select(p["warehouse_id"].alias("warehouse_id"), F.trim("entity_id").alias("product_id"),
                   update_quantity().alias("quantity"), "occurred_at")
           .where(F.col("warehouse_id").isNotNull() & F.col("product_id").isNotNull()
                  & F.col("quantity").isNotNull()))
    return upd.groupBy("warehouse_id", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("net_quantity"), F.count(F.lit(1)).alias("events"),
        F.max("occurred_at").alias("last_update_at"))


def warning_responses(events: DataFrame) -> DataFrame:
    """Per stockout warning, the first restock of the same warehouse and product at or after it.

    ``events`` are distinct valid events. Each day of a warehouse and product is
    searched by itself, then the first restocks of its later days, so a product
    with very many events is spread over tasks. Warnings still waiting have nulls.
    """
    kind = F.col("event_type")
    restock = (kind == "inventory_update") & (update_quantity() > 0)
    key = ["warehouse_id", "product_id"]
    rows = events.where((kind == "stockout_warning") | restock).select(
        "event_id", F.trim(F.col("payload")["warehouse_id"]).alias("warehouse_id"), F.trim("entity_id").alias("product_id"),
        "occurred_at", F.to_date("occurred_at").alias("day"), (kind == "stockout_warning").alias("warning"),
        F.when(restock, F.col("occurred_at")).alias("restock")).na.drop(subset=[*key, "occurred_at"])
    newer = Window.partitionBy(*key).orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*key, "day").agg(F.min("restock").alias("first")).select(
        *key, "day", F.min("first").over(newer).alias("later"))
    from_now = Window.partitionBy(*key, "day").orderBy(F.col("occurred_at").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    answered = rows.withColumn("same_day", F.min("restock").over(from_now)).where("warning").join(days, [*key, "day"])
    restocked = F.coalesce("same_day", "later")
    hours = (F.unix_micros(restocked) - F.unix_micros("occurred_at")) / 3.6e9
    return answered.select("event_id", *key, F.col("occurred_at").alias("warned_at"), restocked.alias("restocked_at"),
                           hours.alias("hours_to_restock"))


def event_feed(events: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` newest distinct valid events (nulls last, ties by event_id desc) with the total."""
    distinct = valid_events(events).dropDuplicates(["event_id"])
    order = [F.col("occurred_at").desc_nulls_last(), F.col("event_id").desc()]
    head = distinct.orderBy(*order).limit(limit)
    total = distinct.agg(F.count(F.lit(1)).alias("total_events"))
    return (head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "event_id",
                        "event_type", "occurred_at", "entity_id", "payload")
            .crossJoin(total))
