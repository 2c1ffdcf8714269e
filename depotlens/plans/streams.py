"""Streaming jobs over the supply event log, run until the available events are consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotlens.session import checkpoint_dir, stream_path
from depotlens.sources.tables import SupplyTables
from depotlens.streaming import events as ev


def _root(spark: SparkSession, data_dir: str) -> str:
    checkpoint_dir(spark)
    return stream_path(spark, data_dir, "event_stream")


def supply_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the event stream (resuming from its checkpoint) and return the final counters."""
    root = _root(spark, data_dir)
    ev.run_intake(spark, data_dir, root)
    return ev.stream_summary(spark, root)


def event_type_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming counts of valid distinct events per type and hour of occurrence."""
    root = _root(spark, data_dir)
    ev.run_keyed_counts(spark, data_dir, root, "hourly_counts", ev.hourly_counts(ev.event_stream(spark, data_dir)))
    return ev.latest_per_key(spark, f"{root}/hourly_counts", ["event_type", "window_start"],
                             ["window_end", "events"],
                             "event_type string, window_start timestamp, window_end timestamp, events bigint, "
                             "batch_id int")


def stream_inventory_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming net stock change per warehouse and product from inventory-update events."""
    root = _root(spark, data_dir)
    ev.run_keyed_counts(spark, data_dir, root, "inventory_deltas",
                        ev.inventory_deltas(ev.event_stream(spark, data_dir)))
    return ev.latest_per_key(spark, f"{root}/inventory_deltas", ["warehouse_id", "product_id"],
                             ["net_quantity", "events", "last_update_at"],
                             "warehouse_id string, product_id string, net_quantity bigint, events bigint, "
                             "last_update_at timestamp, batch_id int")


def stockout_warning_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each stockout warning of the stream was answered by a restock, and which warnings still wait.

    The intake resumes from its checkpoint; late restocks still count, as all accepted events are matched.
    """
    root = _root(spark, data_dir)
    ev.run_intake(spark, data_dir, root)
    return ev.warning_responses(ev.accepted_events(spark, root))


def event_feed(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """The newest valid distinct events with the total number of such events."""
    return ev.event_feed(SupplyTables(spark, data_dir).events(), limit)
