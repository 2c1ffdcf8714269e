import datetime as dt

import pytest

from depotlens.plans import streams as jobs
from depotlens.plans import streams_sql as sql
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("job,query", [
    (jobs.supply_event_stream, sql.SUPPLY_EVENT_STREAM_SQL),
    (jobs.event_type_hourly_counts, sql.EVENT_TYPE_HOURLY_COUNTS_SQL),
    (jobs.stream_inventory_deltas, sql.STREAM_INVENTORY_DELTAS_SQL),
    (jobs.stockout_warning_response, sql.STOCKOUT_WARNING_RESPONSE_SQL),
], ids=["supply_event_stream", "event_type_hourly_counts", "stream_inventory_deltas", "stockout_warning_response"])
def test_stream_final_state_and_restart(spark, any_dir, job, query):
    con = duck(any_dir)
    assert_matches(job(spark, any_dir), con, query)
    # a restart resumes from the checkpoint: nothing is lost or counted twice
    assert_matches(job(spark, any_dir), con, query)


def test_late_restock_answers_earlier_warnings(spark, tmp_path):
    """Events made up for the test: the restocks arrive one run after the warnings, one of them twice."""
    def arrive(rows):
        events = spark.createDataFrame([(i, t, dt.datetime(2024, 5, d, h), p, {"warehouse_id": w, "quantity": q}) for i, t, d, h, p, w, q in rows],
                                       "event_id string, event_type string, occurred_at timestamp_ntz, entity_id string, payload map<string,string>")
        events.coalesce(1).write.mode("append").parquet(f"{tmp_path}/supply_events.parquet")

    def answers():
        return {r.event_id: r.hours_to_restock for r in jobs.stockout_warning_response(spark, str(tmp_path)).collect()}

    warning, update = "stockout_warning", "inventory_update"
    arrive([("w1", warning, 1, 8, "p", "x", None), ("w2", warning, 1, 20, " p", "x ", None), ("w3", warning, 4, 0, "p", "x", None),
                     ("w4", warning, 1, 8, "p", "y", None), ("w5", warning, 1, 8, None, "y", None), ("u0", update, 1, 7, "p", "x", "5")])
    assert answers() == {"w1": None, "w2": None, "w3": None, "w4": None}
    arrive([("u1", update, 3, 20, "p", "x", "2"), ("u2", update, 1, 8, "p", "x", "-4"), ("u3", update, 1, 20, "p", "x", " 7 "),
                      ("u3", update, 1, 20, "p", "x", " 7 "), ("u4", update, 1, 9, "p", "y", "many")])
    assert answers() == {"w1": 12.0, "w2": 0.0, "w3": None, "w4": None}
    arrive([("u5", update, 9, 0, "p", "x", "1")])
    assert answers() == {"w1": 12.0, "w2": 0.0, "w3": 120.0, "w4": None}


def test_event_feed(spark, any_dir):
    cols = ["rank", "event_id", "event_type", "occurred_at", "entity_id", "total_events"]
    assert_matches(jobs.event_feed(spark, any_dir).select(*cols), duck(any_dir),
                   f"SELECT {', '.join(cols)} FROM ({sql.EVENT_FEED_SQL})")


def test_events_arriving_in_two_files(spark, sf_dir, tmp_path):
    """Counters after a second file arrives equal counters over both files at once."""
    import pyarrow.parquet as pq

    from depotlens.streaming import events as ev

    table = pq.read_table(f"{sf_dir}/supply_events.parquet")
    half = table.num_rows // 2
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    pq.write_table(table.slice(0, half), incoming / "part-1.parquet")
    root = str(tmp_path / "out")

    def run():
        stream = ev.event_stream(spark, str(incoming), file_glob="*.parquet")
        q = (ev.distinct_valid_events(stream).writeStream
             .foreachBatch(lambda b, e: ev._write_epoch(ev.batch_counters(b), f"{root}/counters", e))
             .trigger(availableNow=True).option("checkpointLocation", f"{root}/_ckpt").start())
        q.awaitTermination()
        return ev.stream_summary(spark, root).collect()[0]

    first = run()
    pq.write_table(table.slice(half), incoming / "part-2.parquet")
    second = run()
    con = duck(sf_dir)
    want = con.sql(sql.SUPPLY_EVENT_STREAM_SQL).fetchall()[0]
    assert second.processed == want[0] and second.alerts == want[1] and second.inventory_updates == want[2]
    assert first.processed < second.processed


def test_event_table_of_many_part_files(spark, sf_dir, tmp_path):
    spark.read.parquet(f"{sf_dir}/supply_events.parquet").repartition(4).write.parquet(f"{tmp_path}/supply_events.parquet")
    whole = jobs.supply_event_stream(spark, sf_dir).first()
    assert jobs.supply_event_stream(spark, str(tmp_path)).first() == whole and whole["processed"] > 0
