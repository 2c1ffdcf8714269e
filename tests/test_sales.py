import pytest

from depotlens.operators import sales as ops
from depotlens.plans import sales as jobs
from tests.oracle import assert_matches, duck

CASES = [
    (jobs.sales_metrics, ops.SALES_METRICS_SQL),
    (jobs.daily_sales, ops.DAILY_SALES_SQL),
    (jobs.customer_metrics, ops.CUSTOMER_METRICS_SQL),
    (jobs.seller_metrics, ops.SELLER_METRICS_SQL),
    (jobs.delivery_metrics, ops.DELIVERY_METRICS_SQL),
    (jobs.daily_product_demand, ops.DAILY_PRODUCT_DEMAND_SQL),
    (jobs.product_demand_history, ops.PRODUCT_DEMAND_HISTORY_SQL),
    (jobs.recent_product_demand, ops.RECENT_PRODUCT_DEMAND_SQL),
    (jobs.horizon_demand_estimate, ops.HORIZON_DEMAND_ESTIMATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, any_dir, job, sql):
    assert_matches(job(spark, any_dir), duck(any_dir), sql)


def test_small_orders(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", "2024-01-01 10:00:00", "delivered"), ("o2", "c1", "2024-01-03 09:00:00", "shipped"),
         ("o3", None, "2024-01-03 11:00:00", "created")],
        "order_id string, customer_id string, ts string, order_status string",
    ).selectExpr("order_id", "customer_id", "cast(ts as timestamp) as order_purchase_timestamp", "order_status")
    lines = spark.createDataFrame(
        [("o1", 1, "p1", "s1", 100.0, 5.0), ("o2", 1, "p1", "s1", 200.0, None), ("o9", 1, "p2", "s2", 7.0, 1.0)],
        "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double",
    )
    row = ops.sales_metrics(orders, lines).collect()[0]
    assert (row.revenue, row.orders, row.average_order_value) == (300.0, 3, 100.0)
    cust = {r.customer_id: r for r in ops.customer_metrics(orders, lines).collect()}
    assert cust["c1"].orders == 2 and cust["c1"].lifetime_days == 1 and cust["c1"].repeat_customer
    assert None not in cust
    demand = ops.daily_product_demand(orders, lines).collect()
    assert sorted((str(r.date), r.product_id, r.demand) for r in demand) == [
        ("2024-01-01", "p1", 1), ("2024-01-03", "p1", 1)]


def test_shipment_timeline(spark, any_dir):
    got = {r.order_id: r for r in jobs.shipment_timeline(spark, any_dir).collect()}
    want = duck(any_dir).sql(ops.SHIPMENT_TIMELINE_SQL).fetchall()
    assert len(got) == len(want)
    for order_id, status, count, events in want:
        row = got[order_id]
        assert (row.order_status, row.event_count) == (status, count)
        assert [e.event_id for e in row.events] == [e["event_id"] for e in events]
        assert [e.occurred_at for e in row.events] == [e["occurred_at"] for e in events]
