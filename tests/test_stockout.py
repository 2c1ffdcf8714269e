import datetime as dt

import pytest

from depotlens.operators import stockout as ops
from depotlens.plans import stockout_sql as sql


def test_choose_cutoff_moves_until_both_classes():
    d = [dt.date(2024, 1, i) for i in range(1, 9)]
    counts = [(x, 5, 0) for x in d[:6]] + [(d[6], 3, 2), (d[7], 3, 2)]
    # 75% of 8 dates is index 6; train holds no positive until index 7
    assert ops.choose_cutoff(counts) == d[7]
    assert ops.choose_cutoff([(x, 2, 2) for x in d]) == d[6]


def test_label_and_cover(spark):
    stock = spark.createDataFrame(
        [(dt.date(2024, 3, 1), " W1", "p1 ", 5, 0), (dt.date(2024, 3, 1), "W1", "p1", 1, 9),
         (dt.date(2024, 3, 1), "W2", "p2", 100, None)],
        "snapshot_date date, warehouse_id string, product_id string, on_hand bigint, reserved bigint")
    demand = spark.createDataFrame(
        [(dt.date(2024, 2, 20), "p1", 30), (dt.date(2024, 3, 2), "p1", 10), (dt.date(2024, 3, 3), "p2", 50)],
        "date date, product_id string, demand bigint")
    attrs = spark.createDataFrame([("p1", 3.0, 0.9), ("p2", 3.0, 0.9)],
                                  "product_id string, lead_time_days double, supplier_reliability double")
    rows = {r.product_id: r for r in ops.stockout_dataset(stock, demand, attrs).collect()}
    p1 = rows["p1"]  # keys summed: on_hand 6, reserved min(0,5)+min(9,1) = 1
    assert (p1.on_hand, p1.reserved, p1.demand_30d) == (6.0, 1.0, 30.0)
    assert p1.days_of_cover == pytest.approx(5.0)
    assert p1.stockout == 1  # future 10 in 7 days, available 5 < 11
    assert rows["p2"].stockout == 0  # future 50, available 100 >= 55
