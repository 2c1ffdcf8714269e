"""Jobs over all columns, goods receipts, the stock archive and the live stock position."""

import datetime
import re

import pytest

from depotlens.plans import geo, receipts
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("module, name", [
    (receipts, "expiry_report"), (receipts, "damage_report"),
     (geo, "order_map_points")])
def test_jobs_match_sql(spark, any_dir, module, name):
    assert_matches(getattr(module, name)(spark, any_dir), duck(any_dir), getattr(module, f"{name.upper()}_SQL"))


STOCK = "snapshot_date date, warehouse_id string, product_id string, on_hand long, reserved long"


EVENTS = "event_id string, event_type string, occurred_at timestamp_ntz, entity_id string, payload map<string,string>"
