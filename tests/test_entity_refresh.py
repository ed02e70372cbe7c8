"""The entity refresh on small landing folders made up for the test."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from goldleaf.plans.entity_refresh import refresh_entities
from goldleaf.sources.lakehouse import Lakehouse
from goldleaf.sources.landing import read_extract
from tests.conftest import data_dir

DAY = datetime(2024, 5, 2, 10, 30)
ROWS = {
    "raw_customer": [(1, "Ann", "Lee", "ann@example.org", None, None, DAY)],
    "raw_product": [(7, "Bell", "be-7", None, Decimal(1), Decimal(2), None, None, 5, DAY)],
    "raw_category": [(4, None, "Parts"), (5, 4, "Bells")],
    "raw_order_header": [(100, DAY, DAY, None, 1, 1, Decimal(4), Decimal(1), Decimal(1), Decimal(6))],
    "raw_order_detail": [(100, 1, 2, 7, Decimal(2), Decimal(0), Decimal(4))],
}


def _land(spark, folder, **changed) -> str:
    for name, rows in (ROWS | changed).items():
        schema = read_extract(spark, data_dir("sf0.001"), name).schema
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    log = read_extract(spark, data_dir("sf0.001"), "check_log").schema
    spark.createDataFrame([], log).write.parquet(f"{folder}/check_log.parquet")
    return str(folder)


def test_clean_extracts_reach_gold_and_faulty_ones_leave_it_alone(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    outcome = refresh_entities(spark, _land(spark, tmp_path / "clean"), lake)
    assert len(outcome) == 9 and all(row[5] for row in outcome)
    assert [row[2:5] for row in outcome] == [(1, 0, 0)] * 9
    assert lake.read("gold", "sales_analytics").first().product_name == "Bell"

    late = DAY.replace(day=1)
    faulty = _land(spark, tmp_path / "faulty", raw_order_header=[
        (100, DAY, late, None, 9, 1, Decimal(4), Decimal(1), Decimal(1), Decimal(6)),
        (101, None, DAY, None, 1, 1, Decimal(4), Decimal(1), Decimal(1), Decimal(6))])
    outcome = {row[:2]: row[2:] for row in refresh_entities(spark, faulty, lake)}
    assert outcome["Bronze", "sales_order_header"] == (2, 0, 0, True)
    assert outcome["Silver", "sales_order"] == (1, 1, 2, False)
    assert outcome["Silver", "customer"] == (1, 0, 0, False)
    assert outcome["Gold", "sales_analytics"] == (None, 0, 0, False)
    assert lake.read("silver", "sales_order").first().status_code == 1
    assert lake.read("gold", "sales_analytics").count() == 1
    aside = lake.read("audit", "entity_quarantine").collect()
    assert [tuple(row) for row in aside] == [("sales_order", 101, "order_date")]
    rules = {r.check_name: r.violations for r in lake.read("audit", "refresh_log").where("run_id = 2").collect()
             if r.table_name == "sales_order"}
    assert rules["due_before_order"] == rules["status_code"] == 1 and rules["ship_before_order"] == 0
