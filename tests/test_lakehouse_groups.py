"""Tables published together appear together or not at all, and versions that nothing uses
any more are listed without being touched."""

from __future__ import annotations

import pytest

from goldleaf.sources.lakehouse import Lakehouse


def _stage(lake: Lakehouse, value: int) -> dict[tuple[str, str], str]:
    rows = lake.spark.createDataFrame([(value,)] * value, "x int")
    return {("silver", name): lake.stage(rows, "silver", name) for name in ("left_part", "right_part")}


def _values(lake: Lakehouse) -> list[int]:
    return [lake.read("silver", name).first().x for name in ("left_part", "right_part")]


def _forget(lake: Lakehouse) -> None:
    """What a new session finds: storage without catalog entries."""
    for name in ("left_part", "right_part"):
        lake.retire_table("silver", name)


def test_a_group_survives_the_session_catalog(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    lake.publish_group(_stage(lake, 1))
    lake.publish_group(_stage(lake, 2))
    assert _values(lake) == [2, 2]
    _forget(lake)
    assert lake.exists("silver", "left_part") and lake.exists("silver", "right_part")
    assert _values(lake) == [2, 2]


@pytest.mark.parametrize("stop_at", ["second table", "manifest"])
def test_a_stop_within_a_group_leaves_every_old_version(spark, tmp_path, monkeypatch, stop_at):
    lake = Lakehouse(spark, str(tmp_path))
    lake.publish_group(_stage(lake, 1))
    point = lake._point

    def stops(layer, name, path, schema=None):
        if name == "right_part" and path == staged["silver", "right_part"]:
            raise RuntimeError("stopped for the test")
        point(layer, name, path, schema)

    staged = _stage(lake, 2)
    if stop_at == "manifest":
        monkeypatch.setattr(lake, "_write_manifest", lambda *a: stops("silver", "right_part", staged["silver", "right_part"]))
    else:
        monkeypatch.setattr(lake, "_point", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        lake.publish_group(staged)
    assert _values(lake) == [1, 1]
    _forget(lake)
    assert lake.exists("silver", "left_part") and lake.exists("silver", "right_part")
    assert _values(lake) == [1, 1]


def test_unused_versions_lists_replaced_and_unfinished_ones_only(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    lake.publish_group(_stage(lake, 1))
    lake.publish_group(_stage(lake, 2))
    lake.stage(spark.range(7), "silver", "left_part")
    keyed = spark.range(40).withColumnRenamed("id", "k")
    lake.upsert(keyed, "silver", "bucketed", "k", lambda current, new: new, buckets=4)
    lake.upsert(keyed.where("k = 1"), "silver", "bucketed", "k", lambda current, new: new, buckets=4)
    listed = lake.unused_versions()
    found = {(r.table_name, r.reason, r.row_count) for r in listed.collect()}
    assert found == {("left_part", "replaced", 1), ("right_part", "replaced", 1), ("left_part", "unfinished", 7)}
    assert all(r.bytes > 0 for r in listed.collect())
    assert sorted(lake.unused_versions().collect()) == sorted(listed.collect())
    assert _values(lake) == [2, 2]


def test_unused_versions_take_paths_apart_once_a_file(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    lake.stage(spark.range(7), "silver", "left_part")
    plan = lake.unused_versions()._jdf.queryExecution().optimizedPlan().toString()
    per_row = plan[plan.rindex("Aggregate ["):].partition("\n")[2]
    assert "file_path" in per_row and "regexp_extract" not in per_row
