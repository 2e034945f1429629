"""The minute series equals the snapshot evaluated at the same ticks, and the plans stay JVM-side."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import d, make_tables, money, ts
from tillpace.operators.measures import KPI_COLUMNS, AnchorFrames
from tillpace.plans import series
from tillpace.plans.series import SeriesFrames, snapshot_series
from tillpace.sources.pos import read_pos_tables


def test_series_equals_snapshot_at_ticks(spark, data_dir):
    t = read_pos_tables(spark, os.path.join(data_dir, "sf0.001"))
    series = snapshot_series(t).cache()
    assert series.columns == KPI_COLUMNS
    pairs = t.anchors.select("store_id", F.to_date("as_of").alias("d")).distinct().count()
    assert series.count() == 449 * pairs
    ticks = series.select("store_id", "as_of").where(
        F.minute("as_of").isin(0, 31) | (F.date_format("as_of", "HH:mm") == "18:59")
    )
    direct = AnchorFrames(t.replace(anchors=ticks)).kpi_snapshot()
    got = sorted(map(tuple, series.join(ticks, ["store_id", "as_of"]).select(*KPI_COLUMNS).collect()))
    want = sorted(map(tuple, direct.collect()))
    assert got == want
    series.unpersist()


def test_flagship_plan_has_no_python_or_cartesian(spark, data_dir):
    t = read_pos_tables(spark, os.path.join(data_dir, "sf0.001"))
    plan = AnchorFrames(t).kpi_snapshot()._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    scanned = [line for line in plan.splitlines() if "Scan parquet" in line]
    assert scanned and all("ReadSchema" in line or "Scan parquet" in line for line in scanned)


def test_filters_reach_the_scan(spark, data_dir):
    t = read_pos_tables(spark, os.path.join(data_dir, "sf0.001"))
    plan = t.sale_items.where("cancelled = false").select("store_id", "amount")._jdf.queryExecution()
    text = plan.executedPlan().toString()
    pushed = text.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "IsNotNull(cancelled)" in pushed and "EqualTo(cancelled," in pushed
    assert "ReadSchema: struct<store_id:bigint,amount:decimal(19,4),cancelled:boolean>" in text


def test_series_deals_more_rows_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(series, "TASK_ROWS", 50)
    at = [ts(f"2017-03-{day:02} 12:{minute:02}:00") for day in range(1, 8) for minute in range(60)]
    t = make_tables(spark, tickets=[(i, 7, when, money(10), False) for i, when in enumerate(at)], anchors=[(7, ts("2017-03-07 13:00:00"))])
    frames = SeriesFrames(t)
    assert frames.stacked.rdd.getNumPartitions() == -(-len(at) // 50)
    ticks = frames.keys
    assert ticks.count() == 449 and ticks.rdd.getNumPartitions() == 9


def test_history_ends_before_the_last_asked_day(spark):
    tickets = [(i, store, ts(f"2017-03-{day:02} 12:00:00"), money(10), False) for i, (store, day) in enumerate((s, k) for s in (7, 8) for k in range(1, 8))]
    t = make_tables(spark, tickets=tickets, anchors=[(7, ts("2017-03-03 13:00:00")), (7, ts("2017-03-05 13:00:00")), (8, ts("2017-03-02 13:00:00"))])
    found = sorted((r.store_id, r.day) for r in SeriesFrames(t).history_days.collect())
    assert found == [*[(7, d(f"2017-03-0{k}")) for k in range(1, 5)], (8, d("2017-03-01"))]
