"""Ingestion with quarantine, published reports, rendering, the minute rollup and the learned forecasts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillpace.config import DEFAULT_CONFIG
from tillpace.operators.measures import AnchorFrames
from tillpace.operators.reports import DOWN, UP, render_reports, split_template
from tillpace.plans.hourly import hourly_covers_forecast, remaining_slots
from tillpace.sources.ingest import ingest_pos_tables
from tillpace.sources.pos import read_pos_tables
from tillpace.sources.schemas import SCHEMAS
from tillpace.sources.sinks import publish_latest, published_documents

from conftest import kg, money, ts


def test_ingest_quarantines_and_reruns(spark, tmp_path):
    src = tmp_path / "src"
    # Made-up raw rows; the second and third break the never-NULL promise on purpose.
    tickets = [(1, 7, ts("2017-03-08 12:00:00"), money(10), False),
               (2, 7, None, money(5), False),
               (3, None, ts("2017-03-08 12:10:00"), None, False),
               (1, 7, ts("2017-03-08 12:00:00"), money(10), False)]
    spark.createDataFrame(tickets, SCHEMAS["tickets"]).coalesce(1).write.parquet(str(src / "tickets.parquet"))
    target = str(tmp_path / "out")
    for _ in range(2):
        counts = ingest_pos_tables(spark, str(src), target, ("tickets",)).collect()
    assert [(r.rows_read, r.rows_quarantined, r.rows_written) for r in counts] == [(4, 2, 2)]
    reasons = sorted(r.quarantine_reason for r in spark.read.parquet(f"{target}/_quarantine/tickets").collect())
    assert reasons == ["opened_at is null", "store_id is null"]
    written = spark.read.parquet(f"{target}/tickets")
    assert written.count() == 2 and "day" in written.columns


def test_publish_replaces_only_published_stores(spark, tmp_path):
    path = str(tmp_path / "pub")
    first = spark.createDataFrame(
        [(1, ts("2017-03-08 12:00:00"), "one-old"), (1, ts("2017-03-08 13:00:00"), "one-new"),
         (2, ts("2017-03-08 12:00:00"), "two")], "store_id long, as_of timestamp_ntz, report string")
    assert sorted((r.store_id, r.report) for r in publish_latest(first, path).collect()) == [(1, "one-new"), (2, "two")]
    second = spark.createDataFrame([(1, ts("2017-03-08 14:00:00"), "one-newer")],
                                   "store_id long, as_of timestamp_ntz, report string")
    publish_latest(second, path)
    docs = sorted((r.store_id, r.report.strip()) for r in published_documents(spark, path).collect())
    assert docs == [(1, "one-newer"), (2, "two")]


def test_render_formats_and_marks(spark):
    snaps = spark.createDataFrame(
        [(1, ts("2017-03-08 12:00:00"), money(1234.5), 3), (1, ts("2017-03-08 12:01:00"), money(1000), 3)],
        "store_id long, as_of timestamp_ntz, net_revenue decimal(19,4), covers bigint")
    assert split_template("a{{x}}b{{ y }}") == [("text", "a"), ("field", "x"), ("text", "b"), ("field", "y")]
    out = render_reports(snaps, "{{date}} {{net_revenue}} {{covers}}").orderBy("as_of").collect()
    assert [r.report for r in out] == ["08/03/2017 1234,50 3", "08/03/2017 1000,00 3"]
    with pytest.raises(ValueError):
        render_reports(snaps, "{{nothing_here}}")


def test_jobs_read_ingested_tables(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    target = str(tmp_path / "typed")
    ingest_pos_tables(spark, src, target)
    typed = read_pos_tables(spark, target, suffix=False)
    assert typed.tickets.columns == read_pos_tables(spark, src).tickets.columns
    got = sorted(map(tuple, AnchorFrames(typed).kpi_snapshot().collect()))
    want = sorted(map(tuple, AnchorFrames(read_pos_tables(spark, src)).kpi_snapshot().collect()))
    assert got == want


def test_hourly_forecast_adds_up_and_beats_last_week(spark, data_dir):
    t = read_pos_tables(spark, os.path.join(data_dir, "sf0.01"))
    rows = hourly_covers_forecast(t).collect()

    def slots(anchors):
        """Guests of each remaining hour, from the covers of anchors at the ends of the hours."""
        stops = remaining_slots(anchors, DEFAULT_CONFIG)
        asked = anchors.union(stops.select("store_id", "stop")).distinct()
        covers = {(r.store_id, r.as_of): r.covers for r in AnchorFrames(t.replace(anchors=asked)).covers().collect()}
        out, before = {}, {}
        for r in sorted(stops.collect(), key=lambda r: (r.store_id, r.as_of, r.hour)):
            key, now = (r.store_id, r.as_of), covers[r.store_id, r.stop]
            out[(*key, r.hour)], before[key] = now - before.get(key, covers[key]), now
        return out

    anchors = t.anchors.where("as_of >= '2017-03-01'").select("store_id", "as_of").distinct()
    assert {(r.store_id, r.as_of, r.hour): r.actual_covers for r in rows} == slots(anchors)
    week = dt.timedelta(days=7)
    last = slots(anchors.withColumn("as_of", F.col("as_of") - F.make_dt_interval(days=F.lit(7))))
    errors = [(abs(r.predicted_covers - r.actual_covers), abs(last[r.store_id, r.as_of - week, r.hour] - r.actual_covers)) for r in rows]
    assert errors and sum(e[0] for e in errors) <= sum(e[1] for e in errors)
    assert all(r.predicted_covers >= 0 for r in rows)


def test_trend_marks(spark):
    """Made-up snapshots whose headline numbers rise, stay and fall."""
    rows = [(1, ts(f"2017-03-0{k + 1} 12:00:00"), covers, kg("1.5"), kg(usual)) for k, (covers, usual) in enumerate([(5, 1), (5, "1.5"), (3, 2)])]
    schema = "store_id long, as_of timestamp_ntz, projected_covers long, food_kg decimal(15,3), food_kg_avg decimal(15,3)"
    out = render_reports(spark.createDataFrame(rows, schema), "{{trend_projected_covers}}|{{trend_food_kg}}").orderBy("as_of").collect()
    assert [r.report for r in out] == [
        f"5 {UP} (0)|1,500 {UP} (1,000)", "5  (5)|1,500  (1,500)", f"3 {DOWN} (5)|1,500 {DOWN} (2,000)",
    ]
