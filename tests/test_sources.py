"""Tables as single files or folders, renamed columns, and values that do not fit their type."""

from __future__ import annotations

import os

import pytest
from conftest import d, make_tables, money, ts
from pyspark.sql import functions as F

from tillpace import jobs
from tillpace.operators.measures import AnchorFrames
from tillpace.operators.profiles import partner_monthly_visits
from tillpace.operators.tabs import open_tabs, open_tabs_series
from tillpace.plans.series import snapshot_series
from tillpace.sources.ingest import ingest_table
from tillpace.sources.pos import POS_TABLES, read_pos_tables


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    """The smallest tables, each as a folder of several files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in POS_TABLES:
        spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet")).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", ["stream_occupancy", "stream_open_tabs", "stream_daily_totals", "stream_until_close"])
def test_streams_read_folders_like_files(spark, data_dir, folders, job):
    rows = [sorted(map(tuple, getattr(jobs, job)(spark, root).collect()), key=repr) for root in (os.path.join(data_dir, "sf0.001"), folders)]
    assert rows[0] and rows[0] == rows[1]


def test_stream_without_a_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.stream_occupancy(spark, str(tmp_path))


def test_series_counts_midnight_changes_once_and_rows_stamped_a_day_early(spark):
    day = "2017-02-10"
    t = make_tables(
        spark,
        anchors=[(1, ts(f"{day} 12:00:00"))],
        tab_events=[(1, 1, 7, ts(f"{day} 00:00:00"), "open")],
        tickets=[(1, 1, ts(f"{day} 11:40:00"), money(10), False)],
        sale_items=[(1, 1, 1, d(day), ts("2017-02-09 23:50:00"), 9, "a", "x", None, money(10), False, False)],
    )
    ticks = spark.createDataFrame([(1, ts(f"{day} 12:00:00"))], t.anchors.schema)
    assert open_tabs_series(t.tab_events, t.anchors).where("tick = timestamp_ntz'2017-02-10 12:00:00'").first().open_tabs == 1
    assert open_tabs(t.tab_events, ticks).first().open_tabs == 1
    series = snapshot_series(t).where("as_of = timestamp_ntz'2017-02-10 12:00:00'")
    assert series.collect() == AnchorFrames(t).kpi_snapshot().select(series.columns).collect()


def test_renamed_columns(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    for name in POS_TABLES:
        frame = spark.read.parquet(f"{source}/{name}.parquet")
        (frame.withColumnRenamed("opened_at", "when") if name == "tickets" else frame).write.parquet(f"{tmp_path}/{name}.parquet")
    found = read_pos_tables(spark, str(tmp_path), columns={"tickets": {"opened_at": "when"}}).tickets
    assert found.exceptAll(read_pos_tables(spark, source).tickets).count() == 0 and found.where("opened_at is not null").count()


def test_ingestion_quarantines_rounded_values_and_replaces_the_table(spark, tmp_path):
    rows = "ticket_id long, store_id long, opened_at timestamp_ntz, subtotal {}, cancelled boolean"
    good, odd = (1, 1, ts("2017-02-10 12:00:00"), 1.5, False), (2, 1, ts("2017-02-11 12:00:00"), 1.234567, False)
    for k, (kind, fix) in enumerate((("double", float), ("string", str))):
        source, target = f"{tmp_path}/in{k}", f"{tmp_path}/out{k}"
        for lines, expected in (([good, odd, (*odd[:3], 2.25, False)], (3, 1, 2)), ([good], (1, 0, 1))):
            frame = spark.createDataFrame([(*r[:3], fix(r[3]), r[4]) for r in lines], rows.format(kind))
            frame.write.mode("overwrite").parquet(source)
            assert tuple(ingest_table(spark, source, target, "tickets").first())[1:] == expected


def test_partner_visits_against_other_stores(spark):
    def discount(i, store, day, name, amount=5, cancelled=False):
        return (i, store, i, d(day), ts(f"{day} 12:00:00"), name, money(amount), cancelled)

    t = make_tables(
        spark,
        discounts=[discount(1, 1, "2017-01-05", " partner tv "), discount(2, 1, "2017-01-06", "PARTNER X"), discount(3, 2, "2017-01-06", "PARTNÉR TV"),
                   discount(4, 1, "2017-02-01", "PARTNER TV", cancelled=None), discount(5, 2, "2017-01-07", None), discount(6, 2, "2017-01-07", "PARTNER", 0)],
        operations=[(9, 3, "live", d("2017-01-31"), "sale", False)],
    )
    found = {(r.store_id, str(r.month)): tuple(r)[2:] for r in partner_monthly_visits(t.discounts, t.operations).collect()}
    assert found == {
        (1, "2017-01-01"): (2, 2, 0.0, 2.0), (2, "2017-01-01"): (0, 2, 1.0, -1.0), (3, "2017-01-01"): (0, 2, 1.0, -1.0),
        (1, "2017-02-01"): (0, 0, None, None),
    }


def test_days_without_discounts_can_be_kept(spark, data_dir):
    frames = AnchorFrames(read_pos_tables(spark, os.path.join(data_dir, "sf0.001")))
    inner, left = frames.daily_net_revenue(), frames.daily_net_revenue("left")
    assert inner.exceptAll(left).count() == 0
    assert left.exceptAll(inner).where(F.col("discounts") != 0).count() == 0
