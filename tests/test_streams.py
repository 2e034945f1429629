"""Each stream, fed in several files over two runs from one checkpoint, ends equal to its batch twin."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tillpace.operators.measures import AnchorFrames
from tillpace.operators.profiles import store_day_close
from tillpace.operators.tabs import open_tabs
from tillpace.operators.trends import trend_vs_previous
from tillpace.session import ship_package
from tillpace.sources.ingest import ingest_pos_tables
from tillpace.streaming.ingest import stream_ingest_pos_tables

PARTS = 4


def land(table, folder: str, parts: range, shuffle: bool = False) -> None:
    """Write rows of ``table`` as numbered files; part i holds every PARTS-th slice."""
    os.makedirs(folder, exist_ok=True)
    if shuffle:
        table = table.take(sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows))
    size = -(-table.num_rows // PARTS)
    for i in parts:
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_ingest_stream_matches_batch(spark, small, tmp_path):
    names = ("tickets", "tab_events")
    src = str(tmp_path / "src")
    for half in (range(0, PARTS // 2), range(PARTS // 2, PARTS)):
        for name in names:
            land(pq.read_table(os.path.join(small, f"{name}.parquet")), os.path.join(src, f"{name}.parquet"), half)
        streamed = stream_ingest_pos_tables(spark, src, str(tmp_path / "tables"), str(tmp_path / "cp"), names)
    batch = ingest_pos_tables(spark, src, str(tmp_path / "batch"), names)
    assert rows(streamed) == rows(batch)
    for name in names:
        a = spark.read.parquet(str(tmp_path / "tables" / name))
        b = spark.read.parquet(str(tmp_path / "batch" / name))
        assert rows(a.select(*b.columns)) == rows(b)


def plain_alerts(t, threshold):
    """Alerts from the covers and the pace of an anchor at every tick."""
    spans = t.tickets.groupBy("store_id").agg(F.explode(F.sequence(F.to_date(F.min("opened_at")), F.to_date(F.max("opened_at")))).alias("day"))
    minutes = spans.withColumn("minute", F.explode(F.sequence(F.lit(691), F.lit(1139))))
    ticks = minutes.select("store_id", (F.to_timestamp_ntz("day") + F.make_dt_interval(mins=F.col("minute"))).alias("as_of"))
    last, out = {}, []
    for r in sorted(AnchorFrames(t.replace(anchors=ticks)).cover_projection().collect(), key=lambda r: (r.store_id, r.as_of)):
        behind = r.covers_vs_avg <= -threshold
        if behind and not last.get((r.store_id, r.as_of.date())):
            out.append((r.store_id, r.as_of, r.covers, r.covers_vs_avg))
        last[r.store_id, r.as_of.date()] = behind
    return out
