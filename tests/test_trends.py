"""Trend marks against the previous snapshot and against baselines."""

from __future__ import annotations

from decimal import Decimal

from tillpace.operators.trends import trend_vs_baseline, trend_vs_previous

from conftest import kg, ts


def test_previous_chain_runs_across_days(spark):
    values = [5, 5, 3, 4]
    rows = [(1, ts(f"2017-03-{10 + i} 12:00:00"), v) for i, v in enumerate(values)]
    snaps = spark.createDataFrame(rows, "store_id long, as_of timestamp_ntz, projected_covers long")
    out = trend_vs_previous(snaps, ("projected_covers",)).orderBy("as_of").collect()
    assert [r.direction for r in out] == ["up", "flat", "down", "up"]
    assert [r.previous for r in out] == [Decimal(0), Decimal(5), Decimal(5), Decimal(3)]


def test_baseline_marks(spark):
    snaps = spark.createDataFrame(
        [(1, ts("2017-03-10 12:00:00"), kg(2.5), kg(2.5), kg(0.3), kg(0.4))],
        "store_id long, as_of timestamp_ntz, food_kg decimal(15,3), food_kg_avg decimal(15,3), "
        "food_per_cover decimal(15,3), food_per_cover_avg decimal(15,3)",
    )
    got = {r.metric: r.direction for r in trend_vs_baseline(snaps).collect()}
    assert got == {"food_kg": "flat", "food_per_cover": "down"}
