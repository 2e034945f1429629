"""Occupancy samples: service hours, the closing latch, one reading per minute, the grid and the log."""

from __future__ import annotations

import datetime as dt
from tillpace.sources.sinks import write_occupancy_log

from conftest import make_tables, ts


def samples(spark, rows):
    return make_tables(spark, occupancy_samples=rows).occupancy_samples


def test_log_upsert_and_rerun(spark, tmp_path):
    path = str(tmp_path / "log")
    first = samples(spark, [(1, ts("2017-03-10 12:44:10"), 50), (1, ts("2017-03-10 13:00:00"), 4)])
    write_occupancy_log(first, path)
    later = samples(spark, [(1, ts("2017-03-10 12:44:59"), 56), (1, ts("2017-03-10 17:05:00"), 0),
                            (1, ts("2017-03-10 17:06:00"), 3)])
    write_occupancy_log(later, path)
    again = write_occupancy_log(later, path)
    cells = sorted((r.minute, r.open_tabs) for r in again.collect())
    assert cells == [("12:44", 56), ("13:00", 4), ("17:05", 0)]
