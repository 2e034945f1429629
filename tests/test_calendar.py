"""Working-day calendar, cohorts and shifts on hand-made dates."""

from __future__ import annotations

import datetime as dt

from tillpace.config import PacingConfig
from tillpace.operators.calendar import assign_shift, classify_days, comparable_days

from conftest import d, make_tables, ts


def test_bridge_days(spark):
    # Thursday 2017-06-15, Tuesday 2017-02-28 and Wednesday 2017-11-15 are holidays.
    t = make_tables(spark, holidays=[(d("2017-06-15"), "a"), (d("2017-02-28"), "b"),
                                     (d("2017-11-15"), "c"), (d("2017-11-15"), "listed twice")])
    rows = {r.day: r for r in classify_days(t.holidays, dt.date(2017, 1, 1), dt.date(2017, 12, 31)).collect()}
    assert not rows[d("2017-06-16")].is_working_day      # Friday after a Thursday holiday
    assert not rows[d("2017-02-27")].is_working_day      # Monday before a Tuesday holiday
    assert rows[d("2017-11-14")].is_working_day and rows[d("2017-11-16")].is_working_day
    assert not rows[d("2017-11-15")].is_working_day
    assert rows[d("2017-06-16")].holiday_before and rows[d("2017-02-27")].holiday_after
    assert rows[d("2017-01-07")].weekday == 7 and rows[d("2017-01-08")].weekday == 1
    assert len(rows) == 365


def test_cohorts(spark):
    cfg = PacingConfig(base_date=dt.date(2017, 1, 2))
    anchors = [(1, ts("2017-01-11 12:00:00")),   # Wednesday: Sunday to Friday days
               (1, ts("2017-01-15 12:00:00")),   # Sunday: Saturdays only, itself excluded
               (1, ts("2017-01-14 12:00:00")),   # Saturday: Saturdays, itself included
               (1, ts("2017-01-02 12:00:00"))]   # on the base date: no history
    t = make_tables(spark, anchors=anchors, holidays=[(d("2017-01-10"), "x")])
    got = {}
    for r in comparable_days(t.anchors, t.holidays, cfg).collect():
        got.setdefault(r.as_of.date(), []).append(r.day)
    assert sorted(got[d("2017-01-11")]) == [d("2017-01-03"), d("2017-01-04"), d("2017-01-05"), d("2017-01-06"),
                                           d("2017-01-08"), d("2017-01-09"), d("2017-01-10"), d("2017-01-11")]
    assert sorted(got[d("2017-01-15")]) == [d("2017-01-07"), d("2017-01-14")]
    assert sorted(got[d("2017-01-14")]) == [d("2017-01-07"), d("2017-01-14")]
    assert d("2017-01-02") not in got


def test_holiday_anchor_compares_with_saturdays(spark):
    cfg = PacingConfig(base_date=dt.date(2017, 1, 2))
    t = make_tables(spark, anchors=[(1, ts("2017-01-10 12:00:00"))], holidays=[(d("2017-01-10"), "x")])
    days = sorted(r.day for r in comparable_days(t.anchors, t.holidays, cfg).collect())
    assert days == [d("2017-01-07")]


def test_shift_bounds(spark):
    t = make_tables(spark, anchors=[(1, ts("2017-01-10 17:45:00")), (1, ts("2017-01-10 18:00:00")),
                                    (1, ts("2017-01-10 18:00:01"))])
    got = {r.as_of.time().isoformat(): (r.shift_start, r.shift_end) for r in assign_shift(t.anchors).collect()}
    assert got == {"17:45:00": ("11:00", "17:00"), "18:00:00": ("11:00", "17:00"), "18:00:01": ("17:30", "23:59")}
