"""The shift-limited snapshot keeps only facts inside the anchor's shift hours (rows made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillpace.config import PacingConfig
from tillpace.plans.shift import shift_snapshot

from conftest import d, make_tables, money, ts

CONFIG = PacingConfig(base_date=dt.date(2017, 1, 2))


def test_facts_outside_the_shift_are_left_out(spark):
    day = d("2017-03-08")
    items = [
        (1, 1, 1, day, ts("2017-03-08 10:30:00"), 9, "A", "x", Decimal("1.000"), money(5), False, False),
        (2, 1, 1, day, ts("2017-03-08 12:00:00"), 9, "A", "x", Decimal("1.000"), money(7), False, False),
        (3, 1, 1, day, ts("2017-03-08 18:10:00"), 9, "A", "x", Decimal("1.000"), money(11), False, False),
    ]
    tickets = [(1, 1, ts("2017-03-01 10:00:00"), money(1), False), (2, 1, ts("2017-03-01 12:00:00"), money(1), False),
               (3, 1, ts("2017-03-01 17:45:00"), money(1), False), (4, 1, ts("2017-03-01 19:00:00"), money(1), False)]
    anchors = [(1, ts("2017-03-08 14:00:00")), (1, ts("2017-03-08 18:30:00"))]
    t = make_tables(spark, sale_items=items, tickets=tickets, anchors=anchors)
    rows = {r.as_of.hour: r for r in shift_snapshot(t, CONFIG).collect()}
    lunch, evening = rows[14], rows[18]
    assert (lunch.shift_start, lunch.shift_end) == ("11:00", "17:00")
    assert (evening.shift_start, evening.shift_end) == ("17:30", "23:59")
    assert lunch.net_revenue == Decimal("7.0000") and lunch.drinks == 1
    assert evening.net_revenue == Decimal("11.0000")
    assert (lunch.before_max, lunch.after_max) == (1, 0)
    assert (evening.before_max, evening.after_max) == (1, 1)
