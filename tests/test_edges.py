"""Edge cases of the snapshot measures on hand-made stores (all rows made up for the test)."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tillpace.operators.checks import settled_checks
from tillpace.operators.measures import AnchorFrames
from tillpace.operators.tabs import open_tabs, stale_open_tabs, tab_sessions

from conftest import d, make_tables, money, ts

AS_OF = ts("2017-03-08 14:00:00")
DAY = d("2017-03-08")


def snapshot(t):
    rows = AnchorFrames(t).kpi_snapshot().collect()
    return {r.store_id: r.asDict() for r in rows}


def sale(op, store, origin, mode, party, closed=True, cancelled=False, op_type="sale"):
    closed_at = ts("2017-03-08 13:00:00") if closed else None
    return (op, store, origin, DAY, op_type, cancelled), (op, store, origin, mode, party, closed, closed_at)


def tables(spark, sales=(), payments=(), tabs=(), items=(), tickets=(), anchors=((1, AS_OF),)):
    ops = [s[0] for s in sales]
    sale_ops = [s[1] for s in sales]
    return make_tables(
        spark, operations=ops, sale_operations=sale_ops, payments=list(payments), tab_events=list(tabs),
        sale_items=list(items), tickets=list(tickets), anchors=list(anchors),
        sale_modes=[(1, "counter"), (3, "table"), (4, "tab")],
    )


def pay(pid, op, store, origin, amount, cancelled=False):
    return (pid, op, store, origin, "cash", money(amount), cancelled)


def test_no_history_gives_zero_projection(spark):
    tabs = [(i, 1, i, ts("2017-03-08 12:00:00"), "open") for i in range(7)]
    s = snapshot(tables(spark, tabs=tabs))[1]
    assert s["covers"] == 7
    assert (s["projected_covers"], s["covers_vs_avg"], s["covers_vs_max"]) == (0, 0, 0)


def test_two_modes_add_up(spark):
    sales = [sale(1, 1, "live", 3, 2), sale(2, 1, "live", 4, 3)]
    pays = [pay(1, 1, 1, "live", 10), pay(2, 2, 1, "live", 20)]
    tabs = [(1, 1, 1, ts("2017-03-08 12:00:00"), "OPEN ")]
    assert snapshot(tables(spark, sales, pays, tabs))[1]["covers"] == 6


def test_nothing_paid_yet(spark):
    tabs = [(i, 1, i, ts("2017-03-08 12:00:00"), "open") for i in range(4)]
    assert snapshot(tables(spark, tabs=tabs))[1]["covers"] == 4


def test_no_covers_gives_zero_average_ticket(spark):
    items = [(1, 1, 1, DAY, ts("2017-03-08 12:00:00"), 9, "A", "x", Decimal("1.000"), money(10), False, False)]
    s = snapshot(tables(spark, items=items))[1]
    assert s["net_revenue"] == Decimal("10.0000") and s["covers"] == 0 and s["average_ticket"] == Decimal(0)


def test_archive_overlap_counts_twice(spark):
    sales = [sale(1, 1, "archive", 3, 2), sale(1, 1, "live", 3, 2)]
    pays = [pay(1, 1, 1, "archive", 10), pay(1, 1, 1, "live", 10)]
    t = tables(spark, sales, pays)
    assert snapshot(t)[1]["covers"] == 4
    assert settled_checks(t).count() == 2


def test_split_payment_counts_guests_once(spark):
    sales = [sale(1, 1, "live", 3, 4)]
    pays = [pay(1, 1, 1, "live", 10), pay(2, 1, 1, "live", 5), pay(3, 1, 1, "live", 5, cancelled=True)]
    assert snapshot(tables(spark, sales, pays))[1]["covers"] == 4


def test_store_without_data_and_repeated_anchor(spark):
    t = tables(spark, anchors=[(1, AS_OF), (1, AS_OF), (99, AS_OF)])
    s = snapshot(t)
    assert sorted(s) == [1, 99]
    assert all(v is not None for v in s[99].values())


def test_rows_after_as_of_and_other_stores_change_nothing(spark):
    tabs = [(1, 1, 1, ts("2017-03-08 12:00:00"), "open")]
    base = snapshot(tables(spark, tabs=tabs))[1]
    noise_tabs = tabs + [(2, 1, 2, ts("2017-03-08 15:00:00"), "open"), (3, 2, 3, ts("2017-03-08 12:00:00"), "open")]
    noise_items = [(1, 1, 1, DAY, ts("2017-03-08 14:00:01"), 9, "A", "x", Decimal("1.000"), money(10), False, False),
                   (2, 2, 1, DAY, ts("2017-03-08 12:00:00"), 9, "A", "x", Decimal("1.000"), money(10), False, False)]
    noise_tickets = [(1, 1, ts("2017-03-08 15:00:00"), money(10), False), (2, 2, ts("2017-03-01 12:00:00"), money(9), False)]
    assert snapshot(tables(spark, tabs=noise_tabs, items=noise_items, tickets=noise_tickets))[1] == base


@pytest.fixture
def tab_log(spark):
    rows = [
        (1, 1, 5, ts("2017-03-08 11:00:00"), "open"),
        (2, 1, 5, ts("2017-03-08 11:30:00"), "locked"),
        (3, 1, 5, ts("2017-03-08 12:00:00"), "closed  "),
        (3, 1, 5, ts("2017-03-08 12:00:00"), "closed  "),    # logged twice
        (4, 1, 5, ts("2017-03-08 12:10:00"), "closed"),      # close without a session
        (5, 1, 5, ts("2017-03-08 13:00:00"), "Open"),
        (6, 1, 5, ts("2017-03-08 13:05:00"), "open"),        # already running
        (7, 1, 6, ts("2017-03-07 09:00:00"), " open"),       # leading blank: not open
        (8, 1, 7, ts("2017-03-07 09:00:00"), "open"),        # never closed
        (9, 1, 8, ts("2017-03-08 13:30:00"), "open"),
        (10, 1, 8, ts("2017-03-08 13:30:00"), "closed"),     # same time, greater change_id wins
    ]
    return make_tables(spark, tab_events=rows, anchors=[(1, AS_OF)])


def test_open_tabs_latest_status(spark, tab_log):
    assert open_tabs(tab_log.tab_events, tab_log.anchors).collect()[0].open_tabs == 2


def test_tab_sessions(spark, tab_log):
    got = sorted((r.tab_id, r.opened_at, r.closed_at) for r in tab_sessions(tab_log.tab_events).collect())
    assert got == [
        (5, ts("2017-03-08 11:00:00"), ts("2017-03-08 12:00:00")),
        (5, ts("2017-03-08 13:00:00"), None),
        (7, ts("2017-03-07 09:00:00"), None),
        (8, ts("2017-03-08 13:30:00"), ts("2017-03-08 13:30:00")),
    ]


def test_stale_tabs(spark, tab_log):
    got = [(r.tab_id, r.last_change) for r in stale_open_tabs(tab_log.tab_events, tab_log.anchors).collect()]
    assert got == [(7, ts("2017-03-07 09:00:00"))]
