"""Consolidated operations, register gaps, revenue standing, occupancy audits and the month's forecast (rows made up for the test)."""

from __future__ import annotations

import datetime as dt

from tillpace.operators.measures import AnchorFrames
from tillpace.operators.registers import consolidate_operations, register_totals, sale_dues
from tillpace.sources.sinks import write_operations_history

from conftest import d, kg, make_tables, money, ts

DAY = d("2017-03-08")
NOON = ts("2017-03-08 12:00:00")


def operation(op, origin, closed=None, kind="sale"):
    """An operation and, unless closed is None, its sale details."""
    return (op, 1, origin, DAY, kind, False), None if closed is None else (op, 1, origin, 3, 2, closed, NOON if closed else None)


def register(spark):
    both = [
        operation(1, "live", True), operation(1, "archive", True), operation(2, "live", False), operation(2, "archive", True),
        operation(3, "archive", True), operation(4, "live", True), operation(5, "live"), operation(6, "live", True),
    ]
    pays = [(1, 1, "live", 10), (2, 1, "archive", 99), (3, 2, "archive", 7), (4, 2, "archive", None), (5, 3, "archive", 5.03), (6, 6, "live", 4)]
    items = [(1, 1, 12), (1, 1, 12), (2, 2, 7), (3, 3, 5), (4, 4, 3), (5, 6, 3)]
    return make_tables(
        spark, operations=[o for o, _ in both], sale_operations=[s for _, s in both if s],
        payments=[(i, op, 1, origin, "cash", money(x), None) for i, op, origin, x in pays],
        sale_items=[(i, 1, op, DAY, NOON, 9, "x", "x", kg(1), money(x), False, False) for i, op, x in items],
        discounts=[(1, 1, 1, DAY, NOON, "x", money(1), False), (2, 1, 1, DAY, NOON, "x", money(8), None)],
    )


def test_each_operation_comes_from_one_source(spark, tmp_path):
    found = consolidate_operations(register(spark))
    rows = {r.operation_id: (r.origin, r.closed, r.payments, r.paid) for r in found.collect()}
    assert rows == {
        1: ("live", True, 1, money(10)), 2: ("archive", True, 2, money(7)), 3: ("archive", True, 1, money(5.03)),
        4: ("live", True, 0, money(0)), 5: ("live", None, 0, money(0)), 6: ("live", True, 1, money(4)),
    }
    for _ in range(2):
        written = write_operations_history(found, str(tmp_path / "history"))
        assert written.dtypes == found.dtypes
        assert sorted(written.collect()) == sorted(found.collect())


def test_register_gaps(spark):
    dues = sale_dues(register(spark))
    gaps = {r.operation_id: (r.due, r.gap) for r in dues.collect()}
    assert gaps == {1: (money(11), "short"), 2: (money(7), None), 3: (money(5), None), 4: (money(3), "unpaid"), 6: (money(3), "over")}
    total = register_totals(dues).first()
    assert total[2:] == (5, money(29), money("26.03"), money("-2.97"), 1, 1, 1)


def test_revenue_standing_keeps_days_without_discounts(spark):
    days = {"2017-03-06": 20, "2017-03-07": 30, "2017-03-05": 10}
    t = make_tables(
        spark, anchors=[(1, NOON), (2, NOON)],
        tickets=[(i, 1, ts(f"{day} 11:00:00"), money(x), False) for i, (day, x) in enumerate(days.items())],
        discounts=[(1, 1, 1, d("2017-03-07"), ts("2017-03-07 10:00:00"), None, money(10), False)],
        sale_items=[(1, 1, 1, DAY, ts("2017-03-08 11:30:00"), 9, "x", "x", kg(1), money(20), False, False)],
    )
    rows = {r.store_id: tuple(r)[2:] for r in AnchorFrames(t).revenue_standing().collect()}
    assert rows == {1: (money(20), 3, 2, money("16.6667"), 1, 0), 2: (money(0), 0, 0, money(0), 0, 0)}
