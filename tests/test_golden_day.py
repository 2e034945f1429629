"""A hand-worked day: one store, Wednesday 2024-01-10 at 13:00, history from 2024-01-03.

Every expected value below was worked out by hand from the rules of each
measure; the rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillpace.config import PacingConfig
from tillpace.operators.measures import KPI_COLUMNS, AnchorFrames
from tillpace.operators.checks import sale_mode_summary

from conftest import d, kg, make_tables, money, ts

CONFIG = PacingConfig(base_date=dt.date(2024, 1, 2))
AS_OF = ts("2024-01-10 13:00:00")


def golden_tables(spark):
    tickets = [
        (1, 1, ts("2024-01-02 12:00:00"), money(99), False),   # base date itself: excluded
        (2, 1, ts("2024-01-03 12:00:00"), money(40), False),
        (3, 1, ts("2024-01-03 12:30:00"), money(20), True),    # traffic, not revenue
        (4, 1, ts("2024-01-03 13:00:00"), money(10), False),   # on the cut: neither side
        (5, 1, ts("2024-01-03 14:00:00"), money(30), False),
        (6, 1, ts("2024-01-04 12:10:00"), money(50), False),   # no discount that day
        (7, 1, ts("2024-01-04 15:00:00"), money(25), False),
        (8, 1, ts("2024-01-04 16:00:00"), money(25), False),
        (9, 1, ts("2024-01-06 12:00:00"), money(70), False),   # Saturday: other cohort
        (10, 1, ts("2024-01-07 11:45:00"), money(15), False),  # Sunday: working cohort
        (11, 1, ts("2024-01-07 12:15:00"), money(15), False),
    ]
    discounts = [
        (1, 1, 100, d("2024-01-03"), ts("2024-01-03 12:40:00"), "PARTNER TV", money(4), False),
        (2, 1, 100, d("2024-01-03"), ts("2024-01-03 15:00:00"), "LOYALTY", money(1), False),
        (3, 1, 100, d("2024-01-07"), ts("2024-01-07 12:20:00"), "partner staff", money(2.5), False),
        (4, 1, 100, d("2024-01-10"), ts("2024-01-10 12:10:00"), "PARTNER TV", money(3), False),
        (5, 1, 100, d("2024-01-10"), ts("2024-01-10 12:20:00"), "PARTNER STAFF", money(2), False),
        (6, 1, 100, d("2024-01-10"), ts("2024-01-10 12:30:00"), None, money(1), False),
        (7, 1, 100, d("2024-01-10"), ts("2024-01-10 12:40:00"), "LOYALTY", money(9), True),
        (8, 1, 100, d("2024-01-10"), ts("2024-01-10 12:50:00"), "LOYALTY", money(0), False),
    ]
    day = d("2024-01-10")
    closed = ts("2024-01-10 12:45:00")
    operations = [
        (1, 1, "archive", day, "sale", False),
        (2, 1, "live", day, "sale", False),
        (3, 1, "live", day, "sale", False),
        (4, 1, "live", day, "sale", True),
        (5, 1, "live", day, "sale", False),
        (6, 1, "live", day, "refund", False),
    ]
    sale_operations = [
        (1, 1, "archive", 3, 2, True, closed),
        (2, 1, "live", 3, 1, True, closed),
        (3, 1, "live", 3, 4, True, closed),
        (4, 1, "live", 3, 5, True, closed),
        (5, 1, "live", 3, 6, False, None),
        (6, 1, "live", 3, 7, True, closed),
    ]
    payments = [
        (1, 1, 1, "archive", "cash", money(30), False),
        (2, 1, 1, "archive", "card", money(20), False),
        (3, 2, 1, "live", "cash", None, None),
        (4, 3, 1, "live", "cash", money(40), True),
        (5, 4, 1, "live", "cash", money(10), False),
        (6, 5, 1, "live", "cash", money(10), False),
        (7, 6, 1, "live", "cash", money(10), False),
    ]
    sale_modes = [(1, "Counter"), (3, "table ")]
    tab_events = [(i, 1, i, ts("2024-01-10 12:00:00"), "open") for i in range(1, 6)]
    tab_events.append((6, 1, 5, ts("2024-01-10 12:45:00"), "closed"))
    item_time = ts("2024-01-10 12:15:00")
    sale_items = [
        (1, 1, 1, day, item_time, 12, "A", "food", kg(1.25), money(60), False, False),
        (2, 1, 1, day, item_time, 9, "B", "drink", kg(3), money(18), False, False),
        (3, 1, 1, day, item_time, 4, "C", "dessert", kg(1), money(8), False, False),
        (4, 1, 1, day, item_time, 9, "B", "drink", kg(2), money(12), True, False),
        (5, 1, 1, day, item_time, 11, "D", "sweet", kg(1), money(5), False, True),
    ]
    anchors = [(1, AS_OF), (1, AS_OF)]
    return make_tables(
        spark, tickets=tickets, discounts=discounts, operations=operations, sale_operations=sale_operations,
        payments=payments, sale_modes=sale_modes, tab_events=tab_events, sale_items=sale_items, anchors=anchors,
    )


@pytest.fixture(scope="module")
def snapshot(spark):
    rows = AnchorFrames(golden_tables(spark), CONFIG).kpi_snapshot().collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_schema_order(spark):
    df = AnchorFrames(golden_tables(spark), CONFIG).kpi_snapshot()
    assert df.columns == KPI_COLUMNS


def test_guests_and_projection(snapshot):
    assert (snapshot["open_tabs"], snapshot["covers"]) == (4, 7)
    assert (snapshot["before_min"], snapshot["before_avg"], snapshot["before_max"]) == (1, 1, 2)
    assert (snapshot["after_min"], snapshot["after_avg"], snapshot["after_max"]) == (1, 1, 2)
    assert (snapshot["projected_covers"], snapshot["covers_vs_avg"], snapshot["covers_vs_max"]) == (8, 6, 5)


def test_money(snapshot):
    assert snapshot["discount_total"] == Decimal("6.0000")
    assert snapshot["net_revenue"] == Decimal("80.0000")
    assert snapshot["average_ticket"] == Decimal("11.4285")
    assert snapshot["projected_revenue"] == Decimal("91.4280")
    assert (snapshot["revenue_min"], snapshot["revenue_avg"], snapshot["revenue_max"]) == (
        Decimal("27.5000"), Decimal("31.2500"), Decimal("35.0000"))


def test_discount_classes(snapshot):
    assert (snapshot["partner_amount"], snapshot["partner_count"]) == (Decimal("3.0000"), 1)
    assert (snapshot["partner_visits"], snapshot["partner_visits_avg"]) == (2, 1)
    assert (snapshot["other_amount"], snapshot["other_count"]) == (Decimal("2.0000"), 1)


def test_categories(snapshot):
    assert (snapshot["drinks"], snapshot["food_kg"], snapshot["desserts"], snapshot["confectionery"]) == (
        3, Decimal("1.250"), 1, 0)


def test_mode_spend_truncates(spark):
    rows = sale_mode_summary(golden_tables(spark), CONFIG).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.sale_mode_id, r.mode_name, r.unit, r.paid_covers) == (3, "TABLE ", "people", 3)
    assert r.total == Decimal("50.0000")
    assert r.avg_spend == Decimal("16.6600")
