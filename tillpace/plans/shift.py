"""The flagship snapshot limited to the current shift's hours.

Each anchor falls in the lunch or the evening shift (assign_shift). Its
today's and historical facts are limited to events whose time of day lies
within that shift's bounds, inclusive at minute precision: tickets by
opened_at, items by sold_at, discounts by received_at and settled checks by
closed_at. The open-tab count is a state at the instant and is not limited.
Anchors of each shift are evaluated over facts filtered once for that shift,
so the filters reach the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpace.config import DEFAULT_CONFIG, PacingConfig, clock_to_micros
from tillpace.functions.columns import MICROS_PER_MINUTE, minute_of_day
from tillpace.operators.calendar import assign_shift
from tillpace.operators.measures import AnchorFrames
from tillpace.sources.pos import PosTables


def _within(ts: str, bounds: tuple[str, str]):
    lo, hi = (clock_to_micros(b) // MICROS_PER_MINUTE for b in bounds)
    return minute_of_day(ts).between(lo, hi)


def _shift_tables(t: PosTables, anchors: DataFrame, bounds: tuple[str, str]) -> PosTables:
    return t.replace(
        anchors=anchors,
        tickets=t.tickets.where(_within("opened_at", bounds)),
        sale_items=t.sale_items.where(_within("sold_at", bounds)),
        discounts=t.discounts.where(_within("received_at", bounds)),
        sale_operations=t.sale_operations.where(_within("closed_at", bounds)),
    )


def shift_snapshot(t: PosTables, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """kpi_snapshot columns plus shift_start and shift_end, with facts limited to the anchor's shift."""
    shifts = assign_shift(t.anchors, config)
    parts = []
    for bounds in (config.lunch_shift, config.evening_shift):
        a = shifts.where((F.col("shift_start") == bounds[0]) & (F.col("shift_end") == bounds[1]))
        snap = AnchorFrames(_shift_tables(t, a.select("store_id", "as_of"), bounds), config).kpi_snapshot()
        parts.append(snap.join(a, ["store_id", "as_of"]))
    return parts[0].unionByName(parts[1])
