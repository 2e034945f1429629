"""Per-anchor, per-day facts, looked up in running sums instead of joined from raw rows.

The anchors of a store ask for only a few times of day, its cuts. They part a day into
slots: one for each cut, one between each two neighbours. Every fact row belongs to one
slot and is summed there, once, however many anchors read its day (``slot_sums``).
Running sums over the slots of a store's day then give every measure before, at and
after every cut (``cut_index``), and an anchor takes one row for each day that it reads
(``anchor_day_facts``). Slots hold exactly the rows between two cuts, so results are
exact also for instants between whole minutes.

Slot sums of two sets of rows add up to those of both, which lets a stream keep them.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpace.config import DEFAULT_CONFIG, PacingConfig
from tillpace.functions.columns import (
    MICROS_PER_MINUTE,
    other_named,
    partner_exact,
    partner_keyword,
    time_of_day,
    valid_discount,
    valid_item,
)
from tillpace.sources.pos import PosTables

ANCHOR_DAY = ["store_id", "as_of", "day"]
SLOT = ["store_id", "day", "offset", "slot"]
# A store's cuts are also counted up to each quarter of an hour, so that a row is compared with few of them.
SECTION = 15 * MICROS_PER_MINUTE
SECTIONS = 96

# Measures of each fact table; those named in BEFORE and AFTER are also read up to and from a cut.
MEASURES = {
    "tickets": ("tickets", "subtotal", "live_tickets", "live_subtotal"),
    "sale_items": ("items", "drinks", "food", "desserts", "confectionery", "food_lines"),
    "discounts": ("discounts", "discount_rows", "partner_sum", "partner_rows", "keyword_rows", "other_sum", "other_rows"),
}
BEFORE = {"tickets", "subtotal", "live_tickets", "live_subtotal", "food", "food_lines", "keyword_rows"}
AFTER = {"tickets", "subtotal"}


def store_cuts(anchors: DataFrame) -> DataFrame:
    """Per store, the distinct times of day of its anchors in order, and how many lie before each quarter of an hour."""
    asked = anchors.where("store_id IS NOT NULL AND as_of IS NOT NULL")
    cuts = asked.groupBy("store_id").agg(F.array_sort(F.collect_set(time_of_day("as_of"))).alias("cuts"))
    edges = F.transform(F.sequence(F.lit(0), F.lit(SECTIONS)), lambda k: k.cast("long") * SECTION)
    return cuts.withColumn("earlier", F.transform(edges, lambda edge: F.size(F.filter("cuts", lambda cut: cut < edge))))


def slot_of(tod: Column) -> Column:
    """Slot of a time of day among its store's cuts: 2k + 1 is exactly the k-th cut (from 0), 2k lies just before it."""
    section = F.call_function("div", tod, F.lit(SECTION)).cast("int")
    start, end = F.col("earlier")[section], F.col("earlier")[section + 1]
    near = F.slice("cuts", start + 1, end - start)
    passed = F.aggregate(near, F.lit(0), lambda n, cut: n + F.when(cut < tod, 2).when(cut == tod, 1).otherwise(0))
    return start * 2 + F.when(end > start, passed).otherwise(0)


def fact_measures(t: PosTables, name: str, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The rows of one fact table that count: store_id, day, event time ``at`` and the table's measures.

    Only valid items and discounts count. Cancelled tickets are traffic, but no revenue.
    """
    if name == "tickets":
        rows, day, at = t.tickets, F.to_date("opened_at"), "opened_at"
        live = F.col("cancelled") == F.lit(False)
        values = [F.lit(1), F.col("subtotal"), F.when(live, 1), F.when(live, F.col("subtotal"))]
    elif name == "sale_items":
        rows, day, at = t.sale_items.where(valid_item()), F.col("business_date"), "sold_at"
        group = F.col("group_id")
        quantities = [
            F.when(group == g, F.col("qty"))
            for g in (config.drinks_group, config.food_group, config.dessert_group, config.confectionery_group)
        ]
        values = [F.col("amount"), *quantities, F.when(group == config.food_group, 1)]
    else:
        rows, day, at = t.discounts.where(valid_discount()), F.col("business_date"), "received_at"
        exact, other = partner_exact("name", config), other_named("name", config)
        values = [
            F.col("amount"), F.lit(1), F.when(exact, F.col("amount")), F.when(exact, 1),
            F.when(partner_keyword("name", config), 1), F.when(other, F.col("amount")), F.when(other, 1),
        ]
    return rows.where(F.col(at).isNotNull()).select(
        "store_id", day.alias("day"), F.col(at).alias("at"), *[v.alias(m) for v, m in zip(values, MEASURES[name])]
    )


def in_slots(facts: DataFrame, cuts: DataFrame) -> DataFrame:
    """Facts of stores that have anchors, with ``offset``, the days from business day to event, and their slot."""
    at = F.col("at")
    placed = facts.join(cuts, "store_id").withColumns({"offset": F.datediff(F.to_date(at), F.col("day")), "slot": slot_of(time_of_day(at))})
    return placed.drop("at", "cuts", "earlier")


def slot_sums(
    t: PosTables, cuts: DataFrame, names: Iterable[str] = tuple(MEASURES), days: DataFrame | None = None,
    config: PacingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Sums of each measure per store, day, offset and slot, one row for each fact table with rows there.

    ``days`` (store_id, day) limits the facts read to some days.
    """
    parts = []
    for name in names:
        facts = fact_measures(t, name, config)
        if days is not None:
            facts = facts.join(days, ["store_id", "day"], "left_semi")
        parts.append(in_slots(facts, cuts).groupBy(*SLOT).agg(*[F.sum(m).alias(m) for m in MEASURES[name]]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def cut_index(sums: DataFrame, cuts: DataFrame) -> DataFrame:
    """Per store, day, offset and cut: each measure in all, up to and including the cut (upto_), before and after it.

    The cuts between one slot with rows and the next share the same sums, so each slot
    writes the rows of the cuts since the slot before it, and the last slot those behind it, too.
    """
    measures = [c for c in sums.columns if c not in SLOT]
    before, after = [m for m in measures if m in BEFORE], [m for m in measures if m in AFTER]
    day = "PARTITION BY store_id, day, offset"
    rising, falling = f"{day} ORDER BY slot RANGE UNBOUNDED PRECEDING", f"{day} ORDER BY slot DESC RANGE UNBOUNDED PRECEDING"
    until = "BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running = sums.selectExpr(
        *SLOT,
        f"lag(slot, 1, -1) OVER ({day} ORDER BY slot) AS last", f"lead(slot) OVER ({day} ORDER BY slot) IS NULL AS ends",
        *[f"sum({m}) OVER ({day}) AS {m}" for m in measures],
        *[f"sum({m}) OVER ({rising}) AS le_{m}" for m in measures],
        *[f"sum({m}) OVER ({rising.replace('UNBOUNDED PRECEDING', until)}) AS lt_{m}" for m in measures],
        *[f"sum({m}) OVER ({falling}) AS ge_{m}" for m in after],
        *[f"sum({m}) OVER ({falling.replace('UNBOUNDED PRECEDING', until)}) AS gt_{m}" for m in after],
    )
    # The k-th cut has slot 2k + 1.
    first, final = "int((last + 1) div 2)", "if(ends, size(cuts) - 1, int(floor((slot - 1) / 2)))"
    each = running.join(cuts.select("store_id", "cuts"), "store_id").withColumn(
        "number", F.expr(f"explode(CASE WHEN {first} <= {final} THEN sequence({first}, {final}) END)")
    )
    return each.selectExpr(
        "store_id", "day", "offset", "cuts[number] AS cut", *measures,
        *[f"if(2 * number + 1 < slot, lt_{m}, le_{m}) AS upto_{m}" for m in measures],
        *[f"if(2 * number + 1 <= slot, lt_{m}, le_{m}) AS before_{m}" for m in before],
        *[f"CASE WHEN 2 * number + 1 < slot THEN ge_{m} WHEN 2 * number + 1 = slot THEN gt_{m} END AS after_{m}" for m in after],
    )


def anchor_day_facts(index: DataFrame, days: DataFrame) -> DataFrame:
    """Facts of each anchor on each day that it reads, as far as they had happened by then.

    A row exactly at the cut is neither before nor after it. Columns of fact tables that
    the index lacks are left out.
    """
    event = F.date_add("day", F.col("offset"))
    rows = days.join(index, ["store_id", "day", "cut"]).withColumns({"past": event < F.col("a_date"), "now": event == F.col("a_date")})

    def seen(measure: str, when: str, name: str) -> Column:
        return F.expr(f"sum(CASE WHEN {when} AND past THEN {measure} WHEN {when} AND now THEN upto_{measure} END) AS {name}")

    def before(measure: str, name: str) -> Column:
        return F.expr(f"sum(CASE WHEN comparable AND (past OR now) THEN before_{measure} END) AS {name}")

    def after(measure: str, name: str) -> Column:
        return F.expr(f"sum(CASE WHEN comparable AND past THEN after_{measure} END) AS {name}")

    found = []
    if "tickets" in index.columns:
        found += [
            before("tickets", "n_before"), before("subtotal", "sub_before"), after("tickets", "n_after"), after("subtotal", "sub_after"),
            before("live_tickets", "rev_tickets"), before("live_subtotal", "rev_before"),
        ]
    if "items" in index.columns:
        found += [
            seen("items", "is_today", "gross"), seen("drinks", "is_today", "drinks_qty"), seen("food", "is_today", "food_qty"),
            seen("desserts", "is_today", "desserts_qty"), seen("confectionery", "is_today", "confectionery_qty"),
            seen("items", "in_month", "month_items"), before("food", "kg_before"), before("food_lines", "kg_lines"),
        ]
    if "discounts" in index.columns:
        found += [
            seen("discounts", "is_today", "today_total"), seen("partner_sum", "is_today", "partner_amount"),
            seen("partner_rows", "is_today", "partner_count"), seen("keyword_rows", "is_today", "partner_visits"),
            seen("other_sum", "is_today", "other_amount"), seen("other_rows", "is_today", "other_count"),
            seen("discounts", "in_month", "month_discounts"), seen("discounts", "comparable", "day_discounts"),
            seen("discount_rows", "comparable", "day_discount_rows"), before("keyword_rows", "partner_before"),
        ]
    return rows.groupBy(*ANCHOR_DAY).agg(*found)
