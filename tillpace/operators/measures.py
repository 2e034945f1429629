"""Per-anchor measures: today's totals, baselines over comparable days and the derived KPIs.

AnchorFrames builds each intermediate DataFrame once per run, so that the
flagship snapshot and its component measures share the same plan fragments
(and Spark reuses their shuffles). Every per-anchor result keeps one row per
distinct anchor, also for stores without data: missing values become 0 only
after their arithmetic.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpace.config import DEFAULT_CONFIG, PacingConfig
from tillpace.functions.columns import (
    MONEY,
    WEIGHT,
    count_if,
    int_div,
    round_div,
    trunc_div,
    valid_discount,
)
from tillpace.operators.asof import asof_sums
from tillpace.operators.calendar import anchor_days, prepare_anchors
from tillpace.operators.checks import paid_totals
from tillpace.operators.daily import ANCHOR_DAY, anchor_day_facts, cut_index, slot_sums, store_cuts
from tillpace.operators.tabs import open_tabs
from tillpace.sources.pos import PosTables

ANCHOR = ["store_id", "as_of"]


def _z(c: str | Column, to: str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0)).cast(to)


def _int_mean(total: Column, days: Column) -> Column:
    """Mean truncated to an integer, 0 when there is no day."""
    return F.coalesce(int_div(total, days), F.lit(0)).cast("long")


class AnchorFrames:
    """Lazily built per-anchor frames over one set of POS tables."""

    def __init__(self, tables: PosTables, config: PacingConfig = DEFAULT_CONFIG):
        self.t = tables
        self.config = config

    # -- inputs -------------------------------------------------------------
    @cached_property
    def anchors(self) -> DataFrame:
        return prepare_anchors(self.t.anchors, self.t.holidays)

    @cached_property
    def keys(self) -> DataFrame:
        return self.anchors.select(*ANCHOR)

    @cached_property
    def days(self) -> DataFrame:
        return anchor_days(self.anchors, self.config)

    @cached_property
    def cuts(self) -> DataFrame:
        return store_cuts(self.t.anchors)

    def facts(self, *names: str, part: str = "comparable OR in_month") -> DataFrame:
        """Facts of some fact tables per anchor and day, over the days that ``part`` names."""
        days = self.days.where(part)
        # History needs nearly every day of a store; a few days are worth finding before their rows are summed.
        only = None if "comparable" in part else days.select("store_id", "day").distinct()
        return anchor_day_facts(cut_index(slot_sums(self.t, self.cuts, names, only, self.config), self.cuts), days)

    @cached_property
    def ticket_days(self) -> DataFrame:
        return self.facts("tickets", part="comparable")

    @cached_property
    def revenue_days(self) -> DataFrame:
        """Comparable days' ticket revenue before the cut, and their whole-day discounts."""
        has_revenue, has_discounts = F.coalesce(F.col("rev_tickets") > 0, F.lit(False)), F.coalesce(F.col("day_discount_rows") > 0, F.lit(False))
        return self.facts("tickets", "discounts", part="comparable").select(
            *ANCHOR_DAY, has_revenue.alias("has_revenue"), has_discounts.alias("has_discounts"),
            revenue_value().alias("revenue"), F.col("day_discounts").cast(MONEY).alias("discounts"),
        )

    # -- base statistics, one row per anchor that has facts -------------------
    @cached_property
    def traffic_stats(self) -> DataFrame:
        return self.ticket_days.groupBy(*ANCHOR).agg(*traffic_aggs())

    def daily_net_revenue(self, how: str = "inner") -> DataFrame:
        """Revenue less discounts per comparable day; how="left" keeps days without discounts, which then are 0."""
        days = self.revenue_days.where("has_revenue" if how == "left" else "has_revenue AND has_discounts")
        joined = days.withColumn("discounts", F.coalesce("discounts", F.lit(0).cast(MONEY)))
        return joined.select(
            *ANCHOR_DAY, "revenue", "discounts", (F.col("revenue") - F.col("discounts")).cast(MONEY).alias("net")
        )

    @cached_property
    def revenue_stats(self) -> DataFrame:
        return self.facts("tickets", "discounts", part="comparable").groupBy(*ANCHOR).agg(*revenue_aggs())

    @cached_property
    def discount_stats(self) -> DataFrame:
        return self.facts("discounts", part="comparable").groupBy(*ANCHOR).agg(*discount_aggs())

    @cached_property
    def today_items(self) -> DataFrame:
        return self.facts("sale_items", part="is_today").groupBy(*ANCHOR).agg(*item_aggs())

    @cached_property
    def today_discounts(self) -> DataFrame:
        return self.facts("discounts", part="is_today").groupBy(*ANCHOR).agg(*discount_aggs())

    @cached_property
    def month_items(self) -> DataFrame:
        return self.facts("sale_items", part="in_month").groupBy(*ANCHOR).agg(*item_aggs())

    @cached_property
    def month_discounts(self) -> DataFrame:
        return self.facts("discounts", part="in_month").groupBy(*ANCHOR).agg(*discount_aggs())

    @cached_property
    def food_stats(self) -> DataFrame:
        """Food before the cut, and food per ticket over days having both."""
        both = self.facts("sale_items", "tickets", part="comparable")
        return both.groupBy(*ANCHOR).agg(*item_aggs(), *food_ratio_aggs())

    @cached_property
    def day_facts(self) -> DataFrame:
        """Tickets, items and discounts of each (anchor, day) side by side."""
        return self.facts("tickets", "sale_items", "discounts")

    @cached_property
    def anchor_stats(self) -> DataFrame:
        """Every per-anchor statistic of the three fact tables in one aggregation."""
        return self.day_facts.groupBy(*ANCHOR).agg(
            *traffic_aggs(), *revenue_aggs(), *discount_aggs(), *item_aggs(), *food_ratio_aggs()
        )

    @cached_property
    def open_tab_counts(self) -> DataFrame:
        return open_tabs(self.t.tab_events, self.keys, self.config).withColumnRenamed("open_tabs", "tabs_n")

    @cached_property
    def paid(self) -> DataFrame:
        return paid_totals(self.t, self.config)

    def base(self, *names: str) -> DataFrame:
        """Distinct anchors with the named statistics frames left-joined on (store_id, as_of)."""
        out = self.keys
        for name in names:
            out = out.join(getattr(self, name), ANCHOR, "left")
        return out

    # -- component measures -------------------------------------------------
    def daily_traffic(self) -> DataFrame:
        td = self.ticket_days

        def side(s: str) -> DataFrame:
            return td.where(F.col(f"n_{s}") > 0).select(
                *ANCHOR_DAY, F.lit(s).alias("side"), F.col(f"n_{s}").alias("n"),
                F.col(f"sub_{s}").cast(MONEY).alias("subtotal"),
            )

        return side("before").unionByName(side("after"))

    def traffic_baseline(self) -> DataFrame:
        return self.base("traffic_stats").select(*ANCHOR, *traffic_columns())

    def approx_traffic_quantiles(self) -> DataFrame:
        td = self.ticket_days.where(F.col("n_before") > 0)
        q = td.groupBy(*ANCHOR).agg(
            F.count("*").alias("days"),
            F.percentile_approx("n_before", 0.5).alias("median_before"),
            F.percentile_approx("n_before", 0.9).alias("p90_before"),
        )
        return self.keys.join(q, ANCHOR, "left").select(
            *ANCHOR, _z("days", "long").alias("days"),
            F.col("median_before").cast("long").alias("median_before"),
            F.col("p90_before").cast("long").alias("p90_before"),
        )

    def daily_series_ordered(self) -> DataFrame:
        days = self.revenue_days.where("has_revenue OR has_discounts")
        # A side without rows is NULL, not a sum of nothing.
        return days.select(*ANCHOR_DAY, F.when(F.col("has_revenue"), F.col("revenue")).alias("revenue"), "discounts").orderBy(*ANCHOR_DAY)

    def net_revenue_baseline(self) -> DataFrame:
        return self.base("revenue_stats").select(*ANCHOR, *revenue_baseline_columns())

    def discount_total(self) -> DataFrame:
        return self.base("today_discounts").select(*ANCHOR, discount_total_column())

    def discount_classes(self) -> DataFrame:
        return self.base("today_discounts").select(*ANCHOR, *discount_class_columns())

    def partner_visit_baseline(self) -> DataFrame:
        return self.base("discount_stats").select(*ANCHOR, partner_visits_avg_column())

    def period_discount_total(self) -> DataFrame:
        valid = self.t.discounts.where(valid_discount() & (F.col("business_date") > F.lit(self.config.base_date)))
        s = asof_sums(valid, self.keys, "received_at", {"period_discounts": F.col("amount")})
        return s.select(*ANCHOR, _z("period_discounts", MONEY).alias("period_discounts"))

    def gross_sales(self) -> DataFrame:
        return self.base("today_items").select(*ANCHOR, gross_sales_column())

    def category_quantities(self) -> DataFrame:
        return self.base("today_items").select(*ANCHOR, *category_columns())

    def month_to_date(self) -> DataFrame:
        return self.base("month_items", "month_discounts").select(*ANCHOR, month_to_date_column())

    def revenue_standing(self) -> DataFrame:
        """Today's net revenue among all comparable days up to this time of day.

        Days without discounts stay, with discounts 0. Days that equal today's
        value are neither below nor above it.
        """
        net = (F.col("revenue") - F.coalesce("discounts", F.lit(0))).cast(MONEY)
        days = self.revenue_days.where("has_revenue AND revenue IS NOT NULL").withColumn("net", net)
        today = self.net_revenue().select(*ANCHOR, "net_revenue")
        return today.join(days, ANCHOR, "left").groupBy(*ANCHOR, "net_revenue").agg(
            F.count("day").alias("days"),
            count_if(F.col("day").isNotNull() & F.col("discounts").isNull()).alias("days_without_discounts"),
            _z(round_div(F.sum("net"), F.count("net"), 4), MONEY).alias("net_avg"),
            count_if(F.col("net") < F.col("net_revenue")).alias("days_below"),
            count_if(F.col("net") > F.col("net_revenue")).alias("days_above"),
        )

    def food_baselines(self) -> DataFrame:
        return self.base("food_stats").select(*ANCHOR, *food_baseline_columns())

    def open_tabs(self) -> DataFrame:
        return self.base("open_tab_counts").select(*ANCHOR, open_tabs_column())

    def covers(self) -> DataFrame:
        return self.base("open_tab_counts", "paid").select(
            *ANCHOR, open_tabs_column(), paid_covers_column(), covers_column()
        )

    def cover_projection(self) -> DataFrame:
        return self.base("open_tab_counts", "paid", "traffic_stats").select(
            *ANCHOR, covers_column(), *projection_columns()
        )

    def net_revenue(self) -> DataFrame:
        return self.base("today_items", "today_discounts", "open_tab_counts", "paid").select(
            *ANCHOR, gross_sales_column(), discount_total_column(), net_revenue_column(), average_ticket_column()
        )

    def projected_revenue(self) -> DataFrame:
        b = self.base("today_items", "today_discounts", "open_tab_counts", "paid", "traffic_stats")
        return b.select(*ANCHOR, projected_revenue_column())

    def food_per_cover(self) -> DataFrame:
        return self.base("today_items", "open_tab_counts", "paid").select(*ANCHOR, food_per_cover_column())

    def revenue_from_paid_average(self) -> DataFrame:
        b = self.base("open_tab_counts", "paid")
        spend = _z(trunc_div(F.col("paid_total"), F.col("paid_covers"), 2), MONEY)
        return b.select(
            *ANCHOR, spend.alias("paid_spend"), (spend * covers_value()).cast(MONEY).alias("revenue_estimate")
        )

    # -- flagship -----------------------------------------------------------
    def kpi_snapshot(self) -> DataFrame:
        """The wide snapshot: every measure of every anchor in one row, no NULL values."""
        b = self.base("open_tab_counts", "paid", "anchor_stats")
        return b.select(*ANCHOR, *kpi_columns())


# -- aggregates over per-(anchor, day) frames ---------------------------------------------------

def traffic_aggs() -> list[Column]:
    aggs = []
    for side in ("before", "after"):
        n = F.when(F.col(f"n_{side}") > 0, F.col(f"n_{side}"))
        aggs += [
            F.count(n).alias(f"{side}_days"), F.sum(n).alias(f"{side}_sum"),
            F.min(n).alias(f"{side}_lo"), F.max(n).alias(f"{side}_hi"),
        ]
    return aggs


def revenue_value() -> Column:
    """A day's ticket revenue before the cut, rounded to cents."""
    return F.round("rev_before", 2).cast("decimal(15,2)")


def revenue_aggs() -> list[Column]:
    """Net revenue of days having both revenue and discounts; NULL revenue leaves the day out."""
    both = (F.col("rev_tickets") > 0) & (F.col("day_discount_rows") > 0)
    net = F.when(both, (revenue_value() - F.col("day_discounts")).cast(MONEY))
    return [
        F.sum(net).alias("net_sum"), F.count(net).alias("net_days"),
        F.min(net).alias("net_lo"), F.max(net).alias("net_hi"),
    ]


def discount_aggs() -> list[Column]:
    visits = F.when(F.col("partner_before") > 0, F.col("partner_before"))
    return [
        F.sum("today_total").alias("discount_sum"),
        F.sum("partner_amount").alias("partner_sum"),
        F.sum("partner_count").alias("partner_n"),
        F.sum("partner_visits").alias("visits_n"),
        F.sum("other_amount").alias("other_sum"),
        F.sum("other_count").alias("other_n"),
        F.sum("month_discounts").alias("month_discounts"),
        F.sum(visits).alias("visit_sum"),
        F.count(visits).alias("visit_days"),
    ]


def item_aggs() -> list[Column]:
    kg = F.when(F.col("kg_lines") > 0, F.col("kg_before"))
    return [
        F.sum("gross").alias("gross_sum"),
        F.sum("drinks_qty").alias("drinks_qty"), F.sum("food_qty").alias("food_qty"),
        F.sum("desserts_qty").alias("desserts_qty"), F.sum("confectionery_qty").alias("confectionery_qty"),
        F.sum("month_items").alias("month_items"),
        F.sum(kg).alias("kg_sum"), F.count(kg).alias("kg_days"),
    ]


def food_ratio_aggs() -> list[Column]:
    both = (F.col("kg_lines") > 0) & (F.col("n_before") > 0)
    ratio = F.when(both, F.col("kg_before").cast("decimal(38,18)") / F.col("n_before"))
    return [F.sum(ratio).alias("ratio_sum"), F.count(ratio).alias("ratio_days")]


# -- column formulas over the joined statistics ------------------------------------------------

def traffic_columns() -> list[Column]:
    cols = []
    for side in ("before", "after"):
        cols += [
            _int_mean(F.col(f"{side}_sum"), F.col(f"{side}_days")).alias(f"{side}_avg"),
            _z(f"{side}_lo", "long").alias(f"{side}_min"),
            _z(f"{side}_hi", "long").alias(f"{side}_max"),
        ]
    return cols


def open_tabs_value() -> Column:
    return _z("tabs_n", "long")


def open_tabs_column() -> Column:
    return open_tabs_value().alias("open_tabs")


def paid_covers_column() -> Column:
    return _z("paid_covers", "long").alias("paid_covers")


def covers_value() -> Column:
    return open_tabs_value() + _z("paid_covers", "long")


def covers_column() -> Column:
    return covers_value().alias("covers")


def _before_avg() -> Column:
    return _int_mean(F.col("before_sum"), F.col("before_days"))


def projected_covers_value() -> Column:
    after_avg = _int_mean(F.col("after_sum"), F.col("after_days"))
    return F.when(_z("after_days", "long") > 0, covers_value() + after_avg).otherwise(0).cast("long")


def projection_columns() -> list[Column]:
    has_before = _z("before_days", "long") > 0
    return [
        projected_covers_value().alias("projected_covers"),
        F.when(has_before, covers_value() - _before_avg()).otherwise(0).cast("long").alias("covers_vs_avg"),
        F.when(has_before, covers_value() - F.col("before_hi")).otherwise(0).cast("long").alias("covers_vs_max"),
    ]


def revenue_baseline_columns() -> list[Column]:
    return [
        _z(round_div(F.col("net_sum"), F.col("net_days"), 4), MONEY).alias("revenue_avg"),
        _z("net_lo", MONEY).alias("revenue_min"),
        _z("net_hi", MONEY).alias("revenue_max"),
    ]


def gross_sales_column() -> Column:
    return _z("gross_sum", MONEY).alias("gross_sales")


def discount_total_column() -> Column:
    return _z("discount_sum", MONEY).alias("discount_total")


def net_revenue_value() -> Column:
    return (_z("gross_sum", MONEY) - _z("discount_sum", MONEY)).cast(MONEY)


def net_revenue_column() -> Column:
    return net_revenue_value().alias("net_revenue")


def average_ticket_value() -> Column:
    return _z(trunc_div(net_revenue_value(), covers_value(), 4), MONEY)


def average_ticket_column() -> Column:
    return average_ticket_value().alias("average_ticket")


def projected_revenue_column() -> Column:
    return (average_ticket_value() * projected_covers_value()).cast(MONEY).alias("projected_revenue")


def discount_class_columns() -> list[Column]:
    return [
        _z("partner_sum", MONEY).alias("partner_amount"),
        _z("partner_n", "long").alias("partner_count"),
        _z("visits_n", "long").alias("partner_visits"),
        _z("other_sum", MONEY).alias("other_amount"),
        _z("other_n", "long").alias("other_count"),
    ]


def partner_visits_avg_column() -> Column:
    return _int_mean(F.col("visit_sum"), F.col("visit_days")).alias("partner_visits_avg")


def food_kg_value() -> Column:
    return _z("food_qty", WEIGHT)


def category_columns() -> list[Column]:
    return [
        _z(F.col("drinks_qty").cast("long"), "long").alias("drinks"),
        food_kg_value().alias("food_kg"),
        _z(F.col("desserts_qty").cast("long"), "long").alias("desserts"),
        _z(F.col("confectionery_qty").cast("long"), "long").alias("confectionery"),
    ]


def month_to_date_column() -> Column:
    return (_z("month_items", MONEY) - _z("month_discounts", MONEY)).cast(MONEY).alias("month_to_date")


def food_baseline_columns() -> list[Column]:
    per_cover = F.round(F.col("ratio_sum") / F.col("ratio_days"), 3)
    return [
        _z(round_div(F.col("kg_sum"), F.col("kg_days"), 3, WEIGHT), WEIGHT).alias("food_kg_avg"),
        _z(per_cover, WEIGHT).alias("food_per_cover_avg"),
    ]


def food_per_cover_column() -> Column:
    return _z(round_div(food_kg_value(), covers_value(), 3, WEIGHT), WEIGHT).alias("food_per_cover")


def kpi_columns() -> list[Column]:
    """Snapshot columns in output order."""
    proj = projection_columns()
    traffic = traffic_columns()
    revenue = revenue_baseline_columns()
    classes = discount_class_columns()
    cats = category_columns()
    food = food_baseline_columns()
    return [
        covers_column(), *proj, *traffic, net_revenue_column(), *revenue,
        average_ticket_column(), discount_total_column(),
        classes[0], classes[1], classes[3], classes[4], classes[2], partner_visits_avg_column(),
        *cats, open_tabs_column(), month_to_date_column(),
        food[0], food_per_cover_column(), food[1], projected_revenue_column(),
    ]


KPI_COLUMNS = [
    "store_id", "as_of", "covers", "projected_covers", "covers_vs_avg", "covers_vs_max",
    "before_avg", "before_min", "before_max", "after_avg", "after_min", "after_max",
    "net_revenue", "revenue_avg", "revenue_min", "revenue_max", "average_ticket", "discount_total",
    "partner_amount", "partner_count", "other_amount", "other_count", "partner_visits", "partner_visits_avg",
    "drinks", "food_kg", "desserts", "confectionery", "open_tabs", "month_to_date",
    "food_kg_avg", "food_per_cover", "food_per_cover_avg", "projected_revenue",
]
