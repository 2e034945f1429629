"""Store profiles and data-quality reports over whole tables.

Monthly and daily rollups per store: day classes, hourly curves,
cancellations, discount mix, business-date drift, the daily close and
approximate distributions. Each is a keyed aggregation with map-side partial
aggregation, so a very large store is pre-reduced on every executor before
its rows are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpace.config import DEFAULT_CONFIG, PacingConfig
from tillpace.functions.columns import (
    MONEY, WEIGHT, count_if, month_start, other_named, partner_exact, partner_keyword, round_div, sum_if, valid_discount, valid_item,
)
from tillpace.operators.calendar import SATURDAY, SUNDAY, with_day_flags
from tillpace.operators.checks import settled_operations
from tillpace.operators.tabs import tab_sessions
from tillpace.sources.pos import POS_TABLES, PosTables


def _z(c: str, to: str):
    return F.coalesce(F.col(c), F.lit(0)).cast(to)


def holiday_effect(tickets: DataFrame, holidays: DataFrame) -> DataFrame:
    """Average daily tickets per store on working days, Saturdays, Sundays, holidays and bridge days."""
    per_day = tickets.groupBy("store_id", F.to_date("opened_at").alias("day")).agg(F.count("*").alias("n"))
    flagged = with_day_flags(per_day, "day", holidays)
    day_class = (
        F.when(F.col("is_holiday"), "holiday")
        .when(~F.col("is_working_day") & ~F.col("weekday").isin(SATURDAY, SUNDAY), "bridge")
        .when(F.col("weekday") == SATURDAY, "saturday")
        .when(F.col("weekday") == SUNDAY, "sunday")
        .otherwise("working")
    )
    g = flagged.groupBy("store_id", day_class.alias("day_class")).agg(
        F.count("*").alias("days"), F.sum("n").alias("tickets")
    )
    return g.select("store_id", "day_class", "days", "tickets", (F.col("tickets") / F.col("days")).alias("avg_tickets"))


def weekday_hour_profile(tickets: DataFrame) -> DataFrame:
    """Tickets per store, weekday and hour, over the days of that weekday on which the store sold."""
    per_hour = tickets.groupBy(
        "store_id", F.to_date("opened_at").alias("day"), F.hour("opened_at").alias("hour")
    ).agg(F.count("*").alias("n"))
    with_wd = per_hour.withColumn("weekday", F.dayofweek("day"))
    days = with_wd.groupBy("store_id", "weekday").agg(F.countDistinct("day").alias("days"))
    hours = with_wd.groupBy("store_id", "weekday", "hour").agg(F.sum("n").alias("tickets"))
    out = hours.join(days, ["store_id", "weekday"])
    return out.select(
        "store_id", "weekday", "hour", "tickets", "days", (F.col("tickets") / F.col("days")).alias("avg_tickets")
    )


def cancellation_rates(t: PosTables) -> DataFrame:
    """Monthly counts per store of tickets, item lines and discounts, and how many were cancelled."""
    keys = ["store_id", "month"]
    cancelled = F.col("cancelled") == F.lit(True)
    tk = t.tickets.groupBy("store_id", month_start(F.to_date("opened_at")).alias("month")).agg(
        F.count("*").alias("tickets"), count_if(cancelled).alias("cancelled_tickets")
    )
    it = t.sale_items.groupBy("store_id", month_start("business_date").alias("month")).agg(
        F.count("*").alias("item_lines"), count_if(cancelled).alias("cancelled_lines")
    )
    ds = t.discounts.groupBy("store_id", month_start("business_date").alias("month")).agg(
        F.count("*").alias("discount_rows"), count_if(cancelled).alias("cancelled_discounts")
    )
    out = tk.join(it, keys, "full").join(ds, keys, "full")
    counts = ["tickets", "cancelled_tickets", "item_lines", "cancelled_lines", "discount_rows", "cancelled_discounts"]
    return out.select(*keys, *[_z(c, "long").alias(c) for c in counts])


def business_date_drift(t: PosTables) -> DataFrame:
    """Per table and store: rows whose business date differs from the date of their timestamp."""
    def drift(df: DataFrame, name: str, ts: str) -> DataFrame:
        drifted = F.col("business_date") != F.to_date(ts)
        return df.groupBy("store_id").agg(
            F.count("*").alias("total_rows"),
            count_if(drifted).alias("drifted_rows"),
            F.min(F.when(drifted, F.hour(ts))).alias("earliest_hour_drifted"),
        ).select(F.lit(name).alias("table_name"), "store_id", "total_rows", "drifted_rows", "earliest_hour_drifted")

    return drift(t.sale_items, "sale_items", "sold_at").unionByName(drift(t.discounts, "discounts", "received_at"))


def discount_mix_monthly(discounts: DataFrame, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly valid discount amounts per store by class; the classes overlap."""
    g = discounts.where(valid_discount()).groupBy("store_id", month_start("business_date").alias("month")).agg(
        sum_if("amount", partner_exact("name", config)).alias("partner_amount"),
        sum_if("amount", partner_keyword("name", config)).alias("keyword_amount"),
        sum_if("amount", other_named("name", config)).alias("other_amount"),
        sum_if("amount", F.col("name").isNull()).alias("unnamed_amount"),
        F.sum("amount").alias("total_amount"),
    )
    cols = ["partner_amount", "keyword_amount", "other_amount", "unnamed_amount", "total_amount"]
    return g.select("store_id", "month", *[_z(c, MONEY).alias(c) for c in cols])


def daily_food_per_cover(t: PosTables, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Food weight sold per ticket for each store and day."""
    food = t.sale_items.where(valid_item() & (F.col("group_id") == config.food_group)).groupBy(
        "store_id", F.col("business_date").alias("day")
    ).agg(F.sum("qty").alias("food"))
    tk = t.tickets.groupBy("store_id", F.to_date("opened_at").alias("day")).agg(F.count("*").alias("n"))
    out = food.join(tk, ["store_id", "day"], "full")
    kg = _z("food", WEIGHT)
    n = _z("n", "long")
    return out.select(
        "store_id", "day", kg.alias("food_kg"), n.alias("tickets"),
        round_div(kg, n, 3, WEIGHT).alias("food_per_ticket"),
    )


def store_day_close(t: PosTables, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """End-of-day close per store and business day: tickets, sales, discounts, paid guests and food."""
    keys = ["store_id", "day"]
    tk = t.tickets.groupBy("store_id", F.to_date("opened_at").alias("day")).agg(
        F.count("*").alias("tickets"), count_if(F.col("cancelled") == F.lit(True)).alias("cancelled_tickets")
    )
    valid = valid_item()
    it = t.sale_items.groupBy("store_id", F.col("business_date").alias("day")).agg(
        sum_if("amount", valid).alias("gross_sales"),
        sum_if("qty", valid & (F.col("group_id") == config.food_group)).alias("food_kg"),
    )
    ds = t.discounts.groupBy("store_id", F.col("business_date").alias("day")).agg(
        sum_if("amount", valid_discount()).alias("discounts")
    )
    ops = t.operations.select("store_id", F.col("business_date").alias("day")).distinct()
    paid = settled_operations(t, config).groupBy("store_id", F.col("business_date").alias("day")).agg(
        F.sum("party_size").alias("paid_covers")
    )
    out = tk.join(it, keys, "full").join(ds, keys, "full").join(ops, keys, "full").join(paid, keys, "left")
    gross = _z("gross_sales", MONEY)
    disc = _z("discounts", MONEY)
    return out.select(
        *keys, _z("tickets", "long").alias("tickets"), _z("cancelled_tickets", "long").alias("cancelled_tickets"),
        gross.alias("gross_sales"), disc.alias("discounts"), (gross - disc).cast(MONEY).alias("net_revenue"),
        _z("paid_covers", "long").alias("paid_covers"), _z("food_kg", WEIGHT).alias("food_kg"),
    )


def repeated_rows_report(t: PosTables) -> DataFrame:
    """Per source table: rows, distinct rows (all columns, NULL equal to NULL) and exact repeats."""
    def report(name: str) -> DataFrame:
        df = getattr(t, name)
        groups = df.groupBy(*df.columns).count()
        return groups.agg(
            F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows"), F.count("*").alias("distinct_rows")
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                 (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))

    return reduce(DataFrame.unionByName, [report(n) for n in POS_TABLES])


def approx_ticket_value_quantiles(tickets: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of uncancelled ticket values per store and month."""
    v = tickets.where((F.col("cancelled") == F.lit(False)) & F.col("subtotal").isNotNull())
    g = v.groupBy("store_id", month_start(F.to_date("opened_at")).alias("month")).agg(
        F.count("*").alias("tickets"),
        F.percentile_approx("subtotal", [0.5, 0.9], 10000).alias("q"),
    )
    return g.select("store_id", "month", "tickets",
                    F.col("q")[0].cast(MONEY).alias("p50"), F.col("q")[1].cast(MONEY).alias("p90"))


def approx_distinct_items(items: DataFrame) -> DataFrame:
    """Approximate number of distinct item codes sold per store and month (HyperLogLog++, 1% error)."""
    g = items.where(valid_item()).groupBy("store_id", month_start("business_date").alias("month")).agg(
        F.count("*").alias("lines"), F.approx_count_distinct("item_code", 0.01).alias("distinct_items")
    )
    return g.select("store_id", "month", "lines", F.col("distinct_items").cast("long").alias("distinct_items"))


def approx_visit_duration_quantiles(tab_events: DataFrame, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate median and 90th percentile minutes a tab stays open, per store and month."""
    s = tab_sessions(tab_events, config).where(F.col("closed_at").isNotNull())
    minutes = F.timestamp_diff("MICROSECOND", F.col("opened_at"), F.col("closed_at")) / F.lit(60_000_000.0)
    g = s.groupBy("store_id", month_start(F.to_date("opened_at")).alias("month")).agg(
        F.count("*").alias("sessions"), F.percentile_approx(minutes, [0.5, 0.9], 10000).alias("q")
    )
    return g.select("store_id", "month", "sessions",
                    F.col("q")[0].cast("double").alias("p50_minutes"), F.col("q")[1].cast("double").alias("p90_minutes"))


def attach_day_total(items: DataFrame) -> DataFrame:
    """Each valid item line with its store's total valid sales of that business day.

    Totals are computed with a partial aggregation and joined back, so a very
    large store-day is pre-reduced instead of held in one window partition.
    """
    valid = items.where(valid_item()).select("line_id", "store_id", "business_date", "amount")
    totals = valid.groupBy("store_id", "business_date").agg(F.sum("amount").cast(MONEY).alias("day_total"))
    return valid.join(totals, ["store_id", "business_date"]).select(
        "line_id", "store_id", "business_date", "amount", "day_total"
    )


def partner_monthly_visits(discounts: DataFrame, operations: DataFrame, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Partner staff visits per store and month, with the mean of the other stores that traded in that month.

    Stores without a visit count as 0 in the months in which they have any operation or discount.
    """
    month = F.trunc("business_date", "month").alias("month")
    visit = discounts.where(valid_discount() & partner_keyword("name", config)).select("store_id", month, F.lit(1).alias("n"))
    seen = [t.where("business_date is not null and store_id is not null").select("store_id", month, F.lit(0).alias("n")) for t in (operations, discounts)]
    visits = visit.unionByName(seen[0]).unionByName(seen[1]).groupBy("store_id", "month").agg(F.sum("n").alias("visits"))
    chain = visits.groupBy("month").agg(F.sum("visits").alias("total"), (F.count("*") - 1).alias("other_stores"))
    others = F.when(F.col("other_stores") > 0, (F.col("total") - F.col("visits")) / F.col("other_stores"))
    return visits.join(chain, "month").select(
        "store_id", "month", "visits", "other_stores", others.alias("others_avg"), (F.col("visits") - others).alias("difference")
    )
