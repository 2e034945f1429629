"""Minute series of the flagship snapshot: the polling loop as one backfill plan.

For each (store, day) asked for, the snapshot is evaluated at every whole
minute of the service day. Instead of joining raw facts to hundreds of
instants, facts are rolled up per store, business day, event-day offset and
minute (plans.rollup). Each asked day's rollup rows are then joined to the
days it reads and summed with running windows, one window partition per
(store, asked day, read day), which never holds more than a day's minutes. Sums
hold until the next minute with rows, so ticks are written after the windows.
Tasks are dealt by the number of rows, so that each stays as small on large
tables. The per-tick frames have exactly the shape of the snapshot's
per-anchor-day frames, so the same aggregation and KPI formulas finish the
job: the row at a tick equals the snapshot of an anchor at that tick.
"""

from __future__ import annotations

from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpace.config import DEFAULT_CONFIG, PacingConfig, clock_to_micros
from tillpace.functions.columns import MICROS_PER_MINUTE
from tillpace.operators.calendar import anchor_days, distinct_anchors, prepare_anchors
from tillpace.functions.columns import MONEY
from tillpace.operators.measures import (
    ANCHOR,
    AnchorFrames,
    discount_aggs,
    food_ratio_aggs,
    item_aggs,
    revenue_aggs,
    revenue_value,
    traffic_aggs,
)
from tillpace.operators.tabs import open_tabs_series
from tillpace.plans.rollup import check_rollup, discount_rollup, item_rollup, ticket_rollup
from tillpace.session import work_dir
from tillpace.sources.pos import PosTables

PAIR_DAY = ["store_id", "a_date", "day"]
FLAGS = ["comparable", "in_month", "is_today"]


def tick_range(config: PacingConfig) -> tuple[int, int]:
    return (
        clock_to_micros(config.first_tick) // MICROS_PER_MINUTE,
        clock_to_micros(config.last_tick) // MICROS_PER_MINUTE,
    )


class TickValues:
    """Running values of rollup measures at every tick, per (store, asked day, read day).

    For a measure x at tick m of asked day A and a rollup row of day d with
    event date e = d + offset:
      visible(x) - rows with e < A, plus rows with e = A up to the tick
                   (minute < m, or exactly on minute m);
      before(x)  - rows with e <= A and minute < m (time of day before the cut);
      after(x)   - rows with e < A and time of day after the cut.
    """

    def __init__(self, rollup: DataFrame, pair_days: DataFrame, scales: dict[str, int], first: int, last: int):
        # Sums run on exact scaled longs (money x 10^4, weights x 10^3): long arithmetic stays in
        # generated code, while decimal sums beyond 18 digits fall back to Java BigDecimal.
        self.scales = scales
        e = F.date_add(F.col("day"), F.col("offset"))
        vis = F.when(e < F.col("a_date"), -1).when(e == F.col("a_date"), 0).otherwise(1)
        joined = pair_days.join(rollup, ["store_id", "day"]).withColumn("_vis", vis)
        cols = []
        for x, scale in scales.items():
            whole = (F.col(x) * F.lit(10**scale)).cast("long")
            on = (F.col(f"{x}_on") * F.lit(10**scale)).cast("long")
            cols += [
                F.when(F.col("_vis") == -1, whole).alias(f"f_{x}"),
                F.when(F.col("_vis") == -1, on).alias(f"fo_{x}"),
                F.when(F.col("_vis") == 0, whole).alias(f"t_{x}"),
                F.when(F.col("_vis") == 0, on).alias(f"to_{x}"),
                F.when(F.col("_vis") <= 0, whole).alias(f"b_{x}"),
            ]
        part = Window.partitionBy(*PAIR_DAY)
        ordered = part.orderBy("minute")
        earlier = ordered.rangeBetween(Window.unboundedPreceding, -1)
        same = ordered.rangeBetween(0, 0)
        sums = []
        for x in scales:
            sums += [F.sum(f"{m}_{x}").over(part).alias(f"all_{m}_{x}") for m in "ftb"]
            sums += [F.sum(f"{m}_{x}").over(earlier).alias(f"lt_{m}_{x}") for m in "ftb"]
            sums += [F.sum(f"{m}_{x}").over(same).alias(f"eq_{m}_{x}") for m in ("fo", "to")]
        running = joined.select(*pair_days.columns, "minute", *cols).select(
            *pair_days.columns, "minute", F.lag("minute", 1, first - 1).over(ordered).alias("_last"),
            F.lead("minute").over(ordered).isNull().alias("_ends"), *sums
        )
        # A row writes the ticks since the row before it, and the last one also those behind it.
        start = F.greatest(F.col("_last") + 1, F.lit(first))
        end = F.when(F.col("_ends"), last).otherwise(F.least("minute", F.lit(last)))
        self.frame = running.where(start <= end).withColumn("k", F.explode(F.sequence(start, end)))

    def _back(self, x: str, value: Column) -> Column:
        scale = self.scales[x]
        if scale == 0:
            return value
        # Exact, and several times faster than a decimal division.
        return (value.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(29,{scale})")

    @staticmethod
    def _at_tick(behind: Column, earlier: Column, same: Column | None = None) -> Column:
        """Value of a tick behind the row's minute, or up to it; ``same`` is added exactly at that minute."""
        if same is not None:
            earlier = earlier + F.when(F.col("k") == F.col("minute"), same).otherwise(0)
        return F.when(F.col("k") > F.col("minute"), behind).otherwise(earlier)

    def visible(self, x: str) -> Column:
        return self._back(x, _zero(f"all_f_{x}") + self._at_tick(_zero(f"all_t_{x}"), _zero(f"lt_t_{x}"), _zero(f"eq_to_{x}")))

    def before(self, x: str) -> Column:
        return self._back(x, self._at_tick(F.col(f"all_b_{x}"), F.col(f"lt_b_{x}")))

    def after(self, x: str) -> Column:
        return self._back(x, _zero(f"all_f_{x}") - self._at_tick(_zero(f"all_f_{x}"), _zero(f"lt_f_{x}"), _zero(f"eq_fo_{x}")))

    def evaluate(self, **outputs: Column) -> DataFrame:
        """Tick rows with the given output columns, keyed (store_id, as_of, day)."""
        as_of = F.to_timestamp_ntz(F.col("a_date")) + F.make_dt_interval(mins=F.col("k"))
        return self.frame.select("store_id", as_of.alias("as_of"), "day", *[c.alias(n) for n, c in outputs.items()])


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


class SeriesFrames(AnchorFrames):
    """AnchorFrames whose anchors are every tick of each asked (store, day)."""

    def __init__(self, tables: PosTables, config: PacingConfig = DEFAULT_CONFIG):
        super().__init__(tables, config)
        self.first, self.last = tick_range(config)

    def tasks(self, rows: int) -> int:
        """Over how many tasks to deal so many rows."""
        return max(self.t.tickets.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))

    @cached_property
    def tick_tasks(self) -> int:
        return self.tasks(self.pairs.count() * (self.last - self.first + 1))

    @cached_property
    def pairs(self) -> DataFrame:
        days = distinct_anchors(self.t.anchors).select(
            "store_id", F.to_timestamp_ntz(F.to_date("as_of")).alias("as_of")
        ).distinct()
        return prepare_anchors(days, self.t.holidays)

    @cached_property
    def pair_days(self) -> DataFrame:
        return anchor_days(self.pairs, self.config).select(*PAIR_DAY[:1], "a_date", "day", *FLAGS).where(
            "comparable OR in_month"
        )

    @cached_property
    def keys(self) -> DataFrame:
        return self.ticks_of(self.pairs.select("store_id", "a_date"))

    def ticks_of(self, days: DataFrame) -> DataFrame:
        """Rows of asked days (store_id, a_date, ...) at each of their ticks."""
        each = days.withColumn("k", F.explode(F.sequence(F.lit(self.first), F.lit(self.last))))
        as_of = F.to_timestamp_ntz(F.col("a_date")) + F.make_dt_interval(mins=F.col("k"))
        ticks = each.withColumn("as_of", as_of).drop("a_date", "k")
        # Joins deal their rows to the session's number of tasks; only more rows need more.
        usual = int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return ticks if self.tick_tasks <= usual else ticks.repartition(self.tick_tasks, *ANCHOR)

    def _values(self, rollup: DataFrame, scales: dict[str, int], days: str) -> TickValues:
        return TickValues(rollup, self.pair_days.where(days), scales, self.first, self.last)

    @cached_property
    def stacked(self) -> DataFrame:
        """The ticket, item and discount rollups stacked on their common key, each with its own measures."""
        tickets = ticket_rollup(self.t.tickets)
        items = item_rollup(self.t.sale_items, self.config).withColumnsRenamed(
            {"amount": "item_amount", "amount_on": "item_amount_on"}
        )
        discounts = discount_rollup(self.t.discounts, self.config).withColumnsRenamed(
            {"amount": "discount_amount", "amount_on": "discount_amount_on"}
        )
        stacked = tickets.unionByName(items, allowMissingColumns=True).unionByName(discounts, allowMissingColumns=True)
        # Four plan branches read the rollup; write it once to the shared checkpoint folder.
        work_dir(stacked.sparkSession)
        written = stacked.checkpoint(eager=True)
        return written.repartition(self.tasks(written.count()), "store_id", "day")

    @cached_property
    def reach(self) -> DataFrame:
        """Per store and business day, the latest event date among its rows (day plus its largest offset).

        Never before the day itself: rows stamped earlier than their business day still count on that day.
        """
        return self.stacked.groupBy("store_id", "day").agg(
            F.date_add(F.col("day"), F.greatest(F.max("offset"), F.lit(0))).alias("reach")
        )

    @cached_property
    def day_facts(self) -> DataFrame:
        """Per (tick, read day) facts of the near days only, evaluated exactly per asked day.

        A read day is near when some of its rows happen on or after the asked
        day (the asked day itself, or a day whose late rows spill into it).
        Every other day is the same for all asked days and is summarised once
        in history_stats.
        """
        near = self.pair_days.join(self.reach, ["store_id", "day"]).where(F.col("reach") >= F.col("a_date"))
        v = TickValues(self.stacked, near.drop("reach"), SCALES, self.first, self.last)
        return v.evaluate(**day_fact_columns(v))

    @cached_property
    def history_days(self) -> DataFrame:
        """Days that some asked day of their store looks back on: no tick is written for later ones."""
        stores = self.pairs.groupBy("store_id").agg(F.max("a_date").alias("last_asked"))
        return self.reach.join(stores, "store_id").where(
            (F.col("day") > F.lit(self.config.base_date)) & (F.col("reach") < F.col("last_asked"))
        )

    @cached_property
    def history_stats(self) -> DataFrame:
        """Per asked tick: statistics over its cohort's history days whose rows all precede the asked day.

        Each history day is evaluated once at every tick (all rows visible),
        then a running window across days per (store, tick minute, cohort)
        gives every asked day its statistics: the asked instants are probe
        rows placed at their date, and the frame takes the days whose latest
        event date is before it.
        """
        days = self.history_days.select(
            "store_id", F.lit(FAR_FUTURE).alias("a_date"), "day", "reach",
            F.lit(True).alias("comparable"), F.lit(False).alias("in_month"), F.lit(False).alias("is_today"),
        )
        v = TickValues(self.stacked, days, SCALES, self.first, self.last)
        per_day = v.evaluate(k=F.col("k"), reach=F.col("reach"), **day_fact_columns(v))
        hist = per_day.select(
            "store_id", "k",
            (F.dayofweek("day") == 7).alias("cohort"), F.datediff("reach", F.lit(EPOCH)).alias("pos"),
            F.lit(False).alias("is_probe"), *history_values(),
        )
        probes = self.pairs.select(
            "store_id", F.col("saturday_cohort").alias("cohort"), F.datediff("a_date", F.lit(EPOCH)).alias("pos"),
            "a_date", F.explode(F.sequence(F.lit(self.first), F.lit(self.last))).alias("k"),
        ).withColumn("is_probe", F.lit(True))
        tasks = self.tasks(days.count() * (self.last - self.first + 1))
        both = hist.unionByName(probes, allowMissingColumns=True).repartition(tasks, "store_id", "k", "cohort")
        w = Window.partitionBy("store_id", "k", "cohort").orderBy("pos").rangeBetween(Window.unboundedPreceding, -1)
        stats = both.select("store_id", "a_date", "k", "is_probe", *history_window_columns(w)).where("is_probe")
        as_of = F.to_timestamp_ntz(F.col("a_date")) + F.make_dt_interval(mins=F.col("k"))
        return stats.select("store_id", as_of.alias("as_of"), *[c for c in stats.columns if c.startswith("h_")])

    @cached_property
    def month_constants(self) -> DataFrame:
        """Per asked day: item and discount totals of its month's days whose rows all precede it."""
        totals = self.stacked.groupBy("store_id", "day").agg(
            F.sum("item_amount").alias("items"), F.sum("discount_amount").alias("discounts")
        ).join(self.reach, ["store_id", "day"])
        p = self.pairs.select("store_id", "a_date")
        j = p.join(totals, "store_id").where(
            (F.col("day") >= F.trunc("a_date", "month")) & (F.col("reach") < F.col("a_date"))
        )
        return j.groupBy("store_id", "a_date").agg(
            F.sum("items").alias("m_items"), F.sum("discounts").alias("m_discounts")
        )

    @cached_property
    def anchor_stats(self) -> DataFrame:
        """History statistics, near-day statistics and month constants combined per tick."""
        near = self.day_facts.groupBy(*ANCHOR).agg(
            *traffic_aggs(), *revenue_aggs(), *discount_aggs(), *item_aggs(), *food_ratio_aggs()
        )
        month = self.pairs.select("store_id", "a_date").join(self.month_constants, ["store_id", "a_date"], "left")
        b = self.ticks_of(month).join(self.history_stats, ANCHOR, "left").join(near, ANCHOR, "left")
        return b.select(*ANCHOR, *combined_stat_columns())

    @cached_property
    def open_tab_counts(self) -> DataFrame:
        s = open_tabs_series(self.t.tab_events, self.t.anchors, self.config)
        return s.select("store_id", F.col("tick").alias("as_of"), F.col("open_tabs").alias("tabs_n"))

    @cached_property
    def paid(self) -> DataFrame:
        v = self._values(check_rollup(self.t, self.config), {"party": 0, "total": 4}, "is_today")
        per_day = v.evaluate(paid_covers=v.visible("party"), paid_total=v.visible("total"))
        return per_day.groupBy(*ANCHOR).agg(
            F.sum("paid_covers").alias("paid_covers"), F.sum("paid_total").alias("paid_total")
        )


# Rows of a task: few enough to be sorted in memory with all their measures.
TASK_ROWS = 150_000
EPOCH = "1970-01-01"
FAR_FUTURE = "9999-12-31"
MONEY_SCALE, WEIGHT_SCALE, COUNT_SCALE = 4, 3, 0
SCALES = {
    "n": COUNT_SCALE, "sub": MONEY_SCALE, "sub_nn": COUNT_SCALE, "rev": MONEY_SCALE, "rev_n": COUNT_SCALE,
    "rev_nn": COUNT_SCALE, "item_amount": MONEY_SCALE, "drinks": WEIGHT_SCALE, "food": WEIGHT_SCALE,
    "desserts": WEIGHT_SCALE, "confectionery": WEIGHT_SCALE, "food_lines": COUNT_SCALE,
    "discount_amount": MONEY_SCALE, "rows": COUNT_SCALE, "partner_amount": MONEY_SCALE,
    "partner_count": COUNT_SCALE, "keyword_count": COUNT_SCALE, "other_amount": MONEY_SCALE,
    "other_count": COUNT_SCALE,
}


def day_fact_columns(v: TickValues) -> dict[str, Column]:
    """The snapshot's per-(anchor, day) columns from tick values of the stacked rollups."""
    today = F.col("is_today")
    hist = F.col("comparable")
    month = F.col("in_month")
    after_nn = v.after("sub_nn")
    return dict(
        n_before=F.when(hist, F.coalesce(v.before("n"), F.lit(0))),
        sub_before=F.when(hist, v.before("sub")),
        n_after=F.when(hist, v.after("n")),
        sub_after=F.when(hist & (after_nn > 0), v.after("sub")),
        rev_tickets=F.when(hist, F.coalesce(v.before("rev_n"), F.lit(0))),
        rev_before=F.when(hist, v.before("rev")),
        gross=F.when(today, v.visible("item_amount")),
        drinks_qty=F.when(today, v.visible("drinks")),
        food_qty=F.when(today, v.visible("food")),
        desserts_qty=F.when(today, v.visible("desserts")),
        confectionery_qty=F.when(today, v.visible("confectionery")),
        month_items=F.when(month, v.visible("item_amount")),
        kg_before=F.when(hist, v.before("food")),
        kg_lines=F.when(hist, F.coalesce(v.before("food_lines"), F.lit(0))),
        today_total=F.when(today, v.visible("discount_amount")),
        partner_amount=F.when(today, v.visible("partner_amount")),
        partner_count=F.when(today, v.visible("partner_count")),
        partner_visits=F.when(today, v.visible("keyword_count")),
        other_amount=F.when(today, v.visible("other_amount")),
        other_count=F.when(today, v.visible("other_count")),
        month_discounts=F.when(month, v.visible("discount_amount")),
        day_discounts=F.when(hist, v.visible("discount_amount")),
        day_discount_rows=F.when(hist, v.visible("rows")),
        partner_before=F.when(hist, F.coalesce(v.before("keyword_count"), F.lit(0))),
    )


def history_values() -> list[Column]:
    """Per history day and tick, the values its statistics take; NULL when the day does not count."""
    both = (F.col("rev_tickets") > 0) & (F.col("day_discount_rows") > 0)
    return [
        F.when(F.col("n_before") > 0, F.col("n_before")).alias("v_before"),
        F.when(F.col("n_after") > 0, F.col("n_after")).alias("v_after"),
        F.when(both, (revenue_value() - F.col("day_discounts")).cast(MONEY)).alias("v_net"),
        F.when(F.col("partner_before") > 0, F.col("partner_before")).alias("v_visits"),
        F.when(F.col("kg_lines") > 0, F.col("kg_before")).alias("v_kg"),
        F.when((F.col("kg_lines") > 0) & (F.col("n_before") > 0),
               F.col("kg_before").cast("decimal(38,18)") / F.col("n_before")).alias("v_ratio"),
    ]


def history_window_columns(w: Window) -> list[Column]:
    cols = []
    for name in ("before", "after", "net"):
        x = F.col(f"v_{name}")
        cols += [F.count(x).over(w).alias(f"h_{name}_days"), F.sum(x).over(w).alias(f"h_{name}_sum"),
                 F.min(x).over(w).alias(f"h_{name}_lo"), F.max(x).over(w).alias(f"h_{name}_hi")]
    for name in ("visits", "kg", "ratio"):
        x = F.col(f"v_{name}")
        cols += [F.count(x).over(w).alias(f"h_{name}_days"), F.sum(x).over(w).alias(f"h_{name}_sum")]
    return cols


def _add(a: str, b: str) -> Column:
    """Sum of two partial sums; NULL only when both are."""
    return F.when(F.col(a).isNull() & F.col(b).isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))
    )


def combined_stat_columns() -> list[Column]:
    """Near-day statistics merged with history statistics, under the snapshot's column names."""
    cols = []
    for side in ("before", "after"):
        cols += [
            _add(f"{side}_days", f"h_{side}_days").alias(f"{side}_days"),
            _add(f"{side}_sum", f"h_{side}_sum").alias(f"{side}_sum"),
            F.least(f"{side}_lo", f"h_{side}_lo").alias(f"{side}_lo"),
            F.greatest(f"{side}_hi", f"h_{side}_hi").alias(f"{side}_hi"),
        ]
    cols += [
        _add("net_days", "h_net_days").alias("net_days"), _add("net_sum", "h_net_sum").alias("net_sum"),
        F.least("net_lo", "h_net_lo").alias("net_lo"), F.greatest("net_hi", "h_net_hi").alias("net_hi"),
        _add("visit_days", "h_visits_days").alias("visit_days"), _add("visit_sum", "h_visits_sum").alias("visit_sum"),
        _add("kg_days", "h_kg_days").alias("kg_days"), _add("kg_sum", "h_kg_sum").alias("kg_sum"),
        _add("ratio_days", "h_ratio_days").alias("ratio_days"), _add("ratio_sum", "h_ratio_sum").alias("ratio_sum"),
        _add("month_items", "m_items").alias("month_items"),
        _add("month_discounts", "m_discounts").alias("month_discounts"),
    ]
    for c in ("discount_sum", "partner_sum", "partner_n", "visits_n", "other_sum", "other_n",
              "gross_sum", "drinks_qty", "food_qty", "desserts_qty", "confectionery_qty"):
        cols.append(F.col(c))
    return cols


def snapshot_series(tables: PosTables, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The flagship snapshot at every whole minute 11:31 to 18:59 of each asked (store, day)."""
    return SeriesFrames(tables, config).kpi_snapshot()
