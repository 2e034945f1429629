"""Tab status log: open tabs at any instant, visits, stale tabs and minute series.

A tab's state at an instant is the status of its latest change at or before
that instant (greatest changed_at, ties by greatest change_id). Each change
is turned into a +1/-1/0 step of "is open" against the tab's previous change,
so the open count at an instant is a plain sum of steps up to it. Identical
repeated rows sit next to each other in that order and give a 0 step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpace.config import DEFAULT_CONFIG, PacingConfig, clock_to_micros
from tillpace.functions.columns import MICROS_PER_MINUTE, status_is, time_of_day
from tillpace.operators.asof import asof_sums
from tillpace.operators.calendar import distinct_anchors

TAB = ("store_id", "tab_id")


def _tab_order() -> Window:
    return Window.partitionBy(*TAB).orderBy("changed_at", "change_id")


def tab_steps(tab_events: DataFrame, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each change with ``step``: its is-open state minus the tab's previous state (0 before the first)."""
    is_open = status_is("status", config.open_status).cast("int")
    ev = tab_events.select("store_id", "tab_id", "change_id", "changed_at", is_open.alias("is_open"))
    return ev.withColumn("step", F.col("is_open") - F.lag("is_open", 1, 0).over(_tab_order()))


def open_tabs(tab_events: DataFrame, anchors: DataFrame, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tabs whose latest status at or before as_of is open, per distinct anchor; 0 when none."""
    steps = tab_steps(tab_events, config)
    counted = asof_sums(steps, distinct_anchors(anchors), "changed_at", {"open_tabs": F.col("step")})
    return counted.select("store_id", "as_of", F.col("open_tabs").cast("long").alias("open_tabs"))


def open_tabs_series(
    tab_events: DataFrame, anchors: DataFrame, config: PacingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Open tabs at each whole minute of the service day, for each (store_id, date(as_of)) asked for.

    Steps of the asked day are bucketed by the first tick at or after them and
    summed with a running window over the day's minutes; earlier days enter as
    one rolled-up sum. Each window holds at most one day's minutes of a store.
    """
    steps = tab_steps(tab_events, config)
    pairs = distinct_anchors(anchors).select("store_id", F.to_date("as_of").alias("day")).distinct()
    first = clock_to_micros(config.first_tick) // MICROS_PER_MINUTE
    last = clock_to_micros(config.last_tick) // MICROS_PER_MINUTE

    # Open count at the start of each asked day: all steps of earlier days.
    # The last microsecond before midnight: a change at midnight itself belongs to the asked day.
    eve = F.to_timestamp_ntz(F.col("day")) - F.make_dt_interval(secs=F.lit(0.000001))
    day_start = asof_sums(
        steps, pairs.select("store_id", eve.alias("as_of")), "changed_at", {"base": F.col("step")},
    ).select("store_id", F.date_add(F.to_date("as_of"), 1).alias("day"), "base")
    # Minute-of-day at or after which a change is visible at a tick: ceil(time of day / 1 minute).
    bucket = F.ceil(time_of_day("changed_at") / F.lit(MICROS_PER_MINUTE)).cast("int")
    same_day = (
        steps.select("store_id", F.to_date("changed_at").alias("day"), bucket.alias("k"), "step")
        .join(pairs, ["store_id", "day"])
        .groupBy("store_id", "day", "k")
        .agg(F.sum("step").alias("step"))
    )
    ticks = pairs.select(
        "store_id", "day", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("k")
    ).withColumn("step", F.lit(None).cast("long")).withColumn("is_tick", F.lit(True))
    both = same_day.withColumn("is_tick", F.lit(False)).unionByName(ticks)
    w = Window.partitionBy("store_id", "day").orderBy("k").rangeBetween(Window.unboundedPreceding, 0)
    running = both.withColumn("upto", F.sum("step").over(w)).where("is_tick")
    return running.join(day_start, ["store_id", "day"], "left").select(
        "store_id",
        (F.to_timestamp_ntz(F.col("day")) + F.make_dt_interval(mins=F.col("k"))).alias("tick"),
        (F.coalesce("base", F.lit(0)) + F.coalesce("upto", F.lit(0))).cast("long").alias("open_tabs"),
    )


def tab_sessions(tab_events: DataFrame, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Visits rebuilt from the status log: each reused tab's opening and closing times.

    An open change starts a session unless one is running; a closed change ends
    it; other statuses, repeated changes and closes without a session change
    nothing. The last session of a tab may still be running (closed_at NULL).
    """
    is_open = status_is("status", config.open_status)
    is_closed = status_is("status", config.closed_status)
    ev = tab_events.where(is_open | is_closed).select(
        *TAB, "change_id", "changed_at", is_open.alias("is_open")
    )
    order = _tab_order()
    turns = ev.withColumn("prev_open", F.lag("is_open", 1, False).over(order)).where(
        F.col("is_open") != F.col("prev_open")
    )
    paired = turns.withColumn("next_at", F.lead("changed_at").over(order))
    return paired.where("is_open").select(
        *TAB, F.col("changed_at").alias("opened_at"), F.col("next_at").alias("closed_at")
    )


def stale_open_tabs(
    tab_events: DataFrame, anchors: DataFrame, config: PacingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Tabs shown open at as_of whose latest change is more than the allowed age before it.

    Each change holds from its time until the tab's next change. Only open
    states that last longer than the allowed age can be stale, so only those
    few intervals are matched against the anchors of their store.
    """
    max_age = F.make_dt_interval(hours=F.lit(config.stale_after_hours))
    steps = tab_steps(tab_events, config).withColumn("next_at", F.lead("changed_at").over(_tab_order()))
    long_open = steps.where(
        (F.col("is_open") == 1)
        & (F.col("next_at").isNull() | (F.col("next_at") > F.col("changed_at") + max_age))
    )
    a = distinct_anchors(anchors)
    hits = a.join(long_open, "store_id").where(
        (F.col("as_of") > F.col("changed_at") + max_age)
        & (F.col("next_at").isNull() | (F.col("as_of") < F.col("next_at")))
    )
    return hits.select("store_id", "as_of", "tab_id", F.col("changed_at").alias("last_change")).distinct()
