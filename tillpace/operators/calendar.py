"""Working-day calendar, anchors and the comparison cohort.

An anchor is a (store_id, as_of) pair: the instant a store asks for a snapshot.
Its date is classified as a working day or not, and that picks which history
days it is compared with: Sunday to Friday for a working day, Saturdays
otherwise. The holiday list is a small calendar that does not grow with the
facts, so it is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpace.config import DEFAULT_CONFIG, PacingConfig, clock_to_micros
from tillpace.functions.columns import month_start, time_of_day

SUNDAY, MONDAY, FRIDAY, SATURDAY = 1, 2, 6, 7


def holiday_marks(holidays: DataFrame) -> DataFrame:
    """Per date: is it a holiday, is the date before it one, is the date after it one.

    Each listed day (repeats count once) marks itself, the next date and the
    previous date; the result has at most three rows per holiday.
    """
    days = holidays.where(F.col("day").isNotNull()).select("day").distinct()
    marks = days.select(
        F.explode(
            F.array(
                F.struct(F.col("day").alias("d"), F.lit(0).alias("k")),
                F.struct(F.date_add("day", 1).alias("d"), F.lit(1).alias("k")),
                F.struct(F.date_sub("day", 1).alias("d"), F.lit(2).alias("k")),
            )
        ).alias("m")
    ).select(F.col("m.d").alias("_mark_day"), F.col("m.k").alias("k"))
    return marks.groupBy("_mark_day").agg(
        F.max(F.col("k") == 0).alias("_is_holiday"),
        F.max(F.col("k") == 1).alias("_holiday_before"),
        F.max(F.col("k") == 2).alias("_holiday_after"),
    )


def with_day_flags(df: DataFrame, day_col: str, holidays: DataFrame) -> DataFrame:
    """Add weekday (1 Sunday .. 7 Saturday), holiday flags and is_working_day for ``day_col``."""
    marks = F.broadcast(holiday_marks(holidays))
    joined = df.join(marks, df[day_col] == marks["_mark_day"], "left").drop("_mark_day")
    weekday = F.dayofweek(F.col(day_col))
    is_holiday = F.coalesce(F.col("_is_holiday"), F.lit(False))
    before = F.coalesce(F.col("_holiday_before"), F.lit(False))
    after = F.coalesce(F.col("_holiday_after"), F.lit(False))
    non_working = (
        weekday.isin(SATURDAY, SUNDAY)
        | is_holiday
        | ((weekday == FRIDAY) & before)
        | ((weekday == MONDAY) & after)
    )
    return (
        joined.withColumn("weekday", weekday)
        .withColumn("is_holiday", is_holiday)
        .withColumn("holiday_before", before)
        .withColumn("holiday_after", after)
        .withColumn("is_working_day", ~non_working)
        .drop("_is_holiday", "_holiday_before", "_holiday_after")
    )


def date_range(spark, start: dt.date, end: dt.date) -> DataFrame:
    """One row per calendar date from start to end inclusive, column ``day``."""
    n = (end - start).days + 1
    return spark.range(max(n, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))


def classify_days(holidays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Working-day calendar for every date from start to end.

    Non-working: Saturday, Sunday, a holiday, a Friday after a holiday, or a
    Monday before a holiday.
    """
    days = date_range(holidays.sparkSession, start, end)
    return with_day_flags(days, "day", holidays).select(
        "day", "weekday", "is_holiday", "holiday_before", "holiday_after", "is_working_day"
    )


def distinct_anchors(anchors: DataFrame) -> DataFrame:
    """Anchors deduplicated: one (store_id, as_of) per request."""
    return anchors.select("store_id", "as_of").where(
        F.col("store_id").isNotNull() & F.col("as_of").isNotNull()
    ).distinct()


def prepare_anchors(anchors: DataFrame, holidays: DataFrame) -> DataFrame:
    """Distinct anchors with their date, cut (time of day in microseconds) and cohort.

    saturday_cohort is true when the anchor's date is not a working day, so
    that it is compared with Saturdays only.
    """
    a = distinct_anchors(anchors).select(
        "store_id", "as_of", F.to_date("as_of").alias("a_date"), time_of_day("as_of").alias("cut")
    )
    flagged = with_day_flags(a, "a_date", holidays)
    return flagged.select(
        "store_id", "as_of", "a_date", "cut", (~F.col("is_working_day")).alias("saturday_cohort")
    )


def _is_comparable(day: str, config: PacingConfig):
    return (F.col(day) > F.lit(config.base_date)) & (
        (F.dayofweek(F.col(day)) == SATURDAY) == F.col("saturday_cohort")
    )


def anchor_days(prepared: DataFrame, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per anchor, every day its measures may read, with what each day is for.

    Days run from the earlier of the month's first day and the day after the
    base date, through the anchor's date. Flags: comparable (a history day of
    the anchor's cohort, the anchor's date included when it matches), in_month
    (month to date), since_base (any day after the base date) and is_today.
    """
    first = F.least(month_start("a_date"), F.date_add(F.lit(config.base_date), 1))
    days = prepared.withColumn("day", F.explode(F.sequence(first, F.col("a_date"))))
    return days.select(
        "store_id", "as_of", "a_date", "cut", "saturday_cohort", "day",
        _is_comparable("day", config).alias("comparable"),
        (F.col("day") >= month_start("a_date")).alias("in_month"),
        (F.col("day") > F.lit(config.base_date)).alias("since_base"),
        (F.col("day") == F.col("a_date")).alias("is_today"),
    )


def comparable_days(anchors: DataFrame, holidays: DataFrame, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each distinct anchor, the history dates its baselines compare with."""
    days = anchor_days(prepare_anchors(anchors, holidays), config)
    return days.where("comparable").select("store_id", "as_of", "day")


def assign_shift(anchors: DataFrame, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Shift bounds of each anchor: evening after 18:00:00, lunch otherwise (18:00:00 included)."""
    evening = time_of_day("as_of") > F.lit(clock_to_micros(config.evening_from))
    return distinct_anchors(anchors).select(
        "store_id", "as_of",
        F.when(evening, config.evening_shift[0]).otherwise(config.lunch_shift[0]).alias("shift_start"),
        F.when(evening, config.evening_shift[1]).otherwise(config.lunch_shift[1]).alias("shift_end"),
    )
