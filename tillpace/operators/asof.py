"""Sums of events up to each anchor's instant, without a join of every event to every anchor.

Events are first rolled up per key and calendar day. An anchor then takes the
rolled-up days strictly before its date (a few rows per day) plus the raw
events of its own date up to its instant (an equi-join on key and date). The
work grows with the number of days, not with events times anchors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asof_sums(
    events: DataFrame,
    anchors: DataFrame,
    ts_col: str,
    measures: dict[str, Column],
    keys: tuple[str, ...] = ("store_id",),
) -> DataFrame:
    """Per distinct (keys, as_of) of ``anchors``: the sum of each measure over events with ts <= as_of.

    Anchors with no such event get 0. ``measures`` maps an output name to a
    numeric column expression over ``events``.
    """
    names = list(measures)
    e = events.select(
        *keys, F.col(ts_col).alias("_ts"), F.to_date(ts_col).alias("_d"),
        *[expr.alias(name) for name, expr in measures.items()],
    )
    a = anchors.select(*keys, "as_of").distinct().withColumn("_a_date", F.to_date("as_of"))

    daily = e.groupBy(*keys, "_d").agg(*[F.sum(n).alias(n) for n in names])
    earlier = (
        a.join(daily, list(keys))
        .where(F.col("_d") < F.col("_a_date"))
        .groupBy(*keys, "as_of")
        .agg(*[F.sum(n).alias(f"_p_{n}") for n in names])
    )
    same_day = (
        a.withColumnRenamed("_a_date", "_d")
        .join(e, [*keys, "_d"])
        .where(F.col("_ts") <= F.col("as_of"))
        .groupBy(*keys, "as_of")
        .agg(*[F.sum(n).alias(f"_s_{n}") for n in names])
    )
    out = a.drop("_a_date").join(earlier, [*keys, "as_of"], "left").join(same_day, [*keys, "as_of"], "left")
    return out.select(
        *keys, "as_of",
        *[
            (F.coalesce(F.col(f"_p_{n}"), F.lit(0)) + F.coalesce(F.col(f"_s_{n}"), F.lit(0))).alias(n)
            for n in names
        ],
    )
