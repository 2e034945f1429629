"""Trend marks: each snapshot's metrics against the store's previous snapshot or against baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpace.functions.columns import MONEY, WEIGHT, direction

TREND_METRICS = ("projected_revenue", "average_ticket", "projected_covers", "covers_vs_avg", "covers_vs_max")
BASELINE_PAIRS = (("food_kg", "food_kg_avg"), ("food_per_cover", "food_per_cover_avg"))


def metrics_long(snapshots: DataFrame, metrics=TREND_METRICS) -> DataFrame:
    """One row per snapshot and metric: (store_id, as_of, metric, value as decimal(19,4))."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast(MONEY).alias("value")) for m in metrics])
    return snapshots.select("store_id", "as_of", F.explode(pairs).alias("p")).select(
        "store_id", "as_of", "p.metric", "p.value"
    )


def trend_vs_previous(snapshots: DataFrame, metrics=TREND_METRICS) -> DataFrame:
    """Up, flat or down of each metric against the store's preceding snapshot (0 before the first).

    The chain runs across days. The window holds one store's snapshots per metric.
    """
    long = metrics_long(snapshots, metrics)
    w = Window.partitionBy("store_id", "metric").orderBy("as_of")
    prev = F.coalesce(F.lag("value").over(w), F.lit(0).cast(MONEY)).cast(MONEY)
    return long.withColumn("previous", prev).select(
        "store_id", "as_of", "metric", "value", "previous", direction(F.col("value"), F.col("previous")).alias("direction")
    )


def trend_vs_baseline(snapshots: DataFrame, pairs=BASELINE_PAIRS) -> DataFrame:
    """Today's food weight and food per guest against their comparable-day means; stateless."""
    arr = F.array(*[
        F.struct(F.lit(v).alias("metric"), F.col(v).cast(WEIGHT).alias("value"), F.col(b).cast(WEIGHT).alias("baseline"))
        for v, b in pairs
    ])
    long = snapshots.select("store_id", "as_of", F.explode(arr).alias("p")).select(
        "store_id", "as_of", "p.metric", "p.value", "p.baseline"
    )
    return long.withColumn("direction", direction(F.col("value"), F.col("baseline")))
