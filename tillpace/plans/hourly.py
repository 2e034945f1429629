"""Learned forecast of the guests of each remaining hour of the day, for staffing and kitchen.

A model learns from past days how many guests an hour brings, given what the same hour
brought on the store's last days of that kind and how busy the day has been until the
instant. It sees only what was known at the instant it forecasts from.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpace.config import DEFAULT_CONFIG, PacingConfig
from tillpace.functions.columns import MICROS_PER_MINUTE, time_of_day
from tillpace.operators.calendar import distinct_anchors, with_day_flags
from tillpace.operators.measures import ANCHOR, AnchorFrames
from tillpace.operators.pace import minute_parts, minute_sums, pace_by_tick, service_ticks
from tillpace.plans.models import SPLIT_DATE
from tillpace.session import work_dir
from tillpace.sources.pos import PosTables

HOURS = 19
# Earlier days of the same kind that say what an hour usually brings.
RECENT_DAYS = 8
FEATURES = ["hour", "usual", "so_far", "usual_so_far", "ahead", "is_working_day"]


def covers_by_minute(t: PosTables, config: PacingConfig) -> DataFrame:
    """Guests at every whole minute from midnight to the end of the service day, over each store's days."""
    whole_day = dataclasses.replace(config, first_tick="00:00:00")
    pace = pace_by_tick(minute_sums(minute_parts(t, whole_day)), t.sale_modes, t.holidays, whole_day)
    return pace.select("store_id", "day", F.col("tick").alias("minute"), "covers")


def hour_changes(minutes: DataFrame, holidays: DataFrame, config: PacingConfig) -> DataFrame:
    """Per store, day and hour: guests at its start and what it added, with what it usually adds and had usually added before."""
    last = sum(service_ticks(config)) - 1
    edges = minutes.where((F.col("minute") % 60 == 0) | (F.col("minute") == last)).withColumn("hour", F.floor(F.col("minute") / 60).cast("int"))
    day = Window.partitionBy("store_id", "day").orderBy("minute")
    hours = edges.withColumn("added", F.lead("covers").over(day) - F.col("covers")).where(F.col("minute") % 60 == 0)
    flagged = with_day_flags(hours, "day", holidays).select("store_id", "day", "hour", "is_working_day", F.col("covers").alias("so_far"), "added")
    recent = Window.partitionBy("store_id", "hour", "is_working_day").orderBy("day").rowsBetween(-RECENT_DAYS, -1)
    return flagged.select(
        "*", F.coalesce(F.avg("added").over(recent), F.lit(0.0)).alias("usual"), F.coalesce(F.avg("so_far").over(recent), F.lit(0.0)).alias("usual_so_far")
    )


def _from_instants(instants: DataFrame, hours: DataFrame) -> DataFrame:
    """Each instant (store_id, as_of, now, so_far) with the hours of its day that are not over, as the model reads them."""
    at, day = F.col("as_of"), F.to_date("as_of")
    then = hours.select("store_id", "day", F.col("hour").alias("now"), "usual_so_far")
    later = hours.select("store_id", "day", "hour", "is_working_day", "usual", "added")
    rows = instants.select("store_id", at, day.alias("day"), "now", "so_far", F.explode(F.sequence("now", F.lit(HOURS - 1))).alias("hour"))
    known = rows.join(then, ["store_id", "day", "now"], "left").join(later, ["store_id", "day", "hour"], "left")
    return known.select(
        *ANCHOR, "hour", "now", "added", (F.col("hour") - F.col("now")).alias("ahead"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("so_far", "usual_so_far", "usual", "is_working_day")],
    )


def remaining_slots(anchors: DataFrame, config: PacingConfig) -> DataFrame:
    """The clock hours that each anchor's service day still has, cut at the anchor and at that day's end."""
    midnight, end = F.to_timestamp_ntz(F.to_date("as_of")), sum(service_ticks(config)) - 1
    hours = anchors.withColumn("hour", F.explode(F.sequence(F.hour("as_of"), F.lit(HOURS - 1)))).where(F.hour("as_of") < HOURS)
    stop = F.least(F.lit(end), (F.col("hour") + 1) * 60)
    begin = F.greatest(time_of_day("as_of") / F.lit(MICROS_PER_MINUTE), F.col("hour") * 60)
    return hours.where(begin < stop).select(
        *ANCHOR, "hour", (midnight + F.make_dt_interval(mins=stop)).alias("stop"), ((stop - begin) / (stop - F.col("hour") * 60)).alias("share")
    )


def hourly_covers_forecast(t: PosTables, config: PacingConfig = DEFAULT_CONFIG, split: dt.date = SPLIT_DATE) -> DataFrame:
    """Guests of each remaining clock hour, for the anchors dated ``split`` or later.

    Hours that the anchor or the end of the service day cuts count from the anchor, or up
    to that end. Only days before ``split`` are learned from.
    """
    work_dir(t.tickets.sparkSession)
    hours = hour_changes(covers_by_minute(t, config), t.holidays, config).checkpoint()
    start = F.to_timestamp_ntz("day") + F.make_dt_interval(hours=F.col("hour"))
    past = hours.where((F.col("day") < F.lit(split)) & (F.col("day") > F.lit(config.base_date)))
    learned = _from_instants(past.select("store_id", start.alias("as_of"), F.col("hour").alias("now"), "so_far"), hours)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="added", maxIter=30, maxDepth=4, stepSize=0.1, seed=7),
    ]).fit(learned.where(F.col("added").isNotNull()))

    anchors = distinct_anchors(t.anchors).where(F.to_date("as_of") >= F.lit(split))
    slots = remaining_slots(anchors, config)
    asked = anchors.union(slots.select("store_id", "stop")).distinct()
    covers = AnchorFrames(t.replace(anchors=asked), config).covers().select(*ANCHOR, "covers").checkpoint()
    now = anchors.join(covers, ANCHOR).select(*ANCHOR, F.hour("as_of").alias("now"), F.col("covers").alias("so_far")).where(F.col("now") < HOURS)
    predicted = model.transform(_from_instants(now, hours)).select(*ANCHOR, "hour", "so_far", "prediction")
    ends = covers.select("store_id", F.col("as_of").alias("stop"), F.col("covers").alias("then"))
    order = Window.partitionBy(*ANCHOR).orderBy("hour")
    return slots.join(ends, ["store_id", "stop"]).join(predicted, [*ANCHOR, "hour"]).select(
        *ANCHOR, "hour",
        F.greatest(F.lit(0), F.round(F.col("prediction") * F.col("share"))).cast("long").alias("predicted_covers"),
        (F.col("then") - F.coalesce(F.lag("then").over(order), F.col("so_far"))).cast("long").alias("actual_covers"),
    )
