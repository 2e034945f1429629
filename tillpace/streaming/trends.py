"""Streaming trend marks: each new snapshot against the store's previous one, state kept per store."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillpace.functions.columns import MONEY
from tillpace.operators.trends import TREND_METRICS
from tillpace.sources.versions import VersionedTable

TREND_KEY = ["store_id", "as_of", "metric"]


def _chain(key, frames, state: GroupState):
    """Compare each row's metrics with the previous row's, in as_of order; the first row compares with 0."""
    last = state.get if state.exists else (pd.Timestamp.min, *[Decimal(0)] * len(TREND_METRICS))
    rows = pd.concat(list(frames)).sort_values("as_of")
    rows = rows[rows["as_of"] > pd.Timestamp(last[0])]
    if not len(rows):
        return
    before = rows[list(TREND_METRICS)].shift()
    before.iloc[0] = list(last[1:])
    state.update((rows["as_of"].iloc[-1].to_pydatetime(), *rows[list(TREND_METRICS)].iloc[-1]))
    for metric in TREND_METRICS:
        value, previous = rows[metric], before[metric]
        yield pd.DataFrame({
            "store_id": key[0], "as_of": rows["as_of"], "metric": metric, "value": value, "previous": previous,
            "direction": np.select([value > previous, value == previous], ["up", "flat"], "down"),
        })


def stream_trends(snapshots: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Trend marks of snapshot rows that arrive per store in as_of order, possibly over many batches.

    Keyed state per store holds the last compared instant and the previous
    value of each metric, so the chain runs across batches and days. Rows at
    or before the stored instant are ignored.
    """
    metrics = snapshots.select("store_id", "as_of", *[F.col(m).cast(MONEY).alias(m) for m in TREND_METRICS])
    state_schema = ", ".join(["as_of timestamp_ntz"] + [f"{m} decimal(19,4)" for m in TREND_METRICS])
    marks = metrics.groupBy("store_id").applyInPandasWithState(
        _chain,
        outputStructType="store_id long, as_of timestamp_ntz, metric string, value decimal(19,4), "
                         "previous decimal(19,4), direction string",
        stateStructType=state_schema,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )

    table = VersionedTable(snapshots.sparkSession, path, TREND_KEY)
    writer = marks.writeStream.foreachBatch(lambda batch, number: table.change(batch, number)).outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_trends(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTable(spark, path, TREND_KEY).read().select("store_id", "as_of", "metric", "value", "previous", "direction")
