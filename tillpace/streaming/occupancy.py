"""Streaming occupancy: last reading of each minute window, and the per-day closing latch.

Neither query keeps state between batches: what is known lies in its table, where late
rows of any age still find their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpace.config import DEFAULT_CONFIG, PacingConfig
from tillpace.sources.sinks import pass_samples, read_passed_samples
from tillpace.sources.versions import VersionedTable

WINDOW_KEY = ["store_id", "window_start"]


def window_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, WINDOW_KEY, order=("sampled_at",))


def stream_occupancy(samples: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep, per store and one-minute window, the reading with the greatest sampled_at."""
    table = window_table(samples.sparkSession, path)

    def put(batch: DataFrame, number: int) -> None:
        windows = batch.withColumn("window_start", F.window("sampled_at", "1 minute").start)
        latest = windows.groupBy(*WINDOW_KEY).agg(F.max(F.struct("sampled_at", "open_tabs")).alias("reading"))
        table.change(latest.select(*WINDOW_KEY, "reading.*"), number)

    writer = samples.writeStream.foreachBatch(put).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_occupancy_windows(spark: SparkSession, path: str) -> DataFrame:
    return window_table(spark, path).read().select(*WINDOW_KEY, "open_tabs")


def stream_until_close(
    samples: DataFrame, path: str, checkpoint: str, config: PacingConfig = DEFAULT_CONFIG, trigger: dict | None = None
) -> StreamingQuery:
    """Pass occupancy samples until each store-day's first empty reading from the closing hour on.

    Samples behind a known close are dropped as they arrive. A close that arrives late
    also takes back the samples behind it that were passed before.
    """
    writer = samples.writeStream.foreachBatch(lambda batch, number: pass_samples(batch, path, number, config)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_until_close(spark: SparkSession, path: str) -> DataFrame:
    return read_passed_samples(spark, path)
