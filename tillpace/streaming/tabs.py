"""Live open-tab count per store, maintained from the tab status log as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpace.config import DEFAULT_CONFIG, PacingConfig
from tillpace.functions.columns import status_is
from tillpace.sources.versions import VersionedTable

TAB = ["store_id", "tab_id"]


def tab_table(spark: SparkSession, path: str) -> VersionedTable:
    """The latest change of every tab, by time and then by change_id."""
    return VersionedTable(spark, path, TAB, order=("changed_at", "change_id"))


def stream_open_tabs(
    tab_events: DataFrame, path: str, checkpoint: str, config: PacingConfig = DEFAULT_CONFIG,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep each tab's latest change in the table at ``path``.

    The table itself settles which change is the latest, so the query keeps no state,
    and late and repeated changes of any age find their place.
    """
    changes = tab_events.select(*TAB, "changed_at", "change_id", status_is("status", config.open_status).alias("is_open"))
    table = tab_table(tab_events.sparkSession, path)

    def put(batch: DataFrame, number: int) -> None:
        latest = batch.groupBy(*TAB).agg(F.max(F.struct("changed_at", "change_id", "is_open")).alias("change"))
        table.change(latest.select(*TAB, "change.*"), number)

    writer = changes.writeStream.foreachBatch(put).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_open_tab_counts(spark: SparkSession, path: str) -> DataFrame:
    """Open tabs per store: tabs whose latest change is open."""
    return tab_table(spark, path).read().groupBy("store_id").agg(F.count_if("is_open").alias("open_tabs"))
