"""Durable outputs: the per-minute occupancy log and the published reports.

Writing the same rows again never doubles them, and other days or stores stay in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpace.config import DEFAULT_CONFIG, PacingConfig
from tillpace.operators.occupancy import day_closes, latest_per_minute
from tillpace.session import work_dir
from tillpace.sources.versions import VersionedTable

SAMPLE_KEY = ["store_id", "sampled_at"]


def latch_tables(spark: SparkSession, path: str) -> tuple[VersionedTable, VersionedTable]:
    """Samples passed so far, and the first closing reading that each batch saw for a store's day."""
    return (
        VersionedTable(spark, f"{path}/samples", SAMPLE_KEY, partition="day"),
        VersionedTable(spark, f"{path}/closes", ["store_id", "day", "close"]),
    )


def within_closes(samples: DataFrame, closes: DataFrame) -> DataFrame:
    """Samples up to the first closing reading of their store's day."""
    first = closes.groupBy("store_id", "day").agg(F.min("close").alias("close"))
    rows = samples.join(first, ["store_id", "day"], "left")
    return rows.where(F.col("close").isNull() | (F.col("sampled_at") <= F.col("close"))).select(*samples.columns)


def pass_samples(samples: DataFrame, path: str, number: int, config: PacingConfig = DEFAULT_CONFIG) -> None:
    """Add samples to those under ``path`` as change ``number``, but for those behind the first closing reading of their day.

    A closing reading that comes late also takes back the samples behind it.
    """
    passed, closes = latch_tables(samples.sparkSession, path)
    closes.change(day_closes(samples, config).withColumnRenamed("closed_at", "close"), number)
    rows = within_closes(samples.select(*SAMPLE_KEY, "open_tabs", F.to_date("sampled_at").alias("day")), closes.read())
    passed.change(rows.dropDuplicates(SAMPLE_KEY), number)


def read_passed_samples(spark: SparkSession, path: str) -> DataFrame:
    passed, closes = latch_tables(spark, path)
    return within_closes(passed.read(), closes.read()).select(*SAMPLE_KEY, "open_tabs")


def write_occupancy_log(samples: DataFrame, path: str, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Create or extend the per-minute occupancy log at ``path`` and return its content.

    The log holds, per store, day and HH:mm minute, the open-tab count of the latest sample
    until the store closed that day. A later sample replaces a minute's count, and writing
    the same samples again changes nothing. What was logged before is not written again.
    """
    spark = samples.sparkSession
    pass_samples(samples, path, latch_tables(spark, path)[0].next_number(), config)
    return read_occupancy_log(spark, path)


def read_occupancy_log(spark: SparkSession, path: str) -> DataFrame:
    return latest_per_minute(read_passed_samples(spark, path)).select("store_id", "day", "minute", "open_tabs")


def publish_latest(reports: DataFrame, path: str) -> DataFrame:
    """Publish, per store, the report of its greatest as_of as one text document.

    Documents are written under ``path/store_id=<id>/``; publishing again
    replaces the documents of the stores published and leaves the others.
    Returns the published rows (store_id, as_of, report).
    """
    latest = reports.groupBy("store_id").agg(F.max_by(F.struct("as_of", "report"), "as_of").alias("r")).select(
        "store_id", F.col("r.as_of").alias("as_of"), F.col("r.report").alias("report")
    )
    # The reports are made once, for the documents and for the caller.
    work_dir(reports.sparkSession)
    latest = latest.checkpoint()
    latest.select("store_id", "report").repartition("store_id").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("store_id").text(path)
    return latest


def published_documents(spark: SparkSession, path: str) -> DataFrame:
    """The published documents, one row per store."""
    return spark.read.text(path, wholetext=True).select(F.col("store_id").cast("long"), F.col("value").alias("report"))


def write_operations_history(history: DataFrame, path: str) -> DataFrame:
    """Write consolidated operations by business day and return them; a rerun replaces the whole table.

    Each day is dealt to a few tasks, so a day has few files and a busy one is not a single task's work.
    """
    dealt = history.repartition("business_date", F.pmod(F.xxhash64("store_id", "operation_id"), F.lit(8)))
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("business_date").parquet(path)
    return history.sparkSession.read.schema(history.schema).parquet(path).select(*history.columns)
