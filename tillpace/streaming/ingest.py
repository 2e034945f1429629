"""Continuous ingestion of newly landed POS files, with the batch job's validation and quarantine.

Each table runs two streaming queries over the same source: valid rows go to
the typed table, partitioned by day, and quarantined rows with their reasons
go to ``_quarantine/<table>``. Both use Spark's file sink, whose commit log
makes every micro-batch land exactly once across restarts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpace.sources.ingest import REASON, source_schema, validate, with_day
from tillpace.streaming.common import landed_stream, run_until_done

STREAMED_TABLES = (
    "tickets", "operations", "sale_operations", "payments", "tab_events", "sale_items", "discounts",
    "occupancy_samples",
)


def table_stream(spark: SparkSession, source_root: str, name: str, fmt: str = "parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    """The landed files of one table as a stream, with the types the files store."""
    schema = source_schema(spark, f"{source_root}/{name}.{fmt}", name, fmt)
    return landed_stream(spark, source_root, name, schema, fmt, files_per_batch)


def start_table_ingest(spark: SparkSession, source_root: str, target: str, checkpoints: str, name: str,
                       fmt: str = "parquet", files_per_batch: int | None = None, trigger: dict | None = None):
    """Start the two queries of one table; returns them."""
    checked = validate(table_stream(spark, source_root, name, fmt, files_per_batch), name)
    good, parts = with_day(checked.where(F.col(REASON) == "").drop(REASON), name)
    bad = checked.where(F.col(REASON) != "")
    trig = trigger or {"availableNow": True}
    w_good = good.writeStream.format("parquet").option("checkpointLocation", f"{checkpoints}/{name}")
    if parts:
        w_good = w_good.partitionBy(*parts)
    q_good = w_good.trigger(**trig).start(f"{target}/{name}")
    q_bad = (
        bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoints}/_quarantine/{name}")
        .trigger(**trig).start(f"{target}/_quarantine/{name}")
    )
    return q_good, q_bad


def ingest_counts(spark: SparkSession, source: str, target: str, name: str, fmt: str = "parquet") -> DataFrame:
    counts = [
        spark.read.format(fmt).load(source).agg(F.count("*").alias("rows_read")),
        spark.read.parquet(f"{target}/_quarantine/{name}").agg(F.count("*").alias("rows_quarantined")),
        spark.read.parquet(f"{target}/{name}").agg(F.count("*").alias("rows_written")),
    ]
    keyed = [c.withColumn("table_name", F.lit(name)) for c in counts]
    return reduce(lambda a, b: a.join(b, "table_name"), keyed).select(
        "table_name", "rows_read", "rows_quarantined", "rows_written"
    )


def stream_ingest_pos_tables(spark: SparkSession, source_root: str, target: str, checkpoints: str,
                             tables: tuple[str, ...] = STREAMED_TABLES, fmt: str = "parquet",
                             files_per_batch: int | None = None) -> DataFrame:
    """Drain every table's landed files into the typed tables, then return the per-table counts."""
    for name in tables:
        for q in start_table_ingest(spark, source_root, target, checkpoints, name, fmt, files_per_batch):
            run_until_done(q)
    return reduce(DataFrame.unionByName, [ingest_counts(spark, f"{source_root}/{name}.{fmt}", target, name, fmt)
                                          for name in tables])
