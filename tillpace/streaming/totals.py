"""Running gross sales, discounts and net per store and business day, as item and discount rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpace.functions.columns import MONEY, valid_discount, valid_item
from tillpace.sources.versions import VersionedTable

DAY_KEY = ["store_id", "business_date"]


def stream_daily_totals(items: DataFrame, discounts: DataFrame, path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Checkpointed streaming aggregation of valid items and discounts per store and business day.

    The totals live in Spark's state store; each batch emits the updated days
    and puts them into the totals table in place of their older totals.
    """
    amount = F.col("amount").cast(MONEY)
    none = F.lit(None).cast(MONEY)
    i = items.where(valid_item()).select(*DAY_KEY, amount.alias("gross"), none.alias("disc"))
    d = discounts.where(valid_discount()).select(*DAY_KEY, none.alias("gross"), amount.alias("disc"))
    totals = i.unionByName(d).groupBy(*DAY_KEY).agg(
        F.coalesce(F.sum("gross"), F.lit(0)).cast(MONEY).alias("gross_sales"),
        F.coalesce(F.sum("disc"), F.lit(0)).cast(MONEY).alias("discounts"),
    )

    table = VersionedTable(items.sparkSession, path, DAY_KEY)
    writer = totals.writeStream.foreachBatch(lambda batch, number: table.change(batch, number)).outputMode("update").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_daily_totals(spark: SparkSession, path: str) -> DataFrame:
    t = VersionedTable(spark, path, DAY_KEY).read()
    return t.select(*DAY_KEY, "gross_sales", "discounts", (F.col("gross_sales") - F.col("discounts")).cast(MONEY).alias("net"))
