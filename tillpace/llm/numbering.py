"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, group: str) -> DataFrame:
    """Add ``number``, counting from 0 within each value of ``group``.

    rows must be a stored table with a column ``row`` that monotonically_increasing_id
    gave it when it was written. The high bits of that id name the writing task. Rows
    are numbered within each task, and the sizes of earlier tasks are added, so a
    group with most of the rows never meets in one place.
    """
    rows = rows.withColumn("task", F.shiftright("row", 33))
    before = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy(group, "task").agg(F.count("*").alias("n")).select(
        group, "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")
    )
    own = F.row_number().over(Window.partitionBy(group, "task").orderBy("row")) - 1
    return rows.withColumn("own", own).join(earlier, [group, "task"]).withColumn("number", F.col("own") + F.col("earlier")).drop("own", "earlier", "task")
