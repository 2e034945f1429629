"""Scan of the point-of-sale relations with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillpace.sources.schemas import SCHEMAS

POS_TABLES = tuple(SCHEMAS)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", suffix: bool = True,
               columns: dict[str, str] | None = None) -> DataFrame:
    """Read one POS table with its schema: ``{root}/{name}.{fmt}`` (file or folder), or ``{root}/{name}``.

    The second form reads the typed tables written by ingestion, whose day
    partitions let filters on dates skip whole folders. ``columns`` maps column
    names used here to those in the files, where a register system names them otherwise.
    """
    if columns:
        schema = StructType([StructField(columns.get(f.name, f.name), f.dataType) for f in SCHEMAS[name].fields])
        table = spark.read.schema(schema).format(fmt).load(f"{root}/{name}.{fmt}" if suffix else f"{root}/{name}")
        return table.select(*[F.col(f"`{columns.get(f, f)}`").alias(f) for f in SCHEMAS[name].fieldNames()])
    if suffix:
        return spark.read.schema(SCHEMAS[name]).format(fmt).load(f"{root}/{name}.{fmt}")
    table = spark.read.schema(SCHEMAS[name]).format(fmt).load(f"{root}/{name}")
    return table.select(*SCHEMAS[name].fieldNames())


@dataclass(frozen=True)
class PosTables:
    """The POS relations one pacing run reads; all lazily scanned DataFrames."""

    tickets: DataFrame
    operations: DataFrame
    sale_operations: DataFrame
    payments: DataFrame
    sale_modes: DataFrame
    tab_events: DataFrame
    sale_items: DataFrame
    discounts: DataFrame
    holidays: DataFrame
    anchors: DataFrame
    occupancy_samples: DataFrame

    def replace(self, **frames: DataFrame) -> "PosTables":
        values = {name: getattr(self, name) for name in POS_TABLES}
        values.update(frames)
        return PosTables(**values)


def read_pos_tables(spark: SparkSession, root: str, fmt: str = "parquet", suffix: bool = True,
                    columns: dict[str, dict[str, str]] | None = None) -> PosTables:
    """Scan all eleven POS tables under ``root``; nothing is read until an action runs.

    With ``suffix=False`` the tables are the folders written by ingestion.
    ``columns`` holds a mapping of column names for each table that needs one.
    """
    return PosTables(**{name: read_table(spark, root, name, fmt, suffix, (columns or {}).get(name)) for name in POS_TABLES})
