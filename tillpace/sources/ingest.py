"""Validated ingestion of the raw POS files into typed tables.

Each source is scanned with an explicit schema (the file's own column types
for the declared columns), then every column is cast to its declared type
with try_cast. A row is quarantined, with the reasons, when a value does not
fit its declared type or a column promised never NULL is NULL. All other
rows are written unchanged, repeats and odd text included, partitioned by
day; quarantined rows go to ``_quarantine/<table>``. A rerun replaces the tables,
so counts never double. A value that the cast would change does not fit either.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpace.sources.schemas import NOT_NULL, PARTITION_DAY, SCHEMAS

REASON = "quarantine_reason"
DAY = "day"


def source_schema(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> T.StructType:
    """Explicit read schema: each declared column with the type the files store it in."""
    stored = {f.name: f.dataType for f in spark.read.format(fmt).load(path).schema.fields}
    return T.StructType([
        T.StructField(f.name, stored.get(f.name, f.dataType), True) for f in SCHEMAS[name].fields
    ])


def _changed(src: F.Column, typed: F.Column, stored: T.DataType, declared: T.DataType) -> F.Column:
    """Whether a cast value differs from the source value, as when decimals are rounded away."""
    if isinstance(stored, T.StringType):
        if not isinstance(declared, (T.DecimalType, T.IntegralType)):
            return F.lit(False)
        exact = T.DecimalType(38, 10)
        return ~src.try_cast(exact).eqNullSafe(typed.cast(exact)) | ~src.try_cast("double").eqNullSafe(typed.cast("double"))
    return ~typed.cast(stored).eqNullSafe(src)


def validate(raw: DataFrame, name: str) -> DataFrame:
    """Declared columns cast to their types, plus the quarantine reason ('' when the row is valid)."""
    cols, problems = [], []
    present = {f.name: f.dataType for f in raw.schema.fields}
    for f in SCHEMAS[name].fields:
        if f.name in present:
            src = F.col(f.name)
            if present[f.name] == f.dataType:
                typed = src
            else:
                typed = src.try_cast(f.dataType)
                misfit = src.isNotNull() & (typed.isNull() | _changed(src, typed, present[f.name], f.dataType))
                problems.append(F.when(misfit, F.lit(f"{f.name} does not fit {f.dataType.simpleString()}")))
        else:
            typed = F.lit(None).cast(f.dataType)
        if f.name in NOT_NULL[name]:
            problems.append(F.when(typed.isNull(), F.lit(f"{f.name} is null")))
        cols.append(typed.alias(f.name))
    return raw.select(*cols, F.concat_ws("; ", *problems).alias(REASON))


def with_day(df: DataFrame, name: str) -> tuple[DataFrame, list[str]]:
    """The partition column of a fact table: its business date, or the date of its timestamp.

    Tables with a business date are partitioned by that column itself, so
    filters on it skip whole folders; tables without a date stay unpartitioned.
    """
    col = PARTITION_DAY.get(name)
    if col is None:
        return df, []
    if dict(df.dtypes).get(col) == "date":
        return df, [col]
    return df.withColumn(DAY, F.to_date(F.col(col))), [DAY]


def ingest_table(spark: SparkSession, source: str, target: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Validate one table and write it; returns its one-row count summary.

    Rows are counted while they are written. Only a source with rows to quarantine is scanned again, for those.
    """
    raw = spark.read.schema(source_schema(spark, source, name, fmt)).format(fmt).load(source)
    checked = validate(raw, name)
    # A repeated task may count its rows twice here, so this only tells whether there are any.
    problems, written = Observation(), Observation()
    seen = checked.observe(problems, F.count_if(F.col(REASON) != "").alias("rows"))
    good, parts = with_day(seen.where(F.col(REASON) == "").drop(REASON), name)
    # Rows of a day are gathered into few files; large days are split again. The whole table is
    # replaced, so a corrected input that lacks a day leaves nothing of it behind.
    good = good.hint("rebalance", *[F.col(p) for p in parts]) if parts else good
    writer = good.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(*parts) if parts else writer).parquet(f"{target}/{name}")
    quarantine_path = f"{target}/_quarantine/{name}"
    bad = checked.where(F.col(REASON) != "") if problems.get["rows"] else spark.createDataFrame([], checked.schema)
    bad.write.mode("overwrite").parquet(quarantine_path)
    quarantined = spark.read.parquet(quarantine_path).count()
    counts = [(name, written.get["rows"] + quarantined, quarantined, written.get["rows"])]
    return spark.createDataFrame(counts, "table_name string, rows_read long, rows_quarantined long, rows_written long")


def ingest_pos_tables(
    spark: SparkSession, source_root: str, target: str, tables: tuple[str, ...] = tuple(SCHEMAS), fmt: str = "parquet"
) -> DataFrame:
    """Ingest every POS table under ``source_root`` into typed tables under ``target``.

    Returns one row per table with rows_read, rows_quarantined and rows_written.
    """
    summaries = [ingest_table(spark, f"{source_root}/{n}.{fmt}", target, n, fmt) for n in tables]
    return reduce(DataFrame.unionByName, summaries)
