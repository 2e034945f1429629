"""Import of a register system's own export through a mapping that the user supplies.

The mapping says, for each table used here, which relations of the export hold its
rows, what their columns are called and which coded values stand for ours::

    Mapping = {
        "operations": TableMapping(
            relations={"ops_now": {"origin": "live"}, "ops_old": {"origin": "archive"}},
            columns={"business_date": "acct_date", "op_type": "kind"},
            values={"op_type": {"S": "sale"}},
        ),
        ...
    }

Each table is scanned once: rows are typed, counted and written in the same pass.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpace.sources.ingest import with_day
from tillpace.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class TableMapping:
    """Where one table's rows come from.

    relations: the relations that together hold them, each with the columns it sets to a fixed value.
    columns: names in the export of the columns that are called otherwise there.
    values: for a column, the stored values to replace, each with ours; all other values stay.
    """

    relations: Mapping[str, Mapping[str, object]]
    columns: Mapping[str, str] = field(default_factory=dict)
    values: Mapping[str, Mapping[object, object]] = field(default_factory=dict)

    def source_column(self, name: str) -> str | None:
        """What a column is called in the export; None if the import sets it."""
        return None if any(name in fixed for fixed in self.relations.values()) else self.columns.get(name, name)


def _value(source: Column, values: Mapping[object, object], to: T.DataType) -> Column:
    """A stored value under our name for it. A value that does not fit the column's type stops the import."""
    if not values:
        return source.cast(to)
    cases = [(source == F.lit(stored), F.lit(ours).cast(to)) for stored, ours in values.items()]
    first, *others = cases
    # Only text can hold values besides the coded ones; an unknown flag is a mistake in the mapping.
    rest = source.cast(to) if isinstance(to, T.StringType) else F.when(source.isNotNull(), F.raise_error(F.lit(f"value without a mapping to {to.simpleString()}")).cast(to))
    return reduce(lambda chain, case: chain.when(*case), others, F.when(*first)).otherwise(rest)


def read_export(spark: SparkSession, root: str, name: str, mapping: TableMapping, fmt: str = "parquet") -> DataFrame:
    """One table under our names, types and values, from all its relations; repeated rows stay repeated."""
    parts = []
    for relation, fixed in mapping.relations.items():
        rows = spark.read.format(fmt).load(f"{root}/{relation}.{fmt}")
        parts.append(rows.select(*[
            F.lit(fixed[f.name]).cast(f.dataType).alias(f.name) if f.name in fixed
            else _value(F.col(f"`{mapping.columns.get(f.name, f.name)}`"), mapping.values.get(f.name, {}), f.dataType).alias(f.name)
            for f in SCHEMAS[name].fields
        ]))
    return reduce(DataFrame.unionByName, parts)


def import_table(spark: SparkSession, root: str, target: str, name: str, mapping: TableMapping, fmt: str = "parquet") -> list[tuple]:
    """Write one table under ``target`` in the layout of ingested tables; returns its columns with their counts."""
    rows, days = with_day(read_export(spark, root, name, mapping, fmt), name)
    if days:
        rows = rows.hint("rebalance", *[F.col(day) for day in days])
    columns = SCHEMAS[name].fieldNames()
    counts = Observation()
    counted = rows.observe(counts, F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"null {c}") for c in columns])
    writer = counted.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(*days) if days else writer).parquet(f"{target}/{name}")
    found = counts.get
    return [(name, c, mapping.source_column(c), found["rows"], found[f"null {c}"]) for c in columns]


def import_pos_export(spark: SparkSession, root: str, target: str, mappings: Mapping[str, TableMapping], fmt: str = "parquet") -> DataFrame:
    """Import all mapped tables of the export under ``root`` into typed tables under ``target``.

    ``read_pos_tables(spark, target, suffix=False)`` reads them. Returns a row for each
    column written: where it came from (NULL if the import set it), the table's rows and how many of them are NULL there.
    """
    rows = [row for name, mapping in mappings.items() for row in import_table(spark, root, target, name, mapping, fmt)]
    return spark.createDataFrame(rows, "table_name string, column_name string, source_column string, rows long, nulls long")
