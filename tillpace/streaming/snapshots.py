"""Live refresh of the flagship snapshot while POS rows arrive.

One query reads all seven fact tables, so each refresh takes in whatever has arrived in
any of them. It keeps sums that new rows only add to: each measure by store, day and
slot between the asked times of day (see ``operators.daily``), the parts of each check,
and the last change of each tab before every asked instant. A refresh gets the sums
that changed, stores them, and recomputes only the anchors that they can change. It
reads stored sums and never the rows behind them, however long the history is. Late
rows and cancellations are rows like any other.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpace.config import DEFAULT_CONFIG, PacingConfig
from tillpace.functions.columns import MONEY, status_is
from tillpace.operators.calendar import distinct_anchors
from tillpace.operators.checks import check_sums, parts_of_checks, settled_sums
from tillpace.operators.daily import MEASURES, SLOT, anchor_day_facts, cut_index, fact_measures, in_slots, store_cuts
from tillpace.operators.measures import ANCHOR, AnchorFrames
from tillpace.sources.pos import PosTables
from tillpace.sources.schemas import SCHEMAS
from tillpace.sources.versions import VersionedTable

FACT_STREAMS = ("tickets", "sale_items", "discounts", "tab_events", "operations", "sale_operations", "payments")
STATIC_TABLES = ("sale_modes", "holidays", "anchors")

# What a sum is of: a slot of one of the three fact tables, a check, or a tab between two instants.
SUM_KEY = ["kind", *SLOT, "item", "origin"]
TAB = "tab"
FACTS = [m for name in MEASURES for m in MEASURES[name]]


def store_instants(anchors: DataFrame) -> DataFrame:
    """Per store, its anchors' instants in order."""
    return distinct_anchors(anchors).groupBy("store_id").agg(F.array_sort(F.collect_set("as_of")).alias("instants"))


def parts_of_sums(rows: dict[str, DataFrame], anchors: DataFrame, config: PacingConfig) -> DataFrame:
    """Every row of the fact tables as its part of one sum, with SUM_KEY and the measures that it adds to."""
    cuts, instants = store_cuts(anchors), store_instants(anchors)
    spark = anchors.sparkSession
    tables = PosTables(**{name: rows.get(name, spark.createDataFrame([], schema)) for name, schema in SCHEMAS.items()})
    parts = [in_slots(fact_measures(tables, name, config), cuts).withColumn("kind", F.lit(name)) for name in MEASURES]
    parts.append(parts_of_checks(tables, config))
    # An instant sees the changes up to it, so a tab's last change between two instants is all that matters.
    number = F.size(F.filter("instants", lambda instant: instant < F.col("changed_at")))
    is_open = status_is("status", config.open_status).cast("int").alias("is_open")
    tabs = tables.tab_events.join(instants, "store_id").where(F.col("changed_at") <= F.element_at("instants", -1)).select(
        "store_id", F.col("tab_id").alias("item"), number.alias("slot"), F.struct("changed_at", "change_id", is_open).alias("change"),
        F.lit(TAB).alias("kind"),
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*parts, tabs])


def summed(parts: DataFrame) -> DataFrame:
    """One row for each sum."""
    return parts.groupBy(*SUM_KEY).agg(*[F.sum(m).alias(m) for m in FACTS], *check_sums(), F.max("change").alias("change"))


class SummedFrames(AnchorFrames):
    """The snapshot's frames over stored sums instead of fact tables."""

    def __init__(self, sums: DataFrame, anchors: DataFrame, all_anchors: DataFrame, static: dict[str, DataFrame], config: PacingConfig):
        spark = sums.sparkSession
        empty = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
        super().__init__(PosTables(**(empty | static | {"anchors": anchors})), config)
        self.sums, self.all_anchors = sums, all_anchors

    @cached_property
    def cuts(self) -> DataFrame:
        """The cuts that the sums were made for: those of all anchors, also of the ones not asked for now."""
        return store_cuts(self.all_anchors)

    @cached_property
    def day_facts(self) -> DataFrame:
        sums = self.sums.where(F.col("kind").isin(*MEASURES)).select(*SLOT, *FACTS)
        return anchor_day_facts(cut_index(sums, self.cuts), self.days.where("comparable OR in_month"))

    @cached_property
    def paid(self) -> DataFrame:
        checks = settled_sums(self.sums, self.t.sale_modes).withColumnRenamed("business_date", "a_date")
        seen = self.anchors.join(checks, ["store_id", "a_date"]).where(F.col("closed_at") <= F.col("as_of"))
        return seen.groupBy(*ANCHOR).agg(F.sum("guests").alias("paid_covers"), F.sum("takings").cast(MONEY).alias("paid_total"))

    @cached_property
    def open_tab_counts(self) -> DataFrame:
        is_open = F.col("change.is_open")
        order = Window.partitionBy("store_id", "item").orderBy("slot")
        steps = self.sums.where(F.col("kind") == TAB).select("store_id", "slot", (is_open - F.lag(is_open, 1, 0).over(order)).alias("step"))
        by_instant = steps.groupBy("store_id", "slot").agg(F.sum("step").alias("step"))
        numbered = store_instants(self.all_anchors).select("store_id", F.posexplode("instants").alias("number", "as_of"))
        seen = self.keys.join(numbered, ANCHOR).join(by_instant, "store_id").where(F.col("slot") <= F.col("number"))
        return seen.groupBy(*ANCHOR).agg(F.sum("step").alias("tabs_n"))


def changed_from(changes: DataFrame) -> DataFrame:
    """Per store, the first date whose anchors some changed sums can change; a check without its date changes none yet."""
    day = F.coalesce("day", "business_date", F.to_date("change.changed_at"))
    return changes.where(day.isNotNull()).groupBy("store_id").agg(F.min(day).alias("from_day"))


def stream_snapshots(spark: SparkSession, sources: dict[str, DataFrame], static: dict[str, DataFrame],
                     path: str, checkpoint: str, config: PacingConfig = DEFAULT_CONFIG, trigger: dict | None = None) -> StreamingQuery:
    """Start the query that keeps the snapshot table at ``path`` up to date; ``read_snapshots`` reads it at any time.

    ``sources`` maps each fact table to its streaming DataFrame; static holds sale_modes,
    holidays and anchors. By default the query ends after the rows that are there; with
    ``trigger={"processingTime": "1 minute"}`` it refreshes every minute until it is
    stopped. Every anchor has a row from the start, also in stores without data.
    The sums are made for the instants in ``anchors``: other anchors need a new path and checkpoint.
    """
    anchors = distinct_anchors(static["anchors"])
    snapshots = VersionedTable(spark, f"{path}/snapshots", ANCHOR)
    sums = VersionedTable(spark, f"{path}/sums", SUM_KEY)
    asked = VersionedTable(spark, f"{path}/anchors", ANCHOR)
    known = asked.read()
    if known is None:
        nothing = summed(parts_of_sums({}, anchors, config))
        snapshots.change(SummedFrames(nothing, anchors, anchors, static, config).kpi_snapshot(), -1)
        asked.change(anchors, 0)
    elif known.exceptAll(anchors).union(anchors.exceptAll(known)).count():
        raise ValueError(f"the table at {path} was made for other anchors")

    def refresh(batch: DataFrame, number: int) -> None:
        changes = sums.change(batch, number)
        affected = changed_from(changes)
        again = anchors.join(affected, "store_id").where(F.to_date("as_of") >= F.col("from_day")).select(*ANCHOR)
        kept = sums.read().join(affected, "store_id", "left_semi")
        snapshots.change(SummedFrames(kept, again, anchors, static, config).kpi_snapshot(), number)

    new = summed(parts_of_sums(sources, anchors, config))
    return (
        new.writeStream.outputMode("update").foreachBatch(refresh)
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTable(spark, f"{path}/snapshots", ANCHOR).read()
