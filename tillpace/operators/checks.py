"""Settled sales: checks, paid guests and takings, from both the archive and the live source.

An operation is settled, within its own origin, when it is an uncancelled
sale, its sale row is closed, its sale mode is known and it has at least one
payment that is not cancelled (a NULL flag counts as not cancelled). Archive
and live are never matched with each other: an operation present on both
sides is counted twice, as the source system does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpace.config import DEFAULT_CONFIG, PacingConfig
from tillpace.functions.columns import MONEY, month_start, trunc_div
from tillpace.operators.calendar import distinct_anchors, prepare_anchors
from tillpace.sources.pos import PosTables

OP_KEY = ["store_id", "operation_id", "origin"]
# Marks the sums of checks where they lie among sums of other kinds.
CHECK = "check"


def usable_payments(payments: DataFrame) -> DataFrame:
    """Payments that are not cancelled; NULL cancelled counts as not cancelled."""
    return payments.where(F.coalesce(F.col("cancelled"), F.lit(False)) == F.lit(False))


def uncancelled_sales(operations: DataFrame, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    sales = operations.where((F.col("op_type") == config.sale_op_type) & (F.col("cancelled") == F.lit(False)))
    return sales.select(*OP_KEY, "business_date")


def closed_rows(sale_operations: DataFrame) -> DataFrame:
    """Details of the sales that are closed."""
    return sale_operations.where(F.col("closed") == F.lit(True)).select(*OP_KEY, "sale_mode_id", "party_size", "closed_at")


def closed_sales(t: PosTables, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Uncancelled sale operations whose sale row is closed, one per origin."""
    return uncancelled_sales(t.operations, config).join(closed_rows(t.sale_operations), OP_KEY)


def settled_operations(t: PosTables, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Settled checks on any day, each with its mode name, guests and takings.

    Payments are summed per operation first (NULL amounts as 0), so a split
    payment never counts the party twice. sale_modes is a fixed five-row
    dimension and is broadcast.
    """
    takings = (
        usable_payments(t.payments)
        .groupBy(*OP_KEY)
        .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0))).cast(MONEY).alias("total"))
    )
    modes = F.broadcast(t.sale_modes.select("sale_mode_id", F.upper("name").alias("mode_name")))
    return closed_sales(t, config).join(modes, "sale_mode_id").join(takings, OP_KEY)


def parts_of_checks(t: PosTables, config: PacingConfig) -> DataFrame:
    """What each row of operations, their sale rows and payments adds to its check."""
    sales = uncancelled_sales(t.operations, config).withColumn("sales", F.lit(1))
    closed = closed_rows(t.sale_operations).withColumn("closings", F.lit(1))
    paid = usable_payments(t.payments).select(*OP_KEY, F.coalesce("amount", F.lit(0)).alias("paid"))
    checks = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (sales, closed, paid))
    return checks.withColumnRenamed("operation_id", "item").withColumn("kind", F.lit(CHECK))


def check_sums() -> list[Column]:
    """A check from its parts. Copies of its rows are alike, so any of them gives its details."""
    return [
        F.sum("sales").alias("sales"), F.max("business_date").alias("business_date"),
        F.sum("closings").alias("closings"), F.max("sale_mode_id").alias("sale_mode_id"),
        F.max("party_size").alias("party_size"), F.max("closed_at").alias("closed_at"), F.sum("paid").alias("paid"),
    ]


def settled_sums(sums: DataFrame, sale_modes: DataFrame) -> DataFrame:
    """Settled checks among some sums: store_id, business_date, closed_at, guests and takings."""
    copies = F.col("sales") * F.col("closings")
    checks = sums.where((F.col("kind") == CHECK) & (copies > 0) & F.col("paid").isNotNull())
    return checks.join(F.broadcast(sale_modes.select("sale_mode_id")), "sale_mode_id").select(
        "store_id", "business_date", "closed_at", (F.col("party_size") * copies).alias("guests"), (F.col("paid") * copies).alias("takings")
    )


def settled_checks(t: PosTables, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per distinct anchor: today's checks settled by as_of, one per origin and operation."""
    a = prepare_anchors(t.anchors, t.holidays).select("store_id", "as_of", F.col("a_date").alias("business_date"))
    checks = settled_operations(t, config)
    return (
        a.join(checks, ["store_id", "business_date"])
        .where(F.col("closed_at") <= F.col("as_of"))
        .select("store_id", "as_of", "origin", "operation_id", "sale_mode_id", "mode_name", "party_size", "total")
    )


def paid_totals(t: PosTables, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per distinct anchor: guests of today's settled checks (NULL sizes ignored) and their takings."""
    checks = settled_checks(t, config)
    per_anchor = checks.groupBy("store_id", "as_of").agg(
        F.sum("party_size").alias("paid_covers"), F.sum("total").alias("paid_total"), F.count("*").alias("checks")
    )
    return distinct_anchors(t.anchors).join(per_anchor, ["store_id", "as_of"], "left").select(
        "store_id", "as_of",
        F.coalesce(F.col("paid_covers"), F.lit(0)).cast("long").alias("paid_covers"),
        F.coalesce(F.col("paid_total"), F.lit(0)).cast(MONEY).alias("paid_total"),
        F.coalesce(F.col("checks"), F.lit(0)).cast("long").alias("checks"),
    )


def sale_mode_summary(t: PosTables, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per anchor and sale mode: guests paid so far today, takings and takings per guest (truncated to cents)."""
    checks = settled_checks(t, config)
    g = checks.groupBy("store_id", "as_of", "sale_mode_id").agg(
        F.first("mode_name").alias("mode_name"),
        F.sum("party_size").cast("long").alias("paid_covers"),
        F.sum("total").cast(MONEY).alias("total"),
    )
    unit = F.when(F.col("sale_mode_id").isin(*config.people_modes), "people").otherwise("services")
    return g.select(
        "store_id", "as_of", "sale_mode_id", "mode_name", unit.alias("unit"), "paid_covers", "total",
        trunc_div(F.col("total"), F.col("paid_covers"), 2).alias("avg_spend"),
    )


def party_size_distribution(t: PosTables, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Settled checks per store, sale mode and party size over all days, each origin counted."""
    return (
        settled_operations(t, config)
        .groupBy("store_id", "sale_mode_id", "party_size")
        .agg(F.count("*").alias("checks"))
    )


def unpaid_closed_sales(t: PosTables, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Closed, uncancelled sales with no usable payment on their own side."""
    paid = usable_payments(t.payments).select(*OP_KEY)
    return closed_sales(t, config).join(paid, OP_KEY, "left_anti").select(
        "origin", "operation_id", "store_id", "business_date", "sale_mode_id", "party_size"
    )


def archive_live_overlap(t: PosTables) -> DataFrame:
    """Operations on both sides, with the closed state of the sale row on each side."""
    sides = t.operations.groupBy("store_id", "operation_id").agg(
        F.max(F.col("origin") == "archive").alias("in_archive"),
        F.max(F.col("origin") == "live").alias("in_live"),
        F.max(F.when(F.col("origin") == "live", F.col("business_date"))).alias("business_date"),
    )
    both = sides.where(F.col("in_archive") & F.col("in_live"))
    closed = t.sale_operations.groupBy("store_id", "operation_id").agg(
        F.max(F.when(F.col("origin") == "archive", F.col("closed"))).alias("closed_archive"),
        F.max(F.when(F.col("origin") == "live", F.col("closed"))).alias("closed_live"),
    )
    out = both.join(closed, ["store_id", "operation_id"], "left")
    return out.select(
        "store_id", "operation_id", "business_date", "closed_archive", "closed_live",
        (~F.col("closed_archive").eqNullSafe(F.col("closed_live"))).alias("states_differ"),
    )


def payment_method_mix(t: PosTables) -> DataFrame:
    """Monthly takings per store and payment method, by the operation's business month."""
    ops = t.operations.select(*OP_KEY, "business_date")
    pays = usable_payments(t.payments).join(ops, OP_KEY)
    return pays.groupBy("store_id", month_start("business_date").alias("month"), "method").agg(
        F.count("*").alias("payments"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).cast(MONEY).alias("amount"),
    )
