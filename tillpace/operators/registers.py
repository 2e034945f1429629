"""One history of operations from both sources, and what the register took against what was due.

The live source and the archive hold copies of the same operations. The measures
of a snapshot count both, as the register system does; the history built here
takes each operation from one side only, so that no sale counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpace.config import DEFAULT_CONFIG, PacingConfig
from tillpace.functions.columns import MONEY, count_if, valid_discount, valid_item
from tillpace.operators.checks import OP_KEY, usable_payments
from tillpace.sources.pos import PosTables

OPERATION = ["store_id", "operation_id"]
# Differences below this many currency units are rounding, not gaps.
GAP = 0.05


def consolidate_operations(t: PosTables) -> DataFrame:
    """One row per operation with its sale details and payments, all from one source.

    If both sources have the operation, the one whose sale is closed is taken,
    and the live one if that does not decide. Sale details and payments without
    an operation in their own source are left out.
    """
    operations = t.operations.groupBy(*OP_KEY).agg(F.max(F.struct("business_date", "op_type", "cancelled")).alias("o"))
    sales = t.sale_operations.groupBy(*OP_KEY).agg(F.max(F.struct("closed", "closed_at", "sale_mode_id", "party_size")).alias("s"))
    takings = usable_payments(t.payments).groupBy(*OP_KEY).agg(F.count("*").alias("payments"), F.sum("amount").alias("paid"))
    sides = operations.join(sales, OP_KEY, "left").join(takings, OP_KEY, "left")
    choice = F.struct(F.coalesce("s.closed", F.lit(False)), F.col("origin") == "live")
    taken = sides.groupBy(*OPERATION).agg(F.max_by(F.struct("origin", "o", "s", "payments", "paid"), choice).alias("x"))
    return taken.select(
        *OPERATION, "x.origin", "x.o.business_date", "x.o.op_type", "x.o.cancelled",
        "x.s.sale_mode_id", "x.s.party_size", "x.s.closed", "x.s.closed_at",
        F.coalesce("x.payments", F.lit(0)).cast("long").alias("payments"),
        F.coalesce("x.paid", F.lit(0)).cast(MONEY).alias("paid"),
    )


def sale_dues(t: PosTables, config: PacingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each closed sale with what was due, what was paid and its kind of gap: unpaid, short, over or none.

    Due is the value of the sale's valid item lines less its valid discounts. A
    repeated item line counts once.
    """
    sales = consolidate_operations(t).where((F.col("op_type") == config.sale_op_type) & ~F.col("cancelled") & F.col("closed"))
    # Lines are dealt by sale, so removing repeats and summing share one shuffle.
    lines = t.sale_items.where(valid_item()).select(*OPERATION, "line_id", "amount").repartition(*OPERATION)
    items = lines.dropDuplicates([*OPERATION, "line_id"]).groupBy(*OPERATION).agg(F.sum("amount").alias("items"))
    discounts = t.discounts.where(valid_discount()).groupBy(*OPERATION).agg(F.sum("amount").alias("less"))
    due = (F.coalesce("items", F.lit(0)) - F.coalesce("less", F.lit(0))).cast(MONEY)
    gap = F.lit(GAP).cast(MONEY)
    kind = (
        F.when((F.col("payments") == 0) & (F.col("due") >= gap), "unpaid")
        .when((F.col("payments") > 0) & (F.col("due") - F.col("paid") >= gap), "short")
        .when((F.col("payments") > 0) & (F.col("paid") - F.col("due") >= gap), "over")
    )
    return (
        sales.join(items, OPERATION, "left").join(discounts, OPERATION, "left").withColumn("due", due)
        .select(*OPERATION, "business_date", "payments", "due", "paid", kind.alias("gap"))
    )


def register_totals(dues: DataFrame) -> DataFrame:
    """Sales, dues, takings and gaps per store and business day."""
    return dues.groupBy("store_id", "business_date").agg(
        F.count("*").alias("sales"),
        F.sum("due").cast(MONEY).alias("due"),
        F.sum("paid").cast(MONEY).alias("paid"),
        (F.sum("paid") - F.sum("due")).cast(MONEY).alias("difference"),
        *[count_if(F.col("gap") == kind).alias(f"{kind}_sales") for kind in ("unpaid", "short", "over")],
    )
