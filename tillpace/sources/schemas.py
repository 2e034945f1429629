"""Explicit schemas of the point-of-sale tables.

Every source is read with one of these schemas, never inferred, so a file that
drifts from its declared types fails at the scan instead of silently changing types.
NOT_NULL lists the columns each table promises to fill; ingestion quarantines
rows that break the promise.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
WEIGHT = T.DecimalType(15, 3)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TICKETS = _schema(
    ("ticket_id", T.LongType()), ("store_id", T.LongType()), ("opened_at", T.TimestampNTZType()),
    ("subtotal", MONEY), ("cancelled", T.BooleanType()),
)
OPERATIONS = _schema(
    ("operation_id", T.LongType()), ("store_id", T.LongType()), ("origin", T.StringType()),
    ("business_date", T.DateType()), ("op_type", T.StringType()), ("cancelled", T.BooleanType()),
)
SALE_OPERATIONS = _schema(
    ("operation_id", T.LongType()), ("store_id", T.LongType()), ("origin", T.StringType()),
    ("sale_mode_id", T.IntegerType()), ("party_size", T.IntegerType()), ("closed", T.BooleanType()),
    ("closed_at", T.TimestampNTZType()),
)
PAYMENTS = _schema(
    ("payment_id", T.LongType()), ("operation_id", T.LongType()), ("store_id", T.LongType()),
    ("origin", T.StringType()), ("method", T.StringType()), ("amount", MONEY),
    ("cancelled", T.BooleanType()),
)
SALE_MODES = _schema(("sale_mode_id", T.IntegerType()), ("name", T.StringType()))
TAB_EVENTS = _schema(
    ("change_id", T.LongType()), ("store_id", T.LongType()), ("tab_id", T.LongType()),
    ("changed_at", T.TimestampNTZType()), ("status", T.StringType()),
)
SALE_ITEMS = _schema(
    ("line_id", T.LongType()), ("store_id", T.LongType()), ("operation_id", T.LongType()),
    ("business_date", T.DateType()), ("sold_at", T.TimestampNTZType()), ("group_id", T.IntegerType()),
    ("item_code", T.StringType()), ("description", T.StringType()), ("qty", WEIGHT),
    ("amount", MONEY), ("cancelled", T.BooleanType()), ("transferred", T.BooleanType()),
)
DISCOUNTS = _schema(
    ("discount_id", T.LongType()), ("store_id", T.LongType()), ("operation_id", T.LongType()),
    ("business_date", T.DateType()), ("received_at", T.TimestampNTZType()), ("name", T.StringType()),
    ("amount", MONEY), ("cancelled", T.BooleanType()),
)
HOLIDAYS = _schema(("day", T.DateType()), ("label", T.StringType()))
ANCHORS = _schema(("store_id", T.LongType()), ("as_of", T.TimestampNTZType()))
OCCUPANCY_SAMPLES = _schema(
    ("store_id", T.LongType()), ("sampled_at", T.TimestampNTZType()), ("open_tabs", T.LongType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "tickets": TICKETS,
    "operations": OPERATIONS,
    "sale_operations": SALE_OPERATIONS,
    "payments": PAYMENTS,
    "sale_modes": SALE_MODES,
    "tab_events": TAB_EVENTS,
    "sale_items": SALE_ITEMS,
    "discounts": DISCOUNTS,
    "holidays": HOLIDAYS,
    "anchors": ANCHORS,
    "occupancy_samples": OCCUPANCY_SAMPLES,
}

# Columns each table promises never to leave NULL.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "tickets": ("ticket_id", "store_id", "opened_at", "cancelled"),
    "operations": ("operation_id", "store_id", "origin", "business_date", "op_type", "cancelled"),
    "sale_operations": ("operation_id", "store_id", "origin", "sale_mode_id", "closed"),
    "payments": ("payment_id", "operation_id", "store_id", "origin", "method"),
    "sale_modes": ("sale_mode_id", "name"),
    "tab_events": ("change_id", "store_id", "tab_id", "changed_at", "status"),
    "sale_items": ("line_id", "store_id", "operation_id", "business_date", "sold_at", "item_code",
                   "description", "qty", "amount", "cancelled"),
    "discounts": ("discount_id", "store_id", "operation_id", "business_date", "received_at", "amount"),
    "holidays": ("day",),
    "anchors": ("store_id", "as_of"),
    "occupancy_samples": ("store_id", "sampled_at", "open_tabs"),
}

# Column whose date partitions each written table: a business date, or the date of an event time.
PARTITION_DAY: dict[str, str | None] = {
    "tickets": "opened_at",
    "operations": "business_date",
    "sale_operations": "closed_at",
    "payments": None,
    "sale_modes": None,
    "tab_events": "changed_at",
    "sale_items": "business_date",
    "discounts": "business_date",
    "holidays": None,
    "anchors": None,
    "occupancy_samples": "sampled_at",
}
