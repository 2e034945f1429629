"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpace.config import PacingConfig

MONEY = "decimal(19,4)"
WEIGHT = "decimal(15,3)"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MINUTES_PER_DAY = 1440


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_of_day(ts: Column | str) -> Column:
    """Microseconds since midnight of a wall-clock (TIMESTAMP_NTZ) value."""
    ts = col(ts)
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.to_date(ts)), ts)


def minute_of_day(ts: Column | str) -> Column:
    """Minute of the day, 0 to 1439, of a wall-clock value."""
    ts = col(ts)
    return (F.hour(ts) * 60 + F.minute(ts)).cast("int")


def on_whole_minute(ts: Column | str) -> Column:
    """True when the value has no seconds and no fraction of a second."""
    return (time_of_day(ts) % MICROS_PER_MINUTE) == 0


def int_div(num: Column, den: Column) -> Column:
    """Integral division truncating toward zero; NULL when den is 0 or NULL."""
    return F.call_function("div", num, F.nullif(den, F.lit(0)))


def trunc_div(num: Column, den: Column, scale: int, to: str = MONEY) -> Column:
    """num / den truncated toward zero at ``scale`` decimals; NULL when den is 0.

    Spark's decimal division rounds, so this divides scaled integers instead.
    """
    factor = F.lit(Decimal(10**scale))
    return (int_div(num * factor, den).cast("decimal(38,0)") / factor).cast(to)


def round_div(num: Column, den: Column, scale: int, to: str = MONEY) -> Column:
    """num / den rounded half away from zero at ``scale`` decimals, exactly.

    ``num * 10**scale`` must be a whole number (a decimal of at most ``scale``
    places); NULL when den is 0.
    """
    factor = F.lit(Decimal(10**scale))
    scaled = (num * factor).cast("decimal(38,0)")
    magnitude = int_div(F.abs(scaled) * 2 + F.abs(den), F.abs(den) * 2)
    signed = F.when((scaled < 0) != (den < 0), -magnitude).otherwise(magnitude)
    return (signed.cast("decimal(38,0)") / factor).cast(to)


def money(c: Column | str) -> Column:
    return col(c).cast(MONEY)


def weight(c: Column | str) -> Column:
    return col(c).cast(WEIGHT)


def zero_money() -> Column:
    return F.lit(Decimal("0")).cast(MONEY)


def zero_weight() -> Column:
    return F.lit(Decimal("0")).cast(WEIGHT)


def normalized_name(name: Column | str) -> Column:
    """Discount name as compared: trailing blanks removed, upper case; leading blanks kept."""
    return F.upper(F.rtrim(col(name)))


def status_is(status: Column | str, wanted: str) -> Column:
    """Tab status test: trailing blanks removed, case ignored; a leading blank is a different status."""
    return F.lower(F.rtrim(col(status))) == F.lit(wanted.lower())


def valid_item() -> Column:
    """Item lines that count: not cancelled and not transferred; a NULL flag drops the line."""
    return (F.col("cancelled") == F.lit(False)) & (F.col("transferred") == F.lit(False))


def valid_discount() -> Column:
    """Discounts that count: positive and not cancelled; a NULL flag drops the row."""
    return (F.col("amount") > 0) & (F.col("cancelled") == F.lit(False))


def partner_exact(name: Column | str, config: PacingConfig) -> Column:
    return normalized_name(name) == F.lit(config.partner_name)


def partner_keyword(name: Column | str, config: PacingConfig) -> Column:
    return normalized_name(name).contains(config.partner_keyword)


def other_named(name: Column | str, config: PacingConfig) -> Column:
    return col(name).isNotNull() & (normalized_name(name) != F.lit(config.partner_name))


def month_start(d: Column | str) -> Column:
    return F.trunc(col(d), "month")


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def sum_if(value: Column | str, cond: Column) -> Column:
    return F.sum(F.when(cond, col(value)))


def direction(value: Column, other: Column) -> Column:
    """'up', 'flat' or 'down' of value against other."""
    return F.when(value > other, "up").when(value == other, "flat").otherwise("down")
