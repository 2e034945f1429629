"""Run parameters of the pacing jobs.

Everything a store chain would tune lives here, frozen, so that one object can
be passed through every operator and shipped to executors unchanged.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class PacingConfig:
    # History used for baselines starts the day after this date.
    base_date: dt.date = dt.date(2017, 1, 2)
    # Discount name of the partner company and the keyword of its staff visits.
    partner_name: str = "PARTNER TV"
    partner_keyword: str = "PARTNER"
    # Item groups reported as categories: drinks, food by weight (kg), desserts, confectionery.
    drinks_group: int = 9
    food_group: int = 12
    dessert_group: int = 4
    confectionery_group: int = 11
    # Sale modes whose guests are counted as people; other modes count services.
    people_modes: tuple[int, ...] = (3, 4)
    # Operation type of a sale and tab statuses, compared after trimming trailing blanks.
    sale_op_type: str = "sale"
    open_status: str = "open"
    closed_status: str = "closed"
    # Shifts: after evening_from the evening bounds apply, otherwise the lunch bounds.
    evening_from: str = "18:00:00"
    lunch_shift: tuple[str, str] = ("11:00", "17:00")
    evening_shift: tuple[str, str] = ("17:30", "23:59")
    # Service hours: service_start < time of day <= service_end.
    service_start: str = "11:30:00"
    service_end: str = "18:59:00"
    # First minute of the minute series (11:31) and its last (18:59).
    first_tick: str = "11:31:00"
    last_tick: str = "18:59:00"
    # From this hour on, the first empty occupancy reading closes the store's day.
    close_hour: int = 17
    # A tab untouched for longer than this while open is reported as stale.
    stale_after_hours: int = 12


DEFAULT_CONFIG = PacingConfig()


def clock_to_micros(clock: str) -> int:
    """'HH:mm' or 'HH:mm:ss' to microseconds since midnight."""
    parts = [int(p) for p in clock.split(":")]
    while len(parts) < 3:
        parts.append(0)
    h, m, s = parts
    return ((h * 60 + m) * 60 + s) * 1_000_000
