"""Time-slot arithmetic in exact 64-bit microseconds.

Windows are aligned to the Unix epoch in UTC. All arithmetic is on ``unix_micros`` so it
is independent of the session time zone and free of floating-point rounding.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
          "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def duration_us(spec: str | int) -> int:
    """Parse ``"60 seconds"``, ``"10 min"``, ``"1 hour"`` (or a number of micros)."""
    if isinstance(spec, int):
        return spec
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", spec)
    if not m:
        raise ValueError(f"bad duration: {spec!r}")
    n, unit = int(m.group(1)), m.group(2).lower()
    for name, us in MICROS.items():
        if unit in (name, name + "s") or (unit in ("s", "sec", "secs") and name == "second") \
                or (unit in ("min", "mins", "m") and name == "minute") \
                or (unit in ("h", "hr", "hrs") and name == "hour") \
                or (unit in ("d",) and name == "day") or (unit in ("ms",) and name == "millisecond"):
            return n * us
    raise ValueError(f"bad duration unit: {spec!r}")


def micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def slot_start_us(ts: Column | str, step_us: int) -> Column:
    """Start (in micros) of the epoch-aligned slot of length ``step_us`` holding ``ts``."""
    x = micros(ts)
    return x - F.pmod(x, F.lit(step_us))


def slot_end_us(ts: Column | str, step_us: int) -> Column:
    """First slot boundary strictly above ``ts``: the end of the slot that holds it."""
    return slot_start_us(ts, step_us) + F.lit(step_us)


def to_ts(us: Column) -> Column:
    return F.timestamp_micros(us)


def floor_ts(ts: Column | str, step_us: int) -> Column:
    """``ts`` truncated to its epoch-aligned slot, as a timestamp (e.g. the hour)."""
    return to_ts(slot_start_us(ts, step_us))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(slot_start_us(ts, MICROS["day"]) / F.lit(MICROS["day"])).cast("int"))
