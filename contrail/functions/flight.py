"""Delay arithmetic on operated flights.

The delay pipeline's rules:

- ``total_delay`` is departure plus arrival delay, a missing delay counting as 0,
  so a flight with no delay data is on time;
- a flight is on time when that sum is at most 0 (no grace period; +10 and -10
  cancel out);
- cancelled and diverted flights are not treated apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_delay(departure: str = "departure_delay", arrival: str = "arrival_delay") -> Column:
    return F.coalesce(F.col(departure), F.lit(0)) + F.coalesce(F.col(arrival), F.lit(0))


def is_on_time(departure: str = "departure_delay", arrival: str = "arrival_delay") -> Column:
    return total_delay(departure, arrival) <= 0


def on_time_flag(departure: str = "departure_delay", arrival: str = "arrival_delay") -> Column:
    """1 when on time, else 0, as BIGINT."""
    return F.when(is_on_time(departure, arrival), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def delay_metrics() -> dict[str, Column]:
    """The two step-1 columns, for ``withColumns`` or ``select``."""
    return {
        "total_delay": total_delay().cast("bigint"),
        "on_time_performance": on_time_flag(),
    }


def flag_count(flag: Column) -> Column:
    """Rows where a boolean flag is true; NULL counts as false."""
    return F.sum(F.when(flag, F.lit(1)).otherwise(F.lit(0))).cast("bigint")
