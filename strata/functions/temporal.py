"""Date, time and position columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The city service box in degrees, edges included.
CITY_BOX = {"lon": (-74.05, -73.75), "lat": (40.58, 40.90)}


def duration_minutes(start: Column, end: Column, scale: int = 2) -> Column:
    """Minutes from ``start`` to ``end``, each time truncated to whole seconds, rounded half up.

    ``unix_timestamp`` of a ``timestamp_ntz`` reads the wall clock without a
    time zone, so a daylight-saving change does not add or remove an hour.
    The seconds are whole, so rounding half up (away from zero) is
    ``floor((|s| * 10^scale + 30) / 60)`` in whole hundredths: exact, since a
    quotient that is not whole lies at least 1/60 from the next integer, and
    much cheaper than a decimal rounding per row.
    """
    seconds = F.unix_timestamp(end) - F.unix_timestamp(start)
    units = 10 ** scale
    hundredths = F.floor((F.abs(seconds) * F.lit(units) + F.lit(30)) / F.lit(60.0))
    return F.signum(seconds) * hundredths / F.lit(float(units))


def date_key(day: Column) -> Column:
    """The date as a ``yyyyMMdd`` integer."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def weekend_flag(day: Column) -> Column:
    """1 on Saturday or Sunday, otherwise 0 (NULL for a NULL date)."""
    dow = F.dayofweek(day)
    return F.when(dow.isin(1, 7), 1).when(dow.isNotNull(), 0).cast("int")


def in_box(
    lon: Column,
    lat: Column,
    lon_range: tuple[float, float] = CITY_BOX["lon"],
    lat_range: tuple[float, float] = CITY_BOX["lat"],
) -> Column:
    """True when the point lies in the box, edges included; a NULL coordinate is outside."""
    inside = lon.between(lon_range[0], lon_range[1]) & lat.between(lat_range[0], lat_range[1])
    return F.coalesce(inside, F.lit(False))
