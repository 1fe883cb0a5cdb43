"""Numeric columns: exact sums and means, percentages, rescaling.

Sums of money and distances are taken in whole units of the last decimal
(cents, hundredths of a mile) and divided back at the end.  A plain sum of doubles
depends on the order in which partitions are merged, so two runs over the same data on
a cluster can differ in the last bits.  Doubles add whole numbers exactly while the sum
stays below 2**53, 90 trillion dollars in cents, so reruns give identical tables.  Larger
and infinite values are summed as doubles are; no value is too large to be summed.
What a value has beyond ``scale`` decimals is summed apart, so finer
values lose nothing; for all others that part is exactly 0.  NaN counts as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def scaled_units(value: Column | str, scale: int = 2) -> Column:
    """``value`` in whole units of ``10 ** -scale``, still a double (NaN gives NULL)."""
    return F.rint(known(value) * F.lit(float(10 ** scale)))


def known(value: Column | str) -> Column:
    """``value`` with NaN, a missing figure, as NULL."""
    return F.nanvl(F.col(value) if isinstance(value, str) else value, F.lit(None).cast("double"))


def exact_sum(value: Column | str, scale: int = 2, over: WindowSpec | None = None) -> Column:
    """Sum as a double, exact for values with at most ``scale`` decimals; NULL when all are NULL.

    With ``over`` it is the sum over that window.
    """
    col = known(value)
    unit = F.lit(float(10 ** scale))
    units = scaled_units(col, scale)
    whole, rest = F.sum(units), F.sum(F.nanvl(col - units / unit, F.lit(0.0)))  # infinite values have no rest
    if over is not None:
        whole, rest = whole.over(over), rest.over(over)
    return whole / unit + rest


def exact_mean(value: Column | str, scale: int = 2) -> Column:
    """Mean of the values that are neither NULL nor NaN: their sum divided by their count; NULL when none."""
    return F.try_divide(exact_sum(value, scale), F.count(known(value)).cast("double"))


def pct(part: Column, whole: Column, scale: int) -> Column:
    """``round(100 * part / whole, scale)``, half up; NULL when ``whole`` is 0 or NULL."""
    return F.round(F.try_divide(part * F.lit(100.0), whole.cast("double")), scale)


def rescale(value: Column, divisor: float = 1e9, scale: int = 2) -> Column:
    """``round(value / divisor, scale)``, half up; used for GDP in billions."""
    return F.round(value / F.lit(divisor), scale)
