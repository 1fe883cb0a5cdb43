"""Column builders: every function here returns a ``Column`` and runs inside the JVM."""

from strata.functions.codes import (
    CLEAN_PAYMENT_DEFAULT,
    CLEAN_PAYMENT_LABELS,
    REPORT_PAYMENT_DESCRIPTION_DEFAULT,
    REPORT_PAYMENT_DESCRIPTIONS,
    REPORT_PAYMENT_NAME_DEFAULT,
    REPORT_PAYMENT_NAMES,
    TRIP_LENGTH_BOUNDS,
    bucketize,
    decode_codes,
)
from strata.functions.numeric import exact_mean, exact_sum, pct, rescale
from strata.functions.parse import decimal_text, is_decimal_text, strict_date
from strata.functions.temporal import (
    date_key,
    duration_minutes,
    in_box,
    weekend_flag,
)

__all__ = [
    "CLEAN_PAYMENT_DEFAULT",
    "CLEAN_PAYMENT_LABELS",
    "REPORT_PAYMENT_DESCRIPTION_DEFAULT",
    "REPORT_PAYMENT_DESCRIPTIONS",
    "REPORT_PAYMENT_NAME_DEFAULT",
    "REPORT_PAYMENT_NAMES",
    "TRIP_LENGTH_BOUNDS",
    "bucketize",
    "date_key",
    "decimal_text",
    "decode_codes",
    "duration_minutes",
    "exact_mean",
    "exact_sum",
    "in_box",
    "is_decimal_text",
    "pct",
    "rescale",
    "strict_date",
    "weekend_flag",
]
