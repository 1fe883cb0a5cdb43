"""Code vocabularies and the columns that decode or bucket values with them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment-type labels of the cleaned trip table; any other code or NULL is "Unknown".
CLEAN_PAYMENT_LABELS = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute"}
CLEAN_PAYMENT_DEFAULT = "Unknown"

# Payment-type names of the reporting tables; any other code or NULL is "Other".
REPORT_PAYMENT_NAMES = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}
REPORT_PAYMENT_NAME_DEFAULT = "Other"

# Payment-type descriptions of the reporting tables; any other code or NULL is the default.
REPORT_PAYMENT_DESCRIPTIONS = {
    1: "Standard credit card payment",
    2: "Cash payment",
    3: "No charge for trip",
    4: "Payment disputed",
    5: "Payment type not recorded",
    6: "Trip was voided",
}
REPORT_PAYMENT_DESCRIPTION_DEFAULT = "Unknown payment type"

# Trip length classes by rounded duration in minutes: (upper bound, bound included, label).
# Below 15 is short, 15 to 45 inclusive is medium, anything else (or NULL) is long.
TRIP_LENGTH_BOUNDS = ((15.0, False, "short"), (45.0, True, "medium"))
TRIP_LENGTH_DEFAULT = "long"


def decode_codes(code: Column, mapping: Mapping[int, str], default: str) -> Column:
    """Map a code to its label; NULL and unmapped codes take ``default``.

    Built as one CASE expression so it stays inside whole-stage codegen.
    """
    expr = None
    for key, label in mapping.items():
        expr = F.when(code == key, label) if expr is None else expr.when(code == key, label)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default)


def bucketize(
    value: Column,
    bounds: Sequence[tuple[float, bool, str]] = TRIP_LENGTH_BOUNDS,
    default: str = TRIP_LENGTH_DEFAULT,
) -> Column:
    """Label ``value`` by ascending upper bounds; each bound says whether it is inclusive.

    A NULL value fails every comparison and so takes ``default``.
    """
    expr = None
    for bound, inclusive, label in bounds:
        test = value <= bound if inclusive else value < bound
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default)
