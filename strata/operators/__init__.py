"""DataFrame operators: each takes and returns a ``DataFrame`` and composes with ``DataFrame.transform``."""

from strata.operators.aggregates import (
    FACT_MEASURES,
    catalog_row_counts,
    daily_aggregate,
    payment_summary,
    rejection_rate,
    table_row_counts,
    trip_measures,
)
from strata.operators.calendar import (
    DIM_DATE_COLUMNS,
    attach_date_key,
    calendar_names,
    calendar_parts,
    date_hour,
    date_spine,
    dim_date_from,
    lookup_date_key,
    spine_between,
)
from strata.operators.cleaning import (
    Rule,
    cast_columns,
    dedupe_by_key,
    dedupe_latest,
    failed_rules,
    filter_bbox,
    filter_recent,
    filter_series_range,
    filter_valid,
    gps_trip_rules,
    quarantine,
    rule_failure_counts,
    select_rename,
    stamp_audit,
    tag_constants,
    zone_trip_rules,
)
from strata.operators.merge import upsert
from strata.operators.ranking import latest_per_key, ranked_top_n, sort_rows, top_n, top_n_per_group
from strata.operators.timeseries import (
    daily_series,
    date_bounds,
    densify_dates,
    forward_fill,
    gap_profile,
    growth_pct,
    lag_value,
    moving_average,
)

__all__ = [
    "attach_date_key",
    "calendar_names",
    "calendar_parts",
    "cast_columns",
    "catalog_row_counts",
    "daily_aggregate",
    "daily_series",
    "date_bounds",
    "date_hour",
    "date_spine",
    "dedupe_by_key",
    "dedupe_latest",
    "densify_dates",
    "DIM_DATE_COLUMNS",
    "dim_date_from",
    "FACT_MEASURES",
    "failed_rules",
    "filter_bbox",
    "filter_recent",
    "filter_series_range",
    "filter_valid",
    "forward_fill",
    "gap_profile",
    "gps_trip_rules",
    "growth_pct",
    "lag_value",
    "latest_per_key",
    "lookup_date_key",
    "moving_average",
    "payment_summary",
    "quarantine",
    "ranked_top_n",
    "rejection_rate",
    "Rule",
    "rule_failure_counts",
    "select_rename",
    "sort_rows",
    "spine_between",
    "stamp_audit",
    "table_row_counts",
    "tag_constants",
    "top_n",
    "top_n_per_group",
    "trip_measures",
    "upsert",
    "zone_trip_rules",
]
