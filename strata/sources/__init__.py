"""Feed readers, declared schemas and the versioned table store."""

from strata.sources.readers import (
    feed_path,
    ingest_csv,
    ingest_parquet,
    read_feed,
)
from strata.sources.schemas import FEEDS, GPS_TRIP_COLUMNS, TRIP_COLUMNS
from strata.sources.storage import job_dir, shared_dir, warehouse_dir
from strata.sources.tables import TableStore, WriteResult, read_table, write_table

__all__ = [
    "FEEDS",
    "GPS_TRIP_COLUMNS",
    "TRIP_COLUMNS",
    "TableStore",
    "WriteResult",
    "feed_path",
    "ingest_csv",
    "ingest_parquet",
    "job_dir",
    "read_feed",
    "read_table",
    "shared_dir",
    "warehouse_dir",
    "write_table",
]
