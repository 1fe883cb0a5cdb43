"""Declared schemas of the four raw feeds.

Reading with a declared schema skips inference and makes a feed whose
files drift in type fail loudly instead of silently changing the tables.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _fields(*pairs):
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


# Zone-coded taxi meter records, in file order.
TRIP_RECORDS = _fields(
    ("VendorID", IntegerType()),
    ("tpep_pickup_datetime", TimestampNTZType()),
    ("tpep_dropoff_datetime", TimestampNTZType()),
    ("passenger_count", DoubleType()),
    ("trip_distance", DoubleType()),
    ("RatecodeID", LongType()),
    ("store_and_fwd_flag", StringType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("payment_type", LongType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("Airport_fee", DoubleType()),
)

# Zone-coded records with the weekly file in which they landed.
LANDED_TRIP_RECORDS = StructType([
    *_fields(("source_file", StringType()), ("landed_at", TimestampType())).fields,
    *TRIP_RECORDS.fields,
])

# GPS-coded taxi meter records, in file order.
GPS_TRIP_RECORDS = _fields(
    ("VendorID", IntegerType()),
    ("tpep_pickup_datetime", TimestampNTZType()),
    ("tpep_dropoff_datetime", TimestampNTZType()),
    ("passenger_count", DoubleType()),
    ("trip_distance", DoubleType()),
    ("pickup_longitude", DoubleType()),
    ("pickup_latitude", DoubleType()),
    ("RatecodeID", LongType()),
    ("store_and_fwd_flag", StringType()),
    ("dropoff_longitude", DoubleType()),
    ("dropoff_latitude", DoubleType()),
    ("payment_type", LongType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
)

# Raw HTTP answers of the annual-indicator service, one row per response.
INDICATOR_RESPONSES = _fields(
    ("response_id", LongType()),
    ("request_country", StringType()),
    ("request_years", StringType()),
    ("page", IntegerType()),
    ("http_status", IntegerType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

# Raw exchange-rate CSV lines, all fields as text, one row per data line.
RATE_OBSERVATIONS = _fields(
    ("source_file", StringType()),
    ("downloaded_at", TimestampType()),
    ("line_number", IntegerType()),
    ("KEY", StringType()),
    ("FREQ", StringType()),
    ("CURRENCY", StringType()),
    ("CURRENCY_DENOM", StringType()),
    ("EXR_TYPE", StringType()),
    ("EXR_SUFFIX", StringType()),
    ("TIME_PERIOD", StringType()),
    ("OBS_VALUE", StringType()),
    ("OBS_STATUS", StringType()),
    ("OBS_COMMENT", StringType()),
)

FEEDS = {
    "trip_records": TRIP_RECORDS,
    "landed_trip_records": LANDED_TRIP_RECORDS,
    "gps_trip_records": GPS_TRIP_RECORDS,
    "indicator_responses": INDICATOR_RESPONSES,
    "rate_observations": RATE_OBSERVATIONS,
}

TRIP_COLUMNS = TRIP_RECORDS.fieldNames()
GPS_TRIP_COLUMNS = GPS_TRIP_RECORDS.fieldNames()
