"""Trip jobs over a stream of landed trip files (Structured Streaming).

Every query keeps its progress in a checkpoint under the job's folder, so a
stopped or failed run resumes with the first unprocessed file, and each
runs with ``availableNow``: it processes what has landed and stops, which
suits a scheduled job; a long-running service passes another trigger.

* ``stream_clean_trips`` appends valid rows to the cleaned table and failing
  rows to the quarantine, through Spark's exactly-once file sink.
* ``stream_daily_fact`` and ``stream_hourly_zone_counts`` keep running
  aggregates in the state store and, each batch, upsert the groups that
  changed into a keyed table.  Without a watermark late rows of any age are
  counted; the state then holds one row per group (days x codes, or zones x
  hours), which stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.aggregates import trip_measures
from strata.operators.cleaning import all_pass, filter_valid, quarantine, zone_trip_rules
from strata.operators.merge import upsert
from strata.plans.trips import PICKUP, enrich_trips
from strata.sources.readers import feed_path
from strata.sources.schemas import LANDED_TRIP_RECORDS, TRIP_RECORDS
from strata.sources.storage import job_dir
from strata.sources.tables import TableStore, path_exists

STREAM_SILVER_COLUMNS = [
    "VendorID", PICKUP, "tpep_dropoff_datetime", "pickup_date", "pickup_hour", "passenger_count",
    "trip_distance", "PULocationID", "DOLocationID", "payment_type", "payment_type_desc",
    "total_amount", "trip_duration_minutes", "trip_type",
]

# Version of the stateful queries' shape; a change that old checkpoints cannot
# restore bumps it, so the jobs start from fresh checkpoints instead.
CHECKPOINT_LAYOUT = "3"

# Files in one micro-batch; a backlog becomes several batches.
FILES_PER_BATCH = 256

STREAM_FACT_MEASURES = ["trip_count", "total_passengers", "total_revenue", "avg_trip_duration_min",
                        "first_trip_time", "last_trip_time"]


def stream_source(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is; a single landed file as a one-file pattern."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def trip_stream(spark: SparkSession, source: str, schema: StructType = TRIP_RECORDS,
                max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Landed trip files read as a stream with the declared schema.

    A file counts as new however old its modification time is: a backfill often
    keeps the times of its first delivery.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(spark, source))


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def _read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def stream_clean_trips(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = FILES_PER_BATCH) -> tuple[DataFrame, DataFrame]:
    """Append valid trips to ``<out_dir>/silver_nyc_taxi`` and failing ones to its quarantine.

    Returns the cleaned table and the quarantine as they stand after the run.
    """
    rules = zone_trip_rules()
    stream = trip_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    valid = enrich_trips(filter_valid(stream, rules)).select(*STREAM_SILVER_COLUMNS)
    failing = quarantine(stream, rules)
    sinks = {"silver_nyc_taxi": valid, "silver_nyc_taxi_quarantine": failing}
    queries = [
        df.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/{name}")
        .trigger(availableNow=True)
        .start(f"{out_dir}/{name}")
        for name, df in sinks.items()
    ]
    _await(queries)
    return (_read_sink(spark, f"{out_dir}/silver_nyc_taxi", valid.schema),
            _read_sink(spark, f"{out_dir}/silver_nyc_taxi_quarantine", failing.schema))


def _upsert_groups(store: TableStore, table: str, keys: Sequence[str]):
    def apply(batch: DataFrame, batch_id: int) -> None:
        # The changed groups are used twice (their keys and their rows); keep them
        # rather than run the stateful aggregate a second time.
        batch.persist()
        try:
            store.write(upsert(store.read(table), batch, keys), table)
        finally:
            batch.unpersist()
    return apply


def run_per_batch(stream: DataFrame, apply: Callable[[DataFrame, int], object], checkpoint: str) -> None:
    """Pass every micro-batch of what has landed, and its number, to ``apply``."""
    query = (stream.writeStream.outputMode("update")
             .foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    _await([query])


def _run_upserting(agg: DataFrame, store: TableStore, table: str, keys: Sequence[str], checkpoint: str) -> None:
    run_per_batch(agg, _upsert_groups(store, table, keys), checkpoint)


def stream_daily_fact(spark: SparkSession, source: str, store: TableStore, checkpoint_dir: str,
                      table: str = "fact_taxi_daily_stream", max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Keep the daily fact by pickup day and payment code current as trips arrive."""
    stream = trip_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    valid = enrich_trips(filter_valid(stream, zone_trip_rules()))
    keys = ["pickup_date", "payment_type"]
    agg = (valid.groupBy(*keys).agg(*trip_measures(STREAM_FACT_MEASURES))
           .select(*keys, *STREAM_FACT_MEASURES))
    _run_upserting(agg, store, table, keys, checkpoint_dir)
    current = store.read(table)
    return current if current is not None else spark.createDataFrame([], agg.schema)


def stream_hourly_zone_counts(spark: SparkSession, source: str, store: TableStore, checkpoint_dir: str,
                              table: str = "hourly_zone_counts", max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Valid trips and revenue per pickup zone in one-hour pickup windows (whole hours), kept current."""
    stream = trip_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    valid = filter_valid(stream, zone_trip_rules())
    # The hour is rebuilt from the wall-clock parts, so no time zone (and no
    # daylight-saving gap) can move a pickup into another hour.
    p = F.col(PICKUP)
    start = F.make_timestamp_ntz(F.year(p), F.month(p), F.dayofmonth(p), F.hour(p), F.lit(0), F.lit(0)).alias(
        "window_start")
    agg = (valid.groupBy("PULocationID", start)
           .agg(*trip_measures(["trip_count", "total_revenue"]))
           .select("PULocationID", "window_start",
                   (F.col("window_start") + F.expr("interval 1 hour")).alias("window_end"),
                   "trip_count", "total_revenue"))
    _run_upserting(agg, store, table, ["PULocationID", "window_start"], checkpoint_dir)
    current = store.read(table)
    return current if current is not None else spark.createDataFrame([], agg.schema)


def stream_quarantine_summary(spark: SparkSession, source: str, store: TableStore, checkpoint_dir: str,
                              table: str = "trip_file_quality", max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Rows cleaned and rows quarantined of every landed trip file, kept current as files arrive."""
    stream = trip_stream(spark, source, LANDED_TRIP_RECORDS, max_files_per_trigger)
    valid = all_pass(zone_trip_rules())
    agg = stream.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count_if(valid).alias("clean_count"),
        F.count_if(~valid).alias("quarantined_count"),
    )
    _run_upserting(agg, store, table, ["source_file"], checkpoint_dir)
    current = store.read(table)
    return current if current is not None else spark.createDataFrame([], agg.schema)


def trip_digest() -> list[Column]:
    """Two 64-bit hashes that together stand for a trip: equal for copies, and for no other trips.

    NULLs match each other, as do zeros of either sign.  Hashing passes over NULLs, so where they are is hashed too.
    """
    missing = F.concat(*[F.isnull(c).cast("int").cast("string") for c in TRIP_RECORDS.fieldNames()])
    return [F.xxhash64(F.lit(seed), missing, *TRIP_RECORDS.fieldNames()).alias(f"digest_{seed}") for seed in (1, 2)]


def stream_distinct_trips(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Append each trip of the landed files to ``out_dir`` once, however far apart its copies land.

    The state store keeps 16 bytes of every trip seen, split over its partitions by those
    bytes.  On large feeds keep it on disk: set ``spark.sql.streaming.stateStore.providerClass``
    to the RocksDB provider.
    """
    stream = trip_stream(spark, source, LANDED_TRIP_RECORDS, max_files_per_trigger)
    digests = trip_digest()
    once = (stream.select("*", *digests).dropDuplicates(["digest_1", "digest_2"])
            .select(*LANDED_TRIP_RECORDS.fieldNames()))
    query = (once.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start(out_dir))
    _await([query])
    return _read_sink(spark, out_dir, LANDED_TRIP_RECORDS)


# ---------------------------------------------------------------- jobs over the landed trip feed

def streaming_silver_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the landed zone-coded trips as a stream; returns the cleaned rows appended so far."""
    source = feed_path(base_dir, "trip_records")
    root = job_dir(spark, "streaming_silver_trips", source, CHECKPOINT_LAYOUT)
    silver, _ = stream_clean_trips(spark, source, f"{root}/tables", f"{root}/checkpoints")
    return silver


def streaming_daily_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily fact kept current from the trip stream, late trips included."""
    source = feed_path(base_dir, "trip_records")
    root = job_dir(spark, "streaming_daily_fact", source, CHECKPOINT_LAYOUT)
    return stream_daily_fact(spark, source, TableStore(spark, f"{root}/tables"), f"{root}/checkpoint")


def streaming_hourly_zone_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly pickup-zone counts kept current from the trip stream, late trips included."""
    source = feed_path(base_dir, "trip_records")
    root = job_dir(spark, "streaming_hourly_zone_counts", source, CHECKPOINT_LAYOUT)
    return stream_hourly_zone_counts(spark, source, TableStore(spark, f"{root}/tables"), f"{root}/checkpoint")


def streaming_trip_quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows cleaned and rows quarantined per landed trip file, to watch feed quality as files arrive."""
    source = feed_path(base_dir, "landed_trip_records")
    root = job_dir(spark, "streaming_trip_quarantine_summary", source)
    return stream_quarantine_summary(spark, source, TableStore(spark, f"{root}/tables"), f"{root}/checkpoint")


# ---------------------------------------------------------------- DuckDB statements of the final results

_VALID = """
with valid as (
  select *, cast(tpep_pickup_datetime as date) as pickup_date,
         cast(hour(tpep_pickup_datetime) as integer) as pickup_hour,
         round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2) as trip_duration_minutes
  from trip_records
  where tpep_pickup_datetime is not null and tpep_dropoff_datetime is not null
    and tpep_pickup_datetime < tpep_dropoff_datetime
    and total_amount > 0 and passenger_count > 0 and trip_distance >= 0
)
"""

STREAMING_SILVER_TRIPS_SQL = _VALID + """
select VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_date, pickup_hour, passenger_count,
       trip_distance, PULocationID, DOLocationID, payment_type,
       case payment_type when 1 then 'Credit card' when 2 then 'Cash' when 3 then 'No charge'
                         when 4 then 'Dispute' else 'Unknown' end as payment_type_desc,
       total_amount, trip_duration_minutes,
       case when trip_duration_minutes < 15 then 'short' when trip_duration_minutes <= 45 then 'medium'
            else 'long' end as trip_type
from valid
"""

STREAMING_DAILY_FACT_SQL = _VALID + """
select pickup_date, payment_type, count(*) as trip_count,
       cast(sum(cast(passenger_count as decimal(18,2))) as double) as total_passengers,
       cast(sum(cast(total_amount as decimal(18,2))) as double) as total_revenue,
       cast(sum(cast(trip_duration_minutes as decimal(18,2))) as double) / count(*) as avg_trip_duration_min,
       min(tpep_pickup_datetime) as first_trip_time, max(tpep_pickup_datetime) as last_trip_time
from valid group by pickup_date, payment_type
"""

STREAMING_HOURLY_ZONE_COUNTS_SQL = _VALID + """
select PULocationID, date_trunc('hour', tpep_pickup_datetime) as window_start,
       date_trunc('hour', tpep_pickup_datetime) + interval 1 hour as window_end,
       count(*) as trip_count, cast(sum(cast(total_amount as decimal(18,2))) as double) as total_revenue
from valid group by all
"""

STREAMING_TRIP_QUARANTINE_SUMMARY_SQL = """
select source_file, min(landed_at) as landed_at, count(*) filter (where valid) as clean_count,
       count(*) filter (where not valid) as quarantined_count
from (select source_file, landed_at,
             coalesce(tpep_pickup_datetime < tpep_dropoff_datetime and total_amount > 0 and passenger_count > 0
                      and trip_distance >= 0, false) as valid
      from landed_trip_records)
group by source_file
"""


def streaming_distinct_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed trips without repeats, kept free of copies while files arrive."""
    source = feed_path(base_dir, "landed_trip_records")
    root = job_dir(spark, "streaming_distinct_trips", source)
    return stream_distinct_trips(spark, source, f"{root}/trips", f"{root}/checkpoint")
