"""Incremental landing of newly arrived trip files into the raw trip table.

A file stream remembers in its checkpoint which files it has read, and the
file sink commits each batch to its own log, so a run lands only files not
landed before and a run stopped mid-way resumes without losing or
doubling a file.  One file per batch gives every row the time its file was
landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.schemas import TRIP_RECORDS
from strata.sources.storage import job_dir
from strata.sources.tables import path_exists
from strata.streaming.trips import trip_stream


def land_new_files(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                   schema: StructType = TRIP_RECORDS, files_per_batch: int = 256) -> DataFrame:
    """Land every file under ``source`` not landed before into ``table_dir``; return the whole table."""
    stream = trip_stream(spark, source, schema, max_files_per_trigger=files_per_batch)
    landed = stream.withColumn("ingestion_timestamp", F.current_timestamp())
    query = (landed.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start(table_dir))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], landed.schema)
    return spark.read.schema(landed.schema).parquet(table_dir)


def incremental_trip_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the trip files found under the feed path that earlier runs have not landed."""
    source = f"{base_dir.rstrip('/')}/trip_records.parquet"
    root = job_dir(spark, "incremental_trip_ingest", source)
    return land_new_files(spark, source, f"{root}/bronze_nyc_taxi_yellow", f"{root}/checkpoint")
