"""Annual GDP jobs: parse raw service responses, land, grow and report.

A response body is parsed once with ``try_parse_json`` into a variant.  A
body that is not JSON gives NULL; a usable response is an array whose
second element is a list of records.  Records are pulled out field by field
with ``try_variant_get``, so one odd record field gives NULL for that field
only.  The table of responses does not grow with the trip data; each
country-year recurs once per fetch, a handful of times at most.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numeric import rescale
from strata.operators.cleaning import dedupe_latest, filter_series_range, run_time
from strata.operators.ranking import latest_per_key, ranked_top_n, top_n_per_group
from strata.operators.timeseries import growth_pct_col
from strata.sources.readers import read_feed
from strata.sources.tables import warehouse

log = logging.getLogger(__name__)

# The single-country request the raw GDP table was built for.
REQUEST_COUNTRIES = ("USA",)
REQUEST_FIRST_YEAR = 2019
REQUEST_LAST_YEAR = 2024

RECORD_FIELDS = ["country_code", "year", "gdp_usd", "indicator_id"]


# Jobs of this module that take (spark, base_dir).
JOBS = (
    "gdp_history",
    "indicator_records",
    "indicator_response_quarantine",
    "bronze_indicator",
    "bronze_indicator_all",
    "silver_indicator",
    "latest_growth",
    "gdp_latest_growth_by_country",
    "gdp_growth_leaders",
    "gdp_coverage",
    "gdp_revision_log",
    "dim_gdp_country",
)


def _parsed(body: Column) -> Column:
    """The body as a variant; NULL unless all of it is one JSON value.

    The parser stops after the first value, so text behind it goes unnoticed.
    Inside an array and an object, such text breaks the one or the other.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"b":'), body, F.lit("}"))
    ).isNotNull()
    return F.when(wrapped, F.try_parse_json(body))


def _record_list(body: Column) -> Column:
    """The response's record list as ``array<variant>``; NULL unless element 1 is a list."""
    return F.try_variant_get(_parsed(body), "$[1]", "array<variant>")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a usable response, else ``not_json`` or ``no_record_list``."""
    return responses.withColumn(
        "reason",
        F.when(_parsed(F.col("body")).isNull(), "not_json")
        .when(_record_list(F.col("body")).isNull(), "no_record_list"),
    )


def records_of(responses: DataFrame) -> DataFrame:
    """One typed row per record of every usable response, all fetches kept."""
    exploded = responses.select(
        "response_id", "fetched_at", F.explode(_record_list(F.col("body"))).alias("r")
    )
    r = F.col("r")
    return exploded.select(
        "response_id",
        "fetched_at",
        F.try_variant_get(r, "$.countryiso3code", "string").alias("country_code"),
        F.try_variant_get(r, "$.country.value", "string").alias("country_name"),
        F.try_variant_get(r, "$.date", "string").try_cast("int").alias("year"),
        F.try_variant_get(r, "$.value", "double").alias("gdp_usd"),
        F.try_variant_get(r, "$.indicator.id", "string").alias("indicator_id"),
    )


def responses_from_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Landed response files, one response per file, shaped like the response table.

    The file path stands for the request and its modification time for the
    fetch time; ``response_id`` is a 63-bit hash of the path.
    """
    text = spark.read.option("wholetext", True).text(paths)
    return text.select(
        F.xxhash64(F.col("_metadata.file_path")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("response_id"),
        F.col("_metadata.file_path").alias("request"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def ingest_indicator_json(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed GDP records of landed JSON response files (``[metadata, records]`` each)."""
    return records_of(responses_from_files(spark, paths))


def latest_records(records: DataFrame, cluster_by_country: bool = False) -> DataFrame:
    """One row per (country_code, year): the record of the latest fetch.

    With ``cluster_by_country`` rows are first hash-partitioned by country, so
    the dedupe and a later per-country window share one shuffle.
    """
    rows = records.select("country_code", "year", "gdp_usd", "fetched_at", "response_id")
    if cluster_by_country:
        rows = rows.repartition("country_code")
    return dedupe_latest(rows, ["country_code", "year"], ["fetched_at", "response_id"])


def land_indicator(latest: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return latest.select("country_code", "year", "gdp_usd", run_time(at).alias("ingestion_timestamp"))


def with_growth(bronze: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Add GDP in billions and growth against the previous year present, per country."""
    prev = F.lag("gdp_usd").over(Window.partitionBy("country_code").orderBy("year"))
    return bronze.select(
        "country_code",
        "year",
        "gdp_usd",
        rescale(F.col("gdp_usd")).alias("gdp_usd_billions"),
        growth_pct_col(F.col("gdp_usd"), prev).alias("yoy_growth_pct"),
        "ingestion_timestamp",
        run_time(at).alias("silver_processed_timestamp"),
    )


# ---------------------------------------------------------------- jobs

def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, base_dir, "indicator_responses")


def indicator_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of every usable response as a typed row, keeping all fetches."""
    return records_of(_responses(spark, base_dir)).drop("country_name")


def indicator_response_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses without a record list and why, so failed pages can be fetched again."""
    classified = classify_responses(_responses(spark, base_dir))
    return classified.filter(F.col("reason").isNotNull()).select("response_id", "http_status", "fetched_at", "reason")


def bronze_indicator_all_rows(spark: SparkSession, base_dir: str, at: dt.datetime | None = None,
                              cluster_by_country: bool = False) -> DataFrame:
    return land_indicator(latest_records(records_of(_responses(spark, base_dir)), cluster_by_country), at)


def land_request(responses: DataFrame, countries=REQUEST_COUNTRIES, start: int = REQUEST_FIRST_YEAR,
                 end: int = REQUEST_LAST_YEAR, at: dt.datetime | None = None) -> DataFrame:
    """GDP of the chosen countries and years from raw responses, latest fetch winning, stamped."""
    records = filter_series_range(records_of(responses), "country_code", countries, "year", start, end)
    return land_indicator(latest_records(records), at)


def bronze_indicator_rows(spark: SparkSession, base_dir: str, at: dt.datetime | None = None,
                          countries=REQUEST_COUNTRIES, start: int = REQUEST_FIRST_YEAR,
                          end: int = REQUEST_LAST_YEAR) -> DataFrame:
    return land_request(_responses(spark, base_dir), countries, start, end, at)


def _land_with_rejects(spark: SparkSession, base_dir: str, rows: DataFrame, table: str) -> DataFrame:
    store = warehouse(spark)
    store.write(indicator_response_quarantine(spark, base_dir), "indicator_response_quarantine")
    result = store.write(rows, table)
    log.info("landed %s GDP rows into %s", result.rows, table)
    return spark.read.parquet(result.path)


def bronze_indicator(spark: SparkSession, base_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Land GDP for the single-country request (USA, 2019-2024) as ``bronze_worldbank_gdp``.

    Responses without a record list are set aside in ``indicator_response_quarantine``.
    """
    return _land_with_rejects(spark, base_dir, bronze_indicator_rows(spark, base_dir, at), "bronze_worldbank_gdp")


def country_dimension(records: DataFrame) -> DataFrame:
    """One row per country code with the name of its latest fetch, regions flagged.

    Codes of regional aggregates start with X.  Within a response the latest year's name counts.
    """
    latest = F.max_by("country_name", F.struct("fetched_at", "response_id", "year"))
    return records.groupBy("country_code").agg(latest.alias("country_name")).withColumn(
        "is_region", F.coalesce(F.col("country_code").startswith("X"), F.lit(False)).cast("int"))


def dim_gdp_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the country dimension of the GDP reports as ``dim_gdp_country``."""
    result = warehouse(spark).write(
        country_dimension(records_of(_responses(spark, base_dir))), "dim_gdp_country")
    return spark.read.parquet(result.path)


def figure_versions(records: DataFrame) -> DataFrame:
    """``country_code, year, gdp_usd, valid_from, valid_to, is_current``: each figure with the time it was valid.

    A version begins when a country and year first appear and whenever the figure of a later
    fetch differs, a missing one included.  A fetch without them ends nothing.  Of responses
    fetched at one time the last one counts.
    """
    key = ["country_code", "year"]
    fetched = records.groupBy(*key, "fetched_at").agg(
        F.max_by(F.struct("gdp_usd"), F.struct("response_id", "gdp_usd")).alias("figure"))
    order = Window.partitionBy(*key).orderBy("fetched_at")
    changed = ~F.col("figure").eqNullSafe(F.lag("figure").over(order))
    return (fetched.withColumn("changed", changed).where("changed")
            .withColumn("valid_to", F.lead("fetched_at").over(order))
            .select(*key, "figure.gdp_usd", F.col("fetched_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def gdp_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every published GDP figure with the time in which it was valid, so that old reports can be reproduced."""
    return figure_versions(records_of(_responses(spark, base_dir)))


def bronze_indicator_all(spark: SparkSession, base_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Land GDP of every economy and year, latest fetch winning, as ``bronze_worldbank_gdp_all``."""
    return _land_with_rejects(spark, base_dir, bronze_indicator_all_rows(spark, base_dir, at),
                              "bronze_worldbank_gdp_all")


def silver_indicator_rows(spark: SparkSession, base_dir: str, at: dt.datetime | None = None) -> DataFrame:
    return with_growth(bronze_indicator_all_rows(spark, base_dir, at, cluster_by_country=True), at)


def silver_indicator(spark: SparkSession, base_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Year-on-year growth and billions for every economy, written as ``silver_worldbank_gdp``."""
    result = warehouse(spark).write(silver_indicator_rows(spark, base_dir, at),
                                                           "silver_worldbank_gdp")
    return spark.read.parquet(result.path)


def latest_growth_of(silver: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most recent non-NULL growth figures (year descending, then country code)."""
    known = silver.filter(F.col("yoy_growth_pct").isNotNull())
    top = known.orderBy(F.desc("year"), F.asc("country_code")).limit(n)
    return top.select("country_code", "year", "gdp_usd_billions", "yoy_growth_pct")


def latest_growth(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most recent non-NULL growth figures over every economy, as a growth check."""
    return latest_growth_of(silver_indicator_rows(spark, base_dir), n)


def gdp_latest_growth_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each economy's latest year with a known growth figure."""
    silver = silver_indicator_rows(spark, base_dir).select("country_code", "year", "yoy_growth_pct",
                                                           "gdp_usd_billions")
    return latest_per_key(silver, ["country_code"], "year", F.col("yoy_growth_pct").isNotNull())


def gdp_growth_leaders(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` economies with the highest growth in each year, ranked (ties by country code)."""
    silver = silver_indicator_rows(spark, base_dir).filter(F.col("yoy_growth_pct").isNotNull())
    top = top_n_per_group(silver, ["year"], [F.desc("yoy_growth_pct"), F.asc("country_code")], n)
    return top.select("year", "rank", "country_code", "yoy_growth_pct")


def gdp_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per economy: years covered, rows present, NULL figures and years missing inside the span."""
    bronze = bronze_indicator_all_rows(spark, base_dir)
    cov = bronze.groupBy("country_code").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("years_present"),
        F.count_if(F.col("gdp_usd").isNull()).alias("null_values"),
    )
    return cov.withColumn(
        "missing_years",
        (F.col("last_year") - F.col("first_year") + 1).cast("long") - F.col("years_present"),
    )


def gdp_revision_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country-years whose figure changed between fetches, with the first and latest figure.

    More than one distinct value (NULL counting as one) means the minimum and
    maximum differ, or NULL and non-NULL values are mixed, so no distinct
    aggregate is needed.
    """
    recs = records_of(_responses(spark, base_dir))
    order = F.struct("fetched_at", "response_id")
    g = recs.groupBy("country_code", "year").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("gdp_usd").alias("_lo"),
        F.max("gdp_usd").alias("_hi"),
        F.count("gdp_usd").alias("_nonnull"),
        F.min_by("gdp_usd", order).alias("first_value"),
        F.max_by("gdp_usd", order).alias("latest_value"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("latest_fetched_at"),
    )
    changed = (F.col("_lo") != F.col("_hi")) | (
        (F.col("_nonnull") > 0) & (F.col("_nonnull") < F.col("fetches")))
    return g.filter(changed).select("country_code", "year", "fetches", "first_value", "latest_value",
                                    "first_fetched_at", "latest_fetched_at")


# ---------------------------------------------------------------- DuckDB statements

RECORDS_CTE = """
with classified as (
  select *, case when json_valid(body) then json_type(case when json_valid(body) then body end, '$[1]') end
              as second_type
  from indicator_responses
), records as (
  select response_id, fetched_at,
         unnest(cast(json_extract(case when second_type = 'ARRAY' then body end, '$[1]') as json[])) as r
  from classified where second_type = 'ARRAY'
), record_rows as (
  select response_id, fetched_at, r->>'countryiso3code' as country_code, try_cast(r->>'date' as integer) as year,
         cast(r->>'value' as double) as gdp_usd, r->'indicator'->>'id' as indicator_id
  from records
), latest as (
  select country_code, year, gdp_usd from (
    select *, row_number() over (partition by country_code, year order by fetched_at desc, response_id desc) as rn
    from record_rows) where rn = 1
), growth as (
  select country_code, year, gdp_usd, round(gdp_usd / 1e9, 2) as gdp_usd_billions,
         case when lag(gdp_usd) over w <> 0
              then round((gdp_usd - lag(gdp_usd) over w) / lag(gdp_usd) over w * 100, 2) end as yoy_growth_pct
  from latest window w as (partition by country_code order by year)
)
"""

INDICATOR_RECORDS_SQL = RECORDS_CTE + """
select response_id, fetched_at, country_code, year, gdp_usd, indicator_id from record_rows
"""

INDICATOR_RESPONSE_QUARANTINE_SQL = RECORDS_CTE + """
select response_id, http_status, fetched_at,
       case when not json_valid(body) then 'not_json' else 'no_record_list' end as reason
from classified where second_type is distinct from 'ARRAY'
"""

LATEST_GROWTH_SQL = RECORDS_CTE + """
select country_code, year, gdp_usd_billions, yoy_growth_pct from growth
where yoy_growth_pct is not null order by year desc, country_code limit 3
"""

GDP_LATEST_GROWTH_BY_COUNTRY_SQL = RECORDS_CTE + """
select country_code, year, yoy_growth_pct, gdp_usd_billions from (
  select *, row_number() over (partition by country_code order by year desc) as rn
  from growth where yoy_growth_pct is not null) where rn = 1
"""

GDP_GROWTH_LEADERS_SQL = RECORDS_CTE + """
select year, rank, country_code, yoy_growth_pct from (
  select *, cast(row_number() over (partition by year order by yoy_growth_pct desc, country_code) as integer) as rank
  from growth where yoy_growth_pct is not null) where rank <= 3
"""

GDP_COVERAGE_SQL = RECORDS_CTE + """
select country_code, min(year) as first_year, max(year) as last_year, count(*) as years_present,
       count(*) filter (where gdp_usd is null) as null_values,
       max(year) - min(year) + 1 - count(*) as missing_years
from latest group by country_code
"""

GDP_REVISION_LOG_SQL = RECORDS_CTE + """
select country_code, year, count(*) as fetches,
       arg_min_null(gdp_usd, fetched_at) as first_value, arg_max_null(gdp_usd, fetched_at) as latest_value,
       min(fetched_at) as first_fetched_at, max(fetched_at) as latest_fetched_at
from record_rows group by country_code, year
having count(distinct coalesce(cast(gdp_usd as varchar), '<null>')) > 1
"""

# Landed GDP without the stamp: every economy, and the single-country request.
LANDED_GDP_ALL_UNSTAMPED_SQL = RECORDS_CTE + "select country_code, year, gdp_usd from latest"
LANDED_GDP_REQUEST_UNSTAMPED_SQL = RECORDS_CTE + """
select country_code, year, gdp_usd from (
  select *, row_number() over (partition by country_code, year order by fetched_at desc, response_id desc) as rn
  from record_rows where country_code = 'USA' and year between 2019 and 2024) where rn = 1
"""
# GDP with growth and billions, without the stamps.
GDP_GROWTH_UNSTAMPED_SQL = RECORDS_CTE + "select country_code, year, gdp_usd, gdp_usd_billions, yoy_growth_pct from growth"

DIM_GDP_COUNTRY_SQL = RECORDS_CTE + """
, named as (
  select r->>'countryiso3code' as country_code, r->'country'->>'value' as country_name,
         row_number() over (partition by r->>'countryiso3code'
                            order by fetched_at desc, response_id desc, try_cast(r->>'date' as integer) desc) as rn
  from records
)
select country_code, country_name, cast(coalesce(country_code like 'X%', false) as integer) as is_region
from named where rn = 1
"""

GDP_HISTORY_SQL = RECORDS_CTE.rstrip() + """,
fetches as (
  select country_code, year, fetched_at, gdp_usd from record_rows
  qualify row_number() over (partition by country_code, year, fetched_at order by response_id desc, gdp_usd desc nulls last) = 1),
changes as (
  select *, row_number() over w = 1 or gdp_usd is distinct from lag(gdp_usd) over w as changed from fetches
  window w as (partition by country_code, year order by fetched_at))
select country_code, year, gdp_usd, fetched_at as valid_from, lead(fetched_at) over w as valid_to,
       lead(fetched_at) over w is null as is_current
from changes where changed window w as (partition by country_code, year order by fetched_at)
"""
