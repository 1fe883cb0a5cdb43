"""Exchange-rate jobs: type raw CSV rows, deduplicate downloads, build dense daily series.

Raw rows keep every field as text.  A date must be written ``yyyy-MM-dd``;
a value is a plain decimal number after trimming, and empty or ``NaN``
means "no figure".  The same series and date recur across downloads, and
the latest download wins.  Series are keyed by (base, target) currency,
and every window is partitioned by that key, so series never mix and are
processed in parallel.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numeric import exact_mean
from strata.functions.parse import decimal_text, is_decimal_text, is_no_figure, strict_date
from strata.operators.cleaning import dedupe_latest, filter_recent, run_time
from strata.operators.ranking import top_n
from strata.operators.timeseries import daily_series, gap_profile
from strata.sources.readers import read_feed
from strata.sources.tables import warehouse

log = logging.getLogger(__name__)

# The series landed by the single-pair job: US dollars per euro.
BASE_CURRENCY = "USD"
TARGET_CURRENCY = "EUR"
# The run date and look-back of the single-pair landing job.
RUN_DATE = dt.date(2024, 12, 31)
LOOKBACK_DAYS = 365

SERIES_KEYS = ["base_currency", "target_currency"]
SILVER_COLUMNS = ["date", "exchange_rate", "exchange_rate_filled", "exchange_rate_7d_avg",
                  "base_currency", "target_currency", "ingestion_timestamp", "silver_processed_timestamp"]

# Rates carry at most this many decimals; means are exact at this scale.
RATE_SCALE = 6


# Jobs of this module that take (spark, base_dir).
JOBS = (
    "rate_rows_typed",
    "rate_quarantine",
    "rates_deduplicated",
    "bronze_rates",
    "silver_rates",
    "silver_rates_all_series",
    "fx_gap_profile",
    "fx_gap_profile_by_series",
    "latest_fx_rates",
    "fx_monthly_average",
    "fx_revision_conflicts",
    "stale_fx_fills",
    "fx_cross_rates",
    "rates_as_of_download",
)


def typed_rates(raw: DataFrame) -> DataFrame:
    """Every raw row typed: strict date and decimal rate, NULL where the text does not parse."""
    return raw.select(
        "source_file",
        "line_number",
        "downloaded_at",
        F.col("CURRENCY").alias("currency"),
        F.col("CURRENCY_DENOM").alias("currency_denom"),
        strict_date(F.col("TIME_PERIOD")).alias("date"),
        decimal_text(F.col("OBS_VALUE")).alias("exchange_rate"),
    )


def latest_download(typed: DataFrame, keys: list[str], cluster_by_series: bool = False) -> DataFrame:
    """One row per key and date among rows with a date: the one from the latest download.

    With ``cluster_by_series`` the rows are first hash-partitioned by the series
    keys alone, so the dedupe and any later window on the series share one shuffle.
    """
    rows = typed.filter(F.col("date").isNotNull()).select(
        *keys, "date", "exchange_rate", "source_file", "downloaded_at", "line_number")
    if cluster_by_series and keys:
        rows = rows.repartition(*keys)
    return dedupe_latest(rows, [*keys, "date"], ["downloaded_at", "source_file", "line_number"])


def as_series(rows: DataFrame) -> DataFrame:
    """Rename currency columns to the series key."""
    return rows.withColumnsRenamed({"currency": "base_currency", "currency_denom": "target_currency"})


# ---------------------------------------------------------------- jobs

def _typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_rates(read_feed(spark, base_dir, "rate_observations"))


def rate_rows_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw rate row of every series and file, typed; unparsable fields are NULL."""
    return _typed(spark, base_dir)


def rate_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rate rows with a malformed date or value, and which one."""
    raw = read_feed(spark, base_dir, "rate_observations")
    date_ok = strict_date(F.col("TIME_PERIOD")).isNotNull()
    value_ok = is_no_figure(F.col("OBS_VALUE")) | is_decimal_text(F.col("OBS_VALUE"))
    reason = F.when(~date_ok, "bad_date").when(~value_ok, "bad_value")
    return (raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("source_file", "line_number", "CURRENCY", "TIME_PERIOD", "OBS_VALUE", "reason"))


def rates_deduplicated_rows(spark: SparkSession, base_dir: str, cluster_by_series: bool = False) -> DataFrame:
    latest = latest_download(_typed(spark, base_dir), ["currency", "currency_denom"], cluster_by_series)
    return latest.select("currency", "currency_denom", "date", "exchange_rate", "source_file", "downloaded_at")


def rates_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current rate per series and date over all downloads, the latest download winning."""
    return rates_deduplicated_rows(spark, base_dir)


def land_rates(raw: DataFrame, base: str = BASE_CURRENCY, target: str = TARGET_CURRENCY,
               as_of: dt.date | None = RUN_DATE, days: int = LOOKBACK_DAYS,
               at: dt.datetime | None = None) -> DataFrame:
    """One pair's rates of the last ``days`` days before ``as_of`` (today when None), one row per date.

    TIME_PERIOD and OBS_VALUE are picked by name; the latest download wins.
    """
    typed = typed_rates(raw).filter((F.col("currency") == base) & (F.col("currency_denom") == target))
    latest = latest_download(filter_recent(typed, "date", days, as_of), [])
    return latest.select(
        "date",
        "exchange_rate",
        run_time(at).alias("ingestion_timestamp"),
        F.lit(base).alias("base_currency"),
        F.lit(target).alias("target_currency"),
    )


def bronze_rates_rows(spark: SparkSession, base_dir: str, at: dt.datetime | None = None,
                      as_of: dt.date | None = RUN_DATE, days: int = LOOKBACK_DAYS) -> DataFrame:
    return land_rates(read_feed(spark, base_dir, "rate_observations"), as_of=as_of, days=days, at=at)


def bronze_rates(spark: SparkSession, base_dir: str, at: dt.datetime | None = None,
                 as_of: dt.date | None = RUN_DATE) -> DataFrame:
    """Land the 365 days of USD per EUR before ``as_of`` (today when None), one row per date, as ``bronze_ecb_fx``."""
    result = warehouse(spark).write(bronze_rates_rows(spark, base_dir, at, as_of), "bronze_ecb_fx")
    log.info("landed %s USD per EUR rates", result.rows)
    return spark.read.parquet(result.path)


def silver_rates_from(bronze: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """The dense daily series of landed rates; labels are filled on added days."""
    series = daily_series(bronze, SERIES_KEYS, "date", "exchange_rate")
    return series.withColumn("silver_processed_timestamp", run_time(at)).select(*SILVER_COLUMNS)


def silver_rates_rows(spark: SparkSession, base_dir: str, at: dt.datetime | None = None,
                      as_of: dt.date | None = RUN_DATE) -> DataFrame:
    return silver_rates_from(bronze_rates_rows(spark, base_dir, at, as_of), at)


def silver_rates(spark: SparkSession, base_dir: str, at: dt.datetime | None = None,
                 as_of: dt.date | None = RUN_DATE) -> DataFrame:
    """Dense, forward-filled and 7-day averaged USD per EUR series, written as ``silver_ecb_fx``."""
    result = warehouse(spark).write(silver_rates_rows(spark, base_dir, at, as_of), "silver_ecb_fx")
    return spark.read.parquet(result.path)


def all_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense daily series of every currency pair over the full history, with the last observed date."""
    rows = as_series(rates_deduplicated_rows(spark, base_dir, cluster_by_series=True)).select(
        *SERIES_KEYS, "date", "exchange_rate")
    return daily_series(rows, SERIES_KEYS, "date", "exchange_rate")


def silver_rates_all_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense, forward-filled and 7-day averaged daily series for every currency pair."""
    return all_series(spark, base_dir).select(
        *SERIES_KEYS, "date", "exchange_rate", "exchange_rate_filled", "exchange_rate_7d_avg")


def fx_gap_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days, days without a rate, and first and last date of the dense USD per EUR series."""
    return gap_profile(silver_rates_rows(spark, base_dir), "date", "exchange_rate")


def fx_gap_profile_by_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage and gaps of every dense daily series."""
    return gap_profile(all_series(spark, base_dir), "date", "exchange_rate", SERIES_KEYS)


def latest_fx_rates(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` latest landed USD per EUR rates, newest first."""
    return top_n(bronze_rates_rows(spark, base_dir).select("date", "exchange_rate"), [F.desc("date")], n)


def fx_monthly_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean observed rate per series and calendar month; filled days do not count."""
    rows = as_series(rates_deduplicated_rows(spark, base_dir))
    return rows.groupBy(*SERIES_KEYS, F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count("exchange_rate").alias("observed_days"),
        exact_mean("exchange_rate", RATE_SCALE).alias("avg_rate"),
    )


def fx_revision_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series dates whose published rate differs between downloaded files."""
    typed = _typed(spark, base_dir).filter(F.col("date").isNotNull())
    order = F.struct("downloaded_at", "source_file", "line_number")
    g = typed.groupBy("currency", "currency_denom", "date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("exchange_rate").alias("_nonnull"),
        F.min("exchange_rate").alias("_lo"),
        F.max("exchange_rate").alias("_hi"),
        F.count_distinct("source_file").alias("files"),
        F.min_by("exchange_rate", order).alias("earliest_value"),
        F.max_by("exchange_rate", order).alias("latest_value"),
    )
    changed = (F.col("_lo") != F.col("_hi")) | ((F.col("_nonnull") > 0) & (F.col("_nonnull") < F.col("_rows")))
    return g.filter(changed).select("currency", "currency_denom", "date", "files", "earliest_value", "latest_value")


def stale_fx_fills(spark: SparkSession, base_dir: str, max_days: int = 4) -> DataFrame:
    """Days on which a series carries a rate forward for more than ``max_days`` days."""
    series = all_series(spark, base_dir).filter(F.col("exchange_rate_filled").isNotNull())
    carried = series.withColumn("days_carried", F.datediff("date", "last_observed_date"))
    return carried.filter(F.col("days_carried") > max_days).select(
        *SERIES_KEYS, "date", "last_observed_date", "days_carried", "exchange_rate_filled")


def usd_eur_yearly_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean observed USD per EUR rate per calendar year."""
    rows = rates_deduplicated_rows(spark, base_dir).filter(
        (F.col("currency") == BASE_CURRENCY) & (F.col("currency_denom") == TARGET_CURRENCY)
        & F.col("exchange_rate").isNotNull())
    return rows.groupBy(F.year("date").alias("year")).agg(exact_mean("exchange_rate", RATE_SCALE).alias("usd_per_eur"))


def fx_cross_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily rate between any two currencies, the euro included, in both directions.

    Rates are quoted against the euro.  A date holds one small entry per currency, so its
    pairs are formed in place from the list of that date.
    """
    quoted = all_series(spark, base_dir).where(
        (F.col("target_currency") == TARGET_CURRENCY) & (F.col("base_currency") != TARGET_CURRENCY)
        & (F.col("exchange_rate_filled") > 0))
    entry = F.struct(F.col("base_currency").alias("currency"), F.col("exchange_rate_filled").alias("rate"),
                     F.col("exchange_rate").isNull().alias("carried"))
    euro = F.array(F.struct(F.lit(TARGET_CURRENCY).alias("currency"), F.lit(1.0).alias("rate"), F.lit(False).alias("carried")))
    listed = quoted.groupBy("date").agg(F.concat(F.collect_list(entry), euro).alias("all"))
    pairs = listed.select("date", "all", F.explode("all").alias("f")).select("date", "f", F.explode("all").alias("t"))
    return pairs.where("f.currency != t.currency").select(
        "date",
        F.col("f.currency").alias("from_currency"),
        F.col("t.currency").alias("to_currency"),
        (F.col("t.rate") / F.col("f.rate")).alias("rate"),
        (F.col("f.carried") | F.col("t.carried")).alias("carried"),
    )


def rates_as_of(typed: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """What a run on each past download day (UTC) would have landed: its ``days`` days of rates, all series.

    A downloaded rate stands from its day until a later download replaces it or the
    date leaves the look-back.  Run days are met month by month, so a rate is joined with
    the runs of the months in which it stood only.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("downloaded_at") / 86400).cast("int"))
    rows = typed.withColumn("downloaded", day)
    runs = rows.select(F.col("downloaded").alias("as_of")).distinct().withColumn("month", F.trunc("as_of", "month"))
    keys = [*SERIES_KEYS, "date"]
    daily = dedupe_latest(
        as_series(rows.where("date is not null")).select(*keys, "downloaded", "exchange_rate", "downloaded_at", "source_file", "line_number"),
        [*keys, "downloaded"], ["downloaded_at", "source_file", "line_number"])
    replaced = F.lead("downloaded").over(Window.partitionBy(*keys).orderBy("downloaded"))
    standing = daily.withColumn("last", F.least(F.date_sub(replaced, 1), F.date_add("date", days))).where("last >= downloaded")
    months = F.sequence(F.trunc("downloaded", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))
    return (standing.withColumn("month", F.explode(months)).join(runs, "month")
            .where(F.col("as_of").between(F.col("downloaded"), F.col("last")))
            .select("as_of", *keys, "exchange_rate"))


def rates_as_of_download(spark: SparkSession, base_dir: str) -> DataFrame:
    """The year of rates that a run on every past download day would have landed, to reproduce old reports."""
    return rates_as_of(_typed(spark, base_dir))


# ---------------------------------------------------------------- DuckDB statements

TYPED_RATES_CTE = r"""
with typed as (
  select source_file, line_number, downloaded_at, CURRENCY as currency, CURRENCY_DENOM as currency_denom,
         case when regexp_matches(TIME_PERIOD, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              then cast(try_strptime(TIME_PERIOD, '%Y-%m-%d') as date) end as date,
         case when regexp_matches(trim(OBS_VALUE), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              then cast(trim(OBS_VALUE) as double) end as exchange_rate,
         TIME_PERIOD, OBS_VALUE
  from rate_observations
), dedup as (
  select currency, currency_denom, date, exchange_rate, source_file, downloaded_at from (
    select *, row_number() over (partition by currency, currency_denom, date
                                 order by downloaded_at desc, source_file desc, line_number desc) as rn
    from typed where date is not null) where rn = 1
), bounds as (
  select currency as base_currency, currency_denom as target_currency, min(date) as lo, max(date) as hi
  from dedup group by all
), spine as (
  select base_currency, target_currency, cast(unnest(generate_series(lo, hi, interval 1 day)) as date) as date
  from bounds
), dense as (
  select s.base_currency, s.target_currency, s.date, d.exchange_rate,
         last_value(d.exchange_rate ignore nulls) over w as exchange_rate_filled,
         last_value(case when d.exchange_rate is not null then s.date end ignore nulls) over w as last_observed_date
  from spine s left join dedup d
    on d.currency = s.base_currency and d.currency_denom = s.target_currency and d.date = s.date
  window w as (partition by s.base_currency, s.target_currency order by s.date
               rows between unbounded preceding and current row)
), smoothed as (
  select *,
         floor((sum(cast(round(exchange_rate_filled * 1e6) as bigint)) over v + 5e1 * count(exchange_rate_filled) over v)
               / (1e2 * nullif(count(exchange_rate_filled) over v, 0))) / 1e4 as exchange_rate_7d_avg
  from dense
  window v as (partition by base_currency, target_currency order by date rows between 6 preceding and current row)
)
"""

RATE_ROWS_TYPED_SQL = TYPED_RATES_CTE + """
select source_file, line_number, downloaded_at, currency, currency_denom, date, exchange_rate from typed
"""

RATE_QUARANTINE_SQL = TYPED_RATES_CTE + r"""
select source_file, line_number, currency as CURRENCY, TIME_PERIOD, OBS_VALUE,
       case when date is null then 'bad_date' else 'bad_value' end as reason
from typed
where date is null
   or not (trim(OBS_VALUE) in ('', 'NaN') or regexp_matches(trim(OBS_VALUE), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))
"""

RATES_DEDUPLICATED_SQL = TYPED_RATES_CTE + "select * from dedup"

SILVER_RATES_ALL_SERIES_SQL = TYPED_RATES_CTE + """
select base_currency, target_currency, date, exchange_rate, exchange_rate_filled, exchange_rate_7d_avg from smoothed
"""

FX_GAP_PROFILE_BY_SERIES_SQL = TYPED_RATES_CTE + """
select base_currency, target_currency, count(*) as total_days, count(*) filter (where exchange_rate is null)
         as missing_original, min(date) as date_from, max(date) as date_to
from dense group by all
"""

STALE_FX_FILLS_SQL = TYPED_RATES_CTE + """
select base_currency, target_currency, date, last_observed_date,
       cast(date - last_observed_date as integer) as days_carried, exchange_rate_filled
from dense where exchange_rate_filled is not null and date - last_observed_date > 4
"""

FX_MONTHLY_AVERAGE_SQL = TYPED_RATES_CTE + """
select currency as base_currency, currency_denom as target_currency, cast(year(date) as integer) as year,
       cast(month(date) as integer) as month, count(exchange_rate) as observed_days,
       cast(sum(cast(exchange_rate as decimal(18,6))) as double) / count(exchange_rate) as avg_rate
from dedup group by all
"""

FX_REVISION_CONFLICTS_SQL = TYPED_RATES_CTE + """
, ordered as (
  select *, first_value(exchange_rate) over w as earliest_value, last_value(exchange_rate) over w as latest_value
  from typed where date is not null
  window w as (partition by currency, currency_denom, date order by downloaded_at, source_file, line_number
               rows between unbounded preceding and unbounded following)
)
select currency, currency_denom, date, count(distinct source_file) as files,
       any_value(earliest_value) as earliest_value, any_value(latest_value) as latest_value
from ordered group by all
having count(distinct coalesce(cast(exchange_rate as varchar), '<null>')) > 1
"""

USD_EUR_LANDED_CTE = TYPED_RATES_CTE + """
, landed as (
  select date, exchange_rate from (
    select *, row_number() over (partition by date order by downloaded_at desc, source_file desc, line_number desc)
             as rn
    from typed where currency = 'USD' and currency_denom = 'EUR' and date >= date '2024-01-01') where rn = 1
)
"""

LATEST_FX_RATES_SQL = USD_EUR_LANDED_CTE + """
select date, exchange_rate from landed order by date desc limit 5
"""

FX_GAP_PROFILE_SQL = USD_EUR_LANDED_CTE + """
, usd_days as (
  select cast(unnest(generate_series(min(date), max(date), interval 1 day)) as date) as date from landed)
select count(*) as total_days, count(*) filter (where l.exchange_rate is null) as missing_original,
       min(s.date) as date_from, max(s.date) as date_to
from usd_days s left join landed l using (date)
"""

# Landed USD per EUR rates without the stamp.
LANDED_RATES_UNSTAMPED_SQL = USD_EUR_LANDED_CTE + """
select date, exchange_rate, 'USD' as base_currency, 'EUR' as target_currency from landed
"""

# The dense USD per EUR series of the landed rates, without the stamps.
DENSE_LANDED_RATES_UNSTAMPED_SQL = USD_EUR_LANDED_CTE + """
, usd_days as (
  select cast(unnest(generate_series(min(date), max(date), interval 1 day)) as date) as date from landed
), usd_dense as (
  select s.date, l.exchange_rate,
         last_value(l.exchange_rate ignore nulls) over (order by s.date rows between unbounded preceding and current row)
           as exchange_rate_filled
  from usd_days s left join landed l using (date)
)
select date, exchange_rate, exchange_rate_filled,
       floor((sum(cast(round(exchange_rate_filled * 1e6) as bigint)) over v + 5e1 * count(exchange_rate_filled) over v)
             / (1e2 * nullif(count(exchange_rate_filled) over v, 0))) / 1e4 as exchange_rate_7d_avg,
       'USD' as base_currency, 'EUR' as target_currency
from usd_dense
window v as (order by date rows between 6 preceding and current row)
"""

FX_CROSS_RATES_SQL = TYPED_RATES_CTE + """
, quoted as (
  select date, base_currency as currency, exchange_rate_filled as rate, exchange_rate is null as carried
  from dense where target_currency = 'EUR' and base_currency <> 'EUR' and exchange_rate_filled > 0
), listed as (select * from quoted union all select distinct date, 'EUR', 1.0, false from quoted)
select date, f.currency as from_currency, t.currency as to_currency, t.rate / f.rate as rate,
       f.carried or t.carried as carried
from listed f join listed t using (date) where f.currency <> t.currency
"""

RATES_AS_OF_DOWNLOAD_SQL = TYPED_RATES_CTE + """
, runs as (select distinct cast(downloaded_at at time zone 'UTC' as date) as as_of from rate_observations)
select as_of, currency as base_currency, currency_denom as target_currency, date, exchange_rate from (
  select as_of, typed.*, row_number() over (partition by as_of, currency, currency_denom, date
                                            order by downloaded_at desc, source_file desc, line_number desc) as rn
  from runs join typed on cast(downloaded_at at time zone 'UTC' as date) <= as_of and date >= as_of - 365)
where rn = 1
"""
