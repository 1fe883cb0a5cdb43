"""Reports that combine feeds: trip revenue and GDP expressed in euros.

Both join a small per-day or per-year aggregate with another small
aggregate; neither side grows with the trip rows (days and years), and
adaptive execution turns the join into a broadcast once it has measured
the sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.aggregates import trip_measures
from strata.plans.indicator import silver_indicator_rows
from strata.plans.rates import BASE_CURRENCY, TARGET_CURRENCY, all_series, usd_eur_yearly_mean
from strata.plans.trips import valid_trips
from strata.sources.readers import read_feed


# Jobs of this module that take (spark, base_dir).
JOBS = (
    "daily_revenue_eur",
    "gdp_eur_by_year",
)


def daily_revenue_eur(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily valid-trip revenue in dollars and in euros at that day's forward-filled USD per EUR rate."""
    daily = valid_trips(read_feed(spark, base_dir, "trip_records")).groupBy("pickup_date").agg(
        *trip_measures(["trip_count", "total_revenue"])).withColumnRenamed("total_revenue", "revenue_usd")
    rate = all_series(spark, base_dir).filter(
        (F.col("base_currency") == BASE_CURRENCY) & (F.col("target_currency") == TARGET_CURRENCY)
    ).select(F.col("date").alias("pickup_date"), F.col("exchange_rate_filled").alias("usd_per_eur"))
    joined = daily.join(rate, "pickup_date", "left")
    return joined.select(
        "pickup_date", "trip_count", "revenue_usd", "usd_per_eur",
        F.round(F.try_divide(F.col("revenue_usd"), F.col("usd_per_eur")), 2).alias("revenue_eur"),
    )


def gdp_eur_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual GDP in euros at that year's mean observed USD per EUR rate."""
    gdp = silver_indicator_rows(spark, base_dir).select("country_code", "year", "gdp_usd")
    joined = gdp.join(usd_eur_yearly_mean(spark, base_dir), "year", "inner")
    return joined.select(
        "country_code", "year", "gdp_usd", "usd_per_eur",
        F.round(F.try_divide(F.col("gdp_usd"), F.col("usd_per_eur")) / F.lit(1e9), 2).alias("gdp_eur_billions"),
    )


# ---------------------------------------------------------------- DuckDB statements

def _daily_revenue_eur_sql() -> str:
    from strata.plans.rates import TYPED_RATES_CTE
    from strata.plans.trips import VALID_TRIPS_CTE

    return TYPED_RATES_CTE + ", " + VALID_TRIPS_CTE.strip()[len("with "):] + """
, daily as (
  select pickup_date, count(*) as trip_count,
         cast(sum(cast(total_amount as decimal(18,2))) as double) as revenue_usd
  from valid group by pickup_date
)
select d.pickup_date, d.trip_count, d.revenue_usd, r.exchange_rate_filled as usd_per_eur,
       round(d.revenue_usd / r.exchange_rate_filled, 2) as revenue_eur
from daily d left join dense r
  on r.base_currency = 'USD' and r.target_currency = 'EUR' and r.date = d.pickup_date
"""


def _gdp_eur_by_year_sql() -> str:
    from strata.plans.indicator import RECORDS_CTE
    from strata.plans.rates import TYPED_RATES_CTE

    return TYPED_RATES_CTE + ", " + RECORDS_CTE.strip()[len("with "):] + """
, yearly as (
  select cast(year(date) as integer) as year,
         cast(sum(cast(exchange_rate as decimal(18,6))) as double) / count(exchange_rate) as usd_per_eur
  from dedup where currency = 'USD' and currency_denom = 'EUR' and exchange_rate is not null group by all
)
select g.country_code, g.year, g.gdp_usd, y.usd_per_eur, round(g.gdp_usd / y.usd_per_eur / 1e9, 2) as gdp_eur_billions
from growth g join yearly y on g.year = y.year
"""


DAILY_REVENUE_EUR_SQL = _daily_revenue_eur_sql()
GDP_EUR_BY_YEAR_SQL = _gdp_eur_by_year_sql()
