"""Raw meter deliveries to the priced, weather-joined hourly site table.

1. each site's *positions* - its distinct reading times before a cut-off, numbered;
2. current Active Power of the meters that count, on every position, gaps
   filled linearly by position;
3. hourly energy ``sum(kW * 0.25)`` on a dense hour grid per site, in all and
   per group of loads;
4. day-ahead price and station heat index joined on the hour.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions import channels as ch
from wattline.functions.times import calendar_features, floor_hour
from wattline.operators.gaps import fill_channels
from wattline.operators.ordered import add_positions
from wattline.operators.resample import dense_hours
from wattline.plans.price_archive import prepare_price_archive
from wattline.plans.weather_hourly import prepare_weather_hourly
from wattline.session import materialize
from wattline.sources.exports import ingest_site_exports
from wattline.sources.meters import current_values, reading_times, wanted_time
from wattline.sources.tables import METER_READINGS, SITES, read_table

#: Readings at or after this time are outside the prepared period.
DEFAULT_CUTOFF = "2023-07-01 00:00:00"

SITE_HOURLY_COLUMNS = ("site_code", "ts", "kwh", "price_mwh", "energy_cost", "heat_index")

#: Load groups and the meters that belong to none of them.
LOADS = (*ch.LOAD_GROUPS, "other")


def site_positions(raw: DataFrame, cutoff: str | None = DEFAULT_CUTOFF) -> DataFrame:
    """Each site's distinct reading times, numbered from 0 in ``pos``: at most one row per site and quarter-hour."""
    return materialize(add_positions(reading_times(raw, cutoff), ["site_code"]))


def filled_channels(raw: DataFrame, wanted, positions: DataFrame, cutoff: str | None = DEFAULT_CUTOFF) -> DataFrame:
    """The wanted channels on all positions of their site, gaps filled linearly by position.

    Channel list and values both come from the current readings, so their four
    columns are checkpointed, for the wanted channels only.
    """
    current = materialize(current_values(raw.where(wanted), cutoff))
    return fill_channels(current, positions)


def site_power(raw: DataFrame, positions: DataFrame | None = None, cutoff: str | None = DEFAULT_CUTOFF) -> DataFrame:
    """Active Power of every meter that counts, on all positions of its site."""
    return filled_channels(raw, ch.is_load("channel"), positions or site_positions(raw, cutoff), cutoff)


def interval_kwh():
    """Energy of one position; a null counts as 0."""
    return F.coalesce(F.col("value"), F.lit(0.0)) * F.lit(ch.INTERVAL_HOURS)


def hourly_loads(raw: DataFrame, cutoff: str | None = DEFAULT_CUTOFF) -> DataFrame:
    """Metered kWh of every hour from a site's first to its last position, by group of loads."""
    positions = site_positions(raw, cutoff)
    return metered_hours(site_power(raw, positions, cutoff), positions)


def metered_hours(power: DataFrame, positions: DataFrame) -> DataFrame:
    """Hourly kWh of filled Active Power on a site's positions.

    ``kwh`` is the whole site; the columns of :data:`LOADS` split it by meter
    name and are null where the site has no such meter.
    """
    groups = {g: ch.meter("channel").contains(fragment) for g, fragment in ch.LOAD_GROUPS.items()}
    groups["other"] = ~reduce(or_, groups.values())
    metered = power.groupBy("site_code", floor_hour("ts").alias("ts")).agg(
        F.sum(interval_kwh()).alias("kwh"), *[F.sum(F.when(c, interval_kwh())).alias(g) for g, c in groups.items()])
    rows = dense_hours(positions, ["site_code"]).join(metered, ["site_code", "ts"], "left")
    site = Window.partitionBy("site_code")
    return rows.withColumns({
        "kwh": F.coalesce("kwh", F.lit(0.0)),
        **{g: F.when(F.count(g).over(site) > 0, F.coalesce(g, F.lit(0.0))) for g in groups}})


def attach_prices_weather(hourly: DataFrame, prices: DataFrame, weather: DataFrame, sites: DataFrame,
                          weather_columns=("heat_index",)) -> DataFrame:
    """Left-join price1, the energy cost and the station's weather on the hour.

    Prices are one row per hour and the station table one row per site,
    both far smaller than the hourly site table; AQE turns these into
    broadcast joins at run time when their measured size allows.
    """
    return (hourly.join(prices.select("ts", F.col("price1").alias("price_mwh")), "ts", "left")
            .join(sites.select("site_code", "station_id"), "site_code", "left")
            .join(weather.select("station_id", "ts", *weather_columns), ["station_id", "ts"], "left")
            .withColumn("energy_cost", F.col("kwh") * F.col("price_mwh") / F.lit(1000.0)).drop("station_id"))


def site_hourly_from_tables(raw: DataFrame, prices: DataFrame, weather: DataFrame, sites: DataFrame,
                            cutoff: str | None = DEFAULT_CUTOFF) -> DataFrame:
    """The hourly site table from already loaded inputs."""
    return attach_prices_weather(hourly_loads(raw, cutoff), prices, weather, sites).select(*SITE_HOURLY_COLUMNS)


def prepare_site_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced, weather-joined hourly energy of every site."""
    return site_hourly_from_tables(
        read_table(spark, base_dir, METER_READINGS), prepare_price_archive(spark, base_dir),
        prepare_weather_hourly(spark, base_dir), read_table(spark, base_dir, SITES))


def backfill_site_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly site table with the hours of the archived exports ahead of the live ones.

    Both are filled on their own.  ``source`` is ``archive`` or ``live``; where both
    have an hour, the live one counts.
    """
    exports = materialize(ingest_site_exports(spark, base_dir).where(wanted_time(DEFAULT_CUTOFF)))
    positions = materialize(add_positions(exports.select("site_code", "ts").distinct(), ["site_code"]))
    loads = metered_hours(fill_channels(exports.where(ch.is_load("channel")), positions), positions)
    archive = attach_prices_weather(loads, prepare_price_archive(spark, base_dir), prepare_weather_hourly(spark, base_dir),
                                    read_table(spark, base_dir, SITES))
    live = materialize(prepare_site_hourly(spark, base_dir))
    rows = live.withColumn("source", F.lit("live")).unionByName(
        archive.join(live, ["site_code", "ts"], "left_anti").select(*SITE_HOURLY_COLUMNS, F.lit("archive").alias("source")))
    return rows.select("site_code", "ts", "source", "kwh", "price_mwh", "energy_cost", "heat_index")


def with_calendar_features(hourly: DataFrame) -> DataFrame:
    """Append the weekend flag and cyclic hour/month/weekday/day encodings."""
    return hourly.withColumns(calendar_features("ts"))


def hourly_calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar features for every site and hour of the hourly site table."""
    times = reading_times(read_table(spark, base_dir, METER_READINGS), DEFAULT_CUTOFF)
    return with_calendar_features(dense_hours(times, ["site_code"]))
