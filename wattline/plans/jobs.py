"""Batch jobs that read a folder of landed tables and write their outputs.

Each job writes Parquet tables partitioned by their natural key (site,
station, year) with overwrite of the partitions it produces, so a rerun
replaces rather than duplicates.  Shared intermediates are checkpointed in
the shared checkpoint folder before their several writers run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.times import floor_hour
from wattline.operators import totals
from wattline.plans import billing, market_prices, next_day
from wattline.plans import dispatch as dispatch_plans
from wattline.plans import models as model_plans
from wattline.plans.outages import meter_outages
from wattline.plans.price_archive import prepare_price_archive, write_price_archive
from wattline.plans.reports import daily_cost, ground_truth_hourly
from wattline.plans.site_hourly import DEFAULT_CUTOFF, backfill_site_history, with_calendar_features
from wattline.plans.site_wide import site_hourly_wide, write_site_tables
from wattline.sources.exports import ingest_site_exports
from wattline.plans.weather_hourly import prepare_weather_hourly, write_weather_hourly
from wattline.session import materialize
from wattline.sources.meters import current_readings, readings_with_names
from wattline.sources.models import save_models, stored_models
from wattline.streaming.tables import write_partitions


def column_manifest(current: DataFrame) -> DataFrame:
    """Per site, every channel with its meter, measure, unit and value count.

    Tells an absent channel from an all-null one, which a union of sites
    with different exports would otherwise hide.
    """
    named = readings_with_names(current)
    return named.groupBy("site_code", "channel").agg(
        F.first("meter").alias("meter"), F.first("measure").alias("measure"), F.first("unit").alias("unit"),
        F.count("*").alias("rows"), F.count("value").alias("values"))


def meter_hourly_detail(current: DataFrame) -> DataFrame:
    """Hourly energy, mean power, |power factor| and apparent power per meter.

    Main meters and the exported energy channels are left out: energy is
    recomputed from power, power factors are made absolute.
    """
    per_interval = totals.apparent_power(readings_with_names(current)).where(~F.col("meter").contains("General"))
    return per_interval.groupBy("site_code", "meter", floor_hour("ts").alias("ts")).agg(
        F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("kwh"), F.avg("kw").alias("kw"),
        F.avg("pf").alias("pf"), F.avg("kva").alias("kva"))


def run_prepare_weather(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Hourly weather with heat index, one folder per station."""
    write_weather_hourly(prepare_weather_hourly(spark, input_dir), f"{output_dir}/weather_hourly")


def run_prepare_prices(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Hourly day-ahead prices, one folder per calendar year."""
    write_price_archive(prepare_price_archive(spark, input_dir), f"{output_dir}/prices")


def run_prepare_sites(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Raw meters to the priced, weather-joined hourly table of every site.

    Writes ``site_hourly`` (with calendar features), ``site_hourly_wide`` (every
    measure) and ``meter_hourly`` by site, and the ``column_manifest`` of every
    site's export.
    """
    inputs = model_plans.SubsystemInputs(spark, input_dir)
    hourly = inputs.site_hourly()
    current = materialize(current_readings(inputs.raw, DEFAULT_CUTOFF))
    write_site_tables(site_hourly_wide(spark, input_dir), f"{output_dir}/site_hourly_wide")
    write_partitions(with_calendar_features(hourly), f"{output_dir}/site_hourly", "site_code")
    write_partitions(meter_hourly_detail(current), f"{output_dir}/meter_hourly", "site_code")
    column_manifest(current).write.mode("overwrite").parquet(f"{output_dir}/column_manifest")


def run_models(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Fit the subsystem models, write the model table and the CV scores."""
    inputs = model_plans.SubsystemInputs(spark, input_dir)
    fits = materialize(model_plans.fit_subsystem_models_from(inputs))
    table = (fits.where(F.col("coefficients").isNotNull())
             .select("site_code", "subsystem", F.xxhash64("site_code", "subsystem").alias("model_id"),
                     F.lit(1).alias("version"), F.current_date().alias("valid_from"), "intercept", "features",
                     "coefficients", F.localtimestamp().alias("published_at"), "n_rows", "mse", "r2"))
    save_models(table, f"{output_dir}/models")
    model_plans.cross_validate_from(inputs).write.mode("overwrite").parquet(f"{output_dir}/cv_scores")


def run_dispatch(spark: SparkSession, input_dir: str, output_dir: str, models_path: str | None = None) -> None:
    """Optimise the dispatch; write hourly controls, daily cost, evaluation and totals.

    ``models_path`` names a table of load models published since those of the input.
    """
    run = dispatch_plans.DispatchRun(spark, input_dir, stored_models(spark, input_dir, models_path))
    optimum = run.optimum = materialize(run.optimum)
    dispatch_plans.write_dispatch(optimum, f"{output_dir}/dispatch")
    hourly = run.hourly = materialize(run.hourly)
    write_partitions(hourly, f"{output_dir}/ground_truth/hourly", "site_code")
    daily_cost(hourly).write.mode("overwrite").parquet(f"{output_dir}/ground_truth/daily")
    write_partitions(run.settings_and_energies(), f"{output_dir}/evaluation/hourly", "site_code")
    evaluation = dispatch_plans.evaluate_from(optimum, hourly)
    evaluation.write.mode("overwrite").parquet(f"{output_dir}/evaluation/daily")
    dispatch_plans.savings_totals(evaluation).write.mode("overwrite").parquet(f"{output_dir}/evaluation/totals")


def run_next_day_plan(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Plan the coming day; write by site and planned day the settings, each hour's status and the forecasts behind them."""
    day = next_day.NextDay(spark, input_dir)
    tables = {"next_day_plan": day.plan(), "next_day_status": day.optimum.select("site_code", "ts", "status", "total_kwh"),
              "driver_forecasts": day.forecasts}
    for name, rows in tables.items():
        write_partitions(rows.withColumn("day", F.to_date("ts")), f"{output_dir}/{name}", "site_code", "day")


def run_load_exports(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Load the archived CSV exports; write their readings by site and day."""
    write_partitions(ingest_site_exports(spark, input_dir).withColumn("day", F.to_date("ts")), f"{output_dir}/export_readings",
                     "site_code", "day")


def run_bill_reports(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write the cost per meter, the use of contracted power, the restated months and the outages."""
    reports = {"meter_cost": billing.meter_cost_breakdown, "contracted_power": billing.contracted_power_use,
               "restated_months": billing.restate_month_close, "meter_outages": meter_outages}
    for name, report in reports.items():
        write_partitions(report(spark, input_dir), f"{output_dir}/{name}", "site_code")


def run_market_prices(spark: SparkSession, input_dir: str, output_dir: str, landing_dir: str | None = None) -> None:
    """Write the price series of all sources by year, read from ``landing_dir`` if the market files lie there."""
    market_prices.write_market_prices(market_prices.complete_market_prices(spark, input_dir, landing_dir), f"{output_dir}/market_prices")


def run_site_history(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write the archived and live hours of every site as one table, and the ground truth of the evaluation period."""
    write_partitions(backfill_site_history(spark, input_dir), f"{output_dir}/site_history", "site_code")
    write_partitions(ground_truth_hourly(spark, input_dir), f"{output_dir}/ground_truth_hourly", "site_code")
