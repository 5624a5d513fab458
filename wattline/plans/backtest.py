"""End-to-end savings backtest: models, driver forecasts, dispatch, savings.

1. the hourly site table and the fitted subsystem models, materialised;
2. driver forecasts, each day from the days before it, aligned per hour;
3. the dispatch parameter table: forecast drivers, actual heat index and
   price, chiller power factor, gaps filled by position;
4. the cost-optimal dispatch under the fitted models; metered load without a
   model is carried over as it is;
5. optimised against actual daily cost, summed per site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from wattline.operators.ordered import add_positions, interpolate_linear
from wattline.plans.dispatch import evaluate_from, optimize_hours, savings_totals
from wattline.plans.forecasts import align_forecasts, daily_driver_forecasts
from wattline.plans.models import SubsystemInputs, fit_subsystem_models_from
from wattline.session import materialize
from wattline.sources import operations as ops
from wattline.sources.tables import OPERATIONS_LOG, read_table

PARAMETER_COLUMNS = ("site_code", "ts", "hour", *ops.DRIVER_SERIES, "heat_index", "price_mwh", "pf")


def assemble_parameters(forecasts: DataFrame, hourly: DataFrame, chiller_pf: DataFrame) -> DataFrame:
    """Forecast drivers with actual heat index, price and chiller power factor.

    Hours need a forecast row and a row of the hourly site table (inner
    join); remaining gaps are filled linearly by position per site.
    """
    rows = (forecasts.join(hourly.select("site_code", "ts", "heat_index", "price_mwh"), ["site_code", "ts"])
            .join(chiller_pf, ["site_code", "ts"], "left")
            .withColumn("hour", F.hour("ts")))
    rows = add_positions(rows, ["site_code"])
    numeric = [*ops.DRIVER_SERIES, "heat_index", "price_mwh", "pf"]
    return interpolate_linear(rows, ["site_code"], numeric, pos_col="pos").select(*PARAMETER_COLUMNS)


def assemble_dispatch_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly dispatch parameters from forecast drivers, heat index and price."""
    inputs = SubsystemInputs(spark, base_dir)
    forecasts = align_forecasts(daily_driver_forecasts(read_table(spark, base_dir, OPERATIONS_LOG)))
    return assemble_parameters(forecasts, inputs.site_hourly(), inputs.dispatch_pf)


def fitted_model_table(fits: DataFrame) -> DataFrame:
    """Fitted models in the store layout, valid from the start of time."""
    return (fits.where(F.col("coefficients").isNotNull())
            .select("site_code", "subsystem",
                    F.xxhash64("site_code", "subsystem").alias("model_id"), F.lit(1).alias("version"),
                    F.lit("1970-01-01").cast("date").alias("valid_from"), "intercept", "features",
                    "coefficients", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz").alias("published_at")))


def carry_other_load(optimum: DataFrame, hourly: DataFrame, replaced: DataFrame) -> DataFrame:
    """Make the optimised hours comparable with the metered ones.

    ``replaced`` has the metered kWh that the dispatch stands in for, per site,
    hour and subsystem.  The rest of the site's load stays on the optimised
    side, and data-centre energy counts only where a data centre is metered.
    """
    metered = replaced.groupBy("site_code", "ts").agg(
        F.sum("kwh").alias("replaced"), F.max(F.col("subsystem") == "data_center").alias("has_data_center"))
    rows = (optimum.join(hourly.select("site_code", "ts", F.col("kwh").alias("site_kwh")), ["site_code", "ts"], "left")
            .join(metered, ["site_code", "ts"], "left"))
    absent = F.when(F.coalesce("has_data_center", F.lit(False)), 0.0).otherwise(F.col("data_center_kwh"))
    total = (F.col("total_kwh") - absent + F.coalesce("site_kwh", F.lit(0.0)) - F.coalesce("replaced", F.lit(0.0)))
    day = Window.partitionBy("site_code", "day")
    cost = F.sum(F.col("price_mwh") / F.lit(1000.0) * F.col("total_kwh")).over(day)
    complete = F.count_if(F.col("status") != "optimal").over(day) == 0
    return (rows.withColumn("total_kwh", total).withColumn("day_cost", F.when(complete, cost))
            .select(*optimum.columns))


def savings_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Savings per site when dispatching on fitted models and forecast drivers."""
    inputs = SubsystemInputs(spark, base_dir)
    hourly = materialize(inputs.site_hourly())
    models = materialize(fitted_model_table(fit_subsystem_models_from(inputs)))
    forecasts = align_forecasts(daily_driver_forecasts(read_table(spark, base_dir, OPERATIONS_LOG)))
    params = materialize(assemble_parameters(forecasts, hourly, inputs.dispatch_pf))
    drivers = params.select("site_code", F.col("ts").alias("hour_start"), *ops.DRIVER_SERIES)
    modelled = inputs.energy.join(models.select("site_code", "subsystem").distinct(), ["site_code", "subsystem"])
    data_center = inputs.loads.where(F.col("data_center").isNotNull()).select(
        "site_code", "ts", F.lit("data_center").alias("subsystem"), F.col("data_center").alias("kwh"))
    replaced = modelled.select("site_code", "ts", "subsystem", "kwh").unionByName(data_center)
    # a subsystem without a model is left as metered: absent from the dispatch, not invalid
    optimum = optimize_hours(hourly.join(params.select("site_code", "ts"), ["site_code", "ts"], "left_semi"),
                             drivers, params.select("site_code", "ts", "pf"), models, absent_subsystems=True)
    return savings_totals(evaluate_from(carry_other_load(optimum, hourly, replaced), hourly))
