"""Planning the coming day: forecast drivers, published prices, cheapest settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import dispatch as D
from wattline.plans.dispatch import optimize_hours
from wattline.plans.forecasts import align_forecasts, next_day_forecasts, next_day_hours
from wattline.plans.models import SubsystemInputs
from wattline.session import materialize
from wattline.sources.tables import LOAD_MODELS, read_table


def forecast_figures(forecasts: DataFrame, hours: DataFrame) -> DataFrame:
    """Expected operating figures of every planned hour, one column each; null for a figure that was never logged."""
    figures = align_forecasts(forecasts)
    return hours.select("site_code", "ts").join(figures, ["site_code", "ts"], "left").withColumnRenamed("ts", "hour_start")


class NextDay:
    """Forecasts and cheapest settings of each site's coming day.

    ``optimum`` says of every hour whether its parameters are valid and
    feasible (``status``); its settings are null where they aren't.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        inputs = SubsystemInputs(spark, base_dir)
        hours = next_day_hours(inputs.loads)
        self.priced = (hours.join(inputs.prices.select("ts", F.col("price1").alias("price_mwh")), "ts", "left")
                       .join(inputs.heat, ["site_code", "ts"], "left"))
        self.forecasts = materialize(next_day_forecasts(inputs, hours))
        usual_pf = inputs.dispatch_pf.groupBy("site_code").agg(F.avg("pf").alias("pf"))
        self.optimum = optimize_hours(self.priced, forecast_figures(self.forecasts, hours),
                                      hours.join(usual_pf, "site_code").select("site_code", "ts", "pf"),
                                      read_table(spark, base_dir, LOAD_MODELS))

    def plan(self) -> DataFrame:
        """One row per hour and control, with its limits and setting."""
        known = F.col("price_mwh").isNotNull() & F.col("heat_index").isNotNull()
        limits = D.bounds(F.col("ts"), F.col("price_mwh"), F.col("heat_index"))
        rows = F.array(*[F.struct(F.lit(c).alias("control"), F.when(known, lower).alias("lower"),
                                  F.when(known, upper).alias("upper"), F.col(c).alias("setting"))
                         for c, (lower, upper) in limits.items()])
        return (self.priced.join(self.optimum.select("site_code", "ts", *D.CONTROLS), ["site_code", "ts"], "left")
                .select("site_code", "ts", "price_mwh", F.inline(rows))
                .select("site_code", "ts", "control", "price_mwh", "lower", "upper", "setting"))


def plan_next_day_dispatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cheapest settings of every control for each site's coming day, with their limits.

    Limits need the hour's published price and heat index.  A setting is null
    where the hour has no optimum, as without a model or any logged figure.
    """
    return NextDay(spark, base_dir).plan()
