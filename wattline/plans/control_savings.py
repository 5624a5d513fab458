"""What each control would save at its cheapest setting, all others left alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.formulas import CHILLER_COP, DATA_CENTER_RATES
from wattline.operators.dispatch import CONTROLS
from wattline.plans.dispatch import DispatchRun, models_wide
from wattline.session import materialize
from wattline.sources.models import coefficient

CENTS = 2


def energy_per_unit() -> dict:
    """kWh that one more unit of each control adds to an hour, by the models in force."""
    def weight(subsystem: str, feature: str):
        return coefficient(f"m_{subsystem}.features", f"m_{subsystem}.coefficients", feature)

    chiller_input = F.lit(CHILLER_COP) * F.col("pf")
    return {
        **{c: F.lit(rate) for c, rate in zip(("servers", "poe_switches", "non_poe_switches", "hdds", "ssds"), DATA_CENTER_RATES)},
        "power_transport_vehicles": weight("production", "power_transport_vehicles"),
        "standby_power_down": weight("air_handling", "standby_power_down"),
        "active_printers": weight("offices", "active_printers"),
        "active_coffee_machines": weight("offices", "active_coffee_machines"),
        "set_point": -weight("chiller", "heat_index_minus_set_point") / chiller_input,
        "num_active_chiller": weight("chiller", "num_active_chiller") / chiller_input,
    }


def control_savings(run: DispatchRun) -> DataFrame:
    """Per site and control, what its cheapest instead of its logged settings save.

    Every subsystem's energy is linear in its controls, so an hour's saving is the
    difference of the two settings times the energy of one unit.
    """
    best = materialize(run.optimum.where("status = 'optimal'").select("site_code", "ts", "day", "price_mwh", F.struct(*CONTROLS).alias("best")))
    logged = run.inputs.drivers.select("site_code", F.col("hour_start").alias("ts"), F.struct(*CONTROLS).alias("logged"))
    hours = (best.join(logged, ["site_code", "ts"]).join(run.inputs.dispatch_pf, ["site_code", "ts"])
             .join(models_wide(run.models, best), ["site_code", "day"]))
    unit = energy_per_unit()
    settings = F.array(*[F.struct(F.lit(c).alias("control"), F.col(f"logged.{c}").cast("double").alias("logged"),
                                  F.col(f"best.{c}").alias("best"), unit[c].alias("unit_kwh")) for c in CONTROLS])
    saved = (F.col("logged") - F.col("best")) * F.col("unit_kwh")
    return hours.select("site_code", "price_mwh", F.inline(settings)).where("logged is not null").groupBy("site_code", "control").agg(
        F.count("*").alias("hours"), F.count_if(F.col("logged") != F.col("best")).alias("changed_hours"),
        F.avg("logged").alias("avg_logged"), F.avg("best").alias("avg_best"), F.sum(saved).alias("saved_kwh"),
        F.sum(saved * F.col("price_mwh") / F.lit(1000.0)).alias("saved_cost"))


def rank_control_savings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's controls, numbered by what their cheapest settings would save."""
    by_saving = Window.partitionBy("site_code").orderBy(F.round("saved_cost", CENTS).desc(), "control")
    return control_savings(DispatchRun(spark, base_dir)).withColumn("place", F.row_number().over(by_saving))
