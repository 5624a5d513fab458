"""Linear hourly-energy models of the site subsystems.

Targets come from the interpolated meter energy of each subsystem's meters,
drivers from the operations log.  Fitting, cross-validation and scoring run
as Spark aggregates of moments (see :mod:`wattline.operators.regression`);
published models bind to data by feature name.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions import channels as ch
from wattline.functions.formulas import CHILLER_COP, DATA_CENTER_RATES, data_center_kwh
from wattline.functions.times import floor_hour
from wattline.operators.regression import cross_validate_ols, dot, fit_ols
from wattline.plans.price_archive import prepare_price_archive
from wattline.plans.site_hourly import DEFAULT_CUTOFF, attach_prices_weather, hourly_loads
from wattline.plans.weather_hourly import prepare_weather_hourly
from wattline.session import materialize
from wattline.sources import operations as ops
from wattline.sources.meters import current_values
from wattline.sources.models import models_by_day
from wattline.sources.tables import LOAD_MODELS, METER_READINGS, OPERATIONS_LOG, SITES, read_table

# Model features of each subsystem, in model order.
SUBSYSTEM_FEATURES = {
    "production": ("power_transport_vehicles", "production_schedule", "maintenance_status",
                   "volume_production_waste", "number_of_workers"),
    "air_handling": ("operational_presence", "fabric_in_chamber", "testing_schedule", "workload",
                     "standby_power_down"),
    "offices": ("lightbulbs_active", "active_wall_plugs", "active_computers", "active_printers",
                "active_coffee_machines"),
    "chiller": ("heat_index_minus_set_point", "power_factor", "num_active_chiller"),
}

MODEL_KEYS = ["site_code", "subsystem"]

LINEAR_SUBSYSTEMS = ("production", "air_handling", "offices")

#: Fold of a row for cross-validation: whole hours since this time, mod 5.
CV_EPOCH = "2023-04-01 00:00:00"
CV_FOLDS = 5


def power_factors(raw: DataFrame, hours: DataFrame, cutoff: str | None = DEFAULT_CUTOFF) -> DataFrame:
    """Mean absolute power factor of every site hour.

    ``pf`` is that of the chiller meters, or their mean over all hours where an
    hour has none; ``read_pf`` leaves those null.  ``site_pf`` is the mean over all readings of the site.
    """
    wanted = ch.has_measure("channel", "Power Factor")
    chiller = ch.meter("channel").contains(ch.LOAD_GROUPS["chiller"]) & ~ch.is_main_meter("channel")
    hourly = current_values(raw.where(wanted), cutoff).groupBy("site_code", floor_hour("ts").alias("ts")).agg(
        F.avg(F.when(chiller, F.abs("value"))).alias("chiller"), F.sum(F.abs("value")).alias("total"),
        F.count("value").alias("n"))
    site = Window.partitionBy("site_code")
    return hours.select("site_code", "ts").join(hourly, ["site_code", "ts"], "left").select(
        "site_code", "ts", F.coalesce("chiller", F.avg("chiller").over(site)).alias("pf"), F.col("chiller").alias("read_pf"),
        F.try_divide(F.sum("total").over(site), F.sum("n").over(site)).alias("site_pf"))


def site_heat_index(sites: DataFrame, weather: DataFrame) -> DataFrame:
    """Hourly heat index of each site's weather station (site_code, ts, heat_index)."""
    stations = sites.select("site_code", "station_id")
    return (stations.join(weather.select("station_id", "ts", "heat_index"), "station_id")
            .select("site_code", "ts", "heat_index"))


class SubsystemInputs:
    """Metered loads, drivers, power factors, prices and weather of a run.

    Loads and training rows feed several branches of a plan, so they are
    checkpointed on first use: one row per site hour, not per reading.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.raw = read_table(spark, base_dir, METER_READINGS)
        self.drivers = ops.latest_entries(read_table(spark, base_dir, OPERATIONS_LOG))
        self.sites = read_table(spark, base_dir, SITES)
        self.weather = prepare_weather_hourly(spark, base_dir)
        self.prices = prepare_price_archive(spark, base_dir)
        self.heat = site_heat_index(self.sites, self.weather)

    @cached_property
    def loads(self) -> DataFrame:
        """Hourly metered kWh per site, in all and per group of loads."""
        return materialize(hourly_loads(self.raw))

    @property
    def energy(self) -> DataFrame:
        """Hourly metered kWh of the modelled subsystems, a row per site, subsystem and hour."""
        rows = F.array(*[F.struct(F.lit(s).alias("subsystem"), F.col(s).alias("kwh")) for s in SUBSYSTEM_FEATURES])
        return self.loads.select("site_code", "ts", F.inline(rows)).where(F.col("kwh").isNotNull())

    @cached_property
    def power_factors(self) -> DataFrame:
        return materialize(power_factors(self.raw, self.loads))

    @property
    def chiller_pf(self) -> DataFrame:
        """Power factor of the chiller meters; null where a site has none."""
        return self.power_factors.select("site_code", "ts", "pf")

    @property
    def dispatch_pf(self) -> DataFrame:
        """Power factor of the chiller meters, or of the whole site where it has none for them."""
        return self.power_factors.select("site_code", "ts", F.coalesce("pf", "site_pf").alias("pf"))

    def site_hourly(self) -> DataFrame:
        """The hourly site table, with the kWh of each group of loads."""
        return attach_prices_weather(self.loads, self.prices, self.weather, self.sites)

    def chiller_features(self) -> DataFrame:
        """Chiller rows: kwh, pf, delta, count and ``target = kwh * pf * COP``."""
        hours = self.energy.where(F.col("subsystem") == "chiller").select("site_code", "ts", "kwh")
        drv = self.drivers.select("site_code", F.col("hour_start").alias("ts"), "set_point",
                                  "num_active_chiller")
        hi = self.heat
        rows = (hours.join(self.chiller_pf, ["site_code", "ts"], "left")
                .join(drv, ["site_code", "ts"], "left")
                .join(hi, ["site_code", "ts"], "left"))
        return rows.select(
            "site_code", "ts", "kwh",
            (F.col("heat_index") - F.col("set_point")).alias("delta"), "pf", "num_active_chiller",
            (F.col("kwh") * F.col("pf") * F.lit(CHILLER_COP)).alias("target"), "heat_index", "set_point")

    def training_rows(self, subsystems=LINEAR_SUBSYSTEMS) -> DataFrame:
        """Long rows ``(site_code, subsystem, ts, y, x)`` of the linear subsystems."""
        drv = self.drivers.withColumnRenamed("hour_start", "ts")
        x = None
        for name in subsystems:
            feats = F.array(*[F.col(c).cast("double") for c in SUBSYSTEM_FEATURES[name]])
            cond = F.col("subsystem") == name
            x = F.when(cond, feats) if x is None else x.when(cond, feats)
        rows = self.energy.where(F.col("subsystem").isin(*subsystems)).join(drv, ["site_code", "ts"])
        return rows.select("site_code", "subsystem", "ts", F.col("kwh").alias("y"), x.alias("x"))

    def chiller_training_rows(self) -> DataFrame:
        f = self.chiller_features()
        return f.select("site_code", F.lit("chiller").alias("subsystem"), "ts", F.col("target").alias("y"),
                        F.array("delta", "pf", F.col("num_active_chiller").cast("double")).alias("x"))

    @cached_property
    def complete_rows(self) -> tuple[tuple[DataFrame, int], ...]:
        """Usable training rows and their number of features: linear subsystems, then chillers."""
        return (_complete(self.training_rows()), 5), (_complete(self.chiller_training_rows()), 3)


def feature_names():
    """Names of the features of the row's ``subsystem``, in model order."""
    return F.create_map(*[x for s, f in SUBSYSTEM_FEATURES.items()
                          for x in (F.lit(s), F.array(*[F.lit(v) for v in f]))])[F.col("subsystem")]


def _complete(rows: DataFrame) -> DataFrame:
    """Rows without a missing value, checkpointed: means and moments both read them."""
    return materialize(rows.where(F.col("y").isNotNull() & F.forall("x", lambda v: v.isNotNull())))


def _with_unfitted(inputs: SubsystemInputs, results: DataFrame, count: str) -> DataFrame:
    """Add the metered subsystems without a usable hour, with a count of 0 and nulls."""
    metered = inputs.energy.select("site_code", "subsystem").distinct()
    return metered.join(results, ["site_code", "subsystem"], "left").withColumn(count, F.coalesce(count, F.lit(0)))


def fit_subsystem_models_from(inputs: SubsystemInputs) -> DataFrame:
    linear, chiller = (fit_ols(rows, MODEL_KEYS, k) for rows, k in inputs.complete_rows)
    return (_with_unfitted(inputs, linear.unionByName(chiller), "n_rows")
            .withColumn("features", feature_names())
            .select("site_code", "subsystem", "intercept", "features", "coefficients", "n_rows", "mse", "r2"))


def fit_subsystem_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """OLS model per site and subsystem with its in-sample error."""
    return fit_subsystem_models_from(SubsystemInputs(spark, base_dir))


def cross_validate_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold cross-validated error of the subsystem models per site."""
    return cross_validate_from(SubsystemInputs(spark, base_dir))


def validation_fold():
    """Fold of a training row, by its hour."""
    return F.pmod(F.timestamp_diff("HOUR", F.lit(CV_EPOCH).cast("timestamp_ntz"), F.col("ts")), F.lit(CV_FOLDS)).cast("int")


def validation_scores(inputs: SubsystemInputs) -> DataFrame:
    """Cross-validated error of every site and subsystem with a usable hour."""
    linear, chiller = (cross_validate_ols(rows.withColumn("fold", validation_fold()), MODEL_KEYS, k)
                       for rows, k in inputs.complete_rows)
    return linear.unionByName(chiller)


def cross_validate_from(inputs: SubsystemInputs) -> DataFrame:
    return _with_unfitted(inputs, validation_scores(inputs), "folds").select(
        *MODEL_KEYS, "folds", "mean_mse", "std_mse", "mean_r2")


def chiller_model_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly chiller features and target per site."""
    f = SubsystemInputs(spark, base_dir).chiller_features()
    return f.select("site_code", "ts", "delta", "pf", "num_active_chiller", "target")


def predictions(inputs: SubsystemInputs, models: DataFrame) -> DataFrame:
    """Published-model prediction per site, subsystem and driver hour."""
    drv = inputs.drivers.withColumnRenamed("hour_start", "ts")
    hi = inputs.heat
    base = (drv.join(hi, ["site_code", "ts"], "left")
            .join(inputs.chiller_pf, ["site_code", "ts"], "left")
            .withColumns({"heat_index_minus_set_point": F.col("heat_index") - F.col("set_point"),
                          "power_factor": F.col("pf"), "day": F.to_date("ts")}))
    subs = F.explode(F.array(*[F.lit(s) for s in SUBSYSTEM_FEATURES]))
    rows = base.select("*", subs.alias("subsystem"))
    days = rows.select("site_code", "day").distinct()
    in_force = models_by_day(models, days)
    rows = rows.join(in_force, ["site_code", "subsystem", "day"], "left")
    pred = None
    for name, feats in SUBSYSTEM_FEATURES.items():
        value = F.col("intercept") + dot(feats, "coefficients", "features")
        if name == "chiller":
            value = F.try_divide(value, F.nullif(F.lit(CHILLER_COP) * F.col("pf"), F.lit(0.0)))
        cond = F.col("subsystem") == name
        pred = F.when(cond, value) if pred is None else pred.when(cond, value)
    actual = inputs.energy.select("site_code", "subsystem", "ts", F.col("kwh").alias("actual"))
    return (rows.withColumn("predicted", pred)
            .join(actual, ["site_code", "subsystem", "ts"], "left"))


def predict_subsystem_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted subsystem energy of the published models next to the metered."""
    inputs = SubsystemInputs(spark, base_dir)
    models = read_table(spark, base_dir, LOAD_MODELS)
    return predictions(inputs, models).select("site_code", "subsystem", "ts", "model_id", "predicted", "actual")


def model_fit_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of each published model against metered energy."""
    inputs = SubsystemInputs(spark, base_dir)
    models = read_table(spark, base_dir, LOAD_MODELS)
    p = predictions(inputs, models).where(F.col("predicted").isNotNull() & F.col("actual").isNotNull())
    err = F.col("actual") - F.col("predicted")
    agg = p.groupBy("model_id", "site_code", "subsystem", "version").agg(
        F.count("*").alias("n"), F.avg(err * err).alias("mse"), F.sum(err * err).alias("sse"),
        F.var_pop("actual").alias("var"))
    return agg.select("model_id", "site_code", "subsystem", "version", "n", "mse",
                      F.when(F.col("var") > 0, F.lit(1.0) - F.col("sse") / (F.col("var") * F.col("n"))).alias("r2"))


def subsystem_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly energy of the five subsystems for the logged settings."""
    inputs = SubsystemInputs(spark, base_dir)
    models = read_table(spark, base_dir, LOAD_MODELS)
    p = predictions(inputs, models).select("site_code", "ts", "subsystem", F.col("predicted").alias("kwh"))
    dc = inputs.drivers.select(
        "site_code", F.col("hour_start").alias("ts"), F.lit("data_center").alias("subsystem"),
        data_center_kwh("servers", "poe_switches", "non_poe_switches", "hdds", "ssds").alias("kwh"))
    return p.unionByName(dc)


# -- stand-in inputs --------------------------------------------------------

# Stand-in driver presets: amplitude A of each driver, noise as a fraction of
# the amplitude, and which drivers are whole numbers.
PROXY_PRESETS = {
    "production": (0.15, {"power_transport_vehicles": 200.0, "production_schedule": 100.0,
                          "maintenance_status": 100.0, "volume_production_waste": 50.0,
                          "number_of_workers": 150.0}),
    "air_handling": (0.20, {"operational_presence": 5.0, "fabric_in_chamber": 10.0, "testing_schedule": 20.0,
                            "workload": 20.0, "standby_power_down": 5.0}),
    "offices": (0.15, {"lightbulbs_active": 5.42, "active_wall_plugs": 7.22, "active_computers": 3.61,
                       "active_printers": 0.90, "active_coffee_machines": 0.36}),
}
PROXY_ROUNDED = {"production_schedule", "number_of_workers", "lightbulbs_active", "active_wall_plugs",
                 "active_computers", "active_printers", "active_coffee_machines"}
# The worker count's noise uses a larger amplitude than its signal.
PROXY_NOISE_AMPLITUDE = {"number_of_workers": 500.0}


def gaussian_noise(seed: int, *cols):
    """Standard normal draw from a hash of the row's keys (Box-Muller).

    The draw depends only on the seed and the keys, never on partitioning
    or task order, so reruns and retries give the same numbers.
    """
    two53 = float(2 ** 53)

    def uniform(salt: int):
        h = F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), *cols), F.lit(2 ** 53))
        return (h.cast("double") + F.lit(0.5)) / F.lit(two53)

    return F.sqrt(F.lit(-2.0) * F.log(uniform(1))) * F.cos(F.lit(2.0 * math.pi) * uniform(2))


def proxy_driver_rows(energy: DataFrame, drivers: DataFrame, seed: int = 42) -> DataFrame:
    """Stand-in drivers for site hours without a logged entry.

    Each driver is ``max(0, A * y / max(y) + N(0, noise * A))`` where ``y``
    is the subsystem's own metered hourly energy; counts are rounded.
    The output is labelled proxy data: it is derived from the target.
    """
    logged = drivers.select("site_code", F.col("hour_start").alias("ts"))
    rows = energy.where(F.col("subsystem").isin(*PROXY_PRESETS)).join(logged, ["site_code", "ts"], "left_anti")
    site_max = energy.groupBy("site_code", "subsystem").agg(F.max("kwh").alias("ymax"))
    scaled = rows.join(site_max, ["site_code", "subsystem"]).withColumn(
        "scaled", F.try_divide(F.col("kwh"), F.nullif(F.col("ymax"), F.lit(0.0))))
    drivers_of = None
    for sub, (noise, amps) in PROXY_PRESETS.items():
        entries = []
        for name, amp in amps.items():
            sigma = noise * PROXY_NOISE_AMPLITUDE.get(name, amp)
            v = F.greatest(F.lit(0.0), F.lit(amp) * F.col("scaled")
                           + F.lit(sigma) * gaussian_noise(seed, F.col("site_code"), F.col("ts"), F.lit(name)))
            v = F.when(F.col("scaled").isNotNull(), F.rint(v) if name in PROXY_ROUNDED else v)
            entries.append(F.struct(F.lit(name).alias("driver"), v.alias("value")))
        case = F.when if drivers_of is None else drivers_of.when
        drivers_of = case(F.col("subsystem") == sub, F.array(*entries))
    return scaled.select("site_code", "ts", "subsystem", F.inline(drivers_of))


def proxy_drivers(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Seeded stand-in drivers from each site's metered subsystem energy."""
    inputs = SubsystemInputs(spark, base_dir)
    return proxy_driver_rows(inputs.energy, inputs.drivers, seed)


def disaggregate(y) -> dict:
    """Equipment counts nearest to a data-centre energy ``y`` (closed form).

    ``x_i = rint(1 + c_i * max(0, y - S) / Q)`` with ``S = sum c`` and
    ``Q = sum c^2``: the least-squares point on the line through the
    all-ones corner, rounded, every count at least 1.
    """
    c = DATA_CENTER_RATES
    s, q = sum(c), sum(v * v for v in c)
    excess = F.greatest(F.lit(0.0), F.col(y) - F.lit(s))
    counts = {name: F.when(F.col(y).isNotNull(), F.rint(F.lit(1.0) + F.lit(ci) * excess / F.lit(q))).cast("bigint")
              for name, ci in zip(("servers", "poe", "non_poe", "hdds", "ssds"), c)}
    return counts


def disaggregate_data_center_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equipment counts whose rated energy best matches the metered data centre."""
    loads = hourly_loads(read_table(spark, base_dir, METER_READINGS))
    counts = disaggregate("kwh")
    out = loads.where(F.col("data_center").isNotNull()).withColumn("kwh", F.col("data_center")).select(
        "site_code", "ts", "kwh", *[v.alias(k) for k, v in counts.items()])
    modelled = data_center_kwh("servers", "poe", "non_poe", "hdds", "ssds")
    return out.select("site_code", "ts", "servers", "poe", "non_poe", "hdds", "ssds",
                      modelled.alias("modelled"), F.col("kwh").alias("target"))
