"""Reports behind a site's bill: cost per meter, contracted power, and restated months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions import channels as ch
from wattline.functions.times import floor_hour, floor_month, parse_reading_time
from wattline.operators.ordered import interpolate_linear
from wattline.plans.price_archive import prepare_price_archive
from wattline.plans.reports import monthly_cost
from wattline.plans.site_hourly import DEFAULT_CUTOFF, interval_kwh, site_hourly_from_tables, site_power
from wattline.plans.weather_hourly import prepare_weather_hourly
from wattline.session import materialize
from wattline.sources.meters import SLOT, reading_times, wanted_time, with_parsed_time
from wattline.sources.tables import METER_READINGS, SITES, read_table

CENTS = 2


def months(first, last):
    """Array of the first days of all months from ``first`` to ``last``."""
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))


def hour_cost(prices: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add ``energy_cost`` to hourly kWh; hours without a price cost nothing."""
    priced = hourly.join(prices.select("ts", F.col("price1").alias("price_mwh")), "ts", "left")
    return priced.withColumn("energy_cost", F.coalesce(F.col("kwh") * F.col("price_mwh") / F.lit(1000.0), F.lit(0.0)))


def meter_costs(power: DataFrame, prices: DataFrame) -> DataFrame:
    """Energy, cost and share of the site's cost per site, month and meter.

    A meter has a row for every month between the site's first and last reading.
    """
    hourly = power.groupBy("site_code", ch.meter("channel").alias("meter"), floor_hour("ts").alias("ts")).agg(
        F.sum(interval_kwh()).alias("kwh"))
    used = materialize(hour_cost(prices, hourly).groupBy("site_code", floor_month("ts").alias("month"), "meter").agg(
        F.sum("kwh").alias("kwh"), F.sum("energy_cost").alias("energy_cost")))
    span = used.groupBy("site_code").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    grid = (used.select("site_code", "meter").distinct().join(span, "site_code")
            .select("site_code", "meter", F.explode(months(F.col("first"), F.col("last"))).alias("month")))
    rows = grid.join(used, ["site_code", "month", "meter"], "left").fillna(0.0, ["kwh", "energy_cost"])
    bill = F.sum("energy_cost").over(Window.partitionBy("site_code", "month"))
    return rows.select("site_code", "month", "meter", "kwh", "energy_cost",
                       F.try_divide("energy_cost", F.nullif(bill, F.lit(0.0))).alias("cost_share"))


def meter_cost_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which meters drive the bill: energy, cost and share per meter and month."""
    return meter_costs(site_power(read_table(spark, base_dir, METER_READINGS)), prepare_price_archive(spark, base_dir))


def contracted_power_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-hour demand of each site and month against its contracted power."""
    raw, sites = read_table(spark, base_dir, METER_READINGS), read_table(spark, base_dir, SITES)
    drawn = site_power(raw).groupBy("site_code", "ts").agg(F.sum("value").alias("kw"))
    demand = (reading_times(raw, DEFAULT_CUTOFF).join(drawn, ["site_code", "ts"], "left")
              .join(sites.select("site_code", "contracted_kw"), "site_code", "left").fillna(0.0, ["kw"]))
    over = F.col("kw") - F.col("contracted_kw")
    known = F.col("contracted_kw").isNotNull()
    level = -F.round("kw", 9)  # equal demands may differ in the order of their sums
    return demand.groupBy("site_code", floor_month("ts").alias("month"), "contracted_kw").agg(
        F.count("*").alias("intervals"), F.max("kw").alias("peak_kw"), F.min_by("ts", F.struct(level, "ts")).alias("peak_ts"),
        F.count_if(over > 0).alias("over"),
        F.sum(F.when(over > 0, over * F.lit(ch.INTERVAL_HOURS)).otherwise(0.0)).alias("excess")).select(
        "site_code", "month", "intervals", "peak_kw", "peak_ts", "contracted_kw",
        F.when(known, F.col("over")).alias("over_intervals"), F.when(known, F.col("excess")).alias("excess_kwh"))


# -- months as they were known when they closed -------------------------------

def first_closing():
    """First month whose closing, at 00:00 on the 2nd of the next month, knows a delivery."""
    return floor_month(F.timestamp_add("DAY", F.lit(-1), F.col("received_at")))


def closing_power(raw: DataFrame, cutoff: str | None = DEFAULT_CUTOFF) -> DataFrame:
    """Filled Active Power of each month's positions, from what was delivered before its closing.

    A closing needs its own month, and what was then known of later ones to fill
    gaps at its end.  Only channels that start the month with a gap look back, for
    their last value before it.  So work grows with the readings, not with readings
    times months.
    """
    parsed = with_parsed_time(raw).withColumn("known", first_closing())
    # Unwanted times are dropped through an aggregate output: a filter on the time itself would parse it again in the scan.
    wanted = F.max(wanted_time(cutoff)).alias("wanted"), F.max("ts").alias("time")
    month = floor_month("time").alias("month")
    latest = F.max_by(F.struct("received_at", "reading_id", "value"), F.struct("received_at", "reading_id"))
    slots = materialize(parsed.where(ch.is_load("channel")).groupBy(*SLOT, "known").agg(latest.alias("s"), *wanted).where("wanted")
                        .select("site_code", "channel", F.col("time").alias("ts"), month, "known", "s.*"))
    times = materialize(parsed.groupBy("site_code", "ts").agg(F.min("known").alias("known"), *wanted).where("wanted")
                        .select("site_code", F.col("time").alias("ts"), month, "known"))
    current = F.max_by("value", F.struct("received_at", "reading_id")).alias("value")

    closings = F.explode(months(F.col("known"), F.col("month"))).alias("closing")
    numbered = Window.partitionBy("site_code", "closing").orderBy("ts")
    positions = times.where("known <= month").select("site_code", "ts", closings) \
        .withColumn("pos", F.row_number().over(numbered).cast("long"))
    channels = slots.groupBy("site_code", "channel").agg(F.min("known").alias("known"))
    values = slots.where("known <= month").select("*", closings).groupBy("site_code", "channel", "closing", "ts").agg(current)
    grid = materialize(positions.join(channels, "site_code").where("known <= closing").drop("known")
                       .join(values, ["site_code", "channel", "closing", "ts"], "left"))

    gaps = grid.where("pos = 1 and value is null").select("site_code", "channel", "closing")
    before = (slots.join(gaps, ["site_code", "channel"]).where("month < closing and known <= closing")
              .groupBy("site_code", "channel", "closing", "ts").agg(current).where("value is not null")
              .groupBy("site_code", "channel", "closing").agg(F.max_by("value", "ts").alias("value"), F.max("ts").alias("ts")))
    since = times.select("site_code", "known", F.col("ts").alias("later"))
    before = (before.join(since, "site_code").where("later >= ts and later < closing and known <= closing")
              .groupBy("site_code", "channel", "closing", "ts", "value").agg((1 - F.count("*")).alias("pos")))
    rows = grid.unionByName(before)
    return interpolate_linear(rows, ["site_code", "channel", "closing"], ["value"]).where(floor_month("ts") == F.col("closing"))


def restate_months(raw: DataFrame, hourly: DataFrame, prices: DataFrame, cutoff: str | None = DEFAULT_CUTOFF) -> DataFrame:
    """Energy and cost of each site's months, at their closing and as known now."""
    known_then = closing_power(raw, cutoff).groupBy("site_code", floor_hour("ts").alias("ts")).agg(F.sum(interval_kwh()).alias("kwh"))
    closed = hour_cost(prices, known_then).groupBy("site_code", floor_month("ts").alias("month")).agg(
        F.sum("kwh").alias("closing_kwh"), F.sum("energy_cost").alias("closing_cost"))
    # The month is an aggregate output: the join would else filter the scan by it and parse every time again.
    late = raw.withColumn("of", floor_month(parse_reading_time("time_text"))).groupBy("site_code", "of").agg(
        F.max("of").alias("month"),
        F.count_distinct(F.when(first_closing() > F.col("of"), F.col("reading_id"))).alias("late_deliveries")).drop("of")
    final = monthly_cost(hourly).select("site_code", "month", F.col("kwh").alias("final_kwh"), F.col("energy_cost").alias("final_cost"))
    rows = (final.join(closed, ["site_code", "month"], "left").join(late, ["site_code", "month"], "left")
            .fillna(0, ["closing_kwh", "closing_cost", "late_deliveries"]))
    return rows.select("site_code", "month", "closing_kwh", "final_kwh", "closing_cost", "final_cost",
                       F.round(F.col("final_cost") - F.col("closing_cost"), CENTS).alias("cost_change"), "late_deliveries")


def restate_month_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each closed month restated with all deliveries that arrived since."""
    raw, prices = read_table(spark, base_dir, METER_READINGS), prepare_price_archive(spark, base_dir)
    hourly = site_hourly_from_tables(raw, prices, prepare_weather_hourly(spark, base_dir), read_table(spark, base_dir, SITES))
    return restate_months(raw, hourly, prices)
