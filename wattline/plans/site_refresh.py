"""Keeping the stored hourly site table current without parsing or filling its history again.

The store holds two tables by day: ``slots`` with the current value of every load
channel and the sites' reading times, and ``edges`` with each channel's first and
last value of the day.  The third, ``hourly``, is the priced hourly table by site
and day, so that days of a site which no delivery reaches stay unwritten.  New
deliveries are merged into their days.  A value may close or move a gap that
reaches into other days; the edges tell which, and stand in for the readings of
all days between that keep their hours.

Every step gives the same result when it is repeated, so after a stop the same
deliveries are simply applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions import channels as ch
from wattline.functions.times import day_grid, floor_hour, hour_grid
from wattline.operators.gaps import spread_values
from wattline.plans.price_archive import prepare_price_archive
from wattline.plans.site_hourly import DEFAULT_CUTOFF, SITE_HOURLY_COLUMNS, attach_prices_weather, interval_kwh
from wattline.plans.weather_hourly import prepare_weather_hourly
from wattline.session import materialize, scratch_path
from wattline.sources.meters import SLOT, latest_slot, wanted_time, with_parsed_time
from wattline.sources.tables import METER_READINGS, SITES, read_table
from wattline.streaming.readings import DAY, SITE_DAY, SLOT_SCHEMA
from wattline.streaming.tables import merge_partitions, read_or_empty, write_partitions, write_small_partitions

#: Stands for no channel but for the site's reading times.
TIMES = ""
#: Smaller differences in kWh come from the order of sums.
SAME_KWH = 1e-6

EDGES = ("site_code string, day date, channel string, positions int, first_ts timestamp_ntz, last_ts timestamp_ntz, "
         "first_at int, first_value double, last_at int, last_value double")
HOURLY = "site_code string, day date, ts timestamp_ntz, kwh double, price_mwh double, energy_cost double, heat_index double"


def delivered_slots(raw: DataFrame, cutoff: str | None = DEFAULT_CUTOFF) -> DataFrame:
    """Latest deliveries of load channels, and every reading time of their site under the channel :data:`TIMES`."""
    parsed = with_parsed_time(raw)
    # Unwanted times are dropped through an aggregate output: a filter on the time itself would parse it again in the scan.
    wanted = F.max(wanted_time(cutoff)).alias("wanted"), F.max("ts").alias("time")
    times = parsed.groupBy("site_code", "ts").agg(F.min("received_at").alias("received_at"), *wanted).where("wanted").select(
        "site_code", F.to_date("time").alias("day"), F.lit(TIMES).alias("channel"), F.col("time").alias("ts"),
        F.lit(None).cast("double").alias("value"), "received_at", F.lit(0).cast("long").alias("reading_id"))
    latest = F.max_by(F.struct("value", "received_at", "reading_id"), F.struct("received_at", "reading_id"))
    loads = parsed.where(ch.is_load("channel")).groupBy(*SLOT).agg(latest.alias("s"), *wanted).where("wanted").select(
        "site_code", F.to_date("time").alias("day"), "channel", F.col("time").alias("ts"), "s.*")
    return loads.unionByName(times)


def numbered(slots: DataFrame) -> DataFrame:
    """Number the reading times of each site's day from 0, and give every slot the number of its time."""
    times = slots.where(F.col("channel") == TIMES).select(
        *SITE_DAY, "ts", (F.row_number().over(Window.partitionBy(*SITE_DAY).orderBy("ts")) - 1).alias("at"))
    return slots.join(times, [*SITE_DAY, "ts"])


def day_edges(slots: DataFrame) -> DataFrame:
    """First and last known value of each channel's day; for :data:`TIMES` the number of positions and their range."""
    known = F.when(F.col("value").isNotNull(), F.struct("at", "value"))
    rows = numbered(slots).groupBy(*SITE_DAY, "channel").agg(
        F.count("*").cast("int").alias("positions"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min(known).alias("a"), F.max(known).alias("b"))
    return rows.where((F.col("channel") == TIMES) | F.col("a").isNotNull()).select(
        *SITE_DAY, "channel", "positions", "first_ts", "last_ts", F.col("a.at").alias("first_at"), F.col("a.value").alias("first_value"),
        F.col("b.at").alias("last_at"), F.col("b.value").alias("last_value"))


def days_to_rebuild(touched: DataFrame, edges: DataFrame) -> DataFrame:
    """Site days whose filled values may change: site_code, day.

    ``touched`` has the (site_code, day, channel) of all deliveries.  A gap
    reaches from a channel's last day with a value to its next one.  Behind the
    last value, only a delivery of the channel itself changes later days.
    """
    days = touched.select(*SITE_DAY).distinct()
    asked = (days.join(edges.select("site_code", "channel").distinct(), "site_code")
             .join(touched.distinct().withColumn("own", F.lit(True)), [*SITE_DAY, "channel"], "left"))
    rows = edges.select(*SITE_DAY, "channel", F.col("day").alias("known")).join(
        asked.withColumn("asked", F.lit(True)), [*SITE_DAY, "channel"], "full")
    channel = Window.partitionBy("site_code", "channel")
    before = channel.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    after = channel.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    reach = rows.withColumns({"low": F.last("known", True).over(before), "high": F.last("known", True).over(after),
                              "end": F.max("day").over(Window.partitionBy("site_code"))}).where("asked")
    last = F.coalesce("high", F.when(F.col("own"), F.col("end")), "day")
    return reach.select("site_code", F.explode(day_grid(F.coalesce("low", "day"), last)).alias("day")).distinct()


def rebuilt_hours(days: DataFrame, slots: DataFrame, edges: DataFrame) -> DataFrame:
    """Hourly kWh of the given site days: site_code, day, ts, kwh."""
    site = Window.partitionBy("site_code")
    sizes = edges.where(F.col("channel") == TIMES).select(
        *SITE_DAY, "positions", F.min("first_ts").over(site).alias("first"), F.max("last_ts").over(site).alias("last"),
        (F.sum("positions").over(site.orderBy("day")) - F.col("positions")).cast("int").alias("offset"))
    rebuilt = materialize(days.join(sizes, SITE_DAY).select(*SITE_DAY, "positions", "offset"))
    rows = materialize(numbered(slots.join(days, SITE_DAY, "left_semi")).join(rebuilt, SITE_DAY)
                       .select("site_code", "channel", "ts", (F.col("offset") + F.col("at")).alias("pos"), "value"))
    inside = rows.where(F.col("value").isNotNull()).select("site_code", "channel", "pos", "value")
    ends = F.array_distinct(F.array(*[F.struct(F.col(f"{e}_at").alias("at"), F.col(f"{e}_value").alias("value")) for e in ("first", "last")]))
    outside = (edges.where(F.col("channel") != TIMES).join(days, SITE_DAY, "left_anti").join(sizes, SITE_DAY)
               .select("site_code", "channel", "offset", F.inline(ends))
               .select("site_code", "channel", (F.col("offset") + F.col("at")).alias("pos"), "value"))
    spans = rebuilt.groupBy("site_code").agg(F.collect_list(F.struct(
        F.col("offset").alias("first"), (F.col("offset") + F.col("positions") - 1).alias("last"))).alias("spans"))  # a site's days
    wanted = edges.where(F.col("channel") != TIMES).select("site_code", "channel").distinct().join(spans, "site_code")
    times = rows.where(F.col("channel") == TIMES).select("site_code", "pos", "ts")
    metered = spread_values(inside.unionByName(outside), wanted).join(times, ["site_code", "pos"]).groupBy(
        "site_code", floor_hour("ts").alias("ts")).agg(F.sum(interval_kwh()).alias("kwh"))
    start, hour = F.col("day").cast("timestamp_ntz"), F.expr("INTERVAL 1 HOUR")
    hours = days.join(sizes.select("site_code", "first", "last").distinct(), "site_code").select(*SITE_DAY, F.explode(hour_grid(
        F.greatest(floor_hour("first"), start), F.least(floor_hour("last"), start + 23 * hour))).alias("ts"))
    return hours.join(metered, ["site_code", "ts"], "left").fillna(0.0, ["kwh"])


def apply_deliveries(raw: DataFrame, store: str, prices: DataFrame, weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Merge deliveries into the store and rewrite the days whose hours they change.

    Returns one row per hour that is new or changed: site_code, ts, change, and
    kwh and cost before and after.  Deliveries may come in any order and more
    than once.
    """
    spark = raw.sparkSession
    batch = materialize(delivered_slots(raw))
    merged = merge_partitions(batch, f"{store}/slots", DAY, latest_slot)
    write_partitions(materialize(day_edges(merged)), f"{store}/edges", *DAY)
    touched = batch.select(*SITE_DAY, "channel").distinct()
    edges = materialize(read_or_empty(spark, f"{store}/edges", EDGES).join(touched, "site_code", "left_semi"))
    days = materialize(days_to_rebuild(touched, edges))
    hours = rebuilt_hours(days, read_or_empty(spark, f"{store}/slots", SLOT_SCHEMA), edges)
    stored = read_or_empty(spark, f"{store}/hourly", HOURLY).join(days, SITE_DAY, "left_semi").select(
        "site_code", "ts", F.lit(True).alias("stored"), F.col("kwh").alias("kwh_before"), F.col("energy_cost").alias("cost_before"))
    rows = attach_prices_weather(hours, prices, weather, sites).join(stored, ["site_code", "ts"], "left")
    changed = F.col("stored").isNull() | (F.abs(F.col("kwh") - F.col("kwh_before")) > SAME_KWH)
    rows = materialize(rows.withColumn("change", F.when(changed, F.when(F.col("stored"), "changed").otherwise("new"))))
    rewritten = materialize(rows.where(F.col("change").isNotNull()).select(*SITE_DAY).distinct())
    write_small_partitions(rows.join(rewritten, SITE_DAY, "left_semi").select("day", *SITE_HOURLY_COLUMNS), f"{store}/hourly",
                           rewritten.count(), *SITE_DAY)
    return rows.where(F.col("change").isNotNull()).select(
        "site_code", "ts", "change", "kwh_before", F.col("kwh").alias("kwh_after"), "cost_before", F.col("energy_cost").alias("cost_after"))


def stored_site_hourly(spark: SparkSession, store: str) -> DataFrame:
    """The stored hourly site table."""
    return read_or_empty(spark, f"{store}/hourly", HOURLY).select(*SITE_HOURLY_COLUMNS)


def refresh_site_hourly(spark: SparkSession, base_dir: str, since: str = "2023-06-01 00:00:00", store: str | None = None) -> DataFrame:
    """Hours that the deliveries received from ``since`` on add to the hourly table of those before, or change in it.

    Without a ``store`` a new one is made below the checkpoint folder.
    """
    store = store or scratch_path(spark, "site-store")
    raw = read_table(spark, base_dir, METER_READINGS)
    late = F.col("received_at") >= F.lit(since).cast("timestamp_ntz")
    tables = (materialize(prepare_price_archive(spark, base_dir)), materialize(prepare_weather_hourly(spark, base_dir)),
              read_table(spark, base_dir, SITES))
    apply_deliveries(raw.where(~late), store, *tables)
    return apply_deliveries(raw.where(late), store, *tables)
