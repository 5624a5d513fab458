"""Meter deliveries: parsing, validation, landing and current values.

A delivery is one value of one channel of one site's export for one
15-minute interval.  The head-end may repeat a delivery (same
``reading_id``) or correct it later (new ``reading_id``, later
``received_at``).  The *current* value of a slot ``(site, channel, ts)`` is
the delivery with the latest ``received_at``, then the largest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions import channels as ch
from wattline.functions.times import parse_reading_time

SLOT = ("site_code", "channel", "ts")

#: Validation outcomes, first match wins.
STATUSES = ("bad_time", "junk_channel", "no_value", "ok")


def with_parsed_time(raw: DataFrame) -> DataFrame:
    """Add ``ts`` (null when unparseable) and turn NaN values into null."""
    return raw.withColumns({
        "ts": parse_reading_time("time_text"),
        "value": ch.nan_to_null("value"),
    })


def delivery_status(ts="ts", channel="channel", value="value"):
    """Status column of a parsed delivery: bad_time, junk_channel, no_value, ok."""
    return (F.when(F.col(ts).isNull(), F.lit("bad_time"))
             .when(ch.is_junk(channel), F.lit("junk_channel"))
             .when(F.col(value).isNull(), F.lit("no_value"))
             .otherwise(F.lit("ok")))


def classify_deliveries(raw: DataFrame) -> DataFrame:
    """One row per ``reading_id`` with parsed time, value and status.

    Exact repeats of a delivery share its id and are counted once; the
    de-duplication hashes on ``reading_id`` so it spreads evenly even when
    one site sends most of the rows.
    """
    parsed = with_parsed_time(raw.dropDuplicates(["reading_id"]))
    return parsed.select("reading_id", "site_code", "channel", "ts", "value",
                         delivery_status().alias("status"))


def wanted_time(before: str | None = None):
    """True for a parsed ``ts``, if given one before ``before``."""
    return F.col("ts").isNotNull() if before is None else F.col("ts") < F.lit(before).cast("timestamp_ntz")


def reading_times(raw: DataFrame, before: str | None = None) -> DataFrame:
    """Distinct reading times of each site.

    A time stands in a row for every channel of the site, so each distinct text is parsed once.
    """
    texts = raw.groupBy("site_code", "time_text").agg(F.count("*").alias("rows"))
    times = texts.select("site_code", parse_reading_time("time_text").alias("ts"), "rows").groupBy("site_code", "ts")
    # A sum needs the rows counted first; below a maximum, Spark would drop the first grouping and parse every row.
    return times.agg(F.sum(F.when(wanted_time(before), F.col("rows"))).alias("wanted")).where("wanted > 0").select("site_code", "ts")


def current_readings(raw: DataFrame, before: str | None = None) -> DataFrame:
    """Merge deliveries into one current value per site, channel and time.

    Rows whose time does not parse, or is not before ``before``, are left out.  ``deliveries`` counts the
    distinct ids of the slot.  The aggregate is order-free, so merging the
    same deliveries again, split or reordered, yields the same table.
    """
    # Copies of a delivery collapse in a map-side hash aggregate first, so a
    # delivery repeated a million times costs one row per task; the slot
    # aggregate then sees each distinct delivery once.  Unwanted times are
    # dropped through an aggregate output: a filter on the grouping key itself
    # would be pushed into the scan and re-run the parse.
    deliveries = (with_parsed_time(raw).groupBy(*SLOT, "reading_id")
                  .agg(F.first("value").alias("value"), F.max("received_at").alias("received_at"),
                       F.max(wanted_time(before)).alias("wanted")))
    latest = F.max_by(F.struct("value", "reading_id", "received_at"),
                      F.struct("received_at", "reading_id"))
    # The time is an aggregate output here too: joins on its hour would else filter the scan by it.
    return (deliveries.where(F.col("wanted")).groupBy(*SLOT)
            .agg(latest.alias("cur"), F.count("*").alias("deliveries"), F.max("ts").alias("time"))
            .select("site_code", "channel", F.col("time").alias("ts"), "cur.value", "cur.reading_id", "cur.received_at", "deliveries"))


def current_values(raw: DataFrame, before: str | None = None) -> DataFrame:
    """The current value of every slot, for jobs that need neither its ids nor the number of its deliveries.

    Copies and corrections combine before the only shuffle.
    """
    latest = with_parsed_time(raw).groupBy(*SLOT).agg(
        F.max_by("value", F.struct("received_at", "reading_id")).alias("value"), F.max(wanted_time(before)).alias("wanted"),
        F.max("ts").alias("time"))
    return latest.where("wanted").select("site_code", "channel", F.col("time").alias("ts"), "value")


def latest_slot(df: DataFrame) -> DataFrame:
    """The latest delivery of each slot, from deliveries that carry their ``day``."""
    latest = F.max_by(F.struct("value", "received_at", "reading_id"), F.struct("received_at", "reading_id"))
    return (df.groupBy("site_code", "day", "channel", "ts").agg(latest.alias("s"))
            .select("site_code", "day", "channel", "ts", "s.value", "s.received_at", "s.reading_id"))


def merge_current_readings(existing_deliveries: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of raw deliveries into a landed delivery ledger.

    Returns ``(ledger, current)``: the ledger gains the batch's ids it did
    not hold (so a rerun adds nothing), and ``current`` is recomputed only
    for the slots the batch touches.  Callers write ``current`` back over
    those slots' partitions.
    """
    fresh = batch.dropDuplicates(["reading_id"])
    if existing_deliveries is not None:
        fresh = fresh.join(existing_deliveries.select("reading_id"), "reading_id", "left_anti")
        ledger = existing_deliveries.unionByName(fresh)
    else:
        ledger = fresh
    touched = with_parsed_time(batch).where(F.col("ts").isNotNull()).select(*SLOT).distinct()
    current = current_readings(ledger).join(touched, list(SLOT), "left_semi")
    return ledger, current


def readings_with_names(current: DataFrame) -> DataFrame:
    """Add meter, measure and unit columns; junk headers are removed."""
    return (current.where(~ch.is_junk("channel"))
            .withColumns({"meter": ch.meter("channel"), "measure": ch.measure("channel")})
            .withColumn("unit", ch.unit_of("measure")))


def power_factor_readings(current: DataFrame) -> DataFrame:
    """Current rows of power-factor channels (site_code, channel, ts, value)."""
    return (current.where(~ch.is_junk("channel") & (ch.measure("channel") == "Power Factor"))
            .select("site_code", "channel", "ts", "value"))
