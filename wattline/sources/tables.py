"""Landed input tables: names, explicit schemas and a reader.

Each table is a Parquet dataset ``<base_dir>/<name>.parquet``.  Reading with
an explicit schema keeps jobs stable when a landing adds or reorders
columns, and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

METER_READINGS = "meter_readings"
SITES = "sites"
OPERATIONS_LOG = "operations_log"
WEATHER_DAILY = "weather_daily"
MARKET_FILE_LINES = "market_file_lines"
INDICATOR_PAYLOADS = "indicator_payloads"
LOAD_MODELS = "load_models"
SITE_EXPORT_LINES = "site_export_lines"

_TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    METER_READINGS: T.StructType([
        T.StructField("reading_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("time_text", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("received_at", _TS),
    ]),
    SITES: T.StructType([
        T.StructField("site_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("contracted_kw", T.DoubleType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("notes", T.StringType()),
    ]),
    OPERATIONS_LOG: T.StructType(
        [T.StructField("entry_id", T.LongType()),
         T.StructField("site_code", T.StringType()),
         T.StructField("hour_start", _TS)]
        + [T.StructField(c, T.DoubleType()) for c in
           ("production_schedule", "maintenance_status", "volume_production_waste")]
        + [T.StructField("number_of_workers", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in
           ("power_transport_vehicles", "operational_presence", "fabric_in_chamber",
            "testing_schedule", "workload")]
        + [T.StructField(c, T.LongType()) for c in
           ("standby_power_down", "lightbulbs_active", "active_wall_plugs", "active_computers",
            "active_printers", "active_coffee_machines", "set_point", "num_active_chiller",
            "servers", "poe_switches", "non_poe_switches", "hdds", "ssds")]
        + [T.StructField("remarks", T.StringType()),
           T.StructField("recorded_at", _TS)]),
    WEATHER_DAILY: T.StructType(
        [T.StructField("station_id", T.LongType()),
         T.StructField("obs_date", T.DateType())]
        + [T.StructField(c, T.DoubleType()) for c in
           ("temp", "tempmax", "tempmin", "humidity", "precip", "windspeed", "uvindex")]
        + [T.StructField("conditions", T.StringType()),
           T.StructField("issued_at", _TS)]),
    MARKET_FILE_LINES: T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    SITE_EXPORT_LINES: T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    INDICATOR_PAYLOADS: T.StructType([
        T.StructField("payload_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("fetched_at", _TS),
        T.StructField("body", T.StringType()),
    ]),
    LOAD_MODELS: T.StructType([
        T.StructField("model_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("subsystem", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("published_at", _TS),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a landed table with its explicit schema.

    Timestamp columns are read as written and cast to ``timestamp_ntz`` so
    the job does not depend on how the writer flagged time zones.  Fails at
    plan time when the table lacks a column of its schema.
    """
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(base_dir, name))
    require_columns(df, schema.names, name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def require_columns(df: DataFrame, required, what: str = "input") -> None:
    """Fail at plan time when the input lacks a required column."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
