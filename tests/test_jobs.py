"""Writer jobs produce readable, partitioned outputs and rerun idempotently."""

from pyspark.sql import functions as F

from support import data_dir
from wattline.plans import jobs


def test_prepare_sites_writes_tables_and_manifest(spark, scratch):
    base = data_dir("sf0.001")
    jobs.run_prepare_sites(spark, base, scratch)
    jobs.run_prepare_sites(spark, base, scratch)
    hourly = spark.read.parquet(f"{scratch}/site_hourly")
    assert {"kwh", "price_mwh", "energy_cost", "heat_index", "is_weekend", "hour_sin"} <= set(hourly.columns)
    assert hourly.groupBy("site_code", "ts").count().where("count > 1").count() == 0
    manifest = spark.read.parquet(f"{scratch}/column_manifest")
    assert manifest.where(F.col("unit") == "kW").count() > 0
    site = hourly.first().site_code
    wide = spark.read.parquet(f"{scratch}/site_hourly_wide/site_code={site}")
    energies = [c for c in wide.columns if c.endswith("_Active Energy (kWh)")]
    assert energies and not {"measures", "measure_values"} & set(wide.columns)
    assert wide.where(F.abs(sum(F.col(f"`{c}`") for c in energies) - F.col("kwh")) > 1e-6).count() == 0
    detail = spark.read.parquet(f"{scratch}/meter_hourly")
    assert detail.where(F.col("meter").contains("General")).count() == 0


def test_next_day_plan_says_why_hours_have_no_setting(spark, scratch):
    jobs.run_next_day_plan(spark, data_dir("sf0.001"), scratch)
    status = {(r.site_code, r.ts): r.status for r in spark.read.parquet(f"{scratch}/next_day_status").collect()}
    plan = spark.read.parquet(f"{scratch}/next_day_plan").groupBy("site_code", "ts").agg(F.count("setting").alias("n")).collect()
    assert len(plan) == len(status) and all(r.n == 0 or status[r.site_code, r.ts] == "optimal" for r in plan)
    forecasts = spark.read.parquet(f"{scratch}/driver_forecasts")
    assert forecasts.select("site_code", "ts").distinct().count() == len(plan)
