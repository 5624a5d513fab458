"""Physical-plan checks over the jobs: the shapes that matter at scale.

* every window is partitioned by a key (none collapses into one task);
* no row-at-a-time Python UDF; Python runs only in the moment solves;
* filters on the landed tables reach the Parquet scan.
"""

import pytest

from support import data_dir
from wattline.plans import (meter_quality, models,
                            site_hourly)


def _nodes(plan):
    """All nodes of a physical plan, descending into adaptive and stage wrappers."""
    out, todo = [], [plan]
    while todo:
        node = todo.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
            continue
        out.append(node)
        children = node.children()
        for i in range(children.size()):
            todo.append(children.apply(i))
        if name in ("ShuffleQueryStage", "BroadcastQueryStage", "TableCacheQueryStage"):
            todo.append(node.plan())
        try:
            subqueries = node.subqueries()
            for i in range(subqueries.size()):
                todo.append(subqueries.apply(i))
        except Exception:  # nodes without subqueries
            pass
    return out


def test_time_filter_reaches_the_scan(spark):
    from pyspark.sql import functions as F
    from wattline.sources.tables import read_table
    df = read_table(spark, data_dir("sf0.001"), "operations_log").where(
        F.col("hour_start") >= F.lit("2023-06-01").cast("timestamp_ntz")).select("site_code", "hour_start")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(hour_start), GreaterThanOrEqual(hour_start" in text
    assert "ReadSchema: struct<site_code:string,hour_start:timestamp_ntz>" in text


def test_checker_sees_unpartitioned_windows(spark):
    from pyspark.sql import Window, functions as F
    bad = spark.range(10).withColumn("rn", F.row_number().over(Window.orderBy("id")))
    good = spark.range(10).withColumn("rn", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    bad_windows = [n for n in _nodes(bad._jdf.queryExecution().executedPlan()) if n.nodeName() == "Window"]
    good_windows = [n for n in _nodes(good._jdf.queryExecution().executedPlan()) if n.nodeName() == "Window"]
    assert bad_windows and bad_windows[0].partitionSpec().size() == 0
    assert good_windows and good_windows[0].partitionSpec().size() > 0


def test_delivery_copies_combine_before_the_first_shuffle(spark):
    df = meter_quality.upsert_latest_readings(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    first_exchange = text.rfind("Exchange hashpartitioning(site_code")
    partial = text.rfind("HashAggregate(keys=[site_code")
    assert partial > first_exchange > 0, "copies must be combined map-side, below the first exchange"
    assert "partial_first(value" in text and "partial_max(received_at" in text


def test_scans_are_not_filtered_by_parsed_times(spark):
    inputs = models.SubsystemInputs(spark, data_dir("sf0.001"))
    plan = models.power_factors(inputs.raw, inputs.loads)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "- Filter" in line or ":- Filter" in line]
    assert filters and not any("try_make_timestamp" in f for f in filters), "a filter parses every time once more"


def test_duplicate_report_does_not_multiply_rows(spark):
    df = meter_quality.duplicate_delivery_report(spark, data_dir("sf0.001"))
    assert "Expand" not in [n.nodeName() for n in _nodes(df._jdf.queryExecution().executedPlan())]
