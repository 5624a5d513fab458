"""Partitioned Parquet tables that micro-batches merge into idempotently.

A micro-batch touches a few partitions (a site-day, a year).  The merge
reads the existing rows of just those partitions, combines them with the
batch through an order-free *rebuild* function (latest wins, distinct,
...), checkpoints the result into the shared checkpoint folder to cut the
read-write cycle, and overwrites only those partitions (dynamic partition
overwrite).  Because the rebuild is idempotent, replaying a micro-batch
after a failure or restart leaves the table unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.session import checkpoint_dir

#: Small files that one task writes.
FILES_A_TASK = 250


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path``, or an empty frame with ``schema`` if absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_partitions(rows: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite the partitions that ``rows`` has, and no others.

    Rows are first dealt by partition, so that a partition has one file unless it
    is large; those that exceed a file are split.
    """
    (rows.hint("rebalance", *[F.col(c) for c in partition_cols]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path))


def write_small_partitions(rows: DataFrame, path: str, count: int, *partition_cols: str) -> None:
    """Overwrite the ``count`` partitions that ``rows`` has, with one file each, and no others.

    For partitions of a few rows: their time goes into opening files, so tasks are
    dealt by the number of files.  By size, one task would write them all.
    """
    (rows.repartition(math.ceil(count / FILES_A_TASK) or 1, *partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path))


def merge_partitions(batch: DataFrame, path: str, partition_cols: Sequence[str],
                     rebuild: Callable[[DataFrame], DataFrame], touched: DataFrame | None = None,
                     tombstone_col: str | None = None) -> DataFrame:
    """Rebuild the partitions of ``path`` touched by ``batch`` (or ``touched``).

    ``batch`` has the table's schema; ``touched`` lists extra partition
    values whose rows the rebuild may remove.  A dynamic overwrite only
    rewrites partitions it has rows for, so with ``tombstone_col`` a touched
    partition left empty is overwritten by one row whose ``tombstone_col``
    is null; readers drop such rows.  Returns the rebuilt rows.
    """
    spark = batch.sparkSession
    checkpoint_dir(spark)
    existing = read_or_empty(spark, path, batch.schema)
    if tombstone_col:
        existing = existing.where(F.col(tombstone_col).isNotNull())
    own = batch.select(*partition_cols)
    touched = (own if touched is None else own.unionByName(touched.select(*partition_cols))).distinct()
    old = existing.join(touched, list(partition_cols), "left_semi")
    merged = rebuild(old.unionByName(batch))
    if tombstone_col:
        emptied = touched.join(merged.select(*partition_cols).distinct(), list(partition_cols), "left_anti")
        fill = [F.lit(None).cast(f.dataType).alias(f.name) for f in batch.schema.fields
                if f.name not in partition_cols]
        merged = merged.unionByName(emptied.select(*partition_cols, *fill))
    merged = merged.checkpoint(eager=True)
    write_partitions(merged, path, *partition_cols)
    return merged.where(F.col(tombstone_col).isNotNull()) if tombstone_col else merged


def start_available_now(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str):
    """Process everything landed so far, then stop; progress is checkpointed.

    The checkpoint records which files each micro-batch read; a restart
    resumes after the last committed batch and re-runs an uncommitted one,
    which the idempotent sinks absorb.
    """
    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
