"""Distributed global row numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order_cols, name: str = "row_number") -> DataFrame:
    """Number rows 1, 2, ... in ``order_cols`` order without one-task windows.

    The rows are range-partitioned and sorted; each task numbers its own rows
    and a tiny table of per-partition counts turns local numbers into global
    ones. The sorted frame is checkpointed first, so both passes see the same
    partitions even if range bounds would be sampled differently on a rerun.
    """
    ordered = df.orderBy(*order_cols)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    tagged = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a window without a partition key over this
    # table touches only as many rows as there are partitions.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1)).drop("_pid", "_mid", "_local", "_offset")
