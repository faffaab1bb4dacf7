"""Writing job outputs: partitioned tables, partition overwrites and merges.

Parquet has no MERGE, so an upsert is expressed as: read the existing rows
of only the partitions the new rows touch (partition pruning), combine them
with the new rows under the merge rule, cut the lineage with a reliable
checkpoint, and overwrite just those partitions (dynamic partition
overwrite). Partitions the new rows do not touch are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barspark.session import shared_root


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")) or (
        fs.exists(hpath) and len(fs.listStatus(hpath)) > 0)


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite",
                spread=None, move: bool = True):
    """Write ``df`` as Parquet; with partitions, an overwrite replaces only the
    partitions present in ``df``.

    Large partition values are split over several tasks. ``spread`` fixes the
    write shuffle instead: its columns are added to the partition columns and
    small folders are not merged into one task, which suits a great many
    small folders. Without ``move`` rows stay in the tasks they are in, which suits
    a frame whose partitions hold few folders each. Returns
    the written schema: reading the table back with it keeps partition
    columns typed as written instead of inferred from folder names.
    """
    schema = df.schema
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    if not move:
        pass
    elif partition_by and spread is None:
        # Rows of one folder meet in one task, unless they are many: adaptive
        # execution then splits the folder over several tasks. In the batches of a
        # stream with state it is off, and the hint would do nothing.
        adaptive = spark.conf.get("spark.sql.adaptive.enabled") == "true"
        df = df.hint("rebalance", *partition_by) if adaptive else df.repartition(*partition_by)
    elif partition_by:
        # An explicit width keeps adaptive execution from folding a small
        # write into one task that then creates every folder serially.
        width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(width, *partition_by, *spread)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return schema


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def _touched_existing(spark: SparkSession, path: str, schema, new: DataFrame, partition_by) -> DataFrame | None:
    if not table_exists(spark, path):
        return None
    existing = spark.read.schema(schema).parquet(path)
    # The folders that the new rows touch, as literals, so that the scan lists and reads no others.
    for column in partition_by:
        values = [r[0] for r in new.select(column).distinct().collect()]
        wanted = F.col(column).isin([v for v in values if v is not None])
        existing = existing.where(wanted | F.col(column).isNull() if None in values else wanted)
    return existing


def upsert(new: DataFrame, path: str, keys, partition_by, prefer=None, replaced: DataFrame | None = None):
    """Insert new keys and update existing ones in a partitioned Parquet table.

    ``keys`` identify a row (they must determine the partition columns). When
    ``prefer`` is None a new row replaces the stored row with the same key;
    otherwise ``prefer`` is a list of columns and the row with the largest
    values (lexicographically) is kept, which makes merging order-independent.
    That rule also holds among the new rows. ``replaced`` (``keys`` and
    partition columns) names keys whose stored rows go even if no new row
    has them.
    """
    spark = new.sparkSession
    shared_root(spark)
    gone = new if replaced is None else replaced
    existing = _touched_existing(spark, path, new.schema, gone, partition_by)
    if existing is None and prefer is None:
        merged = new
    else:
        existing = new.limit(0) if existing is None else existing
        cols = new.columns
        old = existing.select(*cols)
        if prefer is None:
            old = old.join(gone.select(*keys), list(keys), "left_anti")
            merged = old.unionByName(new)
        else:
            both = old.unionByName(new)
            w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in prefer])
            merged = both.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
        # Reliable checkpoint: the rows being overwritten are no longer read
        # from the table itself, and a lost executor recomputes from here.
        merged = merged.checkpoint(eager=True)
    schema = write_table(merged, path, partition_by)
    if replaced is not None and table_exists(spark, path):
        _empty_folders(merged, path, replaced.select(*partition_by).distinct(), partition_by)
    return schema


def _empty_folders(merged: DataFrame, path: str, touched: DataFrame, partition_by) -> None:
    """Overwrite the touched partitions that ``merged`` has no row for: an overwrite by partition skips those."""
    spark = merged.sparkSession
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    for row in touched.join(merged.select(*partition_by).distinct(), list(partition_by), "left_anti").collect():
        folder = "/".join([path, *(f"{c}={escape(str(row[c]))}" for c in partition_by)])
        if table_exists(spark, folder):
            merged.drop(*partition_by).limit(0).write.mode("overwrite").parquet(folder)


def append_new(new: DataFrame, path: str, keys, partition_by=None) -> None:
    """Append rows whose ``keys`` are not stored yet (an idempotent insert).

    ``new`` must hold each key once. When ``partition_by`` is given it must
    be determined by the keys; only the partitions the new rows touch are
    read for the check.
    """
    spark = new.sparkSession
    if table_exists(spark, path):
        if partition_by:
            existing = _touched_existing(spark, path, new.schema, new, partition_by)
        else:
            existing = spark.read.schema(new.schema).parquet(path)
        new = new.join(existing.select(*keys), list(keys), "left_anti")
    return write_table(new, path, partition_by, mode="append")
