"""Pieces shared by the corpus operators: word rules, literal tables and tables kept between steps."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.session import new_location

# A word is a longest run of characters other than space, tab, newline, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, _UPPER, _UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def computed(df: DataFrame, *columns: str, **values: Column) -> DataFrame:
    """``columns`` of ``df`` and new ``values``, each computed once per row.

    Spark may copy a plain projection's expressions into every later filter or
    projection that uses them, even inside a loop over an array. It never copies
    what a generator returns.
    """
    row = F.struct(*[value.alias(name) for name, value in values.items()])
    return df.select(*columns, F.inline(F.array(row)))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps start from these files, which every executor can read, so a
    lost executor never costs the work done before them.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table given in code, such as a rule list, as part of the plan itself."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name


# Size of the bitmap in ``maybe_in``: at most 262,144 rows of 64 bits.
_BITS = 1 << 24


def _marks(keys: DataFrame) -> DataFrame:
    """A bitmap of fixed size, 64 bits a row, in which the bits of all ``keys`` (one column) are set."""
    spots = keys.select(F.pmod(F.xxhash64(*keys.columns), F.lit(_BITS)).alias("spot"))
    return spots.groupBy(F.floor(F.col("spot") / 64).alias("mark")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(spot % 64 as int))")).alias("marked"))


def maybe_in(df: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``column`` may be among ``keys`` (one column), and rows where it certainly is not.

    The rows stay where they are: only a bitmap of bounded size is sent to them. So
    long texts need not be shuffled to find the few that a later, exact join is about.
    Rows without a key are certainly not among them.
    """
    mark, marked = free_name(df, "mark"), free_name(df, "marked")
    spot = F.pmod(F.xxhash64(column), F.lit(_BITS))
    found = df.join(F.broadcast(_marks(keys).toDF(mark, marked)), F.floor(spot / 64) == F.col(mark), "left")
    hit = F.coalesce(F.getbit(F.col(marked), (spot % 64).cast("int")) == 1, F.lit(False)) & F.col(column).isNotNull()
    return found.where(hit).select(df.columns), found.where(~hit).select(df.columns)
