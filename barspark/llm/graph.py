"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.llm.common import keep


def components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b), the smallest node it can reach: (node, component).

    Alternates two steps until nothing changes. Each node first ties its larger
    neighbours to the smallest node it knows, then ties itself and its smaller
    neighbours to that node. Long chains shrink by a constant factor each time,
    and no step gathers a node's neighbours in one place.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    links, before = keep(links, "links"), None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = keep(small.union(lowest).where("u <> v").distinct(), "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct())
