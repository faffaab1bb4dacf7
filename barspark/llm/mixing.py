"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's
virtual time is the number of its source's words served when half of the
document is out, divided by the source's target. Serving all queues in order of
virtual time keeps every source at its share at any moment, so the mix is the
queue's output up to the total budget. Sources that must give more than they
hold are queued again, up to ``max_repeats`` times.

Running sums never gather a source in one task: the shuffled order and the
virtual time are cut into ranges, each range is summed by itself, and a small
table of range totals gives each range its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barspark.llm.common import free_name, keep, word_count

# Rows that one range of the shuffled order or of virtual time holds on average.
RANGE_ROWS = 20_000


def source_targets(sized: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """One row per source with its size and target.

    Sources take ``weights`` in turn, by code point with null last, and share the
    total of all sizes. No target exceeds ``max_repeats`` times its source's
    size; the excess goes to the others by weight. The table has one row per
    source, so its windows without a partition key stay small.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.col("source_no") - 1) % len(weights) + 1))
               .withColumn("most", max_repeats * F.col("source_size")))
    # In the order in which sources reach their limit, each source divides what the earlier ones leave by
    # the weights still open. That share grows while sources are full and falls afterwards: its peak is the level.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    left = F.sum("source_size").over(every) - F.coalesce(
        F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("share", left / open_weight)
            .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.max("share").over(every)))
            .select("source", "source_no", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
                seed: int = 7) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, source, text).

    Returns doc_id, source, size (words), source_size, target, copies and
    virtual_time (of the first copy). Only whole documents are taken, so a
    source ends within about half a document of its target. Null texts have size
    0 and are never taken, null sources form one source, and equal rows are
    separate documents. An empty table gives no rows. Reruns agree.
    """
    sized = keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    rows = sized.count()
    ranges = max(1, rows // RANGE_ROWS)
    targets = source_targets(sized, weights, max_repeats).withColumnRenamed("source", "named")
    queued = (sized.join(targets, F.col("source").eqNullSafe(F.col("named"))).drop("named")
              .withColumn("ticket", F.xxhash64(F.lit(seed), "doc_id"))
              .withColumn("part", F.floor(F.col("ticket") / 2.0**63 * ranges)))
    parts = queued.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source_no", "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("start"))
    within = (Window.partitionBy("source_no", "part").orderBy("ticket", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    served = (queued.withColumn("through", F.sum("size").over(within)).join(starts, ["source_no", "part"])
              .withColumn("half_out", F.col("start") + F.col("through") - F.col("size") / 2)
              .select("doc_id", "source", "size", "source_size", "target", "half_out"))
    served = keep(served, "mix-queues")

    turn = [F.try_divide(F.col("half_out") + i * F.col("source_size"), F.col("target")) for i in range(max_repeats)]
    end = _end_of_mix(served.where("size > 0").select("size", F.explode(F.array(*turn)).alias("time")), sized, ranges)
    copies = sum((F.when((F.col("size") > 0) & (t <= F.lit(end)), 1).otherwise(0) for t in turn), F.lit(0))
    return served.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                         turn[0].alias("virtual_time"))


def _end_of_mix(queue: DataFrame, sized: DataFrame, ranges: int) -> float:
    """The virtual time at which the words served reach the total of all sizes."""
    budget = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    ranged = queue.where("time is not null").withColumn("slot", F.floor(F.col("time") * ranges))
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (ranged.groupBy("slot").agg(F.sum("size").alias("slot_size"))
             .withColumn("start", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0))))
    last = slots.where(F.col("start") < budget).orderBy(F.desc("slot")).first()
    if last is None:
        return 0.0
    within = Window.partitionBy("slot").orderBy("time", "size").rowsBetween(Window.unboundedPreceding, 0)
    crossing = (ranged.where(F.col("slot") == last["slot"]).withColumn("through", F.sum("size").over(within))
                .where(F.lit(last["start"]) + F.col("through") - F.col("size") / 2 <= budget))
    found = crossing.agg(F.max("time")).first()[0]
    return found if found is not None else last["slot"] / ranges


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with all their columns, a row for each time a document is taken.

    Documents that the mix leaves out, such as null and empty texts, give no row.
    Rows equal in id, source and size are taken equally often. An empty table
    gives no rows.
    """
    copies = free_name(docs, "taken_copies")
    taken = (mix_sources(docs, **options).where("copies > 0")
             .groupBy(F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_source"),
                      F.col("size").alias("taken_size")).agg(F.max("copies").alias(copies)))
    same = (docs["doc_id"].eqNullSafe(taken["taken_id"]) & docs["source"].eqNullSafe(taken["taken_source"])
            & (word_count(docs["text"]) == taken["taken_size"]))
    joined = docs.join(taken, same)
    return (joined.withColumn(copies, F.explode(F.sequence(F.lit(1), copies)))
            .select(*[docs[c] for c in docs.columns]))
