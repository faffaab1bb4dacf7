"""Near-duplicate documents by MinHash bands, odd sketches and exact set comparison.

1. Each document becomes the set of its word shingles. Documents with equal sets
   form a class, and only one of each class is compared further.
2. MinHash values are grouped into bands; classes that agree on a band meet in a
   bucket. Members of a bucket are compared with one of them only, and
   afterwards with those that did not end up in the same component, so large
   groups of copies need few pairs and no link between components is missed.
3. The MinHash values are also folded into a bitmap that keeps the parity of hits
   on each bit. The number of bits in which two bitmaps differ estimates high
   similarities closely, which discards chance meetings cheaply. A second bitmap
   does the same for the whole set: the bits in which two of them differ never
   outnumber the shingles in only one set, so it rules out pairs for certain.
4. What is left is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barspark.llm.common import computed, keep, maybe_in
from barspark.llm.graph import components
from barspark.llm.shingles import batches_of_rows, mix, shingle_set, word_hashes

# At a similarity of 0.8, two sets share none of 24 bands of 5 values in 1 of 13,000 cases, at 0.85 in 1 of a million.
BANDS, ROWS = 24, 5
SKETCH_BITS = 512
SET_BITS = 1024


def _signatures(length: int):
    n = BANDS * ROWS
    rng = np.random.default_rng(2024)
    factor = rng.integers(0, 2**31, (n, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 2**32, (n, 1), dtype=np.uint32)
    number = np.arange(n, dtype=np.uint64)

    def lowest(values: np.ndarray) -> np.ndarray:
        low = np.full(n, 2**32 - 1, np.uint32)
        short = (values >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(short), 512):
            low = np.minimum(low, (short[at : at + 512] * factor + shift).min(axis=1))
        return low

    def parity(values: np.ndarray, bits: int) -> np.ndarray:
        return np.bincount((values % np.uint64(bits)).view(np.int64), minlength=bits) & 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of_rows(batches):
            sets = [shingle_set(w, length) for w in word_hashes(batch.column("text"))]
            full, empty = [s for s in sets if len(s)], np.array([not len(s) for s in sets], bool)

            def lists(rows: np.ndarray) -> pa.Array:
                ends = np.append(0, np.cumsum(~empty)) * rows.shape[1]
                return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows.view(np.int64).ravel(), mask=pa.array(empty))

            # Signatures are of one size, so those of a batch are made together.
            low = np.array([lowest(s) for s in full], np.uint64).reshape(-1, n)
            tagged = mix(low + (number << np.uint64(32)))
            bands = mix(np.bitwise_xor.reduce(tagged.reshape(-1, BANDS, ROWS), axis=2))
            sketches = np.array([parity(t, SKETCH_BITS) for t in tagged], bool).reshape(-1, SKETCH_BITS)
            parities = np.array([parity(s, SET_BITS) for s in full], bool).reshape(-1, SET_BITS)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_a": pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64), mask=empty),
                "set_b": pa.array(np.array([mix(s).sum() for s in sets], np.uint64).view(np.int64), mask=empty),
                "bands": lists(bands),
                "sketch": lists(np.packbits(sketches, axis=1).view(np.int64)),
                "parity": lists(np.packbits(parities, axis=1).view(np.int64))})

    return run


def _full_sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of_rows(batches):
            sets = [shingle_set(w, length).view(np.int64) for w in word_hashes(batch.column("text"))]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "shingles": pa.array(sets, pa.list_(pa.int64()))})

    return run


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of every row of ``docs`` (doc_id, text).

    Documents are linked if their sets of ``length``-word shingles share at least
    ``percent`` of their union. Returns doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links, itself included) and kept (doc_id =
    component_id). Texts that are null or without words are linked with nothing.
    Rows with a null doc_id group with nothing and are kept. Rows that repeat a
    doc_id get its group. An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    made = keep(docs.mapInArrow(_signatures(length), "doc_id long, n_shingles long, set_a long, set_b long, "
                                "bands array<long>, sketch array<long>, parity array<long>"), "signatures")
    classes = keep(made.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("first"), F.any_value("bands").alias("bands"),
        F.any_value(F.struct("n_shingles", *_words("sketch", SKETCH_BITS), *_words("parity", SET_BITS)))
        .alias("marks")), "classes")
    banded = classes.select("first", F.explode("bands").alias("bucket"))
    # Another head in each bucket: whoever is too far from one copy of a large group meets up to BANDS others.
    head = F.min(F.struct(F.xxhash64("first", "bucket"), "first"))["first"].alias("head")
    buckets = banded.groupBy("bucket").agg(head, F.count("*").alias("n")).where("n > 1")
    met = keep(banded.join(buckets, "bucket"), "buckets")
    marks = classes.select("first", "marks")

    links = _confirmed(docs, marks, met.where("first <> head").select(
        F.least("head", "first").alias("a"), F.greatest("head", "first").alias("b")).distinct(), length, percent)
    groups = components(links)
    rest = _confirmed(docs, marks, _unmet(met, groups, classes, percent), length, percent)
    if not rest.isEmpty():
        groups = components(links.union(rest))
    grouped = classes.join(groups, classes["first"] == groups["node"], "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("component"))
    return made.join(grouped, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
        .alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``near_duplicates`` keeps: one document of each group."""
    gone = near_duplicates(docs, length, percent).where(~F.col("kept")).select("doc_id").distinct()
    gone = keep(gone, "duplicates")
    doubtful, kept = maybe_in(docs, "doc_id", gone)
    return kept.union(doubtful.join(gone, "doc_id", "left_anti").select(docs.columns))


def _unmet(met: DataFrame, groups: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket that are in different components and may be linked, but were not compared yet.

    One side leaves out the bucket's largest component, so a large group of
    copies only meets the few members that are apart from it. Sets of too
    different sizes cannot be linked: only those of the same or the next size
    class meet, and of these only pairs with close bitmaps are returned.
    """
    placed = (met.where("n > 2").join(groups, met["first"] == groups["node"], "left")
              .select("bucket", "first", "head", F.coalesce("component", "first").alias("component")))
    sizes = placed.groupBy("bucket", "component").count()
    split = sizes.groupBy("bucket").agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                                        F.count("*").alias("parts")).where("parts > 1").drop("parts")
    size_class = F.floor(F.log("marks.n_shingles") / math.log(100 / percent) + 1e-9)
    placed = placed.join(split, "bucket").where("first <> head").join(
        classes.select("first", F.col("marks").alias("marks_b"), size_class.alias("class")), "first")
    apart = placed.where("component <> largest").select(
        "bucket", F.col("first").alias("a"), F.col("component").alias("of_a"), F.col("marks_b").alias("marks_a"),
        F.explode(F.expr("array(class - 1, class, class + 1)")).alias("class"))
    wanted = F.expr("of_a <> component and (component = largest or a < first)") & _close(percent)
    left, right = apart.alias("l"), placed.alias("r")
    same = (F.col("l.bucket") == F.col("r.bucket")) & (F.col("l.class") == F.col("r.class"))
    return left.join(right, same & wanted).select(
        F.least("a", "first").alias("a"), F.greatest("a", "first").alias("b")).distinct()


def _close(percent: int) -> Column:
    """Whether the bitmaps in marks_a and marks_b allow for sets that share ``percent`` of their union.

    The bound on whole sets is exact. The one on MinHash values leaves room for a
    fifth of them more to differ: four standard deviations.
    """
    changed = 2 * BANDS * ROWS * (1.2 - percent / 100)
    most = SKETCH_BITS / 2 * (1 - math.exp(-2 * changed / SKETCH_BITS))
    apart = (100 - percent) * (F.col("marks_a.n_shingles") + F.col("marks_b.n_shingles"))
    return ((_unlike_bits("sketch", SKETCH_BITS) <= most)
            & ((100 + percent) * _unlike_bits("parity", SET_BITS) <= apart))


def _words(name: str, bits: int) -> list[Column]:
    """The bitmap ``name`` as one column for each 64 bits: comparing array elements makes code too long to compile."""
    return [F.get(name, F.lit(i)).alias(f"{name}_{i}") for i in range(bits // 64)]


def _unlike_bits(name: str, bits: int) -> Column:
    """In how many bits the bitmaps ``name`` of marks_a and marks_b differ."""
    return F.expr(" + ".join(f"bit_count(marks_a.{name}_{i} ^ marks_b.{name}_{i})" for i in range(bits // 64)))


def _confirmed(docs: DataFrame, marks: DataFrame, pairs: DataFrame, length: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough."""
    left = marks.select(F.col("first").alias("a"), F.col("marks").alias("marks_a"))
    right = marks.select(F.col("first").alias("b"), F.col("marks").alias("marks_b"))
    close = keep(pairs.join(right, "b").join(left, "a").where(_close(percent)).select("a", "b"), "pairs")
    named = keep(close.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "named")
    # Texts stay where they are; only the sets of those that are named move.
    sets = maybe_in(docs, "doc_id", named)[0].mapInArrow(_full_sets(length), "doc_id long, shingles array<long>")
    sets = keep(sets.join(named, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "shingle-sets")
    both = (close.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a"))
    shared = computed(both, "a", "b", shared=F.size(F.array_intersect("of_a", "of_b")),
                      total=F.size("of_a") + F.size("of_b"))
    return keep(shared.where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared")))
                .select("a", "b"), "confirmed")
