"""Quality rules and a target-likeness score for documents.

The score compares two word models: one counted over trusted documents, one over
the whole table. Single words and pairs of neighbours are hashed into a fixed
number of buckets; each bucket's weight is the logarithm of its trusted share
over its overall share, and a document scores the mean weight of its features.
Every document is held against the same threshold, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barspark.llm.common import WORD, computed

# Buckets that word features are hashed into. The weight table has this size whatever the corpus holds.
BUCKETS = 2**18
SYMBOLS = "#*$%&|<>"


def _words(text: Column) -> Column:
    split = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.filter(split, lambda w: w != "")


def _features(words: Column) -> Column:
    """Buckets of all words and of all pairs of neighbours (the last word pairs with the end)."""
    single = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))
    pairs = F.transform(words, lambda w, i: F.pmod(F.xxhash64(w, F.lit(" "), F.get(words, i + 1)),
                                                   F.lit(BUCKETS)).cast("int"))
    return F.concat(single, pairs)


def bucket_weights(docs: DataFrame, trusted: DataFrame, max_trusted: int = 20_000) -> list[int]:
    """Each bucket's log-likelihood ratio in thousandths, trusted documents against all of ``docs``.

    The trusted shares are averaged with the overall ones, so a bucket that few
    trusted documents could show counts against a text by log 2 at most.
    ``trusted`` (doc_id) names the trusted documents. Beyond ``max_trusted`` of
    them, those with the lowest hashed id are used; the overall counts always
    cover every document. Without any trusted document all weights are 0.
    """
    chosen = (trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
              .withColumn("is_trusted", F.lit(1)))
    words = computed(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left"), "is_trusted", words=_words(F.col("text")))
    counts = (words.select("is_trusted", F.explode(_features(F.col("words"))).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("overall"), F.count("is_trusted").alias("trusted"))
              .collect())  # at most BUCKETS rows
    all_n, good_n = sum(r["overall"] for r in counts), sum(r["trusted"] for r in counts)
    weights = [0] * BUCKETS
    if good_n:
        for r in counts:
            ratio = (r["trusted"] / good_n) / (r["overall"] / all_n)
            weights[r["bucket"]] = round(1000 * math.log((ratio + 1) / 2))
    return weights


def score_quality(docs: DataFrame, trusted: DataFrame, min_score: float = -0.11, min_words: int = 50,
                  max_repeat_percent: int = 50) -> DataFrame:
    """Rule metrics, score and verdict of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, word_chars (characters in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier one), n_repeat_words (words inside
    three-word runs that the text holds twice or more), score, base_failed and
    kept. A null text counts as empty: it has no words, scores 0 and fails.
    Equal rows get equal results; an empty table gives no rows.
    """
    weights = F.split(F.lit(",".join(map(str, bucket_weights(docs, trusted)))), ",").cast("array<int>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(WORD)))
    measured = computed(
        docs, "doc_id", words=_words(text), lines=lines,
        word_chars=F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
        n_symbols=(F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
    runs = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    measured = computed(
        measured, "doc_id", "word_chars", "n_symbols", n_words=F.size("words").cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        runs=F.slice(runs, 1, F.greatest(F.size("words") - 2, F.lit(0))), features=_features(F.col("words")))
    # Only texts that repeat a run need their runs in order.
    placed = F.array_sort(F.transform("runs", lambda r, i: F.struct(r.alias("run"), i.alias("at"))))
    measured = computed(
        measured, "doc_id", "word_chars", "n_symbols", "n_words", "n_dup_lines", "features",
        runs=F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed).otherwise(F.array().cast("array<struct<run:bigint,at:int>>")))
    repeated = F.filter("runs", lambda r, i: F.coalesce(
        (r["run"] == F.get("runs", i - 1)["run"]) | (r["run"] == F.get("runs", i + 1)["run"]), F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda r: F.array(r["at"], r["at"] + 1, r["at"] + 2))))
    total = F.aggregate("features", F.lit(0).cast("long"), lambda s, b: s + F.get(weights, b))
    scored = computed(
        measured, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        n_repeat_words=F.size(covered).cast("long"),
        score=F.coalesce(F.try_divide(total, 1000.0 * F.size("features")), F.lit(0.0)))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score)))
