"""The corpus operators as jobs over a table folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.llm import (embeddings, fill_in_middle, html_text, line_dedup, mixing, packing, pii, quality, token_counts,
                          toxicity, url_filter)
from barspark.llm import near_duplicates as near

# Sites that are known to be wanted or not: verdict, host (with its subdomains) and start of the path.
SITE_RULES = (
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = pii.find_personal_data(_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, pii.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.expr(f"size(filter(base, s -> s.kind = {i}))").cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("base", "added"))).alias("spans"),
                        F.size("added").cast("long").alias("n_added"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates, by pairs of neighbouring words."""
    return near.near_duplicates(_table(spark, data_dir, "documents"), length=2)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_recurring_lines(docs, count_as="n_dropped")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names; by default the one that sequences are packed for."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 4,096 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file())


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model that never saw the third of the labels kept for checking it."""
    return toxicity.train(docs, labels.where(~_held_out()))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of held-out rows play no part in it."""
    docs = _table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, _table(spark, data_dir, "labels")))
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", "predicted",
                         "offending")


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near-duplicates and group of every embedding vector."""
    return embeddings.linked_vectors(_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract_text(_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, and what each source was to give."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                      "virtual_time")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to allow or block by their address."""
    pages = _table(spark, data_dir, "pages")
    return url_filter.filter_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality metrics and verdict of every document; those labelled good are the trusted target."""
    trusted = _table(spark, data_dir, "labels").where("quality = 1")
    return quality.score_quality(_table(spark, data_dir, "documents"), trusted)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut for filling in the middle, with digests of the result and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    restored = fill_in_middle.original_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds a context of 4,096 tokens."""
    counted = token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)
