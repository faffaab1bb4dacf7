"""From raw documents to packed training sequences, in stages that are stored one by one.

Each stage takes (spark, docs, data_dir) and returns a DataFrame: all but the last
return documents with their columns. ``run`` writes each stage's result to the
cluster's shared folder and starts the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.llm import line_dedup, mixing, near_duplicates, packing, toxicity
from barspark.llm.common import keep
from barspark.llm.queries import tokenizer_file, toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that are not toxic."""
    model = toxicity_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that recur across documents, and count the characters anew."""
    return line_dedup.drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that every source has its share."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name)
    return docs
