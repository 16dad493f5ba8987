"""From raw documents to training ids: filter, drop near copies and test leaks, encode.

Each stage takes what the one before it kept and returns documents with all
their columns; the last returns the ids of every document that is left. Stages
are written as Parquet in the shared checkpoint folder, so a lost executor or a
stopped run costs one stage at most. What a stage started from is deleted as soon
as its own result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import decontaminate, host_rules, jaccard_join, pieces, quality_model
from cinelake.llm.jobs import piece_model
from cinelake.llm.tables import discard, prepare, read, settle

NEAR_WORDS, NEAR_PERCENT = 5, 80  # near copies share four fifths of their five-word shingles


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule or come from a rejected host."""
    prepare(spark)
    return host_rules.keep_good(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model learned from the quality labels calls poor."""
    prepare(spark)
    return quality_model.keep_good(docs, quality_model.train(docs, read(spark, sf_dir, "labels")))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    prepare(spark)
    return jaccard_join.keep_one(docs, words=NEAR_WORDS, percent=NEAR_PERCENT)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    prepare(spark)
    return decontaminate.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document, with the end id."""
    prepare(spark)
    return pieces.encode_table(docs, piece_model()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near copies", near_copies),
    ("benchmark decontamination", benchmark_leaks),
    ("piece encoding", piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        before, docs = docs, settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        discard(before)
    return docs
