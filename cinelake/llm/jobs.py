"""The operators applied to the document and page tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import collocations, decontaminate, hard_negatives, host_rules, html_text, jaccard_join, language_score, pieces, quality_model, sharding, simhash, token_counts, url_rules
from cinelake.llm.tables import read, settle
from cinelake.runtime import scratch_path

SHARDS = 16
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of a tokenizer folder; ``TOKENIZER_DIR`` names the folder if none is given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_model(folder: str | None = None) -> str:
    """The SentencePiece model of a tokenizer folder."""
    return tokenizer_file("piece_bpe_32k.model", folder)


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents into 16 shards of near equal bytes, through a stored slot map."""
    docs = read(spark, base_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = settle(
        docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
        .withColumn("_slot", sharding.slot_of("doc_id", "text_crc32")),
        "shard-rows",
    )
    path = scratch_path(spark, "shard-map")
    sharding.write_map(spark, path, sharding.balance(sharding.slot_bytes(rows, "_slot"), SHARDS), version=1)
    mapping = sharding.read_map(spark, path).withColumnRenamed("slot", "_slot")
    placed = sharding.assign_shards(rows, mapping, ["doc_id", "text_crc32"], "_slot", "slot")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), F.col("_slot").alias("virtual_slot"),
    )


def held_out(key: str, folds: int) -> F.Column:
    """Whether a row is kept from training: its key's CRC-32, modulo the folds, is 1."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == 1, F.lit(False))


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's quality with a model learned from two thirds of the labels."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    model = quality_model.train(docs, labels.where(~held_out("doc_id", 3)))
    return quality_model.score(docs, model).select("doc_id", held_out("doc_id", 3).alias("held_out"), "score", "predicted")


def judge_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measure every document, reject poor ones, and reject hosts on which most are poor."""
    return host_rules.judge(read(spark, base_dir, "documents"))


def judge_page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by the longest URL rule that fits."""
    rules = spark.createDataFrame(URL_RULES, url_rules.RULES)
    return url_rules.judge_urls(read(spark, base_dir, "pages"), rules)


def count_section_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole document."""
    return token_counts.section_tokens(read(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def extract_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.main_text(read(spark, base_dir, "pages"))


def encode_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document into pieces and back, and digest both."""
    return pieces.round_trip(read(spark, base_dir, "documents"), piece_model())


def group_similar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents that share most of their four-word shingles."""
    return jaccard_join.similar_groups(read(spark, base_dir, "documents"))


def score_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a language model learned from four fifths of them."""
    docs = read(spark, base_dir, "documents")
    scores = language_score.score_texts(docs, ~held_out("doc_id", 5), piece_model())
    return scores.withColumn("held_out", held_out("doc_id", 5))


def find_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, with the edits between them."""
    return decontaminate.find_passages(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def mine_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return collocations.collocations(read(spark, base_dir, "documents"))


def group_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose fingerprints differ in at most two bits."""
    return simhash.near_copies(read(spark, base_dir, "documents"))


def mine_hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh has its label moved on by one first."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(read(spark, base_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 50 == 0)
