"""Corpus preparation over stored tables, one function per job.

Each takes the session and the folder of the input tables, applies one operator
with its production settings to a whole table and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.decontaminate import find_leaks
from stationflow.llm.lines import repeated_lines
from stationflow.llm.mixing import mix_documents, with_places
from stationflow.llm.quality import held_out, quality_score, train_quality
from stationflow.llm.ranked_search import search_documents
from stationflow.llm.resharding import number_slots, reshard
from stationflow.llm.sentence_pieces import encoded_and_decoded
from stationflow.llm.simhash import near_duplicates
from stationflow.llm.substrings import repeated_passages
from stationflow.llm.token_files import tokenize_documents
from stationflow.llm.vectors import near_duplicate_vectors
from stationflow.sources.tables import table_path

#: Shards before and after the corpus grows.
OLD_SHARDS, NEW_SHARDS = 6, 8
#: Documents that score less are of low quality.
LEAST_QUALITY = 0.7
#: The token that ends a document.
END_ID = 2


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path() -> str:
    """The tokenizer for model input, from the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that shares passages with others, with their places."""
    return repeated_passages(_read(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard after growing from six to eight shards of equal bytes."""
    sharded, _ = reshard(_read(spark, folder, "documents").select("doc_id", "text"), OLD_SHARDS, NEW_SHARDS)
    law, grown = F.lit("bytes"), F.lit(None).cast("int")
    return number_slots(sharded).select("doc_id", "size", "text_crc32", law.alias("law"), "shard", "slot", grown.alias("grown_shard"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with how much of it is there."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return docs.select("doc_id", find_leaks(docs, _read(spark, folder, "benchmark")).alias("leaks")).select("doc_id", F.inline("leaks"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether its label was kept from the model."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    scored = docs.withColumn("score", quality_score(train_quality(docs, _read(spark, folder, "labels"))))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return near_duplicates(_read(spark, folder, "documents"), shingle=3, distance=3)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the token files that this writes."""
    return tokenize_documents(_read(spark, folder, "documents"), tokenizer_path(), END_ID)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's near-duplicate links and group among those of its label."""
    return near_duplicate_vectors(_read(spark, folder, "embeddings"), threshold=0.98)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words training takes from every document, by its source's target weight, and its places in training."""
    return with_places(mix_documents(_read(spark, folder, "documents")))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a document that has a copy or near copy elsewhere."""
    return repeated_lines(_read(spark, folder, "documents"))


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encoded_and_decoded(_read(spark, folder, "documents"), model)
    size = (F.octet_length("ids") / 4).cast("bigint")
    return encoded.select("doc_id", size.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, by weighted terms."""
    return search_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), k=20)
