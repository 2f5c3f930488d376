"""From raw documents to training files, one stored stage after the other."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.decontaminate import drop_contaminated
from stationflow.llm.jobs import END_ID, LEAST_QUALITY, tokenizer_path
from stationflow.llm.mixing import training_order
from stationflow.llm.quality import drop_low_quality
from stationflow.llm.simhash import drop_near_duplicates
from stationflow.llm.storage import stored
from stationflow.llm.token_files import tokenize_documents
from stationflow.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; null and empty texts are scored like any other."""
    return drop_low_quality(docs, _table(spark, folder, "labels"), LEAST_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; texts without words are one group."""
    return drop_near_duplicates(docs, shingle=3, distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark items; null and empty texts and items contain and match nothing."""
    return drop_contaminated(docs, _table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents by their source's target weight, in training order.

    Documents without words or without an id have no place in training.
    """
    return training_order(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files in the order in which ``docs`` is stored.

    ``docs`` must have been read from Parquet that Spark wrote: the place of a
    row in its files is its place in training. Files go by their number, since
    by name the 100,000th would come before the 99,999th. Null texts count as
    empty, and rows that share an id are written one by one.
    """
    file = F.col("_metadata.file_name")
    number = F.regexp_extract(file, r"^part-(\d+)", 1).try_cast("bigint")
    placed = docs.select("doc_id", "text", number.alias("number"), file.alias("file"), F.col("_metadata.row_index").alias("row"))
    return tokenize_documents(placed, tokenizer_path(), END_ID, order=["number", "file", "row"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again."""
    docs = _table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
