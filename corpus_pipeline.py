"""From raw documents to token ids: filter, de-duplicate, redact, mix and encode a corpus.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. Its result is written as
Parquet in the shared checkpoint folder and read again as the next stage's documents, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.context import new_run_dir
from callscope.llm import byte_pairs, credentials, mixing, near_copies, quality_rules
from callscope.sources.tables import materialize, read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good(spark, docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(spark, docs)


def redacted_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced and ``n_chars`` counted anew."""
    return credentials.redact(spark, docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the weighted mix; one taken more than once has a row for each time."""
    return mixing.mix(spark, docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id`` and token ids (little-endian unsigned 32-bit integers) of every row."""
    return byte_pairs.encode(spark, docs, byte_pairs.read_ranks())


STAGES = [
    ("quality rules", good_documents),
    ("near copies", distinct_documents),
    ("secrets", redacted_documents),
    ("source mix", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(spark, stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
