"""Turn a folder of documents into packed training sequences.

``STAGES`` are applied in order.  Each is a function of the session, the documents
left by the stage before, and the data folder, which holds side tables such as the
quality labels.  Every result is written as Parquet and read again by the next
stage, so a restart or a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolens.llm import line_rules, near_duplicates, packing, quality_classifier
from aerolens.llm.store import RunFolder
from aerolens.llm.vocabularies import vocabulary_path
from aerolens.sources.tables import table_path


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below one half."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return quality_classifier.keep_good_documents(docs, quality_classifier.learn_from_tables(docs, labels))


def apply_line_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that fail the rules, and documents that lose too much by it."""
    return line_rules.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return near_duplicates.keep_one_of_each_class(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack_documents(spark, docs, vocabulary_path(packing.VOCABULARY))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_line_rules),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    folder = RunFolder(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = folder.table(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
