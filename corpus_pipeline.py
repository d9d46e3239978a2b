"""Turn the raw documents into packed training sequences, stage by stage.

Every stage takes ``(spark, docs, tables)`` and returns the documents it keeps, in the same columns; the
last one returns the packed pieces. Between stages the documents are written as Parquet and read back,
so a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.llm import exact_dedup, packing, quality_classifier, simhash_dedup, source_mixing
from streamenrich.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    scored = quality_classifier.classify(docs, quality_classifier.fit_to_labels(spark, tables))
    return scored.filter("predicted = 1").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated, cut or left out so that the sources meet their targets."""
    return source_mixing.mixed(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The pieces of the training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, folder = spark.read.parquet(f"{tables}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
