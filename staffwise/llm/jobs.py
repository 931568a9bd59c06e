"""Ready-to-run corpus jobs: each takes a Spark session and the folder with the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from staffwise.llm import (
    alignment,
    collocations,
    decontamination,
    identifiers,
    language,
    licenses,
    mixing,
    quality,
    sharding,
    simhash,
    suffixes,
    token_files,
    toxicity,
)
from staffwise.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def default_vocabulary() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def default_pieces() -> str:
    """The sentence piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return licenses.license_scan(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with benchmark items."""
    return decontamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document."""
    return language.language_report(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without long passages that occur elsewhere."""
    return suffixes.repeated_passage_report(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to."""
    return simhash.near_duplicate_report(_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, and where each is found in them."""
    return token_files.token_report(_table(spark, folder, "documents"), default_vocabulary())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity.toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document, and whether it passes the rules."""
    return quality.quality_report(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix to target weights takes."""
    return mixing.mixing_report(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document."""
    return sharding.sharding_report(_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words go together most."""
    return collocations.collocations(_table(spark, folder, "documents"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document."""
    return alignment.alignment_report(_table(spark, folder, "documents"), default_vocabulary(), default_pieces())


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds mail and network addresses, card and phone numbers."""
    return identifiers.personal_data_report(_table(spark, folder, "documents"))
