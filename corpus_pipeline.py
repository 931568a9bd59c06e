"""From raw documents to token files: language, near duplicates, benchmark passages, source mix, tokens.

Each stage takes the documents that the one before kept and writes what it
keeps itself to shared storage, so a lost machine costs part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm import decontamination, language, mixing, simhash, token_files
from staffwise.llm.batches import set_aside
from staffwise.llm.jobs import default_vocabulary
from staffwise.llm.storage import stored
from staffwise.sources.tables import table_path

#: Share of a benchmark item's ten-word shingles that make a copy when they stand within one passage of the item's size.
#: Copies with some changed words still hold it; a long item's single common phrase does not.
COPIED_SHARE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and those without letters.

    If there are no labels to learn languages from, every text with a letter stays.
    """
    model = language.train(docs.where(~language.held_out() & F.col("doc_id").isNotNull()))
    own, back = set_aside(docs, "text")
    known = language.predict(own, model).where(F.col("lang_pred") != language.UNDETERMINED) if model.languages else language.with_letters(own)
    return known.select(*back)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    All null and empty texts are near duplicates of each other.
    """
    return simhash.keep_representatives(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item, or of a good part of it (``COPIED_SHARE``).

    An item shorter than a shingle may be an everyday phrase.  It counts only
    where benchmark text runs on for a shingle's length, as in a list of such
    items, or makes up half of the document.  Null and empty texts stay.
    """
    own, back = set_aside(docs, "text")
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = decontamination.find_contamination(own, benchmark, containment=COPIED_SHARE)
    longest = F.array_max(F.transform("shared_spans", lambda s: s["end"] - s["start"]))
    covered = F.aggregate("shared_spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    copied = (F.size("shared_items") > 0) & ((longest >= decontamination.SHINGLE_WORDS) | (2 * covered >= F.col("shared_n_words")))
    return found.where(~copied).select(*back)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks; null and empty texts add nothing."""
    return mixing.mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix to token files; returns for each document its file and its place.

    Null and empty texts have only their end id.
    """
    return token_files.token_report(docs, default_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
