"""Toxicity scores: gradient-boosted trees over dense features of a text, with isotonic calibration.

The features are densities of abusive words (a stated list, and words that the
training rows show to go with the label), how often such words stand near a
second person, capitals, punctuation, and spellings that hide a word.

The labelled rows are a bounded sample (``sample_rows``), split by hash: one
part finds the words, one grows the trees, one calibrates.  Whole texts of all
documents are scored, in Spark.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.batches import map_columns
from staffwise.llm.storage import stored

#: Insults and threats that mark a text whatever the training rows hold.
ABUSIVE_WORDS = frozenset(
    "idiot idiots moron morons stupid dumb loser losers pathetic disgusting trash garbage scum filth clown worthless vermin "
    "hate kill die ugly shut idioten dummkopf abschaum imbécile connard ordure idiota imbécil basura".split()
)
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros".split())
NEAR_WORDS = 5
#: Lengths of word beginnings that are learned beside whole words.
STEM_LETTERS = (4, 5, 6)
#: Characters used in place of letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
_TOKEN = re.compile(r"[^\s]+")
_EDGE = ".,;:!?\"'()[]{}<>*-_…"
_REPEATED = re.compile(r"(.)\1{2,}")

FEATURES = (
    "abusive_per_word", "learned_per_word", "abusive", "learned", "near_second_person", "second_person_per_word",
    "capitals", "capital_words", "exclamations", "punctuation", "disguised_per_word", "log_words",
)


def _plain(word: str) -> str:
    return word.strip(_EDGE).lower()


def _entries(word: str) -> list[str]:
    """How the learned list may hold a word: whole, or as one of its stems."""
    return [word, *(f"{word[:n]}*" for n in STEM_LETTERS if len(word) > n)]


def text_features(text: str | None, learned: frozenset) -> list[float]:
    """Values of ``FEATURES``; all are 0 for a text without words."""
    tokens = _TOKEN.findall(text) if text else []
    if not tokens:
        return [0.0] * len(FEATURES)
    n, joined = len(tokens), " ".join(tokens)
    words = joined.lower().split(" ")
    abusive, known, disguised, hits = 0, 0, 0, []
    for i, word in enumerate(words):
        if not word.isalpha():
            bare = word.strip(_EDGE)
            if bare and not bare.isalpha() and any(map(str.isalpha, bare)):
                shown = _REPEATED.sub(r"\1", "".join(filter(str.isalpha, bare.translate(DISGUISES))))
                if shown in ABUSIVE_WORDS:
                    disguised += 1
                    bare = shown
            word = bare
        if word in ABUSIVE_WORDS:
            abusive += 1
            hits.append(i)
        if word in learned or (len(word) > 4 and not learned.isdisjoint(_entries(word))):
            known += 1
            hits.append(i)
    near = sum(any(w.strip(_EDGE) in SECOND_PERSON for w in words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in dict.fromkeys(hits))
    letters = max(1, sum(map(str.isalpha, joined)) if not joined.isascii() else len(joined) - n)
    capitals = len(re.findall(r"[A-ZÀ-ÖØ-Þ]", joined))
    return [
        abusive / n, known / n, float(min(abusive, 10)), float(min(known, 10)), near / n,
        sum(word in SECOND_PERSON for word in words) / n,
        capitals / letters, sum(len(t) > 2 and t.isupper() for t in tokens) / n,
        joined.count("!") / n, len(re.findall(r"[!?.,;:*#$%&]", joined)) / n, disguised / n, math.log1p(n),
    ]


@dataclass
class ToxicityModel:
    learned: frozenset
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def with_features(documents: DataFrame, learned: frozenset) -> DataFrame:
    """``documents`` with the vector column ``features`` in place of the text."""

    def start():
        def add(columns: dict) -> dict:
            texts = columns.pop("text")
            return columns | {"features": [text_features(text, learned) for text in texts]}

        return add

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in documents.schema if f.name != "text")
    return map_columns(documents, start, f"{kept}features array<double>").withColumn("features", array_to_vector("features"))


def learn_words(labelled: DataFrame, least_documents: int = 8, least_ratio: float = 4.0) -> frozenset:
    """Words that toxic documents hold ``least_ratio`` times as often as others, in ``least_documents`` of them at least."""

    def start():
        def split(columns: dict) -> dict:
            plain = [{_plain(w) for w in _TOKEN.findall(text or "")} - {""} for text in columns["text"]]
            words = [sorted({entry for word in several for entry in _entries(word)}) for several in plain]
            return {"label": columns["label"], "words": words}

        return split

    totals = {r.label: r.n for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    words = map_columns(labelled.select("label", "text"), start, "label int, words array<string>").select("label", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).where(F.col("toxic") >= least_documents)
    rate = (F.col("toxic") / max(1, totals.get(1, 0))) / ((F.col("n") - F.col("toxic") + 1) / (totals.get(0, 0) + 1))
    return frozenset(r.word for r in counts.withColumn("rate", rate).where(F.col("rate") >= least_ratio).collect())


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000, seed: int = 42) -> ToxicityModel | None:
    """Learn from ``labels`` (doc_id, toxic) of ``documents`` (doc_id, text); None unless both labels occur.

    A document with several labels counts as toxic if one says so; rows without
    id or label are left out.
    """
    marked = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000))
    share = math.ceil(1_000_000 * min(1.0, sample_rows / max(1, marked.count())))
    chosen = marked.where(draw < share)  # some sample_rows ids, small enough to send to all
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(10)))
    sample = stored(sample.repartition(24), "labelled-texts")  # some sample_rows texts; the scan before keeps its own tasks
    if sample.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    learned = learn_words(sample.where("part < 4"))
    rows = stored(with_features(sample, learned).coalesce(6), "labelled-features")
    growing, rest = rows.where("part BETWEEN 4 AND 7"), rows.where("part > 7")
    if growing.agg(F.count_distinct("label")).first()[0] < 2 or rest.isEmpty():
        growing = rest = rows  # too few rows to keep the parts apart
    trees = GBTClassifier(labelCol="label", maxDepth=4, maxIter=20, stepSize=0.2, minInstancesPerNode=5, seed=seed).fit(growing)
    raw = trees.transform(rest).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(labelCol="label", featuresCol="raw").fit(raw)
    return ToxicityModel(learned, trees, calibration)


def score(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id and score (0 to 1) of each row of ``documents`` (doc_id, text); 0 without a model."""
    if model is None:
        return documents.select("doc_id", F.lit(0.0).alias("score"))
    probability = model.trees.transform(with_features(documents.select("doc_id", "text"), model.learned)).select(
        "doc_id", vector_to_array("probability")[1].alias("raw")
    )
    # Calibration is a step function; a little of the trees' own order is kept within a step.
    calibrated = model.calibration.transform(probability)
    return calibrated.select("doc_id", F.least(F.greatest(0.999 * F.col("prediction") + 0.001 * F.col("raw"), F.lit(0.0)), F.lit(1.0)).alias("score"))


def held_out(fold: int = 0, folds: int = 5):
    """True for documents of the fold kept out of training; a document without id is in no fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score, predicted (1 from a score of 0.5).

    Null and empty texts are scored like a text without any feature; repeated
    rows have equal scores.
    """
    model = train(documents, labels.where(~held_out()))
    return score(documents, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
