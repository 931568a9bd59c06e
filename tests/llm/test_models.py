"""Language, toxicity and quality: held-out accuracy on made-up texts, and plain counts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from staffwise.llm import language, quality, toxicity

WORDS = {
    "en": "the house and water they were going with a little friend through morning light",
    "de": "das haus und wasser sie waren mit einem kleinen freund durch morgen licht schön",
    "fr": "la maison et eau ils étaient avec un petit ami à travers matin lumière être",
}


def speech(rng, lang, n):
    """Made-up text: known words, and new ones from the language's own pairs of letters."""
    known = WORDS[lang].split()
    return " ".join(rng.choice(known) if rng.random() < 0.6 else rng.choice(known)[:3] + rng.choice(known)[-3:] for _ in range(n))


def test_languages_of_unseen_documents(spark):
    rng = random.Random(1)
    rows = [(i, speech(rng, lang := rng.choice(list(WORDS)), rng.randint(4, 40)), lang) for i in range(600)]
    rows += [(1000, None, "en"), (1001, "12 ½ !", "de"), (None, "the house", "en"), (1002, "haus", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.language_report(documents).collect()}
    assert len(found) == len(rows)
    assert found[1000].lang_pred == found[1001].lang_pred == language.UNDETERMINED
    held = [(found[i].lang_pred, lang) for i, _, lang in rows[:600] if found[i].held_out]
    assert len(held) > 100 and sum(a == b for a, b in held) > 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_numerals_are_no_words_however_common(spark):
    rows = [(i, "½ haus ½", "de") if i % 2 else (i, "½ house", "en") for i in range(200)] + [(1000, "½", "de"), (1001, "½ ½ 7", None)]
    found = {r.doc_id: r.lang_pred for r in language.language_report(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert found[1000] == found[1001] == language.UNDETERMINED and found[1] == "de"


def test_many_languages_share_the_sample(spark):
    rows = [(i, f"word{chr(97 + i % 20)}{chr(97 + i // 20 % 10)} shared", f"l{i % 200}") for i in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(documents, sample_rows=1000)
    assert len(model.languages) > 150 and sum(len(t) for t in model.tables.values()) < 5000
    assert max(len(scores) for scores in model.tables["word"].values()) == 2 * len(model.languages)  # only "shared" is in all


def test_unknown_words_fall_back_to_shorter_ngrams():
    model = language.LanguageModel({
        "word": {"a": Counter(known=5), "b": Counter(other=5)},
        "2": {"a": Counter({"zz": 9}), "b": Counter({"qq": 9})},
        "1": {"a": Counter({"z": 1, "q": 1}), "b": Counter({"q": 1, "z": 1})},
    })
    assert model.score_word("known")[0] > model.score_word("known")[1]
    assert model.score_word("zz")[0] > model.score_word("zz")[1]
    assert model.score_word("z")[0] == model.score_word("z")[1]
    assert model.score_word("½") is None


def test_languages_without_training_rows(no_documents, odd_documents):
    assert language.language_report(no_documents).count() == 0
    unlabelled = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language.language_report(unlabelled).collect()} == {language.UNDETERMINED}


def test_toxicity_of_unseen_documents(spark):
    """The abusive texts are made up for this test; ``blargh`` can only be known from labels."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(900):
        toxic = rng.random() < 0.3
        text = speech(rng, "en", rng.randint(5, 60)).split()
        for _ in range(rng.randint(1, 3) if toxic else 0):
            text.insert(rng.randrange(len(text)), rng.choice(["you idiot", "moron!", "blargh", "blargh"]))
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    rows += [(2000, None), (2001, ""), (None, "you idiot")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    report = toxicity.toxicity_report(documents, spark.createDataFrame([*labels, (None, 1), (5, None), labels[7]], "doc_id long, toxic int"))
    found = {r.doc_id: r for r in report.collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    held = [(found[i].predicted, y) for i, y in labels if found[i].held_out]
    assert len(held) > 100 and sum(a == b for a, b in held) > 0.95 * len(held)
    assert found[2000].predicted == found[2001].predicted == 0


def test_toxicity_without_labels(spark, odd_documents, no_documents):
    nothing = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.toxicity_report(no_documents, nothing).count() == 0
    report = toxicity.toxicity_report(odd_documents, nothing)
    assert report.count() == odd_documents.count() and report.where("predicted = 1").count() == 0


def test_disguised_words_and_persons():
    plain, hidden = (dict(zip(toxicity.FEATURES, toxicity.text_features(t, frozenset()))) for t in ("an idiot here", "you 1d10t"))
    assert plain["abusive"] == hidden["abusive"] == 1
    assert plain["disguised_per_word"] == 0 < hidden["disguised_per_word"]
    assert plain["near_second_person"] == 0 < hidden["near_second_person"]


def plain_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    several = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if several[w] > 1 for k in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts(spark, odd_texts):
    texts = [*odd_texts, "a b c d e f a b c d e", "#*$%&|<> x\n#*$%&|<> x\n\n\n \n", "a a a a a a a", "one two three four five " * 3, "😀 a\n" * 3]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality.quality_report(rows).collect():
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts == plain_counts(texts[r.doc_id]), r.doc_id
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (not r.base_failed and not r.failed_rules)


def test_quality_of_empty_table(no_documents):
    assert quality.quality_report(no_documents).count() == 0
