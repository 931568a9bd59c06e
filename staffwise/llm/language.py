"""Language identification: known words first, character n-grams for the rest.

Training counts words and character n-grams per language.  A word seen in
training scores its log frequency in each language.  An unseen word is read
from left to right as the longest n-grams known (four characters, then three,
two, one), and scores their mean log frequency.  A text's language is the one
with the highest sum over all its words.

The training rows are a bounded sample (``sample_rows``, shared evenly by the
languages and chosen by a hash, so reruns agree); texts to predict are read whole.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.batches import map_columns
from staffwise.llm.storage import stored

UNDETERMINED = "und"
LONGEST_NGRAM = 4
_LETTERS = re.compile(r"[^\W\d_]+")
#: Scored words that a task remembers.
REMEMBERED_WORDS = 50_000


def _words(text: str | None) -> Counter:
    """Words in lower case.  ``\\w`` also takes numerals such as ``½``; runs without any letter are no words."""
    found = Counter(_LETTERS.findall(text.lower())) if text else Counter()
    for word in [w for w in found if not w.isalpha() and not any(map(str.isalpha, w))]:
        del found[word]
    return found


def _ngrams(word: str):
    padded = f" {word} "
    for n in range(1, LONGEST_NGRAM + 1):
        for i in range(len(padded) - n + 1):
            yield padded[i : i + n]


class LanguageModel:
    """Log frequencies per language of known words and n-grams.

    A table holds only counts above zero.  What an entry scores in a language
    that doesn't have it depends on the kind of entry alone and is kept once.
    """

    def __init__(self, counts: dict[str, dict[str, Counter]]):
        """counts: kind ("word", "1" to "4") -> language -> counts."""
        self.languages = sorted({lang for by_lang in counts.values() for lang in by_lang})
        self.kinds = sorted(counts)
        #: For each kind: what an absent entry scores in each language.
        self.absent: list[list[float]] = []
        #: For each kind: entry -> (language number, score above the absent one), again for each language that has it.
        self.tables: dict[str, dict[str, tuple]] = {}
        shared: dict[tuple, tuple] = {}  # most entries are rare and score alike; they share one tuple
        for kind in self.kinds:
            by_lang = counts[kind]
            n_entries = len(set().union(*by_lang.values()))
            totals = [sum(by_lang.get(lang, {}).values()) + 0.5 * n_entries for lang in self.languages]
            self.absent.append([math.log(0.5 / total) if total else 0.0 for total in totals])
            table = self.tables[kind] = {}
            for i, lang in enumerate(self.languages):
                for entry, n in by_lang.get(lang, {}).items():
                    scores = (*table.get(entry, ()), i, math.log((n + 0.5) / 0.5))
                    table[entry] = shared.setdefault(scores, scores)

    def parts(self, word: str) -> tuple[list[tuple[int, float]], list[tuple[int, float]]]:
        """The score of a word: (kind, weight of its absent scores), and (language number, score on top)."""
        if known := self.tables.get("word", {}).get(word):
            return [(self.kinds.index("word"), 1.0)], list(zip(known[::2], known[1::2]))
        padded, at, found = f" {word} ", 0, []
        while at < len(padded):
            for n in range(min(LONGEST_NGRAM, len(padded) - at), 0, -1):
                if scores := self.tables.get(str(n), {}).get(padded[at : at + n]):
                    found.append((self.kinds.index(str(n)), scores))
                    break
            at += n
        above: dict[int, float] = defaultdict(float)
        for _, scores in found:
            for i, x in zip(scores[::2], scores[1::2]):
                above[i] += x / len(found)
        return [(kind, n / len(found)) for kind, n in Counter(kind for kind, _ in found).items()], list(above.items())

    def score_word(self, word: str) -> tuple[float, ...] | None:
        """One log score per language; None if the word has no letter."""
        if not any(map(str.isalpha, word)):
            return None
        kinds, above = self.parts(word)
        sums = [sum(weight * self.absent[kind][i] for kind, weight in kinds) for i in range(len(self.languages))]
        for i, x in above:
            sums[i] += x
        return tuple(sums)

    def predictor(self):
        """A function from text to (language, share of the probability); it remembers words it has scored."""
        remembered: dict[str, tuple] = {}

        def predict(text: str | None) -> tuple[str, float]:
            if len(remembered) > REMEMBERED_WORDS:
                remembered.clear()
            words = _words(text)
            if not words or not self.languages:
                return UNDETERMINED, 0.0
            sums, weights = [0.0] * len(self.languages), [0.0] * len(self.kinds)
            for word, n in words.items():
                parts = remembered.get(word)
                if parts is None:
                    parts = remembered[word] = self.parts(word)
                for kind, weight in parts[0]:
                    weights[kind] += n * weight
                for i, x in parts[1]:
                    sums[i] += n * x
            for absent, weight in zip(self.absent, weights):
                if weight:
                    sums = [x + weight * a for x, a in zip(sums, absent)]
            best = max(sums)
            return self.languages[sums.index(best)], 1.0 / sum(math.exp(max(x - best, -700.0)) for x in sums)

        return predict


def train(labelled: DataFrame, sample_rows: int = 6000) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows without text or lang are left out.

    ``sample_rows`` is about how many rows are read, equally many of each
    language; it bounds the model, whatever the number of languages.  All their
    words and n-grams are learned.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    sizes = stored(rows.groupBy("lang").agg(F.count("*").alias("n")), "language-sizes")
    n_languages = sizes.count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    sample = rows.join(sizes, "lang").where(draw * F.col("n") * n_languages < sample_rows)

    def start():
        def count(columns: dict) -> dict:
            words: Counter = Counter()
            for lang, text in zip(columns["lang"], columns["text"]):
                words.update({(lang, word): n for word, n in _words(text).items()})
            seen: Counter = Counter()
            for (lang, word), n in words.items():
                seen[lang, "word", word] += n
                for gram in _ngrams(word):
                    seen[lang, str(len(gram)), gram] += n
            return {"lang": [k[0] for k in seen], "kind": [k[1] for k in seen], "entry": [k[2] for k in seen], "n": list(seen.values())}

        return count

    counted = map_columns(sample.select("lang", "text"), start, "lang string, kind string, entry string, n long")
    counts: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))
    for row in counted.groupBy("lang", "kind", "entry").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row.kind][row.lang][row.entry] = row.n
    return LanguageModel(counts)


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` plus ``lang_pred`` and ``lang_score`` (0 to 1), from the text alone.

    A null text, or one without a letter, is ``und`` with score 0; so is every
    text if the model has learned nothing.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    source = documents.drop("lang_pred", "lang_score")

    def start():
        predictor = shared.value.predictor()

        def add(columns: dict) -> dict:
            found = [predictor(text) for text in columns["text"]]
            return columns | {"lang_pred": [x for x, _ in found], "lang_score": [x for _, x in found]}

        return add

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema)
    return map_columns(source, start, f"{kept}, lang_pred string, lang_score double")


def with_letters(documents: DataFrame) -> DataFrame:
    """The documents whose text has a letter: those that a model with any language in it names a language for."""

    def start():
        def choose(columns: dict) -> dict:
            chosen = [i for i, text in enumerate(columns["text"]) if text and any(map(str.isalpha, text))]
            return {name: [values[i] for i in chosen] for name, values in columns.items()}

        return choose

    return map_columns(documents, start, documents.schema)


def held_out(fold: int = 2, folds: int = 4):
    """True for documents of the fold kept out of training; a document without id is in no fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def language_report(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred, score.  Rows without id are predicted but not learned from."""
    model = train(documents.where(~held_out() & F.col("doc_id").isNotNull()))
    found = predict(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
