"""Quality rules: a threshold table compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5

#: Very common words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it as with was on be by are this "
    "der die das und ist von zu den mit ein eine im auf "
    "le la les de des et un une en que est pour dans du "
    "el los las y del se por con una su para es no"
).split()


@dataclass(frozen=True)
class Rule:
    """A document fails if ``measure`` is outside ``least`` to ``most``; short documents are exempt from ratios."""

    name: str
    measure: str
    least: float = float("-inf")
    most: float = float("inf")
    from_words: int = 0


RULES = (
    Rule("too_short", "n_words", least=10),
    Rule("repeated_passages", "repeat_share", most=0.2),
    Rule("odd_word_length", "mean_word_chars", least=2, most=15),
    Rule("symbols", "symbols_per_word", most=0.2),
    Rule("repeated_lines", "dup_line_share", most=0.3),
    Rule("no_stop_words", "stop_word_share", least=0.02, from_words=50),
)
#: Rules that define a document as failed whatever else the table holds.
BASE_RULES = ("too_short", "repeated_passages")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def _repeat_words(words: Column) -> Column:
    """Words inside windows of WINDOW words that occur twice or more; windows are compared by 64-bit hash."""

    def covered(hashes: Column) -> Column:
        paired = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(pairs: Column) -> Column:
            equal = lambda p, at: F.coalesce(F.get(pairs, at)["h"] == p["h"], F.lit(False))
            twice = F.filter(pairs, lambda p, i: equal(p, i - 1) | equal(p, i + 1))
            return F.array_sort(F.transform(twice, lambda p: p["i"]))

        count = lambda places: F.aggregate(
            places,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda s, i: F.struct((s["n"] + i + WINDOW - F.greatest(s["end"], i)).alias("n"), (i + WINDOW).alias("end")),
            lambda s: s["n"],
        )
        return count(let(paired, repeated))

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))
        return F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))

    unique = lambda hashes: F.size(F.array_distinct(hashes)) == F.size(hashes)
    hashed = let(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return let(hashed, lambda h: F.when(unique(h), F.lit(0)).otherwise(covered(h)))


def _counts(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words and n_stop_words."""

    def of_words(words: Column) -> list[Column]:
        return [
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            _repeat_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        ]

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))
    return let(
        F.array_remove(F.split(text, SPACE), ""),
        lambda words: F.struct(*of_words(words), symbols.alias("n_symbols"), of_lines.alias("lines")),
    )


def compile_rules(rules: tuple[Rule, ...], counts: Column) -> Column:
    """Names of the rules that a document fails."""
    per_word = lambda name: counts[name] / F.greatest(counts["n_words"], F.lit(1))
    measures = {
        "n_words": counts["n_words"],
        "mean_word_chars": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "repeat_share": per_word("n_repeat_words"),
        "stop_word_share": per_word("n_stop_words"),
        "dup_line_share": counts["lines"]["dup"] / F.greatest(counts["lines"]["n"], F.lit(1)),
    }
    failed = [
        F.when((counts["n_words"] >= r.from_words) & ~measures[r.measure].between(r.least, r.most), F.lit(r.name)) for r in rules
    ]
    return F.array_compact(F.array(*failed))


def quality_report(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document: doc_id, the counts, base_failed, kept and failed_rules.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words are counted over
    the whole text; a null text has none.
    """
    measured = documents.select("doc_id", _counts(F.coalesce("text", F.lit(""))).alias("c"))
    counts = F.col("c")
    judged = measured.withColumn("failed_rules", compile_rules(rules, counts))
    # In whole numbers, so that a share of exactly a fifth is on the right side.
    base_failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"].cast("long") > 20 * counts["n_words"].cast("long"))
    return judged.select(
        "doc_id",
        *[counts[c].cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols")],
        counts["lines"]["dup"].cast("long").alias("n_dup_lines"),
        counts["n_repeat_words"].cast("long").alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & (F.size("failed_rules") == 0)).alias("kept"),
        "failed_rules",
    )
