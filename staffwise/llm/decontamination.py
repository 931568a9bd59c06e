"""Benchmark decontamination: a prefix-filtered set join of benchmark shingles with whole documents.

A shingle is ten consecutive words of a benchmark item; an item of fewer words
is one shingle.  Words are ordered by how many documents hold them, rarest
first.  A document can only hold a shingle where it holds the shingle's rarest
word (the necessary prefix of an exact containment), so only those places are
joined.  Places where the shingle would reach beyond the document are dropped
by position and length; the rest is compared word for word.  For an item to
count, some window of the item's size must hold at least
``containment`` of its shingles, and one at least.  The item's shingles are
ordered by the rarity of their rarest words too: an item of ``m`` shingles of
which ``need`` must be found shares one of its ``m - need + 1`` rarest with any
document that holds it, and documents without any such word are not searched.

Documents are never shuffled.  The benchmark is taken in blocks of bounded
size, each scanned against all documents, so it may be of any size.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.batches import map_columns
from staffwise.llm.words import document_frequency, scan_words

SHINGLE_WORDS = 10
#: Characters of benchmark text in one block; its index takes some 50 times as much memory.
BLOCK_CHARS = 2_000_000


def shingles(words: list[bytes], size: int = SHINGLE_WORDS) -> list[tuple[bytes, ...]]:
    """Windows of ``size`` words; fewer words are one window, none has none."""
    return [tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open spans, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


class ShingleIndex:
    """The shingles of one block of items, by their rarest word."""

    def __init__(self, items: dict[str, list[list[bytes]]], frequency: dict[bytes, int], size: int, containment: float):
        #: rarest word -> (its place in the shingle, shingle length) -> shingle -> (item number, item's shingle number)
        self.by_word: dict[bytes, dict[tuple[int, int], dict[tuple, list[tuple[int, int]]]]] = {}
        self.names, self.n_words, self.need = [], [], []
        #: Rarest words of the shingles in the items' necessary prefixes.
        self.prefix_words: set[bytes] = set()
        rarity = lambda word: (frequency.get(word, 0), word)
        for name, texts in items.items():
            for words in texts:
                windows = shingles(words, size)
                number = len(self.names)
                self.names.append(name)
                self.n_words.append(len(words))
                self.need.append(max(1, math.ceil(containment * len(set(windows)) - 1e-9)))
                distinct = {window: min(window, key=rarity) for window in windows}
                self.prefix_words.update(sorted(distinct.values(), key=rarity)[: max(0, len(distinct) - self.need[-1] + 1)])
                for i, (window, rarest) in enumerate(distinct.items()):
                    places = self.by_word.setdefault(rarest, {})
                    places.setdefault((window.index(rarest), len(window)), {}).setdefault(window, []).append((number, i))

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans covered by found shingles, and the names of found items."""
        by_word = self.by_word
        if self.prefix_words.isdisjoint(words):
            return [], set()
        found: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for at, word in enumerate(words):
            if word in by_word:
                for (offset, length), windows in by_word[word].items():
                    begin = at - offset
                    if begin < 0 or begin + length > len(words):
                        continue
                    for number, shingle in windows.get(tuple(words[begin : begin + length]), ()):
                        found[number].append((begin, shingle, length))
        spans, names = [], set()
        for number, places in found.items():
            kept = places if self.need[number] == 1 else self._dense(number, sorted(places))
            if kept:
                names.add(self.names[number])
                spans += [(begin, begin + length) for begin, _, length in kept]
        return merge_spans(spans), names

    def _dense(self, number: int, places: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Places inside some item-sized window with enough different shingles."""
        inside, end, kept, n_kept = Counter(), 0, [], 0
        for i, (begin, shingle, length) in enumerate(places):
            while end < len(places) and places[end][0] + length <= begin + self.n_words[number]:
                inside[places[end][1]] += 1
                end += 1
            if len(inside) >= self.need[number]:
                kept += places[max(i, n_kept) : end]
                n_kept = end
            inside[shingle] -= 1
            if not inside[shingle]:
                del inside[shingle]
        return kept


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    size: int = SHINGLE_WORDS,
    containment: float = 0.0,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``documents`` plus what they share with ``benchmark`` (item_id, text).

    Added: ``shared_n_words``, ``shared_spans`` (sorted, disjoint spans of word
    numbers) and ``shared_items`` (distinct item ids as text).  Null texts have
    no words.  Repeated items count once; items without an id are left out, as
    nothing could name them.  Every row of ``documents`` is returned.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    n_blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    columns = [c for c in documents.columns if c not in ("shared_n_words", "shared_spans", "shared_items")]
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*columns).schema)
    result = documents.select(
        *columns,
        F.lit(0).cast("long").alias("shared_n_words"),
        F.expr("CAST(array() AS array<struct<start:long,end:long>>)").alias("shared_spans"),
        F.expr("CAST(array() AS array<string>)").alias("shared_items"),
    )
    for block in range(n_blocks):
        texts: dict[str, list[list[bytes]]] = defaultdict(list)
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).collect():
            texts[row.item_id].append(scan_words(row.text))
        frequency = document_frequency(documents, {w for several in texts.values() for words in several for w in words})
        index = documents.sparkSession.sparkContext.broadcast(ShingleIndex(texts, frequency, size, containment))

        def start(index=index):
            def scan(rows: dict) -> dict:
                for i, text in enumerate(rows["text"]):
                    words = scan_words(text)
                    rows["shared_n_words"][i] = len(words)
                    spans, names = index.value.search(words)
                    if names:
                        before = [(s["start"], s["end"]) for s in rows["shared_spans"][i]]
                        rows["shared_spans"][i] = [{"start": a, "end": b} for a, b in merge_spans(before + spans)]
                        rows["shared_items"][i] = sorted(names.union(rows["shared_items"][i]))
                return rows

            return scan

        result = map_columns(result, start, f"{kept}, shared_n_words long, shared_spans array<struct<start:long,end:long>>, shared_items array<string>")
    return result


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside a shared shingle), n_items, items_sha256, contaminated."""
    found = find_contamination(documents.select("doc_id", "text"), benchmark)
    n_hit = F.aggregate("shared_spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.col("shared_n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("shared_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("shared_items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
