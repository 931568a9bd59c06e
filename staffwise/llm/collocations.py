"""Phrase collocations: word sequences that occur far more often than their parts would by chance.

Phrases are counted with weighted acyclic automata.  A batch of documents
sorts its phrases and builds count transducers from them: paths spell a
language and a phrase, the last arc carries the count, and equal states are
stored once.  A transducer covers one prefix range; those of all batches are
united range by range, which adds the weights of equal paths.  To score a
phrase, it is composed with the transducer of the counts of its parts.

*Which phrases are counted.*  A phrase is as frequent as its least frequent
part at most.  So phrases are counted by length, and only where both the phrase
without its last word and the one without its first reached ``least_count``.
Batches know those from a bit set of fixed size; a wrong bit costs work, never
a phrase.

*Balance.*  Ranges are cut by hashes of the first word, and again by hashes of
the last, so a very common beginning is shared out.  Batches count their own
phrases first, so a passage in thousands of copies comes as a few rows.
"""

from __future__ import annotations

import math
import pickle
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from staffwise.llm.storage import stored
from staffwise.llm.suffixes import PrefixHash

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
UNKNOWN_LANGUAGE = "und"
#: Bytes of text counted at once.
BATCH_BYTES = 4_000_000
#: Arcs of one range that are united at once.
UNION_ARCS = 3_000_000
#: Characters of the corpus for each prefix range.
RANGE_CHARS = 24_000_000
#: Phrases scored together.
SCORED_PHRASES = 50_000
#: Size of the bit set of frequent phrases, in bits.
FILTER_BITS = 1 << 27

#: 0: part of a word, 1: between words, 2: between pieces that no phrase crosses.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_MIX = np.uint64(0x9FB21C651E98DF25)
_BREAK = re.compile(rb"[.,;:!?\n-\r]")


def _small(values: np.ndarray) -> np.ndarray:
    """``values`` (not negative) in the narrowest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


class Labels:
    """The words on the arcs of a transducer, by number."""

    def __init__(self, text: np.ndarray, ends: np.ndarray):
        self.text, self.ends = text, ends

    @classmethod
    def cut(cls, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Labels:
        """The parts of ``data`` from ``starts`` to ``ends``."""
        sizes = ends - starts
        own = np.cumsum(sizes)
        return cls(data[np.repeat(starts - (own - sizes), sizes) + np.arange(int(sizes.sum()))], own)

    @classmethod
    def of(cls, words: list[bytes]) -> Labels:
        return cls(np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words], dtype=np.int64))

    def array(self) -> pa.Array:
        offsets = np.r_[0, self.ends].astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(self.ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(self.text))])

    def take(self, chosen: np.ndarray) -> Labels:
        return Labels.cut(self.text, np.r_[0, self.ends][chosen].astype(np.int64), self.ends[chosen].astype(np.int64))


class CountTransducer:
    """Maps paths of equal length to counts.

    ``levels`` has for each step of a path: where the arcs of each state begin,
    the arcs' labels (ascending within a state), and where they lead: to a
    state of the next level, at the last level to the path's count.
    """

    def __init__(self, labels: Labels, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.labels, self.levels = labels, levels

    @classmethod
    def build(cls, paths: np.ndarray, counts: np.ndarray, labels: Labels) -> CountTransducer:
        """From the label numbers of sorted, distinct paths (one a row).

        A state is complete once the sorted paths leave its prefix.  It is then
        looked up among the states that exist, and kept only if it is new.
        """
        levels, target, rows = [], counts.astype(np.int64), paths
        for depth in range(paths.shape[1] - 1, -1, -1):
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:, :depth] != rows[:-1, :depth]).any(axis=1)
            begins = np.flatnonzero(new)
            arcs = np.column_stack([rows[:, depth], target]).astype(np.int64)
            register: dict[bytes, int] = {}
            state = np.zeros(len(begins), np.int64)
            kept = np.zeros(len(begins), bool)
            for i, (a, b) in enumerate(zip(begins.tolist(), [*begins[1:].tolist(), len(rows)])):
                known = len(register)
                state[i] = register.setdefault(arcs[a:b].tobytes(), known)
                kept[i] = state[i] == known
            sizes = np.diff(np.r_[begins, len(rows)])
            arcs = arcs[np.repeat(kept, sizes)]
            levels.append((np.r_[0, np.cumsum(sizes[kept])], arcs[:, 0], arcs[:, 1]))
            target, rows = state, rows[begins]
        return cls(labels, levels[::-1])

    @classmethod
    def of(cls, counts: dict[tuple[int, ...], int], number: dict[str, int]) -> CountTransducer:
        """From counts by path, with the labels' numbers."""
        paths = sorted(counts)
        return cls.build(np.array(paths, np.int64), np.array([counts[p] for p in paths]), Labels.of([w.encode("utf-8", "surrogatepass") for w in number]))

    def to_bytes(self) -> bytes:
        return pickle.dumps((self.labels.text, _small(self.labels.ends), [tuple(map(_small, level)) for level in self.levels]), protocol=5)

    @classmethod
    def from_bytes(cls, content: bytes) -> CountTransducer:
        text, ends, levels = pickle.loads(content)
        return cls(Labels(text, ends), levels)

    @property
    def size(self) -> int:
        return sum(len(labels) for _, labels, _ in self.levels)

    @staticmethod
    def union(parts: list[CountTransducer]) -> CountTransducer:
        """One transducer with the paths of all ``parts`` (equally long), their counts added up."""
        words = pa.chunked_array([part.labels.array() for part in parts]).combine_chunks().dictionary_encode()
        words = words.combine_chunks() if isinstance(words, pa.ChunkedArray) else words
        number = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        first_label = np.cumsum([0, *(len(part.labels.ends) for part in parts)])
        # Members: which state of which part stands at which state of the union.
        state = np.zeros(len(parts), np.int64)
        own = [np.zeros(1, np.int64)] * len(parts)
        steps: list[tuple[np.ndarray, np.ndarray]] = []
        depth_of_paths = len(parts[0].levels)
        for depth in range(depth_of_paths):
            keys, targets, at = [], [], 0
            for i, part in enumerate(parts):
                begins, labels, target = part.levels[depth]
                begins = begins.astype(np.int64)
                count = begins[own[i] + 1] - begins[own[i]]
                arc = np.repeat(begins[own[i]] - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
                keys.append(np.repeat(state[at : at + len(own[i])], count) << 32 | number[first_label[i] + labels[arc].astype(np.int64)])
                targets.append(target[arc].astype(np.int64))
                at += len(own[i])
            arcs, which = np.unique(np.concatenate(keys), return_inverse=True)
            steps.append((arcs >> 32, arcs & 0xFFFFFFFF))
            state, own = which.ravel(), targets
        counts = np.zeros(len(arcs), np.int64)
        np.add.at(counts, state, np.concatenate(own))
        # Read the paths backwards, from each last arc through the arcs that lead to it.
        columns, arc = [], np.arange(len(arcs))
        for parents, labels in reversed(steps):
            columns.append(labels[arc])
            arc = parents[arc]
        dictionary = words.dictionary
        offsets = np.frombuffer(dictionary.buffers()[1], np.int64)[dictionary.offset : dictionary.offset + len(dictionary) + 1]
        text = np.frombuffer(dictionary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        return CountTransducer.build(np.column_stack(columns[::-1]), counts, Labels(text, offsets[1:] - offsets[0]))

    def paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Label numbers of all paths, and their counts."""
        state, columns = np.zeros(1, np.int64), []
        for begins, labels, target in self.levels:
            begins = begins.astype(np.int64)
            count = begins[state + 1] - begins[state]
            arc = np.repeat(begins[state] - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
            columns = [np.repeat(c, count) for c in columns] + [labels[arc].astype(np.int64)]
            state = target[arc].astype(np.int64)
        return np.column_stack(columns), state

    def compose(self, paths: np.ndarray) -> np.ndarray:
        """Counts of ``paths`` (label numbers, one path a row); 0 for paths that are not here."""
        state, found = np.zeros(len(paths), np.int64), np.ones(len(paths), bool)
        for (begins, labels, target), wanted in zip(self.levels, paths.T):
            keys = np.repeat(np.arange(len(begins) - 1), np.diff(begins.astype(np.int64))) << 32 | labels.astype(np.int64)
            key = state << 32 | wanted
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            found &= keys[at] == key
            state = np.where(found, target[at].astype(np.int64), 0)
        return np.where(found, state, 0)


def _fold(key: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a phrase that goes on with ``word``, from the hash of the phrase."""
    key = (key ^ (key >> np.uint64(29))) * _MIX + word
    return key ^ (key >> np.uint64(32))


class PhraseBatch:
    """The words of some documents, and the phrases among them."""

    def __init__(self, texts: list[bytes], languages: list[bytes]):
        data = np.frombuffer(b"\n".join([*texts, *languages]), np.uint8)
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        kind = _KIND[data[: begins[-1]]]
        edges = np.flatnonzero(np.diff((kind == 0).view(np.int8), prepend=0, append=0))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.searchsorted(np.flatnonzero(kind == 2), self.starts)
        hashes = PrefixHash(data)
        self.word = hashes.of(self.starts, self.ends)
        sizes = np.array([len(x) for x in languages])
        language_ends = begins[-1] + np.cumsum(sizes + 1) - 1
        names = hashes.of(language_ends - sizes, language_ends)
        self.document = np.searchsorted(begins, self.starts, side="right") - 1
        self.language = names[self.document]
        self.data, self.language_places = data, (language_ends - sizes, language_ends)

    def places(self, length: int, frequent: np.ndarray | None) -> np.ndarray:
        """First words of the phrases of ``length`` words whose two longest parts are in the bit set ``frequent``."""
        n = len(self.word) - length + 1
        if frequent is None or n <= 0:
            return np.arange(max(0, n))
        key = self.language[: n + 1]
        for i in range(length - 1):
            key = _fold(key, self.word[i : n + 1 + i])
        bit = key & np.uint64(FILTER_BITS - 1)
        known = (frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & np.uint8(1)).view(bool)
        return np.flatnonzero(known[:-1] & known[1:] & (self.piece[:n] == self.piece[length - 1 :]))


def _transducers(batch: PhraseBatch, length: int, frequent: np.ndarray | None, ranges: int):
    """The count transducer of each prefix range of a batch: (range, transducer)."""
    at = batch.places(length, frequent)
    if not len(at):
        return
    columns = [batch.language[at], *(batch.word[at + i] for i in range(length))]
    # Number the words by hash, the languages as words beside them, and phrases from left to right.
    used, first, number = np.unique(np.concatenate(columns), return_index=True, return_inverse=True)
    number = number.ravel().reshape(length + 1, len(at))
    phrase = number[0]
    for column in number[1:-1]:
        phrase = np.unique(phrase << 32 | column, return_inverse=True)[1].ravel()
    _, place, counts = np.unique(phrase << 32 | number[-1], return_index=True, return_counts=True)
    paths = number[:, place].T
    low = np.uint64(0xFFFFFFFF)
    share = np.uint64(ranges)
    of = (((used >> np.uint64(32)) * share) >> np.uint64(32), ((used & low) * share) >> np.uint64(32))
    cell = (of[0][paths[:, 1]] * share + of[1][paths[:, -1]]).astype(np.int64)
    # Where each number's text is: a language's name, or a word at its place in the batch.
    column, row = np.divmod(first, len(at))
    word = at[row] + np.maximum(column - 1, 0)
    names = batch.document[at[row]]
    starts = np.where(column == 0, batch.language_places[0][names], batch.starts[word])
    ends = np.where(column == 0, batch.language_places[1][names], batch.ends[word])
    order = np.argsort(cell, kind="stable")
    bounds = np.flatnonzero(np.r_[True, np.diff(cell[order]) != 0, True])
    for a, b in zip(bounds[:-1], bounds[1:]):
        chosen = order[a:b]
        own, renumbered = np.unique(paths[chosen], return_inverse=True)
        labels = Labels.cut(batch.data, starts[own], ends[own])
        yield int(cell[chosen[0]]), CountTransducer.build(renumbered.reshape(-1, length + 1), counts[chosen], labels)


def _batches(batches):
    """Documents in batches of about ``BATCH_BYTES``; longer texts are cut between pieces."""
    texts, languages, size = [], [], 0
    for batch in batches:
        for text, language in zip(batch.column("text"), batch.column("lang")):
            data, at = (text.as_py() or "").encode("utf-8", "surrogatepass").lower(), 0
            name = language.as_py().encode("utf-8", "surrogatepass") if language.is_valid else UNKNOWN_LANGUAGE.encode()
            while at < len(data):
                cut = _BREAK.search(data, at + BATCH_BYTES)
                end = cut.end() if cut else len(data)
                texts.append(data[at:end])
                languages.append(name)
                size, at = size + end - at, end
                if size >= BATCH_BYTES:
                    yield PhraseBatch(texts, languages)
                    texts, languages, size = [], [], 0
    if texts:
        yield PhraseBatch(texts, languages)


def _frequent(united: CountTransducer, least_count: int) -> pa.RecordBatch:
    """Phrases of ``least_count`` or more, with their hashes; of single words also each language's total, as the empty phrase."""
    paths, counts = united.paths()
    text = united.labels
    word = PrefixHash(text.text).of(np.r_[0, text.ends[:-1]].astype(np.int64), text.ends.astype(np.int64))
    rows = np.flatnonzero(counts >= least_count)
    key = word[paths[rows, 0]]
    for column in paths[rows, 1:].T:
        key = _fold(key, word[column])
    used, renumbered = np.unique(paths[rows], return_inverse=True)
    words = [bytes(w).decode("utf-8", "surrogatepass") for w in text.take(used).array().to_pylist()]
    spelled = [[words[i] for i in path] for path in renumbered.reshape(-1, paths.shape[1]).tolist()]
    found = {"lang": [p[0] for p in spelled], "phrase": [" ".join(p[1:]) for p in spelled], "n": counts[rows].tolist(), "key": key.view(np.int64).tolist()}
    if paths.shape[1] == 2:
        languages, which = np.unique(paths[:, 0], return_inverse=True)
        totals = np.zeros(len(languages), np.int64)
        np.add.at(totals, which.ravel(), counts)
        found["lang"] += [bytes(w).decode("utf-8", "surrogatepass") for w in text.take(languages).array().to_pylist()]
        found["phrase"] += [""] * len(languages)
        found["n"] += totals.tolist()
        found["key"] += [None] * len(languages)
    return pa.RecordBatch.from_pydict(found, schema=pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64()), ("key", pa.int64())]))


def _count_phrases(documents: DataFrame, length: int, frequent, ranges: int, least_count: int) -> DataFrame:
    """lang, phrase, n, key of all phrases of ``length`` words with ``least_count`` or more places."""

    def shard(batches):
        for batch in _batches(batches):
            found = list(_transducers(batch, length, None if frequent is None else frequent.value, ranges))
            yield pa.RecordBatch.from_pydict({"range": pa.array([r for r, _ in found], pa.int32()), "counts": pa.array([t.to_bytes() for _, t in found], pa.binary())})

    def unite(batches):
        parts: list[CountTransducer] = []
        current, size = None, 0
        for batch in batches:
            for number, content in zip(batch.column("range").to_pylist(), batch.column("counts")):
                if number != current and parts:
                    yield _frequent(CountTransducer.union(parts), least_count)
                    parts, size = [], 0
                part, current = CountTransducer.from_bytes(content.as_py()), number
                parts.append(part)
                size += part.size
                if size > UNION_ARCS and len(parts) > 1:
                    parts = [CountTransducer.union(parts)]
                    size = 0  # what is united may stay above the limit; the next union waits for as many new arcs
        if parts:
            yield _frequent(CountTransducer.union(parts), least_count)

    shards = documents.select("lang", "text").mapInArrow(shard, "range int, counts binary")
    together = shards.repartition("range").sortWithinPartitions("range")
    return together.mapInArrow(unite, "lang string, phrase string, n long, key long")


def _bit_set(counts: DataFrame) -> np.ndarray:
    """Which hashes occur among the phrases of ``counts``: ``FILTER_BITS`` bits, whatever the number of phrases."""
    place = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    blocks = counts.where("key IS NOT NULL").groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in blocks.toLocalIterator():
        own = np.frombuffer(bytes(row.bits), np.uint8)
        bits[(row.block - 1) * len(own) : row.block * len(own)] = own
    return bits


def count_phrases(documents: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT) -> DataFrame:
    """lang, phrase, n, length of all phrases of 1 to ``longest`` words that occur ``least_count`` times in a language.

    Length 0 is the empty phrase, whose n is the number of words.  The texts
    are read once for each length.
    """
    spark = documents.sparkSession
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = max(4, math.isqrt(chars // RANGE_CHARS))
    first = stored(_count_phrases(documents, 1, None, ranges, least_count), "phrase-counts")
    words = first.where("phrase <> ''")
    found = first.where("phrase = ''").groupBy("lang").agg(F.sum("n").alias("n")).select("lang", F.lit("").alias("phrase"), "n", F.lit(0).alias("length"))
    found = found.unionByName(words.select("lang", "phrase", "n", F.lit(1).alias("length")))
    for length in range(2, longest + 1):
        shared = spark.sparkContext.broadcast(_bit_set(words))
        words = stored(_count_phrases(documents, length, shared, ranges, least_count), "phrase-counts")
        found = found.unionByName(words.select("lang", "phrase", "n", F.lit(length).alias("length")))
    return found


def _with_parts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Phrases of two words or more in groups of about ``SCORED_PHRASES``, and before each group the counts of all parts of its phrases."""
    groups = max(1, phrases.count() // SCORED_PHRASES)
    own = phrases.select(F.pmod(F.xxhash64("lang", "phrase"), F.lit(groups)).alias("group"), "lang", "phrase", "n", "length")
    words, length = F.split("phrase", " "), F.col("length")
    heads = F.transform(F.sequence(F.lit(1), length - 1), lambda k: F.array_join(F.slice(words, F.lit(1), k), " "))
    tails = F.transform(F.sequence(F.lit(1), length - 1), lambda k: F.array_join(F.slice(words, k + 1, length - k), " "))
    parts = own.select("group", "lang", F.explode(F.array_append(F.array_union(heads, tails), "")).alias("phrase")).distinct()
    known = parts.join(counts, ["lang", "phrase"]).select("group", "lang", "phrase", "n", "length", F.lit(False).alias("scored"))
    return known.unionByName(own.withColumn("scored", F.lit(True)))


def _scores(lang: str, words: list[str], n: int, count) -> tuple:
    """n, the score of the worst cut with its two counts, and the one-word-shorter phrases that occur nowhere else."""
    total = count(lang, [])
    cuts = [(count(lang, words[:k]), count(lang, words[k:])) for k in range(1, len(words))]
    score, k = min((1000 * n * total // (left * right), k) for k, (left, right) in enumerate(cuts))
    inside = [" ".join(part) for part, own in ((words[:-1], cuts[-1][0]), (words[1:], cuts[0][1])) if len(part) > 1 and own == n]
    return (*cuts[k], total, score, inside)


def score_phrases(counts: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r, n, score, inside of all phrases of two words or more in ``counts`` (from ``count_phrases``).

    a: places of the phrase; l, r: of the two parts at its worst cut; n: words
    of the language; score: ``1000 a n / (l r)``, rounded down.  inside: phrases
    one word shorter that occur only within this one.
    """
    rows = _with_parts(counts.where("length > 1"), counts)
    fields = pa.schema([("lang", pa.string()), ("phrase", pa.string()), *((c, pa.int64()) for c in ("a", "l", "r", "n", "score")), ("inside", pa.list_(pa.string()))])

    def score(columns: dict, parts: dict[int, CountTransducer], number: dict[str, int]) -> pa.RecordBatch:
        found: dict[str, list] = {name: [] for name in fields.names}
        spelled = [[lang, *phrase.split(" ")] for lang, phrase in zip(columns["lang"], columns["phrase"])]
        wanted: dict[int, dict[tuple, int]] = {}
        for lang, *words in spelled:
            for k in range(len(words)):
                for part in (words[:k], words[k:] if k else []):
                    path = tuple(number[w] for w in (lang, *part))
                    wanted.setdefault(len(part), {})[path] = 0
        for length, paths in wanted.items():  # all parts of one length are composed with the counts at once
            wanted[length] = dict(zip(paths, parts[length].compose(np.array(list(paths), np.int64)).tolist()))

        def count(lang: str, part: list[str]) -> int:
            return wanted[len(part)][tuple(number[w] for w in (lang, *part))]

        for (lang, *words), phrase, n in zip(spelled, columns["phrase"], columns["n"]):
            for name, value in zip(found, (lang, phrase, n, *_scores(lang, words, n, count))):
                found[name].append(value)
        return pa.RecordBatch.from_pydict(found, schema=fields)

    def run(batches):
        current, number, entries, parts = None, {}, {}, {}
        for batch in batches:
            rows = batch.to_pydict()
            keys = list(zip(rows["group"], rows["scored"]))
            begins = [i for i, key in enumerate(keys) if not i or key != keys[i - 1]]
            for a, b in zip(begins, [*begins[1:], len(keys)]):
                columns = {name: values[a:b] for name, values in rows.items()}
                group, scored = keys[a]
                if group != current:
                    current, number, entries, parts = group, {}, {}, {}
                if scored:
                    if entries:
                        parts, entries = {length: CountTransducer.of(found, number) for length, found in entries.items()}, {}
                    yield score(columns, parts, number)
                    continue
                for lang, phrase, n, length in zip(*(columns[c] for c in ("lang", "phrase", "n", "length"))):
                    path = tuple(number.setdefault(w, len(number)) for w in (lang, *(phrase.split(" ") if length else ())))
                    entries.setdefault(length, {})[path] = n

    return rows.repartition("group").sortWithinPartitions("group", "scored").mapInArrow(run, from_arrow_schema(fields))


def collocations(documents: DataFrame, top: int = TOP, longest: int = LONGEST, least_count: int = LEAST_COUNT) -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n, score (see ``score_phrases``).

    Words are what stands between blanks and tabs, with A-Z in lower case; no
    phrase crosses ``. , ; : ! ?`` or a line break.  A phrase that occurs only
    within a longer one is left out.  Ties go to the more frequent phrase, then
    by UTF-8.  A null text has no words; a null language is ``und``.
    """
    scored = stored(score_phrases(stored(count_phrases(documents, longest, least_count), "phrase-counts")), "phrase-scores")
    inside = scored.select("lang", F.explode("inside").alias("phrase")).distinct()
    kept = scored.join(inside, ["lang", "phrase"], "left_anti")
    # A language's best are the best of its parts' best, so no task sorts a whole language.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*best)
    few = kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
