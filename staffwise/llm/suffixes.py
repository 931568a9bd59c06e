"""Remove long passages that occur elsewhere, found by sorting suffixes.

A byte is removed if some string of ``length`` bytes (400) that covers it also
starts at another place, in the same document or another.  Each start of such a
string is a suffix, cut at ``length`` bytes; equal neighbours in suffix order
are the repeats.

*Which suffixes are sorted.*  Sorting every suffix of the corpus would move
hundreds of times its size.  So each window of ``length`` bytes is filed under
its anchor: the place with the least hash among its first ``ANCHOR_STARTS``
starts.  Equal windows have equal text at the anchor, so a window whose anchor
text occurs nowhere else is settled.  Consecutive windows with one anchor form
a block; if the whole block occurs again, all its windows do.  What is left are
the blocks around the edges of repeated passages, and one copy of each block
that they may match.

*How they are sorted* (deep-shallow): a multikey sort by eight bytes at a time
orders suffixes down to a shallow depth.  Groups that still agree there have
long common prefixes; each is ordered by blind tries, which compare a suffix
with one path only and branch on the first byte that differs.

Anchor texts with very many different surroundings are not gathered.  There,
ranges of windows are settled together by counting hashes of the text they
share, and narrowed down to where repeats end; no single key can slow that.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.batches import map_columns, with_row_key
from staffwise.llm.decontamination import merge_spans
from staffwise.llm.storage import stored

LENGTH = 400
#: Starts of a window among which its anchor is chosen.
ANCHOR_STARTS = 256
#: Bytes hashed to choose anchors.
GRAM = 16
#: Depth of the multikey sort.
SHALLOW = 32
#: Blocks with one anchor text that are sorted together; among more, repeats are narrowed down by distance to the anchor.
GROUP_BLOCKS = 2000
#: Parts that an undecided range of distances is cut into; ``ANCHOR_STARTS`` is a power of it.
NARROWING = 4
#: Bytes of text sorted at once.
SORTED_BYTES = 3_000_000

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


class PrefixHash:
    """Polynomial hashes of any part of a text, from running sums."""

    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        self.power, self.inverse = self._tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.power[:-1], out=self.sums[1:])

    @classmethod
    def _tables(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls._powers) < n:
            steps = np.full(max(n, 1 << 17), _BASE, np.uint64)
            steps[0] = 1
            cls._powers = np.cumprod(steps)
            steps[1:] = pow(_BASE, -1, 1 << 64)
            cls._inverse = np.cumprod(steps)
        return cls._powers[:n], cls._inverse[:n]

    def of(self, start, end) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.inverse[start]
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(32))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, width)
    forward = np.minimum.accumulate(padded, axis=1).ravel()
    backward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def find_blocks(data: np.ndarray, length: int = LENGTH, starts: int = ANCHOR_STARTS) -> dict[str, np.ndarray]:
    """Blocks of windows with one anchor.

    first, last: starts of the block's windows; anchor: the hash of the text
    that all of them share; whole: the hash of all bytes they cover.
    """
    n = len(data) - length + 1
    hashes = PrefixHash(data)
    places = np.arange(n + starts - 1)
    keys = (hashes.of(places, places + GRAM) & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    at = (sliding_least(keys, starts) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    last = np.r_[first[1:], n] - 1
    anchor = at[first]
    return {
        "first": first,
        "last": last,
        "anchor": hashes.of(anchor, anchor + length - starts + 1).view(np.int64),
        # The anchor's place is part of it: equal blocks then hold equal windows under equal anchors.
        "whole": (hashes.of(first, last + length) + (anchor - first).astype(np.uint64)).view(np.int64),
    }


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int = LENGTH, shallow: int = SHALLOW) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes of ``data`` by their first ``depth`` bytes.

    Every suffix must have ``depth`` bytes.  Returns the starts in order, and
    for each whether its first ``depth`` bytes equal those of the one before.
    """
    suffixes, same = starts.copy(), np.zeros(len(starts), bool)
    words = np.ndarray((max(0, len(data) - 7),), ">u8", data, strides=(1,))
    open_places, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)

    def refine(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort open groups by ``key``; returns the keys in order and the new groups."""
        order = np.lexsort((key, group))
        suffixes[open_places] = suffixes[open_places][order]
        key, own = key[order], group[order]
        return key, np.cumsum(np.r_[True, (own[1:] != own[:-1]) | (key[1:] != key[:-1])][: len(key)]) - 1

    for at in range(0, min(shallow, depth - 7), 8):
        if not len(open_places):
            return suffixes, same
        _, found = refine(words[suffixes[open_places] + at].astype(np.uint64))
        several = np.bincount(found)[found] > 1
        open_places, group = open_places[several], found[several]

    hashes = PrefixHash(data)
    while len(open_places):
        # One blind trie for each group: all members are compared with its first, whose path they leave
        # at some depth to one side.  Members that leave together stay a group.
        own = suffixes[open_places]
        begins = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        path = np.repeat(own[begins], np.diff(np.r_[begins, len(own)]))
        low, high = np.zeros(len(own), np.int64), np.full(len(own), depth)
        while (wide := low < high).any():
            middle = (low + high + 1) // 2
            equal = hashes.of(own, own + middle) == hashes.of(path, path + middle)
            low, high = np.where(wide & equal, middle, low), np.where(wide & ~equal, middle - 1, high)
        inside = np.minimum(low, depth - 1)
        byte, other = data[own + inside].astype(np.int64), data[path + inside]
        side = np.where(low == depth, depth, np.where(byte < other, low, 2 * depth - low))
        key, found = refine(side * 256 + np.where(low == depth, 0, byte))
        equal = key == depth * 256
        same[open_places[1:]] |= equal[1:] & (found[1:] == found[:-1])
        several = (np.bincount(found)[found] > 1) & ~equal
        open_places, group = open_places[several], found[several]
    return suffixes, same


def repeated_starts(data: np.ndarray, starts: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Those of ``starts`` whose first ``depth`` bytes also start at another one of them."""
    suffixes, same = sort_suffixes(data, starts, depth)
    return suffixes[same | np.r_[same[1:], False][: len(same)]]


def _all_blocks(texts: DataFrame) -> DataFrame:
    """Blocks of every text; a block repeated within its text comes once, with its number, and its spans as rows without anchor."""

    def start():
        def find(columns: dict) -> dict:
            out: dict[str, list] = {name: [] for name in ("row_id", "row_hash", "anchor", "whole", "n", "first", "last")}

            def add(row: int, anchor, whole, n, first, last):
                for name, values in zip(out, ([columns["row_id"][row]] * len(first), [columns["row_hash"][row]] * len(first), anchor, whole, n, first, last)):
                    out[name] += values

            for row, text in enumerate(columns["text"]):
                data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
                if len(data) < LENGTH:
                    continue
                blocks = find_blocks(data)
                pairs = np.column_stack([blocks["anchor"], blocks["whole"]])
                _, once, which, n = np.unique(pairs, axis=0, return_index=True, return_inverse=True, return_counts=True)
                if (n > 1).any():
                    several = n[which.ravel()] > 1
                    spans = merge_spans(list(zip(blocks["first"][several].tolist(), (blocks["last"][several] + LENGTH).tolist())))
                    nothing = [None] * len(spans)
                    add(row, nothing, nothing, nothing, [a for a, _ in spans], [b - LENGTH for _, b in spans])
                add(row, *[blocks[k][once].tolist() for k in ("anchor", "whole")], n.tolist(), *[blocks[k][once].tolist() for k in ("first", "last")])
            return out

        return find

    return map_columns(texts, start, "row_id long, row_hash long, anchor long, whole long, n long, first long, last long")


def _with_text(blocks: DataFrame, texts: DataFrame) -> DataFrame:
    """``blocks`` with the bytes that their windows cover."""
    by_row = blocks.groupBy("row_id", "row_hash").agg(F.collect_list(F.struct("anchor", "hot", "first", "last")).alias("blocks"))

    def start():
        def cut(columns: dict) -> dict:
            out: dict[str, list] = {name: [] for name in ("row_id", "row_hash", "anchor", "hot", "first", "last", "covered")}
            for row_id, row_hash, text, several in zip(*(columns[c] for c in ("row_id", "row_hash", "text", "blocks"))):
                data = text.encode("utf-8", "surrogatepass")
                for block in several:
                    values = (row_id, row_hash, *block.values(), data[block["first"] : block["last"] + LENGTH])
                    for name, value in zip(out, values):
                        out[name].append(value)
            return out

        return cut

    return map_columns(texts.join(by_row, ["row_id", "row_hash"]), start, "row_id long, row_hash long, anchor long, hot boolean, first long, last long, covered binary")


SPANS = "row_id long, row_hash long, first long, last long"


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    breaks = np.flatnonzero(np.diff(values) != 1)
    return values[np.r_[0, breaks + 1]], values[np.r_[breaks, len(values) - 1]]


def _sorted_repeats(blocks: DataFrame) -> DataFrame:
    """Runs of repeated windows (first to last start), by sorting the suffixes of all blocks with one anchor text together."""

    def search(table: pa.Table) -> pa.RecordBatch:
        covered = table.column("covered").to_pylist()
        data = np.frombuffer(b"".join(covered), np.uint8)
        sizes = np.array([len(c) for c in covered])
        begins = np.cumsum(sizes) - sizes
        counts = sizes - LENGTH + 1
        starts = np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        repeated = np.sort(repeated_starts(data, starts))
        if not len(repeated):
            return pa.RecordBatch.from_pydict({c: pa.array([], pa.int64()) for c in ("row_id", "row_hash", "first", "last")})
        low, high = _runs(repeated)  # blocks are longer than their windows' starts, so no run goes from one to the next
        block = np.searchsorted(begins, low, side="right") - 1
        own = {c: table.column(c).to_numpy()[block] for c in ("row_id", "row_hash", "first")}
        return pa.RecordBatch.from_pydict({"row_id": own["row_id"], "row_hash": own["row_hash"], "first": own["first"] + low - begins[block], "last": own["first"] + high - begins[block]})

    def run(batches):
        rest: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP_BLOCKS):
                part = batch.slice(at, GROUP_BLOCKS)
                rest.append(part)
                size += part.nbytes
                if size < SORTED_BYTES:
                    continue
                table = pa.Table.from_batches(rest)
                anchors = table.column("anchor").to_numpy()
                last = int(np.argmax(anchors == anchors[-1]))  # the next rows may go on with this anchor
                if last:
                    yield search(table.slice(0, last))
                    rest = table.slice(last).combine_chunks().to_batches()
                    size = sum(b.nbytes for b in rest)
        if rest:
            yield search(pa.Table.from_batches(rest))

    return blocks.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, SPANS)


def _with_anchor(blocks: DataFrame) -> DataFrame:
    """row_id, row_hash, first, covered, least, most: the distances from the starts of each block's windows to their anchor."""

    def start():
        def find(columns: dict) -> dict:
            most = []
            for covered in columns["covered"]:
                places = np.arange(ANCHOR_STARTS)
                most.append(int(np.argmin(PrefixHash(np.frombuffer(covered, np.uint8)).of(places, places + GRAM) >> np.uint64(32))))
            return {c: columns[c] for c in ("row_id", "row_hash", "first", "covered")} | {
                "least": [m - len(c) + LENGTH for m, c in zip(most, columns["covered"])], "most": most
            }

        return find

    return map_columns(blocks.select("row_id", "row_hash", "first", "covered"), start, "row_id long, row_hash long, first long, covered binary, least int, most int")


def _narrowed_repeats(blocks: DataFrame) -> DataFrame:
    """Repeated windows among blocks whose anchor text is too common to gather, by narrowing down where repeats end.

    Equal windows have their anchor at the same distance.  So windows are taken
    by ranges of that distance.  If the text that all windows of a range share
    occurs once, none of them is repeated; if all the text they cover occurs
    again, all are.  Only ranges between the two are cut into ``NARROWING``
    parts, so a block leaves a few rows, however many windows it has.  Of ranges
    that are settled as repeated, one of each text stays as long as undecided
    ones may match a part of it.
    """
    open_ranges = stored(_with_anchor(blocks).withColumns({"low": F.lit(0), "settled": F.lit(False)}), "open-ranges")
    found, size = None, ANCHOR_STARTS
    while size and not open_ranges.isEmpty():
        high = F.col("low") + size - 1
        text = lambda begin, end: F.md5(F.substring("covered", begin + 1, end - begin))
        shared = text(F.col("most") - F.col("low"), F.col("most") - high + LENGTH)
        whole = F.when((F.col("least") <= F.col("low")) & (high <= F.col("most")), text(F.col("most") - high, F.col("most") - F.col("low") + LENGTH))
        keyed = stored(open_ranges.withColumns({"shared": shared, "whole": whole}), "open-ranges")
        repeated = stored(keyed.where("whole IS NOT NULL").groupBy("low", "whole").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-texts")
        again = keyed.join(repeated, ["low", "whole"], "left_semi")
        spans = again.where("NOT settled").select(
            "row_id", "row_hash", (F.col("first") + F.col("most") - high).alias("first"), (F.col("first") + F.col("most") - F.col("low")).alias("last")
        )
        found = spans if found is None else found.unionByName(spans)
        single = keyed.join(repeated, ["low", "whole"], "left_anti")
        left = stored(single.unionByName(again.withColumn("settled", F.lit(True)).dropDuplicates(["low", "whole"])), "open-ranges")
        matched = left.groupBy("low", "shared").agg(F.count("*").alias("n"), F.count_if(~F.col("settled")).alias("undecided")).where("n > 1 AND undecided > 0")
        unsure = left.join(stored(matched.select("low", "shared"), "repeated-texts"), ["low", "shared"], "left_semi")
        step = size // NARROWING
        if not step:
            break
        parts = F.explode(F.array(*(F.col("low") + i * step for i in range(NARROWING)))).alias("part")
        narrower = unsure.select("row_id", "row_hash", "first", "covered", "least", "most", "settled", parts).withColumnRenamed("part", "low")
        open_ranges = stored(narrower.where((F.col("low") <= F.col("most")) & (F.col("low") + step > F.col("least"))), "open-ranges")
        size = step
    return blocks.sparkSession.createDataFrame([], SPANS) if found is None else found


def find_repeats(texts: DataFrame) -> DataFrame:
    """Spans (first, last: starts of repeated windows) of each row of ``texts`` (row_id, row_hash, text)."""
    blocks = stored(_all_blocks(texts), "text-blocks")
    place = F.struct("row_id", "row_hash", "first", "last")
    distinct = blocks.where("anchor IS NOT NULL").groupBy("anchor", "whole").agg(F.sum("n").alias("n"), F.min(place).alias("place"))
    distinct = stored(distinct, "distinct-blocks")
    groups = distinct.groupBy("anchor").agg(F.sum("n").alias("total"), F.count("*").alias("n_blocks"), F.min("n").alias("least"))
    whole = blocks.join(distinct.where("n > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi").select("row_id", "row_hash", "first", "last")
    inside = blocks.where("anchor IS NULL").select("row_id", "row_hash", "first", "last")
    unsure = groups.where("total > 1 AND n_blocks > 1 AND least = 1").select("anchor", (F.col("n_blocks") > GROUP_BLOCKS).alias("hot"))
    edges = stored(_with_text(distinct.join(unsure, "anchor").select("anchor", "hot", "place.*"), texts), "edge-blocks")
    return whole.unionByName(inside).unionByName(_sorted_repeats(edges.where("NOT hot"))).unionByName(_narrowed_repeats(edges.where("hot")))


def repeated_passage_report(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    A null text counts as empty.  Rows that repeat each other repeat each
    other's passages; documents under 400 bytes lose nothing.
    """
    texts = with_row_key(documents.select("doc_id", "text"))
    spans = find_repeats(texts.select("row_id", "row_hash", "text"))
    by_row = spans.groupBy("row_id", "row_hash").agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    def start():
        def remove(columns: dict) -> dict:
            out: dict[str, list] = {name: [] for name in ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")}
            for doc_id, text, found in zip(columns["doc_id"], columns["text"], columns["spans"]):
                data = (text or "").encode("utf-8", "surrogatepass")
                spans = merge_spans([(s["first"], s["last"] + LENGTH) for s in found or ()])
                kept, at = hashlib.sha256(), 0
                for begin, end in spans:
                    kept.update(data[at:begin])
                    at = end
                kept.update(data[at:])
                for name, value in zip(out, (doc_id, len(data), sum(b - a for a, b in spans), len(spans), kept.hexdigest())):
                    out[name].append(value)
            return out

        return remove

    found = texts.join(by_row, ["row_id", "row_hash"], "left").select("doc_id", "text", "spans")
    return map_columns(found, start, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
