"""Near-duplicate documents by SimHash, found with a Gray-ordered hierarchical index.

*Fingerprint*: bit i of 64 is set if it is set in over half the XXH64 hashes of
the text's word shingles.

*Search*: two fingerprints within ``distance`` bits agree on at least two of
``distance + 2`` blocks of bits.  Each distinct fingerprint is dealt to one
bucket for every pair of blocks, so each close pair meets in a bucket.  A
bucket that is still too large is dealt again by further blocks of its
remaining bits.  In a bucket, fingerprints are sorted by Gray rank, which puts
similar bit patterns side by side.  Neighbours are joined into nodes that keep
the bits all members share; a search adds up the differences to a node's shared
bits and drops the whole node once they exceed the distance.

*Groups*: only links are kept that connect something new, at most one for each
fingerprint of a bucket.  Connected components give every document the smallest
doc_id that it is linked with, directly or through others.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.llm.batches import map_columns, set_aside, with_row_key
from staffwise.llm.components import connected_components
from staffwise.llm.storage import stored

BITS = 64
SHINGLE_WORDS = 3
DISTANCE = 3
#: Fingerprints in one bucket; larger buckets are dealt again.
BUCKET_ROWS = 4000
#: Members joined into one node of the next level.
FANOUT = 8
#: Comparisons held in memory at once.
PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text in lower case (A-Z only), split at ASCII white space; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - size + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), (ends[min(size, len(words)) - 1 :] - 1).tolist())), dtype="<u8", count=n
    )
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 4096):
        ones += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def add_fingerprint(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` without the text, plus ``fingerprint`` as a signed long."""
    source = documents.drop("fingerprint")

    def start():
        def add(columns: dict) -> dict:
            values = np.array([fingerprint(text, size) for text in columns.pop("text")], np.uint64)
            return columns | {"fingerprint": values.view(np.int64).tolist()}

        return add

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema if f.name != "text")
    return map_columns(source, start, f"{kept}fingerprint long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each bit pattern in the Gray sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Groups:
    """Which fingerprints are connected so far, and which nodes of the index hold a single group."""

    def __init__(self, n: int, levels: list[tuple]):
        self.parent, self.levels, self.links = list(range(n)), levels, []
        self.labels: list[np.ndarray] = []
        self.refresh()

    def root(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def connect(self, query: np.ndarray, other: np.ndarray) -> None:
        """Link pairs that connect different groups, a single pair for any two groups."""
        own = self.labels[0]
        _, first = np.unique(own[query] * len(own) + own[other], return_index=True)
        before = len(self.links)
        for a, b in zip(query[first].tolist(), other[first].tolist()):
            if (x := self.root(a)) != (y := self.root(b)):
                self.parent[max(x, y)] = min(x, y)
                self.links.append((a, b))
        if len(self.links) > before:
            self.refresh()

    def refresh(self) -> None:
        label = np.array(self.parent)
        while (label != (further := label[label])).any():
            label = further
        self.labels = [label]
        for starts, *_ in self.levels[1:]:
            low, high = np.minimum.reduceat(self.labels[-1], starts[:-1]), np.maximum.reduceat(self.labels[-1], starts[:-1])
            self.labels.append(np.where(low == high, low, -1))


def index_links(buckets: np.ndarray, values: np.ndarray, distance: int = DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Links (positions) that connect all values of a bucket which chains of close values connect.

    ``buckets`` is sorted.  All buckets are searched together, level by level.
    """
    order = np.lexsort((gray_rank(values), buckets))
    own, bits = buckets[order], values[order]
    # Level 0 is the fingerprints; a node above covers up to FANOUT nodes of one bucket: where their run starts,
    # the bits that all members share, which bits those are, and the bucket.
    levels = [(np.arange(len(bits) + 1), bits, np.full(len(bits), ~np.uint64(0)), own)]
    while (levels[-1][3][1:] == levels[-1][3][:-1]).any():
        _, pattern, mask, group = levels[-1]
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        place = np.arange(len(group)) - np.repeat(first, np.diff(np.r_[first, len(group)]))
        starts = np.flatnonzero(place % FANOUT == 0)
        ones = np.bitwise_and.reduceat(pattern, starts)
        zeros = np.bitwise_and.reduceat(~pattern & mask, starts)
        levels.append((np.r_[starts, len(group)], ones, ones | zeros, group[starts]))
    groups = _Groups(len(bits), levels)
    part = PAIRS_AT_ONCE // FANOUT
    for at in range(0, len(bits), part):
        query = np.arange(at, min(at + part, len(bits)))
        stack = [(len(levels) - 1, query, np.searchsorted(levels[-1][3], own[query]))]
        while stack:
            level, query, node = stack.pop()
            starts, pattern, mask, _ = levels[level]
            near = np.bitwise_count((bits[query] ^ pattern[node]) & mask[node]) <= distance
            near &= groups.labels[level][node] != groups.labels[0][query]
            query, node = query[near], node[near]
            if not len(query):
                continue
            if level == 0:
                groups.connect(query, node)
                continue
            for i in range(0, len(query), part):
                q, n = query[i : i + part], node[i : i + part]
                count = starts[n + 1] - starts[n]
                before = np.cumsum(count) - count
                stack.append((level - 1, np.repeat(q, count), np.repeat(starts[n] - before, count) + np.arange(count.sum())))
    found = np.array(groups.links, np.int64).reshape(-1, 2)
    return order[found[:, 0]], order[found[:, 1]]


def _mask(bits: list[int]) -> int:
    """The bits as a signed long."""
    mask = sum(1 << b for b in bits)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _first_masks(distance: int) -> list[int]:
    """Every pair of ``distance + 2`` blocks of bits; ``distance`` differences leave at least two blocks alone."""
    n = distance + 2
    blocks = [list(range(BITS * i // n, BITS * (i + 1) // n)) for i in range(n)]
    return [_mask(a + b) for a, b in combinations(blocks, 2)]


def _further_masks(distance: int, level: int) -> list[int]:
    """``distance + 1`` classes of bits, cut differently at each level; at least one is left alone."""
    n = distance + 1
    return [_mask([b for b in range(BITS) if b // n**level % n == i]) for i in range(n)]


def _deal(rows: DataFrame, masks: list[int], shared: Column) -> DataFrame:
    """Each fingerprint once for every bucket: ``mask`` says which bits the members share, ``shared`` what they are."""
    mask = F.explode(F.array(*[shared.bitwiseOR(F.lit(m)) for m in masks])).alias("mask")
    return rows.select("fingerprint", mask).withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _links_of_buckets(dealt: DataFrame, distance: int) -> DataFrame:
    """Close fingerprints (a, b) of every bucket; ``dealt`` has the columns fingerprint, mask, shared."""
    together = dealt.repartition("mask", "shared").sortWithinPartitions("mask", "shared")

    def run(batches):
        rest: list[np.ndarray] = []  # rows of the last bucket, which the next batch may continue
        n_rest = 0

        def search(table: np.ndarray):
            new = np.r_[True, (table[1:, :2] != table[:-1, :2]).any(axis=1)]
            values = table[:, 2].view(np.uint64)
            a, b = index_links(np.cumsum(new), values, distance)
            return pa.RecordBatch.from_pydict({"a": table[a, 2], "b": table[b, 2]})

        for batch in batches:
            table = np.column_stack([batch.column(c).to_numpy() for c in ("mask", "shared", "fingerprint")])
            rest.append(table)
            n_rest += len(table)
            if n_rest < 50_000:
                continue
            table = np.concatenate(rest)
            last = int(np.argmax((table[:, :2] == table[-1, :2]).all(axis=1)))
            if last:
                yield search(np.ascontiguousarray(table[:last]))
            rest, n_rest = [table[last:]], len(table) - last
        if n_rest:
            yield search(np.ascontiguousarray(np.concatenate(rest)))

    return together.mapInArrow(run, "a long, b long")


def fingerprint_links(fingerprints: DataFrame, distance: int = DISTANCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) whose connected components are those of all pairs within ``distance`` bits.

    ``fingerprints``: distinct values in a column fingerprint.
    """
    dealt, found, level = _deal(fingerprints, _first_masks(distance), F.lit(0).cast("long")), None, 0
    while True:
        sizes = stored(dealt.groupBy("mask", "shared").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
        # Once the classes are used up, the few bits left bound the number of distinct members.
        large = F.col("n") > (bucket_rows if (distance + 1) ** level < BITS and distance else 1 << BITS - 2)
        links = _links_of_buckets(dealt.join(sizes.where(~large), ["mask", "shared"], "left_semi"), distance)
        found = links if found is None else found.unionByName(links)
        hot = sizes.where(large)
        if hot.isEmpty():
            return found
        members = dealt.join(hot, ["mask", "shared"], "left_semi")
        dealt = stored(_deal(members, _further_masks(distance, level), F.col("mask")).distinct(), "hot-buckets")
        level += 1


def near_duplicate_groups(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """The group of each distinct fingerprint of ``fingerprints`` (doc_id, fingerprint).

    Returns fingerprint, component (a fingerprint that names the group) and
    component_id, the smallest doc_id whose fingerprint is reachable; null if
    none of the linked documents has an id.
    """
    owners = stored(fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "fingerprints")
    groups = connected_components(fingerprint_links(owners.select("fingerprint"), distance))
    labelled = owners.join(groups, owners.fingerprint == groups.node, "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return stored(labelled.join(least, "component").select("fingerprint", "component", "component_id"), "near-duplicates")


def near_duplicate_report(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hexadecimal digits), component_id.

    Null and empty texts have fingerprint zero and are linked like any other.
    """
    prints = stored(add_fingerprint(documents.select("doc_id", "text")), "document-fingerprints")
    found = prints.join(near_duplicate_groups(prints), "fingerprint")
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_representatives(documents: DataFrame) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest doc_id.

    Of several texts with that id the one with the least hash is kept, and of
    fully repeated rows one.  Where no document of a group has an id, one row
    is kept as well.
    """
    own, back = set_aside(documents, "doc_id", "text")
    keyed = with_row_key(own)
    prints = stored(add_fingerprint(keyed.select("doc_id", "row_id", "row_hash", "text")), "document-fingerprints")
    grouped = prints.join(near_duplicate_groups(prints), "fingerprint")
    first = F.min(F.struct(F.isnull("doc_id"), "row_id", "row_hash")).alias("first")
    owners = stored(grouped.groupBy("component").agg(first).select("first.row_id", "first.row_hash"), "representatives")
    return keyed.join(owners, ["row_id", "row_hash"]).dropDuplicates(["row_id", "row_hash"]).select(*back)
