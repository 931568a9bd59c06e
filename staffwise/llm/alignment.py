"""Align the tokens of two tokenizers, and count which token ids go together.

Both tokenizers cut the same bytes.  Places where a token of each ends split a
text into groups, the smallest runs of tokens that cover the same bytes.

*Common ends* are found by galloping intersection: the ends of the shorter list
are looked for in the longer one, in steps that double from where the last
search stopped, then by binary search.  The places found slice both lists into
groups; the difference of two neighbouring places in a list is how many of its
tokens a group holds.

*Counts.*  Token ids that share a group are linked.  How many documents hold a
pair of ids linked is counted over the corpus: blocks of documents count their
own pairs first, blocks then ask for the totals of the pairs that they hold.
So no step holds the pairs of the corpus in one place, and a text in thousands
of copies costs no more than other texts.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import re
import sys
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.storage import stored
from staffwise.llm.token_files import token_bytes

#: Text characters in one block of documents.
BLOCK_CHARS = 16_000_000
#: Ends that are looked for together.
ENDS_AT_ONCE = 256
#: Pairs of tokens in a group from which on its distinct ids are paired instead.
LARGE_GROUP = 1000


def common_places(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``first`` and in ``second`` of the values that two ascending lists share, by galloping intersection.

    The shorter list drives the search, some neighbouring values at a time:
    steps that double bound where they can be, a binary search finds them.
    """
    if len(first) > len(second):
        return common_places(second, first)[::-1]
    found, at, n = [np.zeros((2, 0), np.int64)], 0, len(second)
    for begin in range(0, len(first), ENDS_AT_ONCE):
        values = first[begin : begin + ENDS_AT_ONCE]
        end = step = ENDS_AT_ONCE
        end += at
        while end < n and second[end - 1] < values[-1]:
            step *= 2
            end += step
        place = at + np.searchsorted(second[at:end], values)
        same = np.flatnonzero(second[np.minimum(place, n - 1)] == values)
        found.append(np.stack([begin + same, place[same]]))
        at = int(place[-1])
        if at == n:
            break
    return tuple(np.concatenate(found, axis=1))


def linked_ids(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of ids of one group as ``a << 32 | b``, and how many pairs of tokens have them."""
    ids_a, n_a = np.unique(a, return_counts=True)
    ids_b, n_b = np.unique(b, return_counts=True)
    return (ids_a[:, None] << 32 | ids_b).ravel(), np.outer(n_a, n_b).ravel()


def count_pairs(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of ids that share a group (sorted), and how many pairs of tokens have them; ``size_*``: tokens of each group."""
    large = size_a * size_b >= LARGE_GROUP
    count = np.repeat(np.where(large, 0, size_b), size_a)  # partners of each token of a
    first = np.repeat(np.cumsum(size_b) - size_b, size_a)
    partner = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
    pairs, n = np.unique(np.repeat(a, count) << 32 | b[partner], return_counts=True)
    if not large.any():
        return pairs, n
    end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
    several = [(pairs, n), *(linked_ids(a[end_a[g] - size_a[g] : end_a[g]], b[end_b[g] - size_b[g] : end_b[g]]) for g in np.flatnonzero(large))]
    pairs, which = np.unique(np.concatenate([p for p, _ in several]), return_inverse=True)
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, which.ravel(), np.concatenate([n for _, n in several]))
    return pairs, total


class ByteLevelTokens:
    """Encodes texts by a byte-level vocabulary file of the ``tokenizers`` library, with added tokens as plain text.

    The ids of such a vocabulary are in the order of its merges, so they serve
    ``tiktoken`` as ranks, which gives the same ids in a third of the time.
    """

    #: How byte-level vocabularies split a text.
    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    #: White space that the split pattern cannot go back over.
    _LONG_SPACE = re.compile(r"\s{5000}")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.bytes = token_bytes(self.tokenizer)
        added = self.tokenizer.get_added_tokens_decoder()
        ranks = {text: i for i, text in enumerate(self.bytes) if i not in added}
        self.fast = Encoding("byte-level", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if self._LONG_SPACE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int64)
        return np.array(self.fast.encode_ordinary(text), np.int64)


class Aligner:
    """Aligns the tokens of a byte-level vocabulary and a sentence piece model."""

    def __init__(self, vocabulary: str, pieces: str):
        from sentencepiece import SentencePieceProcessor

        self.encoder = ByteLevelTokens(vocabulary)
        self.pieces = SentencePieceProcessor(model_file=pieces)
        spelled = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_a = self.encoder.bytes
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(spelled)]
        self.sizes = [np.array([len(t) for t in texts]) for texts in (self.bytes_a, self.bytes_b)]
        #: Each id as it is written within a group and at the end of its side, of a and then of b.
        self.written = [f"{i}{mark}" for texts, marks in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for mark in marks for i in range(len(texts))]

    def align(self, text: str | None) -> tuple:
        """n_a, n_b, n_groups, n_links, groups, distinct linked pairs of ids, links with each; all empty for a text that tokens don't give back."""
        a = self.encoder.encode(" " + text) if text else _NOTHING
        b = np.array(self.pieces.encode(text), np.int64) if text else _NOTHING
        if not text or not (
            b"".join(map(self.bytes_a.__getitem__, a.tolist())) == b"".join(map(self.bytes_b.__getitem__, b.tolist())) == (" " + text).encode("utf-8", "surrogatepass")
        ):
            return 0, 0, 0, 0, "", _NOTHING, _NOTHING
        last_a, last_b = common_places(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        # Write every group's tokens of a, then those of b.
        order = np.empty(len(a) + len(b), np.int64)
        code_a, code_b = a.copy(), b + 2 * len(self.bytes_a)
        code_a[last_a] += len(self.bytes_a)
        code_b[last_b] += len(self.bytes_b)
        order[np.arange(len(a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)] = code_a
        order[np.arange(len(b)) + np.repeat(np.cumsum(size_a), size_b)] = code_b
        groups = "".join(map(self.written.__getitem__, order.tolist()))[:-1]
        return len(a), len(b), len(size_a), int((size_a * size_b).sum()), groups, *count_pairs(a, b, size_a, size_b)


_NOTHING = np.zeros(0, np.int64)


@lru_cache(maxsize=1)
def _aligner(vocabulary: str, pieces: str) -> Aligner:
    """One aligner for all tasks of a worker process."""
    return Aligner(vocabulary, pieces)


def _small(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _blocks(documents: DataFrame, vocabulary: str, pieces: str) -> DataFrame:
    """Aligned documents in blocks: block, pairs (ids linked in it), holders (its documents that hold each), documents."""

    def pack(rows: list[tuple], pairs: list[np.ndarray], links: list[np.ndarray]) -> pa.RecordBatch:
        known, which, holders = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
        sizes = np.array([len(p) for p in pairs])
        content = pickle.dumps((rows, _small(sizes), _small(which.ravel()), _small(np.concatenate(links))), protocol=5)
        return pa.RecordBatch.from_pydict({
            "block": [uuid.uuid4().hex], "pairs": pa.array([known.tobytes()], pa.binary()), "holders": pa.array([holders.astype(np.int32).tobytes()], pa.binary()),
            "documents": pa.array([content], pa.binary()),
        })

    def run(batches):
        aligner = _aligner(vocabulary, pieces)
        rows, pairs, links, size = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                text = text.as_py()
                *numbers, groups, own_pairs, own_links = aligner.align(text)
                rows.append((doc_id.as_py(), *numbers, hashlib.sha256(groups.encode()).hexdigest() if groups else ""))
                pairs.append(own_pairs)
                links.append(own_links)
                size += len(text or "") + 1000
                if size >= BLOCK_CHARS:
                    yield pack(rows, pairs, links)
                    rows, pairs, links, size = [], [], [], 0
        if rows:
            yield pack(rows, pairs, links)

    return documents.select("doc_id", "text").mapInArrow(run, "block string, pairs binary, holders binary, documents binary")


def _pairs_of(blocks: DataFrame) -> DataFrame:
    """block, place, pair, n: the pairs of ids of each block, their places in it, and how many of its documents hold them."""

    def run(batches):
        for batch in batches:
            for block, pairs, holders in zip(*(batch.column(c) for c in ("block", "pairs", "holders"))):
                pair, n = np.frombuffer(pairs.as_py(), np.int64), np.frombuffer(holders.as_py(), np.int32)
                for at in range(0, len(pair), 50_000):
                    own = pair[at : at + 50_000]
                    yield pa.RecordBatch.from_pydict({"block": [block.as_py()] * len(own), "place": np.arange(at, at + len(own)), "pair": own, "n": n[at : at + 50_000].astype(np.int64)})

    return blocks.select("block", "pairs", "holders").mapInArrow(run, "block string, place long, pair long, n long")


def count_links(pairs: DataFrame) -> DataFrame:
    """pair, count, best: how many documents hold each pair of ids linked, and whether none counts more for its first id."""
    counts = stored(pairs.groupBy("pair").agg(F.sum("n").alias("count")), "linked-ids")
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("first")).agg(F.max("count").alias("most"))  # at most a row for each id of the first vocabulary
    return counts.withColumn("first", first).join(F.broadcast(most), "first").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def alignment_report(documents: DataFrame, vocabulary: str, pieces: str) -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    a is the byte-level ``vocabulary`` on a space and the text, b the sentence
    ``pieces`` on the text.  n_links: pairs of tokens that share a group;
    n_best: those whose ids are linked in as many documents as any pair with
    the same id of a; count_sum: these numbers of documents, summed over the
    links.  groups_sha256: of the groups as ``a1,a2|b1;a3|b2,b3``.  Null and
    empty texts, and those that either tokenizer does not give back unchanged,
    have zeros and an empty string.  Repeated rows count as documents each.
    """
    blocks = stored(_blocks(documents, vocabulary, pieces), "aligned-documents")
    pairs = _pairs_of(blocks)
    counted = stored(count_links(pairs), "linked-ids")
    asked = pairs.join(counted, "pair").select("block", "place", "count", "best", F.lit(None).cast("binary").alias("documents"))
    last = blocks.select("block", F.lit(sys.maxsize).alias("place"), F.lit(0).cast("long").alias("count"), F.lit(False).alias("best"), "documents")

    def report(content: bytes, count: np.ndarray, best: np.ndarray) -> pa.RecordBatch:
        rows, sizes, which, links = pickle.loads(content)
        document, links = np.repeat(np.arange(len(rows)), sizes), links.astype(np.int64)
        sums = [np.zeros(len(rows), np.int64) for _ in range(2)]
        np.add.at(sums[0], document, links * best[which])
        np.add.at(sums[1], document, links * count[which])
        doc_id, n_a, n_b, n_groups, n_links, digest = zip(*rows)
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(doc_id, pa.int64()), "n_a": pa.array(n_a, pa.int64()), "n_b": pa.array(n_b, pa.int64()), "n_groups": pa.array(n_groups, pa.int64()),
            "n_links": pa.array(n_links, pa.int64()), "n_best": sums[0], "count_sum": sums[1], "groups_sha256": list(digest),
        })

    def run(batches):
        counts, bests = [np.zeros(0, np.int64)], [np.zeros(0, bool)]
        for batch in batches:
            count, best = batch.column("count").to_numpy(), batch.column("best").to_numpy(zero_copy_only=False)
            at = 0
            for end in np.flatnonzero(batch.column("documents").is_valid().to_numpy(zero_copy_only=False)).tolist():
                yield report(batch.column("documents")[end].as_py(), np.concatenate([*counts, count[at:end]]), np.concatenate([*bests, best[at:end]]))
                counts, bests, at = [np.zeros(0, np.int64)], [np.zeros(0, bool)], end + 1
            counts.append(count[at:])
            bests.append(best[at:])

    together = asked.unionByName(last).repartition("block").sortWithinPartitions("block", "place")
    return together.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
