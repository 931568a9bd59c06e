"""Near-duplicate groups and repeated passages against comparisons of everything with everything."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from staffwise.llm import simhash, suffixes


def plain_fingerprint(text):
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance=3):
    """Smallest position reachable from each."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(values):
            for j, y in enumerate(values):
                if (x ^ y).bit_count() <= distance and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_fingerprints_by_definition(odd_texts):
    for text in odd_texts:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def near_values(seed, n):
    """Random fingerprints, most of them a few flipped bits from another."""
    rng = random.Random(seed)
    values = [0, (1 << 64) - 1]
    while len(values) < n:
        value = rng.getrandbits(64) if rng.random() < 0.3 else rng.choice(values)
        for _ in range(rng.choice([1, 2, 3, 4, 9])):
            value ^= 1 << rng.randrange(64)
        values.append(value)
    return values


@pytest.mark.parametrize("bucket_rows", [4000, 3])
def test_groups_match_comparison_of_all_pairs(spark, bucket_rows, monkeypatch):
    monkeypatch.setattr(simhash.fingerprint_links, "__defaults__", (simhash.DISTANCE, bucket_rows))
    values = near_values(1, 150)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    rows = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    groups = rows.join(simhash.near_duplicate_groups(rows), "fingerprint")
    assert [r.component_id for r in groups.orderBy("doc_id").collect()] == plain_groups(values)


def test_index_connects_what_all_pairs_connect(monkeypatch):
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 64)
    values = np.array(near_values(2, 300), np.uint64)
    buckets = np.sort(np.random.default_rng(1).integers(0, 4, 300))
    a, b = simhash.index_links(buckets, values)
    assert (np.bitwise_count(values[a] ^ values[b]) <= 3).all() and (buckets[a] == buckets[b]).all()
    for bucket in range(4):
        own = np.flatnonzero(buckets == bucket)
        wanted = plain_groups([int(v) for v in values[own]])
        assert (buckets[a] == bucket).sum() == len(own) - len(set(wanted))


def test_near_duplicate_report_on_odd_rows(odd_documents, no_documents):
    report = simhash.near_duplicate_report(odd_documents).collect()
    texts = odd_documents.collect()
    assert len(report) == len(texts)
    values = [plain_fingerprint(r.text) for r in texts]
    group = plain_groups(values)
    least = {g: min(r.doc_id for r, own in zip(texts, group) if own == g and r.doc_id is not None) for g in set(group) if any(r.doc_id is not None for r, own in zip(texts, group) if own == g)}
    expected = sorted((str(r.doc_id), f"{v:016x}", str(least.get(g))) for r, v, g in zip(texts, values, group))
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in report) == expected
    assert simhash.near_duplicate_report(no_documents).count() == 0


def plain_removal(texts, length):
    counts = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            counts[text[i : i + length]] = counts.get(text[i : i + length], 0) + 1
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                gone[i : i + length] = True
        yield gone


@pytest.mark.parametrize("group_blocks", [2000, 1])
def test_removed_bytes_match_comparison_of_all_windows(spark, odd_texts, group_blocks, monkeypatch):
    """With ``group_blocks`` of 1, every edge is settled by counting hashes."""
    monkeypatch.setattr(suffixes, "GROUP_BLOCKS", group_blocks)
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abü ", k=n))
    passages = [letters(n) for n in (399, 400, 401, 450, 800, 1500)]
    mixed = [letters(rng.randint(0, 300)) + rng.choice(passages)[rng.randint(0, 20) :] + letters(rng.randint(0, 300)) for _ in range(40)]
    texts = [*odd_texts, *mixed, "a" * 401, "b" * 400, "c" * 399, "ab" * 600]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in suffixes.repeated_passage_report(rows).collect()}
    assert len(found) == len(texts)
    data = [(t or "").encode() for t in texts]
    for i, gone in enumerate(plain_removal(data, 400)):
        kept = bytes(np.frombuffer(data[i], np.uint8)[~gone])
        spans = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(int)) == 1))
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(data[i]), gone.sum(), spans), i
        assert found[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_parts_of_repeats_that_are_settled_early_are_found(spark, monkeypatch):
    """Two texts repeat each other for longer than a third repeats them, from every distance."""
    monkeypatch.setattr(suffixes, "GROUP_BLOCKS", 1)
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choices("abcd", k=n))
    texts = []
    for cut in range(0, 320, 17):
        passage = letters(1000)
        texts += [letters(30) + passage + letters(40), letters(50) + passage + letters(20), letters(200) + passage[300 + cut // 2 : 760 + cut // 3] + letters(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_removed for r in suffixes.repeated_passage_report(rows).collect()}
    assert [found[i] for i in range(len(texts))] == [int(gone.sum()) for gone in plain_removal(texts, 400)]


def test_suffixes_are_in_order():
    rng = random.Random(4)
    text = "".join(rng.choices("ab", k=600)) + "x" * 300
    text = text[:500] + text[100:450] + text[:300] + text
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.array(rng.sample(range(len(text) - 120), 900))
    order, same = suffixes.sort_suffixes(data, starts, depth=120, shallow=16)
    strings = [text[i : i + 120] for i in order]
    assert strings == sorted(text[i : i + 120] for i in starts)
    assert same.tolist() == [i > 0 and strings[i] == strings[i - 1] for i in range(len(strings))]


def test_repeated_rows_and_missing_ids(odd_documents, no_documents):
    report = suffixes.repeated_passage_report(odd_documents)
    assert report.count() == odd_documents.count()
    assert report.where(F.isnull("doc_id")).count() == 1
    assert suffixes.repeated_passage_report(no_documents).count() == 0
