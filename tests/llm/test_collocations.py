"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from staffwise.llm.collocations import CountTransducer, Labels, collocations

DOCUMENTS = "doc_id long, text string, lang string, phrase string"


def counted_plainly(rows: list[tuple], least: int, top: int, longest: int = 5) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang, _ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            own = counts.setdefault("und" if lang is None else lang, Counter())
            own[()] += len(words)
            for n in range(1, longest + 1):
                own.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, a in candidates.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and own[q[i:j]] == a}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * own[()] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, own[()], -score))
    return sorted(found)


def random_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["new", "York", "É", "the", "of", "x", "ß-1", "\x00", "naïve"]
    passage = "the quick É fox jumps over"
    rows = []
    for i in range(120):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n"]) for _ in range(rng.randrange(60)))
        rows.append((i, rng.choice([text, text, text + passage, None, ""]), rng.choice(["en", "en", "de", None, "", "a b"]), "own column"))
    return rows + rows[:20]


@pytest.mark.parametrize("seed", range(3))
def test_like_plain_counts(spark, seed, monkeypatch):
    monkeypatch.setattr("staffwise.llm.collocations.BATCH_BYTES", 300)
    rows = random_rows(seed)
    found = collocations(spark.createDataFrame(rows, DOCUMENTS).repartition(3), top=40, least_count=4)
    assert sorted(map(tuple, found.collect())) == counted_plainly(rows, 4, 40)


def test_repeated_passage_keeps_its_longest_phrase(spark):
    rows = [(i, "Once UPON a time", "en", None) for i in range(100)] + [(200, "time", "en", None)]
    found = collocations(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert [(r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found] == [("once upon a time", 100, 100, 101, 401, 3970)]


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], DOCUMENTS)).collect() == []


def test_union_adds_counts_and_shares_states():
    labels = Labels.of([b"en", b"a", b"b", b"c"])
    paths = np.array([[0, 1, 3], [0, 2, 3]])
    one = CountTransducer.build(paths, np.array([5, 5]), labels)
    assert one.size == 1 + 2 + 1  # the states after "a" and "b" are equal
    other = CountTransducer.build(np.array([[0, 1, 2]]), np.array([7]), Labels.of([b"en", b"b", b"c"]))
    both = CountTransducer.union([CountTransducer.from_bytes(one.to_bytes()), other])
    found, counts = both.paths()
    words = both.labels.array().to_pylist()
    assert {b" ".join(words[i] for i in path): n for path, n in zip(found, counts.tolist())} == {b"en a c": 5, b"en b c": 12}
    assert both.compose(found[:, ::1]).tolist() == counts.tolist()
    assert both.compose(found[:, ::-1]).tolist() == [0, 0]
