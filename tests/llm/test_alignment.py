"""Alignment of two tokenizers against whole encodings and all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from staffwise.llm import alignment
from staffwise.llm.token_files import token_bytes

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def aligned_plainly(texts: list[str | None]) -> list[tuple]:
    """n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256 of each text."""
    byte_level, pieces = Tokenizer.from_file(VOCABULARY), SentencePieceProcessor(model_file=PIECES)
    byte_level.encode_special_tokens = True
    bytes_a = token_bytes(byte_level)
    found = []
    for text in texts:
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        text_b = [bytes([i - 3]) if 3 <= i < 259 else pieces.id_to_piece(i).replace("\u2581", " ").encode() for i in b]
        text_a = [bytes_a[i] for i in a]
        groups, own_a, own_b = [], [], []
        if text and b"".join(text_a) == b"".join(text_b) == (" " + text).encode():
            size = [0, 0]
            rest = list(zip(b, text_b))
            for i, part in zip(a, text_a):
                own_a.append(i)
                size[0] += len(part)
                while rest and size[1] < size[0]:
                    own_b.append(rest[0][0])
                    size[1] += len(rest.pop(0)[1])
                if size[0] == size[1]:
                    groups.append((own_a, own_b))
                    own_a, own_b = [], []
        found.append(groups)
    links = [Counter((i, j) for own_a, own_b in groups for i in own_a for j in own_b) for groups in found]
    holders = Counter(pair for own in links for pair in own)
    most: dict[int, int] = {}
    for (i, _), n in holders.items():
        most[i] = max(most.get(i, 0), n)
    return [
        (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(own.values()),
            sum(n for pair, n in own.items() if holders[pair] == most[pair[0]]), sum(n * holders[pair] for pair, n in own.items()),
            hashlib.sha256(";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups).encode()).hexdigest() if groups else "",
        )
        for groups, own in zip(found, links)
    ]


@pytest.mark.parametrize("block_chars", [16_000_000, 3000])
def test_like_whole_encodings(spark, odd_texts, block_chars, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", block_chars)
    rng = random.Random(1)
    pieces = list("ab \u00e9\u00bd<>0A\r\n\t  ;{}\u4e2d\u3000\u00a0\x00\u200b'") + ["<s>", "<|endoftext|>", "\r\n", "    ", " the", "<0x0A>", "-" * 90, "unbelievable"]
    texts = [*odd_texts[:-1], *("".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(150)), "a\u2581b", " ", " lead", "\U0001f600" * 9, "a" + " \n" * 20_000 + "b"]
    rows = spark.createDataFrame([(i, text, "own") for i, text in enumerate(texts)], "doc_id long, text string, block string").repartition(2)
    found = sorted(map(tuple, alignment.alignment_report(rows, VOCABULARY, PIECES).collect()))
    assert found == [(i, *row) for i, row in enumerate(aligned_plainly(texts))]


def test_no_documents_and_rows_without_id(spark, odd_documents, no_documents):
    assert alignment.alignment_report(no_documents, VOCABULARY, PIECES).count() == 0
    assert alignment.alignment_report(odd_documents, VOCABULARY, PIECES).count() == odd_documents.count()


def test_common_places_are_those_of_sets(monkeypatch):
    monkeypatch.setattr(alignment, "ENDS_AT_ONCE", 3)
    rng = random.Random(2)
    for _ in range(500):
        lists = [sorted(rng.sample(range(90), rng.randint(0, n))) for n in (9, 80)]
        rng.shuffle(lists)
        one, two = lists
        places = alignment.common_places(np.array(one, np.int64), np.array(two, np.int64))
        assert list(zip(*map(list, places))) == [(one.index(x), two.index(x)) for x in sorted({*one} & {*two})]


def test_large_groups_are_counted_by_id(monkeypatch):
    rng = np.random.default_rng(3)
    size_a, size_b = rng.integers(1, 9, (2, 40))
    a, b = rng.integers(0, 5, size_a.sum()), rng.integers(0, 5, size_b.sum())
    expected = alignment.count_pairs(a, b, size_a, size_b)
    monkeypatch.setattr(alignment, "LARGE_GROUP", 20)
    assert [x.tolist() for x in alignment.count_pairs(a, b, size_a, size_b)] == [x.tolist() for x in expected]
