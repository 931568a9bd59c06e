"""Source mix, shards and token files: laws that every result keeps, and exact round trips."""

import io
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffwise.llm import mixing, sharding, simhash, token_files
from staffwise.llm.storage import shared_folder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_targets(sizes):
    """Shares by weight; what a source cannot take goes to the others, again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, open_sources, rest = {}, set(names), float(sum(sizes.values()))
    while open_sources:
        level = rest / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] >= 3 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_sources}
        target |= {s: 3.0 * sizes[s] for s in full}
        rest -= sum(3 * sizes[s] for s in full)
        open_sources -= full
    return target


def test_targets_match_repeated_sharing(spark):
    rng = random.Random(1)
    for _ in range(4):
        sizes = {s: int(rng.paretovariate(0.6)) for s in [None, "é", "Z", *map(str, range(rng.randint(1, 9)))]}
        found = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
        assert found == pytest.approx(plain_targets(sizes))


def test_mix_takes_each_source_close_to_its_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PART_ROWS", 50)
    rng = random.Random(2)
    rows = [(i, " w" * int(rng.paretovariate(1)), rng.choice("aaaaabcd") if i % 9 else None) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = mixing.mixing_report(documents).collect()
    assert sorted(report) == sorted(mixing.mixing_report(documents.repartition(7)).collect())
    source = {i: s for i, _, s in rows}
    taken, target = Counter(), {}
    for r in report:
        assert r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    for name, words in taken.items():
        assert abs(words - target[name]) <= 0.02 * target[name] + 2 * max(r.size for r in report if source[r.doc_id] == name)
    copies = Counter(r.doc_id for r in mixing.mix_sources(documents).collect())
    assert {i: n for i, n in copies.items()} == {r.doc_id: r.taken // r.size for r in report if r.taken}


def test_mix_of_odd_and_empty_tables(odd_documents, no_documents):
    report = mixing.mixing_report(odd_documents)
    assert report.count() == odd_documents.count() and report.where("target IS NULL OR taken IS NULL").count() == 0
    assert mixing.mix_sources(odd_documents).schema == odd_documents.schema
    assert mixing.mixing_report(no_documents).count() == mixing.mix_sources(no_documents).count() == 0


def test_shards_hold_nearly_equal_bytes(spark):
    rng = random.Random(3)
    texts = ["t" * rng.randint(0, 400) + str(rng.random()) for _ in range(20_000)] + ["copy" * 30] * 8000 + [None] * 50
    report = sharding.sharding_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    size, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for r in report:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shards[texts[r.doc_id]].add(r.shard)
    assert len(report) == len(texts) and sorted(size) == list(range(16))
    assert max(size.values()) < 1.05 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for text, s in shards.items() if text != "copy" * 30)


def test_small_groups_of_copies_beside_a_common_text_stay_together(spark):
    texts = ["common" * 20] * 8000 + [f"{i} " * 30 for i in range(4000) for _ in range(5)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards, size = defaultdict(set), Counter()
    for r in sharding.sharding_report(rows).collect():
        shards[texts[r.doc_id]].add(r.shard)
        size[r.shard] += r.size
    assert [text[:6] for text, found in shards.items() if len(found) > 1] == ["common"]
    assert len(size) == 16 and max(size.values()) < 1.1 * min(size.values())


def test_shards_of_odd_and_empty_tables(odd_documents, no_documents):
    report = sharding.sharding_report(odd_documents)
    assert report.count() == odd_documents.count() and report.where("slot IS NULL OR shard NOT BETWEEN 0 AND 15").count() == 0
    assert report.select("shard", "slot").distinct().count() == report.count()
    assert sharding.sharding_report(no_documents).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_common_texts_stay_whole(spark, seed):
    rng = random.Random(seed)
    texts = ["t" * rng.randint(0, 400) + str(rng.random()) for _ in range(20_000)]
    size = sum(map(len, texts))
    for i, percent in enumerate((1, 2, 3, 4, 5, 9)):
        text = f"common {seed} {i} " * 10
        texts += [text] * (size * percent // 100 // len(text))
    rows = sharding.sharding_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    bytes_of, shards, slots = Counter(), defaultdict(set), defaultdict(list)
    for r in rows:
        bytes_of[r.shard] += r.size
        shards[texts[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
    assert [len(shards[f"common {seed} {i} " * 10]) for i in range(5)] == [1] * 5
    assert len(shards[f"common {seed} 5 " * 10]) > 1  # larger than a shard
    assert max(bytes_of.values()) < 1.02 * sum(bytes_of.values()) / 16
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_boundaries_are_found_again():
    rng = np.random.default_rng(1)
    for values in ([], [0], [5], [0, 0, 0, 7], np.cumsum(rng.integers(0, 3000, 5000)), np.cumsum(rng.integers(0, 2, 700)), [1 << 40]):
        values = np.array(values, np.int64)
        encoded = token_files.EliasFano.encode(values)
        assert [encoded.select(i) for i in range(len(values))] == values.tolist()
    dense = token_files.EliasFano.encode(np.cumsum(rng.integers(0, 3000, 5000)))
    assert 8 * (len(dense.low) + len(dense.high)) < 5000 * 14


def test_pieces_encode_like_whole_texts(odd_texts):
    encoder, plain = token_files.Encoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    texts = [*odd_texts, "a  b  c d \x1c e!\x1c  f\t\tg ", "\n\n x's  don't\r\n", "end <|endoftext|> here", "<|endoftext|>", "a<|endoftext|><|endoftext|>  b <|endoftext", "\x85 　a", "a ​b﻿ c"]
    for text in texts:
        assert encoder.encode(text).tolist() == plain.encode(text or "", add_special_tokens=False).ids
    assert encoder.encode("end <|endoftext|> here").tolist() == [437, 220, 50256, 994]


def test_token_files_hold_all_documents_in_order(spark, odd_documents, monkeypatch):
    folder = shared_folder(spark, "test-tokens")
    files = token_files.write_token_files(odd_documents, folder, VOCABULARY, file_chars=20_000).collect()
    assert len(files) > 2 and sum(f.n_docs for f in files) == odd_documents.count()
    report = token_files.token_report(odd_documents, VOCABULARY).orderBy("start").collect()
    encoder, at = token_files.Encoder(VOCABULARY), 0
    expected = Counter()
    for row in odd_documents.collect():
        ids = np.append(encoder.encode(row.text), 0).astype("<u4")
        expected[row.doc_id, len(ids), zlib.crc32(ids.tobytes())] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in report) == expected
    for r in report:
        assert r.start == at
        at += r.n_tokens
    ids = [r.doc_id for r in report]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])


def test_files_larger_than_the_read_buffer():
    rng = np.random.default_rng(4)
    documents = [rng.integers(0, 50_000, n).astype(np.uint32) for n in (5, 0, 1000, 1, 350, 0)]
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out, 2)
    for doc_id, ids in zip([None, -3, 4, 4, 9, 1 << 40], documents):
        writer.add(doc_id, ids)
    writer.finish()
    tokens = token_files.TokenFile(out)
    read = [np.zeros(0, np.uint32)] * len(documents)
    for i, ids in tokens.parts(at_once=70):
        assert len(ids) <= 70
        read[i] = np.append(read[i], ids)
    for i, ids in enumerate(documents):
        assert read[i].tolist() == tokens.document(i).tolist() == ids.tolist()
    assert [tokens.doc_id(i) for i in range(6)] == [None, -3, 4, 4, 9, 1 << 40]


def test_token_files_go_to_the_given_folder(spark, odd_documents):
    folder = shared_folder(spark, "test-tokens")
    files = {r.file for r in token_files.token_report(odd_documents, VOCABULARY, folder).collect()}
    system, path = fs.FileSystem.from_uri(folder)
    assert {f.rsplit("/", 1)[0] for f in files} == {folder}
    assert {f.base_name for f in system.get_file_info(fs.FileSelector(path))} == {f.rsplit("/", 1)[1] for f in files}


def test_token_files_of_no_documents(no_documents):
    assert token_files.token_report(no_documents, VOCABULARY).count() == 0


def test_one_document_of_each_near_duplicate_group_stays(odd_documents):
    groups = {r.component_id for r in simhash.near_duplicate_report(odd_documents).collect()}
    kept = simhash.keep_representatives(odd_documents).withColumn("known", F.col("doc_id").isNotNull()).collect()
    assert {r.doc_id for r in kept if r.known} == groups - {None}
    assert len(kept) == len(groups) + 1  # two different texts have id 11
