"""License scan and benchmark decontamination against plain searches of every place."""

import hashlib
import random
import re

import pytest

from staffwise.llm import decontamination, licenses

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

LICENSED = [
    # Made up for this test.
    "Released under the MIT License. See MIT-license, mit\nLICENSE and the GNU  General Public License v3",
    "CC BY-NC 4.0, cc: by; cc by cc by",
    "apache license apache license general public license gnu",
    "x " * 50 + licenses.NOTICES[8].text + " y" * 50,
    # One word in ten of the notice is another.
    " ".join("other" if i % 10 == 5 else w for i, w in enumerate(licenses.NOTICES[8].text.split())),
    "permission to use the software",
]


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def places(text, phrase):
    found, phrase = words(text), phrase.split()
    return [i for i in range(len(found)) if found[i : i + len(phrase)] == phrase]


def test_base_licenses_match_search_of_every_place(spark, odd_texts):
    texts = [*odd_texts, *LICENSED]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licenses.license_scan(rows).collect():
        found = {t.label: places(texts[row.doc_id], t.text) for t in licenses.NAMES}
        starts = sorted(i for several in found.values() for i in several)
        assert row.n_words == len(words(texts[row.doc_id]))
        assert (row.n_base, row.first_word, row.last_word) == (len(starts), *((starts[0], starts[-1]) if starts else (None, None)))
        assert row.base_labels == ",".join(sorted(label for label, several in found.items() if several))
        assert 0 <= row.score <= 1 and set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))


def test_every_notice_is_found_under_its_own_label(spark):
    notices = [t for t in licenses.NOTICES if not t.phrase]
    rows = spark.createDataFrame([(i, f"x y z {t.text} x y z") for i, t in enumerate(notices)], "doc_id long, text string")
    for row in licenses.license_scan(rows).collect():
        assert (row.labels, row.score) == (notices[row.doc_id].label, 1)


def test_notices_are_found_in_every_block_that_holds_enough_words(spark):
    rows = spark.createDataFrame(list(enumerate(LICENSED)), "doc_id long, text string")
    template = licenses.NOTICES[8]
    wanted = set(words(template.text))
    size = len(words(template.text))
    for row in licenses.find_templates(rows, (template,)).collect():
        text = words(LICENSED[row.doc_id])
        blocks = {i for i in range(max(1, len(text) - size + 1)) if len(wanted & set(text[i : i + size])) >= 0.8 * len(wanted)}
        assert {i for p in row.places for i in range(p.start, p.start + max(1, p.n - size + 1))} == blocks
    labels = {r.doc_id: r.labels for r in licenses.license_scan(rows).collect()}
    assert labels[3] == labels[4] == "mit" and labels[5] == ""


@pytest.mark.parametrize("block_chars", [2_000_000, 100])
def test_contamination_matches_search_of_every_window(spark, odd_texts, block_chars):
    texts = [*odd_texts, "q w e", "a q W-E r"]
    items = [(1, " ".join(odd_texts[8].split()[5:30])), (2, " ".join(odd_texts[20].split()[:10])), (3, "q w e"), (10, odd_texts[-4]), (4, None), (5, ""), (None, "q w e"), (3, "q w e")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        text = words(text)
        for i in range(max(1, len(text) - 9) if text and item is not None else 0):
            windows.setdefault(tuple(text[i : i + 10]), set()).add(str(item))
    found = decontamination.find_contamination(rows, benchmark, block_chars=block_chars)
    assert found.count() == len(texts)
    for row in found.collect():
        text, hit, names = words(texts[row.doc_id]), set(), set()
        for window, own in windows.items():
            for i in range(len(text) - len(window) + 1):
                if tuple(text[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= own
        assert {i for s in row.shared_spans for i in range(s.start, s.end)} == hit
        assert sorted(row.shared_items) == sorted(names) and row.shared_n_words == len(text)


def test_contamination_report_digests_the_item_ids(spark):
    rows = spark.createDataFrame([(1, "one two"), (2, "three")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, "two"), (9, "one"), (7, "one two")], "item_id long, text string")
    first, second = sorted(decontamination.contamination_report(rows, benchmark).collect())
    assert (first.n_hit, first.n_items, first.contaminated) == (2, 3, True)
    assert first.items_sha256 == hashlib.sha256(b"10,7,9").hexdigest()
    assert (second.n_hit, second.items_sha256, second.contaminated) == (0, hashlib.sha256(b"").hexdigest(), False)


def test_containment_asks_for_enough_shingles_in_one_window(spark):
    item = [f"w{i}" for i in range(20)]
    split = " ".join(item[:12]) + " x" * 40 + " " + " ".join(item[8:])
    rows = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item[:15])), (3, split)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.find_contamination(rows, benchmark, containment=0.5)
    assert {r.doc_id: len(r.shared_items) for r in found.collect()} == {1: 1, 2: 1, 3: 0}


def test_prefix_words_skip_no_item():
    rng = random.Random(8)
    for _ in range(500):
        item = [b"%d" % rng.randrange(30) for _ in range(rng.randint(1, 30))]
        text = [b"%d" % rng.randrange(30, 40) for _ in range(5)]
        for _ in range(3):
            begin = rng.randrange(len(item))
            text += item[begin : begin + rng.randint(5, 30)]
        index = decontamination.ShingleIndex({"1": [item]}, {b"%d" % i: rng.randrange(5) for i in range(30)}, 4, rng.random())
        found = index.search(text)
        index.prefix_words = set(text)  # searches every text
        assert index.search(text) == found


def test_dense_places_match_a_search_of_every_window():
    rng = random.Random(6)
    for _ in range(300):
        item = [b"%d" % i for i in range(rng.randint(10, 40))]
        index = decontamination.ShingleIndex({"1": [item]}, {}, 10, rng.random())
        places = sorted((rng.randrange(120), rng.randrange(len(item) - 9), 10) for _ in range(rng.randint(0, 60)))
        windows = [[p for p in places if begin <= p[0] <= begin + len(item) - 10] for begin in range(120)]
        dense = {p for w in windows if len({p[1] for p in w}) >= index.need[0] for p in w}
        assert index._dense(0, places) == [p for p in places if p in dense]


def test_odd_and_empty_tables(odd_documents, no_documents, no_benchmark):
    assert licenses.license_scan(odd_documents).count() == odd_documents.count()
    assert licenses.license_scan(no_documents).count() == 0
    assert decontamination.contamination_report(no_documents, no_benchmark).count() == 0
    clean = decontamination.contamination_report(odd_documents, no_benchmark)
    assert clean.where("contaminated").count() == 0 and clean.count() == odd_documents.count()
