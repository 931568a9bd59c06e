"""Personal data against plain patterns, and disguised identifiers.  All identifiers here are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from staffwise.llm.identifiers import CHAIN, KINDS, Rewritten, find_disguised, find_identifiers, personal_data_report

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def found_plainly(text: str) -> list[str]:
    spans = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(digits[::-1])]
            if {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }[kind]:
                spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [s for *_, s in sorted(spans)]


def test_plain_identifiers_match_the_patterns(spark, odd_texts):
    rng = random.Random(3)
    parts = ["a@b.c", "@", ".", "x_y", "%+-", "4111 1111-1111 1111", "4111111111111111", "+1 (555) 010-9999", "10.0.0.255", "1.2.3.4.5.6.7.8", "0001.2.3.256", "+", "-", " ", "é", "7", "(", "b.c", "99"]
    texts = [*odd_texts[:-1], *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)), "9" * 6000, "a" * 100_000 + "@", "+1" + "(" * 50_000]
    rows = personal_data_report(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, spans string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        plain = found_plainly(texts[row.doc_id] or "") if row.doc_id < len(texts) - 3 else []
        assert row.base_sha256 == hashlib.sha256(",".join(plain).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(kind) for s in plain) for kind in KINDS]
        assert {*plain} <= {*row.spans.split(",")}


@pytest.mark.parametrize(("disguised", "kind"), [
    ("bob [at] example (dot) com", "email"),
    ("bob.b AT example dot co dot uk", "email"),
    ("bob at example.com", "email"),
    ("bоb@exаmple.com", "email"),
    ("ｂob＠example．com", "email"),
    ("bob@exam​ple.com", "email"),
    ("10 dot 0 dot 0 dot 17", "ip"),
    ("plus one five five five zero one zero nine nine nine nine", "phone"),
    ("plus eins fünf fünf fünf null eins null neun neun neun neun", "phone"),
    ("four one one one one one one one one one one one one one one one", "card"),
    ("４111 1111 1111 111١", "card"),
])
def test_disguised_identifiers_are_traced_to_their_place(disguised, kind):
    for before, after in (("", ""), ("ае write to: ", ", é thanks"), ("(​", ")")):
        text = before + disguised + after
        assert find_disguised(text) == [(len(before), KINDS.index(kind), len(before) + len(disguised))]


@pytest.mark.parametrize("text", [
    "We met at noon. Connect dot one to dot two, at most.", "one two three", "Look at the dot on page 4.", "москва 2024", "a (at) b", "",
    "seven eight nine ten, and at home", "plain bob@example.com, 10.0.0.1 and +1 555 010 9999",
])
def test_ordinary_text_has_no_disguised_identifiers(text):
    assert find_disguised(text) == []


def test_outputs_trace_back_through_the_chain():
    text = "xа [at] １ one two three four five six seven (dot) ​!"
    for transducer in CHAIN:
        step = Rewritten(text, transducer(text))
        for i, character in enumerate(step.text):
            begin, end = step.origin(i, i + 1)
            assert text[begin:end] == character or end - begin >= 1 and character in "a1234567@.!"
        text = step.text
    assert find_identifiers("a@b.c") == [(0, 0, 5)]


def test_no_documents(spark, no_documents):
    assert personal_data_report(no_documents).count() == 0
