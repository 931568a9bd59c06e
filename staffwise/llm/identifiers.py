"""Find personal data in texts: mail and network addresses, card and phone numbers, disguised ones included.

Plain identifiers are found in the text as it stands.  Disguised ones, such as
``bob [at] example (dot) com``, numbers spelled as words, or letters of another
script that look the same, are found after a chain of transducers has undone
the disguise.  Each transducer remembers which characters every part of its
output came from, so what is found in the last output is traced back through
the chain to its place in the text.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from staffwise.llm.batches import map_columns

KINDS = ("email", "ip", "card", "phone")

_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters that look like Latin ones: Cyrillic, then Greek.
LOOKALIKES = dict(zip("аеорсухіјѕһԁԛԝАВЕКМНОРСТУХІЈЅ" + "οναΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijshdqwABEKMHOPCTYXIJS" + "ovaABEZHIKMNOPTYX"))
#: Characters without width: soft hyphen, joiners and marks, byte order mark.
_INVISIBLE = "­​-‏⁠﻿"
#: Full-width forms, mathematical and circled letters and digits, and digits of other scripts have plain equivalents.
_DRESSED = "！-～①-⑨٠-٩۰-۹०-९\U0001d400-\U0001d7ff"
_CHARACTER = re.compile(f"[{''.join(LOOKALIKES)}{_INVISIBLE}{_DRESSED}]")

#: The digits 0 to 9 in English, German, French and Spanish.
SPELLED_DIGITS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_OF = {word: str(i) for line in SPELLED_DIGITS for i, word in enumerate(line.split())} | {"plus": "+"}
_DIGIT_WORD = "(?:" + "|".join(sorted(_DIGIT_OF.keys() - {"plus"}, key=len, reverse=True)) + ")"
#: Spelled digits count from this many in a row; fewer are ordinary words.
_DIGIT_RUN = re.compile(rf"\b(?:plus\s+)?{_DIGIT_WORD}(?:[\s,-]+{_DIGIT_WORD}){{6,}}\b", re.IGNORECASE)
_DIGIT_STEP = re.compile(r"(\w+)(?:[\s,-]+(?=\w))?")

_OPEN, _CLOSE = r"\s*[\[({<]\s*", r"\s*[\])}>]\s*"
#: Ends of addresses that tell a spelled address from words about a dot.
_ENDS = "(?:com|org|net|edu|gov|info|io|eu|uk|us|ca|au|de|at|ch|fr|be|es|mx|ar)"
#: Words for "at" and "dot" in brackets, or bare; a bare "at" needs the rest of an address after it.
_SIGN = re.compile(
    rf"{_OPEN}(?P<at>at|@|arroba|arobase){_CLOSE}|{_OPEN}(?:dot|punkt|point|punto|\.){_CLOSE}"
    rf"|(?<=\w)\s+(?P<bare>at)\s+(?=[\w-]+(?:\s+dot\s+[\w-]+)*?(?:\s+dot\s+|{_OPEN}dot{_CLOSE}|\.){_ENDS}\b)|(?<=\w)\s+dot\s+(?=\w)",
    re.IGNORECASE,
)


class Rewritten:
    """Output of a transducer: ``text``, and where each part of it came from."""

    def __init__(self, source: str, changes: Iterator[tuple[int, int, str]]):
        """``changes``: begin and end in ``source``, and what stands there instead; in order, without overlap."""
        #: For each part: its place in the output, its begin and end in the source, and whether it is a copy.
        self.parts: list[tuple[int, int, int, bool]] = []
        pieces, at, size = [], 0, 0
        for begin, end, output in changes:
            for piece, a, b, copy in ((source[at:begin], at, begin, True), (output, begin, end, False)):
                if piece:
                    self.parts.append((size, a, b, copy))
                    pieces.append(piece)
                    size += len(piece)
            at = end
        self.changed = at > 0
        self.parts.append((size, at, len(source), True))
        self.text = "".join([*pieces, source[at:]])

    def origin(self, begin: int, end: int) -> tuple[int, int]:
        """The characters of the source that ``text[begin:end]`` came from."""
        places = []
        for place in (begin, end - 1):
            at, low, high, copy = self.parts[bisect_right(self.parts, place, key=lambda part: part[0]) - 1]
            places.append((low + place - at, low + place - at + 1) if copy else (low, high))
        return places[0][0], places[1][1]


def _plain_characters(text: str) -> Iterator[tuple[int, int, str]]:
    for found in () if text.isascii() else _CHARACTER.finditer(text):
        character = found[0]
        digit = unicodedata.digit(character, None)
        plain = LOOKALIKES.get(character) or (str(digit) if digit is not None else unicodedata.normalize("NFKC", character))
        yield *found.span(), plain if plain.isascii() else "" if unicodedata.category(character) == "Cf" else character


def _digits(text: str) -> Iterator[tuple[int, int, str]]:
    for run in _DIGIT_RUN.finditer(text):
        for word in _DIGIT_STEP.finditer(text, *run.span()):
            yield *word.span(), _DIGIT_OF[word[1].lower()]


def _signs(text: str) -> Iterator[tuple[int, int, str]]:
    for found in _SIGN.finditer(text):
        yield *found.span(), "@" if found["at"] or found["bare"] else "."


#: The chain of transducers: look-alike characters, spelled digits, "at" and "dot".
CHAIN: tuple[Callable[[str], Iterator[tuple[int, int, str]]], ...] = (_plain_characters, _digits, _signs)


def _passes_luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Searched from each ``@``, so that long runs of letters are read once."""
    at, done = text.find("@"), 0
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL_CHARACTERS:
            begin -= 1
        if begin < at and (domain := _DOMAIN.match(text, at + 1)):
            yield begin, domain.end()
            done = domain.end()
        at = text.find("@", max(done, at + 1))


def find_identifiers(text: str) -> list[tuple[int, int, int]]:
    """Plain identifiers as (start, place in ``KINDS``, end), in order."""
    found = [(begin, 0, end) for begin, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() >= 14 else ""
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def find_disguised(text: str) -> list[tuple[int, int, int]]:
    """Identifiers that show only once disguises are undone, as (start, place in ``KINDS``, end) in ``text``."""
    steps: list[Rewritten] = []
    plain = text
    for transducer in CHAIN:
        step = Rewritten(plain, transducer(plain))
        if step.changed:
            steps.append(step)
            plain = step.text
    found = []
    for begin, kind, end in find_identifiers(plain) if steps else ():
        shown = plain[begin:end]
        for step in reversed(steps):
            begin, end = step.origin(begin, end)
        if text[begin:end] != shown:
            found.append((begin, kind, end))
    return found


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{begin}:{end}" for begin, kind, end in spans)


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    The numbers and the hash are of plain identifiers; ``spans`` has the
    disguised ones as well, unless they overlap a plain one.  A span is written
    ``kind:start:end`` in characters, end exclusive.  A null text is empty and
    has no spans.
    """

    def start():
        def find(columns: dict) -> dict:
            out: dict[str, list] = {name: [] for name in ("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")}
            for doc_id, text in zip(columns["doc_id"], columns["text"]):
                base = find_identifiers(text or "")
                added = [s for s in find_disguised(text or "") if not any(s[0] < b[2] and b[0] < s[2] for b in base)]
                numbers = [sum(kind == i for _, kind, _ in base) for i in range(len(KINDS))]
                row = (doc_id, *numbers, hashlib.sha256(_written(base).encode()).hexdigest(), _written(sorted(base + added)))
                for name, value in zip(out, row):
                    out[name].append(value)
            return out

        return find

    return map_columns(documents.select("doc_id", "text"), start, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
