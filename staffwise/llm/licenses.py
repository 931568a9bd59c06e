"""License scan: an exact set-similarity join of license templates with every text block.

A template is a set of words with a containment threshold.  A text block is a
run of as many words as the template has, at any place of a document (a
shorter document is one block).  The join finds every block that contains at
least the threshold share of the template's distinct words:

* words are put in one global order, rarest in the corpus first;
* *prefix filter*: a block that reaches ``need`` of ``m`` words must hold one
  of the template's ``m - need + 1`` rarest, so only places near such a word
  are looked at;
* *length filter*: a document with fewer than ``need`` words holds no block;
* *positional filter*: ``need`` words fit into a block only if they stand within
  its length, so stretches without so many template words close together are
  passed over;
* the remaining blocks are counted exactly with a sliding window.

The templates are a small fixed collection, so they travel with the tasks and
the documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.batches import map_columns
from staffwise.llm.words import document_frequency, scan_words


@dataclass(frozen=True)
class Template:
    """``phrase``: the words must also stand in this order, without others between them."""

    label: str
    text: str
    threshold: float = 0.8
    phrase: bool = False


def phrase(label: str, text: str) -> Template:
    return Template(label, text, 1.0, True)


#: Names by which texts refer to a license.
NAMES = (
    phrase("gpl", "gnu general public license"),
    phrase("apache", "apache license"),
    phrase("cc-by", "cc by"),
    phrase("mit", "mit license"),
)

#: Further names, and the notices that the licenses ask to be repeated.
NOTICES = (
    phrase("cc-by-nc", "cc by nc"),
    phrase("cc-by-sa", "cc by sa"),
    phrase("cc-by", "creative commons attribution"),
    phrase("cc0", "cc0 1 0 universal"),
    phrase("lgpl", "gnu lesser general public license"),
    phrase("mpl", "mozilla public license"),
    phrase("bsd", "bsd license"),
    phrase("all-rights-reserved", "all rights reserved"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    phrase("agpl", "gnu affero general public license"),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means.",
    ),
)

#: Places of a document: template number, first word, number of words, share of the template's words found.
PLACES = "array<struct<template:int,start:long,n:long,containment:double>>"


class _Compiled:
    """A template's words by their place in the global order."""

    def __init__(self, number: int, template: Template, frequency: dict[bytes, int]):
        self.number, self.phrase = number, template.phrase
        self.words = scan_words(template.text)
        order = sorted(set(self.words), key=lambda w: (frequency.get(w, 0), w))
        self.rank = {word: i for i, word in enumerate(order)}
        self.need = max(1, math.ceil(template.threshold * len(order) - 1e-9))
        self.prefix = order[: len(order) - self.need + 1]

    def places(self, words: list[bytes], hits: list[int]) -> list[dict]:
        """Runs of qualifying blocks.  ``hits``: ascending places of this template's prefix words."""
        n = len(self.words)
        if len(words) < self.need:
            return []
        found: list[dict] = []
        done = 0  # block starts below are settled
        last = max(0, len(words) - n)
        i = 0
        while i < len(hits):
            begin, end = max(done, hits[i] - n + 1), min(last, hits[i])
            while i + 1 < len(hits) and hits[i + 1] - n + 1 <= end + 1:
                i += 1
                end = min(last, hits[i])
            i += 1
            if begin <= end:
                found += self._slide(words, begin, end)
                done = end + 1
        return found

    def _slide(self, words: list[bytes], begin: int, end: int) -> list[dict]:
        n, rank = len(self.words), self.rank
        if self.phrase:
            return [self._place(s, n, 1.0) for s in range(begin, end + 1) if words[s : s + n] == self.words]
        ranks = [rank.get(word, -1) for word in words[begin : end + n]]
        places = [i for i, r in enumerate(ranks) if r >= 0]
        if all(last - first >= n for first, last in zip(places, places[self.need - 1 :])):
            return []
        counts, distinct = [0] * len(rank), 0
        found: list[dict] = []
        for i, new in enumerate(ranks):
            if new >= 0:
                counts[new] += 1
                distinct += counts[new] == 1
            old = ranks[i - n] if i >= n else -1
            if old >= 0:
                counts[old] -= 1
                distinct -= counts[old] == 0
            if distinct < self.need or (i < n - 1 and i < len(ranks) - 1):
                continue
            start, share = begin + max(0, i - n + 1), distinct / len(rank)
            if found and start <= found[-1]["start"] + found[-1]["n"] - n + 1:  # the next block of the same run
                found[-1]["n"] = start + n - found[-1]["start"]
                found[-1]["containment"] = max(found[-1]["containment"], share)
            else:
                found.append(self._place(start, min(n, len(words)), share))
        return found

    def _place(self, start: int, n: int, share: float) -> dict:
        return {"template": self.number, "start": start, "n": n, "containment": share}


def find_templates(documents: DataFrame, templates: tuple[Template, ...], text: str = "text") -> DataFrame:
    """``documents`` without the text, plus ``n_words`` and ``places`` (see ``PLACES``), ordered by template and start.

    Overlapping blocks of one template are reported as one place.  A null or
    empty text has no words and no places.  Rows are neither merged nor
    dropped; other columns named ``n_words`` or ``places`` are replaced.
    """
    frequency = document_frequency(documents, {w for t in templates for w in scan_words(t.text)}, text)
    compiled = [_Compiled(i, t, frequency) for i, t in enumerate(templates)]
    by_prefix: dict[bytes, list[_Compiled]] = defaultdict(list)
    for item in compiled:
        for word in item.prefix:
            by_prefix[word].append(item)
    prefix_words = frozenset(by_prefix)

    def search(value: str | None) -> tuple[int, list[dict]]:
        words = scan_words(value)
        if prefix_words.isdisjoint(words):
            return len(words), []
        hits: dict[int, list[int]] = defaultdict(list)
        for at, word in enumerate(words):
            if word in prefix_words:
                for item in by_prefix[word]:
                    hits[item.number].append(at)
        return len(words), [p for number in sorted(hits) for p in compiled[number].places(words, hits[number])]

    def start():
        def scan(columns: dict) -> dict:
            found = [search(value) for value in columns.pop(text)]
            return columns | {"n_words": [n for n, _ in found], "places": [p for _, p in found]}

        return scan

    source = documents.drop("n_words", "places")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != text)
    return map_columns(source, start, f"{kept}, n_words long, places {PLACES}".removeprefix(", "))


def license_scan(documents: DataFrame) -> DataFrame:
    """Licenses named or quoted in each document.

    Returns doc_id, n_words, n_base (places that name one of the four base
    licenses), first_word and last_word (smallest and largest start of such a
    place, null without one), base_labels, labels (with those of notices and
    further names; distinct, sorted, comma-joined), score (highest containment
    found, 0 without a license) and places.
    """
    labels = F.array(*[F.lit(t.label) for t in NAMES + NOTICES])
    places = F.col("places")
    base = F.filter(places, lambda p: p["template"] < len(NAMES))
    names = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda p: F.get(labels, p["template"])))), ",")
    return find_templates(documents.select("doc_id", "text"), NAMES + NOTICES).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["start"])).alias("last_word"),
        names(base).alias("base_labels"),
        names(places).alias("labels"),
        F.coalesce(F.array_max(F.transform(places, lambda p: p["containment"])), F.lit(0.0)).alias("score"),
        "places",
    )
