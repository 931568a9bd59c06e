"""Words of a text as the scans see them: ASCII letters in lower case, digits and all non-ASCII characters."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.batches import map_columns

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def scan_words(text: str | None) -> list[bytes]:
    """Words in UTF-8.  Only A-Z change case; null has no words."""
    return _WORD.findall(text.encode("utf-8", "surrogatepass").lower()) if text else []


def document_frequency(documents: DataFrame, vocabulary: Iterable[bytes], text: str = "text") -> dict[bytes, int]:
    """In how many documents each word of a bounded vocabulary occurs."""
    vocabulary = frozenset(vocabulary)

    def start():
        def count(columns: dict) -> dict:
            seen: Counter = Counter()
            for value in columns["text"]:
                seen.update(vocabulary.intersection(scan_words(value)))
            return {"word": list(seen), "n": list(seen.values())}

        return count

    counts = map_columns(documents.select(F.col(text).alias("text")), start, "word binary, n long")
    found = {bytes(row.word): row.n for row in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {word: found.get(word, 0) for word in vocabulary}
