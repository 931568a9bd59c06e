"""Texts that differ by a single typing error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def edit_keys(text: Column) -> Column:
    """Up to six numbers for a text, of which any two texts at most one edit apart share one.

    The shorter text is cut into thirds.  The edit lies in one of them, so both
    texts agree on all that stands before and after it.  Every text is keyed as
    the shorter one, or one of equal length, and as the longer one.
    """
    keys = []
    for longer in (0, 1):
        size = F.length(text) - longer
        cuts = [F.lit(0), F.floor(size / 3).cast("int"), F.floor(size * 2 / 3).cast("int"), size]
        keys += [
            F.when(size >= 0, F.xxhash64(size, F.lit(third), F.left(text, cuts[third]), F.right(text, size - cuts[third + 1])))
            for third in range(3)
        ]
    return F.array_compact(F.array(*keys))


def one_edit_apart(texts: DataFrame, column: str, within: Sequence[str] = ()) -> DataFrame:
    """Pairs of different texts of which one edit makes one the other: (``text``, ``other``), in both orders.

    An edit inserts, removes or replaces one code point.  ``texts`` holds each
    text once, or once for each value of the ``within`` columns, which then
    must be equal in a pair and come first in the result.  Further columns
    follow for both texts, those of the other one as ``other_<name>``.

    Only texts that share one of their ``edit_keys`` are compared.  If
    ``texts`` is partitioned by ``within``, no row moves to find them.
    """
    further = [c for c in texts.columns if c != column and c not in within]
    row = F.struct(F.col(column).alias("text"), *further)
    keyed = texts.where(F.col(column).isNotNull()).select(*within, row.alias("row"), F.explode(edit_keys(F.col(column))).alias("key"))
    alike = keyed.groupBy(*within, "key").agg(F.collect_list("row").alias("rows")).where(F.size("rows") > 1)
    near = F.filter("rows", lambda other: F.levenshtein(other["text"], F.col("row.text"), 1) == 1)
    pairs = alike.select(*within, "rows", F.explode("rows").alias("row")).select(*within, "row", F.explode(near).alias("other_row"))
    return pairs.select(
        *within, "row.text", F.col("other_row.text").alias("other"),
        *(f"row.{c}" for c in further), *(F.col(f"other_row.{c}").alias(f"other_{c}") for c in further),
    ).distinct()
