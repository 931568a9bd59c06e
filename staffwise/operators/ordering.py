"""Optional result ordering.

Reports return unordered results by default: a global order needs a
range-partitioning shuffle and a sort of the whole result, which consumers
that aggregate, join or write the result do not need.  With ``ordered=True``
a report sorts before its final projection, so it can order by columns it does
not return (last name, then first name, rather than the joined full name).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def sorted_by(df: DataFrame, ordered: bool, *keys: Column | str) -> DataFrame:
    """``df`` sorted by ``keys`` when ``ordered``, else unchanged."""
    return df.orderBy(*keys) if ordered else df


def by_name(df: DataFrame, ordered: bool, last: str = "last_name", first: str = "first_name") -> DataFrame:
    """Sort by last name, then first name, when ``ordered``."""
    return sorted_by(df, ordered, last, first)
