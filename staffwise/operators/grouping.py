"""Comparing a row with aggregates of its own group.

Correlated subqueries such as "salary above the department's mean" are
decorrelated into an aggregate joined back on the group key.  The aggregate is
partly computed before the shuffle, so a hot group - one department holding a
large share of all rows - never lands in a single task.  It is stored before
it is joined back: Spark then knows its size and broadcasts it when it is
small, and otherwise adaptive execution can split a hot group's rows over
tasks, which it does not do for a join fed by an aggregation.  A window over
the group would instead push every row of the hot group through one task.

Rows whose group key is NULL are dropped first: an equality correlation never
matches NULL, while ``groupBy`` would make NULL a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.functions.columns import wide_sum
from staffwise.sources.catalog import stored


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def non_null_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    cond = None
    for k in _keys(keys):
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def group_stats(df: DataFrame, keys: str | Sequence[str], **aggs: Column) -> DataFrame:
    """One row per non-NULL group key with the named aggregates."""
    ks = _keys(keys)
    return non_null_keys(df, ks).groupBy(*ks).agg(*[a.alias(n) for n, a in aggs.items()])


def attach_group_stats(df: DataFrame, keys: str | Sequence[str], **aggs: Column) -> DataFrame:
    """Every row with a non-NULL key, plus its group's aggregates as columns."""
    ks = _keys(keys)
    return non_null_keys(df, ks).join(stored(group_stats(df, ks, **aggs), "group-stats"), ks)


def above_group_mean(value: str = "salary", total: str = "group_sum", count: str = "group_n") -> Column:
    """``value`` strictly above the exact group mean ``total / count``.

    Tested as ``value * count > total``, which needs no division and no rounding.
    NULL values and groups without values give NULL (not above).
    """
    return F.col(value) * F.col(count) > F.col(total)


def has_other_member(id_col: str = "employee_id", min_id: str = "group_min_id", max_id: str = "group_max_id") -> Column:
    """Some row of the group carries an id other than this row's id.

    From the group's smallest and largest id: another id exists unless both
    equal this row's id (a repeated copy of the same row is not another member).
    """
    own = F.col(id_col)
    return ~((F.col(min_id) == own) & (F.col(max_id) == own))


def overall_sum_and_count(df: DataFrame, value: str = "salary") -> tuple[Column, Column]:
    """The sum and the count of non-NULL ``value`` over all rows, as two columns
    backed by one scalar subquery: Spark runs the aggregation once, before the
    main query, and substitutes the values (no join, no second scan)."""
    totals = df.agg(F.struct(wide_sum(value).alias("total"), F.count(value).alias("n"))).scalar()
    return totals.getField("total"), totals.getField("n")


#: Different keys that one task may hold in memory, and from how many rows on that matters.
KEYS_PER_TASK = 250_000
MANY_ROWS = 1_000_000


def dealt(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` with equal ``keys`` in one task, for a grouping, window or join on nearly unique keys.

    Spark sizes tasks by bytes, and 64 MB of short keys are more than a task
    can group in memory.  Here the number of tasks follows the number of rows.
    Tables below ``MANY_ROWS`` stay as they are.  ``rows`` saves counting, and
    gives both sides of a join the same tasks.
    """
    rows = df.count() if rows is None else rows
    return df if rows < MANY_ROWS else df.repartition(ceil(rows / KEYS_PER_TASK), *keys)
