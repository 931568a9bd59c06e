"""Runs of consecutive calendar days and joins on shifted dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.operators.pairs import spread_join


def days_in_runs(days: DataFrame, day_col: str, min_len: int) -> DataFrame:
    """The distinct days of ``days`` that lie in a run of at least ``min_len``
    consecutive calendar days, all present (month and year ends do not break
    a run).

    Numbered in order, the days of one run all lie equally far from their
    number, so that distance names the run.  One task numbers the days: they are
    distinct, so the calendar bounds them (some 15,000 in 40 years), whatever
    the number of rows.
    """
    if min_len < 1:
        raise ValueError("min_len must be at least 1")
    day = F.col(day_col)
    present = days.where(day.isNotNull()).select(day).distinct()
    run = F.date_sub(day, F.row_number().over(Window.orderBy(day)))
    length = F.count(F.lit(1)).over(Window.partitionBy("_run"))
    return present.withColumn("_run", run).withColumn("_length", length).where(F.col("_length") >= min_len).select(day)


def offset_date_join(
    left: DataFrame, right: DataFrame, left_day: str, right_day: str, days: int
) -> DataFrame:
    """Pairs of rows whose ``right_day`` is exactly ``days`` calendar days after
    ``left_day``: an equi-join on the shifted date (no range join), spread over
    tasks by ``spread_join`` because a busy day pairs with every row of the next."""
    shifted = left.withColumn("_shifted_day", F.date_add(F.col(left_day), days))
    return spread_join(shifted, right, "_shifted_day", right_day).drop("_shifted_day")
