"""Ranking rows inside groups without funnelling a hot group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.sources.catalog import stored


def nth_distinct_rows(
    rows: DataFrame, group: str, value: str, id_col: str, n: int
) -> DataFrame:
    """Rows whose ``value`` is their group's n-th highest distinct value, where
    only rows of *other* ids count as competitors.

    A row e (id i, value s, group g) qualifies when exactly ``n - 1`` distinct
    values greater than s are held, in g, by a row whose id is not i.  Rows
    with a NULL group or value never qualify.

    Plan: distinct (group, value) pairs come from a partial aggregation, and
    only the top ``M`` values per group are ranked, with ``M = n + R`` where
    ``R`` is the largest number of values one id holds alone in one group.
    A value held only by i can hide at most R competitors from i, so no row
    outside the top M can qualify.  The filtered ``row_number`` lets Spark
    apply a partial per-partition group limit before the shuffle, so even a
    group holding most rows sends only M candidates per partition.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    base = rows.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    values = stored(
        base.groupBy(group, value).agg(F.min(id_col).alias("_min_id"), F.max(id_col).alias("_max_id")), "group-values"
    )
    sole = values.where(F.col("_min_id") == F.col("_max_id"))
    most_alone = sole.groupBy(group, "_min_id").count().agg(F.max("count")).first()[0]
    limit = n + int(most_alone or 0)

    order = Window.partitionBy(group).orderBy(F.col(value).desc())
    top = stored(values.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= limit), "top-values")
    candidates = base.join(top.select(group, value, "_rank"), [group, value])

    # Values above a candidate's own that only the candidate's id holds.
    hidden = (
        candidates.select(group, id_col, F.col("_rank").alias("_own_rank"))
        .distinct()
        .join(
            top.where(F.col("_min_id") == F.col("_max_id")).select(
                group, F.col("_min_id").alias(id_col), F.col("_rank").alias("_sole_rank")
            ),
            on=[group, id_col],
            how="inner",
        )
        .where(F.col("_sole_rank") < F.col("_own_rank"))
        .groupBy(group, id_col, "_own_rank")
        .agg(F.count(F.lit(1)).alias("_hidden"))
    )
    return (
        candidates.join(
            hidden.withColumnRenamed("_own_rank", "_rank"),
            on=[group, id_col, "_rank"],
            how="left",
        )
        .where(F.col("_rank") - 1 - F.coalesce(F.col("_hidden"), F.lit(0)) == n - 1)
        .drop("_rank", "_hidden")
    )
