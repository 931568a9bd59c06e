"""Number the rows of a sorted table without gaps, without sorting it in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.sources.catalog import stored


def with_position(rows: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """``rows`` plus their place in ``order``, from 1.

    Rows are dealt to ranges of the order and stored.  Each range is counted;
    the counts, one for each task, say at which number the next range starts.
    Rows that ``order`` leaves equal are told apart by all their columns, so a
    common value is shared out as well.
    """
    order = (*order, F.xxhash64(*rows.columns))
    ranged = stored(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    counts = sorted((r["_range"], r["n"]) for r in ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).collect())
    before = accumulate((n for _, n in counts), initial=0)
    starts = F.create_map(*[F.lit(x) for (i, _), start in zip(counts, before) for x in (i, start)]) if counts else F.lit(None)
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    start = F.element_at(starts, F.col("_range")) if counts else F.lit(0)
    return ranged.withColumn(name, (start + place).cast("bigint")).drop("_range")
