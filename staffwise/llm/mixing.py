"""Mix sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times.  The
documents of a source are put in order, their expected copies are summed up
from the first one, and one random offset is added; a document is emitted once
for each whole number that its sum crosses.  So each is taken the expected
number of times, rounded up or down, and any stretch of the order gets its due
share.  The order goes by size class, which keeps the words taken close to the
target, and then by hash.

A running sum over a source would gather all its rows in one task.  Instead,
size classes are cut into parts of bounded size, the parts' counts are summed
up (a small table), and rows are numbered within their part.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staffwise.llm.storage import stored

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
#: Rows numbered in one group.
PART_ROWS = 20_000
#: Size classes for each doubling of the size.
CLASSES = 4


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Target words of each source; ``sizes`` has source and source_size, one row each.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the words of all.  No target exceeds ``most_copies`` times its source; what
    is above goes to the others by weight.  Sorted by the level at which they
    are full, the full sources come first, so running sums settle all at once.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)))
    full = (most_copies * F.col("source_size")).cast("double")
    earlier = Window.orderBy(F.col("full") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    levelled = weighed.withColumn("full", full).withColumn("level", level).withColumn("is_full", F.col("full") <= F.col("level") * F.col("weight"))
    common = F.max(F.when(~F.col("is_full"), F.col("level"))).over(everything)
    return levelled.select("source", "source_size", F.when(F.col("is_full"), F.col("full")).otherwise(common * F.col("weight")).alias("target"))


def add_copies(documents: DataFrame, order: list[str], seed: int = 42) -> DataFrame:
    """``documents`` plus source_size, target and copies (how often the mix takes the row).

    ``documents`` has the columns source and size, and those in ``order``,
    whose hash orders rows of like size; rows equal in them and in size are
    interchangeable.  A document without words may be copied, which adds
    nothing.  Existing columns with the names of added ones are replaced.
    """
    source = documents.drop("source_size", "target", "copies")
    rows = source.withColumns({
        "_class": F.floor(F.log2(F.col("size") + 1.0) * CLASSES).cast("int"),
        "_hash": F.xxhash64(F.lit(seed), *order),
    })
    classes = stored(rows.groupBy("source", "_class").agg(F.sum("size").alias("words"), F.count("*").alias("n")), "size-classes")
    targets = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")))
    offset = (F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1024)) + 0.5) / 1024
    plan = classes.select(F.col("source").alias("_source"), F.col("_class").alias("_own_class"), F.ceil(F.col("n") / PART_ROWS).alias("_parts")).join(
        targets.withColumn("_offset", offset), F.col("_source").eqNullSafe(F.col("source"))
    ).drop("source")
    parted = rows.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_class") == F.col("_own_class"))).withColumn(
        "_part", F.pmod(F.col("_hash"), F.col("_parts"))
    ).drop("_source", "_own_class", "_parts")
    counts = parted.groupBy("source", "_class", "_part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("source").orderBy("_class", "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("source").alias("_source"), F.col("_class").alias("_own_class"), F.col("_part").alias("_own_part"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"),
    )
    numbered = parted.withColumn("_number", F.row_number().over(Window.partitionBy("source", "_class", "_part").orderBy("_hash", "size"))).join(
        starts,
        F.col("source").eqNullSafe(F.col("_source")) & (F.col("_class") == F.col("_own_class")) & (F.col("_part") == F.col("_own_part")),
    )
    expected = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    crossed = lambda number: F.floor(F.col("_offset") + number * expected)
    last = F.col("_before") + F.col("_number")
    copies = F.least(crossed(last) - crossed(last - 1), F.ceil(expected)).cast("long")
    return numbered.select(*source.columns, "source_size", "target", copies.alias("copies"))


def mix_sources(documents: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``documents`` (doc_id, text, source, ...) as often as it is taken."""
    sized = documents.select(F.struct("*").alias("row"), "source", "doc_id", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"))
    taken = add_copies(sized, ["doc_id", "text_hash"]).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixing_report(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, size (words), source_size, target (of its source), taken (words in the mix)."""
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash")), "document-sizes")
    mixed = add_copies(sized, ["doc_id", "text_hash"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
