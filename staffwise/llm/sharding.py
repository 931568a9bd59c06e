"""Cut a corpus into shards of nearly equal bytes with sampled splitters.

Records are ordered by the hash of their text, so equal texts lie together.
Keys are sampled with a chance in proportion to the record's size; quantiles
of the sample split the order into many ranges of about equal size.  The
ranges are then measured exactly.  In an overfull one, each text with many
copies becomes a group of its own, divided by doc_id only to number its rows;
the other texts are divided by their hash.  The common texts are put into
shards first, whole unless one is larger than a shard.  Running sums over the
rest then fill every shard up to one level.

Only DataFrame functions are used; no step gathers a shard in one task.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staffwise.llm.storage import stored

SHARDS = 16
RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 32
#: Rows numbered in one group; a range or text with more is subdivided.
RANGE_ROWS = 1_000_000


def _splitters(rows: DataFrame, total: int, n_ranges: int, seed: int) -> list[int]:
    """Keys at the quantiles of a sample in which a record's chance grows with its size."""
    chance = F.col("size") * (n_ranges * SAMPLES_PER_RANGE / max(1, total))
    draw = F.pmod(F.xxhash64(F.lit(seed), "_key", "_tie"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(draw < chance).select("_key")
    place = F.ntile(n_ranges).over(Window.orderBy("_key"))
    found = sample.withColumn("range", place).groupBy("range").agg(F.min("_key").alias("key")).where("range > 1").collect()
    return sorted({r.key for r in found})


def _range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters at or below ``key``, looked up in two steps."""
    if not splitters:
        return F.lit(0)
    width = math.isqrt(len(splitters)) + 1
    groups = [splitters[i : i + width] for i in range(0, len(splitters), width)]
    longs = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    below = lambda bounds: F.size(F.filter(bounds, lambda b: b <= key))
    group = F.greatest(below(longs([g[0] for g in groups])) - 1, F.lit(0))
    return group * width + below(F.get(F.array(*[longs(g) for g in groups]), group))


def _parts(size: Column, n: Column, share: float) -> Column:
    """Into how many parts ``n`` rows of ``size`` bytes go."""
    return F.greatest(F.when(size <= 4 * share, F.lit(1)).otherwise(F.ceil(size / share)), F.ceil(n / RANGE_ROWS))


def _divided(ranged: DataFrame, share: float, seed: int) -> DataFrame:
    """``ranged`` plus ``_group`` and ``_part``: a common text is a group of its own, in parts that one task can number."""
    totals = F.sum("size").alias("bytes"), F.count("*").alias("n")
    measured = stored(ranged.groupBy("_range").agg(*totals), "ranges")
    overfull = measured.where(_parts(F.col("bytes"), F.col("n"), share) > 1)
    texts = ranged.join(F.broadcast(overfull.select("_range")), "_range", "left_semi").groupBy("_range", "_key").agg(*totals)
    large = stored(texts.where((F.col("bytes") > share) | (F.col("n") > RANGE_ROWS)), "large-texts")
    taken = large.groupBy("_range").agg(F.sum("bytes").alias("taken_bytes"), F.sum("n").alias("taken_n"))
    left = [F.col(c) - F.coalesce(f"taken_{c}", F.lit(0)) for c in ("bytes", "n")]
    others = overfull.join(taken, "_range", "left").select("_range", F.greatest(_parts(*left, share), F.lit(1)).alias("_others"))
    copies = large.select("_key", _parts(F.col("bytes"), F.col("n"), share).alias("_copies"))
    shared = F.pmod(F.xxhash64(F.lit(seed), "_key"), F.coalesce("_others", F.lit(1)))
    joined = ranged.join(F.broadcast(copies), "_key", "left").join(F.broadcast(others), "_range", "left")
    common = F.col("_copies").isNotNull()
    return joined.withColumns({
        "_common": common, "_group": F.when(common, F.col("_key")).otherwise(shared), "_part": F.when(common, F.pmod("_tie", "_copies")).otherwise(0)
    }).drop("_copies", "_others")


def _levelled(loads: list[float], rest: float) -> list[float]:
    """How much of ``rest`` each shard takes so that all reach one level, or stay above it."""
    level, ordered = 0.0, sorted(loads)
    for i, load in enumerate(ordered):
        level = (rest + sum(ordered[: i + 1])) / (i + 1)
        if i + 1 == len(ordered) or level <= ordered[i + 1]:
            break
    return [max(0.0, level - load) for load in loads]


def _placed(sizes: DataFrame, total: int, shards: int, share: float) -> DataFrame:
    """``sizes`` (a row for each part: bytes, n) plus the part's ``shard``.

    Texts of more than ``share`` bytes, of which there can only be ``total /
    share``, go to the emptiest shard one after the other, largest first.  The
    rest follows in order, each part where its middle falls.
    """
    unit = ["_range", "_common", "_group"]
    texts = sizes.where("_common").groupBy(*unit).agg(F.sum("bytes").alias("_text_bytes")).where((F.col("_text_bytes") > share) & (F.col("_text_bytes") <= total / shards))
    loads, homes = [0.0] * shards, []
    for row in texts.orderBy(F.desc("_text_bytes"), "_group").collect():
        home = loads.index(min(loads))
        loads[home] += row["_text_bytes"]
        homes.append((row["_range"], True, row["_group"], home))
    homes = sizes.sparkSession.createDataFrame(homes, "_range int, _common boolean, _group long, _home int")
    joined = sizes.join(F.broadcast(homes), unit, "left")
    free = F.when(F.col("_home").isNull(), F.col("bytes")).otherwise(0)
    order = Window.orderBy(*unit, "_part").rowsBetween(Window.unboundedPreceding, -1)  # some parts for each range
    middle = F.coalesce(F.sum(free).over(order), F.lit(0)) + free / 2
    bounds = list(accumulate(_levelled(loads, total - sum(loads))))[:-1]
    own = sum((F.when(middle >= bound, 1).otherwise(0) for bound in bounds), F.lit(0))
    return joined.withColumn("shard", F.coalesce("_home", own).cast("int")).drop("_home")


def add_shard(documents: DataFrame, shards: int = SHARDS, seed: int = 42) -> DataFrame:
    """``documents`` (doc_id, text_hash, size, ...) plus ``shard`` and ``slot``, the record's number in its shard.

    Slots have no gaps.  Equal texts share a shard unless they are larger than
    one.  Rows equal in id and text are interchangeable.  Existing columns with
    the names of added ones are replaced.
    """
    source = documents.drop("shard", "slot")
    rows = source.withColumns({"_key": F.col("text_hash"), "_tie": F.xxhash64(F.lit(seed), "doc_id")})
    total = rows.agg(F.sum("size")).first()[0] or 0
    n_ranges = shards * RANGES_PER_SHARD
    share = max(1.0, total / n_ranges)
    ranged = rows.withColumn("_range", _range_of(F.col("_key"), _splitters(rows, total, n_ranges, seed)))
    parted = _divided(ranged, share, seed)
    part = ["_range", "_common", "_group", "_part"]
    sizes = stored(parted.groupBy(*part).agg(F.sum("size").alias("bytes"), F.count("*").alias("n")), "range-sizes")
    earlier = Window.partitionBy("shard").orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    starts = _placed(sizes, total, shards, share).select(*part, "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy(*part).orderBy("_key", "_tie"))
    numbered = parted.withColumn("_number", number).join(starts, part)
    return numbered.select(*source.columns, "shard", (F.col("_before") + F.col("_number") - 1).alias("slot"))


def sharding_report(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, size (bytes and one), text_crc32, law, shard, slot, grown_shard.

    The law is ``bytes``: shards hold nearly equal bytes.  ``grown_shard`` is
    null, as this law makes no promise about other numbers of shards.  Null
    and empty texts have size 1 and count as equal; repeated rows are placed each.
    """
    text = F.coalesce("text", F.lit(""))
    measured = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return add_shard(stored(measured, "document-sizes")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
