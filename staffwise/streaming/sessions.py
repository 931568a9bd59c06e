"""Sessions of users whose events arrive as a stream, in any order and however late.

Two events of a user in the same gap-long slot of the clock always belong to
one session.  So the stream keeps only the first and last time and the number
of events for each user and slot, and adds the slots that a batch changed to a
table.  These figures only ever widen: of several rows for one slot, the
earliest first time, latest last time and highest number hold, and a batch that
is written twice after a failure does no harm.  Slots then join to sessions,
in far fewer rows than there are events, also for the busiest user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.sources.catalog import DEFAULT_DATABASE, ensure_database, qualified, replace_table
from staffwise.sources.tables import EVENTS_SCHEMA
from staffwise.streaming.progress import progress_folder

#: Table property with the folder that holds the stream's progress.
PROGRESS_PROPERTY = "sessions.progress"


def event_slots(events: DataFrame, gap_seconds: int) -> DataFrame:
    """First and last ts and number of events for each user and slot.  Rows equal in event_id, user_id and ts are one event."""
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select("event_id", "user_id", "ts").dropDuplicates()
    return (
        known.groupBy("user_id", F.window("ts", f"{gap_seconds} seconds").alias("slot"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("event_count"))
        .select("user_id", F.col("slot.start").alias("slot"), "first_ts", "last_ts", "event_count")
    )


def join_slots(slots: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions (user_id, session_start, session_end, event_count): runs of slots with at most the gap between their events."""
    current = slots.groupBy("user_id", "slot").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.max("event_count").alias("event_count")
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.lag("last_ts").over(in_order) + F.expr(f"make_dt_interval(0, 0, 0, {gap_seconds})") < F.col("first_ts")
    return (
        current.withColumn("new", F.coalesce(pause, F.lit(True)).cast("int"))
        .withColumn("session", F.sum("new").over(in_order))
        .groupBy("user_id", "session")
        .agg(F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"), F.sum("event_count").alias("event_count"))
        .drop("session")
    )


def start_session_stream(
    spark: SparkSession,
    source: str,
    table: str,
    database: str = DEFAULT_DATABASE,
    gap_seconds: int = 1800,
    max_files_per_trigger: int | None = None,
    pattern: str = "*.parquet",
):
    """Start reading the event files under ``source`` into the table ``<table>_slots``, going on where an earlier run stopped."""
    ensure_database(spark, database)
    slots = f"{table}_slots"
    target = qualified(slots, database)
    location = progress_folder(spark, slots, database, PROGRESS_PROPERTY)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {target} (user_id BIGINT, slot TIMESTAMP_NTZ, first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ, "
        f"event_count BIGINT) USING parquet TBLPROPERTIES ('{PROGRESS_PROPERTY}' = '{location}')"
    )
    reader = spark.readStream.schema(EVENTS_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def add_batch(batch: DataFrame, _epoch: int) -> None:
        batch.write.insertInto(target)

    changed = event_slots(reader.parquet(source), gap_seconds)
    return changed.writeStream.outputMode("update").option("checkpointLocation", location).foreachBatch(add_batch).trigger(availableNow=True).start()


def event_sessions(
    spark: SparkSession,
    source: str,
    table: str = "event_sessions",
    database: str = DEFAULT_DATABASE,
    gap_seconds: int = 1800,
    pattern: str = "*.parquet",
) -> DataFrame:
    """Process every event file available under ``source``, write the sessions of all events so far as a table, and read it back.

    A pause of more than ``gap_seconds`` ends a session.  Keep the gap of a
    table the same between runs.  Events without a user or time are left out.
    """
    query = start_session_stream(spark, source, table, database, gap_seconds, pattern=pattern)
    query.awaitTermination()
    slots = qualified(f"{table}_slots", database)
    spark.catalog.refreshTable(slots)
    return replace_table(join_slots(spark.table(slots), gap_seconds), table, database)


EVENT_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new FROM e
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts, new DESC ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count
FROM numbered GROUP BY user_id, session
"""
