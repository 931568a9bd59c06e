"""Running headcount per department over employee files arriving as a stream.

The stream is a Structured Streaming file source with the declared schema;
the running counts are a streaming aggregation whose state and source offsets
live in a checkpoint folder.  Each micro-batch replaces the target table with
the complete current counts, so re-running a batch after a failure rewrites
the same result: a stop and restart at any point converges to the same table
as an uninterrupted run, without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.schema import raw_schema
from staffwise.sources.catalog import DEFAULT_DATABASE, ensure_database, qualified
from staffwise.streaming.progress import progress_folder


def headcount_counts(stream: DataFrame) -> DataFrame:
    """Rows per department_id (NULL is its own group), repeated rows counted."""
    return stream.groupBy("department_id").agg(F.count(F.lit(1)).alias("employee_count"))


#: Table property with the folder that holds the stream's progress.
PROGRESS_PROPERTY = "headcount.progress"

# The final table equals this batch query over all input files.
HEADCOUNT_STREAM_SQL = "SELECT department_id, count(*) AS employee_count FROM employees GROUP BY department_id"


def start_headcount_stream(
    spark: SparkSession,
    source: str,
    table: str = "department_headcount",
    database: str = DEFAULT_DATABASE,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    pattern: str = "*.parquet",
):
    """Start the streaming job reading the employee Parquet files under the
    folder ``source`` whose names match ``pattern``.

    ``checkpoint`` defaults to a folder under the shared checkpoint root that
    belongs to the table and is noted in its properties.  Returns the running ``StreamingQuery``.
    """
    ensure_database(spark, database)
    target = qualified(table, database)
    location = checkpoint or progress_folder(spark, table, database, PROGRESS_PROPERTY)
    # The table exists (empty) even before the first batch arrives.
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {target} (department_id BIGINT, employee_count BIGINT) USING parquet "
        f"TBLPROPERTIES ('{PROGRESS_PROPERTY}' = '{location}')"
    )
    reader = spark.readStream.schema(raw_schema("employees")).option("pathGlobFilter", pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = headcount_counts(reader.parquet(source))

    def write_batch(batch: DataFrame, _epoch: int) -> None:
        batch.select("department_id", "employee_count").write.insertInto(target, overwrite=True)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", location)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def headcount_stream(
    spark: SparkSession,
    source: str,
    table: str = "department_headcount",
    database: str = DEFAULT_DATABASE,
    checkpoint: str | None = None,
    pattern: str = "*.parquet",
) -> DataFrame:
    """Process every matching file available under ``source`` and return the
    table of running counts (one row per department_id)."""
    query = start_headcount_stream(spark, source, table, database, checkpoint, pattern=pattern)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    target = qualified(table, database)
    spark.catalog.refreshTable(target)
    return spark.table(target)
