"""An employee table that takes batches of corrected and new records.

The table is partitioned by ranges of employee ids, one file for each range.
A merge replaces the files whose range holds an id of the batch and leaves all
others alone, so its cost follows the batch and not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.plans.loading import EMPLOYEE_COLUMNS
from staffwise.sources.catalog import DEFAULT_DATABASE, ensure_database, qualified, stored

#: Ids in one file; a million employees take some 30 MB.
IDS_PER_FILE = 1_000_000
#: Table property with the number of ids in one file.
RANGE_PROPERTY = "employees.ids_per_file"


def _in_ranges(employees: DataFrame, ids_per_file: int) -> DataFrame:
    """Employee columns and ``id_range``, with every range in one task, which writes one file."""
    id_range = F.floor(F.col("employee_id") / ids_per_file).cast("bigint")
    return employees.select(*EMPLOYEE_COLUMNS, id_range.alias("id_range")).repartition("id_range")


def store_employees(
    employees: DataFrame, table: str = "employees_current", database: str = DEFAULT_DATABASE, ids_per_file: int = IDS_PER_FILE
) -> DataFrame:
    """Create or replace the table with all rows of ``employees`` and return its employee columns read back."""
    spark = employees.sparkSession
    ensure_database(spark, database)
    target = qualified(table, database)
    # The table's own option makes later overwrites replace only the partitions they write.
    writer = _in_ranges(employees, ids_per_file).write.mode("overwrite").format("parquet").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("id_range").saveAsTable(target)
    spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ('{RANGE_PROPERTY}' = '{ids_per_file}')")
    return spark.table(target).select(*EMPLOYEE_COLUMNS)


def merge_corrections(batch: DataFrame, table: str = "employees_current", database: str = DEFAULT_DATABASE) -> DataFrame:
    """Put the batch's rows in place of all stored rows with their ids, and return the table with what happened to each row.

    ``change`` is 'replaced' for ids that were in both, 'added' for ids only in
    the batch and 'kept' for all others.  Repeated rows of the batch are all
    stored.  Merging a batch again leaves the same records.  An empty batch
    changes nothing; batch rows without an id are left out, as they replace nobody.
    """
    spark = batch.sparkSession
    target = qualified(table, database)
    ids_per_file = int(next(r.value for r in spark.sql(f"SHOW TBLPROPERTIES {target}").collect() if r.key == RANGE_PROPERTY))
    id_range = F.floor(F.col("employee_id") / ids_per_file).cast("bigint")
    batch = stored(batch.where("employee_id IS NOT NULL").select(*EMPLOYEE_COLUMNS, id_range.alias("id_range")), "corrections")
    touched = spark.table(target).join(batch.select("id_range").distinct(), "id_range", "left_semi")
    # A range's stored and new rows meet in one task, which keeps the new ones of each id that has any.
    both = touched.select(*batch.columns, F.lit(False).alias("new")).unionByName(batch.withColumn("new", F.lit(True))).repartition("id_range")
    same_id = Window.partitionBy("id_range", "employee_id")
    known = both.withColumn("corrected", F.max("new").over(same_id)).withColumn("stored", ~F.min("new").over(same_id))
    # Written in full before the first file of the table goes; every file holds whole ranges.
    rewritten = stored(known.where("new OR NOT corrected"), "merged-ranges")
    change = F.when(F.col("stored"), "replaced").otherwise("added").alias("change")
    changes = stored(rewritten.where("new").select("employee_id", change).distinct(), "changed-ids")
    rewritten.select(*batch.columns).write.mode("overwrite").insertInto(target)
    spark.catalog.refreshTable(target)
    merged = spark.table(target).select(*EMPLOYEE_COLUMNS)
    return merged.join(changes, "employee_id", "left").select(*EMPLOYEE_COLUMNS, F.coalesce("change", F.lit("kept")).alias("change"))
