"""Where a stream that fills a catalog table keeps its progress."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from staffwise.sources.catalog import checkpoint_root, qualified


def progress_folder(spark: SparkSession, table: str, database: str, noted_as: str) -> str:
    """The folder noted in the table's property ``noted_as``; a new one for a new table, so that a dropped table is counted from the start."""
    target = qualified(table, database)
    if spark.catalog.tableExists(target):
        for row in spark.sql(f"SHOW TBLPROPERTIES {target}").collect():
            if row.key == noted_as:
                return row.value
    return f"{checkpoint_root(spark)}/streams/{database}.{table}-{uuid.uuid4().hex}"
