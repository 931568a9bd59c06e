"""Catalog sinks: create a database, replace a table, append rows.

Tables are written through the session catalog, so on a cluster they land in
the shared warehouse and any later job can read them by name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_DATABASE = "workforce"


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return database


def qualified(name: str, database: str = DEFAULT_DATABASE) -> str:
    return f"`{database}`.`{name}`"


def replace_table(df: DataFrame, name: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Create or fully replace a catalog table with ``df`` and return it read back."""
    spark = df.sparkSession
    ensure_database(spark, database)
    target = qualified(name, database)
    df.write.mode("overwrite").format("parquet").saveAsTable(target)
    spark.catalog.refreshTable(target)
    return spark.table(target)


def append_rows(df: DataFrame, name: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Append ``df`` to a catalog table in bulk, keeping duplicates, and return the table."""
    spark = df.sparkSession
    ensure_database(spark, database)
    target = qualified(name, database)
    df.write.mode("append").format("parquet").saveAsTable(target)
    spark.catalog.refreshTable(target)
    return spark.table(target)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and streaming progress.

    Uses the cluster's ``spark.checkpoint.dir`` when it is set.  Otherwise a
    folder under the catalog warehouse is used; on a cluster, a warehouse on
    the driver's own disk is refused, since other machines cannot read it.
    Either way it also becomes the session's RDD checkpoint directory if none
    is registered yet, so ``DataFrame.checkpoint()`` writes there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured.rstrip("/")
    else:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        path = spark._jvm.org.apache.hadoop.fs.Path(root)
        scheme = path.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme()
        if scheme == "file" and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and return it read back.

    Later steps neither compute it again nor depend on the executors that did,
    and Spark plans them with its real size.  The folder goes when Spark's
    driver process ends.
    """
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}")
    df.write.parquet(path.toString())
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(path.toString())
