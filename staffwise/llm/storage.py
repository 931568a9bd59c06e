"""Intermediate tables and files in the folder that all machines of a cluster share."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

from staffwise.sources.catalog import checkpoint_root, stored

__all__ = ["shared_folder", "stored"]


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """The URI of a new folder under the session's checkpoint directory."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}")
    qualified = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return re.sub("^file:/+", "file:///", qualified)
