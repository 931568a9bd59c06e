"""Typed readers for the workforce tables and the event log.

Every table is read with an explicit schema, so Spark never samples files to
infer one, and column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from staffwise.schema import TABLE_NAMES, raw_schema

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw workforce table from ``base/<name>.parquet`` with its declared schema."""
    return spark.read.schema(raw_schema(name)).parquet(table_path(base, name))


def read_events(spark: SparkSession, base: str) -> DataFrame:
    """Read the event log, whose ``ts`` is a local date-time without time zone."""
    return spark.read.schema(EVENTS_SCHEMA).parquet(table_path(base, "events"))


@dataclass(frozen=True)
class Tables:
    """The seven raw tables as lazy DataFrames."""

    regions: DataFrame
    countries: DataFrame
    locations: DataFrame
    departments: DataFrame
    jobs: DataFrame
    employees: DataFrame
    job_history: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def load_tables(spark: SparkSession, base: str) -> Tables:
    """Lazily read all seven tables from a folder of Parquet files."""
    return Tables(**{name: read_table(spark, base, name) for name in TABLE_NAMES})
