"""Run a Python function over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

#: Rows handed over at once; with a mean text of a few KB this is a few MB.
ROWS_AT_ONCE = 1000


def map_columns(df: DataFrame, start: Callable[[], Callable[[dict], dict]], schema: str | StructType) -> DataFrame:
    """Apply ``start()`` to lists of column values, batch by batch.

    ``start`` is called once in each task and returns the function that turns a
    dict of input columns into a dict of output columns.  The output may have
    any number of rows.
    """
    schema = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        process = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                columns = process(batch.slice(at, ROWS_AT_ONCE).to_pydict())
                yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return df.mapInArrow(run, schema)


def with_row_key(documents: DataFrame) -> DataFrame:
    """``documents`` plus row_id and row_hash, which are never null and equal only for equal doc_id and text."""
    return documents.withColumns({
        "row_id": F.coalesce("doc_id", F.lit(0)).cast("long"),
        "row_hash": F.xxhash64(F.coalesce("text", F.lit("")), F.isnull("doc_id"), F.isnull("text")),
    })


def set_aside(documents: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``documents`` with all columns but ``used`` packed into one, and the expressions that give them back.

    Whatever columns a step adds in between, they cannot meet a user's own.
    """
    others = [c for c in documents.columns if c not in used]
    quoted = lambda name: "`" + name.replace("`", "``") + "`"
    packed = F.struct(F.lit(None).cast("int").alias("_"), *(F.col(quoted(c)).alias(f"_{i}") for i, c in enumerate(others))).alias("_set_aside")
    back = [F.col(c) if c in used else F.col("_set_aside")[f"_{others.index(c)}"].alias(c) for c in documents.columns]
    return documents.select(*used, packed), back
