"""Streams survive a stop and restart without double counting."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from staffwise.sources.tables import EVENTS_SCHEMA, read_table
from staffwise.streaming.headcount import headcount_stream, start_headcount_stream
from staffwise.streaming.sessions import event_sessions, start_session_stream


def _key(pair):
    return (pair[0] is not None, pair[0] or 0)


def _expected(df):
    return sorted(
        ((r.department_id, r.employee_count)
         for r in df.groupBy("department_id").agg(F.count(F.lit(1)).alias("employee_count")).collect()),
        key=_key,
    )


def _got(table):
    return sorted(((r.department_id, r.employee_count) for r in table.collect()), key=_key)


def test_restart_after_new_files_and_mid_run_stop(spark, data_root, tmp_path):
    employees = read_table(spark, f"{data_root}/odd", "employees")
    parts = employees.randomSplit([1.0] * 6, seed=3)
    source = str(tmp_path / "landing")
    checkpoint = str(tmp_path / "progress")

    for i, part in enumerate(parts[:3]):
        part.coalesce(1).write.mode("append").parquet(source)
    first = headcount_stream(spark, source, table="headcount_test", checkpoint=checkpoint)
    assert _got(first) == _expected(parts[0].unionByName(parts[1]).unionByName(parts[2]))

    for part in parts[3:]:
        part.coalesce(1).write.mode("append").parquet(source)
    # Stop part-way through the new files, one file per batch.
    query = start_headcount_stream(
        spark, source, table="headcount_test", checkpoint=checkpoint, max_files_per_trigger=1
    )
    deadline = time.time() + 120
    while query.isActive and query.lastProgress is None and time.time() < deadline:
        time.sleep(0.2)
    query.stop()

    final = headcount_stream(spark, source, table="headcount_test", checkpoint=checkpoint)
    assert _got(final) == _expected(employees)

    again = headcount_stream(spark, source, table="headcount_test", checkpoint=checkpoint)
    assert _got(again) == _expected(employees)


def test_late_events_extend_and_join_sessions_over_restarts(spark, tmp_path):
    # Made-up events: (event_id, user_id, minute).
    batches = [
        [(1, 1, 0), (2, 1, 70), (3, 2, 5), (3, 2, 5), (4, None, 1), (5, 3, None)],
        [(6, 1, 30), (3, 2, 5), (7, 2, 36)],  # 30 minutes apart still belong together, 31 do not
        [(8, 1, 50), (9, 1, -20), (10, 2, 5)],
    ]
    day = dt.datetime(1970, 1, 1, 12)
    source = str(tmp_path / "events")
    for n, batch in enumerate(batches, 1):
        rows = [(e, day + dt.timedelta(minutes=m) if m is not None else None, u, "view", 1.0, None) for e, u, m in batch]
        spark.createDataFrame(rows, EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        query = start_session_stream(spark, source, "sessions_test", max_files_per_trigger=1)
        if n == 2:
            query.stop()  # wherever it is
        got = event_sessions(spark, source, "sessions_test").collect()
        found = sorted((r.user_id, (r.session_start - day).total_seconds() // 60, (r.session_end - day).total_seconds() // 60, r.event_count) for r in got)
        assert found == {
            1: [(1, 0, 0, 1), (1, 70, 70, 1), (2, 5, 5, 1)],
            2: [(1, 0, 30, 2), (1, 70, 70, 1), (2, 5, 5, 1), (2, 36, 36, 1)],
            3: [(1, -20, 70, 5), (2, 5, 5, 2), (2, 36, 36, 1)],
        }[n]
