"""Results that a session time zone, a very large total or a lost table must not change."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from staffwise.functions.columns import wide_sum
from staffwise.plans import events, people
from staffwise.streaming.headcount import headcount_stream


@pytest.fixture
def zone(spark):
    def use(name):
        spark.conf.set("spark.sql.session.timeZone", name)

    yield use
    use("UTC")


def test_time_of_day_in_the_skipped_hour(spark, zone):
    zone("America/New_York")
    rows = spark.sql("SELECT 1L AS event_id, TIMESTAMP_NTZ '2024-03-10 02:30:00' AS ts")
    assert events.event_datetime_split(rows).first().event_time == "02:30:00"
    assert events.event_age_days(rows, "2024-03-11 02:29:59").first().age_days == 0
    assert events.event_age_days(rows, "2024-03-08 02:30:00").first().age_days == -2


def test_tenure_where_midnight_did_not_exist(spark, zone):
    zone("America/Asuncion")
    hires = spark.createDataFrame([(dt.date(1995, 10, 1),)], "hire_date date")
    assert people.average_tenure_months(hires, as_of="2026-01-01").first()[0] == 363


def test_totals_have_room_above_ten_to_the_sixteenth(spark):
    # It takes billions of salaries to reach such a total, so the width of the sum is read from the plan.
    rows = spark.createDataFrame([(Decimal("999999.99"),)], "salary decimal(8,2)")
    mean = people.average_salary(rows)
    assert mean.first()[0] == Decimal("999999.99")
    assert re.search(r"sum\(cast\(salary#\d+ as decimal\(18,2\)\)\)", mean._jdf.queryExecution().analyzed().toString())
    assert rows.agg(wide_sum("salary")).schema[0].dataType.precision == 28


def test_headcount_after_its_table_was_dropped(spark, tmp_path):
    staff = spark.createDataFrame([(i, i % 3) for i in range(30)], "employee_id long, department_id long")
    staff.write.parquet(f"{tmp_path}/landing")
    for _ in range(2):
        counts = headcount_stream(spark, f"{tmp_path}/landing", table="dropped_headcount")
        assert sorted(tuple(r) for r in counts.collect()) == [(0, 10), (1, 10), (2, 10)]
        spark.sql("DROP TABLE workforce.dropped_headcount")
