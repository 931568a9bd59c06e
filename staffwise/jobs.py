"""Ready-to-run jobs: each takes a Spark session and the folder holding the
raw Parquet tables (``<folder>/<table>.parquet``) and returns the report as a
DataFrame.  Most are lazy; those that compare rows with stored group figures or
write catalog tables run jobs first (jobs that write return the table read back).

Parameters are the defaults of the underlying report functions in
``staffwise.plans``; call those directly to pass other values.

Run one from the command line with ``python -m staffwise.jobs NAME FOLDER``.
"""

from __future__ import annotations

import hashlib
import sys

from pyspark.sql import DataFrame, SparkSession

from staffwise.plans import careers, events, geography, hierarchy, hiring, identity, loading, pay, people, publishing
from staffwise.sources.tables import load_tables, read_events, read_table, table_path
from staffwise.streaming.headcount import headcount_stream as run_headcount_stream
from staffwise.streaming.sessions import event_sessions as run_event_sessions


def _employees(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "employees")


def _departments(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "departments")


# Employees alone.


def all_employees(spark: SparkSession, path: str) -> DataFrame:
    return people.all_employees(_employees(spark, path))


def employee_jobs(spark: SparkSession, path: str) -> DataFrame:
    return people.employee_jobs(_employees(spark, path))


def hired_by(spark: SparkSession, path: str) -> DataFrame:
    return people.hired_by(_employees(spark, path))


def commission_earners(spark: SparkSession, path: str) -> DataFrame:
    return people.commission_earners(_employees(spark, path))


def hired_on_weekday(spark: SparkSession, path: str) -> DataFrame:
    return people.hired_on_weekday(_employees(spark, path))


def longest_serving(spark: SparkSession, path: str) -> DataFrame:
    return people.longest_serving(_employees(spark, path))


def salary_ranks(spark: SparkSession, path: str) -> DataFrame:
    return people.salary_ranks(_employees(spark, path))


def first_name_prefix(spark: SparkSession, path: str) -> DataFrame:
    return people.first_name_prefix(_employees(spark, path))


def last_name_suffix(spark: SparkSession, path: str) -> DataFrame:
    return people.last_name_suffix(_employees(spark, path))


def salary_range(spark: SparkSession, path: str) -> DataFrame:
    return people.salary_range(_employees(spark, path))


def average_salary(spark: SparkSession, path: str) -> DataFrame:
    return people.average_salary(_employees(spark, path))


def bonuses(spark: SparkSession, path: str) -> DataFrame:
    return people.bonuses(_employees(spark, path))


def salary_outliers(spark: SparkSession, path: str) -> DataFrame:
    return people.salary_outliers(_employees(spark, path))


def employees_without_job(spark: SparkSession, path: str) -> DataFrame:
    return people.employees_without_job(_employees(spark, path))


def departments_without_location(spark: SparkSession, path: str) -> DataFrame:
    return people.departments_without_location(_departments(spark, path))


def hires_by_month(spark: SparkSession, path: str) -> DataFrame:
    return people.hires_by_month(_employees(spark, path))


def highest_salary(spark: SparkSession, path: str) -> DataFrame:
    return people.highest_salary(_employees(spark, path))


def count_above_average(spark: SparkSession, path: str) -> DataFrame:
    return people.count_above_average(_employees(spark, path))


def hired_in_months(spark: SparkSession, path: str) -> DataFrame:
    return people.hired_in_months(_employees(spark, path))


def quarter_salary_difference(spark: SparkSession, path: str) -> DataFrame:
    return people.quarter_salary_difference(_employees(spark, path))


def average_tenure_months(spark: SparkSession, path: str) -> DataFrame:
    return people.average_tenure_months(_employees(spark, path))


# Departments and pay.


def department_matches(spark: SparkSession, path: str) -> DataFrame:
    return pay.department_matches(_departments(spark, path))


def title_matches(spark: SparkSession, path: str) -> DataFrame:
    return pay.title_matches(_employees(spark, path), read_table(spark, path, "jobs"))


def salary_band_violations(spark: SparkSession, path: str) -> DataFrame:
    return pay.salary_band_violations(_employees(spark, path), read_table(spark, path, "jobs"))


def headcount_by_department(spark: SparkSession, path: str) -> DataFrame:
    return pay.headcount_by_department(_employees(spark, path), _departments(spark, path))


def department_average_salary(spark: SparkSession, path: str) -> DataFrame:
    return pay.department_average_salary(_employees(spark, path), _departments(spark, path))


def employee_departments(spark: SparkSession, path: str) -> DataFrame:
    return pay.employee_departments(_employees(spark, path), _departments(spark, path))


def payroll_by_department(spark: SparkSession, path: str) -> DataFrame:
    return pay.payroll_by_department(_employees(spark, path), _departments(spark, path))


def headcount_all_departments(spark: SparkSession, path: str) -> DataFrame:
    return pay.headcount_all_departments(_employees(spark, path), _departments(spark, path))


def best_paid_department(spark: SparkSession, path: str) -> DataFrame:
    return pay.best_paid_department(_employees(spark, path), _departments(spark, path))


def large_payrolls(spark: SparkSession, path: str) -> DataFrame:
    return pay.large_payrolls(_employees(spark, path), _departments(spark, path))


def widest_pay_gap(spark: SparkSession, path: str) -> DataFrame:
    return pay.widest_pay_gap(_employees(spark, path), _departments(spark, path))


def count_above_department_average(spark: SparkSession, path: str) -> DataFrame:
    return pay.count_above_department_average(_employees(spark, path), _departments(spark, path))


def department_pay_extremes(spark: SparkSession, path: str) -> DataFrame:
    return pay.department_pay_extremes(_employees(spark, path), _departments(spark, path))


def near_department_top(spark: SparkSession, path: str) -> DataFrame:
    return pay.near_department_top(_employees(spark, path))


def employees_with_department_peer(spark: SparkSession, path: str) -> DataFrame:
    return pay.employees_with_department_peer(_employees(spark, path))


def nth_highest_paid(spark: SparkSession, path: str) -> DataFrame:
    return pay.nth_highest_paid(_employees(spark, path), _departments(spark, path))


def share_above_department_average(spark: SparkSession, path: str) -> DataFrame:
    return pay.share_above_department_average(_employees(spark, path))


def high_paid_non_managers(spark: SparkSession, path: str) -> DataFrame:
    return pay.high_paid_non_managers(_employees(spark, path), read_table(spark, path, "jobs"))


def department_pay_summary(spark: SparkSession, path: str) -> DataFrame:
    return pay.department_pay_summary(_employees(spark, path), _departments(spark, path))


def department_roster(spark: SparkSession, path: str) -> DataFrame:
    return pay.department_roster(_employees(spark, path), _departments(spark, path))


def salary_quantiles_by_department(spark: SparkSession, path: str) -> DataFrame:
    return pay.salary_quantiles_by_department(_employees(spark, path))


# Managers.


def employee_managers(spark: SparkSession, path: str) -> DataFrame:
    return hierarchy.employee_managers(_employees(spark, path))


def hired_near_manager(spark: SparkSession, path: str) -> DataFrame:
    return hierarchy.hired_near_manager(_employees(spark, path))


def same_job_as_manager(spark: SparkSession, path: str) -> DataFrame:
    return hierarchy.same_job_as_manager(_employees(spark, path))


def employees_without_reports(spark: SparkSession, path: str) -> DataFrame:
    return hierarchy.employees_without_reports(_employees(spark, path))


def employees_without_manager(spark: SparkSession, path: str) -> DataFrame:
    return hierarchy.employees_without_manager(_employees(spark, path))


def managers_hired_after(spark: SparkSession, path: str) -> DataFrame:
    return hierarchy.managers_hired_after(_employees(spark, path))


def managers_with_reports(spark: SparkSession, path: str) -> DataFrame:
    return hierarchy.managers_with_reports(_employees(spark, path))


def hires_per_department_manager(spark: SparkSession, path: str) -> DataFrame:
    return hierarchy.hires_per_department_manager(_employees(spark, path), _departments(spark, path))


def name_lookup(spark: SparkSession, path: str) -> DataFrame:
    return hierarchy.name_lookup(_employees(spark, path))


def employee_directory(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return hierarchy.employee_directory(t.employees, t.jobs, t.departments, t.locations, t.countries, t.regions)


def reporting_span(spark: SparkSession, path: str) -> DataFrame:
    return hierarchy.reporting_span(_employees(spark, path))


def reporting_chain_depth(spark: SparkSession, path: str) -> DataFrame:
    return hierarchy.reporting_chain_depth(_employees(spark, path))


# Places.


def employees_in_cities(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return geography.employees_in_cities(t.employees, t.departments, t.locations)


def employees_at_incomplete_locations(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return geography.employees_at_incomplete_locations(t.employees, t.departments, t.locations)


def weekend_hires(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return geography.weekend_hires(t.employees, t.departments, t.locations, t.countries, t.regions)


def understaffed_regions(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return geography.understaffed_regions(t.employees, t.departments, t.locations, t.countries, t.regions)


def count_above_region_average(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return geography.count_above_region_average(t.employees, t.departments, t.locations, t.countries, t.regions)


def lowest_ceiling_region(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return geography.lowest_ceiling_region(t.employees, t.departments, t.locations, t.countries, t.regions)


def above_average_cities(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return geography.above_average_cities(t.employees, t.departments, t.locations, t.countries)


def headcount_by_country(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return geography.headcount_by_country(t.employees, t.departments, t.locations, t.countries)


def invalid_locations(spark: SparkSession, path: str) -> DataFrame:
    return geography.invalid_locations(read_table(spark, path, "locations"), read_table(spark, path, "countries"))


# Hiring patterns.


def recent_hires(spark: SparkSession, path: str) -> DataFrame:
    return hiring.recent_hires(_employees(spark, path))


def hires_by_year_and_department(spark: SparkSession, path: str) -> DataFrame:
    return hiring.hires_by_year_and_department(_employees(spark, path))


def hiring_streaks(spark: SparkSession, path: str) -> DataFrame:
    return hiring.hiring_streaks(_employees(spark, path))


def consecutive_day_hire_pairs(spark: SparkSession, path: str) -> DataFrame:
    return hiring.consecutive_day_hire_pairs(_employees(spark, path))


def flagged_employee_ids(spark: SparkSession, path: str) -> DataFrame:
    return hiring.flagged_employee_ids(_employees(spark, path))


def shared_name_pairs(spark: SparkSession, path: str) -> DataFrame:
    return hiring.shared_name_pairs(_employees(spark, path))


def payroll_by_place(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return geography.payroll_by_place(t.employees, t.departments, t.locations, t.countries, t.regions)


# Careers and published reports.


def department_headcount_history(spark: SparkSession, path: str) -> DataFrame:
    return careers.department_headcount_history(read_table(spark, path, "job_history"), _employees(spark, path))


def career_moves(spark: SparkSession, path: str) -> DataFrame:
    return careers.career_moves(read_table(spark, path, "job_history"), _employees(spark, path))


def ordered_reports(spark: SparkSession, path: str) -> DataFrame:
    return publishing.ordered_reports(_employees(spark, path), _departments(spark, path))


# Event time stamps.


def event_date_parts(spark: SparkSession, path: str) -> DataFrame:
    return events.event_date_parts(read_events(spark, path))


def event_datetime_split(spark: SparkSession, path: str) -> DataFrame:
    return events.event_datetime_split(read_events(spark, path))


def event_time_shift(spark: SparkSession, path: str) -> DataFrame:
    return events.event_time_shift(read_events(spark, path))


def event_age_days(spark: SparkSession, path: str) -> DataFrame:
    return events.event_age_days(read_events(spark, path))


# Loading, checks and catalog writes.


def load_workforce_tables(spark: SparkSession, path: str) -> DataFrame:
    return loading.load_workforce_tables(load_tables(spark, path))


def append_employee_rows(spark: SparkSession, path: str) -> DataFrame:
    return loading.append_employee_rows(_employees(spark, path))


def replace_employee_table(spark: SparkSession, path: str) -> DataFrame:
    return loading.replace_employee_table(_employees(spark, path))


def consolidate_employees(spark: SparkSession, path: str) -> DataFrame:
    return loading.consolidate_employees(_employees(spark, path))


def quarantine_employees(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return loading.quarantine_employees(t.employees, t.jobs, t.departments)


def describe_tables(spark: SparkSession, path: str) -> DataFrame:
    return loading.describe_tables(load_tables(spark, path))


def duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    return loading.duplicate_key_report(load_tables(spark, path))


def column_violations(spark: SparkSession, path: str) -> DataFrame:
    return loading.column_violation_report(load_tables(spark, path))


def orphan_references(spark: SparkSession, path: str) -> DataFrame:
    return loading.orphan_reference_report(load_tables(spark, path))


def conform_job_history(spark: SparkSession, path: str) -> DataFrame:
    return loading.conformed_job_history(read_table(spark, path, "job_history"))


def job_history_tenure(spark: SparkSession, path: str) -> DataFrame:
    return loading.job_history_tenure(read_table(spark, path, "job_history"))


def job_history_overlaps(spark: SparkSession, path: str) -> DataFrame:
    return loading.job_history_overlaps(read_table(spark, path, "job_history"), _employees(spark, path))


def job_successors(spark: SparkSession, path: str) -> DataFrame:
    return careers.job_successors(read_table(spark, path, "job_history"), _employees(spark, path))


def likely_same_person(spark: SparkSession, path: str) -> DataFrame:
    return identity.likely_same_person(_employees(spark, path))


def column_dependencies(spark: SparkSession, path: str) -> DataFrame:
    return loading.column_dependency_report(load_tables(spark, path))


# Streams.  A table and its progress are named after the source folder, so a
# rerun on the same folder resumes its own progress and never mixes in
# another folder's rows.


def _stream_source(spark: SparkSession, path: str, name: str) -> tuple[str, str, str]:
    """Folder and file pattern from which table ``name`` streams in, and a tag that tells this source from others."""
    tag = hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:10]
    source = table_path(path, name)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(source)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isDirectory():
        return source, "*.parquet", tag
    # A replaced file is counted anew.
    return path, f"{name}.parquet", f"{tag}_{fs.getFileStatus(hadoop_path).getModificationTime()}"


def headcount_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the employees of the folder into a running headcount table."""
    folder, pattern, tag = _stream_source(spark, path, "employees")
    return run_headcount_stream(spark, folder, table=f"department_headcount_{tag}", pattern=pattern)


def event_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Stream the events of the folder into a table of user sessions."""
    folder, pattern, tag = _stream_source(spark, path, "events")
    return run_event_sessions(spark, folder, table=f"event_sessions_{tag}", pattern=pattern)


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print("usage: python -m staffwise.jobs NAME FOLDER", file=sys.stderr)
        return 2
    name, path = argv
    job = globals().get(name)
    if job is None or name.startswith("_") or name == "main" or not callable(job):
        print(f"unknown job: {name}", file=sys.stderr)
        return 2
    from staffwise.session import build_session

    spark = build_session(f"staffwise-{name}")
    job(spark, path).show(50, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))
