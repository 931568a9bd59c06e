"""Merging corrections into the stored employee table."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from staffwise.plans.corrections import merge_corrections, store_employees
from staffwise.sources.tables import read_table


def _bag(df):
    return Counter(map(tuple, df.collect()))


def _files(spark, table):
    return {row[0] for row in spark.table(f"workforce.{table}").select("_metadata.file_path").distinct().collect()}


@pytest.fixture(scope="module")
def employees(spark, data_root):
    return read_table(spark, f"{data_root}/odd", "employees")


def test_only_ranges_with_an_id_of_the_batch_are_rewritten(spark, employees):
    store_employees(employees.withColumn("employee_id", -F.col("employee_id")), "merge_test", ids_per_file=50)  # to be replaced as a whole
    assert _bag(store_employees(employees, "merge_test", ids_per_file=100)) == _bag(employees)
    before = _files(spark, "merge_test")
    top = employees.agg(F.max("employee_id")).first()[0]
    known = employees.where("employee_id BETWEEN 110 AND 115").withColumn("salary", F.lit(1).cast("decimal(8,2)"))
    new = known.withColumn("employee_id", F.col("employee_id") + top)
    batch = known.union(new)
    merged = merge_corrections(batch, "merge_test")
    kept = employees.where("employee_id NOT BETWEEN 110 AND 115")
    expected = kept.withColumn("change", F.lit("kept")).union(known.withColumn("change", F.lit("replaced"))).union(new.withColumn("change", F.lit("added")))
    assert not known.isEmpty() and _bag(merged) == _bag(expected)
    touched = {f"id_range={i // 100}/" for i in range(top + 110, top + 116)} | {"id_range=1/"}
    untouched = {f for f in before if not any(t in f for t in touched)}
    assert len(untouched) >= len(before) - 3 and untouched == before & _files(spark, "merge_test")

    again = merge_corrections(batch, "merge_test")
    assert _bag(again.drop("change")) == _bag(expected.drop("change"))
    assert again.where("change = 'added'").isEmpty()


def test_empty_batches_and_missing_ids(spark, employees):
    store_employees(employees, "merge_nothing", ids_per_file=1000)
    files = _files(spark, "merge_nothing")
    nobody = employees.limit(3).withColumn("employee_id", F.lit(None).cast("bigint"))
    for batch in (employees.limit(0), nobody):
        assert _bag(merge_corrections(batch, "merge_nothing")) == _bag(employees.withColumn("change", F.lit("kept")))
    assert _files(spark, "merge_nothing") == files
    store_employees(employees.limit(0), "merge_first")
    assert _bag(merge_corrections(employees, "merge_first")) == _bag(employees.withColumn("change", F.lit("added")))
