"""Operators checked against brute-force Python on small rows built here,
including ties, NULLs, repeated rows and ids, month ends and cycles."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffwise.functions import parse_strict_date, rounded_ratio
from staffwise.operators.hierarchy import chain_tops
from staffwise.operators.ranking import nth_distinct_rows
from staffwise.operators.sequences import days_in_runs


def _random_rows(seed: int, n: int = 120):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        eid = rng.randint(1, 60)  # ids repeat, sometimes with other values
        dept = rng.choice([10, 20, 30, 40, None])
        salary = rng.choice([None, 100, 200, 200, 300, 400, 500, 500, 600])
        rows.append((i, eid, dept, None if salary is None else Decimal(salary)))
    # A one-row group and an id that alone holds the top values of its group.
    rows.append((n, 99, 50, Decimal(700)))
    rows += [(n + 1, 98, 60, Decimal(900)), (n + 2, 98, 60, Decimal(800)), (n + 3, 97, 60, Decimal(700))]
    return rows


SCHEMA = "row_id int, employee_id int, department_id int, salary decimal(8,2)"


def test_nth_distinct_rows_matches_brute_force(spark):
    for seed in range(3):
        rows = _random_rows(seed)
        df = spark.createDataFrame(rows, SCHEMA)
        for n in (1, 2, 3):
            got = sorted(r.row_id for r in nth_distinct_rows(df, "department_id", "salary", "employee_id", n).collect())
            want = []
            for rid, eid, dept, sal in rows:
                if dept is None or sal is None:
                    continue
                higher = {
                    s for _, e2, d2, s in rows if d2 == dept and e2 != eid and s is not None and s > sal
                }
                if len(higher) == n - 1:
                    want.append(rid)
            assert got == sorted(want), (seed, n)


def test_days_in_runs_crosses_month_and_year_ends(spark):
    days = [
        "2019-12-30", "2019-12-31", "2020-01-01",  # run of 3 over a year end
        "2020-01-31", "2020-02-01",  # run of 2
        "2020-02-28", "2020-02-29", "2020-03-01", "2020-03-01",  # leap day, repeated day
        "2020-05-05",
    ]
    df = spark.createDataFrame([(dt.date.fromisoformat(x),) for x in days] + [(None,)], "day date")
    got = sorted(r.day.isoformat() for r in days_in_runs(df, "day", 3).collect())
    assert got == ["2019-12-30", "2019-12-31", "2020-01-01", "2020-02-28", "2020-02-29", "2020-03-01"]
    assert sorted(r.day.isoformat() for r in days_in_runs(df, "day", 2).collect()) == sorted(
        set(got) | {"2020-01-31", "2020-02-01"}
    )


def _brute_chain(parents: dict[int, int | None]):
    out = {}
    for node in parents:
        seen = []
        cur = node
        while True:
            p = parents.get(cur)
            if p is None or p == 0 or p == cur or p not in parents:
                out[node] = (cur, len(seen))
                break
            if cur in seen:
                out[node] = (None, None)
                break
            seen.append(cur)
            cur = p
            if len(seen) > len(parents):
                out[node] = (None, None)
                break
    return out


def test_chain_tops_matches_brute_force(spark):
    parents = {1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6, 8: 7, 9: 8, 10: 9}  # a deep chain
    parents.update({20: None, 21: 20, 22: 21, 23: 999})  # NULL root, unknown parent
    parents.update({30: 31, 31: 32, 32: 30, 33: 30, 34: 33})  # a cycle and nodes leading into it
    parents.update({40: 40, 41: 40})  # manages themself: a root
    df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    got = {r.id: (r.top, r.depth) for r in chain_tops(df).collect()}
    assert got == _brute_chain(parents)


def test_rounded_ratio_is_exact_half_away_from_zero(spark):
    cases = [
        (Decimal("5000.00"), 10001),  # 0.49995 cents: a rounded intermediate would round up
        (Decimal("-5000.00"), 10001),
        (Decimal("1.25"), 1),
        (Decimal("0.05"), 2),
        (Decimal("-0.05"), 2),
        (Decimal("100.00"), 3),
        (Decimal("0.00"), 0),
        (None, 5),
    ]
    df = spark.createDataFrame(cases, "total decimal(18,2), n long")
    got = [r.v for r in df.select(rounded_ratio("total", "n").alias("v")).collect()]
    for (total, n), value in zip(cases, got):
        if total is None or n == 0:
            assert value is None
            continue
        exact = (total / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert value == exact, (total, n)


def test_parse_strict_date(spark):
    raw = ["2003-02-01", " 2003-02-01 ", "2003-02-31", "0000-00-00", "2003/02/01", "", "2003-2-1", "02003-02-01", None]
    df = spark.createDataFrame([(x,) for x in raw], T.StructType([T.StructField("s", T.StringType())]))
    got = [r.d for r in df.select(parse_strict_date(F.col("s")).alias("d")).collect()]
    first = dt.date(2003, 2, 1)
    assert got == [first, first, None, None, None, None, None, None, None]


def test_days_in_runs_random_against_brute_force(spark):
    rng = random.Random(11)
    base = dt.date(2019, 12, 20)
    present = sorted({base + dt.timedelta(days=rng.randint(0, 60)) for _ in range(45)})
    df = spark.createDataFrame([(d,) for d in present], "day date")
    have = set(present)
    for k in (1, 2, 3, 4, 5, 7, 8):
        want = sorted(
            d for d in have
            if any(all(d + dt.timedelta(days=j - off) in have for j in range(k)) for off in range(k))
        )
        got = sorted(r.day for r in days_in_runs(df, "day", k).collect())
        assert got == want, k


def test_attach_group_stats_splits_a_hot_group(spark):
    from staffwise.operators.grouping import attach_group_stats

    # One group holds two thirds of the rows; limits are low enough for these few rows.
    df = spark.range(60_000).select(
        "id", F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 5000).alias("g"), (F.col("id") % 97).alias("v")
    )
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key, None) for key in limits}
    for key, value in limits.items():
        spark.conf.set(key, value)
    try:
        out = attach_group_stats(df, "g", top=F.max("v"), cnt=F.count("v"))
        got = {(r.g, r.top, r.cnt) for r in out.collect()}
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    members = {}
    for i in range(60_000):
        members.setdefault(7 if i % 3 else i % 5000, []).append(i % 97)
    assert got == {(g, max(vs), len(vs)) for g, vs in members.items()}
    assert "skew=true" in plan


def test_chain_tops_deep_chain_and_long_cycle(spark):
    depth = 300
    parents = {1: None}
    parents.update({i: i - 1 for i in range(2, depth + 1)})
    parents.update({1000 + i: 1000 + (i + 1) % 50 for i in range(50)})  # a 50-node cycle
    parents.update({2000: 1010, 2001: 2000})  # a tail leading into the cycle
    df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    got = {r.id: (r.top, r.depth) for r in chain_tops(df).collect()}
    assert got == _brute_chain(parents)
    assert got[depth] == (1, depth - 1)


def test_subtree_spans_matches_brute_force(spark):
    from staffwise.operators.hierarchy import subtree_spans

    parents = {1: None, 2: 1, 3: 1, 4: 2, 5: 4, 6: 4, 7: 6, 8: 3}
    parents.update({20: 0, 21: 20, 22: 999})  # 0 and unknown managers are roots
    parents.update({30: 31, 31: 30, 32: 30, 33: 32})  # a cycle and ids below it
    df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    got = {r.id: (r.direct, r.total, r.levels) for r in subtree_spans(df).collect()}
    chains = _brute_chain(parents)
    resolved = {x for x, (top, _) in chains.items() if top is not None}
    want = {}
    for m in resolved:
        below = []
        for x in resolved:
            cur, steps = x, 0
            while parents.get(cur) in resolved and parents[cur] != cur and cur != chains[x][0]:
                cur, steps = parents[cur], steps + 1
                if cur == m:
                    below.append((x, steps))
                    break
        if below:
            want[m] = (sum(1 for _, s in below if s == 1), len(below), max(s for _, s in below))
    assert got == want


def test_table_reads_do_not_grow_with_the_length_of_a_run(spark, tmp_path):
    spark.createDataFrame([(dt.date(2020, 1, 1),)], "day date").write.parquet(f"{tmp_path}/days")
    days = spark.read.parquet(f"{tmp_path}/days")
    for length in (3, 30):
        plan = days_in_runs(days, "day", length)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1


def test_subtree_spans_of_a_deep_chain(spark):
    from staffwise.operators.hierarchy import subtree_spans

    depth = 100
    df = spark.createDataFrame([(i, i - 1) for i in range(1, depth + 1)], "id long, parent long")
    got = {r.id: (r.direct, r.total, r.levels) for r in subtree_spans(df).collect()}
    assert got == {i: (1, depth - i, depth - i) for i in range(1, depth)}
