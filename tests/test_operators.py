import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from slotwise.operators import (
    consecutive_ids,
    consecutive_runs,
    expand_intervals,
    flatten_array,
    latest_per_slot,
    missing_runs,
    mode_with_count,
    rank_values,
    value_counts,
)

H = dt.timedelta(hours=1)


def t(h, m=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=h, minutes=m)


def intervals(spark, rows):
    return spark.createDataFrame(rows, "id int, s timestamp, e timestamp")


def slots_of(df):
    return sorted((r.id, r.slot) for r in df.collect())


def test_expand_both_ends_included(spark):
    df = intervals(spark, [(1, t(1), t(3)), (2, t(1), t(1)), (3, t(1, 30), t(3)), (4, None, t(2)), (5, t(5), t(4))])
    got = slots_of(expand_intervals(df, "s", "e"))
    assert got == [(1, t(1)), (1, t(2)), (1, t(3)), (2, t(1)), (3, t(1, 30)), (3, t(2, 30))]


def test_expand_half_open(spark):
    df = intervals(spark, [(1, t(1), t(3)), (2, t(1), t(1)), (3, t(1, 30), t(3))])
    got = slots_of(expand_intervals(df, "s", "e", closed="left"))
    assert got == [(1, t(1)), (1, t(2)), (3, t(1, 30)), (3, t(2, 30))]


def test_expand_several_days(spark):
    df = intervals(spark, [(1, t(0), t(240))])
    assert expand_intervals(df, "s", "e").count() == 241


def test_expand_rejects_unknown_closure(spark):
    with pytest.raises(ValueError):
        expand_intervals(intervals(spark, []), "s", "e", closed="right")


def test_latest_per_slot_precedence_and_keys(spark):
    rows = [
        ("A", t(1), 1, t(0), 5.0),
        ("A", t(1), 2, t(0), None),  # same issue time, higher seq wins, nulls included
        ("A", t(1), 3, None, 9.0),  # no issue time loses
        ("B", t(1), 4, t(-5), 1.0),
    ]
    df = spark.createDataFrame(rows, "st string, slot timestamp, seq int, issued timestamp, v double")
    order = [F.col("issued").desc_nulls_last(), F.col("seq").desc()]
    per_station = {(r.st, r.seq, r.v) for r in latest_per_slot(df, ["st"], "slot", order).collect()}
    assert per_station == {("A", 2, None), ("B", 4, 1.0)}
    overall = [r.seq for r in latest_per_slot(df, [], "slot", order).collect()]
    assert overall == [2]


def test_latest_per_slot_ignores_partitioning(spark):
    random.seed(7)
    rows = [(random.randint(0, 3), random.randint(0, 5), i, random.randint(0, 3)) for i in range(400)]
    df = spark.createDataFrame(rows, "k int, slot int, seq int, issued int")
    order = [F.col("issued").desc(), F.col("seq").desc()]
    best = {}
    for k, s, seq, iss in rows:
        if (k, s) not in best or (iss, seq) > best[(k, s)]:
            best[(k, s)] = (iss, seq)
    expect = {(k, s, v[1]) for (k, s), v in best.items()}
    for parts in (1, 7):
        got = {(r.k, r.slot, r.seq) for r in latest_per_slot(df.repartition(parts), ["k"], "slot", order).collect()}
        assert got == expect


def test_modes_and_ranks(spark):
    rows = [("a", 10), ("a", 20), ("a", 30), ("a", None), ("a", None), ("b", None), ("c", 360), ("c", 0), ("c", 0)]
    df = spark.createDataFrame(rows, "g string, d int")
    mode = {r.g: (r.d, r.records) for r in mode_with_count(df, ["g"], "d").collect()}
    assert mode == {"a": (10, 1), "b": (None, 0), "c": (0, 2)}
    ranked = rank_values(value_counts(df, ["g"], "d"), ["g"], "d").where("g = 'a'").orderBy("rank").collect()
    assert [(r.d, r.records, r["rank"]) for r in ranked] == [(10, 1, 1), (20, 1, 2), (30, 1, 3), (None, 0, 4)]


def test_flatten_keeps_parents_without_children(spark):
    df = spark.createDataFrame(
        [(1, [(1, "x"), (1, "x")]), (2, []), (3, None)], "id int, arr array<struct<a:int,b:string>>"
    )
    got = sorted(tuple(r) for r in flatten_array(df, "arr", prefix="p_", index="i").collect())
    assert got == [(1, 0, 1, "x"), (1, 1, 1, "x"), (2, None, None, None), (3, None, None, None)]


def test_consecutive_ids_match_a_sort(spark):
    random.seed(3)
    rows = [(i, random.choice([None, 1, 2, 3])) for i in range(500)]
    df = spark.createDataFrame(rows, "seq int, key int").repartition(5)
    order = [F.col("key").asc_nulls_first(), F.col("seq").asc()]
    got = {r.seq: r.rid for r in consecutive_ids(df, order, "rid", partitions=4).collect()}
    expect = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    assert got == {seq: i for i, (seq, _) in enumerate(expect)}


def test_runs_and_gaps_against_brute_force(spark):
    random.seed(11)
    hours = sorted(random.sample(range(200), 120))
    rows = [("s", t(h), h // 7) for h in hours]
    df = spark.createDataFrame(rows, "st string, slot timestamp, owner int")
    runs = {(r.owner, r.run_start, r.run_end, r.length) for r in consecutive_runs(df, ["st", "owner"], "slot").collect()}
    expect_runs = set()
    start = prev = None
    for h in hours + [None]:
        if start is not None and (h is None or h != prev + 1 or h // 7 != start // 7):
            expect_runs.add((start // 7, t(start), t(prev), prev - start + 1))
            start = None
        if h is not None and start is None:
            start = h
        prev = h
    assert runs == expect_runs
    gaps = {(r.gap_start, r.gap_end, r.hours) for r in missing_runs(df.select("st", "slot"), ["st"], "slot").collect()}
    expect_gaps = {(t(a + 1), t(b - 1), b - a - 1) for a, b in zip(hours, hours[1:]) if b - a > 1}
    assert gaps == expect_gaps
