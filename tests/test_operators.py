"""Relational operators: bands, guarded lookups, counts, top row, numbering, profile."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bizreport.operators import (
    Band,
    band_join,
    band_value,
    count_children,
    lookup_band,
    lookup_unique,
    number_rows,
    profile_columns,
    resolve_single,
    top_row_per_group,
)


def test_band_value_half_open(spark):
    df = spark.createDataFrame([(0,), (5,), (10,), (None,)], "d long")
    bands = [Band(1, 5, Decimal("100")), Band(5, 10, Decimal("200"))]
    got = [r[0] for r in df.select(band_value(F.col("d"), bands)).collect()]
    assert got == [None, Decimal("200"), None, None]


def test_band_value_fails_on_two_matches(spark):
    df = spark.createDataFrame([(3,)], "d long")
    with pytest.raises(Exception, match="more than one"):
        df.select(band_value(F.col("d"), [Band(1, 5, 1), Band(2, 4, 2)])).collect()


def test_band_join_repeats_on_overlap_and_drops_misses(spark):
    df = spark.createDataFrame([(1, 5), (2, 10), (3, 7)], "id long, t long")
    out = band_join(spark, df, F.col("t"), [Band(0, 5, "a"), Band(5, 9, "b")], "band", StringType())
    assert sorted((r.id, r.band) for r in out.collect()) == [(1, "a"), (1, "b"), (3, "b")]


def test_lookup_unique_null_and_error(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    table = spark.createDataFrame([(1, "x"), (3, "y"), (3, "z")], "k long, v string")
    ok = lookup_unique(df.filter("k < 3"), table, "k", "k", ["v"])
    assert sorted((r.k, r.v) for r in ok.collect()) == [(1, "x"), (2, None)]
    with pytest.raises(Exception, match="more than one"):
        lookup_unique(df, table, "k", "k", ["v"]).collect()


def test_resolve_single(spark):
    codes = spark.createDataFrame([(1, "A"), (2, "B"), (3, "B")], "id long, label string")
    df = spark.createDataFrame([(1,), (2,)], "c long")
    assert df.filter(F.col("c") == resolve_single(codes, F.col("label") == "A", "id")).count() == 1
    assert df.filter(F.col("c") == resolve_single(codes, F.col("label") == "Z", "id")).count() == 0
    with pytest.raises(Exception, match="more than one"):
        df.filter(F.col("c") == resolve_single(codes, F.col("label") == "B", "id")).collect()


def test_count_children_zero_and_unknown(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    child = spark.createDataFrame([(1, "a"), (1, None), (9, "b"), (None, "c")], "pid long, v string")
    out = count_children(parent, child, "id", "pid", "n")
    assert sorted((r.id, r.n) for r in out.collect()) == [(1, 2), (2, 0)]
    out = count_children(parent, child, "id", "pid", "n", counted=F.col("v"))
    assert sorted((r.id, r.n) for r in out.collect()) == [(1, 1), (2, 0)]


def test_top_row_null_amount_first(spark):
    rows = [(1, 1, Decimal(900)), (1, 2, Decimal(900))]
    order = [F.col("amt").desc_nulls_first(), F.col("t").desc_nulls_first()]
    df = spark.createDataFrame(rows, "k long, t long, amt decimal(18,0)")
    assert top_row_per_group(df, ["k"], order).first().t == 2
    df = spark.createDataFrame(rows + [(1, 3, None)], "k long, t long, amt decimal(18,0)")
    assert top_row_per_group(df, ["k"], order).first().t == 3


def test_number_rows_independent_of_partitioning(spark):
    rows = [(i, dt.date(2020, 1, 1) + dt.timedelta(days=(i * 7919) % 50) if i % 11 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, d date")
    order = [F.col("d").asc_nulls_last(), F.col("id").asc_nulls_last()]
    one = {r.id: r.num for r in number_rows(df.coalesce(1), order, start=1).collect()}
    many = {r.id: r.num for r in number_rows(df.repartition(8), order, start=1).collect()}
    assert one == many
    assert {r.id: r.num for r in number_rows(df, order, start=1, partitions=3).collect()} == one
    assert sorted(one.values()) == list(range(1, 501))
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] or dt.date.min, r[0]))
    assert [one[r[0]] for r in expected] == list(range(1, 501))


def test_profile_matches_brute_force(spark):
    rows = [
        (1, dt.datetime(2020, 1, 1, 10, 0, 0), "a"),
        (1, dt.datetime(2020, 1, 1, 10, 0, 0, 5), None),
        (None, None, "b"),
        (7, dt.datetime(2019, 5, 6, 7, 8, 9), "a"),
    ]
    df = spark.createDataFrame(rows, "n long, t timestamp_ntz, s string")
    got = {r.columna: tuple(r)[1:] for r in profile_columns(df).collect()}
    assert got["n"] == (4, 1, 2, "1", "7")
    assert got["t"] == (4, 1, 3, "2019-05-06 07:08:09", "2020-01-01 10:00:00.000005")
    assert got["s"] == (4, 1, 2, "a", "b")


def test_band_join_takes_a_table(spark):
    df = spark.createDataFrame([(1, 5), (2, 20_001), (3, -1)], "id long, t long")
    bands = spark.range(20_000).select((F.col("id") * 2).alias("low"), (F.col("id") * 2 + 1).alias("high"), F.col("id").cast("string").alias("value"))
    out = band_join(spark, df, F.col("t"), bands, "band", StringType())
    assert sorted((r.id, r.band) for r in out.collect()) == [(1, "2"), (2, "10000")]


def test_long_band_table_is_joined_by_equality(spark):
    rng = random.Random(1)
    bands = [(i, a, a + rng.choice([0, 1, 7, 100, 5000])) for i, a in enumerate(rng.sample(range(-3000, 30_000), 400))]
    bands += [(900, -(1 << 63), -2900), (901, 29_000, (1 << 63) - 1), (902, 5, 4), (903, None, 4), (904, 0, 0)]
    table = spark.createDataFrame(bands, "value long, low long, high long")
    xs = [Decimal(rng.randrange(-40_000, 400_000)) / 10 for _ in range(500)] + [None, Decimal(0), Decimal(10**17)]
    df = spark.createDataFrame(list(enumerate(xs)), "id long, x decimal(20,1)")
    out = band_join(spark, df, F.col("x"), table, "band", StringType())
    want = sorted((i, str(v)) for i, x in enumerate(xs) if x is not None for v, lo, hi in bands if lo is not None and lo <= x <= hi)
    assert sorted((r.id, r.band) for r in out.collect()) == want
    many = spark.range(100_000).selectExpr("id * 3 AS low", "id * 3 + 1 AS high", "id AS value")
    joined = band_join(spark, spark.range(1000).withColumn("x", F.col("id") * 7), F.col("x"), many, "band", StringType())
    plan = joined._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert joined.count() == sum(7 * i % 3 < 2 for i in range(1000))


def test_lookup_in_a_band_table(spark):
    table = spark.range(50_000).selectExpr("id * 2 + 1 AS low", "id * 2 + 3 - id % 2 AS high", "id AS value")
    xs = [0, 1, 2, 3, 4, 5, 5, 5, 99_999, 10**6, None]
    df = spark.createDataFrame(list(enumerate(xs)), "id long, x long")
    got = {r.id: r.band for r in lookup_band(df, F.col("x"), table, "band").collect()}
    find = lambda x: next((i for i in range(50_000) if x is not None and 2 * i + 1 <= x < 2 * i + 3 - i % 2), None)
    assert got == {i: find(x) for i, x in enumerate(xs)}
    twice = table.union(spark.createDataFrame([(4, 6, 7)], "low long, high long, value long"))
    assert lookup_band(df.filter("x < 3"), F.col("x"), twice, "band").count() == 3
    with pytest.raises(Exception, match="more than one band matches 5"):
        lookup_band(df, F.col("x"), twice, "band").collect()
