"""Generic operators on small tables built here, including a hot key."""

from pyspark.sql import functions as F

from ecoframe.operators.quality import key_problems, profile_missing, repeated_groups, rows_of_repeated_groups
from ecoframe.operators.relational import (
    delete_where,
    fill_together,
    labelled_difference,
    top_k,
    update_where,
)


def test_update_where_sees_the_old_row(spark):
    df = spark.createDataFrame([(1, "a", "b"), (2, None, "c")], "k int, x string, y string")
    out = update_where(df, {"x": F.col("y"), "y": F.col("x")}, F.col("k") == 1)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "b", "a"), (2, None, "c")]
    # A NULL condition leaves the row alone.
    out = update_where(df, {"x": F.lit("z")}, F.col("x") == "a")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "z", "b"), (2, None, "c")]


def test_delete_where_keeps_null_condition_rows(spark):
    df = spark.createDataFrame([("COUNT:",), (None,), ("1",)], "Kod string")
    assert sorted(r[0] or "" for r in delete_where(df, F.col("Kod") == "COUNT:").collect()) == ["", "1"]


def test_fill_together(spark):
    df = spark.createDataFrame([("", "x"), ("a", "b"), (None, "")], "p string, q string")
    out = [tuple(r) for r in fill_together(df, ["p", "q"], [""], "N").collect()]
    assert out == [("N", "N"), ("a", "b"), ("N", "N")]


def test_labelled_difference_and_top_k(spark):
    a = spark.createDataFrame([("x",), ("y",), ("y",), (None,)], "k string")
    b = spark.createDataFrame([("y",), ("z",), (None,)], "k string")
    got = sorted(tuple(r) for r in labelled_difference(a, b, "k", ("A", "B")).collect())
    assert got == [("x", "A"), ("z", "B")]
    t = spark.createDataFrame([(i % 7, f"n{i}") for i in range(30)], "v int, n string")
    top = top_k(t, [F.col("v").desc(), F.col("n")], 5, "RANK").collect()
    assert [r["RANK"] for r in top] == [1, 2, 3, 4, 5]
    assert [r["v"] for r in top] == [6, 6, 6, 6, 5]


def test_key_problems_and_profile(spark):
    df = spark.createDataFrame([("A",), ("A",), (" ",), ("",), (None,), ("B",)], "code string")
    got = sorted(("~" if r["code"] is None else r["code"], r["N_ROWS"], r["PROBLEM"]) for r in key_problems(df, "code").collect())
    assert got == [("", 1, "BLANK"), (" ", 1, "BLANK"), ("A", 2, "DUPLICATE"), ("~", 1, "BLANK")]
    prof = {r["COLUMN_NAME"]: tuple(r)[1:] for r in profile_missing(df).collect()}
    assert prof == {"code": (1, 2, 3)}


def test_repeated_rows_with_a_hot_key(spark):
    # One key holds a third of all rows; the rest are unique or pairs, with NULL keys.
    rows = [("HOT", i % 3) for i in range(300)]
    rows += [(f"k{i}", i) for i in range(500)]
    rows += [("pair", 1), ("pair", 2), (None, 7), (None, 8)]
    df = spark.createDataFrame(rows, "key string, v int")
    groups = {r["key"]: r["N_ROWS"] for r in repeated_groups(df, ["key"]).collect()}
    assert groups == {"HOT": 300, "pair": 2, None: 2}
    out = rows_of_repeated_groups(df, ["key"])
    assert out.count() == 304
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
