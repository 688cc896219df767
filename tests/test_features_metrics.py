"""Feature vectors, category indexes, selection and one-pass metrics."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array

from tabreg.operators import features


def test_label_is_never_packed(spark):
    df = spark.createDataFrame([(1, 2, 3), (4, None, 6)], "a int, b int, label int")
    out = features.assemble_vector(df, ["a", "label", "b"], "label")
    rows = out.select(vector_to_array("features").alias("f"), "label").collect()
    assert [r["f"] for r in rows] == [[1.0, 2.0]]


def test_null_label_keeps_its_row(spark):
    df = spark.createDataFrame([(1, 2, None)], "a int, b int, label int")
    assert features.assemble_vector(df, ["a", "b"]).count() == 1


def test_vector_round_trip(spark):
    df = spark.createDataFrame([(1, -2, 3)], "a int, b int, label int")
    packed = features.assemble_vector(df, ["a", "b"])
    back = features.vector_to_columns(packed, "features", ["a2", "b2"]).first()
    assert (back["a2"], back["b2"]) == (1.0, -2.0)


def test_frequency_index_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "x string")
    index = {r["value"]: r["index"] for r in features.string_index(df, ["x"]).collect()}
    assert index == {"c": 0, "a": 1, "b": 2}


def test_values_are_exact_strings(spark):
    df = spark.createDataFrame([("AAA",), ("aaa",), (" AAA",), ("AAA ",)], "x string")
    assert features.string_index(df, ["x"]).count() == 4


def test_one_hot_slots_leave_the_last_index_empty(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("z",)], "x string")
    train = df.where("x != 'z'")
    index = features.string_index(train, ["x"])
    out = {r["x"]: r["x_slot"] for r in features.one_hot_slots(df, index, ["x"]).collect()}
    assert out == {"c": 0, "a": 1, "b": None, "z": None}


def test_f_ranking_orders_by_statistic_then_position():
    rows = features.f_ranking_rows(1000, [0.1, 0.9, None, 0.9, -0.95], list("abcde"), 2)
    ranks = {r[0]: (r[4], r[5]) for r in rows}
    assert ranks == {"e": (1, True), "b": (2, True), "d": (3, False), "a": (4, False),
                     "c": (5, False)}


def test_f_ranking_from_data(spark):
    data = [(float(i), float(i % 5), float(-i + (i % 3)), float(i)) for i in range(200)]
    df = spark.createDataFrame(data, "x1 double, x2 double, x3 double, label double")
    out = features.univariate_f_ranking(spark, df, ["x1", "x2", "x3"], "label", top=1).collect()
    chosen = [r["feature"] for r in out if r["selected"]]
    assert chosen == ["x1"]


def _scored(spark):
    rows = [(float(y), float(y) + d) for y, d in zip(range(50), [1, -2, 0.5, 3, -1] * 10)]
    rows.append((None, 3.0))
    return spark.createDataFrame(rows, "label double, prediction double")
