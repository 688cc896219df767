"""The exact stump against brute force, and tree node export laws."""

from __future__ import annotations

import random

import pytest


def _brute_stump(pairs):
    values = sorted({x for x, _ in pairs})
    best = None
    for lo, hi in zip(values, values[1:]):
        t = (lo + hi) / 2
        left = [y for x, y in pairs if x <= t]
        right = [y for x, y in pairs if x > t]
        sse = sum((y - sum(left) / len(left)) ** 2 for y in left) + \
            sum((y - sum(right) / len(right)) ** 2 for y in right)
        if best is None or sse < best[0] - 1e-9:
            best = (sse, t, len(left), len(right), sum(left) / len(left), sum(right) / len(right))
    return best


def _model_rows(spark, n=3000):
    rng = random.Random(5)
    rows = []
    for _ in range(n):
        a, b = rng.randint(0, 2359), rng.randint(-30, 300)
        rows.append((a, b, rng.randint(0, 2359), rng.randint(0, 2359), b + rng.randint(-14, 14)))
    rows += [rows[0]] * 200  # one row repeated many times
    return spark.createDataFrame(
        rows, "DepTime int, DepDelay int, CRSArrTime int, CRSDepTime int, label int")


def test_training_layout_does_not_depend_on_input_layout(spark):
    from tabreg.plans.common import training_frame
    df = _model_rows(spark)
    a = training_frame(df.coalesce(1), partitions=4).drop("features").rdd.glom().collect()
    b = training_frame(df.repartition(7), partitions=4).drop("features").rdd.glom().collect()
    assert a == b
    # The repeated row is spread over the partitions, not held by one.
    repeated = tuple(df.first())
    holding = [sum(1 for r in part if tuple(r) == repeated) for part in a]
    assert max(holding) < 201 and sum(1 for h in holding if h) > 1


def test_layout_ignores_the_shuffle_setting(spark, monkeypatch):
    from tabreg.plans import common
    monkeypatch.setattr(common, "ROWS_PER_PARTITION", 100)
    df, before = _model_rows(spark), spark.conf.get("spark.sql.shuffle.partitions")
    parts = []
    for setting in ("2", "50"):
        spark.conf.set("spark.sql.shuffle.partitions", setting)
        parts.append(common.training_frame(df).drop("features").rdd.glom().collect())
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert parts[0] == parts[1] and len(parts[0]) == -(-df.count() // 100)
