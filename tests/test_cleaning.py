"""Tolerant casts, validation and the order of the cleaning steps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabreg.functions import casts
from tabreg.functions.casts import lenient_int, text_kind
from tabreg.operators import cleaning
from tabreg.operators.validation import TableValidationError, missing_columns, validate_table
from tabreg.spec import FLIGHT_COLUMNS, FLIGHTS

# A made-up flight that passes every cleaning step.
GOOD = {
    "Year": "2016", "Month": "3", "DayofMonth": "14", "DayOfWeek": "1", "DepTime": "0930",
    "CRSDepTime": "925", "ArrTime": "1131", "CRSArrTime": "1120", "UniqueCarrier": "ZZ",
    "FlightNum": "0007", "TailNum": "N123", "ActualElapsedTime": "121", "CRSElapsedTime": "115",
    "AirTime": "100", "ArrDelay": "11", "DepDelay": "5", "Origin": "AAA", "Dest": "BBB",
    "Distance": "600", "TaxiIn": "5", "TaxiOut": "16", "Cancelled": "0",
    "CancellationCode": None, "Diverted": "0", "CarrierDelay": "0", "WeatherDelay": "0",
    "NASDelay": "0", "SecurityDelay": "0", "LateAircraftDelay": "0",
}
SCHEMA = ", ".join(f"{c} string" for c in FLIGHT_COLUMNS)


def raw(spark, *changes):
    rows = [tuple({**GOOD, **c}[k] for k in FLIGHT_COLUMNS) for c in changes]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("text,value", [
    ("0930", 930), (" 5 ", 5), ("-3", -3), ("+7", 7), ("12.7", 12), ("0.5", 0), ("15.", 15),
    ("NA", None), ("1e2", None), ("3000000000", None), ("?", None), ("", None),
    ("٣", None), ("nan", None), ("-", None), (None, None),
])
def test_lenient_int(spark, text, value):
    got = spark.createDataFrame([(text,)], "x string").select(lenient_int("x")).first()[0]
    assert got == value


@pytest.mark.parametrize("text,kind", [
    (None, "null"), ("NA", "na"), ("15", "clean"), ("-3", "clean"), (" 15 ", "loose"),
    ("15.0", "loose"), ("+7", "loose"), ("1e2", "bad"), ("3000000000", "bad"), ("", "bad"),
])
def test_text_kind(spark, text, kind):
    got = spark.createDataFrame([(text,)], "x string").select(text_kind("x")).first()[0]
    assert got == kind


def test_plain_integers_are_read_without_the_pattern(spark, monkeypatch):
    monkeypatch.setattr(casts, "LOOSE_INT_PATTERN", "(never)")
    df = spark.createDataFrame([("15",), ("-7",), ("0",), ("007",)], "x string")
    assert [r[0] for r in df.select(lenient_int("x")).collect()] == [15, -7, 0, None]


def test_casts_do_not_depend_on_ansi_mode(spark):
    df = spark.createDataFrame([("NA",), ("12.7",), ("x",)], "x string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append([r[0] for r in df.select(lenient_int("x")).collect()])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results[0] == results[1] == [None, 12, None]


@pytest.mark.parametrize("change,kept", [
    ({"Cancelled": "1"}, False), ({"Cancelled": None}, False), ({"Cancelled": "NA"}, False),
    ({"Cancelled": " 0"}, True), ({"Cancelled": "0.0"}, True), ({"Cancelled": "1.0"}, False),
    ({"TailNum": None}, True), ({"CancellationCode": None}, True), ({"ArrTime": None}, True),
    ({"Origin": None}, False), ({"ArrDelay": None}, False), ({"ArrDelay": "NA"}, True),
    ({"DepDelay": "NA"}, True), ({"Dest": None}, False), ({"Month": None}, False),
])
def test_which_rows_preparation_keeps(spark, change, kept):
    prepared = cleaning.prepare(raw(spark, change), FLIGHTS)
    assert prepared.count() == (1 if kept else 0)


def test_prepared_values_and_layout(spark):
    rows = cleaning.prepare(raw(spark, {}, {"ArrDelay": "NA"}), FLIGHTS).collect()
    assert list(rows[0].asDict()) == list(FLIGHTS.prepared)
    assert rows[0]["DepTime"] == 930 and rows[0]["label"] == 11
    assert rows[1]["label"] is None


def test_extra_column_passes_through_and_its_null_drops_the_row(spark):
    df = raw(spark, {}, {}).withColumn("note", F.when(F.col("Year") == "x", "y"))
    assert cleaning.prepare(df, FLIGHTS).count() == 0
    df = raw(spark, {}).withColumn("note", F.lit("kept"))
    out = cleaning.prepare(df, FLIGHTS)
    assert out.columns == [*FLIGHTS.prepared, "note"]


def test_reordered_columns_give_the_same_values(spark):
    df = raw(spark, {})
    shuffled = df.select(*reversed(df.columns))
    assert (cleaning.prepare(df, FLIGHTS).collect()
            == cleaning.prepare(shuffled, FLIGHTS).collect())


def test_quarantine_and_prepared_cover_the_input(spark):
    df = raw(spark, {}, {"Cancelled": "1"}, {"Origin": None}, {"Cancelled": None, "Dest": None},
             {"ArrDelay": "NA"}, {})
    quarantine = cleaning.quarantine_dropped(df, FLIGHTS)
    reasons = sorted(r["reason"] for r in quarantine.collect())
    assert reasons == ["cancelled", "cancelled", "null_value"]
    assert quarantine.count() + cleaning.prepare(df, FLIGHTS).count() == df.count()


def test_stage_counts(spark):
    df = raw(spark, {}, {"Cancelled": "1"}, {"ArrDelay": "NA"}, {"DepDelay": "NA"},
             {"Distance": "?"})
    counts = {r["stage"]: r["rows"] for r in cleaning.stage_counts(df, FLIGHTS).collect()}
    assert counts == {"raw": 5, "not_cancelled": 4, "prepared": 4, "label_known": 3,
                      "complete": 1, "model_ready": 2}


def test_preparation_is_one_narrow_stage(spark, capsys):
    cleaning.prepare(raw(spark, {}), FLIGHTS).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_empty_table_is_reported_before_missing_columns(spark):
    empty = spark.createDataFrame([], "Year string")
    with pytest.raises(TableValidationError) as err:
        validate_table(empty, FLIGHTS)
    assert err.value.empty


def test_missing_columns_in_required_order(spark):
    df = raw(spark, {}).withColumnRenamed("DayofMonth", "DayOfMonth").drop("Year")
    assert missing_columns(df, FLIGHTS.required) == ["Year", "DayofMonth"]
    with pytest.raises(TableValidationError, match="Year, DayofMonth"):
        validate_table(df, FLIGHTS)


def test_table_report_lists_problems_without_raising(spark):
    from tabreg.plans.validation import table_report
    empty = spark.createDataFrame([], "Year string, Month string")
    row = table_report(empty, "t", FLIGHTS.required).first()
    assert (row["rows"], row["status"]) == (0, "empty")
    assert row["missing"][:2] == ["DayofMonth", "DayOfWeek"]
    full = table_report(raw(spark, {}, {}), "t", FLIGHTS.required).first()
    assert (full["rows"], full["missing"], full["status"]) == (2, [], "ok")
