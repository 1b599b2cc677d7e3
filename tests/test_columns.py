"""Column functions: signing, hashing, rounding and calendar parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dimkit.functions.columns import (
    clean_code,
    date_key,
    day_of_week,
    full_name,
    month_start,
    signed_cash_flow,
    surrogate_key,
    version_key,
    whole_amount,
)


def test_signed_cash_flow_cases(spark):
    rows = [
        ("capital_call", 100), ("fee", 5), ("distribution", 40), ("redemption", 7),
        ("subscription", 300), ("Capital_Call", 9), (" fee", 9), (None, 9), ("transfer", 9), ("fee", None),
    ]
    df = spark.createDataFrame(rows, "txn_type string, amount bigint")
    got = [r[0] for r in df.select(signed_cash_flow()).collect()]
    assert got == [-100, -5, 40, 7, 0, 0, 0, 0, 0, None]


def test_surrogate_keys_match_known_hashes(spark):
    df = spark.createDataFrame([(1, 2), (1, None)], "a bigint, b bigint")
    got = [r[0] for r in df.select(surrogate_key(["a", "b"])).collect()]
    assert got == ["98c6f2c2287f4c73cea3d40ae7ec3ff2", "9351495111fe14d8e9998ebda8a75b12"]
    single = df.select(surrogate_key(["a"])).first()[0]
    assert single == "c4ca4238a0b923820dcc509a6f75849b"
    null_only = spark.createDataFrame([(None,)], "a bigint").select(surrogate_key(["a"])).first()[0]
    assert null_only == "68633484e25105c6d6f21d8b4698ba59"


def test_version_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([(1, dt.date(2023, 1, 10)), (None, dt.date(2023, 1, 10)), (1, None)], "k bigint, d date")
    got = [r[0] for r in df.select(version_key("k", "d")).collect()]
    assert got[0] == "8c82e8cfd549c89ff48da83ba708a23e"
    assert got[1] is None and got[2] is None


def test_whole_amount_rounds_half_to_even(spark):
    df = spark.createDataFrame([(2.5,), (2.7,), (3.5,), (-2.5,), (None,)], "x double")
    assert [r[0] for r in df.select(whole_amount("x")).collect()] == [2, 3, 4, -2, None]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 13),)], "d date")
    r = df.select(date_key("d"), day_of_week("d"), month_start("d")).collect()
    assert r[0][0] == 20240107 and r[0][1] == 0 and r[0][2] == dt.date(2024, 1, 1)
    assert r[1][1] == 6


def test_clean_code_is_idempotent_and_full_name_is_null_safe(spark):
    df = spark.createDataFrame([(" ny ", "Ann", None), ("   ", "A", "B"), (None, "A", "B")], "s string, f string, l string")
    once = df.select(clean_code("s").alias("s"), full_name("f", "l").alias("n"))
    twice = once.select(clean_code("s"))
    assert [r[0] for r in once.collect()] == ["NY", "", None]
    assert [r[0] for r in twice.collect()] == ["NY", "", None]
    assert [r[1] for r in once.collect()] == [None, "A B", "A B"]


def test_date_key_uses_only_builtins(spark):
    plan = spark.range(3).select(date_key(F.current_date()))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_wall_clock_text_keeps_fractions_and_dates(spark):
    from dimkit.functions.columns import wall_clock_text

    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 0, 5),)], "t timestamp_ntz")
    r = df.select(
        wall_clock_text("t", "yyyy-MM-dd"), wall_clock_text("t", "yyyy-MM-dd HH:mm:ss"),
        wall_clock_text("t", "yyyy-MM-dd HH:mm:ss.SSSSSS"),
    ).first()
    assert tuple(r) == ("2024-03-10", "2024-03-10 02:30:00", "2024-03-10 02:30:00.000005")
