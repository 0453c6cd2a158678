"""Column functions on hand-written values, including awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinlake.functions import (
    NULL_TOKENS,
    late_flag,
    normalize_status,
    null_tokens_to_null,
    parse_date,
    pct,
    pct_half_even,
    risk_score,
    safe_int,
)
from clinlake.sources.lineage import batch_date_from_path


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_null_tokens_are_exact(spark):
    values = ["NA", "na", " NA", "null", "NULL", "Null", "", " ", "None", "#N/A", "-nan", "x"]
    got = _one(spark, values, null_tokens_to_null)
    assert got == [None, "na", " NA", None, None, "Null", None, " ", None, None, None, "x"]


def test_every_listed_token_is_null(spark):
    assert _one(spark, list(NULL_TOKENS), null_tokens_to_null) == [None] * len(NULL_TOKENS)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-03-15", dt.date(2025, 3, 15)),
        ("2025-3-5", dt.date(2025, 3, 5)),
        ("  2025-03-15\t", dt.date(2025, 3, 15)),
        (" 2025-03-15\n", dt.date(2025, 3, 15)),
        ("2025-03-15 10:30", dt.date(2025, 3, 15)),
        ("2025-03-15T10:30:59", dt.date(2025, 3, 15)),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2025-02-30", None),
        ("2025-13-01", None),
        ("03/15/2025", None),
        ("15.03.2025", None),
        ("2025", None),
        ("2025-03-15 trailing notes", None),
        ("2025-03-15  10:30", None),
        ("not-a-date", None),
        ("NA", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_date(spark, text, expected):
    assert _one(spark, [text], parse_date) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [
        (" Active ", "active"),
        ("COMPLETED", "completed"),
        ("screen failed", "screen failed"),
        ("screen_failed", "screen_failed"),
        ("\tWithdrawn \n", "withdrawn"),
        ("   ", ""),
        ("NULL", None),
        (None, None),
        ("Ünïcode ", "ünïcode"),
    ],
)
def test_normalize_status(spark, text, expected):
    assert _one(spark, [text], normalize_status) == [expected]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n aAbB_ ", max_size=8), min_size=1, max_size=10))
def test_normalize_status_is_idempotent(spark, values):
    # White space alone becomes '', which is itself a null token, so a second
    # pass would turn it into null; such values are left out of this law.
    values = [v for v in values if v.strip() or v == ""]
    if not values:
        return
    once = _one(spark, values, normalize_status)
    twice = _one(spark, once, normalize_status)
    assert once == twice


@pytest.mark.parametrize(
    "text, expected",
    [
        ("True", True), ("true", True), ("TRUE", True), (" true", False), ("1", False),
        ("yes", False), ("False", False), ("", False), (None, False),
    ],
)
def test_late_flag(spark, text, expected):
    assert _one(spark, [text], late_flag) == [expected]


def test_late_flag_without_column(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert [r[0] for r in df.select(late_flag(None)).collect()] == [False, False]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("240", 240), ("240.0", 240), (" 12.5 ", 13), ("-12.5", -13), ("12.49", 12), ("1e2", 100),
        ("1E3", 1000), ("+7", 7), ("2.5e-1", 0), ("tbd", None), ("1,200", None), ("", None),
        ("NA", None), (None, None), ("12.", None), (".5", None), ("99999999999", None),
        ("2147483647", 2147483647), ("-2147483648", -2147483648), ("0", 0),
    ],
)
def test_safe_int(spark, text, expected):
    assert _one(spark, [text], safe_int) == [expected]


@pytest.mark.parametrize(
    "path, expected",
    [
        ("visits/ingestion_date=2026-07-15/visits_incremental_004.csv", "2026-07-15"),
        ("visits/visits_legacy.csv", None),
        ("visits/ingestion_date=2026-07-01/sub/ingestion_date=2026-07-02/x.csv", "2026-07-02"),
        ("visits/ingestion_date=a=b/x.csv", "a=b"),
        ("visits/Ingestion_Date=2026-07-01/x.csv", None),
        ("ingestion_date=2026-07-01/x.csv", "2026-07-01"),
        ("visits/ingestion_date=2026-07-01.csv", None),
        ("visits/ingestion_date=/x.csv", ""),
        ("visits/old_ingestion_date=2026-07-01/x.csv", None),
        ("visits/ingestion_date=2026-07-01/old_ingestion_date=2026-07-02/x.csv", "2026-07-01"),
        ("visits\n/ingestion_date=2026-07-01/x.csv", None),
    ],
)
def test_batch_date_from_path(spark, path, expected):
    assert _one(spark, [path], batch_date_from_path) == [expected]


def test_pct_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1, 16), (5, 16), (0, 0), (3, None)], "n long, d long")
    got = [r[0] for r in df.select(pct("n", "d")).collect()]
    assert got == [6.3, 31.3, None, None]


def test_pct_half_even(spark):
    df = spark.createDataFrame([(1, 16), (0, 0)], "n long, d long")
    assert [r[0] for r in df.select(pct_half_even("n", "d")).collect()] == [6.2, None]


def test_risk_score_uses_unrounded_rates_and_zero_for_missing(spark):
    df = spark.createDataFrame([(100.0 / 3, None, 12.5)], "a double, b double, c double")
    got = df.select(risk_score(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert got == round(0.5 * (100.0 / 3) + 0.3 * 0.0 + 0.2 * 12.5, 1)


def test_recommended_session_settings():
    from clinlake.session import RECOMMENDED_CONF, shuffle_partitions

    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert shuffle_partitions(1000) == 3000
    assert shuffle_partitions(0) == 1
