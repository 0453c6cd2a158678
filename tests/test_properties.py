"""Laws: results do not depend on partitioning or reruns; dates match a plain-Python reading."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinlake.functions import parse_date, safe_int
from clinlake.plans.silver import build_silver
from fixtures import bronze_frames

_DATE = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?$")


def _python_date(text):
    if text is None:
        return None
    m = _DATE.match(text.strip())
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


_date_like = st.builds(
    lambda y, m, d, sep, time, pad: f"{pad}{y:04d}{sep}{m}{sep}{d}{time}{pad}",
    st.integers(1, 9999), st.integers(0, 14), st.integers(0, 33), st.sampled_from(["-", "/", "."]),
    st.sampled_from(["", " 10:30", "T23:59:59", " 24:00", "T1:00", " notes"]), st.sampled_from(["", " ", "\t"]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(_date_like, min_size=1, max_size=40))
def test_parse_date_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_date("v")).collect()]
    assert got == [_python_date(t) for t in texts]


def _python_int(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?", t):
        return None
    v = float(t)
    r = int(abs(v) + 0.5) * (1 if v >= 0 else -1)
    return r if -(2 ** 31) <= r < 2 ** 31 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(
    st.integers(-10 ** 6, 10 ** 6).map(str),
    st.decimals(-10 ** 5, 10 ** 5, places=2, allow_nan=False).map(str),
    st.sampled_from(["1e2", "2.5E1", "-0.5", "tbd", "1,200", " 7 ", "12.", "+3"]),
), min_size=1, max_size=40))
def test_safe_int_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(safe_int("v")).collect()]
    assert got == [_python_int(t) for t in texts]


def _snapshot(layer):
    out = {}
    for name in ("studies", "sites", "subjects", "visits", "lab_results", "protocol_deviations"):
        out[name] = Counter(tuple(r) for r in layer.table(name).collect())
    out["quarantine"] = Counter(tuple(r) for r in layer.quarantine().collect())
    return out


def test_results_do_not_depend_on_partitioning(spark):
    baseline = _snapshot(build_silver(bronze_frames(spark)))
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spread = {k: v.repartition(5) for k, v in bronze_frames(spark).items()}
            assert _snapshot(build_silver(spread)) == baseline, parts
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)


def test_rerun_gives_the_same_reports(spark, scratch):
    from clinlake import entrypoints as E
    from fixtures import write_raw_tables

    folder = write_raw_tables(spark, f"{scratch}/landed")
    first, second = E.refresh(spark, folder), E.refresh(spark, folder)
    for name in ("gold_trial_enrolment", "gold_visit_compliance", "gold_site_operational_risk",
                 "gold_data_quality_audit", "silver_visits", "quarantine_records"):
        a, b = first.table(name), second.table(name)
        cols = [c for c in a.columns if c != "ingested_at_utc"]
        assert Counter(tuple(r) for r in a.select(cols).collect()) == Counter(tuple(r) for r in b.select(cols).collect())
    assert first.table("bronze_visits").select(F.countDistinct("ingested_at_utc")).first()[0] == 1
