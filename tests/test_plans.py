"""Physical plans: JVM-only, no all-pairs joins, no single-task windows, pruned scans."""

from __future__ import annotations

import pytest

from clinlake import entrypoints as E
from clinlake.plans import gold as G


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, small_dir):
    b, layer = E.lazy_layers(spark, small_dir)
    silver = {n: layer.table(n) for n in b}
    return {
        "flagged_visits": layer.flagged_visits,
        "silver_visits": layer.visits,
        "silver_subjects": layer.subjects,
        "silver_sites": layer.sites,
        "quarantine": layer.quarantine(),
        "risk": G.site_operational_risk(silver["sites"], silver["subjects"], silver["visits"], silver["protocol_deviations"]),
        "compliance": G.visit_compliance(silver["visits"]),
        "enrolment": G.trial_enrolment(silver["studies"], silver["subjects"]),
        "late_arrivals": E.late_arrival_report(spark, small_dir),
        "trend": E.monthly_enrolment_trend(spark, small_dir),
    }


@pytest.mark.parametrize("name", ["flagged_visits", "silver_visits", "silver_subjects", "silver_sites",
                                  "quarantine", "risk", "compliance", "enrolment", "late_arrivals", "trend"])
def test_plan_stays_in_the_jvm_and_never_pairs_all_rows(plans, name):
    text = _plan(plans[name])
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name}: {node}"
    assert "SinglePartition" not in text, name


def test_rule_query_reads_only_needed_columns(spark, small_dir):
    df = E.rule_subjects_missing_site_id(spark, small_dir)
    text = _plan(df)
    assert "consent_date" not in text and "age_band" not in text


def test_deduplication_is_an_aggregate_not_a_sort(plans):
    text = _plan(plans["silver_sites"])
    assert "HashAggregate" in text or "ObjectHashAggregate" in text or "SortAggregate" in text
    assert "Window" not in text


def test_null_keys_are_spread_over_join_partitions(spark):
    from pyspark.sql import functions as F

    from clinlake.operators.keys import with_key_match

    # Made-up child rows: most lack the key, as a skewed feed might.
    rows = [(f"R{i}", None) for i in range(4000)] + [(f"K{i}", f"P{i % 5}") for i in range(40)]
    child = spark.createDataFrame(rows, "row_id string, parent string")
    parents = spark.createDataFrame([(f"P{i}",) for i in range(3)], "parent string")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = with_key_match(child, "parent", parents, "parent", "known").withColumn("_part", F.spark_partition_id())
        got = out.collect()
        assert "SortMergeJoin" in _plan(out)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert len(got) == len(rows)
    assert sum(r["known"] for r in got) == sum(1 for _, p in rows if p in {"P0", "P1", "P2"})
    assert not any(r["known"] for r in got if r["parent"] is None)
    assert len({r["_part"] for r in got if r["parent"] is None}) > 1


def test_distributed_rank_matches_a_plain_sort(spark, scratch):
    import random

    from pyspark.sql import functions as F

    from clinlake.operators.ranking import rank_rows

    rng = random.Random(7)
    rows = [(f"S{i:05d}", float(rng.randint(0, 50))) for i in range(5000)]
    df = spark.createDataFrame(rows, "site_id string, score double").repartition(6)
    order = [F.col("score").desc(), F.col("site_id").asc()]
    got = {r["site_id"]: r["rank"] for r in rank_rows(df, order, "rank", f"{scratch}/rank").collect()}
    expected = {sid: i for i, (sid, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1)}
    assert got == expected
