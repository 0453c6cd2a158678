"""Queries without reference SQL, checked against brute force or their own laws."""

from __future__ import annotations

import math

from clinlake import entrypoints as E
from clinlake.plans import monitoring as M
from clinlake.plans import reference_sql as R
from oracle import duck


def _delays_by_name(folder):
    con = duck(folder)
    rows = con.sql(
        R.SILVER_VISITS.replace("SELECT * FROM s_visits", "SELECT visit_name, (actual_date - scheduled_date)::INTEGER AS d"
                                " FROM s_visits WHERE completion_status = 'completed' AND actual_date IS NOT NULL"
                                " AND scheduled_date IS NOT NULL")
    ).fetchall()
    groups: dict = {}
    for name, d in rows:
        groups.setdefault(name, []).append(d)
    return {k: sorted(v) for k, v in groups.items()}


def _within_rank_error(sorted_values, q, v):
    n = len(sorted_values)
    target = math.ceil(q * n)
    return any(val == v and abs(r - target) <= 0.01 * n for r, val in enumerate(sorted_values, start=1))


def test_visit_delay_quantiles_within_rank_error(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        expected = _delays_by_name(folder)
        got = E.visit_delay_quantiles(spark, folder).collect()
        assert {r["visit_name"] for r in got} == set(expected)
        for r in got:
            delays = expected[r["visit_name"]]
            assert r["completed_visits"] == len(delays)
            assert _within_rank_error(delays, 0.5, r["delay_p50"])
            assert _within_rank_error(delays, 0.9, r["delay_p90"])
            assert r["delay_p50"] <= r["delay_p90"]


def test_run_audit_history_appends(spark, small_dir, scratch):
    audit = E.full_refresh(spark, small_dir)
    history = f"{scratch}/history"
    M.append_audit_history(spark, audit, history, "run-1", "2026-10-01T00:00:00Z")
    both = M.append_audit_history(spark, audit, history, "run-2", "2026-10-02T00:00:00Z")
    assert both.count() == 12
    assert {r[0] for r in both.select("run_id").distinct().collect()} == {"run-1", "run-2"}
    per_run = both.groupBy("run_id").count().collect()
    assert all(r["count"] == 6 for r in per_run)


def test_late_arrival_report_laws(spark, odd_dir):
    report = E.late_arrival_report(spark, odd_dir).collect()
    for r in report:
        assert r["rows"] == r["invalid_rows"] + r["superseded_rows"] + r["winning_rows"]
    _, layer = E.lazy_layers(spark, odd_dir)
    assert sum(r["winning_rows"] for r in report) == layer.visits.count()
