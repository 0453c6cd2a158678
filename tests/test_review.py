"""Review reports against plain loops over the same rows and against hand-written dates."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from clinlake import entrypoints as E
from clinlake.plans import review as RV
from clinlake.plans.bronze import bronze
from clinlake.plans.silver import build_silver
from clinlake.schemas import BY_NAME, raw_schema
from fixtures import bronze_frames

VISIT = "site_id string, scheduled_date date, completion_status string"


def _excess(weeks, slack):
    """The running excess of one site, week by week."""
    usual = sum(bad for _, bad in weeks) / sum(n for n, _ in weeks)
    total, out = 0.0, []
    for n, bad in weeks:
        total = max(0.0, total + bad - n * (usual + slack))
        out.append(total)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_follow_the_running_excess(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    _, layer = E.lazy_layers(spark, source)
    weeks = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for site, day, status in layer.visits.select("site_id", "scheduled_date", "completion_status").collect():
        if day is not None:
            week = weeks[site][day - dt.timedelta(days=day.weekday())]
            week[0] += 1
            week[1] += status in ("missed", "overdue")
    expected = {}
    for site, counts in weeks.items():
        ordered = sorted(counts)
        for day, excess in zip(ordered, _excess([counts[d] for d in ordered], 0.05)):
            expected[site, day] = (*counts[day], pytest.approx(excess, abs=1e-5))
    found = {(r.site_id, r.week_start): (r.visits, r.noncompliant_visits, r.excess) for r in E.compliance_alerts(spark, source, slack=0.05).collect()}
    assert found == expected


def test_a_lasting_rise_raises_an_alert_and_a_steady_site_none(spark):
    first = dt.date(2025, 1, 6)
    rows = []
    for week in range(20):
        day = first + dt.timedelta(weeks=week)
        for visit in range(10):
            rows.append(("rising", day, "missed" if week >= 15 and visit < 8 else "completed"))
            rows.append(("steady", day, "missed" if visit < 3 else "completed"))
    alerts = RV.compliance_alerts(spark.createDataFrame(rows, VISIT)).where("alert").collect()
    assert {(r.site_id, (r.week_start - first).days // 7) for r in alerts} == {("rising", week) for week in range(16, 20)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_equal_a_full_comparison(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    versions = [E.lazy_layers(spark, source, until="2026-07-01")[1], E.lazy_layers(spark, source)[1]]
    expected = set()
    for name in RV.COMPARED:
        ds = BY_NAME[name]
        before, after = ({r[ds.key]: r.asDict() for r in v.table(name).select(*ds.columns).collect()} for v in versions)
        expected |= {(name, key, "added", ()) for key in after.keys() - before.keys()}
        expected |= {(name, key, "removed", ()) for key in before.keys() - after.keys()}
        for key in before.keys() & after.keys():
            columns = tuple(sorted(c for c in ds.columns if before[key][c] != after[key][c]))
            if columns:
                expected.add((name, key, "changed", columns))
    found = [(r.dataset, r.record_id, r.change, tuple(r.changed_columns)) for r in E.silver_changes(spark, source).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected


def test_dates_are_read_in_the_layout_of_their_file(spark):
    files = {
        "us.csv": ["03/15/2025", " 04/05/2025", "04/05/2025", "04/05/2025", "4.5.2025"],
        "eu.csv": ["15/03/2025", "04/05/2025"],
        "both.csv": ["15/03/2025", "03/15/2025", "04/05/2025", "05/05/2025"],
        "none.csv": ["2025-03-15", "31/31/2025", "02/30/2025", "03/15.2025", "01/01/0000", None, "tbd"],
    }
    rows = [("ST", "A", None, None, None, value, file, i) for file, values in files.items() for i, value in enumerate(values)]
    tables = bronze_frames(spark) | {"studies": bronze(spark.createDataFrame(rows, raw_schema(BY_NAME["studies"])), "studies", "now")}
    found = {tuple(r)[2:] for r in RV.date_recovery(tables).where("dataset = 'studies'").collect()}
    day = dt.date
    assert found == {
        ("us.csv", "03/15/2025", "month_first", day(2025, 3, 15), 1),
        ("us.csv", " 04/05/2025", "month_first", day(2025, 4, 5), 1),
        ("us.csv", "04/05/2025", "month_first", day(2025, 4, 5), 2),
        ("us.csv", "4.5.2025", "unclear", None, 1),
        ("eu.csv", "15/03/2025", "day_first", day(2025, 3, 15), 1),
        ("eu.csv", "04/05/2025", "day_first", day(2025, 5, 4), 1),
        ("both.csv", "15/03/2025", "unclear", day(2025, 3, 15), 1),
        ("both.csv", "03/15/2025", "unclear", day(2025, 3, 15), 1),
        ("both.csv", "04/05/2025", "unclear", None, 1),
        ("both.csv", "05/05/2025", "unclear", day(2025, 5, 5), 1),
    }


def test_visits_are_shuffled_once_for_each_version(spark):
    versions = [{"visits": build_silver(bronze_frames(spark)).visits} for _ in range(2)]
    plan = RV.silver_changes(*versions, datasets=["visits"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(visit_id") == 2
