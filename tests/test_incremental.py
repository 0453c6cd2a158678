"""Batches merged in any order give what a rebuild over the arrived lines gives."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinlake import entrypoints as E
from clinlake.plans import incremental as I
from clinlake.plans import pipeline as P
from clinlake.plans import silver as SV
from clinlake.schemas import DATASETS
from clinlake.sources.sinks import Lake
from fixtures import bronze_frames, write_raw_tables

DATES = ["2026-07-01", "2026-07-08", "2026-07-15", "2026-08-01", None]
NAMES = [d.name for d in DATASETS]


def _rows(df):
    return Counter(tuple(r) for r in df.drop("ingested_at_utc").collect())


def _part(bronze, dates):
    date = F.coalesce("ingestion_date", F.lit("none"))
    return {name: df.where(date.isin([d or "none" for d in dates])) for name, df in bronze.items()}


def _assert_rebuilt(store, bronze):
    layer = SV.build_silver(bronze)
    for name in NAMES:
        assert _rows(store.silver(name)) == _rows(layer.table(name)), name
    assert _rows(store.quarantine()) == _rows(layer.quarantine())


@pytest.mark.parametrize("order", [DATES, DATES[::-1]], ids=["oldest first", "newest first"])
def test_every_merge_equals_a_rebuild(spark, scratch, order):
    bronze = bronze_frames(spark)
    store, rows = I.LayerStore(spark, f"{scratch}/state", buckets=3), Counter()
    for i, date in enumerate(order):
        for name, c in store.merge(_part(bronze, [date])).items():
            rows[name] += c.accepted + c.released - c.removed
        _assert_rebuilt(store, _part(bronze, order[: i + 1]))
    assert {name: store.silver(name).count() for name in NAMES} == {name: rows[name] for name in NAMES}


def test_merging_again_changes_nothing(spark, scratch):
    bronze = bronze_frames(spark)
    store = I.LayerStore(spark, f"{scratch}/state", buckets=3)
    store.merge(bronze)
    assert store.merge(_part(bronze, DATES[:2])) == {}
    reopened = I.LayerStore(spark, f"{scratch}/state")
    assert reopened.buckets == 3 and reopened.merge(bronze) == {}
    _assert_rebuilt(reopened, bronze)


def test_visits_follow_their_subject(spark, scratch):
    """Patient P-E has one visit. It waits for its subject line, and leaves when a second one comes."""
    bronze = bronze_frames(spark)
    store = I.LayerStore(spark, f"{scratch}/state", buckets=3)
    store.merge({"sites": bronze["sites"], "visits": bronze["visits"].where("visit_id = 'V4'")})
    assert store.silver("visits").isEmpty()
    subject = bronze["subjects"].where("subject_id = 'P-E'")
    changes = store.merge({"subjects": subject.where("ingestion_date is not null")})
    assert changes["visits"] == I.Change(released=1)
    changes = store.merge({"subjects": subject.where("ingestion_date is null")})
    assert changes == {"subjects": I.Change(landed=1, removed=1), "visits": I.Change(removed=1)}


def test_stored_lines_stay_where_they_are(spark, scratch, monkeypatch):
    """A subject that comes later concerns its lab results, but these are stored anew without a shuffle."""
    bronze, plans, write = bronze_frames(spark), {}, I.write_parquet
    store = I.LayerStore(spark, f"{scratch}/state", buckets=3)
    subject = bronze["lab_results"].where("subject_id is not null").join(bronze["subjects"], "subject_id").first()["subject_id"]
    late = bronze["subjects"].where(F.col("subject_id") == subject).limit(1)
    store.merge({"sites": bronze["sites"], "lab_results": bronze["lab_results"]})

    def planned(df, path, *partition_by):
        plans[path.rsplit("/", 1)[-1]] = df._jdf.queryExecution().executedPlan().toString()
        write(df, path, *partition_by)

    monkeypatch.setattr(I, "write_parquet", planned)
    assert store.merge({"subjects": late})["lab_results"].released > 0
    assert "Exchange hashpartitioning" not in plans["lab_results"]


def test_a_merge_opens_only_its_buckets(spark, scratch):
    bronze = bronze_frames(spark)
    store = I.LayerStore(spark, f"{scratch}/state", buckets=50)
    store.merge(_part(bronze, [d for d in DATES if d != "2026-07-15"]))
    before = dict(store._paths["visits"])
    store.merge(_part(bronze, ["2026-07-15"]))
    assert sum(path != before.get(bucket) for bucket, path in store._paths["visits"].items()) == 1


def test_job_reports_each_batch_and_ends_in_the_same_reports(spark, scratch):
    folder = write_raw_tables(spark, f"{scratch}/raw")
    rows = E.incremental_refresh(spark, folder).collect()
    assert [r.ingestion_date for r in rows[::6]] == ["2026-08-01", "2026-07-15", "2026-07-08", "2026-07-01", None]
    stored = {name: _rows(spark.table(name)) for name in P.GOLD_TABLES}
    run = P.full_refresh(spark, E.raw_tables(spark, folder), Lake(f"{scratch}/lake"))
    assert stored == {name: _rows(run.table(name)) for name in P.GOLD_TABLES}
    assert {r.dataset: r.silver_records for r in rows[-6:]} == {name: run.table(f"silver_{name}").count() for name in NAMES}
