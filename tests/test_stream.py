"""Streaming landing of visit files: drift, restarts and exactly-once."""

from __future__ import annotations

import csv
import os
from collections import Counter

from clinlake.streaming import landed_visits, start_visit_landing

FIRST_HEADER = [
    "visit_id", "subject_id", "site_id", "study_id", "visit_name", "scheduled_date",
    "actual_date", "completion_status",
]
LATER_HEADER = ["source_system", "visit_id", "subject_id", "site_id", "study_id", "visit_name",
                "scheduled_date", "actual_date", "completion_status", "is_late_arriving", "extra_note"]

# Made-up visit lines, with a quoted comma, a doubled quote, a line break
# inside a field, padding and a null token.
FIRST = [
    ["V1", "P-1", "S1", "ST-1", "Screening", "2025-01-01", "2025-01-02", "completed"],
    ["V2", "P-1", "S1", "ST-1", "Baseline", "2025-02-01", "note, with comma", "missed"],
    ["V3", "P-2", "S1", "ST-1", "Week 4 ", "2025-03-01", 'said "later"', " Overdue "],
    ["V4", "P-2", "S1", "ST-1", "Week 8", "2025-04-01", "two\nlines", "NA"],
]
LATER = [
    ["EDC_v2", "V1", "P-1", "S1", "ST-1", "Screening", "2025-01-01", "2025-01-04", "completed", "True", "x"],
    ["EDC_v2", "V2", "P-1", "S1", "ST-1", "Baseline", "2025-02-01", "2025-02-02", "completed", " true", "y"],
    ["EDC_v2", "V1", "P-1", "S1", "ST-1", "Screening", "2025-01-01", "2025-01-04", "completed", "True", "x"],
]


def _write(root, rel, header, rows):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, lineterminator="\n")
        w.writerow(header)
        w.writerows(rows)


def test_landing_stream(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    _write(landing, "visits/ingestion_date=2026-07-01/visits_000.csv", FIRST_HEADER, FIRST)
    start_visit_landing(spark, landing, table, ckpt).awaitTermination()
    assert landed_visits(spark, table).count() == len(FIRST)

    _write(landing, "visits/ingestion_date=2026-07-08/visits_incremental_000.csv", LATER_HEADER, LATER)
    _write(landing, "visits/manual fix+1.csv", FIRST_HEADER, FIRST[:1])
    start_visit_landing(spark, landing, table, ckpt).awaitTermination()
    start_visit_landing(spark, landing, table, ckpt).awaitTermination()

    rows = landed_visits(spark, table).collect()
    assert len(rows) == len(FIRST) + len(LATER) + 1
    keys = Counter((r["source_file"], r["source_line"]) for r in rows)
    assert max(keys.values()) == 1
    by_key = {(r["source_file"], r["source_line"]): r for r in rows}
    first = "visits/ingestion_date=2026-07-01/visits_000.csv"
    later = "visits/ingestion_date=2026-07-08/visits_incremental_000.csv"
    assert by_key[(first, 2)]["actual_date"] == "note, with comma"
    assert by_key[(first, 3)]["actual_date"] == 'said "later"'
    assert by_key[(first, 3)]["visit_name"] == "Week 4 "
    assert by_key[(first, 3)]["completion_status"] == " Overdue "
    assert by_key[(first, 4)]["actual_date"] == "two\nlines"
    assert by_key[(first, 4)]["completion_status"] is None
    assert by_key[(first, 1)]["source_system"] is None and by_key[(first, 1)]["ingestion_date"] == "2026-07-01"
    assert by_key[(later, 2)]["is_late_arriving"] == " true"
    assert by_key[(later, 3)]["visit_id"] == "V1" and by_key[(later, 3)]["source_system"] == "EDC_v2"
    assert by_key[("visits/manual fix+1.csv", 1)]["ingestion_date"] is None
    assert len({r["ingested_at_utc"] for r in rows}) >= 2


def test_replayed_batch_is_not_landed_twice(spark, scratch):
    from clinlake.streaming import land_files

    landing, table = f"{scratch}/landing", f"{scratch}/table"
    rel = "visits/ingestion_date=2026-07-01/visits_000.csv"
    _write(landing, rel, FIRST_HEADER, FIRST)
    path = os.path.join(landing, rel)
    assert land_files(spark, [path], landing, table, "000000000007")
    assert not land_files(spark, [path], landing, table, "000000000007")
    assert landed_visits(spark, table).count() == len(FIRST)


def test_old_files_and_percent_signs_are_landed(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    _write(landing, "visits/new.csv", FIRST_HEADER, FIRST)
    start_visit_landing(spark, landing, table, ckpt).awaitTermination()
    _write(landing, "visits/b%41.csv", FIRST_HEADER, FIRST[:2])
    month_ago = os.path.getmtime(f"{landing}/visits/new.csv") - 30 * 86400
    os.utime(f"{landing}/visits/b%41.csv", (month_ago, month_ago))
    start_visit_landing(spark, landing, table, ckpt).awaitTermination()
    files = Counter(r["source_file"] for r in landed_visits(spark, table).collect())
    assert files == {"visits/new.csv": len(FIRST), "visits/b%41.csv": 2}


def test_waiting_files_share_a_micro_batch(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    for number in range(3):
        header, rows = (LATER_HEADER, LATER) if number == 1 else (FIRST_HEADER, FIRST)
        _write(landing, f"visits/ingestion_date=2026-07-0{number + 1}/visits.csv", header, rows)
    start_visit_landing(spark, landing, table, ckpt).awaitTermination()
    assert len([name for name in os.listdir(table) if name.startswith("batch=")]) == 1
    lines = Counter(r["source_file"][-21:-11] for r in landed_visits(spark, table).collect())
    assert lines == {"2026-07-01": len(FIRST), "2026-07-02": len(LATER), "2026-07-03": len(FIRST)}
