"""Raw CSV landing folders: header drift, line numbers, lineage and exports."""

from __future__ import annotations

import csv
import os

import pytest

from clinlake.operators.batches import correction_batch, write_correction_batch
from clinlake.plans.bronze import bronze
from clinlake.sources.sinks import export_csv, read_csv_export


def _write(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, lineterminator="\n")
        w.writerow(header)
        w.writerows(rows)


def test_csv_export_keeps_empty_text_and_null_apart(spark, scratch):
    rows = [(1, "", None), (2, None, 1.5), (3, " padded ", 2.0), (4, 'a "b",\nc', None)]
    df = spark.createDataFrame(rows, "id int, text string, number double")
    export_csv(df, f"{scratch}/export")
    assert sorted(tuple(r) for r in read_csv_export(spark, f"{scratch}/export", df.schema).collect()) == rows


# Made-up study lines with line breaks, quotes and separators inside values.
TRICKY = [
    ["ST-1", "plain", "a", "b", "1", "x"], ["ST-2", "two\nlines", "a,b", 'say "hi"', "", "y"],
    ["ST-3", "\n\n", "\r\n", '"', '","', "z"], ["ST-4", "a\n" * 40, "", "", "", ""], ["ST-5", "ünï\ncode", "x", "x", "x", "x"],
]
STUDY = ["study_id", "study_name", "therapeutic_area", "phase", "planned_enrolment", "start_date"]
