"""Sources and sinks: landed tables, raw CSV folders, snapshots and exports."""
from clinlake.sources.lineage import batch_date_from_path, run_timestamp
from clinlake.sources.sinks import Lake, default_lake, export_csv, publish, read_csv_export, scratch_root
from clinlake.sources.tables import read_raw_table

__all__ = [
    "Lake",
    "batch_date_from_path",
    "default_lake",
    "export_csv",
    "publish",
    "read_csv_export",
    "read_raw_table",
    "run_timestamp",
    "scratch_root",
]
