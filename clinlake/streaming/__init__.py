"""Streaming jobs: continuous Bronze landing of arriving batch files."""

from clinlake.streaming.landing import land_files, landed_visits, start_visit_landing

__all__ = ["land_files", "landed_visits", "start_visit_landing"]
