"""File lineage: batch dates from landing paths and the run timestamp."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last folder component of a relative path that starts with
# ``ingestion_date=``; the greedy prefix makes it the one nearest the file,
# and the trailing slash keeps the file name itself out.
_BATCH_FOLDER = "^(?:.*/)?ingestion_date=([^/]*)/"


def batch_date_from_path(path: Column | str) -> Column:
    """Text after ``ingestion_date=`` of the nearest such folder; null if none.

    The value is returned as written, neither parsed nor validated, and the
    match is case sensitive. This runs once for every landed line, so a path that
    names one such folder is cut there; patterns are left to rare paths.
    """
    p = F.col(path) if isinstance(path, str) else path
    name = "ingestion_date="
    before, after = F.substring_index(p, name, 1), F.substring_index(p, name, -1)
    once = F.octet_length(before) + F.octet_length(after) + len(name) == F.octet_length(p)
    one_line = reduce(lambda ok, sign: ok & ~F.contains(before, F.lit(sign)), "\n\r\u0085\u2028\u2029", F.lit(True))
    plain = once & F.contains(after, F.lit("/")) & ((before == "") | F.endswith(before, F.lit("/"))) & one_line
    by_pattern = F.when(p.rlike(_BATCH_FOLDER), F.regexp_extract(p, _BATCH_FOLDER, 1))
    return F.when(plain, F.substring_index(after, "/", 1)).when(F.contains(p, F.lit(name)), by_pattern)


def run_timestamp(now: _dt.datetime | None = None) -> str:
    """ISO-8601 UTC timestamp text shared by every row landed in one run."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.astimezone(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def run_id(now: _dt.datetime | None = None) -> str:
    """Sortable identifier of a run, used to name its output snapshots."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    import uuid

    return now.astimezone(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
