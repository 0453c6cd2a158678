"""Incremental refresh: keep every layer current while batches arrive in any order.

A record's place in Silver can depend on records that arrive later: a visit is
rejected until its subject comes, and withdrawn when a second line makes that
subject a duplicate. So every landed line is stored with the rules it fails now,
and Silver and the quarantine are both read from these lines.

The lines of a dataset lie in buckets by a hash of their id. A merge opens only
the buckets that hold ids of the batch, or lines whose subject or site has
entered or left Silver with it, checks all their lines again, and stores the
buckets anew. All lines of an id share a bucket, so the other buckets stay right.

Lines are moved as rarely as possible. Only new lines are looked up among all
subjects and sites: a stored line's failed rules tell whether its subject was
valid, and the few ids that have changed since tell whether it still is.

The state lives in one folder:

* ``log/``: which folder holds each bucket since which merge. A merge appends
  its rows last, in one file, so a merge that crashed was never there.
* ``merges/seq=<n>-<id>/<dataset>/_bucket=<b>/``: the lines of a bucket.
* ``merges/seq=<n>-<id>/changed/`` and ``touched/``: ids that entered or left Silver with
  the merge, and ids of stored lines that this concerns.
* ``merges/seq=<n>-<id>/files/``: the files that the merge took in. Lines of files
  merged before are skipped, so running a batch again changes nothing.

Buckets that were stored anew are left in place for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.functions.cleaning import late_flag
from clinlake.operators.keys import with_key_count, with_key_match
from clinlake.operators.rules import FAILED, flag
from clinlake.plans import silver as SV
from clinlake.plans.pipeline import Run, gold_frames, write_table
from clinlake.schemas import BY_NAME, DATASETS, VALIDATED, bronze_columns, bronze_schema
from clinlake.sources.sinks import path_exists, write_parquet

# Sites come before the subjects that are checked against them, and so on.
MERGE_ORDER = ("studies", "sites", "subjects", "visits", "lab_results", "protocol_deviations")
# The datasets whose ids each dataset is checked against, and the column that names them.
PARENTS = {
    "subjects": {"sites": "site_id"},
    "visits": {"subjects": "subject_id", "sites": "site_id"},
    "lab_results": {"subjects": "subject_id"},
    "protocol_deviations": {"sites": "site_id"},
}
# For each of these: the column that tells whether the id is valid, and the rule that a line fails if it isn't.
KNOWN = {"sites": ("_site_known", SV.UNKNOWN_SITE_ID), "subjects": ("_subject_known", SV.UNKNOWN_SUBJECT_ID)}
# The datasets that each report is computed from; the audit counts all of them.
REPORT_INPUTS = {
    "gold_trial_enrolment": {"studies", "subjects"},
    "gold_visit_compliance": {"visits"},
    "gold_site_operational_risk": {"sites", "subjects", "visits", "protocol_deviations"},
    "gold_data_quality_audit": set(MERGE_ORDER),
}

ACCEPTED, BEFORE, BUCKET = "_accepted", "_accepted_before", "_bucket"

LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("dataset", T.StringType(), False),
    T.StructField("bucket", T.IntegerType(), False),
    T.StructField("buckets", T.IntegerType(), False),
    T.StructField("merge_dir", T.StringType(), False),
])
FILES_SCHEMA = "dataset string, source_file string"


@dataclass(frozen=True)
class Change:
    """What a merge did to one dataset, in lines."""

    landed: int = 0
    accepted: int = 0
    released: int = 0
    removed: int = 0


def line_schema(dataset: str) -> T.StructType:
    """A stored line: Bronze columns, the rules it fails, and whether Silver has it now and had it before."""
    return T.StructType(bronze_schema(BY_NAME[dataset]).fields + [
        T.StructField(FAILED, T.ArrayType(T.StringType())),
        T.StructField(ACCEPTED, T.BooleanType()),
        T.StructField(BEFORE, T.BooleanType()),
    ])


def check_lines(dataset: str, lines: DataFrame, early_window_days: int) -> DataFrame:
    """Add the rules that every line fails and whether it is in Silver.

    ``lines`` are Bronze lines with ``BEFORE``, ``BUCKET`` and the columns of
    ``KNOWN``, and all lines of an id. Of copies of one line, the one that was
    in Silver stays there.
    """
    had = F.col(BEFORE).desc_nulls_last()
    if dataset in ("studies", "sites"):
        first = Window.partitionBy(BUCKET, BY_NAME[dataset].key).orderBy(*SV.source_order(), had)
        checked = lines.repartition(BUCKET).withColumn(FAILED, F.array().cast("array<string>"))
        return checked.withColumn(ACCEPTED, F.row_number().over(first) == 1)
    rules = {
        "subjects": SV.subject_rules, "visits": lambda: SV.visit_rules(early_window_days),
        "lab_results": SV.lab_rules, "protocol_deviations": SV.deviation_rules,
    }
    if dataset == "subjects":
        lines = with_key_count(lines, "subject_id", "copies")
    # Rules look at cleaned values, but the lines go on as they landed.
    kept = lines.withColumn("_line", F.struct(*lines.columns))
    checked = flag(SV.clean(kept, dataset), rules[dataset]()).select("_line.*", FAILED)
    if dataset == "visits":
        checked = SV.visit_versions(checked, had, late=late_flag("is_late_arriving"), spread_by=BUCKET)
        return checked.withColumn(FAILED, SV.visit_failures()).withColumn(ACCEPTED, F.col("is_winner"))
    return checked.withColumn(ACCEPTED, F.size(FAILED) == 0)


class LayerStore:
    """The landed lines and what Silver and the quarantine make of them, under ``folder``.

    ``buckets`` is set when the store is first written. Choose it so that a
    bucket of the largest dataset is a file of ordinary size. A store has one
    writer at a time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = 64, early_window_days: int = SV.DEFAULT_EARLY_WINDOW_DAYS
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.early_window_days = early_window_days
        self._log = f"{self.folder}/log"
        self._seq, self.buckets = 0, buckets
        self._merges: list[str] = []
        self._paths: dict[str, dict[int, str]] = {name: {} for name in MERGE_ORDER}
        if path_exists(spark, self._log):
            # One small row per bucket that a merge stored, never a data row.
            self._apply([tuple(r) for r in spark.read.schema(LOG_SCHEMA).parquet(self._log).orderBy("seq").collect()])

    def _apply(self, rows: Iterable[tuple]) -> None:
        for seq, dataset, bucket, buckets, merge_dir in rows:
            self._seq, self.buckets = seq + 1, buckets
            self._paths[dataset][bucket] = f"{merge_dir}/{dataset}/{BUCKET}={bucket}"
            if merge_dir not in self._merges:
                self._merges.append(merge_dir)

    def _bucket(self, dataset: str) -> Column:
        return F.pmod(F.xxhash64(BY_NAME[dataset].key), F.lit(self.buckets)).cast("int")

    def _read(self, dataset: str, paths: Iterable[str]) -> DataFrame:
        paths = list(paths)
        if not paths:
            return self.spark.createDataFrame([], line_schema(dataset))
        return self.spark.read.schema(line_schema(dataset)).parquet(*paths)

    def lines(self, dataset: str) -> DataFrame:
        """Every landed line of a dataset with the rules it fails now."""
        return self._read(dataset, self._paths[dataset].values())

    def bronze(self, dataset: str) -> DataFrame:
        return self.lines(dataset).select(*bronze_columns(BY_NAME[dataset]))

    def silver(self, dataset: str) -> DataFrame:
        """The dataset's Silver table."""
        return SV.clean(self.lines(dataset).where(ACCEPTED), dataset).select(*bronze_columns(BY_NAME[dataset]))

    def quarantine(self) -> DataFrame:
        """Every rejected or superseded line, once per failed rule."""
        return reduce(DataFrame.unionByName, [
            SV.rule_failures(SV.clean(self.lines(name).drop(ACCEPTED, BEFORE), name), name) for name in VALIDATED
        ])

    def _valid_ids(self, dataset: str) -> DataFrame:
        key = BY_NAME[dataset].key
        return self.lines(dataset).where(F.col(ACCEPTED) & F.col(key).isNotNull()).select(key)

    def _keep(self, df: DataFrame, path: str) -> DataFrame:
        """Store ids for the steps that look them up, so that their number is known when these are planned."""
        write_parquet(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _changed_ids(self, dataset: str, paths: Iterable[str], path: str) -> DataFrame | None:
        """Ids that entered or left Silver with the merge that stored ``paths``; None if there are none."""
        key = BY_NAME[dataset].key
        was, now = F.max(F.coalesce(F.col(BEFORE), F.lit(False))), F.max(ACCEPTED)
        ids = self._read(dataset, paths).where(F.col(key).isNotNull()).groupBy(key).agg(was.alias("was"), now.alias("now"))
        ids = self._keep(ids.where("was <> now").select(key), path)
        return None if ids.isEmpty() else ids

    def _touched(self, dataset: str, changed: Mapping[str, DataFrame], path: str) -> DataFrame | None:
        """The ids of stored lines whose subject or site has changed, with their buckets."""
        found = []
        for parent, column in PARENTS.get(dataset, {}).items():
            if parent in changed and self._paths[dataset]:
                ids = changed[parent].withColumnRenamed(BY_NAME[parent].key, column)
                found.append(self.lines(dataset).join(ids, column, "left_semi").select(BY_NAME[dataset].key))
        if not found:
            return None
        return self._keep(reduce(DataFrame.union, found).distinct().withColumn(BUCKET, self._bucket(dataset)), path)

    def _new_lines(self, dataset: str, new: DataFrame) -> DataFrame:
        """New lines, each with whether its subject and site are valid."""
        for parent, column in PARENTS.get(dataset, {}).items():
            new = with_key_match(new, column, self._valid_ids(parent), BY_NAME[parent].key, KNOWN[parent][0])
        return new.withColumn(BEFORE, F.lit(None).cast("boolean"))

    def _stored_lines(self, dataset: str, stored: DataFrame, changed: Mapping[str, DataFrame]) -> DataFrame:
        """Stored lines, each with whether its subject and site are valid now."""
        for parent, column in PARENTS.get(dataset, {}).items():
            known, rule = KNOWN[parent]
            was_known = F.col(column).isNotNull() & ~F.array_contains(FAILED, rule)
            if parent in changed:
                stored = with_key_match(stored, column, changed[parent], BY_NAME[parent].key, "_changed")
                stored = stored.withColumn(known, was_known != F.col("_changed")).drop("_changed")
            else:
                stored = stored.withColumn(known, was_known)
        return stored.withColumn(BEFORE, F.col(ACCEPTED)).drop(FAILED, ACCEPTED)

    def _checked(
        self, dataset: str, stored: DataFrame, new: DataFrame | None, changed: Mapping[str, DataFrame], touched: DataFrame | None
    ) -> DataFrame:
        """The lines of the opened buckets, checked again, and gathered by bucket if there are new ones."""
        check = lambda lines: check_lines(dataset, lines.withColumn(BUCKET, self._bucket(dataset)), self.early_window_days)
        columns = [*line_schema(dataset).names, BUCKET]
        if new is not None:
            lines = self._stored_lines(dataset, stored, changed).unionByName(self._new_lines(dataset, new))
            checked = check(lines).select(*columns)
            # Rebalancing gathers each bucket in few files, and splits one that is far larger than the others.
            return checked if dataset in ("studies", "sites", "visits") else checked.hint("rebalance", BUCKET)
        # Without new lines, only the ids with a changed subject or site can change; all others stay where they are.
        key = BY_NAME[dataset].key
        marked = with_key_match(stored, key, touched.where(F.col(key).isNotNull()), key, "_touched")
        again = F.col("_touched") | F.col(key).isNull()
        same = marked.where(~again).withColumn(BEFORE, F.col(ACCEPTED)).withColumn(BUCKET, self._bucket(dataset))
        return check(self._stored_lines(dataset, marked.where(again), changed)).select(*columns).unionByName(same.select(*columns))

    def merge(self, batch: Mapping[str, DataFrame]) -> dict[str, Change]:
        """Take in a batch of Bronze lines, by dataset; datasets without lines may be left out.

        Returns what changed per dataset. Afterwards Silver and the quarantine
        equal a rebuild over all lines merged so far.
        """
        merge_dir = f"{self.folder}/merges/seq={self._seq:06d}-{uuid.uuid4().hex[:8]}"
        known = None
        if self._merges:
            known = self.spark.read.schema(FILES_SCHEMA).parquet(*[f"{m}/files" for m in self._merges])
        changes, changed, log, before = {}, {}, [], {name: dict(paths) for name, paths in self._paths.items()}
        fresh = {
            name: df if known is None else df.join(known.where(F.col("dataset") == name), "source_file", "left_anti").select(*df.columns)
            for name, df in batch.items()
        }
        try:
            for name in MERGE_ORDER:
                new, touched = fresh.get(name), self._touched(name, changed, f"{merge_dir}/touched/{name}")
                opened = [] if touched is None else [touched.select(BUCKET)]
                if new is not None:
                    opened.append(new.select(self._bucket(name).alias(BUCKET)))
                if not opened:
                    continue
                buckets = sorted(r[0] for r in reduce(DataFrame.union, opened).distinct().collect())
                if not buckets:
                    continue
                stored = self._read(name, [self._paths[name][b] for b in buckets if b in self._paths[name]])
                changes[name] = self._store(name, self._checked(name, stored, new, changed, touched), f"{merge_dir}/{name}")
                paths = {b: f"{merge_dir}/{name}/{BUCKET}={b}" for b in buckets}
                self._paths[name].update(paths)
                log += [(self._seq, name, b, self.buckets, merge_dir) for b in buckets]
                if name in KNOWN:
                    ids = self._changed_ids(name, paths.values(), f"{merge_dir}/changed/{name}")
                    if ids is not None:
                        changed[name] = ids
            if log:
                files = [df.select(F.lit(name).alias("dataset"), "source_file").distinct() for name, df in fresh.items()]
                write_parquet(reduce(DataFrame.union, files).coalesce(1), f"{merge_dir}/files")
                self.spark.createDataFrame(log, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log)
        except BaseException:
            self._paths = before
            raise
        self._apply(log)
        return changes

    def _store(self, dataset: str, checked: DataFrame, path: str) -> Change:
        """Write checked lines by bucket, counting on the way what changed."""
        seen, new, now = Observation(), F.col(BEFORE).isNull(), F.col(ACCEPTED)
        counted = checked.observe(seen, *[F.count(F.when(c, 1)).alias(name) for name, c in {
            "landed": new, "accepted": new & now, "released": ~F.col(BEFORE) & now, "removed": F.col(BEFORE) & ~now,
        }.items()])
        write_parquet(counted, path, [BUCKET])
        return Change(**seen.get)


def audit(store: LayerStore) -> DataFrame:
    """The data quality audit, from one pass over each dataset's lines."""
    return reduce(DataFrame.unionByName, [
        store.lines(name).agg(
            F.count(F.lit(1)).alias("bronze_records"), F.count_if(ACCEPTED).alias("silver_records"),
            F.coalesce(F.sum(F.size(FAILED)), F.lit(0)).cast("bigint").alias("quarantine_rule_violations"),
        ).select(F.lit(name).alias("dataset"), "*")
        for name in MERGE_ORDER
    ])


def update_reports(store: LayerStore, run: Run, changed: Iterable[str]) -> None:
    """Write and publish the Gold reports that depend on the ``changed`` datasets."""
    bronze = {d.name: store.bronze(d.name) for d in DATASETS}
    silver = {d.name: store.silver(d.name) for d in DATASETS}
    frames = gold_frames(store.spark, bronze, silver, store.quarantine)
    names = [name for name, inputs in REPORT_INPUTS.items() if inputs & set(changed)]
    for name in names:
        write_table(run, audit(store) if name == "gold_data_quality_audit" else frames[name], "gold", name)
    run.record(names)


def publish_layers(store: LayerStore) -> None:
    """Give the store's current Silver and quarantine tables their names in the session."""
    for ds in DATASETS:
        store.silver(ds.name).createOrReplaceTempView(f"silver_{ds.name}")
    store.quarantine().createOrReplaceTempView("quarantine_records")
