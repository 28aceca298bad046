"""The mart store: immutable data folders, and one small file per version that says which of them count.

Layout under the store's root folder (any Hadoop-compatible URI):

* ``<root>/<table>/<run_id>/`` – rows that one run added to a mart table;
* ``<root>/load_log/<run_id>/`` – per staged batch: outcome and row dispositions;
* ``<root>/unresolved_<table>/<run_id>/`` – staged rows that match no parent yet;
* ``<root>/score_corrections/<run_id>/`` – corrected scores with those they
  replaced; readers of the results see the latest one;
* ``<root>/score_conflicts/<run_id>/`` – pairs whose correction was ambiguous;
* ``<root>/versions/<number>.json`` – the folders of every table at that
  version, its largest ids and what the version added;
* ``<root>/leases/`` – who writes, and who has finished;
* ``<root>/published/<name>/<run_id>/`` – report snapshots.

A run writes its folders first and then the next version file. So all it did
appears at once or, if it stopped before, not at all: nothing has to be
repaired, and a reader never sees part of an insert. Earlier versions stay
readable (:meth:`MartStore.at`).

Only one run writes at a time (:meth:`MartStore.writing`). Should a run outlive
its lease, its next version number is taken and it stops with an error. This
rests on creating a file only where none exists, which HDFS, other
file systems with such a rename, and local disks can do.

A store can sit on a *base*: a folder holding an existing mart as
``<base>/<table>.parquet`` (for example a nightly export). The base is read,
never written; each table is the base rows plus the rows the store added,
so starting from an existing mart costs no copy.

When a database name is given the tables and reports are also views in the
session catalog, so they can be queried with SQL. A view is replaced in one
step: a reader always finds it.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorebook.sources.files import SharedFiles
from scorebook.sources.specs import MART_ORDER, MART_SPECS
from scorebook.sources.tables import Mart

LEDGER_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("staged_rows", T.LongType()),
    T.StructField("unresolved_rows", T.LongType()),
    T.StructField("known_rows", T.LongType()),
    T.StructField("new_rows", T.LongType()),
    T.StructField("inserted_rows", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("retried_rows", T.LongType()),
    T.StructField("seen_until", T.TimestampType()),
])

CORRECTION_SCHEMA = (
    "result_id long, assessment_id long, learner_id long, old_score decimal(5,2), new_score decimal(5,2), "
    "old_passed boolean, new_passed boolean, batch_id long, run_id string")

#: After so long without a new version a writer counts as gone.
LEASE_SECONDS = 12 * 3600

#: Folders below this size are merged; a merged folder has files of about this size.
FILE_BYTES = 256 << 20


class MartBusy(RuntimeError):
    """Another run writes to the store; the run that gets this error changed nothing since its last version."""


def new_run_id() -> str:
    """Sortable, unique id of one job run."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


@dataclass
class Version:
    """What the store holds at one version: each table's folders, largest ids given, and progress marks.

    ``added`` lists the folders that this version brought with new rows.
    """

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    top_ids: dict[str, int] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    added: dict[str, list[str]] = field(default_factory=dict)


class MartStore:
    """Parquet-backed mart with its load ledger, rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None,
                 base: str | None = None, number: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.base = base.rstrip("/") if base else None
        self.files = SharedFiles(spark)
        self._number = number
        self._lease: int | None = None
        self._written = 0
        self._made: dict[str, float] = {}

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # Versions

    def latest(self) -> int:
        """Number of the newest version, 0 for a store never written."""
        names = self.files.names(self.path("versions"))
        return int(names[-1].removesuffix(".json")) if names else 0

    def version(self, number: int | None = None) -> Version:
        number = (self._number if self._number is not None else self.latest()) if number is None else number
        return Version(**json.loads(self.files.read(self._version_path(number)))) if number else Version()

    def _version_path(self, number: int) -> str:
        return self.path("versions", f"{number:012d}.json")

    def at(self, number: int) -> MartStore:
        """The store as it was at a version, to read from."""
        return MartStore(self.spark, self.root, base=self.base, number=number)

    @contextmanager
    def writing(self, wait_seconds: float = 3600) -> Iterator[None]:
        """Be the only writer of the store; a run that already is just goes on.

        Waits for another writer to finish, and stops with :class:`MartBusy`
        after ``wait_seconds``.
        """
        if self._lease is not None:
            yield
            return
        until, leases = time.monotonic() + wait_seconds, self.path("leases")
        while True:
            names = self.files.names(leases)
            last = max((int(n.split(".")[0]) for n in names), default=0)
            held = last and f"{last:012d}.done" not in names
            if not (held and min(self._quiet(last), self.files.age(f"{leases}/{last:012d}.taken")) < LEASE_SECONDS):
                if self.files.claim(f"{leases}/{last + 1:012d}.taken", new_run_id()):
                    break
            elif time.monotonic() > until:
                raise MartBusy(f"another run has been writing to {self.root} for {self.files.age(f'{leases}/{last:012d}.taken'):.0f} s")
            time.sleep(0.5)
        self._lease, self._written = last + 1, self.latest()
        try:
            yield
        finally:
            self.files.claim(f"{leases}/{self._lease:012d}.done", "")
            self._lease = None

    def _quiet(self, lease: int) -> float:
        """Seconds since the newest version was written."""
        latest = self.latest()
        return self.files.age(self._version_path(latest)) if latest else float("inf")

    def write(self, name: str, rows: DataFrame, run_id: str) -> str:
        """Write rows for table ``name`` to a new folder, which counts once a version names it."""
        folder = self.path(name, run_id)
        rows.write.mode("errorifexists").parquet(folder)
        self._made[folder] = time.monotonic()
        return folder

    def commit(self, add: dict[str, str] | None = None, replace: dict[str, list[str]] | None = None,
               top_ids: dict[str, int] | None = None, marks: dict[str, int] | None = None) -> int:
        """Make the next version: add folders to tables and replace others' in one step."""
        if self._lease is None:
            raise RuntimeError("only the writer of the store can commit")
        now = self.version(self._written)
        folders = now.folders | (replace or {})
        for name, folder in (add or {}).items():
            folders[name] = [*folders.get(name, []), folder]
        new = Version(now.number + 1, folders, now.top_ids | (top_ids or {}), now.marks | (marks or {}),
                      {name: [folder] for name, folder in (add or {}).items()})
        if not self.files.claim(self._version_path(new.number), json.dumps(vars(new))):
            raise MartBusy(f"another run wrote version {new.number} of {self.root}; this run's changes were left out")
        self._written = new.number
        if self.database:
            for name in {"assessment_results" if n == "score_corrections" else n for n in [*(add or {}), *(replace or {})]}:
                if name in MART_SPECS:
                    self.register(name, self._definition(name))
        return new.number

    def append(self, name: str, rows: DataFrame) -> None:
        """Insert rows that have their ids into a mart table in one step; columns are taken by name."""
        spec = MART_SPECS[name]
        with self.writing():
            folder = self.write(name, rows.select(*spec.columns), new_run_id())
            top = self.read_folders([folder], spec.schema).agg(F.max(spec.id_column)).first()[0]
            if top is not None:
                self.commit({name: folder}, top_ids={name: max(int(top), self.id_high_water(name))})

    # Tables

    def provision(self) -> None:
        """Create the store where absent, and make its tables readable by name; existing rows are kept."""
        if not self.latest():
            self.files.claim(self._version_path(1), json.dumps(vars(Version(1))))
        if self.database:
            self._create_database()
            for name in MART_ORDER:
                self.register(name, self._definition(name))

    def _create_database(self) -> None:
        """The catalog database, located inside the store rather than in the default warehouse."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.path('catalog')}'")

    def register(self, name: str, query: str) -> None:
        """Make ``query`` readable as ``<database>.<name>`` (metadata only)."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {query}")

    def _definition(self, name: str) -> str:
        """SQL of a mart table: base and own rows, results with their latest correction."""
        version, fields = self.version(), MART_SPECS[name].schema.fields
        columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields)
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in fields)
        rows = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{path}`" for path in self.table_paths(name, version))
        rows = rows or f"SELECT {nothing} WHERE false"
        corrections = version.folders.get("score_corrections") if name == "assessment_results" else None
        if not corrections:
            return rows
        corrected = " UNION ALL ".join(f"SELECT * FROM parquet.`{path}`" for path in corrections)
        return f"""
            SELECT r.result_id, r.assessment_id, r.learner_id,
                   IF(c.latest IS NULL, r.score, c.latest.new_score) AS score,
                   IF(c.latest IS NULL, r.passed, c.latest.new_passed) AS passed
            FROM ({rows}) r
            LEFT JOIN (SELECT result_id, max_by(struct(new_score, new_passed), run_id) AS latest
                       FROM ({corrected}) GROUP BY result_id) c
            ON r.result_id = c.result_id"""

    def table_paths(self, name: str, version: Version | None = None) -> list[str]:
        """The base table (if any) and the folders of the store's own rows."""
        own = (version or self.version()).folders.get(name, [])
        return [f"{self.base}/{name}.parquet", *own] if self.base else own

    def table(self, name: str) -> DataFrame:
        """A mart table as it stands at the call: a later change does not show in it."""
        version = self.version()
        if name == "assessment_results" and version.folders.get("score_corrections"):
            return self.spark.sql(self._definition(name))
        return self.read_folders(self.table_paths(name, version), MART_SPECS[name].schema)

    def mart(self) -> Mart:
        """The four mart tables, all of one version."""
        store = self.at(self.latest()) if self._number is None else self
        return Mart(**{name: store.table(name) for name in MART_ORDER})

    def own_rows(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows that runs of this store wrote for ``name``, without the base."""
        return self.read_folders(self.version().folders.get(name, []), schema)

    def read_folders(self, paths: list[str], schema: T.StructType | str) -> DataFrame:
        """The rows of all given folders; no folder, no rows."""
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def row_counts(self) -> dict[str, int]:
        return {name: self.table(name).count() for name in MART_ORDER}

    def id_high_water(self, name: str) -> int:
        """Largest id ever given in table ``name``, kept with each version; only a base is ever scanned for it, once."""
        top = self.version().top_ids.get(name)
        if top is None and self.base:
            spec = MART_SPECS[name]
            top = self.read_folders([f"{self.base}/{name}.parquet"], spec.schema).agg(F.max(spec.id_column)).first()[0]
        return int(top or 0)

    def results_as_stored(self) -> DataFrame:
        """Results with their current score and flag, and in ``first_score`` and ``first_passed`` those first stored."""
        stored = self.read_folders(self.table_paths("assessment_results"), MART_SPECS["assessment_results"].schema)
        stored = stored.withColumnsRenamed({"score": "first_score", "passed": "first_passed"})
        latest = (self.own_rows("score_corrections", CORRECTION_SCHEMA).groupBy("result_id")
                  .agg(F.max_by(F.struct("new_score", "new_passed"), "run_id").alias("_latest")))
        current = F.coalesce("_latest", F.struct(F.col("first_score").alias("new_score"), F.col("first_passed").alias("new_passed")))
        return (stored.join(latest, "result_id", "left")
                .withColumns({"score": current["new_score"], "passed": current["new_passed"]}).drop("_latest"))

    def correct_scores(self, decided: DataFrame, run_id: str) -> DataFrame:
        """Record corrections of stored results, and ambiguous deliveries apart; returns the run's corrections.

        ``decided`` has both, with ``conflict`` telling the ambiguous ones; it is worked out once.
        """
        names = [column.split()[0] for column in CORRECTION_SCHEMA.split(", ")]
        ambiguous = ["result_id", "assessment_id", "learner_id", "batch_id", "lowest", "highest"]
        with self.writing():
            rows = self.spark.read.parquet(self.write("judged_corrections", decided.withColumn("run_id", F.lit(run_id)), run_id))
            changed = ~F.struct("old_score", "old_passed").eqNullSafe(F.struct("new_score", "new_passed"))
            conflicts = rows.where("conflict").select(*ambiguous)
            if known := self.version().folders.get("score_conflicts"):
                conflicts = conflicts.subtract(self.spark.read.parquet(*known).select(*ambiguous))
            parts = {"score_corrections": rows.where(changed).select(*names), "score_conflicts": conflicts.withColumn("run_id", F.lit(run_id))}
            add = {name: self.write(name, part, run_id) for name, part in parts.items() if not part.isEmpty()}
            if add:
                self.commit(add)
        return self.read_folders([add[n] for n in ("score_corrections",) if n in add], CORRECTION_SCHEMA).drop("run_id")

    # Loads

    def ledger(self) -> DataFrame:
        return self.own_rows("load_log", LEDGER_SCHEMA)

    def unresolved(self, table: str, schema: T.StructType) -> DataFrame:
        """Staged rows of accepted batches that match no parent yet, as the table's last load left them."""
        return self.own_rows(f"unresolved_{table}", schema)

    def due_rows(self, table: str, staged: DataFrame) -> DataFrame:
        """Staged rows that a load has still to judge, ``_retried`` telling those that matched no parent before.

        They are all rows of batches not loaded yet, and of accepted batches
        the rows that arrived after the last load saw them and those still
        unresolved. Whether a batch is accepted was decided by its first load:
        late rows that were rejected don't close it. A rejected batch stays
        out whole.
        """
        seen = (self.ledger().where(F.col("table_name") == table).groupBy("batch_id")
                .agg(F.min_by("accepted", "run_id").alias("_accepted"), F.max("seen_until").alias("_until")))
        new = F.col("_accepted").isNull() | (F.col("_accepted") & (F.col("received_at") > F.col("_until")))
        # The ledger has a row per delivery: small beside the staged rows, which stay where they are read.
        fresh = staged.join(F.broadcast(seen), "batch_id", "left").where(new).select(*staged.columns, F.lit(False).alias("_retried"))
        return fresh.unionByName(self.unresolved(table, staged.schema).withColumn("_retried", F.lit(True)))

    # Upkeep

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Merge small folders of each table into one of few files; rows and ids stay as they are.

        A folder that is large already is left alone, so the work follows what
        came since the last time and not the size of the mart. Readers keep
        the version they began with.
        """
        with self.writing():
            for name, folders in self.version().folders.items():
                sizes = {folder: self.files.data_files(folder) for folder in folders}
                small = [f for f, files in sizes.items() if sum(files) < file_bytes or sum(files) < len(files) * file_bytes / 4]
                few = -(-sum(sum(sizes[f]) for f in small) // file_bytes) or 1
                if sum(len(sizes[f]) for f in small) > few:
                    # Appended rows have no batch_id, loaded ones do.
                    rows = self.spark.read.option("mergeSchema", "true").parquet(*small)
                    merged = self.write(name, rows.coalesce(few) if few == 1 else rows.repartition(few), new_run_id())
                    self.commit(replace={name: [*(f for f in folders if f not in small), merged]})

    def remove_superseded(self, grace_seconds: float = 24 * 3600) -> list[str]:
        """Remove folders that this store object wrote and that its newest version no longer names.

        Whoever still reads an earlier version has ``grace_seconds`` from the
        writing of a folder. Folders of earlier runs are never removed; see
        :meth:`superseded`.
        """
        used = {folder for folders in self.version().folders.values() for folder in folders}
        old = [f for f, at in self._made.items() if f not in used and time.monotonic() - at >= grace_seconds]
        for folder in old:
            self.files.remove(folder)
            del self._made[folder]
        return old

    def superseded(self) -> list[str]:
        """Folders of tables that the newest version does not name, for the storage's own clean-up rules."""
        version = self.version()
        used = {folder for folders in version.folders.values() for folder in folders}
        found = {self.path(name, run) for name in version.folders for run in self.files.names(self.path(name))}
        return sorted(found - used)

    # Published snapshots

    def publish(self, name: str, df: DataFrame, run_id: str) -> DataFrame:
        """Write a snapshot under a new run folder and point the catalog view at it.

        Readers see the previous snapshot until the catalog switches, then the
        new one; earlier snapshots stay in place for readers still using them.
        """
        location = self.path("published", name, run_id)
        df.write.mode("errorifexists").parquet(location)
        if self.database:
            self._create_database()
            self.register(name, f"SELECT * FROM parquet.`{location}`")
            return self.spark.table(f"{self.database}.{name}")
        return self.spark.read.parquet(location)
