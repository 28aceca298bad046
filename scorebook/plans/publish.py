"""Publishing: report tables, the partitioned results export and the nightly run.

Outputs are never overwritten in place. Each run writes a new folder and only
then makes it current (a catalog view switched to the new location, or the
export's next version file), so readers see the previous complete version or
the new complete version, never a half-written one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.plans import reports
from scorebook.plans.loads import load_results, open_scratch_store, refresh_mart
from scorebook.session import scratch_root
from scorebook.sources.files import SharedFiles
from scorebook.sources.specs import MART_SPECS
from scorebook.sources.store import MartStore, new_run_id
from scorebook.sources.tables import Mart, Staged, read_mart, read_staged, read_table

REPORTS = {
    "results_overview": reports.results_overview,
    "module_kpis": reports.module_kpis,
    "learner_performance": reports.learner_performance,
    "module_target_status": reports.module_target_status,
}

def publish_report_tables(store: MartStore, mart: Mart, run_id: str | None = None) -> DataFrame:
    """Save the four reports as tables replacing their previous versions; rows read back per table."""
    run_id = run_id or new_run_id()
    counts = []
    for name, report in REPORTS.items():
        saved = store.publish(name, report(mart), run_id)
        counts.append((name, saved.count()))
    return store.spark.createDataFrame(counts, "table_name string, row_count bigint")


def _overview_by_month(mart: Mart) -> DataFrame:
    """The results overview with its month; a large month is spread over several files, a small one is not."""
    rows = reports.overview_rows(mart).withColumn("assessment_month", F.date_format("assessment_date", "yyyy-MM"))
    return rows.hint("rebalance", "assessment_month")


def export_results_overview(mart: Mart, folder: str, run_id: str | None = None) -> DataFrame:
    """Write the results overview partitioned by assessment month (YYYY-MM) and return it read back.

    The export goes to ``<folder>/run-<run_id>`` and replaces the one before
    in one step; :func:`read_export` reads the current one.
    """
    spark, run_id = mart.assessment_results.sparkSession, run_id or new_run_id()
    location = f"{folder.rstrip('/')}/run-{run_id}"
    _overview_by_month(mart).write.mode("errorifexists").partitionBy("assessment_month").parquet(location)
    _switch(spark, folder, run_id, _months(spark, location), whole=True)
    return read_export(spark, folder)


def _months(spark: SparkSession, location: str) -> dict[str, str]:
    """The folder of each month under a run's folder."""
    return {name.removeprefix("assessment_month="): f"{location}/{name}" for name in SharedFiles(spark).names(location)}


def _versions(spark: SparkSession, folder: str) -> MartStore:
    """Which folders are current, kept beside them where readers of data files don't look."""
    return MartStore(spark, f"{folder.rstrip('/')}/_current")


#: Run folders that this process wrote, by export: only those are ever removed.
_WRITTEN: dict[str, set[str]] = {}


def _switch(spark: SparkSession, folder: str, run_id: str, parts: dict[str, str], whole: bool) -> None:
    """Make ``parts`` current; with ``whole`` nothing else stays, and older runs that this process wrote are removed."""
    root, store = folder.rstrip("/"), _versions(spark, folder)
    own = _WRITTEN.setdefault(root, set())
    with store.writing():
        gone = {name: [] for name in store.version().folders} if whole else {}
        store.commit(replace=gone | {name: [path] for name, path in parts.items()})
    if whole:
        for run in own:
            store.files.remove(run)
        own.clear()
    own.add(f"{root}/run-{run_id}")


def update_results_export(store: MartStore, folder: str, since: int) -> DataFrame:
    """Bring the export up to date with what the mart gained after version ``since``; one row per month.

    Only months with new or corrected results are written again, in new
    folders, and all of them become current in one step. The others' files
    stay as they are, and whoever reads an earlier version of a month can
    finish. Without such results nothing is written.
    """
    spark = store.spark
    added = [store.version(n).added for n in range(since + 1, store.latest() + 1)]
    folders = [f for a in added for name in ("assessment_results", "score_corrections") for f in a.get(name, [])]
    touched = store.read_folders(folders, "assessment_id long").distinct()
    month = F.date_format("assessment_date", "yyyy-MM")
    changed = [r[0] for r in store.table("assessments").join(touched, "assessment_id").select(month).distinct().collect()]
    before = export_counts(spark, folder)
    if changed:
        mart = store.mart()
        mart.assessments = mart.assessments.where(month.isin(changed))
        run_id = new_run_id()
        location = f"{folder.rstrip('/')}/run-{run_id}"
        _overview_by_month(mart).write.mode("errorifexists").partitionBy("assessment_month").parquet(location)
        _switch(spark, folder, run_id, _months(spark, location), whole=False)
    after = export_counts(spark, folder)
    rewritten = set(changed)
    return spark.createDataFrame([(m, before.get(m, 0), n, m in rewritten) for m, n in sorted(after.items())],
                                 "assessment_month string, rows_before bigint, rows_after bigint, rewritten boolean")


def export_counts(spark: SparkSession, folder: str) -> dict[str, int]:
    """Rows of the current export by month."""
    return {r.assessment_month: r["count"] for r in read_export(spark, folder).groupBy("assessment_month").count().collect()}


def _export_without(spark: SparkSession, folder: str, batch: int | None) -> tuple[MartStore, str, int]:
    """Load all result deliveries but one and export the mart, then load that one; the store, the export and its version."""
    staged = read_table(spark, folder, "staged_results")
    store, target = open_scratch_store(spark, folder), f"{scratch_root(spark)}/export-{new_run_id()}"
    load_results(store, staged.where(F.col("batch_id") != batch) if batch is not None else staged)
    export_results_overview(store.mart(), target)
    since = store.latest()
    load_results(store, staged)
    return store, target, since


def run_update_results_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the mart before the last result delivery that brings new results, load that delivery, and update the export.

    That is nearly always the newest delivery. Only if it turns out to bring
    nothing, the loads start again without the one that was last to do so.
    """
    newest = read_table(spark, folder, "staged_results").agg(F.max("batch_id")).first()[0]
    store, target, since = _export_without(spark, folder, newest)
    last = store.own_rows("assessment_results", "batch_id long").agg(F.max("batch_id")).first()[0]
    if last is not None and last != newest:
        store, target, since = _export_without(spark, folder, last)
    return update_results_export(store, target, since)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """The current results export in ``folder``."""
    store = _versions(spark, folder)
    rows = store.read_folders([f for folders in store.version().folders.values() for f in folders], reports.OVERVIEW_SCHEMA)
    return rows.withColumn("assessment_month", F.date_format("assessment_date", "yyyy-MM"))


def export_learner_transcripts(mart: Mart, folder: str, run_id: str | None = None) -> DataFrame:
    """Write one JSON document per learner with all their results in date order; returned as read back.

    Results without an assessment, module or learner are left out. The export
    becomes current as that of :func:`export_results_overview` does. A list is
    as long as the learner has taken assessments.
    """
    spark, run_id = mart.assessment_results.sparkSession, run_id or new_run_id()
    entry = ["module_name", "assessment_name", "assessment_date", "score", "max_score", "passed"]
    order = ["assessment_date", "assessment_name", "assessment_id", "result_id"]
    taken = (mart.assessment_results.join(mart.assessments, "assessment_id").join(mart.learning_modules, "module_id")
             .groupBy("learner_id").agg(F.sort_array(F.collect_list(F.struct(*order, F.struct(*entry).alias("entry")))).alias("_sorted")))
    documents = taken.join(mart.learners, "learner_id").select(
        "learner_id", "learner_code", "learner_name", F.col("_sorted.entry").alias("results"))
    location = f"{folder.rstrip('/')}/run-{run_id}"
    documents.write.mode("errorifexists").json(location)
    _switch(spark, folder, run_id, {"transcripts": location}, whole=True)
    return spark.read.schema(documents.schema).json(location)


def provision_mart(store: MartStore) -> DataFrame:
    """Create the mart tables where absent, keep the others, and describe all: one row per column, with the table's rows."""
    store.provision()
    counts = {name: (store.spark.table(f"{store.database}.{name}") if store.database else store.table(name)).count()
              for name in MART_SPECS}
    return store.spark.createDataFrame(
        [(name, f.name, k, f.dataType.simpleString(), spec.max_lengths.get(f.name), counts[name])
         for name, spec in MART_SPECS.items() for k, f in enumerate(spec.schema, 1)],
        "table_name string, column_name string, position int, data_type string, max_length int, row_count bigint")


def nightly_run(store: MartStore, staged: Staged) -> DataFrame:
    """Provision the mart if absent, refresh it from all staged batches, publish the four reports.

    Returns the row count of each published report. A second run right after
    inserts nothing and republishes the same rows.
    """
    store.provision()
    refresh_mart(store, staged)
    published = publish_report_tables(store, store.mart())
    return published.withColumnRenamed("table_name", "report_name")


def scratch_store(spark: SparkSession, folder: str, database: bool = False) -> MartStore:
    """A new store in the session's shared scratch area on top of the mart tables in ``folder``."""
    run_id = new_run_id()
    db = f"scorebook_{run_id.split('-')[-1]}" if database else None
    store = MartStore(spark, f"{scratch_root(spark)}/store-{run_id}", database=db, base=folder)
    store.provision()
    return store


def run_publish_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    return publish_report_tables(scratch_store(spark, folder, database=True), read_mart(spark, folder))


def run_export_results_overview(spark: SparkSession, folder: str) -> DataFrame:
    target = f"{scratch_root(spark)}/export-{new_run_id()}"
    return export_results_overview(read_mart(spark, folder), target)


def run_nightly_run(spark: SparkSession, folder: str) -> DataFrame:
    return nightly_run(scratch_store(spark, folder, database=True), read_staged(spark, folder))


def run_export_learner_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    return export_learner_transcripts(read_mart(spark, folder), f"{scratch_root(spark)}/transcripts-{new_run_id()}")


def run_provision_mart(spark: SparkSession, folder: str) -> DataFrame:
    return provision_mart(scratch_store(spark, folder, database=True))
