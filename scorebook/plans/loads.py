"""Re-runnable, insert-only loads of the mart from staged deliveries.

Each load resolves business keys against the tables as they stand, decides
which batches a sequential, first-write-wins replay in ``batch_id`` order
accepts (:mod:`scorebook.operators.replay`), numbers the inserted rows
densely after the table's largest id, and writes rows, batch outcomes and
unresolved rows to folders of their own. One commit then adds them all to the
mart, so a load that stopped before it changed nothing. Batches in the ledger
are never applied again, and a re-run inserts nothing.

One run writes to a store at a time: a second one waits, or stops before it
changes anything.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from scorebook.functions.measures import pass_flag
from scorebook.functions.rules import iso_date, to_decimal_5_2, too_long
from scorebook.operators.integrity import any_of
from scorebook.operators.keys import assign_dense_ids, match_results
from scorebook.operators.replay import is_accepted, mark_stored, replay_marked
from scorebook.sources.specs import MART_SPECS
from scorebook.session import ensure_checkpoint_dir, scratch_root
from scorebook.sources.store import LEDGER_SCHEMA, MartStore, new_run_id
from scorebook.sources.tables import Staged, read_staged, read_table


@dataclass
class LoadInput:
    """Staged rows prepared for one mart table.

    ``rows`` carry the key, ``batch_id``, the row-level fault flag ``_row_bad``
    and the mart values. Those with ``_resolved`` false matched no parent; of
    the rows that one staged row fans out to, one has ``_counted``. With
    ``has_parents`` an unresolved row is in ``_staged`` as it was staged.
    ``touched`` has the values of the first key column that the rows may have,
    if they can be told beforehand, and ``touchable`` all that any rows could have.
    """

    table: str
    rows: DataFrame
    key: list[str]
    values: list[str]
    repeat_is_bad: bool
    has_parents: bool = False
    stored_key: Column | None = None
    touched: DataFrame | None = None
    touchable: DataFrame | None = None

    def unresolved(self, rows: DataFrame | None = None) -> DataFrame | None:
        """Staged rows that matched no parent, as staged."""
        if not self.has_parents:
            return None
        return (rows or self.rows).where("not _resolved and _counted").select("_staged.*")


@dataclass
class LoadPlan:
    """What a load decided and wrote, before it counts: folders by table, and the largest id given."""

    table: str
    run_id: str
    folders: dict[str, str]
    top_id: int
    rejected: list[int]
    added: int


@dataclass
class LoadOutcome:
    """What a load did: inserted rows (with ids and batch), batch outcomes, unresolved rows."""

    table: str
    inserted: DataFrame
    batches: DataFrame
    unresolved: DataFrame | None
    rejected: list[int]
    run_id: str = ""
    added: int = 0


def _without_parents() -> list[Column]:
    return [F.lit(True).alias("_resolved"), F.lit(True).alias("_counted")]


def modules_input(staged: DataFrame) -> LoadInput:
    bad = any_of([F.col(c).isNull() for c in ("module_code", "module_name", "topic_area")]
                 + [too_long("module_code", 20), too_long("module_name", 100), too_long("topic_area", 100)])
    rows = staged.select("module_code", "module_name", "topic_area", "batch_id", "received_at", "_retried", bad.alias("_row_bad"), *_without_parents())
    return LoadInput("learning_modules", rows, ["module_code"], ["module_code", "module_name", "topic_area"], True)


def normalised_code(c: str) -> Column:
    """A learner code compared without letter case or trailing spaces (leading spaces count)."""
    return F.lower(F.rtrim(F.col(c)))


def learners_input(staged: DataFrame, ignore_case: bool = False) -> LoadInput:
    bad = any_of([F.col("learner_code").isNull(), F.col("learner_name").isNull(),
                  too_long("learner_code", 20), too_long("learner_name", 100)])
    rows = staged.select("learner_code", "learner_name", "batch_id", "received_at", "_retried", bad.alias("_row_bad"), *_without_parents())
    if ignore_case:
        rows = rows.withColumn("_code_key", normalised_code("learner_code"))
        return LoadInput("learners", rows, ["_code_key"], ["learner_code", "learner_name"], True,
                         stored_key=normalised_code("learner_code").alias("_code_key"))
    return LoadInput("learners", rows, ["learner_code"], ["learner_code", "learner_name"], True)


def _if_unresolved(staged: DataFrame, resolved: Column) -> Column:
    """The row as delivered, to judge it again, if it matches no parent yet."""
    return F.when(~resolved, F.struct(*[c for c in staged.columns if c != "_retried"])).alias("_staged")


def assessments_input(staged: DataFrame, modules: DataFrame) -> LoadInput:
    """Staged assessments with their module; module codes are unique."""
    bad = any_of([F.col("assessment_name").isNull(), too_long("assessment_name", 100),
                  iso_date("assessment_date").isNull(),
                  to_decimal_5_2("max_score").isNull(), to_decimal_5_2("pass_score").isNull()])
    first = F.row_number().over(Window.partitionBy("module_code").orderBy("module_id")) == 1
    rows = staged.join(modules.select("module_code", "module_id", first.alias("_first")), "module_code", "left").select(
        "module_id", "assessment_name",
        iso_date("assessment_date").alias("assessment_date"),
        to_decimal_5_2("max_score").alias("max_score"),
        to_decimal_5_2("pass_score").alias("pass_score"),
        "batch_id", "received_at", "_retried", bad.alias("_row_bad"), F.col("module_id").isNotNull().alias("_resolved"),
        F.coalesce("_first", F.lit(True)).alias("_counted"), _if_unresolved(staged, F.col("module_id").isNotNull()))
    return LoadInput("assessments", rows, ["assessment_name"],
                     ["module_id", "assessment_name", "assessment_date", "max_score", "pass_score"], False, has_parents=True)


def results_input(staged: DataFrame, assessments: DataFrame, learners: DataFrame) -> LoadInput:
    bad = F.col("score").isNull() | to_decimal_5_2("score").isNull()
    rows = match_results(staged, assessments, learners).select(
        "assessment_id", "learner_id",
        to_decimal_5_2("score").alias("_stored_score"),
        pass_flag("score", "pass_score").alias("passed"),
        "batch_id", "received_at", "_retried", bad.alias("_row_bad"), "_resolved", "_counted",
        _if_unresolved(staged, F.col("_resolved"))).withColumnRenamed("_stored_score", "score")
    return LoadInput("assessment_results", rows, ["assessment_id", "learner_id"],
                     ["assessment_id", "learner_id", "score", "passed"], True, has_parents=True,
                     touched=assessments.join(staged.select("assessment_name").distinct(), "assessment_name", "left_semi").select("assessment_id"),
                     touchable=assessments)


#: Key values up to which stored rows are looked through where they are read, before any of their keys travel.
TOUCHED_KEYS = 1_000_000


def keys_to_compare(item: LoadInput, stored: DataFrame) -> DataFrame:
    """Stored keys that the load's rows could have.

    A delivery names few assessments, so most stored results drop out in the
    scan. A load of more than TOUCHED_KEYS compares all stored keys.
    """
    if item.stored_key is not None:
        return stored.select(item.stored_key)
    if item.touched is not None:
        touched, few = item.touched, item.touchable.count() <= TOUCHED_KEYS
        if not few:
            touched = touched.checkpoint()
            few = touched.count() <= TOUCHED_KEYS
        if few:
            stored = stored.join(F.broadcast(touched), item.key[0], "left_semi")
    return stored.select(*item.key)


def plan_load(store: MartStore, item: LoadInput, run_id: str) -> LoadPlan:
    """Decide a load over the rows of ``item`` and write what it would add; nothing counts yet."""
    spec = MART_SPECS[item.table]
    ensure_checkpoint_dir(store.spark)
    stored_keys = keys_to_compare(item, store.table(item.table))
    # Parents are resolved and stored keys looked up once; all that follows reads these rows
    # (spilling to disk if needed).
    marked = mark_stored(item.rows, item.key, stored_keys).persist(StorageLevel.MEMORY_AND_DISK)
    # The batches with their row counts and last arrivals: one row per delivery.
    missing = F.count_if(F.col("_counted") & ~F.col("_resolved"))
    counts = marked.groupBy("batch_id").agg(F.count_if("_counted"), F.max("received_at"), missing).collect()
    per_batch = {r[0]: r[1:] for r in counts if r[0] is not None}
    batches = sorted(per_batch)
    replay = replay_marked(marked.where("_resolved"), item.key, batches, item.repeat_is_bad)

    # How each batch's rows went: again one row per delivery.
    went = replay.rows.groupBy("batch_id").agg(
        F.count_if(F.col("_status") == "known"), F.count_if(F.col("_status") == "new"), F.count_if("_inserted"),
        F.count_if(F.col("_inserted") & F.col("_retried"))).collect()
    dispositions = {r[0]: r[1:] for r in went}
    accepted, start = set(replay.accepted), store.id_high_water(item.table)
    outcome = []
    for b in batches:
        (staged, until, unresolved), (known, new, inserted, retried) = per_batch[b], dispositions.get(b, (0, 0, 0, 0))
        outcome.append((item.table, b, b in accepted, staged, unresolved, known, new, inserted, run_id, retried, until))
    log = pa.Table.from_pylist([dict(zip(LEDGER_SCHEMA.names, row)) for row in outcome], to_arrow_schema(LEDGER_SCHEMA))
    folders = {"load_log": store.write("load_log", store.spark.createDataFrame(log, LEDGER_SCHEMA).coalesce(1), run_id)}
    added = sum(row[7] for row in outcome)
    if added:
        rows = replay.rows.where("_inserted").select(*item.values, "batch_id")
        numbered = assign_dense_ids(rows, spec.id_column, ["batch_id", *item.values], start)
        folders[item.table] = store.write(item.table, numbered.select(spec.id_column, *item.values, "batch_id"), run_id)
    if item.has_parents:
        left = item.unresolved(marked).where(is_accepted("batch_id", replay.rejected))
        folders[f"unresolved_{item.table}"] = store.write(f"unresolved_{item.table}", left, run_id)
    marked.unpersist()
    return LoadPlan(item.table, run_id, folders, start + added, replay.rejected, added)


def apply_plan(store: MartStore, plan: LoadPlan) -> None:
    """Make all that the plan wrote part of the mart, in one step."""
    waiting = f"unresolved_{plan.table}"
    add = {name: folder for name, folder in plan.folders.items() if name != waiting}
    store.commit(add, {waiting: [plan.folders[waiting]]} if waiting in plan.folders else None, {plan.table: plan.top_id})


def run_load(store: MartStore, table: str, staged: DataFrame, prepare: Callable[[DataFrame], LoadInput]) -> LoadOutcome:
    """Load the rows that are due.

    Without a new row, and without an unresolved row that now has its parents,
    nothing is written.
    """
    spec = MART_SPECS[table]
    with store.writing():
        due = store.due_rows(table, staged)
        item, run_id = prepare(due), new_run_id()
        plan = None
        if not (due.where(~F.col("_retried")).isEmpty() and item.rows.where("_resolved").isEmpty()):
            plan = plan_load(store, item, run_id)
            apply_plan(store, plan)
    rows, log = ([plan.folders[name]] if plan and name in plan.folders else [] for name in (table, "load_log"))
    schema = T.StructType([*(spec.schema[c] for c in [spec.id_column, *item.values]), T.StructField("batch_id", T.LongType())])
    return LoadOutcome(table, store.read_folders(rows, schema), store.read_folders(log, LEDGER_SCHEMA), item.unresolved(),
                       plan.rejected if plan else [], run_id, plan.added if plan else 0)


def load_modules(store: MartStore, staged_modules: DataFrame) -> LoadOutcome:
    """Insert staged modules whose code is new, batch by batch, first write wins."""
    return run_load(store, "learning_modules", staged_modules, modules_input)


def load_learners(store: MartStore, staged_learners: DataFrame, ignore_case: bool = False) -> LoadOutcome:
    """Insert staged learners whose code is new; optionally codes compare without case and trailing spaces."""
    return run_load(store, "learners", staged_learners, lambda due: learners_input(due, ignore_case))


def load_assessments(store: MartStore, staged_assessments: DataFrame) -> LoadOutcome:
    """Resolve module codes and insert assessments whose name is not stored yet."""
    return run_load(store, "assessments", staged_assessments, lambda due: assessments_input(due, store.table("learning_modules")))


def load_results(store: MartStore, staged_results: DataFrame) -> LoadOutcome:
    """Resolve names and codes, derive the pass flag and insert results for new pairs."""
    return run_load(store, "assessment_results", staged_results,
                    lambda due: results_input(due, store.table("assessments"), store.table("learners")))


REFRESH_STEPS = [
    ("learning_modules", "staged_modules", load_modules),
    ("learners", "staged_learners", load_learners),
    ("assessments", "staged_assessments", load_assessments),
    ("assessment_results", "staged_results", load_results),
]


def refresh_mart(store: MartStore, staged: Staged) -> DataFrame:
    """Run the four loads, parents first, over all staged batches; report what changed per table.

    Of two refreshes started together, the second waits for the first and then
    finds nothing to do.
    """
    with store.writing():
        before = store.row_counts()
        after = {}
        for table, staged_name, load in REFRESH_STEPS:
            after[table] = before[table] + load(store, staged.table(staged_name)).added
        return refresh_report(store, before, after)


def refresh_report(store: MartStore, before: dict[str, int], after: dict[str, int]) -> DataFrame:
    """Per mart table: rows before and after, batch outcomes and unresolved rows from the ledger."""
    spark = store.spark
    counts = spark.createDataFrame([(t, before[t], after[t]) for t, _, _ in REFRESH_STEPS],
                                   "table_name string, rows_before bigint, rows_after bigint")
    batches = (store.ledger().groupBy("table_name", "batch_id")
               .agg(F.min_by("accepted", "run_id").alias("accepted"),
                    F.max_by(F.when(F.col("accepted"), F.col("unresolved_rows")).otherwise(0), "run_id").alias("unresolved_rows")))
    ledger = (batches.groupBy("table_name")
              .agg(F.count_if("accepted").alias("batches_accepted"),
                   F.count_if(~F.col("accepted")).alias("batches_rejected"),
                   F.sum(F.when(F.col("accepted"), F.col("unresolved_rows")).otherwise(0)).alias("rows_dropped")))
    return (counts.join(ledger, "table_name", "left")
            .select("table_name", "rows_before", "rows_after",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("batches_accepted", "batches_rejected", "rows_dropped")]))


def punctual_rows(rows: DataFrame, hours: int) -> DataFrame:
    """Staged rows that came within ``hours`` of their batch's first."""
    start = rows.groupBy("batch_id").agg(F.min("received_at").alias("_start"))
    # One row per delivery, so the staged rows stay where they are read.
    return (rows.join(F.broadcast(start), "batch_id").where(F.col("received_at") <= F.col("_start") + F.make_dt_interval(hours=F.lit(hours)))
            .select(*rows.columns))


def catch_up_refresh(store: MartStore, staged: Staged, hours: int = 24) -> DataFrame:
    """Refresh with the rows that came within ``hours`` of their batch's first, then with all; report what the second added.

    One row per mart table: rows the first refresh inserted, rows the second
    inserted from late arrivals and from rows that had matched no parent, and
    staged rows that still match none.
    """
    names = [name for _, name, _ in REFRESH_STEPS]
    refresh_mart(store, Staged(**{name: punctual_rows(staged.table(name), hours) for name in names}))
    first = store.ledger().select("table_name", "run_id").distinct().withColumn("_first", F.lit(True)).checkpoint()
    refresh_mart(store, staged)
    inserted, retried, in_first = F.col("inserted_rows"), F.col("retried_rows"), F.col("_first").isNotNull()
    report = (store.ledger().join(first, ["table_name", "run_id"], "left").groupBy("table_name")
              .agg(F.sum(F.when(in_first, inserted).otherwise(0)).alias("first_inserted"),
                   F.sum(F.when(~in_first, inserted - retried).otherwise(0)).alias("late_inserted"),
                   F.sum(F.when(~in_first, retried).otherwise(0)).alias("retried_inserted")))
    left = store.spark.createDataFrame(
        [(table, store.unresolved(table, staged.table(name).schema).count()) for table, name, _ in REFRESH_STEPS],
        "table_name string, unresolved_rows bigint")
    return left.join(report, "table_name", "left").na.fill(0).select(
        "table_name", "first_inserted", "late_inserted", "retried_inserted", "unresolved_rows")


def run_catch_up_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return catch_up_refresh(open_scratch_store(spark, folder), read_staged(spark, folder))


def open_scratch_store(spark: SparkSession, folder: str) -> MartStore:
    """A new store under the session's shared scratch area, seeded from the mart tables in ``folder``."""
    return MartStore(spark, f"{scratch_root(spark)}/store-{new_run_id()}", base=folder)


def run_load_modules(spark: SparkSession, folder: str) -> DataFrame:
    store = open_scratch_store(spark, folder)
    return load_modules(store, read_table(spark, folder, "staged_modules")).inserted.select(
        "module_id", "module_code", "module_name", "topic_area", "batch_id")


def run_load_learners(spark: SparkSession, folder: str) -> DataFrame:
    store = open_scratch_store(spark, folder)
    return load_learners(store, read_table(spark, folder, "staged_learners")).inserted.select(
        "learner_id", "learner_code", "learner_name", "batch_id")


def run_load_learners_ignore_case(spark: SparkSession, folder: str) -> DataFrame:
    store = open_scratch_store(spark, folder)
    return load_learners(store, read_table(spark, folder, "staged_learners"), ignore_case=True).inserted.select(
        "learner_id", "learner_code", "learner_name", "batch_id")


def run_load_assessments(spark: SparkSession, folder: str) -> DataFrame:
    store = open_scratch_store(spark, folder)
    return load_assessments(store, read_table(spark, folder, "staged_assessments")).inserted.select(
        "assessment_id", "module_id", "assessment_name", "assessment_date", "max_score", "pass_score", "batch_id")


def run_load_results(spark: SparkSession, folder: str) -> DataFrame:
    store = open_scratch_store(spark, folder)
    return load_results(store, read_table(spark, folder, "staged_results")).inserted.select(
        "result_id", "assessment_id", "learner_id", "score", "passed", "batch_id")


def run_refresh_mart(spark: SparkSession, folder: str) -> DataFrame:
    store = open_scratch_store(spark, folder)
    return refresh_mart(store, read_staged(spark, folder))


def batch_outcomes(store: MartStore, staged_results: DataFrame) -> DataFrame:
    """Per staged result batch: accepted or rejected by the result load, and how its rows went."""
    outcome = load_results(store, staged_results)
    return outcome.batches.select("batch_id", "staged_rows", "unresolved_rows", "known_rows", "new_rows",
                                  "accepted", "inserted_rows")


def run_batch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return batch_outcomes(open_scratch_store(spark, folder), read_table(spark, folder, "staged_results"))


def refresh_batch_ledger(store: MartStore, staged: Staged) -> DataFrame:
    """Refresh the mart, then list every applied batch of every staged table with its outcome."""
    refresh_mart(store, staged)
    return (store.ledger()
            .select("table_name", "batch_id", "accepted", "staged_rows", "unresolved_rows", "known_rows",
                    "new_rows", "inserted_rows")
            .orderBy("table_name", "batch_id"))


def run_refresh_batch_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_batch_ledger(open_scratch_store(spark, folder), read_staged(spark, folder))
