"""Streams over staged result deliveries.

Rows arrive in folders of their own, and a note names each folder once all its
rows are there. A note with a batch id says that the batch is complete
(:func:`deliver`); one without is a piece, with rows of any batches
(:func:`deliver_piece`), and a batch that came in pieces is closed by a marker
(:func:`close_batch`). Many batches or pieces can be delivered in one write
(:func:`deliver_batches`, :func:`deliver_pieces`). The streams follow the notes
and take up all that wait together. The checkpoint records which notes were
processed, and a restart resumes after the last completed micro-batch.

* :func:`start_result_load` applies complete batches with the batch load's
  rules (:func:`scorebook.plans.loads.load_results`). The load's ledger makes
  a re-executed micro-batch a no-op, so batches are applied exactly once.
* :func:`start_corrected_load` also takes up corrected scores, and keeps the
  KPIs of modules and learners.
* :func:`start_module_kpis` keeps KPI sums by what each version of the mart
  changed (:mod:`scorebook.streaming.kpis`).
* :func:`start_result_validation` keeps what has arrived of each batch, and
  quarantines its faulty rows when it is complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scorebook.plans.corrections import apply_score_corrections
from scorebook.plans.loads import load_results
from scorebook.plans.validation import RESULT_COLUMNS, validate_staged_results
from scorebook.sources.files import SharedFiles
from scorebook.sources.specs import STAGED_SCHEMAS
from scorebook.sources.store import MartStore, new_run_id
from scorebook.streaming.kpis import module_kpis, update_kpis

DELIVERY_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("path", T.StringType())])

_VALUES = [f for f in STAGED_SCHEMAS["staged_results"].fields if f.name in RESULT_COLUMNS]
_BATCH = T.StructField("batch_id", T.LongType())
ARRIVED_SCHEMA = T.StructType([_BATCH, *_VALUES, T.StructField("rows", T.LongType())])
QUARANTINE_SCHEMA = T.StructType([_BATCH, *_VALUES, T.StructField("reason", T.StringType()), T.StructField("row_count", T.LongType()),
                                  T.StructField("run_id", T.StringType())])
JUDGED_SCHEMA = T.StructType([_BATCH, T.StructField("run_id", T.StringType())])


def _note(spark: SparkSession, landing: str, notes: list[tuple[int | None, str | None]]) -> None:
    """Add notes in one file, so that a stream takes them up together."""
    spark.createDataFrame(notes, DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{landing}/deliveries")


def deliver(rows: DataFrame, landing: str, batch_id: int) -> None:
    """Write a batch's rows in parallel, then the note that it is complete."""
    path = f"{landing}/batches/{batch_id}-{new_run_id()}"
    rows.write.mode("errorifexists").parquet(path)
    _note(rows.sparkSession, landing, [(batch_id, path)])


def deliver_piece(rows: DataFrame, landing: str) -> None:
    """Write rows of any batches, more of which may follow, then a note of the piece."""
    path = f"{landing}/pieces/{new_run_id()}"
    rows.write.mode("errorifexists").parquet(path)
    _note(rows.sparkSession, landing, [(None, path)])


def close_batch(spark: SparkSession, landing: str, batch_id: int) -> None:
    """Mark a batch that came in pieces as complete."""
    _note(spark, landing, [(batch_id, None)])


def _write_apart(rows: DataFrame, path: str, by: Column) -> dict[int, str]:
    """Write the rows of each value of ``by`` to a folder of their own, all in one job; the folders by value."""
    rows = rows.withColumn("delivery", by.cast("long")).where("delivery is not null")
    rows.hint("rebalance", "delivery").write.mode("errorifexists").partitionBy("delivery").parquet(path)
    names = SharedFiles(rows.sparkSession).names(path)
    return {int(n.removeprefix("delivery=")): f"{path}/{n}" for n in names}


def deliver_batches(rows: DataFrame, landing: str) -> None:
    """Deliver many complete batches: one write with a folder for each batch, then their notes."""
    written = _write_apart(rows, f"{landing}/batches/{new_run_id()}", F.col("batch_id"))
    if written:
        _note(rows.sparkSession, landing, sorted(written.items()))


def deliver_pieces(rows: DataFrame, landing: str, piece: Column, closed: list[int] | None = None) -> None:
    """Deliver many pieces, told apart by the number ``piece``, in one write; then their notes and the markers of ``closed`` batches."""
    written = _write_apart(rows, f"{landing}/pieces/{new_run_id()}", piece)
    notes = [(None, path) for _, path in sorted(written.items())] + [(batch, None) for batch in closed or []]
    if notes:
        _note(rows.sparkSession, landing, notes)


def deliveries(spark: SparkSession, landing: str) -> DataFrame:
    """Notes as a stream, all that wait in one micro-batch.

    The loads apply the batches of a micro-batch in increasing batch_id,
    exactly as if they had arrived one by one, and in one pass over their rows.
    So a stream that has fallen behind catches up at the price of a batch load,
    however many deliveries wait.
    """
    return spark.readStream.schema(DELIVERY_SCHEMA).parquet(f"{landing}/deliveries")


def delivered_rows(notes: DataFrame) -> DataFrame:
    """All staged rows that a micro-batch of notes names."""
    spark, schema = notes.sparkSession, STAGED_SCHEMAS["staged_results"]
    paths = [r.path for r in notes.where("path is not null").collect()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _start(notes: DataFrame, work: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = notes.writeStream.foreachBatch(work).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_result_load(store: MartStore, landing: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Apply complete result deliveries as they arrive, with the batch load's rules."""
    def apply(notes: DataFrame, epoch_id: int) -> None:
        load_results(store, delivered_rows(notes.where("batch_id is not null")))

    return _start(deliveries(store.spark, landing), apply, checkpoint, available_now)


def start_corrected_load(store: MartStore, landing: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Apply complete deliveries in increasing batch_id: insert new results, take up corrected scores, keep the KPIs.

    Each of the three steps leaves alone what it has done before, so a
    micro-batch that is run again counts nothing twice.
    """
    def apply(notes: DataFrame, epoch_id: int) -> None:
        rows = delivered_rows(notes.where("batch_id is not null"))
        load_results(store, rows)
        apply_score_corrections(store, rows)
        update_kpis(store)

    return _start(deliveries(store.spark, landing), apply, checkpoint, available_now)


def inserted_results(store: MartStore) -> DataFrame:
    """Every result inserted through the store's loads, with its batch."""
    return store.own_rows("assessment_results", "result_id long, assessment_id long, learner_id long, score decimal(5,2), passed boolean, batch_id long")


def start_module_kpis(store: MartStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the KPI sums current with every new version of the mart, whatever job wrote it."""
    update_kpis(store)
    versions = store.spark.readStream.schema("number long").json(store.path("versions"))
    return _start(versions, lambda _, epoch_id: update_kpis(store), checkpoint, available_now)


def current_module_kpis(store: MartStore) -> DataFrame:
    """Module KPIs from the sums kept so far."""
    return module_kpis(store)


def start_result_validation(spark: SparkSession, landing: str, output: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Quarantine faulty staged results of each batch, however its rows arrive.

    ``output`` keeps, per batch, how often each staged row has arrived. When a
    batch is complete, its rows are judged together, so a pair whose two rows
    came weeks apart is found. Should more rows follow, the batch is judged
    again and the later judgement counts. What a micro-batch keeps and what it
    finds appear in one step, with the mark that it is done: a micro-batch that
    is run again changes nothing. :func:`finish_validation` judges batches that
    no marker has closed.
    """
    done = f"micro-batch of {checkpoint}"

    def check(notes: DataFrame, epoch_id: int) -> None:
        store = MartStore(spark, output)
        with store.writing():
            if store.version().marks.get(done, -1) >= epoch_id:
                return
            counted = delivered_rows(notes).groupBy("batch_id", *RESULT_COLUMNS).agg(F.count("*").alias("rows"))
            # Sorted by batch, so that judging one reads only its own row groups.
            arrived = store.write("arrived", counted.sortWithinPartitions("batch_id"), new_run_id())
            touched = spark.read.parquet(arrived).select("batch_id").distinct()
            again = touched.join(store.own_rows("judged", JUDGED_SCHEMA), "batch_id", "left_semi")
            complete = notes.where("batch_id is not null").select("batch_id").union(again).distinct()
            _judge(store, [r.batch_id for r in complete.collect()], {"arrived": arrived}, {done: epoch_id})

    return _start(deliveries(spark, landing), check, checkpoint, available_now)


def _judge(store: MartStore, batches: list[int], add: dict[str, str], marks: dict[str, int]) -> None:
    """Judge batches by all that has arrived of them, and record it together with ``add`` and ``marks``."""
    if batches:
        run_id = new_run_id()
        folders = [*store.version().folders.get("arrived", []), *([add["arrived"]] if "arrived" in add else [])]
        rows = store.read_folders(folders, ARRIVED_SCHEMA).where(F.col("batch_id").isin(batches))
        faulty = validate_staged_results(rows, F.col("rows")).quarantine.withColumn("run_id", F.lit(run_id))
        judged = store.spark.createDataFrame([(b, run_id) for b in batches], JUDGED_SCHEMA)
        add = add | {"quarantine": store.write("quarantine", faulty, run_id), "judged": store.write("judged", judged.coalesce(1), run_id)}
    if add or marks:
        store.commit(add, marks=marks)


def finish_validation(spark: SparkSession, output: str) -> None:
    """Judge the batches that are still open: the stream has ended, so they are complete."""
    store = MartStore(spark, output)
    with store.writing():
        open_ = store.own_rows("arrived", ARRIVED_SCHEMA).join(store.own_rows("judged", JUDGED_SCHEMA), "batch_id", "left_anti")
        _judge(store, [r.batch_id for r in open_.select("batch_id").distinct().collect()], {}, {})


def quarantined_results(spark: SparkSession, output: str) -> DataFrame:
    """Quarantined rows of every judged batch, by its latest judgement."""
    store = MartStore(spark, output)
    latest = store.own_rows("judged", JUDGED_SCHEMA).groupBy("batch_id").agg(F.max("run_id").alias("run_id"))
    return (store.own_rows("quarantine", QUARANTINE_SCHEMA).join(latest, ["batch_id", "run_id"], "left_semi")
            .select("batch_id", *RESULT_COLUMNS, "reason", "row_count"))
