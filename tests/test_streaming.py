"""Streams over deliveries of several files, with a restart in between, against the batch jobs."""

from pyspark.sql import functions as F

from scorebook.plans import corrections, loads, reports
from scorebook.plans.validation import validate_staged_results
from scorebook.sources.tables import Mart, read_staged
from scorebook.streaming import kpis
from scorebook.streaming import results as streams

KEY = ["assessment_id", "learner_id", "score", "passed", "batch_id"]


def rows(frame, columns):
    return sorted(map(str, frame.select(*columns).collect()))


def test_streams_equal_the_batch_jobs_across_a_restart(spark, tiny, tmp_path):
    staged = read_staged(spark, tiny).staged_results
    want = loads.load_results(loads.open_scratch_store(spark, tiny), staged).inserted
    quarantine = validate_staged_results(staged).quarantine
    store, landing = loads.open_scratch_store(spark, tiny), str(tmp_path / "landing")
    batches = sorted(r.batch_id for r in staged.select("batch_id").distinct().collect())
    for part in (batches[:5], batches[5:]):
        for n, batch in enumerate(part):
            streams.deliver(staged.where(F.col("batch_id") == batch).repartition((1, 3, 10)[n % 3]), landing, batch)
        streams.start_result_load(store, landing, str(tmp_path / "load")).awaitTermination()
        streams.start_module_kpis(store, str(tmp_path / "kpis")).awaitTermination()
        streams.start_result_validation(spark, landing, str(tmp_path / "out"), str(tmp_path / "validate")).awaitTermination()
    assert rows(streams.inserted_results(store), KEY) == rows(want, KEY)
    found = streams.quarantined_results(spark, str(tmp_path / "out"))
    assert rows(found, found.columns) == rows(quarantine, found.columns)
    mart = Mart(**{n: store.table(n) for n in ("learning_modules", "learners", "assessments", "assessment_results")})
    kpis = streams.current_module_kpis(store)
    assert rows(kpis, kpis.columns) == rows(reports.module_kpis(mart), kpis.columns)


def test_late_rows_and_late_parents_are_taken_up(spark, tiny):
    staged = read_staged(spark, tiny)
    whole = loads.open_scratch_store(spark, tiny)
    loads.refresh_mart(whole, staged)
    store = loads.open_scratch_store(spark, tiny)
    first = loads.load_results(store, staged.staged_results).inserted.count()
    loads.refresh_mart(store, staged)
    assert first < store.table("assessment_results").count() - spark.read.parquet(f"{tiny}/assessment_results.parquet").count()
    assert store.row_counts() == whole.row_counts()
    version = store.latest()
    loads.refresh_mart(store, staged)
    assert store.row_counts() == whole.row_counts() and store.latest() == version


def test_batches_in_pieces_are_judged_whole(spark, tiny, tmp_path):
    """Made-up pieces: rows of all batches dealt out at random, with markers early, late or missing, and a restart."""
    staged = read_staged(spark, tiny).staged_results
    want = validate_staged_results(staged).quarantine
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    batches = sorted(r.batch_id for r in staged.select("batch_id").distinct().collect())
    dealt = staged.withColumn("_piece", F.pmod(F.xxhash64("learner_code", "received_at", "score"), F.lit(5))).checkpoint()
    for piece in range(5):
        streams.deliver_piece(dealt.where(F.col("_piece") == piece).drop("_piece"), landing)
        for batch in batches[piece::6]:
            streams.close_batch(spark, landing, batch)
        if piece in (1, 4):
            streams.start_result_validation(spark, landing, out, str(tmp_path / "progress")).awaitTermination()
    streams.finish_validation(spark, out)
    found = streams.quarantined_results(spark, out)
    assert rows(found, found.columns) == rows(want, found.columns)
    assert found.where("reason = 'repeated_pair'").count() > 0


def test_kpis_follow_corrections(spark, tiny, tmp_path):
    staged = read_staged(spark, tiny).staged_results
    whole = loads.open_scratch_store(spark, tiny)
    loads.load_results(whole, staged)
    assert not corrections.apply_score_corrections(whole, staged).isEmpty()
    store, landing = loads.open_scratch_store(spark, tiny), str(tmp_path / "landing")
    batches = sorted(r.batch_id for r in staged.select("batch_id").distinct().collect())
    for part in (batches[:6], batches[6:]):
        for batch in part:
            streams.deliver(staged.where(F.col("batch_id") == batch), landing, batch)
        streams.start_corrected_load(store, landing, str(tmp_path / "load")).awaitTermination()
    found = kpis.module_and_learner_kpis(store)
    modules = found.where("level = 'module'").drop("level").toDF(*reports.module_kpis(whole.mart()).columns)
    assert rows(modules, modules.columns) == rows(reports.module_kpis(whole.mart()), modules.columns)
    learners = found.where("level = 'learner'").select("code", "name", "result_count", "average_score", "passed_count")
    want = reports.learner_performance(whole.mart()).drop("failed_assessments").select(
        "learner_code", "learner_name", "assessments_taken", "average_score", "passed_assessments")
    assert rows(learners.toDF(*want.columns), want.columns) == rows(want, want.columns)


def test_waiting_deliveries_are_taken_up_together(spark, tiny, tmp_path):
    staged = read_staged(spark, tiny).staged_results
    store, landing = loads.open_scratch_store(spark, tiny), str(tmp_path / "landing")
    for batch in sorted(r.batch_id for r in staged.select("batch_id").distinct().collect())[:6]:
        streams.deliver(staged.where(F.col("batch_id") == batch), landing, batch)
    streams.start_result_load(store, landing, str(tmp_path / "load")).awaitTermination()
    assert store.latest() == 1 and store.ledger().count() == 6


def test_deliveries_written_at_once_equal_single_ones(spark, tiny, tmp_path):
    staged = read_staged(spark, tiny).staged_results
    landing = str(tmp_path / "landing")
    streams.deliver_batches(staged.where("batch_id <= 5"), landing)
    streams.deliver_pieces(staged.where("batch_id > 5"), landing, F.dayofmonth("received_at"), [6, 7])
    notes = spark.read.schema(streams.DELIVERY_SCHEMA).parquet(f"{landing}/deliveries")
    assert rows(streams.delivered_rows(notes), staged.columns) == rows(staged, staged.columns)
    named = [(r.batch_id, r.path is None) for r in notes.where("batch_id is not null").collect()]
    assert sorted(named) == [(b, False) for b in range(1, 6)] + [(6, True), (7, True)]
    for batch, path in notes.where("batch_id is not null and path is not null").collect():
        part = spark.read.parquet(path)
        assert {r.batch_id for r in part.select("batch_id").distinct().collect()} == {batch}
