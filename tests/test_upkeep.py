"""Late rows, writers at the same time, versions, merging files and exports of a mart in use."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scorebook.plans import loads, publish, reports, upkeep
from scorebook.sources.store import MartBusy, MartStore
from scorebook.sources.tables import read_mart, read_staged, read_table

DAY = dt.datetime(2025, 3, 1)


def rows(frame):
    return sorted(map(str, frame.collect()))


def late_cases():
    """Made-up deliveries per load: a good row, then a faulty late one, then a good late one, all of batch 1."""
    codes = ("A", "B", "C")
    return {
        "learning_modules": (loads.load_modules, "staged_modules", [(c, None if c == "B" else "name", "topic") for c in codes]),
        "learners": (loads.load_learners, "staged_learners", [(c, None if c == "B" else "name") for c in codes]),
        "assessments": (loads.load_assessments, "staged_assessments",
                        [("M", c, "no date" if c == "B" else "2025-01-01", Decimal(9), Decimal(5)) for c in codes]),
        "assessment_results": (loads.load_results, "staged_results", [("T", c, None if c == "B" else Decimal(7)) for c in codes]),
    }


@pytest.mark.parametrize("table", late_cases())
def test_a_rejected_late_row_does_not_close_its_batch(spark, tmp_path, tiny, table):
    load, staged_name, values = late_cases()[table]
    store, schema = MartStore(spark, str(tmp_path)), read_table(spark, tiny, staged_name).schema
    start = read_staged(spark, tiny)

    def staged(name, given):
        return spark.createDataFrame([(*v, 1, DAY + dt.timedelta(days=k)) for k, v in enumerate(given)], start.table(name).schema)

    if table in ("assessments", "assessment_results"):
        loads.load_modules(store, staged("staged_modules", [("M", "m", "t")]))
    if table == "assessment_results":
        loads.load_assessments(store, staged("staged_assessments", [("M", "T", "2025-01-01", Decimal(9), Decimal(5))]))
        loads.load_learners(store, staged("staged_learners", [(c, "x") for c in "ABC"]))
    inserted = []
    for seen in (1, 2, 3, 3):
        frame = spark.createDataFrame([(*v, 1, DAY + dt.timedelta(days=k)) for k, v in enumerate(values[:seen])], schema)
        inserted.append(load(store, frame).inserted.count())
    assert inserted == [1, 0, 1, 0]
    report = {r.table_name: r for r in loads.refresh_report(store, store.row_counts(), store.row_counts()).collect()}[table]
    assert (report.batches_accepted, report.batches_rejected) == (1, 0)


def test_of_two_refreshes_one_waits(spark, tiny):
    whole = loads.open_scratch_store(spark, tiny)
    loads.refresh_mart(whole, read_staged(spark, tiny))
    found = upkeep.run_concurrent_refresh(spark, tiny).collect()
    assert {r.table_name: r.row_count for r in found} == whole.row_counts()
    assert all(r.repeated_ids == 0 for r in found)


def test_a_second_writer_changes_nothing(spark, tiny):
    first = loads.open_scratch_store(spark, tiny)
    second = MartStore(spark, first.root, base=tiny)
    with first.writing():
        with pytest.raises(MartBusy):
            with second.writing(wait_seconds=0):
                pass
        with pytest.raises(RuntimeError):
            second.commit(marks={"x": 1})
    with second.writing(wait_seconds=0):
        second.commit(marks={"x": 1})
    # Made up: a writer whose lease ran out comes back after another one has written.
    with first.writing():
        first._written = 0
        with pytest.raises(MartBusy):
            first.commit(marks={"x": 2})
    assert first.version().marks == {"x": 1}


def test_a_load_that_stopped_before_its_commit_left_nothing(spark, tiny):
    store, staged = loads.open_scratch_store(spark, tiny), read_table(spark, tiny, "staged_learners")
    before = store.row_counts()
    with store.writing():
        loads.plan_load(store, loads.learners_input(store.due_rows("learners", staged)), "stopped")
    assert store.row_counts() == before and store.superseded() == []
    assert loads.load_learners(store, staged).inserted.count() == loads.run_load_learners(spark, tiny).count()
    assert store.superseded() == [store.path("learners", "stopped"), store.path("load_log", "stopped")]


def test_merging_files_keeps_every_row_and_version(spark, tiny):
    store, staged = loads.open_scratch_store(spark, tiny), read_staged(spark, tiny)
    days = staged.staged_results.select(F.expr("percentile(unix_seconds(received_at), array(0.3, 0.6))")).first()[0]
    for day in (*days, 1e12):
        loads.load_results(store, staged.staged_results.where(F.unix_seconds("received_at") <= day))
    loads.refresh_mart(store, staged)
    store.append("learners", spark.createDataFrame([(10 ** 9, "X-1", "Added by hand")], "learner_id long, learner_code string, learner_name string"))
    before, version = {name: rows(table) for name, table in store.mart().tables().items()}, store.latest()
    report = {r.table_name: r for r in upkeep.compact_mart(store).collect()}
    assert {name: rows(table) for name, table in store.mart().tables().items()} == before
    assert {name: r.row_count for name, r in report.items()} == {name: len(r) for name, r in before.items()}
    assert all(r.files_after <= r.files_before for r in report.values())
    assert report["assessment_results"].files_after == 2 < report["assessment_results"].files_before
    assert rows(store.at(version).table("assessment_results")) == before["assessment_results"]
    merged = store.latest()
    store.compact()
    loads.refresh_mart(store, staged)
    assert store.latest() == merged
    assert store.own_rows("learners", "batch_id long").where("batch_id is null").count() == 1
    assert store.remove_superseded(grace_seconds=0) and store.superseded() == []
    assert {name: rows(table) for name, table in store.mart().tables().items()} == before


def test_target_status_before_and_after_a_refresh(spark, tiny):
    found = upkeep.run_target_status_changes(spark, tiny).collect()
    old = {r.module_code: r for r in reports.run_module_target_status(spark, tiny).collect()}
    store = loads.open_scratch_store(spark, tiny)
    loads.refresh_mart(store, read_staged(spark, tiny))
    new = {r.module_code: r for r in reports.module_target_status(store.mart()).collect()}
    assert {r.module_code for r in found} == set(new) and len(found) == len(new) >= len(old)
    for r in found:
        was, now = old.get(r.module_code), new[r.module_code]
        assert (r.results_after, r.pass_rate_after, r.status_after) == (now.result_count, now.pass_rate_percent, now.status)
        assert (r.results_before, r.pass_rate_before, r.status_before) == (
            (was.result_count, was.pass_rate_percent, was.status) if was else (0, None, None))


def test_a_reader_never_sees_part_of_a_load(spark, tiny):
    for r in upkeep.run_read_during_refresh(spark, tiny).collect():
        assert r.reads >= 1 and r.partial_reads == 0 and r.rows_after >= r.rows_before


def test_export_replaces_only_months_that_gained_results(spark, tiny, tmp_path):
    store, staged, folder = loads.open_scratch_store(spark, tiny), read_table(spark, tiny, "staged_results"), str(tmp_path)
    last = loads.run_load_results(spark, tiny).agg(F.max("batch_id")).first()[0]
    loads.load_results(store, staged.where(F.col("batch_id") != last))
    publish.export_results_overview(store.mart(), folder)
    files = set(publish.read_export(spark, folder).inputFiles())
    since = store.latest()
    loads.load_results(store, staged)
    found = publish.update_results_export(store, folder, since).collect()
    assert any(r.rewritten for r in found) and not all(r.rewritten for r in found)
    assert all(r.rewritten == (r.rows_after > r.rows_before) for r in found)
    current = publish.read_export(spark, folder)
    assert rows(current.drop("assessment_month")) == rows(reports.results_overview(store.mart()))
    unchanged = {r.assessment_month for r in found if not r.rewritten}
    assert {f for f in files if any(f"={month}/" in f for month in unchanged)} == files & set(current.inputFiles())
    since = store.latest()
    assert not any(r.rewritten for r in publish.update_results_export(store, folder, since).collect())


def test_a_new_export_leaves_one_version_in_the_folder(spark, tiny, tmp_path):
    for _ in range(2):
        documents = publish.export_learner_transcripts(read_mart(spark, tiny), str(tmp_path))
    assert len(list(tmp_path.glob("run-*"))) == 1 and spark.read.json(str(tmp_path / "run-*")).count() == documents.count()


def test_batch_outcomes_account_for_every_row(spark, odd):
    staged, mart = read_table(spark, odd, "staged_results"), read_mart(spark, odd)
    names = Counter(r.assessment_name for r in mart.assessments.collect())
    codes = Counter(r.learner_code for r in mart.learners.collect())
    inserted = Counter(r.batch_id for r in loads.run_load_results(spark, odd).collect())
    given = {}
    for r in staged.collect():
        matches = names[r.assessment_name] * codes[r.learner_code] if None not in (r.assessment_name, r.learner_code) else 0
        total = given.setdefault(r.batch_id, [0, 0, 0])
        for k, n in enumerate((1, matches == 0, matches)):
            total[k] += n
    outcomes = loads.run_batch_outcomes(spark, odd).collect()
    assert {r.batch_id: [r.staged_rows, r.unresolved_rows, r.known_rows + r.new_rows] for r in outcomes} == given
    assert all(r.inserted_rows == inserted[r.batch_id] == (r.new_rows if r.accepted else 0) for r in outcomes)


def test_catching_up_inserts_what_the_first_refresh_missed(spark, tiny):
    found = {r.table_name: r for r in loads.run_catch_up_refresh(spark, tiny).collect()}
    store = loads.open_scratch_store(spark, tiny)
    staged = read_staged(spark, tiny)
    early = {name: table.withColumn("_first", F.expr("min(received_at) over (partition by batch_id)"))
             .where("received_at <= _first + interval 24 hours").drop("_first") for name, table in staged.tables().items()}
    counts = [store.row_counts()]
    for given in (type(staged)(**early), staged):
        loads.refresh_mart(store, given)
        counts.append(store.row_counts())
    for name, r in found.items():
        assert r.first_inserted == counts[1][name] - counts[0][name]
        assert r.late_inserted + r.retried_inserted == counts[2][name] - counts[1][name]
    assert found["assessment_results"].late_inserted > 0 and found["learners"].unresolved_rows == 0


@pytest.mark.parametrize("most", [loads.TOUCHED_KEYS, 0])
def test_a_delivery_compares_only_results_of_its_assessments(spark, tiny, monkeypatch, most):
    monkeypatch.setattr(loads, "TOUCHED_KEYS", most)
    store, staged = loads.open_scratch_store(spark, tiny), read_table(spark, tiny, "staged_results")
    one = staged.where(F.col("assessment_name") == staged.where("batch_id > 3 and assessment_name is not null").first().assessment_name)
    item = loads.results_input(store.due_rows("assessment_results", one), store.table("assessments"), store.table("learners"))
    results = store.table("assessment_results")
    compared = loads.keys_to_compare(item, results)
    named = store.table("assessments").join(one, "assessment_name", "left_semi").select("assessment_id")
    assert compared.count() == (results.join(named, "assessment_id", "left_semi") if most else results).count()


def test_a_small_mart_is_compared_without_reading_the_delivery_first(spark, tiny):
    store, staged = loads.open_scratch_store(spark, tiny), read_table(spark, tiny, "staged_results")
    item = loads.results_input(store.due_rows("assessment_results", staged), store.table("assessments"), store.table("learners"))
    item.touched = item.touched.where(F.raise_error(F.lit("the delivery was read")).isNull())
    assert loads.keys_to_compare(item, store.table("assessment_results")).columns == item.key


def test_punctual_rows_are_found_where_they_are_read(spark, tiny):
    staged = read_table(spark, tiny, "staged_results")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = loads.punctual_rows(staged, 24)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
