import datetime as dt
import re

import pytest

from scorebook.plans import loads
from scorebook.sources.tables import read_table
from tests.sequential import fits_5_2, replay, too_long


def fresh_store(spark, folder):
    return loads.open_scratch_store(spark, folder)


def rows(df):
    return [r.asDict() for r in df.collect()]


def iso(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def check_ids(inserted, id_column, start_after):
    ids = [r[id_column] for r in inserted]
    assert len(ids) == len(set(ids))
    assert all(i > start_after for i in ids)


def test_load_learners_equals_sequential_replay(spark, odd):
    store = fresh_store(spark, odd)
    staged = read_table(spark, odd, "staged_learners")
    stored = rows(read_table(spark, odd, "learners"))
    expected, rejected = replay(
        {r["learner_code"] for r in stored}, rows(staged), key=lambda r: r["learner_code"],
        bad=lambda r: r["learner_code"] is None or r["learner_name"] is None
        or too_long(r["learner_code"], 20) or too_long(r["learner_name"], 100),
        repeat_is_bad=True)
    out = loads.load_learners(store, staged)
    got = rows(out.inserted)
    assert sorted((r["learner_code"], r["learner_name"], r["batch_id"]) for r in got) == \
        sorted((r["learner_code"], r["learner_name"], r["batch_id"]) for r in expected)
    assert out.rejected == rejected and rejected
    check_ids(got, "learner_id", max(r["learner_id"] for r in stored))
    again = loads.load_learners(store, staged)
    assert again.inserted.count() == 0
    assert store.table("learners").count() == len(stored) + len(got)


def test_load_learners_ignore_case(spark, odd):
    store = fresh_store(spark, odd)
    staged = read_table(spark, odd, "staged_learners")
    stored = rows(read_table(spark, odd, "learners"))

    def norm(c):
        return None if c is None else c.rstrip(" ").lower()
    expected, _ = replay(
        {norm(r["learner_code"]) for r in stored}, rows(staged), key=lambda r: norm(r["learner_code"]),
        bad=lambda r: r["learner_code"] is None or r["learner_name"] is None
        or too_long(r["learner_code"], 20) or too_long(r["learner_name"], 100),
        repeat_is_bad=True)
    got = rows(loads.load_learners(store, staged, ignore_case=True).inserted)
    assert sorted((r["learner_code"], r["batch_id"]) for r in got) == \
        sorted((r["learner_code"], r["batch_id"]) for r in expected)
    assert len({norm(r["learner_code"]) for r in got}) == len(got)


def test_load_modules_equals_sequential_replay(spark, odd):
    store = fresh_store(spark, odd)
    staged = read_table(spark, odd, "staged_modules")
    stored = rows(read_table(spark, odd, "learning_modules"))
    expected, rejected = replay(
        {r["module_code"] for r in stored}, rows(staged), key=lambda r: r["module_code"],
        bad=lambda r: any(r[c] is None for c in ("module_code", "module_name", "topic_area"))
        or too_long(r["module_code"], 20) or too_long(r["module_name"], 100) or too_long(r["topic_area"], 100),
        repeat_is_bad=True)
    out = loads.load_modules(store, staged)
    got = rows(out.inserted)
    assert sorted((r["module_code"], r["module_name"], r["batch_id"]) for r in got) == \
        sorted((r["module_code"], r["module_name"], r["batch_id"]) for r in expected)
    assert out.rejected == rejected
    check_ids(got, "module_id", max(r["module_id"] for r in stored))


def test_load_assessments_equals_sequential_replay(spark, odd):
    store = fresh_store(spark, odd)
    staged = read_table(spark, odd, "staged_assessments")
    modules = {r["module_code"]: r["module_id"] for r in rows(read_table(spark, odd, "learning_modules"))}
    stored = rows(read_table(spark, odd, "assessments"))
    resolved = [dict(r, module_id=modules[r["module_code"]]) for r in rows(staged) if r["module_code"] in modules]
    expected, rejected = replay(
        {r["assessment_name"] for r in stored}, resolved, key=lambda r: r["assessment_name"],
        bad=lambda r: r["assessment_name"] is None or too_long(r["assessment_name"], 100)
        or iso(r["assessment_date"]) is None or fits_5_2(r["max_score"]) is None
        or fits_5_2(r["pass_score"]) is None,
        repeat_is_bad=False)
    out = loads.load_assessments(store, staged)
    got = rows(out.inserted)
    assert sorted((r["assessment_name"], r["module_id"], r["assessment_date"], r["pass_score"], r["batch_id"])
                  for r in got) == \
        sorted((r["assessment_name"], r["module_id"], iso(r["assessment_date"]), fits_5_2(r["pass_score"]),
                r["batch_id"]) for r in expected)
    assert out.rejected == rejected
    check_ids(got, "assessment_id", max(r["assessment_id"] for r in stored))
    assert out.unresolved.count() == staged.count() - len(resolved)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_load_results_equals_sequential_replay(spark, request, which):
    folder = request.getfixturevalue(which)
    store = fresh_store(spark, folder)
    staged = read_table(spark, folder, "staged_results")
    by_name = {}
    for a in rows(read_table(spark, folder, "assessments")):
        by_name.setdefault(a["assessment_name"], []).append(a)
    learners = {r["learner_code"]: r["learner_id"] for r in rows(read_table(spark, folder, "learners"))}
    stored = rows(read_table(spark, folder, "assessment_results"))
    resolved = [dict(r, assessment_id=a["assessment_id"], learner_id=learners[r["learner_code"]],
                     pass_score=a["pass_score"])
                for r in rows(staged) if r["learner_code"] in learners
                for a in by_name.get(r["assessment_name"], [])]
    expected, rejected = replay(
        {(r["assessment_id"], r["learner_id"]) for r in stored}, resolved,
        key=lambda r: (r["assessment_id"], r["learner_id"]),
        bad=lambda r: r["score"] is None or fits_5_2(r["score"]) is None, repeat_is_bad=True)
    out = loads.load_results(store, staged)
    got = rows(out.inserted)
    assert sorted((r["assessment_id"], r["learner_id"], r["score"], r["passed"], r["batch_id"]) for r in got) == \
        sorted((r["assessment_id"], r["learner_id"], fits_5_2(r["score"]), r["score"] >= r["pass_score"],
                r["batch_id"]) for r in expected)
    assert out.rejected == rejected
    check_ids(got, "result_id", max(r["result_id"] for r in stored))


def test_refresh_twice_changes_nothing(spark, tiny):
    from scorebook.sources.tables import read_staged
    store = fresh_store(spark, tiny)
    first = {r.table_name: r for r in loads.refresh_mart(store, read_staged(spark, tiny)).collect()}
    second = {r.table_name: r for r in loads.refresh_mart(store, read_staged(spark, tiny)).collect()}
    for table, r in second.items():
        assert r.rows_before == r.rows_after == first[table].rows_after
        assert (r.batches_accepted, r.batches_rejected, r.rows_dropped) == \
            (first[table].batches_accepted, first[table].batches_rejected, first[table].rows_dropped)
    assert first["assessment_results"].rows_after > first["assessment_results"].rows_before


def test_batch_ledger_agrees_with_refresh_report(spark, tiny):
    from scorebook.sources.tables import read_staged
    store = fresh_store(spark, tiny)
    ledger = loads.refresh_batch_ledger(store, read_staged(spark, tiny)).collect()
    report = {r.table_name: r for r in loads.refresh_report(store, {t: 0 for t in store.row_counts()},
                                                              store.row_counts()).collect()}
    for table, r in report.items():
        mine = [x for x in ledger if x.table_name == table]
        assert sum(x.accepted for x in mine) == r.batches_accepted
        assert sum(not x.accepted for x in mine) == r.batches_rejected
        assert all(x.inserted_rows == (x.new_rows if x.accepted else 0) for x in mine)
    staged_batches = read_staged(spark, tiny).staged_results.select("batch_id").distinct().count()
    assert len([x for x in ledger if x.table_name == "assessment_results"]) == staged_batches


def test_id_high_water_mark_tracks_base_and_appends(spark, tiny):
    from pyspark.sql import functions as F
    store = fresh_store(spark, tiny)
    base_top = read_table(spark, tiny, "learners").agg(F.max("learner_id")).first()[0]
    assert store.id_high_water("learners") == base_top
    loads.load_learners(store, read_table(spark, tiny, "staged_learners"))
    assert store.id_high_water("learners") == store.table("learners").agg(F.max("learner_id")).first()[0]
