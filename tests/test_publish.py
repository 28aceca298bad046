import shutil

from scorebook.plans import loads, publish, reference_sql
from scorebook.sources.tables import read_mart, read_staged
from tests.oracle import assert_same_rows, duck


def test_publish_replaces_previous_versions(spark, tiny):
    store = publish.scratch_store(spark, tiny, database=True)
    mart = read_mart(spark, tiny)
    first = {r.table_name: r.row_count for r in publish.publish_report_tables(store, mart).collect()}
    second = {r.table_name: r.row_count for r in publish.publish_report_tables(store, mart).collect()}
    assert first == second
    assert first["results_overview"] == duck(tiny).execute("SELECT COUNT(*) FROM assessment_results").fetchone()[0]
    assert spark.table(f"{store.database}.module_kpis").count() == first["module_kpis"]


def test_export_partitioned_by_month_and_replaced(spark, tiny, tmp_path):
    mart = read_mart(spark, tiny)
    folder = str(tmp_path / "export")
    publish.export_results_overview(mart, folder)
    back = publish.export_results_overview(mart, folder)
    sql = ("SELECT *, strftime(assessment_date, '%Y-%m') AS assessment_month FROM ("
           + reference_sql("results_overview") + ")")
    assert_same_rows(back.select(*publish.reports.OVERVIEW_COLUMNS, "assessment_month"), tiny, sql)
    months = {p.name for p in (tmp_path / "export").glob("run-*/assessment_month=*")}
    assert len(months) >= 2


def test_nightly_run_twice_changes_no_mart_row(spark, tiny):
    store = publish.scratch_store(spark, tiny, database=True)
    staged = read_staged(spark, tiny)
    first = sorted(publish.nightly_run(store, staged).collect())
    counts = store.row_counts()
    second = sorted(publish.nightly_run(store, staged).collect())
    assert first == second
    assert store.row_counts() == counts
    assert {r.report_name for r in first} == set(publish.REPORTS)


def test_published_counts_match_reference_sql(spark, tiny):
    assert_same_rows(publish.run_publish_report_tables(spark, tiny), tiny, reference_sql("publish_report_tables"))


def test_export_matches_reference_sql(spark, tiny):
    assert_same_rows(publish.run_export_results_overview(spark, tiny), tiny, reference_sql("export_results_overview"))


def test_command_line_fails_with_status_one(spark, tmp_path):
    from scorebook.__main__ import main
    missing = str(tmp_path / "no-such-deliveries")
    assert main(["nightly", "--store", str(tmp_path / "store"), "--staged", missing]) == 1


def test_command_line_runs_nightly(spark, tiny, tmp_path, capsys):
    from scorebook.__main__ import main
    assert main(["nightly", "--store", str(tmp_path / "store"), "--staged", tiny, "--base", tiny,
                 "--database", "nightly_cli"]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == set(publish.REPORTS)


def test_existing_mart_is_kept_and_readable_by_name(spark, tiny):
    store = publish.scratch_store(spark, tiny, database=True)
    first, second = (sorted(publish.provision_mart(store).collect()) for _ in range(2))
    assert first == second and len(first) == 18
    for name, table in read_mart(spark, tiny).tables().items():
        assert spark.table(f"{store.database}.{name}").exceptAll(table).isEmpty()
        assert {r.row_count for r in first if r.table_name == name} == {table.count()}


def test_transcripts_hold_every_result_in_date_order(spark, tiny, tmp_path):
    mart = read_mart(spark, tiny)
    publish.export_learner_transcripts(mart, str(tmp_path))
    documents = publish.export_learner_transcripts(mart, str(tmp_path)).collect()
    want = duck(tiny).execute("""
        SELECT learner_id, module_name, assessment_name, assessment_date, score, max_score, passed
        FROM assessment_results JOIN assessments USING (assessment_id) JOIN learning_modules USING (module_id)
        JOIN learners USING (learner_id)
        ORDER BY learner_id, assessment_date, assessment_name, assessment_id, result_id""").fetchall()
    documents.sort(key=lambda d: d.learner_id)
    assert [(d.learner_id, *r) for d in documents for r in d.results] == want
