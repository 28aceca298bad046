import pytest

from scorebook.plans import corrections, reference_sql
from scorebook.sources.store import MartStore
from scorebook.sources.tables import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_corrections_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(corrections.run_apply_score_corrections(spark, folder), folder, reference_sql("apply_score_corrections"))


def test_corrected_scores_are_stored_once_and_readable_by_name(spark, tiny, tmp_path):
    store = MartStore(spark, str(tmp_path), database="corrected_scores", base=tiny)
    store.provision()
    before = store.table("assessment_results").count()
    staged = read_table(spark, tiny, "staged_results")
    changed = {r.result_id: (r.new_score, r.new_passed) for r in corrections.apply_score_corrections(store, staged).collect()}
    assert changed
    for results in (store.table("assessment_results"), spark.table("corrected_scores.assessment_results")):
        rows = {r.result_id: (r.score, r.passed) for r in results.collect()}
        assert len(rows) == before and changed.items() <= rows.items()
    assert corrections.apply_score_corrections(store, staged).isEmpty()
