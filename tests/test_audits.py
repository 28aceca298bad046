import pytest

from scorebook.plans import audits, reference_sql, validation
from scorebook.sources.tables import read_table
from tests.oracle import assert_same_rows

AUDITS = ["check_primary_key", "check_unique_key", "check_unique_pair", "check_foreign_keys",
          "check_not_null", "check_domain", "audit_mart_integrity", "pass_flag_mismatches",
          "scores_outside_range", "duplicate_assessment_names", "fanout_staged_results",
          "modules_without_results", "learners_without_results", "unresolved_staged_results",
          "batch_key_collisions", "ignored_score_corrections", "late_staged_rows",
          "stale_late_rows", "suggest_key_repairs"]
VALIDATIONS = ["validate_staged_modules", "validate_staged_learners", "validate_staged_assessments",
               "validate_staged_results"]


@pytest.mark.parametrize("name", AUDITS)
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_audit_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(audits, f"run_{name}")(spark, folder), folder, reference_sql(name))


@pytest.mark.parametrize("table", ["modules", "learners", "assessments", "results"])
def test_clean_and_quarantined_rows_are_all_staged_rows(spark, odd, tmp_path, table):
    staged = read_table(spark, odd, f"staged_{table}")
    checked = getattr(validation, f"validate_staged_{table}")(staged)
    first = validation.save_quarantine(checked, str(tmp_path))
    saved = validation.save_quarantine(checked, str(tmp_path))
    assert first.exceptAll(saved).isEmpty() and saved.exceptAll(checked.quarantine).isEmpty()
    # A faulty row stands once per reason; each reason counts all equal rows, so the largest count is theirs.
    values = [c for c in saved.columns if c not in ("reason", "row_count")]
    faulty = saved.groupBy(*values).agg({"row_count": "max"}).groupBy().sum().first()
    assert checked.clean.columns == staged.columns
    assert checked.clean.count() + faulty["sum(max(row_count))"] == staged.count()
