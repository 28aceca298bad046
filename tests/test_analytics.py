import math

import pytest

from scorebook.plans import analytics, reference_sql
from scorebook.sources.tables import read_mart
from tests.oracle import assert_same_rows, duck

EXACT = ["learner_rank_in_assessment", "top_learners_by_module", "learner_cumulative_progress",
         "rolling_module_pass_rate", "score_band_histogram", "module_score_median", "prerequisite_pass_rates"]


@pytest.mark.parametrize("name", EXACT)
def test_analytics_match_reference_sql(spark, tiny, name):
    assert_same_rows(getattr(analytics, f"run_{name}")(spark, tiny), tiny, reference_sql(name))


def module_scores(folder):
    rows = duck(folder).execute(
        "SELECT m.module_code, r.score FROM assessment_results r JOIN assessments a USING (assessment_id) "
        "JOIN learning_modules m USING (module_id)").fetchall()
    out = {}
    for code, score in rows:
        out.setdefault(code, []).append(score)
    return {k: sorted(v) for k, v in out.items()}


def test_approx_quantiles_within_rank_error(spark, small):
    scores = module_scores(small)
    got = analytics.run_approx_module_score_quantiles(spark, small).collect()
    assert {r.module_code for r in got} == set(scores)
    for r in got:
        values = scores[r.module_code]
        n = len(values)
        assert r.result_count == n
        assert r.p25 <= r.p50 <= r.p75 <= r.p90
        slack = math.ceil(0.01 * n)
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)]:
            target = max(1, math.ceil(q * n))
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert v in values[lo - 1:hi], (r.module_code, q, v)


def test_approx_distinct_learners_within_five_percent(spark, small):
    con = duck(small)
    exact = dict(((lvl, name), (d, n)) for lvl, name, d, n in con.execute(
        "SELECT 'module', m.module_code, COUNT(DISTINCT r.learner_id), COUNT(*) FROM assessment_results r "
        "JOIN assessments a USING (assessment_id) JOIN learning_modules m USING (module_id) GROUP BY 2 "
        "UNION ALL SELECT 'topic', m.topic_area, COUNT(DISTINCT r.learner_id), COUNT(*) FROM assessment_results r "
        "JOIN assessments a USING (assessment_id) JOIN learning_modules m USING (module_id) GROUP BY 2").fetchall())
    got = analytics.run_approx_distinct_learners(spark, small).collect()
    assert {(r.level, r.name) for r in got} == set(exact)
    for r in got:
        d, n = exact[(r.level, r.name)]
        assert r.result_count == n
        assert abs(r.approx_learners - d) <= 0.05 * d
        assert r.approx_learners <= n * 1.05


def test_sample_is_stratified_uniform_and_repeatable(spark, tiny):
    first = analytics.run_sample_results_for_review(spark, tiny)
    rows = first.collect()
    sizes = dict(duck(tiny).execute(
        "SELECT m.module_code, COUNT(*) FROM assessment_results r JOIN assessments a USING (assessment_id) "
        "JOIN learning_modules m USING (module_id) GROUP BY 1").fetchall())
    per_module = {}
    for r in rows:
        per_module[r.module_code] = per_module.get(r.module_code, 0) + 1
    assert per_module == {k: min(20, v) for k, v in sizes.items()}
    assert len({r.result_id for r in rows}) == len(rows)
    truth = {r[0]: r[1:] for r in duck(tiny).execute(
        "SELECT result_id, score, passed FROM assessment_results").fetchall()}
    assert all((r.score, r.passed) == truth[r.result_id] for r in rows)
    again = analytics.run_sample_results_for_review(spark, tiny).collect()
    assert sorted(r.result_id for r in again) == sorted(r.result_id for r in rows)
    other = analytics.sample_results_for_review(read_mart(spark, tiny), seed=7).collect()
    assert sorted(r.result_id for r in other) != sorted(r.result_id for r in rows)
