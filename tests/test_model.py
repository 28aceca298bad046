import math

import numpy as np
import pytest

from scorebook.plans import model
from scorebook.sources.tables import read_mart
from tests.oracle import duck


def brute_force_rasch(rows, rounds, ridge):
    a_ids = sorted({r[0] for r in rows})
    l_ids = sorted({r[1] for r in rows})
    ai = {a: i for i, a in enumerate(a_ids)}
    li = {l: i for i, l in enumerate(l_ids)}
    A = np.array([ai[r[0]] for r in rows])
    L = np.array([li[r[1]] for r in rows])
    y = np.array([1.0 if r[2] else 0.0 for r in rows])
    def logit(passes, counts):
        rate = (passes + 0.5) / (counts + 1.0)
        return np.log(rate / (1 - rate))
    d = -logit(np.bincount(A, y, len(a_ids)), np.bincount(A, None, len(a_ids)))
    a = logit(np.bincount(L, y, len(l_ids)), np.bincount(L, None, len(l_ids)))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(a[L] - d[A])))
        g = np.bincount(L, y - p, len(l_ids))
        h = np.bincount(L, p * (1 - p), len(l_ids))
        a = a + (g - ridge * a) / (h + ridge)
        p = 1 / (1 + np.exp(-(a[L] - d[A])))
        g = np.bincount(A, p - y, len(a_ids))
        h = np.bincount(A, p * (1 - p), len(a_ids))
        d = d + (g - ridge * d) / (h + ridge)
    return dict(zip(a_ids, d))


def test_calibration_equals_brute_force(spark, tiny):
    rows = duck(tiny).execute("SELECT assessment_id, learner_id, passed FROM assessment_results").fetchall()
    fit = model.calibrate(read_mart(spark, tiny).assessment_results, max_rounds=6, tolerance=0.0, ridge=0.5)
    want = brute_force_rasch(rows, 6, 0.5)
    got = {r.assessment_id: r.difficulty for r in fit.difficulties.collect()}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def test_calibration_converges_and_orders_by_pass_rate(spark, tiny):
    out = model.run_assessment_difficulty_calibration(spark, tiny).collect()
    assert all(r.converged for r in out)
    rate = {r.assessment_id: r.passed_count / r.result_count for r in out}
    diff = {r.assessment_id: r.difficulty for r in out}
    ids = sorted(rate)
    corr = np.corrcoef([rate[i] for i in ids], [diff[i] for i in ids])[0, 1]
    assert corr < -0.5


def test_prediction_beats_chance_on_held_out_results(spark, small):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F
    scored = model.run_predict_pass_outcome(spark, small)
    assert scored.count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="pass_probability", labelCol="label").evaluate(
        scored.withColumn("label", F.col("passed").cast("double")))
    assert auc > 0.6


def test_abilities_follow_pass_counts(spark, tiny):
    out = model.run_learner_ability_estimates(spark, tiny).collect()
    assert len({r.learner_id for r in out}) == len(out)
    best = max(out, key=lambda r: r.ability)
    worst = min(out, key=lambda r: r.ability)
    assert best.passed_count / best.result_count >= worst.passed_count / worst.result_count


def test_calibration_equals_plain_newton_steps(spark):
    """Made-up results, some without a learner or an assessment: those count for the start only."""
    made = [(a if (a + u) % 11 else None, u if (a * u) % 13 != 5 else None, (a * 7 + u * 5) % 9 > a % 4) for a in range(1, 7) for u in range(1, 31)]
    fit = model.calibrate(spark.createDataFrame(made, "assessment_id long, learner_id long, passed boolean"), max_rounds=3, tolerance=0.0)

    def start(side, sign):
        groups = {k: [r[2] for r in made if r[side] == k] for k in {r[side] for r in made}}
        return {k: sign * math.log((sum(y) + 0.5) / (len(y) - sum(y) + 0.5)) for k, y in groups.items()}

    hard, able = start(0, -1), start(1, 1)
    pairs = [r for r in made if r[0] is not None and r[1] is not None]
    for _ in range(3):
        for side, own, sign in ((1, able, 1), (0, hard, -1)):
            new = {}
            for k in {r[side] for r in pairs}:
                p = [(r[2], 1 / (1 + math.exp(hard[r[0]] - able[r[1]]))) for r in pairs if r[side] == k]
                new[k] = own[k] + (sign * sum(y - q for y, q in p) - 0.5 * own[k]) / (sum(q * (1 - q) for _, q in p) + 0.5)
            own.clear()
            own.update(new)
    assert {r.assessment_id: r.difficulty for r in fit.difficulties.collect()} == pytest.approx(hard)
    assert {r.learner_id: r.ability for r in fit.abilities.collect()} == pytest.approx(able)


def test_calibration_is_the_same_with_difficulties_copied_or_sent(spark, tiny, monkeypatch):
    results = read_mart(spark, tiny).assessment_results
    copied = model.calibrate(results, max_rounds=3, tolerance=0.0)
    monkeypatch.setattr(model, "COPIED_DIFFICULTIES", 0)
    sent = model.calibrate(results, max_rounds=3, tolerance=0.0)
    for side, key, name in (("difficulties", "assessment_id", "difficulty"), ("abilities", "learner_id", "ability")):
        one, other = ({r[key]: r[name] for r in getattr(fit, side).collect()} for fit in (copied, sent))
        assert one == pytest.approx(other)


def test_results_stay_with_their_learners_for_copied_difficulties(spark, capsys):
    """Made-up results, kept by learner: only the difficulties travel before abilities are summed up."""
    results = spark.range(1000).selectExpr("id % 7 as assessment_id", "id % 90 as learner_id").repartition(4, "learner_id").persist()
    assert results.count() == 1000
    difficulty = spark.range(7).selectExpr("id as assessment_id", "id / 7 as difficulty")
    moved = {}
    for copied in (True, False):
        sums = model.with_difficulties(results, difficulty, copied).groupBy("learner_id").sum("difficulty")
        capsys.readouterr()
        sums.explain()
        moved[copied] = capsys.readouterr().out.split("InMemoryRelation")[0].count("Exchange hashpartitioning")
        assert sums.count() == 90
    results.unpersist()
    assert moved[True] == 0 < moved[False]
