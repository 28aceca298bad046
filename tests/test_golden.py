"""Golden results on a small seed loaded through the four loads from an empty store."""

import datetime as dt
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from scorebook.functions.measures import exact_mean, percent, target_status
from scorebook.plans import loads, reports
from scorebook.sources.specs import STAGED_SCHEMAS
from scorebook.sources.store import MartStore
from scorebook.sources.tables import Mart

# A seed made up for these tests: (module, name, topic), then (assessment, module, date, maximum, pass mark, scores by learner).
MODULES = [("KNOT", "Knots and splices", "Sailing"), ("TIDE", "Tides and currents", "Sailing"), ("RYE", "Rye sourdough", "Baking")]
ASSESSMENTS = [
    ("Bowline against the clock", "KNOT", "2024-03-04", 20, 12, {"ada": "12.00", "bo": "19.50", "cy": "11.75", "di": "20.00"}),
    ("Splicing three strands", "KNOT", "2024-05-13", 50, 25, {"ada": "25.25", "cy": "31.00", "di": "48.50"}),
    ("Reading a tide table", "TIDE", "2024-04-22", 100, 60, {"ada": "60.00", "bo": "97.25", "di": "71.00", "eve": "88.50"}),
    ("Starter, day five", "RYE", "2024-06-17", 10, 5, {"bo": "4.75", "cy": "9.50", "di": "5.00", "ada": "8.25", "eve": "6.00"}),
]
LEARNERS = ["ada", "bo", "cy", "di", "eve"]
ARRIVED = dt.datetime(2025, 12, 31, 12, 0)
# (module, learner, score, passed), worked out from the seed.
RESULTS = [(module, learner, Decimal(score), Decimal(score) >= mark)
           for _, module, _, _, mark, scores in ASSESSMENTS for learner, score in scores.items()]


def half_up(value, places):
    return Decimal(value.numerator * 10**places * 2 + value.denominator).__floordiv__(2 * value.denominator).scaleb(-places)


def summary(key):
    """By hand: key, count, mean score, passes and pass rate."""
    groups = {}
    for row in RESULTS:
        groups.setdefault(row[key], []).append(row)
    return {k: (len(rows), half_up(sum(Fraction(r[2]) for r in rows) / len(rows), 6), sum(r[3] for r in rows),
                half_up(Fraction(100 * sum(r[3] for r in rows), len(rows)), 2)) for k, rows in groups.items()}


@pytest.fixture(scope="module")
def seeded(spark, tmp_path_factory):
    store = MartStore(spark, str(tmp_path_factory.mktemp("seed-store")))
    store.provision()
    staged = lambda name, rows: spark.createDataFrame([(*r, 1, ARRIVED) for r in rows], STAGED_SCHEMAS[name])
    loads.load_modules(store, staged("staged_modules", MODULES))
    loads.load_learners(store, staged("staged_learners", [(name, name.title()) for name in LEARNERS]))
    loads.load_assessments(store, staged("staged_assessments", [(m, a, d, Decimal(top), Decimal(mark))
                                                                for a, m, d, top, mark, _ in ASSESSMENTS]))
    results = staged("staged_results", [(a, name, Decimal(score)) for a, *_, scores in ASSESSMENTS for name, score in scores.items()])
    loads.load_results(store, results)
    version = store.latest()
    assert loads.load_results(store, results).inserted.count() == 0
    assert store.latest() == version
    return Mart(**{n: store.table(n) for n in ("learning_modules", "learners", "assessments", "assessment_results")})


def test_ids_are_dense_from_one(seeded):
    assert sorted(r.module_id for r in seeded.learning_modules.collect()) == [1, 2, 3]
    assert sorted(r.result_id for r in seeded.assessment_results.collect()) == list(range(1, 17))


def test_results_overview(seeded):
    rows = reports.results_overview(seeded).collect()
    assert sorted((r.module_code, r.learner_code, r.score, r.passed) for r in rows) == sorted(RESULTS)
    assert [r.assessment_date for r in rows] == sorted(r.assessment_date for r in rows)


def test_module_kpis(seeded):
    got = {r.module_code: (r.result_count, r.average_score, r.passed_count, r.pass_rate_percent)
           for r in reports.module_kpis(seeded).collect()}
    assert got == summary(0)
    assert list(got) == ["TIDE", "KNOT", "RYE"]


def test_learner_performance(seeded):
    got = [(r.learner_code, r.assessments_taken, r.average_score, r.passed_assessments) for r in reports.learner_performance(seeded).collect()]
    want = summary(1)
    assert {k: v for k, *v in got} == {k: list(v[:3]) for k, v in want.items()}
    assert [r[2] for r in got] == sorted((r[2] for r in got), reverse=True)


def test_module_target_status(seeded):
    got = [(r.module_code, r.pass_rate_percent, r.status) for r in reports.module_target_status(seeded).collect()]
    assert got == [("RYE", Decimal("80.00"), "On target"), ("KNOT", Decimal("85.71"), "On target"), ("TIDE", Decimal("100.00"), "On target")]
    at = {r.module_code: r.status for r in reports.module_target_status_at(seeded, Decimal("85.72")).collect()}
    assert at == {"RYE": "Below target", "KNOT": "Below target", "TIDE": "On target"}


def test_means_of_ready_made_sums(spark):
    rows = [(Decimal("20000000000000.00"), 300_000_000_000), (Decimal("30008571030.06"), 1_000_000_007), (Decimal("-1.00"), 8),
            (Decimal("5.00"), 0)]
    got = spark.createDataFrame(rows, "total decimal(38,2), n bigint").select(exact_mean("total", "n").alias("m")).collect()
    signed = lambda t, n: half_up(Fraction(abs(t)) / n, 6).copy_sign(t)
    assert [r.m for r in got] == [signed(*r) if r[1] else None for r in rows]


def test_boundaries_of_the_measures(spark):
    df = spark.createDataFrame([(19999, 25000), (1, 32), (20000, 25000)], "p bigint, n bigint")
    got = df.select(percent("p", "n").alias("rate"), target_status("p", "n").alias("status")).collect()
    assert [(r.rate, r.status) for r in got] == [(Decimal("80.00"), "Below target"),
                                                 (Decimal("3.13"), "Below target"),
                                                 (Decimal("80.00"), "On target")]


def test_exact_mean_rounds_ties_half_up(spark):
    scores = [(Decimal("60.00"),)] * 159 + [(Decimal("0.09"),)]
    df = spark.createDataFrame(scores, "score decimal(5,2)")
    mean = df.agg(exact_mean(F.sum("score"), F.count("score")).alias("m")).first().m
    assert mean == Decimal("59.625563")


def test_pass_flag_uses_the_unrounded_staged_score(spark, tmp_path):
    store = MartStore(spark, str(tmp_path / "store"))
    store.provision()
    store.append("learners", spark.createDataFrame([(1, "L1", "One"), (2, "L2", "Two"), (3, "L3", "Three")],
                                                   "learner_id bigint, learner_code string, learner_name string"))
    store.append("assessments", spark.createDataFrame(
        [(1, 1, "Quiz", dt.date(2025, 1, 1), Decimal("100.00"), Decimal("50.00"))],
        "assessment_id bigint, module_id bigint, assessment_name string, assessment_date date, "
        "max_score decimal(5,2), pass_score decimal(5,2)"))
    staged = spark.createDataFrame(
        [("Quiz", "L1", Decimal("50.000"), 1, ARRIVED), ("Quiz", "L2", Decimal("49.990"), 1, ARRIVED),
         ("Quiz", "L3", Decimal("49.995"), 1, ARRIVED)], STAGED_SCHEMAS["staged_results"])
    got = {r.learner_id: (r.score, r.passed) for r in loads.load_results(store, staged).inserted.collect()}
    assert got == {1: (Decimal("50.00"), True), 2: (Decimal("49.99"), False), 3: (Decimal("50.00"), False)}
