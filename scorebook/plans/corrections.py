"""Corrections of stored scores by results that were sent again.

Loads insert only: a result sent again with another score is not taken up
there. This job takes it up on request, keeps the replaced score and reports
deliveries that contradict themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.measures import pass_flag
from scorebook.functions.rules import to_decimal_5_2
from scorebook.operators.keys import resolve_results
from scorebook.plans.loads import open_scratch_store
from scorebook.sources.store import MartStore, new_run_id
from scorebook.sources.tables import read_table

PAIR = ["assessment_id", "learner_id"]


def resent_scores(staged_results: DataFrame, assessments: DataFrame, learners: DataFrame) -> DataFrame:
    """Per resolved pair, what its latest batch says: ``batch_id``, ``score``, ``highest`` (another one: a conflict), ``pass_score``."""
    usable = resolve_results(staged_results, assessments, learners).rows.where(to_decimal_5_2("score").isNotNull())
    latest = F.max_by(F.struct("batch_id", "score", "highest", "pass_score"), "batch_id")
    return (usable.groupBy(*PAIR, "batch_id")
            .agg(F.min("score").alias("score"), F.max("score").alias("highest"), F.max("pass_score").alias("pass_score"))
            .groupBy(*PAIR).agg(latest.alias("_latest")).select(*PAIR, "_latest.*"))


def apply_score_corrections(store: MartStore, staged_results: DataFrame) -> DataFrame:
    """Replace stored scores by the latest ones sent, with the pass flag derived anew; one row per corrected result.

    A pair whose latest batch has several scores is recorded as a conflict and
    has the score first stored, and so has one whose latest score rounds to
    that. A second run corrects nothing. Deliveries can also be applied one
    after another, in the order of their batches: the outcome is the same.
    """
    with store.writing():
        resent = resent_scores(staged_results, store.table("assessments"), store.table("learners"))
        compared = store.results_as_stored().join(resent.withColumnRenamed("score", "resent_score"), PAIR)
        conflict = F.col("resent_score") != F.col("highest")
        new_score = to_decimal_5_2("resent_score")
        first = conflict | new_score.eqNullSafe(F.col("first_score"))
        decided = compared.select(
            "result_id", *PAIR, F.col("score").alias("old_score"), F.when(first, F.col("first_score")).otherwise(new_score).alias("new_score"),
            F.col("passed").alias("old_passed"),
            F.when(first, F.col("first_passed")).otherwise(pass_flag("resent_score", "pass_score")).alias("new_passed"), "batch_id",
            conflict.alias("conflict"), F.col("resent_score").alias("lowest"), "highest")
        changed = ~F.struct("old_score", "old_passed").eqNullSafe(F.struct(F.col("new_score"), F.col("new_passed")))
        return store.correct_scores(decided.where(changed | F.col("conflict")), new_run_id())


def run_apply_score_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return apply_score_corrections(open_scratch_store(spark, folder), read_table(spark, folder, "staged_results"))
