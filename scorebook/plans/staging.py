"""Staged rows on their way into the mart: typed casts, key resolution,
new-row anti joins, pass-flag derivation and dense surrogate ids.

These are the steps each load is made of, exposed as jobs of their own so a
delivery can be inspected before it is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.measures import pass_flag
from scorebook.functions.rules import iso_date, to_decimal_5_2
from scorebook.operators.keys import Resolved, assign_dense_ids, max_id, new_rows, resolve_results
from scorebook.sources.tables import read_table


def type_staged_assessments(staged: DataFrame) -> DataFrame:
    """Staged assessments cast to the mart's types; nulls mark values that do not fit."""
    date = iso_date("assessment_date")
    max_score = to_decimal_5_2("max_score")
    pass_score = to_decimal_5_2("pass_score")
    return staged.select(
        "module_code", "assessment_name",
        date.alias("assessment_date"),
        max_score.alias("max_score"),
        pass_score.alias("pass_score"),
        date.isNotNull().alias("date_ok"),
        (max_score.isNotNull() & pass_score.isNotNull()).alias("scores_ok"),
        "batch_id")


def resolve_business_keys(staged_results: DataFrame, assessments: DataFrame, learners: DataFrame) -> Resolved:
    """Staged results with stored ids and the pass mark; unresolved rows returned apart."""
    resolved = resolve_results(staged_results, assessments, learners)
    return Resolved(
        resolved.rows.select("assessment_id", "learner_id", "pass_score", "score", "batch_id", "received_at"),
        resolved.dropped)


def new_rows_by_key(staged_learners: DataFrame, learners: DataFrame) -> DataFrame:
    """Staged learner rows whose exact code is not stored (null codes included)."""
    return new_rows(staged_learners, learners, ["learner_code"]).select(
        "learner_code", "learner_name", "batch_id", "received_at")


def new_pairs_by_key(staged_results: DataFrame, assessments: DataFrame, learners: DataFrame,
                     results: DataFrame) -> DataFrame:
    """Resolved staged results whose (assessment, learner) pair is not stored."""
    resolved = resolve_results(staged_results, assessments, learners).rows
    return (new_rows(resolved, results, ["assessment_id", "learner_id"])
            .select("assessment_id", "learner_id", "score", "batch_id"))


def derive_pass_flag(staged_results: DataFrame, assessments: DataFrame, learners: DataFrame) -> DataFrame:
    """Resolved results with the stored score and the flag from the unrounded staged score."""
    resolved = resolve_results(staged_results.where(F.col("score").isNotNull()), assessments, learners).rows
    return resolved.select(
        "assessment_id", "learner_id",
        F.col("score").alias("staged_score"),
        to_decimal_5_2("score").alias("score"),
        pass_flag("score", "pass_score").alias("passed"),
        "batch_id")


def assign_surrogate_ids(staged_learners: DataFrame, learners: DataFrame) -> DataFrame:
    """Dense learner ids for new staged codes, in code (UTF-8 byte) order, after the largest id."""
    codes = (staged_learners.select("learner_code").where(F.col("learner_code").isNotNull()).distinct())
    fresh = new_rows(codes, learners, ["learner_code"])
    return assign_dense_ids(fresh, "learner_id", ["learner_code"], max_id(learners, "learner_id"))


def run_type_staged_assessments(spark: SparkSession, folder: str) -> DataFrame:
    return type_staged_assessments(read_table(spark, folder, "staged_assessments"))


def run_resolve_business_keys(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_business_keys(read_table(spark, folder, "staged_results"),
                                 read_table(spark, folder, "assessments"),
                                 read_table(spark, folder, "learners")).rows


def run_new_rows_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return new_rows_by_key(read_table(spark, folder, "staged_learners"), read_table(spark, folder, "learners"))


def run_new_pairs_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return new_pairs_by_key(read_table(spark, folder, "staged_results"), read_table(spark, folder, "assessments"),
                            read_table(spark, folder, "learners"), read_table(spark, folder, "assessment_results"))


def run_derive_pass_flag(spark: SparkSession, folder: str) -> DataFrame:
    return derive_pass_flag(read_table(spark, folder, "staged_results"), read_table(spark, folder, "assessments"),
                            read_table(spark, folder, "learners"))


def run_assign_surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    return assign_surrogate_ids(read_table(spark, folder, "staged_learners"), read_table(spark, folder, "learners"))
