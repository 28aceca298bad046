"""Quarantine of staged deliveries: every row checked by itself and within its batch.

A row is checked whether or not its key is already stored, so a delivery's
faults are visible before any load runs. Clean rows pass on unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.rules import not_iso_date, out_of_decimal_5_2, too_long
from scorebook.operators.quarantine import Validated, repeated_in_batch, validate_rows
from scorebook.session import scratch_root
from scorebook.sources.store import new_run_id
from scorebook.sources.tables import read_table

MODULE_COLUMNS = ["module_code", "module_name", "topic_area"]
LEARNER_COLUMNS = ["learner_code", "learner_name"]
ASSESSMENT_COLUMNS = ["module_code", "assessment_name", "assessment_date", "max_score", "pass_score"]
RESULT_COLUMNS = ["assessment_name", "learner_code", "score"]


def validate_staged_modules(staged: DataFrame) -> Validated:
    df = staged.withColumn("_repeated", repeated_in_batch(["module_code"]))
    return validate_rows(df, MODULE_COLUMNS, [
        ("missing_code", F.col("module_code").isNull()),
        ("missing_name", F.col("module_name").isNull()),
        ("missing_topic", F.col("topic_area").isNull()),
        ("code_too_long", too_long("module_code", 20)),
        ("name_too_long", too_long("module_name", 100)),
        ("topic_too_long", too_long("topic_area", 100)),
        ("repeated_code", F.col("_repeated")),
    ])


def validate_staged_learners(staged: DataFrame) -> Validated:
    df = staged.withColumn("_repeated", repeated_in_batch(["learner_code"]))
    return validate_rows(df, LEARNER_COLUMNS, [
        ("missing_code", F.col("learner_code").isNull()),
        ("missing_name", F.col("learner_name").isNull()),
        ("code_too_long", too_long("learner_code", 20)),
        ("name_too_long", too_long("learner_name", 100)),
        ("repeated_code", F.col("_repeated")),
    ])


def validate_staged_assessments(staged: DataFrame) -> Validated:
    return validate_rows(staged, ASSESSMENT_COLUMNS, [
        ("missing_module_code", F.col("module_code").isNull()),
        ("missing_name", F.col("assessment_name").isNull()),
        ("missing_date", F.col("assessment_date").isNull()),
        ("missing_max_score", F.col("max_score").isNull()),
        ("missing_pass_score", F.col("pass_score").isNull()),
        ("name_too_long", too_long("assessment_name", 100)),
        ("invalid_date", not_iso_date("assessment_date")),
        ("max_score_out_of_range", out_of_decimal_5_2("max_score")),
        ("pass_score_out_of_range", out_of_decimal_5_2("pass_score")),
    ])


def validate_staged_results(staged: DataFrame, rows: Column | None = None) -> Validated:
    """Check staged results; ``rows`` says how many staged rows each row stands for, one if left out."""
    df = staged.withColumn("_repeated", repeated_in_batch(["assessment_name", "learner_code"], rows=rows))
    return validate_rows(df, RESULT_COLUMNS, [
        ("missing_assessment_name", F.col("assessment_name").isNull()),
        ("missing_learner_code", F.col("learner_code").isNull()),
        ("missing_score", F.col("score").isNull()),
        ("score_out_of_range", out_of_decimal_5_2("score")),
        ("repeated_pair", F.col("_repeated")),
    ], rows=rows)


def save_quarantine(validated: Validated, folder: str, run_id: str | None = None) -> DataFrame:
    """Save the quarantine with reasons as ``<folder>/run-<run_id>``, beside those of earlier runs, and read it back."""
    location = f"{folder.rstrip('/')}/run-{run_id or new_run_id()}"
    validated.quarantine.write.mode("errorifexists").parquet(location)
    return validated.quarantine.sparkSession.read.schema(validated.quarantine.schema).parquet(location)


def _quarantine_of(validated: Validated, columns: list[str]) -> DataFrame:
    saved = save_quarantine(validated, f"{scratch_root(validated.quarantine.sparkSession)}/quarantine")
    return saved.select("batch_id", *columns, "reason", "row_count")


def run_validate_staged_modules(spark: SparkSession, folder: str) -> DataFrame:
    return _quarantine_of(validate_staged_modules(read_table(spark, folder, "staged_modules")), MODULE_COLUMNS)


def run_validate_staged_learners(spark: SparkSession, folder: str) -> DataFrame:
    return _quarantine_of(validate_staged_learners(read_table(spark, folder, "staged_learners")), LEARNER_COLUMNS)


def run_validate_staged_assessments(spark: SparkSession, folder: str) -> DataFrame:
    return _quarantine_of(validate_staged_assessments(read_table(spark, folder, "staged_assessments")),
                          ASSESSMENT_COLUMNS)


def run_validate_staged_results(spark: SparkSession, folder: str) -> DataFrame:
    return _quarantine_of(validate_staged_results(read_table(spark, folder, "staged_results")), RESULT_COLUMNS)
