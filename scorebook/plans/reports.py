"""Reports over the mart: result detail, KPIs per module, learner, assessment,
topic, month and learner-module pair, and module target status.

Every KPI is computed by aggregating the fact table first, on its own foreign
key, and joining dimensions to the aggregate. The fact rows never meet a join:
partial aggregation collapses the hot onboarding assessment inside each map
task, and the joins run over one row per assessment instead of one per result.
Counts, sums and pass counts merge exactly across the coarser groupings.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.measures import (
    TARGET_PASS_RATE, kpi_sums, mean_score, merge_kpi_sums, pass_rate, target_status,
    below_target,
)
from scorebook.operators.keys import join_parent, join_path
from scorebook.sources.tables import Mart, read_mart

OVERVIEW_COLUMNS = ["module_code", "module_name", "topic_area", "assessment_name",
                    "assessment_date", "learner_code", "learner_name", "score", "passed"]
OVERVIEW_SCHEMA = ("module_code string, module_name string, topic_area string, assessment_name string, assessment_date date,"
                   " learner_code string, learner_name string, score decimal(5,2), passed boolean")


def results_by_assessment(results: DataFrame) -> DataFrame:
    """Additive KPI sums per assessment_id (partial aggregation before any shuffle)."""
    return results.groupBy("assessment_id").agg(*kpi_sums())


def results_with_module(mart: Mart) -> DataFrame:
    """Per-assessment sums joined to the assessment and its module."""
    assessments = mart.assessments.select(
        "assessment_id", "module_id", "assessment_name", "assessment_date", "max_score", "pass_score")
    modules = mart.learning_modules.select("module_id", "module_code", "module_name", "topic_area")
    return (results_by_assessment(mart.assessment_results)
            .join(assessments, "assessment_id")
            .join(modules, "module_id"))


def module_sums(mart: Mart) -> DataFrame:
    return (results_with_module(mart)
            .groupBy("module_code", "module_name")
            .agg(*merge_kpi_sums()))


def overview_rows(mart: Mart) -> DataFrame:
    """Every result with module, assessment and learner context, in no order."""
    results = mart.assessment_results.select("assessment_id", "learner_id", "score", "passed")
    assessments = mart.assessments.select("assessment_id", "module_id", "assessment_name", "assessment_date")
    modules = mart.learning_modules.select("module_id", "module_code", "module_name", "topic_area")
    learners = mart.learners.select("learner_id", "learner_code", "learner_name")
    # Learners first: the results are still narrow when they move to them, the largest of the three.
    return (join_path(results, [(learners, "learner_id"), (assessments, "assessment_id"), (modules, "module_id")])
            .select(*OVERVIEW_COLUMNS))


def results_overview(mart: Mart) -> DataFrame:
    """Every result with module, assessment and learner context, in date, module, learner order."""
    return overview_rows(mart).orderBy("assessment_date", "module_code", "learner_code", "assessment_name")


def module_kpis(mart: Mart) -> DataFrame:
    """Per module with results: count, exact average, passes and pass rate."""
    return (module_sums(mart)
            .select("module_code", "module_name", "result_count",
                    mean_score().alias("average_score"), "passed_count",
                    pass_rate().alias("pass_rate_percent"))
            .orderBy(F.desc("pass_rate_percent"), F.desc("average_score"), "module_code"))


def learner_performance(mart: Mart) -> DataFrame:
    """Per learner with results: taken, exact average, passed and failed counts."""
    learners = mart.learners.select("learner_id", "learner_code", "learner_name")
    return (join_parent(mart.assessment_results.groupBy("learner_id").agg(*kpi_sums()), learners, "learner_id")
            .select("learner_code", "learner_name",
                    F.col("result_count").alias("assessments_taken"),
                    mean_score().alias("average_score"),
                    F.col("passed_count").alias("passed_assessments"),
                    F.col("failed_count").alias("failed_assessments"))
            .orderBy(F.desc("average_score"), "learner_code"))


def module_target_status_at(mart: Mart, target: Decimal | str = TARGET_PASS_RATE) -> DataFrame:
    """Every module with results labelled against a target pass rate (percent, two places)."""
    t = F.lit(Decimal(str(target))).cast("decimal(5,2)")
    return (module_sums(mart)
            .select("module_code", "module_name", "result_count",
                    pass_rate().alias("pass_rate_percent"),
                    target_status("passed_count", "result_count", t).alias("status"),
                    t.alias("target"))
            .orderBy("pass_rate_percent", "module_code"))


def module_target_status(mart: Mart) -> DataFrame:
    """Every module with results labelled against the 80 percent target; none is filtered."""
    return module_target_status_at(mart, TARGET_PASS_RATE).drop("target")


def modules_below_target(mart: Mart, target: Decimal | str = TARGET_PASS_RATE) -> DataFrame:
    """Only the modules whose unrounded pass rate is strictly below the target."""
    return (module_sums(mart)
            .where(below_target("passed_count", "result_count", Decimal(str(target))))
            .select("module_code", "module_name", "result_count", "passed_count",
                    pass_rate().alias("pass_rate_percent"))
            .orderBy("pass_rate_percent", "module_code"))


def assessment_kpis(mart: Mart) -> DataFrame:
    """Per assessment (by id) with results: count, exact average, passes and rate."""
    return (results_with_module(mart)
            .select("assessment_id", "assessment_name", "module_code", "assessment_date",
                    "max_score", "pass_score", "result_count",
                    mean_score().alias("average_score"), "passed_count",
                    pass_rate().alias("pass_rate_percent"))
            .orderBy("assessment_date", "assessment_id"))


def topic_area_kpis(mart: Mart) -> DataFrame:
    """Per topic area as stored: modules with results, count, average, passes, rate."""
    return (results_with_module(mart)
            .groupBy("topic_area")
            .agg(F.count_distinct("module_id").alias("module_count"), *merge_kpi_sums())
            .select("topic_area", "module_count", "result_count",
                    mean_score().alias("average_score"), "passed_count",
                    pass_rate().alias("pass_rate_percent"))
            .orderBy(F.desc("pass_rate_percent"), "topic_area"))


def monthly_module_kpis(mart: Mart) -> DataFrame:
    """Per module and calendar month of the assessment date."""
    return (results_with_module(mart)
            .withColumn("month", F.trunc("assessment_date", "month"))
            .groupBy("module_code", "month")
            .agg(*merge_kpi_sums())
            .select("module_code", "month", "result_count",
                    mean_score().alias("average_score"), "passed_count",
                    pass_rate().alias("pass_rate_percent"))
            .orderBy("module_code", "month"))


def learner_module_sums(mart: Mart) -> DataFrame:
    """KPI sums per (learner_id, module_id): the fact is reduced per (assessment, learner) pair
    only by the join to the small assessment dimension, then aggregated once."""
    assessments = mart.assessments.select("assessment_id", "module_id")
    return (mart.assessment_results.select("assessment_id", "learner_id", "score", "passed")
            .join(assessments, "assessment_id")
            .groupBy("learner_id", "module_id")
            .agg(*kpi_sums()))


def learner_module_kpis(mart: Mart) -> DataFrame:
    """Per learner and module: results taken, exact average, passes, failures, all passed."""
    learners = mart.learners.select("learner_id", "learner_code")
    modules = mart.learning_modules.select("module_id", "module_code")
    return (learner_module_sums(mart)
            .join(learners, "learner_id")
            .join(modules, "module_id")
            .select("learner_code", "module_code",
                    F.col("result_count").alias("results_taken"),
                    mean_score().alias("average_score"),
                    "passed_count", "failed_count",
                    (F.col("failed_count") == 0).alias("all_passed"))
            .orderBy("learner_code", "module_code"))


def run_results_overview(spark: SparkSession, folder: str) -> DataFrame:
    return results_overview(read_mart(spark, folder))


def run_module_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return module_kpis(read_mart(spark, folder))


def run_learner_performance(spark: SparkSession, folder: str) -> DataFrame:
    return learner_performance(read_mart(spark, folder))


def run_module_target_status(spark: SparkSession, folder: str) -> DataFrame:
    return module_target_status(read_mart(spark, folder))


def run_module_target_status_at(spark: SparkSession, folder: str) -> DataFrame:
    return module_target_status_at(read_mart(spark, folder), TARGET_PASS_RATE)


def run_modules_below_target(spark: SparkSession, folder: str) -> DataFrame:
    return modules_below_target(read_mart(spark, folder))


def run_assessment_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return assessment_kpis(read_mart(spark, folder))


def run_topic_area_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return topic_area_kpis(read_mart(spark, folder))


def run_monthly_module_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_module_kpis(read_mart(spark, folder))


def run_learner_module_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return learner_module_kpis(read_mart(spark, folder))
