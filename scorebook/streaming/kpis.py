"""KPI sums of assessments and learners, kept by the changes of each version of the mart.

The first update sums up all stored results. Each later one reads only what
versions have added since: an inserted result counts once more, and a
corrected one takes its old score and flag out and puts the new ones in. Only
changed assessments and learners are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.measures import kpi_sums, mean_score, merge_kpi_sums, pass_rate
from scorebook.sources.specs import MART_SPECS
from scorebook.sources.store import CORRECTION_SCHEMA, MartStore, new_run_id

SUMS_SCHEMA = ("assessment_id long, learner_id long, result_count long, score_count long, score_sum decimal(38,2),"
               " passed_count long, failed_count long")

_SUMS = ["result_count", "score_count", "score_sum", "passed_count", "failed_count"]


def _by_each_key(rows: DataFrame, sums: list[Column]) -> DataFrame:
    """Sums per assessment and per learner, the other key null."""
    by_assessment, by_learner = (rows.groupBy(key).agg(*sums) for key in ("assessment_id", "learner_id"))
    return by_assessment.unionByName(by_learner, allowMissingColumns=True).select("assessment_id", "learner_id", *_SUMS)


def _signed(corrections: DataFrame) -> DataFrame:
    """What each correction adds to the sums of its keys."""
    passed = F.col("new_passed").cast("long") - F.col("old_passed").cast("long")
    return corrections.select("assessment_id", "learner_id", F.lit(0).alias("result_count"), F.lit(0).alias("score_count"),
                              (F.col("new_score") - F.col("old_score")).alias("score_sum"), passed.alias("passed_count"),
                              (-passed).alias("failed_count"))


def update_kpis(store: MartStore) -> None:
    """Take up all versions since the last update; without any change of results nothing is written."""
    with store.writing():
        seen, latest = store.version().marks.get("kpis"), store.latest()
        if seen is None:
            changes = _by_each_key(store.table("assessment_results"), kpi_sums())
        else:
            added = [store.version(n).added for n in range(seen + 1, latest + 1)]
            results, corrections = ([f for a in added for f in a.get(name, [])] for name in ("assessment_results", "score_corrections"))
            if not results and not corrections:
                return
            changes = _by_each_key(store.read_folders(results, MART_SPECS["assessment_results"].schema), kpi_sums()).unionByName(
                _by_each_key(_signed(store.read_folders(corrections, CORRECTION_SCHEMA)), merge_kpi_sums()))
        store.commit({"kpi_sums": store.write("kpi_sums", changes, new_run_id())}, marks={"kpis": latest})


def _kept(store: MartStore, key: str) -> DataFrame:
    return store.own_rows("kpi_sums", SUMS_SCHEMA).where(F.col(key).isNotNull()).groupBy(key).agg(*merge_kpi_sums())


def _module_sums(store: MartStore) -> DataFrame:
    assessments = store.table("assessments").select("assessment_id", "module_id")
    modules = store.table("learning_modules").select("module_id", F.col("module_code").alias("code"), F.col("module_name").alias("name"))
    return _kept(store, "assessment_id").join(assessments, "assessment_id").join(modules, "module_id")


def _measures(sums: DataFrame) -> DataFrame:
    return (sums.groupBy("code", "name").agg(*merge_kpi_sums())
            .select("code", "name", "result_count", mean_score().alias("average_score"), "passed_count", pass_rate().alias("pass_rate_percent")))


def module_kpis(store: MartStore) -> DataFrame:
    """Module KPIs from the sums kept, best pass rate first."""
    return (_measures(_module_sums(store)).withColumnsRenamed({"code": "module_code", "name": "module_name"})
            .orderBy(F.desc("pass_rate_percent"), F.desc("average_score"), "module_code"))


def module_and_learner_kpis(store: MartStore) -> DataFrame:
    """KPIs of every module and learner with results, from the sums kept."""
    learners = store.table("learners").select("learner_id", F.col("learner_code").alias("code"), F.col("learner_name").alias("name"))
    levels = {"module": _module_sums(store), "learner": _kept(store, "learner_id").join(learners, "learner_id")}
    modules, people = (_measures(sums).select(F.lit(level).alias("level"), "*") for level, sums in levels.items())
    return modules.unionByName(people)
