"""Analytics over stored results: ranks, cumulative and rolling pass rates,
score distributions (exact and sketched), distinct-learner estimates and a
stratified review sample.

Hot groups (the onboarding assessment, the large modules) are never handed
to one task: ranks and quantiles run on value histograms, top-k cuts use
Spark's map-side window group limit, and distinct counts merge sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.functions.measures import exact_mean, percent
from scorebook.operators.ranking import rank_descending, values_at_positions
from scorebook.plans.reports import learner_module_sums, results_with_module
from scorebook.sources.tables import Mart, read_mart


def learner_rank_in_assessment(mart: Mart) -> DataFrame:
    """Each result's rank among results of its assessment, highest score first, with takers."""
    results = mart.assessment_results.select("result_id", "assessment_id", "learner_id", "score")
    return (rank_descending(results, ["assessment_id"], "score", "rank", group_size="takers")
            .select("result_id", "assessment_id", "learner_id", "score", "rank", "takers"))


def top_learners_by_module(mart: Mart, k: int = 3) -> DataFrame:
    """Per module, learners whose rounded average ranks within the top ``k``, ties at the cut kept.

    ``rank() <= k`` is planned with a partial window group limit before the
    shuffle, so each map task forwards only its own top rows per module.
    """
    learners = mart.learners.select("learner_id", "learner_code")
    modules = mart.learning_modules.select("module_id", "module_code")
    averaged = (learner_module_sums(mart)
                .select("module_id", "learner_id", F.col("result_count").alias("results_taken"),
                        exact_mean("score_sum", "score_count").alias("average_score")))
    ranked = (averaged
              .withColumn("rank", F.rank().over(Window.partitionBy("module_id").orderBy(F.desc("average_score"))))
              .where(F.col("rank") <= k))
    return (ranked.join(modules, "module_id").join(learners, "learner_id")
            .select("module_code", "learner_code", "results_taken", "average_score",
                    F.col("rank").cast("int").alias("rank")))


def learner_cumulative_progress(mart: Mart) -> DataFrame:
    """Per learner and assessment date: results and passes on the date and up to it."""
    dates = mart.assessments.select("assessment_id", "assessment_date")
    learners = mart.learners.select("learner_id", "learner_code")
    daily = (mart.assessment_results.select("assessment_id", "learner_id", "passed")
             .join(dates, "assessment_id")
             .groupBy("learner_id", "assessment_date")
             .agg(F.count(F.lit(1)).alias("results_on_date"), F.count_if("passed").alias("passed_on_date")))
    upto = Window.partitionBy("learner_id").orderBy("assessment_date").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.withColumn("cumulative_results", F.sum("results_on_date").over(upto))
            .withColumn("cumulative_passed", F.sum("passed_on_date").over(upto))
            .join(learners, "learner_id")
            .select("learner_code", "assessment_date", "results_on_date", "passed_on_date",
                    "cumulative_results", "cumulative_passed"))


def rolling_module_pass_rate(mart: Mart, days: int = 90) -> DataFrame:
    """Per module and result date, the pass rate over the module's results of the last ``days`` days.

    Results are first reduced to one row per (module, date); the range window
    then runs over at most one row per calendar day of each module.
    """
    daily = (results_with_module(mart)
             .groupBy("module_code", "assessment_date")
             .agg(F.sum("result_count").alias("n"), F.sum("passed_count").alias("p"))
             .withColumn("_day", F.unix_date("assessment_date")))
    window = Window.partitionBy("module_code").orderBy("_day").rangeBetween(-(days - 1), 0)
    return (daily.withColumn("window_results", F.sum("n").over(window))
            .withColumn("window_passed", F.sum("p").over(window))
            .select("module_code", "assessment_date", "window_results", "window_passed",
                    percent("window_passed", "window_results").alias("pass_rate_percent")))


def score_band_histogram(mart: Mart) -> DataFrame:
    """Results per module and ten-point band of score as a percentage of the assessment's maximum.

    band = 10 * floor(10 * score / max_score), computed on the scores' integer
    hundredths with floor division so that no decimal rounding moves a score
    across a band edge, then clamped to 0..100.
    """
    assessments = mart.assessments.select("assessment_id", "module_id", "max_score")
    modules = mart.learning_modules.select("module_id", "module_code")
    numerator = (F.col("score") * 1000).cast("long")          # 10 * score, in hundredths
    denominator = (F.col("max_score") * 100).cast("long")     # max_score, in hundredths
    tenth = (numerator - F.pmod(numerator, denominator)) / denominator
    band = F.least(F.greatest(tenth.cast("int") * 10, F.lit(0)), F.lit(100))
    return (mart.assessment_results.select("assessment_id", "score", "passed")
            .join(assessments, "assessment_id")
            .where(F.col("max_score") > 0)
            .withColumn("band", band.cast("int"))
            .groupBy("module_id", "band")
            .agg(F.count(F.lit(1)).alias("result_count"), F.count_if("passed").alias("passed_count"))
            .join(modules, "module_id")
            .select("module_code", "band", "result_count", "passed_count"))


def module_score_median(mart: Mart) -> DataFrame:
    """Exact median and quartiles (median of each half) of stored scores per module."""
    assessments = mart.assessments.select("assessment_id", "module_id")
    modules = mart.learning_modules.select("module_id", "module_code")
    scores = mart.assessment_results.select("assessment_id", "score").join(assessments, "assessment_id")
    n = F.col("_count")
    half = F.floor(n / 2)
    first_half = F.when(half == 0, F.lit(1))
    positions = {
        "_min": F.lit(1),
        "_m_lo": F.floor((n + 1) / 2),
        "_m_hi": half + 1,
        "_q1_lo": F.coalesce(first_half, F.floor((half + 1) / 2)),
        "_q1_hi": F.coalesce(first_half, F.floor(half / 2) + 1),
        "_q3_lo": F.coalesce(F.when(half == 0, n), n - half + F.floor((half + 1) / 2)),
        "_q3_hi": F.coalesce(F.when(half == 0, n), n - half + F.floor(half / 2) + 1),
        "_max": n,
    }
    picked = values_at_positions(scores, ["module_id"], "score", positions)

    def mid(lo: str, hi: str):
        return ((F.col(lo) + F.col(hi)) / 2).cast("decimal(7,3)")

    return (picked.join(modules, "module_id")
            .select("module_code", F.col("_count").alias("result_count"),
                    F.col("_min").cast("decimal(7,3)").alias("min_score"),
                    mid("_q1_lo", "_q1_hi").alias("q1"),
                    mid("_m_lo", "_m_hi").alias("median"),
                    mid("_q3_lo", "_q3_hi").alias("q3"),
                    F.col("_max").cast("decimal(7,3)").alias("max_score")))


def approx_module_score_quantiles(mart: Mart, accuracy: int = 1000) -> DataFrame:
    """Quartiles and 90th percentile per module from a mergeable quantile sketch.

    ``percentile_approx`` returns stored values whose rank is within
    ``n / accuracy`` of the exact rank; accuracy 1000 keeps that a tenth of the
    one-percent bound the report promises.
    """
    assessments = mart.assessments.select("assessment_id", "module_id")
    modules = mart.learning_modules.select("module_id", "module_code")
    q = F.percentile_approx("score", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (mart.assessment_results.select("assessment_id", "score").join(assessments, "assessment_id")
            .groupBy("module_id").agg(F.count(F.lit(1)).alias("result_count"), q.alias("_q"))
            .join(modules, "module_id")
            .select("module_code", "result_count",
                    *[F.col("_q")[i].cast("decimal(5,2)").alias(name)
                      for i, name in enumerate(["p25", "p50", "p75", "p90"])]))


def approx_distinct_learners(mart: Mart, lg_k: int = 14) -> DataFrame:
    """Estimated distinct learners with results, per module and per topic area.

    One HLL sketch per assessment is built from the fact with partial
    aggregation, and sketches are merged upward: per module, then per topic.
    The fact is scanned once and never joined row by row.
    """
    per_assessment = (mart.assessment_results
                      .groupBy("assessment_id")
                      .agg(F.hll_sketch_agg("learner_id", lg_k).alias("_sketch"),
                           F.count(F.lit(1)).alias("_n")))
    assessments = mart.assessments.select("assessment_id", "module_id")
    modules = mart.learning_modules.select("module_id", "module_code", "topic_area")
    per_module = (per_assessment.join(assessments, "assessment_id")
                  .groupBy("module_id")
                  .agg(F.hll_union_agg("_sketch").alias("_sketch"), F.sum("_n").alias("_n"))
                  .join(modules, "module_id"))
    per_topic = (per_module.groupBy("topic_area")
                 .agg(F.hll_union_agg("_sketch").alias("_sketch"), F.sum("_n").alias("_n")))

    def shape(df: DataFrame, level: str, name: str) -> DataFrame:
        return df.select(F.lit(level).alias("level"), F.col(name).alias("name"),
                         F.hll_sketch_estimate("_sketch").cast("double").alias("approx_learners"),
                         F.col("_n").cast("bigint").alias("result_count"))

    return shape(per_module, "module", "module_code").unionByName(shape(per_topic, "topic", "topic_area"))


def sample_results_for_review(mart: Mart, seed: int = 42, per_module: int = 20) -> DataFrame:
    """A uniform random sample of ``per_module`` results per module (all of a smaller module).

    Each result gets a seeded hash of its id as a random key; the smallest keys
    of each module form a uniform sample without replacement, and the same
    seed draws the same sample. ``row_number() <= k`` is cut map-side before
    the shuffle.
    """
    assessments = mart.assessments.select("assessment_id", "module_id", "assessment_name")
    modules = mart.learning_modules.select("module_id", "module_code")
    learners = mart.learners.select("learner_id", "learner_code")
    keyed = (mart.assessment_results.join(assessments, "assessment_id")
             .withColumn("_key", F.xxhash64(F.lit(seed), "result_id")))
    order = Window.partitionBy("module_id").orderBy("_key", "result_id")
    drawn = keyed.withColumn("_pick", F.row_number().over(order)).where(F.col("_pick") <= per_module)
    return (drawn.join(modules, "module_id").join(learners, "learner_id")
            .select("module_code", "result_id", "assessment_name", "learner_code", "score", "passed"))


def prerequisite_pass_rates(mart: Mart) -> DataFrame:
    """For each ordered pair of modules, how learners did in the second after passing or failing the first.

    A result counts once for every other module in which its learner has a
    result of an earlier date: as after a pass if any of those is passed.

    What came before is told from two dates for each learner and module, the
    first result and the first pass. So a result meets each module at most
    once, and the pairs are summed before they are shuffled.
    """
    taken = (mart.assessment_results.select("assessment_id", "learner_id", "passed")
             .join(mart.assessments.select("assessment_id", "module_id", "assessment_date"), "assessment_id"))
    days = taken.groupBy("learner_id", "module_id", "assessment_date").agg(F.count("*").alias("results"), F.count_if("passed").alias("passes"))
    started = days.groupBy("learner_id", F.col("module_id").alias("earlier_id")).agg(
        F.min("assessment_date").alias("first_result"), F.min(F.when(F.col("passes") > 0, F.col("assessment_date"))).alias("first_pass"))
    before = days.join(started, "learner_id").where("earlier_id != module_id and first_result < assessment_date")
    passed_before = F.coalesce(F.col("first_pass") < F.col("assessment_date"), F.lit(False))
    sums = before.groupBy("earlier_id", "module_id").agg(*[
        F.sum(F.when(cond, F.col(c)).otherwise(0)).alias(f"{name}_after_{when}")
        for when, cond in (("pass", passed_before), ("fail", ~passed_before)) for name, c in (("results", "results"), ("passed", "passes"))])
    modules = mart.learning_modules.select("module_id", "module_code")
    earlier = modules.select(F.col("module_id").alias("earlier_id"), F.col("module_code").alias("earlier_module_code"))
    outcome = [c for when in ("pass", "fail") for c in (
        f"results_after_{when}", f"passed_after_{when}", percent(f"passed_after_{when}", f"results_after_{when}").alias(f"rate_after_{when}"))]
    return sums.join(modules, "module_id").join(earlier, "earlier_id").select("earlier_module_code", "module_code", *outcome)


def run_prerequisite_pass_rates(spark: SparkSession, folder: str) -> DataFrame:
    return prerequisite_pass_rates(read_mart(spark, folder))


def run_learner_rank_in_assessment(spark: SparkSession, folder: str) -> DataFrame:
    return learner_rank_in_assessment(read_mart(spark, folder))


def run_top_learners_by_module(spark: SparkSession, folder: str) -> DataFrame:
    return top_learners_by_module(read_mart(spark, folder))


def run_learner_cumulative_progress(spark: SparkSession, folder: str) -> DataFrame:
    return learner_cumulative_progress(read_mart(spark, folder))


def run_rolling_module_pass_rate(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_module_pass_rate(read_mart(spark, folder))


def run_score_band_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return score_band_histogram(read_mart(spark, folder))


def run_module_score_median(spark: SparkSession, folder: str) -> DataFrame:
    return module_score_median(read_mart(spark, folder))


def run_approx_module_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_module_score_quantiles(read_mart(spark, folder))


def run_approx_distinct_learners(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_learners(read_mart(spark, folder))


def run_sample_results_for_review(spark: SparkSession, folder: str) -> DataFrame:
    return sample_results_for_review(read_mart(spark, folder))
