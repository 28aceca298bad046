"""Models fitted on stored results: assessment difficulty and pass prediction.

Difficulty calibration fits a Rasch model, P(pass) = sigmoid(ability -
difficulty), by alternating Newton steps with a ridge penalty: each round is
two aggregations of the results joined to the current parameters (per learner,
then per assessment). Results stay with their learners, so only the second one
shuffles them, as narrow rows. The parameters are checkpointed every round so
the lineage does not grow. The penalty keeps learners or assessments with only
passes or only failures finite.

Pass prediction trains a logistic regression (Spark MLlib) on features known
before each result: the learner's earlier results and pass rate, the module's
earlier pass rate and the assessment's pass mark relative to its maximum.
Results on the latest dates are held out for evaluation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.session import ensure_checkpoint_dir
from scorebook.sources.tables import Mart, read_mart


def _sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def _logit_of_rate(sign: float) -> Column:
    """``sign * logit`` of the group's pass rate, smoothed by half a pass and half a failure."""
    rate = (F.sum("y") + 0.5) / (F.count(F.lit(1)) + 1.0)
    return F.lit(sign) * F.log(rate / (1.0 - rate))


#: Assessments up to which the fit copies their difficulties to all results.
COPIED_DIFFICULTIES = 4_000_000


def with_difficulties(results: DataFrame, difficulty: DataFrame, copied: bool) -> DataFrame:
    """Results with the difficulty of their assessment; copied difficulties leave the results where they are."""
    return results.join(difficulty.select("assessment_id", "difficulty").hint("broadcast" if copied else "shuffle_hash"), "assessment_id")


@dataclass
class Calibration:
    difficulties: DataFrame   # assessment_id, difficulty
    abilities: DataFrame      # learner_id, ability
    rounds: int
    change: float
    converged: bool


def calibrate(results: DataFrame, max_rounds: int = 30, tolerance: float = 1e-3, ridge: float = 0.5) -> Calibration:
    """Rasch difficulties and abilities from pass flags by alternating penalised Newton steps."""
    spark = results.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Results are kept by learner. As long as difficulties are few enough to be copied to all of them, a result sends
    # one number a round, its learner's ability, to its assessment. Beyond that, results are kept by assessment too
    # and also send the difficulty to the learner.
    by_learner = (results.select("assessment_id", "learner_id", F.col("passed").cast("int").alias("y"))
                  .where(F.col("y").isNotNull()).repartition(parts, "learner_id").persist())
    pairs = by_learner.where("assessment_id is not null and learner_id is not null").select("assessment_id", "learner_id")

    def start(key: str, other: str, sign: float, name: str) -> DataFrame:
        """Logits of smoothed pass rates, which the Newton rounds then refine, and the passes of complete pairs."""
        passes = F.sum(F.when(F.col(other).isNotNull(), F.col("y"))).alias("passes")
        return by_learner.groupBy(key).agg(_logit_of_rate(sign).alias(name), passes).checkpoint(eager=True)

    difficulty = start("assessment_id", "learner_id", -1.0, "difficulty")
    ability = start("learner_id", "assessment_id", 1.0, "ability")
    copied = difficulty.count() <= COPIED_DIFFICULTIES
    by_assessment = pairs if copied else pairs.repartition(parts, "assessment_id").persist()
    p = _sigmoid(F.col("ability") - F.col("difficulty"))

    def step(sent: DataFrame, own: DataFrame, key: str, name: str, sign: int) -> DataFrame:
        """One Newton step of the parameter ``name``, by what the other side sent to ``key``; kept where it was worked out."""
        sums = (sent.join(own.hint("shuffle_hash"), key).groupBy(key)
                .agg(F.sum(p).alias("p"), F.sum(p * (1 - p)).alias("h"), F.first(name).alias("old"), F.first("passes").alias("passes")))
        gradient = sign * (F.col("passes") - F.col("p")) - ridge * F.col("old")
        return sums.select(key, "passes", "old", (F.col("old") + gradient / (F.col("h") + ridge)).alias(name)).persist()

    change, rounds = float("inf"), 0
    for rounds in range(1, max_rounds + 1):
        sent = with_difficulties(by_assessment, difficulty, copied)
        able = step(sent.select("learner_id", "difficulty"), ability.drop("old"), "learner_id", "ability", 1)
        ability = able.checkpoint(eager=True)
        # Abilities lie beside their learners' results until those are sent.
        sent = pairs.join(able.select("learner_id", "ability").hint("shuffle_hash"), "learner_id")
        stepped = step(sent.select("assessment_id", "ability"), difficulty.drop("old"), "assessment_id", "difficulty", -1)
        difficulty = stepped.checkpoint(eager=True)
        able.unpersist()
        stepped.unpersist()
        change = difficulty.agg(F.max(F.abs(F.col("difficulty") - F.col("old")))).first()[0] or 0.0
        if change < tolerance:
            break
    by_assessment.unpersist()
    by_learner.unpersist()
    difficulty, ability = difficulty.select("assessment_id", "difficulty"), ability.select("learner_id", "ability")
    return Calibration(difficulty, ability, rounds, float(change), change < tolerance)


def assessment_difficulty_calibration(mart: Mart, **options) -> DataFrame:
    """Per assessment with results: fitted difficulty, with counts and the fit's convergence."""
    fit = calibrate(mart.assessment_results, **options)
    counts = (mart.assessment_results.groupBy("assessment_id")
              .agg(F.count(F.lit(1)).alias("result_count"), F.count_if("passed").alias("passed_count")))
    names = mart.assessments.select("assessment_id", "assessment_name")
    return (fit.difficulties.join(counts, "assessment_id").join(names, "assessment_id", "left")
            .select("assessment_id", "assessment_name", "result_count", "passed_count",
                    F.col("difficulty").cast("double"),
                    F.lit(fit.rounds).alias("rounds"), F.lit(fit.converged).alias("converged")))


def learner_ability_estimates(mart: Mart, **options) -> DataFrame:
    """Per learner with results: the Rasch ability fitted together with the assessment difficulties."""
    fit = calibrate(mart.assessment_results, **options)
    counts = (mart.assessment_results.groupBy("learner_id")
              .agg(F.count(F.lit(1)).alias("result_count"), F.count_if("passed").alias("passed_count")))
    codes = mart.learners.select("learner_id", "learner_code")
    return (fit.abilities.join(counts, "learner_id").join(codes, "learner_id", "left")
            .select("learner_id", "learner_code", "result_count", "passed_count",
                    F.col("ability").cast("double"),
                    F.lit(fit.rounds).alias("rounds"), F.lit(fit.converged).alias("converged")))


def learner_history_features(mart: Mart) -> DataFrame:
    """One row per result with features computed only from results dated before it."""
    assessments = mart.assessments.select("assessment_id", "module_id", "assessment_date", "max_score", "pass_score")
    rows = (mart.assessment_results.select("result_id", "assessment_id", "learner_id", "score", "passed")
            .join(assessments, "assessment_id")
            .withColumn("_pct", F.when(F.col("max_score") > 0, F.col("score") / F.col("max_score")).cast("double")))
    before = Window.orderBy("assessment_date").rowsBetween(Window.unboundedPreceding, -1)
    learner_days = (rows.groupBy("learner_id", "assessment_date")
                    .agg(F.count(F.lit(1)).alias("_n"), F.count_if("passed").alias("_p"),
                         F.sum("_pct").alias("_s")))
    by_learner = before.partitionBy("learner_id")
    learner_days = (learner_days
                    .withColumn("prior_results", F.coalesce(F.sum("_n").over(by_learner), F.lit(0)))
                    .withColumn("_pp", F.coalesce(F.sum("_p").over(by_learner), F.lit(0)))
                    .withColumn("_ps", F.coalesce(F.sum("_s").over(by_learner), F.lit(0.0)))
                    .select("learner_id", "assessment_date", "prior_results",
                            ((F.col("_pp") + 1.0) / (F.col("prior_results") + 2.0)).alias("prior_pass_rate"),
                            ((F.col("_ps") + 0.5) / (F.col("prior_results") + 1.0)).alias("prior_score_share")))
    module_days = (rows.groupBy("module_id", "assessment_date")
                   .agg(F.count(F.lit(1)).alias("_n"), F.count_if("passed").alias("_p")))
    by_module = before.partitionBy("module_id")
    module_days = (module_days
                   .withColumn("_mn", F.coalesce(F.sum("_n").over(by_module), F.lit(0)))
                   .withColumn("_mp", F.coalesce(F.sum("_p").over(by_module), F.lit(0)))
                   .select("module_id", "assessment_date",
                           ((F.col("_mp") + 1.0) / (F.col("_mn") + 2.0)).alias("module_prior_pass_rate")))
    return (rows.join(learner_days, ["learner_id", "assessment_date"])
            .join(module_days, ["module_id", "assessment_date"])
            .select("result_id", "assessment_id", "learner_id", "assessment_date",
                    F.log1p(F.col("prior_results").cast("double")).alias("log_prior_results"),
                    "prior_pass_rate", "prior_score_share", "module_prior_pass_rate",
                    F.when(F.col("max_score") > 0, F.col("pass_score") / F.col("max_score")).cast("double").alias("pass_mark_share"),
                    F.col("passed").cast("double").alias("label")))


FEATURES = ["log_prior_results", "prior_pass_rate", "prior_score_share", "module_prior_pass_rate",
            "pass_mark_share"]


def predict_pass_outcome(mart: Mart, holdout_share: float = 0.2) -> DataFrame:
    """Fit on earlier results, predict the held-out latest results: probability and predicted flag."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    features = learner_history_features(mart).na.fill(0.0, FEATURES)
    cutoff = (features.select(F.unix_date("assessment_date").alias("d"))
              .agg(F.percentile_approx("d", 1.0 - holdout_share, 10000)).first()[0])
    day = F.unix_date("assessment_date")
    train, test = features.where(day < cutoff), features.where(day >= cutoff)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train)
    scored = model.transform(test)
    return scored.select("result_id", "assessment_id", "learner_id", "assessment_date",
                         vector_to_array("probability")[1].alias("pass_probability"),
                         (F.col("prediction") == 1.0).alias("predicted_pass"),
                         (F.col("label") == 1.0).alias("passed"))


def run_assessment_difficulty_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return assessment_difficulty_calibration(read_mart(spark, folder))


def run_learner_ability_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return learner_ability_estimates(read_mart(spark, folder))


def run_predict_pass_outcome(spark: SparkSession, folder: str) -> DataFrame:
    return predict_pass_outcome(read_mart(spark, folder))
