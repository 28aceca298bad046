"""Audits of the mart and of the staged deliveries.

Constraint checks (keys, references, required values, declared lengths and
decimal ranges), the full integrity audit, and review lists: stored flags that
disagree with scores, scores outside the assessment's range, ambiguous
assessment names, unresolvable staged rows, in-batch repeats, ignored score
corrections and late arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.functions.rules import not_iso_date, out_of_decimal_5_2, rounded_2, too_long
from scorebook.operators.integrity import (
    any_of, count_rows_where, null_counts, orphans, primary_key_violations, union_all,
    unique_violations,
)
from scorebook.operators.keys import resolve_results
from scorebook.sources.specs import DECIMAL_COLUMNS, MART_SPECS, STAGED_SCHEMAS, TEXT_LIMITS
from scorebook.sources.tables import Mart, Staged, read_mart, read_staged, read_table


def check_primary_key(mart: Mart) -> DataFrame:
    """Ids that are null or on two or more rows, per mart table."""
    return union_all([
        primary_key_violations(mart.table(name), spec.id_column)
        .select(F.lit(name).alias("table_name"), "key_value", "row_count")
        for name, spec in MART_SPECS.items()])


def check_unique_key(mart: Mart) -> DataFrame:
    """Business-key values on two or more rows: module codes, learner codes, assessment names."""
    checks = [("learning_modules", "module_code"), ("learners", "learner_code"),
              ("assessments", "assessment_name")]
    return union_all([
        unique_violations(mart.table(t), [c])
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(c).alias("key_value"), "row_count")
        for t, c in checks])


def check_unique_pair(results: DataFrame, staged_results: DataFrame) -> DataFrame:
    """(assessment, learner) pairs on two or more rows, stored and across all staged batches."""
    stored = (unique_violations(results, ["assessment_id", "learner_id"])
              .select(F.lit("assessment_results").alias("table_name"),
                      F.col("assessment_id").cast("string").alias("first_key"),
                      F.col("learner_id").cast("string").alias("second_key"),
                      "row_count", F.lit(1).cast("bigint").alias("batch_count")))
    staged = (staged_results.where(F.col("assessment_name").isNotNull() & F.col("learner_code").isNotNull())
              .groupBy("assessment_name", "learner_code")
              .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("batch_id").alias("batch_count"))
              .where(F.col("row_count") > 1)
              .select(F.lit("staged_results").alias("table_name"),
                      F.col("assessment_name").alias("first_key"),
                      F.col("learner_code").alias("second_key"), "row_count", "batch_count"))
    return stored.unionByName(staged)


FOREIGN_KEYS = [
    ("assessments", "module_id", "learning_modules", "module_id"),
    ("assessment_results", "assessment_id", "assessments", "assessment_id"),
    ("assessment_results", "learner_id", "learners", "learner_id"),
    ("staged_assessments", "module_code", "learning_modules", "module_code"),
    ("staged_results", "assessment_name", "assessments", "assessment_name"),
    ("staged_results", "learner_code", "learners", "learner_code"),
]


def check_foreign_keys(mart: Mart, staged: Staged) -> DataFrame:
    """Non-null child values with no parent, for id references and staged business keys."""
    tables = {**mart.tables(), **staged.tables()}
    return union_all([
        orphans(tables[child], column, tables[parent], parent_column)
        .select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                F.col(column).cast("string").alias("key_value"), "row_count")
        for child, column, parent, parent_column in FOREIGN_KEYS])


def required_columns(name: str) -> list[str]:
    if name in MART_SPECS:
        return MART_SPECS[name].columns
    return [f.name for f in STAGED_SCHEMAS[name].fields if f.name not in ("batch_id", "received_at")]


def check_not_null(mart: Mart, staged: Staged) -> DataFrame:
    """Null values per required column of every mart and staged table, zeros included."""
    tables = {**mart.tables(), **staged.tables()}
    return union_all([
        null_counts(df, required_columns(name)).select(
            F.lit(name).alias("table_name"), "column_name", F.col("null_rows").cast("bigint"))
        for name, df in tables.items()])


def domain_rules(name: str, columns: list[str]) -> dict[str, tuple[str, str, object]]:
    rules = {}
    for c in columns:
        if c in TEXT_LIMITS:
            rules[f"{c}|max_length_{TEXT_LIMITS[c]}"] = (c, f"max_length_{TEXT_LIMITS[c]}",
                                                          too_long(c, TEXT_LIMITS[c]))
        if c in DECIMAL_COLUMNS:
            rules[f"{c}|decimal_5_2"] = (c, "decimal_5_2", out_of_decimal_5_2(c))
    if name == "staged_assessments":
        rules["assessment_date|iso_date"] = ("assessment_date", "iso_date", not_iso_date("assessment_date"))
    return rules


def check_domain(mart: Mart, staged: Staged) -> DataFrame:
    """Values outside declared lengths, the DECIMAL(5,2) range or the ISO date form, zeros included."""
    frames = []
    for name, df in {**mart.tables(), **staged.tables()}.items():
        rules = domain_rules(name, df.columns)
        counts = count_rows_where(df, {key: cond for key, (_, _, cond) in rules.items()})
        frames.append(counts.select(
            F.lit(name).alias("table_name"),
            F.split("check", r"\|").getItem(0).alias("column_name"),
            F.split("check", r"\|").getItem(1).alias("rule"),
            F.col("violations").cast("bigint")))
    return union_all(frames)


def _rows_in_violating_groups(df: DataFrame, cols: list[str], include_null: bool) -> DataFrame:
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    cond = F.col("n") > 1
    nulls = any_of([F.col(c).isNull() for c in cols])
    cond = (cond & ~nulls) | nulls if include_null else (cond & ~nulls)
    return groups.where(cond).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))


def _fk_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    return (orphans(child, column, parent, parent_column)
            .agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("violations")))


def audit_mart_integrity(mart: Mart) -> DataFrame:
    """Rows breaking each declared mart constraint, per table and check, zeros included."""
    frames = []

    def add(table: str, check: str, counts: DataFrame) -> None:
        frames.append(counts.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                                    F.col("violations").cast("bigint")))

    for name, spec in MART_SPECS.items():
        df = mart.table(name)
        add(name, "primary_key", _rows_in_violating_groups(df, [spec.id_column], include_null=True))
        row_checks = {
            "not_null": any_of([F.col(c).isNull() for c in spec.columns]),
            "length": any_of([too_long(c, n) for c, n in spec.max_lengths.items()]),
        }
        if spec.decimals:
            row_checks["decimal_range"] = any_of([out_of_decimal_5_2(c) for c in spec.decimals])
        counts = count_rows_where(df, row_checks)
        frames.append(counts.select(F.lit(name).alias("table_name"), F.col("check").alias("check_name"),
                                    F.col("violations").cast("bigint")))
    add("learning_modules", "unique_code",
        _rows_in_violating_groups(mart.learning_modules, ["module_code"], include_null=False))
    add("learners", "unique_code", _rows_in_violating_groups(mart.learners, ["learner_code"], include_null=False))
    add("assessments", "module_fk", _fk_rows(mart.assessments, "module_id", mart.learning_modules, "module_id"))
    add("assessment_results", "unique_pair",
        _rows_in_violating_groups(mart.assessment_results, ["assessment_id", "learner_id"], include_null=False))
    add("assessment_results", "assessment_fk",
        _fk_rows(mart.assessment_results, "assessment_id", mart.assessments, "assessment_id"))
    add("assessment_results", "learner_fk",
        _fk_rows(mart.assessment_results, "learner_id", mart.learners, "learner_id"))
    return union_all(frames)


def pass_flag_mismatches(mart: Mart) -> DataFrame:
    """Stored results whose flag disagrees with the stored score against the pass mark."""
    a = mart.assessments.select("assessment_id", "pass_score")
    return (mart.assessment_results.join(a, "assessment_id")
            .where(F.col("passed") != (F.col("score") >= F.col("pass_score")))
            .select("result_id", "assessment_id", "learner_id", "score", "pass_score", "passed"))


def scores_outside_range(mart: Mart) -> DataFrame:
    """Stored results scored below zero or above the assessment's maximum."""
    a = mart.assessments.select("assessment_id", "max_score")
    side = (F.when(F.col("score") < 0, F.lit("below_zero"))
            .when(F.col("score") > F.col("max_score"), F.lit("above_max")))
    return (mart.assessment_results.join(a, "assessment_id")
            .withColumn("side", side).where(F.col("side").isNotNull())
            .select("result_id", "assessment_id", "learner_id", "score", "max_score", "side"))


def duplicate_assessment_names(mart: Mart) -> DataFrame:
    """Assessment names held by two or more stored assessments, with their modules and dates."""
    modules = mart.learning_modules.select("module_id", "module_code")
    return (mart.assessments.join(modules, "module_id", "left")
            .groupBy("assessment_name")
            .agg(F.count(F.lit(1)).alias("assessment_count"),
                 F.count_distinct("module_id").alias("module_count"),
                 F.min("assessment_date").alias("first_date"),
                 F.max("assessment_date").alias("last_date"),
                 F.array_join(F.array_sort(F.collect_set("module_code")), ",").alias("module_codes"))
            .where((F.col("assessment_count") >= 2) & F.col("assessment_name").isNotNull()))


def fanout_staged_results(staged_results: DataFrame, assessments: DataFrame) -> DataFrame:
    """Staged names matching several stored assessments, and the result rows they would create."""
    shared = (assessments.where(F.col("assessment_name").isNotNull())
              .groupBy("assessment_name").agg(F.count(F.lit(1)).alias("matches"))
              .where(F.col("matches") >= 2))
    staged = (staged_results.where(F.col("assessment_name").isNotNull())
              .groupBy("assessment_name").agg(F.count(F.lit(1)).alias("staged_rows")))
    return (staged.join(shared, "assessment_name")
            .select("assessment_name", "matches", "staged_rows",
                    (F.col("staged_rows") * F.col("matches")).alias("result_rows")))


def modules_without_results(mart: Mart) -> DataFrame:
    """Modules none of whose assessments has a stored result, with their assessment counts."""
    tested = (mart.assessment_results.select("assessment_id").distinct()
              .join(mart.assessments.select("assessment_id", "module_id"), "assessment_id")
              .select("module_id").distinct())
    counts = mart.assessments.groupBy("module_id").agg(F.count(F.lit(1)).alias("assessment_count"))
    return (mart.learning_modules.join(tested, "module_id", "left_anti")
            .join(counts, "module_id", "left")
            .select("module_code", "module_name", "topic_area",
                    F.coalesce("assessment_count", F.lit(0)).cast("bigint").alias("assessment_count")))


def learners_without_results(mart: Mart) -> DataFrame:
    """Learners with no stored result."""
    with_results = mart.assessment_results.select("learner_id").distinct()
    return (mart.learners.join(with_results, "learner_id", "left_anti")
            .select("learner_id", "learner_code", "learner_name"))


def unresolved_staged_results(staged_results: DataFrame, assessments: DataFrame,
                              learners: DataFrame) -> DataFrame:
    """Staged result rows a load would drop because a name or code matches nothing stored."""
    grouped = (staged_results.groupBy("batch_id", "assessment_name", "learner_code")
               .agg(F.count(F.lit(1)).alias("row_count")))
    names = assessments.select("assessment_name").distinct().withColumn("_a", F.lit(True))
    codes = learners.select("learner_code").distinct().withColumn("_l", F.lit(True))
    reason = (F.when(F.col("_a").isNull() & F.col("_l").isNull(), F.lit("unknown_both"))
              .when(F.col("_a").isNull(), F.lit("unknown_assessment"))
              .when(F.col("_l").isNull(), F.lit("unknown_learner")))
    return (grouped.join(names, "assessment_name", "left").join(codes, "learner_code", "left")
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("batch_id", "assessment_name", "learner_code", "reason", "row_count"))


def batch_key_collisions(staged_results: DataFrame) -> DataFrame:
    """(name, code) pairs delivered more than once in one batch, with their distinct scores."""
    return (staged_results.where(F.col("assessment_name").isNotNull() & F.col("learner_code").isNotNull())
            .groupBy("batch_id", "assessment_name", "learner_code")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("score").alias("score_count"))
            .where(F.col("row_count") >= 2)
            .withColumn("conflicting", F.col("score_count") > 1))


def ignored_score_corrections(staged_results: DataFrame, mart: Mart) -> DataFrame:
    """Re-sent results whose score differs from the stored score, which first-write-wins ignores."""
    resolved = resolve_results(staged_results.where(F.col("score").isNotNull()),
                               mart.assessments, mart.learners).rows
    stored = mart.assessment_results.select("assessment_id", "learner_id", F.col("score").alias("stored_score"))
    return (resolved.join(stored, ["assessment_id", "learner_id"])
            .where(rounded_2("score") != F.col("stored_score"))
            .groupBy("assessment_id", "learner_id", F.col("score").alias("staged_score"))
            .agg(F.max("stored_score").alias("stored_score"), F.min("batch_id").alias("first_batch_id"),
                 F.count(F.lit(1)).alias("row_count"))
            .select("assessment_id", "learner_id", "stored_score", "staged_score", "first_batch_id", "row_count"))


def late_staged_rows(staged_results: DataFrame) -> DataFrame:
    """Rows arriving more than 24 hours after the first row of their batch, per batch."""
    first = staged_results.groupBy("batch_id").agg(F.min("received_at").alias("first_received"))
    delay_us = F.unix_micros("received_at") - F.unix_micros("first_received")
    return (staged_results.select("batch_id", "received_at").join(first, "batch_id")
            .withColumn("_delay", delay_us)
            .where(F.col("_delay") > F.lit(24 * 3600 * 1_000_000))
            .groupBy("batch_id", "first_received")
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 (F.max("_delay") / F.lit(3600.0 * 1_000_000)).alias("max_delay_hours")))


def stale_late_rows(staged: Staged, load_runs: DataFrame) -> DataFrame:
    """Staged rows that arrived after a past refresh had applied their batch, exact repeats kept.

    A batch was applied by the first refresh at or after its earliest row. That
    refresh is looked up on one row for each batch and for each table and
    refresh, not on the staged rows.
    """
    columns = {"module_code": "string", "learner_code": "string", "assessment_name": "string", "score": "decimal(7,3)"}
    rows = union_all([
        df.select(F.lit(name).alias("staged_table"), "batch_id",
                  *[(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()],
                  "received_at")
        for name, df in staged.tables().items()])
    first = rows.groupBy("staged_table", "batch_id").agg(F.min("received_at").alias("_at"))
    names = F.explode(F.array(*[F.lit(name) for name in staged.tables()]))
    runs = load_runs.select(names.alias("staged_table"), F.col("started_at").alias("_at"), F.col("started_at").alias("_run"))
    following = Window.partitionBy("staged_table").orderBy("_at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    applied = (first.where(F.col("_at").isNotNull()).unionByName(runs, allowMissingColumns=True)
               .withColumn("applied_at", F.min("_run").over(following))
               .where("_run is null and applied_at is not null")
               .select(F.col("staged_table").alias("_table"), F.col("batch_id").alias("_batch"), "applied_at"))
    same_batch = (F.col("staged_table") == F.col("_table")) & F.col("batch_id").eqNullSafe(F.col("_batch"))
    return (rows.join(applied, same_batch & (F.col("received_at") > F.col("applied_at")))
            .select("staged_table", "batch_id", *columns, "received_at", "applied_at"))


def _folded(key: str) -> F.Column:
    """A key without outer white space of any kind and without letter case."""
    return F.lower(F.regexp_replace(key, r"(?U)^\s+|\s+\z", ""))


def suggest_key_repairs(staged: Staged, mart: Mart) -> DataFrame:
    """Stored keys that differ from an unresolved staged key only in letter case or outer white space."""
    lookups = [("module_code", staged.staged_assessments, mart.learning_modules),
               ("assessment_name", staged.staged_results, mart.assessments),
               ("learner_code", staged.staged_results, mart.learners)]
    found = []
    for column, rows, parent in lookups:
        stored = parent.select(F.col(column).alias("stored_key")).distinct().withColumn("_folded", _folded("stored_key"))
        found.append(orphans(rows, column, parent, column)
                     .select(F.lit(column).alias("key_column"), F.col(column).alias("staged_key"),
                             F.col("row_count").alias("staged_rows"), _folded(column).alias("_folded"))
                     .join(stored, "_folded").select("key_column", "staged_key", "stored_key", "staged_rows"))
    return union_all(found)


def run_check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return check_primary_key(read_mart(spark, folder))


def run_check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    return check_unique_key(read_mart(spark, folder))


def run_check_unique_pair(spark: SparkSession, folder: str) -> DataFrame:
    return check_unique_pair(read_table(spark, folder, "assessment_results"),
                             read_table(spark, folder, "staged_results"))


def run_check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return check_foreign_keys(read_mart(spark, folder), read_staged(spark, folder))


def run_check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return check_not_null(read_mart(spark, folder), read_staged(spark, folder))


def run_check_domain(spark: SparkSession, folder: str) -> DataFrame:
    return check_domain(read_mart(spark, folder), read_staged(spark, folder))


def run_audit_mart_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return audit_mart_integrity(read_mart(spark, folder))


def run_pass_flag_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return pass_flag_mismatches(read_mart(spark, folder))


def run_scores_outside_range(spark: SparkSession, folder: str) -> DataFrame:
    return scores_outside_range(read_mart(spark, folder))


def run_duplicate_assessment_names(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_assessment_names(read_mart(spark, folder))


def run_fanout_staged_results(spark: SparkSession, folder: str) -> DataFrame:
    return fanout_staged_results(read_table(spark, folder, "staged_results"),
                                 read_table(spark, folder, "assessments"))


def run_modules_without_results(spark: SparkSession, folder: str) -> DataFrame:
    return modules_without_results(read_mart(spark, folder))


def run_learners_without_results(spark: SparkSession, folder: str) -> DataFrame:
    return learners_without_results(read_mart(spark, folder))


def run_unresolved_staged_results(spark: SparkSession, folder: str) -> DataFrame:
    return unresolved_staged_results(read_table(spark, folder, "staged_results"),
                                     read_table(spark, folder, "assessments"),
                                     read_table(spark, folder, "learners"))


def run_batch_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return batch_key_collisions(read_table(spark, folder, "staged_results"))


def run_ignored_score_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return ignored_score_corrections(read_table(spark, folder, "staged_results"), read_mart(spark, folder))


def run_late_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    return late_staged_rows(read_table(spark, folder, "staged_results"))


def run_stale_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return stale_late_rows(read_staged(spark, folder), read_table(spark, folder, "load_runs"))


def run_suggest_key_repairs(spark: SparkSession, folder: str) -> DataFrame:
    return suggest_key_repairs(read_staged(spark, folder), read_mart(spark, folder))
