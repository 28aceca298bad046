"""Declared shape of the mart and of the staged batches that feed it.

Parquet keeps neither identity columns nor key constraints nor NOT NULL, so
these specs, not the DataFrame schemas, drive the integrity checks and loads.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

DEC52 = T.DecimalType(5, 2)
DEC73 = T.DecimalType(7, 3)


@dataclass(frozen=True)
class TableSpec:
    """One mart table: schema, generated id, business key and value rules."""

    name: str
    schema: T.StructType
    id_column: str
    load_key: tuple[str, ...]
    unique_keys: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)
    max_lengths: dict[str, int] = field(default_factory=dict)
    decimals: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return self.columns


LEARNING_MODULES = TableSpec(
    name="learning_modules",
    schema=T.StructType([
        T.StructField("module_id", T.LongType()),
        T.StructField("module_code", T.StringType()),
        T.StructField("module_name", T.StringType()),
        T.StructField("topic_area", T.StringType()),
    ]),
    id_column="module_id",
    load_key=("module_code",),
    unique_keys=(("module_code",),),
    max_lengths={"module_code": 20, "module_name": 100, "topic_area": 100},
)

LEARNERS = TableSpec(
    name="learners",
    schema=T.StructType([
        T.StructField("learner_id", T.LongType()),
        T.StructField("learner_code", T.StringType()),
        T.StructField("learner_name", T.StringType()),
    ]),
    id_column="learner_id",
    load_key=("learner_code",),
    unique_keys=(("learner_code",),),
    max_lengths={"learner_code": 20, "learner_name": 100},
)

ASSESSMENTS = TableSpec(
    name="assessments",
    schema=T.StructType([
        T.StructField("assessment_id", T.LongType()),
        T.StructField("module_id", T.LongType()),
        T.StructField("assessment_name", T.StringType()),
        T.StructField("assessment_date", T.DateType()),
        T.StructField("max_score", DEC52),
        T.StructField("pass_score", DEC52),
    ]),
    id_column="assessment_id",
    load_key=("assessment_name",),
    foreign_keys=(("module_id", "learning_modules", "module_id"),),
    max_lengths={"assessment_name": 100},
    decimals=("max_score", "pass_score"),
)

ASSESSMENT_RESULTS = TableSpec(
    name="assessment_results",
    schema=T.StructType([
        T.StructField("result_id", T.LongType()),
        T.StructField("assessment_id", T.LongType()),
        T.StructField("learner_id", T.LongType()),
        T.StructField("score", DEC52),
        T.StructField("passed", T.BooleanType()),
    ]),
    id_column="result_id",
    load_key=("assessment_id", "learner_id"),
    unique_keys=(("assessment_id", "learner_id"),),
    foreign_keys=(("assessment_id", "assessments", "assessment_id"),
                  ("learner_id", "learners", "learner_id")),
    decimals=("score",),
)

MART_SPECS: dict[str, TableSpec] = {
    s.name: s for s in (LEARNING_MODULES, LEARNERS, ASSESSMENTS, ASSESSMENT_RESULTS)
}

# Parents first: the order in which tables are created and loaded.
MART_ORDER = ("learning_modules", "learners", "assessments", "assessment_results")

_BATCH_FIELDS = [T.StructField("batch_id", T.LongType()),
                 T.StructField("received_at", T.TimestampType())]

STAGED_SCHEMAS: dict[str, T.StructType] = {
    "staged_modules": T.StructType([
        T.StructField("module_code", T.StringType()),
        T.StructField("module_name", T.StringType()),
        T.StructField("topic_area", T.StringType()),
        *_BATCH_FIELDS]),
    "staged_learners": T.StructType([
        T.StructField("learner_code", T.StringType()),
        T.StructField("learner_name", T.StringType()),
        *_BATCH_FIELDS]),
    "staged_assessments": T.StructType([
        T.StructField("module_code", T.StringType()),
        T.StructField("assessment_name", T.StringType()),
        T.StructField("assessment_date", T.StringType()),
        T.StructField("max_score", DEC73),
        T.StructField("pass_score", DEC73),
        *_BATCH_FIELDS]),
    "staged_results": T.StructType([
        T.StructField("assessment_name", T.StringType()),
        T.StructField("learner_code", T.StringType()),
        T.StructField("score", DEC73),
        *_BATCH_FIELDS]),
}

# Declared maximum lengths of text columns, by column name, wherever they occur.
TEXT_LIMITS = {
    "module_code": 20,
    "learner_code": 20,
    "module_name": 100,
    "topic_area": 100,
    "learner_name": 100,
    "assessment_name": 100,
}

# Columns stored as DECIMAL(5,2) in the mart, wherever they occur.
DECIMAL_COLUMNS = ("max_score", "pass_score", "score")
