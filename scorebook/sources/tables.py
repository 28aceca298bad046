"""Readers for the mart tables and the staged batches (scan_table, stage_rows)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scorebook.sources.specs import MART_SPECS, STAGED_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table stored as ``<folder>/<name>.parquet`` with its declared schema.

    Giving the schema skips footer inference and pins the types the jobs rely
    on; Catalyst still prunes columns and pushes filters into the scan.
    """
    if name in MART_SPECS:
        schema = MART_SPECS[name].schema
    else:
        schema = STAGED_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Mart:
    """The four mart tables as DataFrames."""

    learning_modules: DataFrame
    learners: DataFrame
    assessments: DataFrame
    assessment_results: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in MART_SPECS}


@dataclass
class Staged:
    """The four staged delivery tables as DataFrames."""

    staged_modules: DataFrame
    staged_learners: DataFrame
    staged_assessments: DataFrame
    staged_results: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in STAGED_SCHEMAS}


def read_mart(spark: SparkSession, folder: str) -> Mart:
    """The mart tables stored as parquet files in ``folder``."""
    return Mart(**{n: read_table(spark, folder, n) for n in MART_SPECS})


def read_staged(spark: SparkSession, folder: str) -> Staged:
    """The staged delivery tables stored as parquet files in ``folder``."""
    return Staged(**{n: read_table(spark, folder, n) for n in STAGED_SCHEMAS})
