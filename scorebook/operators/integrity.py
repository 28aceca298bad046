"""Constraint checks as distributed jobs.

Parquet tables enforce no primary, unique or foreign key and no NOT NULL, so
each declared constraint is a job that returns its violations. Every check
aggregates on its key (a hash shuffle with map-side partial counts) or runs an
anti join; none brings rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are null or held by two or more rows: (key_value, row_count)."""
    return (df.groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("key_value").isNull() | (F.col("row_count") > 1)))


def unique_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-null key values (single or composite) held by two or more rows, with row_count."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (df.where(present).groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null child key values with no parent row, with the child rows holding them.

    Rows are counted per key first, so the join sees each key once.
    """
    keys = parent.select(F.col(parent_column).alias(column))
    return (child.select(column).where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
            .join(keys, column, "left_anti"))


def count_rows_where(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One pass over ``df`` counting the rows meeting each named condition: (check, violations)."""
    row = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()])
    return row.unpivot([], list(checks), "check", "violations")


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose value is null, per column, zero counts included: (column_name, null_rows)."""
    return (count_rows_where(df, {c: F.col(c).isNull() for c in columns})
            .withColumnRenamed("check", "column_name")
            .withColumnRenamed("violations", "null_rows"))


def any_of(conds: list[Column]) -> Column:
    if not conds:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds])
