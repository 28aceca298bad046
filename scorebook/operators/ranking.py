"""Ranks and order statistics that stay correct and balanced under hot keys.

A window partitioned by assessment or module puts a whole group into one
task; the onboarding assessment alone holds about a tenth of all results.
These operators work on a histogram of (group, value) counts instead: the
histogram is built with map-side partial aggregation, its size is bounded by
the number of distinct values per group (scores have two decimals), and the
per-row answer is joined back on (group, value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_histogram(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """(group..., value, n): how many rows of each group hold each value."""
    return df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))


def rank_descending(df: DataFrame, group: list[str], value: str, rank: str = "rank",
                    group_size: str | None = None) -> DataFrame:
    """SQL ``RANK() OVER (PARTITION BY group ORDER BY value DESC)`` for every row of ``df``.

    rank = 1 + rows of the group with a strictly higher value; equal values
    share a rank. Computed on the value histogram, so no task holds a whole
    group of rows.
    """
    hist = value_histogram(df, group, value)
    ordered = Window.partitionBy(*group).orderBy(F.desc(value))
    above = F.coalesce(F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = hist.withColumn(rank, (above + 1).cast("int"))
    if group_size:
        ranks = ranks.withColumn(group_size, F.sum("_n").over(Window.partitionBy(*group)))
    return df.join(ranks.drop("_n"), [*group, value])


def values_at_positions(df: DataFrame, group: list[str], value: str,
                        positions: dict[str, Column]) -> DataFrame:
    """For each group, the value at given 1-based positions of its ascending order.

    ``positions`` maps output names to expressions over ``_count`` (the group's
    row count). Works on the value histogram: the cumulative count gives each
    distinct value the range of positions it covers, and one aggregation picks
    the smallest value whose cumulative count reaches each position.
    """
    hist = value_histogram(df, group, value)
    ordered = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    hist = (hist.withColumn("_cum", F.sum("_n").over(ordered))
                .withColumn("_count", F.sum("_n").over(Window.partitionBy(*group))))
    picks = [F.min(F.when(F.col("_cum") >= pos, F.col(value))).alias(name) for name, pos in positions.items()]
    return hist.groupBy(*group).agg(F.first("_count").alias("_count"), *picks)
