"""Exact measures over scores and pass flags.

All arithmetic stays in decimals or integers: Catalyst rewrites ``avg`` of a
small decimal into double arithmetic, which misrounds ties, so means are
computed from exact sums and rounded half-up once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default target pass rate, in percent, of the module target report.
TARGET_PASS_RATE = Decimal("80")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pass_flag(score: str | Column, pass_score: str | Column) -> Column:
    """True when the score reaches the assessment's own, inclusive pass mark."""
    return col(score) >= col(pass_score)


def exact_mean(total: str | Column, count: str | Column, scale: int = 6,
               precision: int = 9) -> Column:
    """``total / count`` rounded half-up once, to ``scale`` places (2 or more); null for an empty count.

    ``total`` has two decimal places. The quotient is taken in whole numbers,
    so neither large totals nor near ties misround.
    """
    hundredths = (F.abs(col(total)).cast("decimal(25,2)") * 100).cast("decimal(25,0)")
    rows = col(count).cast("decimal(19,0)")
    doubled = hundredths * F.lit(Decimal(2 * 10 ** (scale - 2))) + rows
    units = F.when(rows > 0, F.try_divide(doubled - doubled % (rows * 2), rows * 2)).cast("decimal(20,0)")
    mean = (units * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal({precision},{scale})")
    return F.when(col(total) < 0, -mean).otherwise(mean)


def percent(part: str | Column, whole: str | Column, scale: int = 2,
            precision: int = 5) -> Column:
    """``100 * part / whole`` rounded half-up, with no integer division or double."""
    ratio = F.try_divide(col(part).cast("decimal(20,0)") * F.lit(Decimal(100)), col(whole))
    return ratio.cast(f"decimal({precision},{scale})")


def below_target(part: str | Column, whole: str | Column,
                 target: Decimal | str | Column = TARGET_PASS_RATE) -> Column:
    """Whether the unrounded rate ``100 * part / whole`` is strictly under ``target``.

    Compared as ``100 * part < target * whole`` so that no rounding or division
    moves a module across the boundary.
    """
    t = target if isinstance(target, Column) else F.lit(Decimal(str(target))).cast("decimal(5,2)")
    return col(part).cast("decimal(20,0)") * F.lit(Decimal(100)) < t * col(whole)


def target_status(part: str | Column, whole: str | Column,
                  target: Decimal | str | Column = TARGET_PASS_RATE) -> Column:
    """'Below target' or 'On target' from the unrounded pass rate."""
    return F.when(below_target(part, whole, target), F.lit("Below target")).otherwise(F.lit("On target"))


def count_where(cond: Column) -> Column:
    """Rows of the group for which ``cond`` is true."""
    return F.count_if(cond)


def kpi_sums(score: str = "score", passed: str = "passed") -> list[Column]:
    """Additive measures a KPI needs; partial sums merge across any grouping."""
    return [
        F.count(F.lit(1)).alias("result_count"),
        F.count(score).alias("score_count"),
        F.sum(F.col(score).cast("decimal(28,2)")).alias("score_sum"),
        count_where(F.col(passed)).alias("passed_count"),
        count_where(~F.col(passed)).alias("failed_count"),
    ]


def merge_kpi_sums() -> list[Column]:
    """Re-aggregate rows produced by :func:`kpi_sums` to a coarser grouping."""
    counts = ("result_count", "score_count", "passed_count", "failed_count")
    return [F.sum(F.col("score_sum").cast("decimal(28,2)")).alias("score_sum"), *[F.sum(c).alias(c) for c in counts]]


def mean_score() -> Column:
    return exact_mean("score_sum", "score_count")


def pass_rate() -> Column:
    return percent("passed_count", "result_count")
