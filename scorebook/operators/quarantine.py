"""Row validation with reasons: split staged rows into clean rows and a quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Validated:
    """Rows passing every check, unchanged, and the quarantine of faulty rows with reasons."""

    clean: DataFrame
    quarantine: DataFrame


def repeated_in_batch(key: list[str], batch: str = "batch_id", rows: Column | None = None) -> Column:
    """True when the non-null key is on two or more rows of the row's batch, exact repeats included.

    ``rows`` says how many staged rows each row stands for; one, if left out.
    """
    rows_with_key = F.sum(F.lit(1) if rows is None else rows).over(Window.partitionBy(batch, *key))
    present = F.lit(True)
    for c in key:
        present = present & F.col(c).isNotNull()
    return present & (rows_with_key >= 2)


def validate_rows(df: DataFrame, value_columns: list[str], checks: list[tuple[str, Column]],
                  batch: str = "batch_id", rows: Column | None = None) -> Validated:
    """Apply named checks to every row; a row can fail several and is quarantined once per reason.

    Helper columns whose names start with ``_`` (such as a precomputed
    :func:`repeated_in_batch` flag) may be used by the checks; clean rows are
    returned without them.

    The quarantine holds one row per distinct (batch, staged values, reason)
    with the number of staged rows carrying it; ``rows`` says how many each
    row stands for, one if left out. Window checks (repeats within
    a batch) shuffle once on the batch and key; the grouping of faulty rows
    only shuffles the faulty rows.
    """
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda r: r.isNotNull())
    flagged = df.withColumn("_reasons", reasons)
    clean = flagged.where(F.size("_reasons") == 0).select(*[c for c in df.columns if not c.startswith("_")])
    quarantine = (flagged.where(F.size("_reasons") > 0)
                  .select(batch, *value_columns, (F.lit(1) if rows is None else rows).alias("_rows"), F.explode("_reasons").alias("reason"))
                  .groupBy(batch, *value_columns, "reason")
                  .agg(F.sum("_rows").alias("row_count")))
    return Validated(clean, quarantine)
