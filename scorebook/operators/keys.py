"""Business keys to surrogate keys: lookups, anti joins and dense ids.

Loads carry business keys (module code, learner code, assessment name); the
mart stores 64-bit ids. Resolution is an inner equi-join (unmatched rows are
returned separately rather than lost), "new rows" are a left anti join against
the stored keys, and new ids are numbered densely without a single-partition
window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Resolved:
    """Rows whose keys resolved (with fan-out) and the staged rows dropped as unresolved."""

    rows: DataFrame
    dropped: DataFrame


def join_parent(child: DataFrame, parent: DataFrame, on: str | list[str]) -> DataFrame:
    """Many-to-one inner join along a foreign key."""
    return child.join(parent, on, "inner")


def join_path(fact: DataFrame, steps: list[tuple[DataFrame, str | list[str]]]) -> DataFrame:
    """Inner joins from a fact table through a chain of dimensions."""
    out = fact
    for dim, on in steps:
        out = out.join(dim, on, "inner")
    return out


def new_rows(staged: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Staged rows whose key the target does not hold (a null key is always new)."""
    return staged.join(target.select(*keys), keys, "left_anti")


def match_results(staged: DataFrame, assessments: DataFrame, learners: DataFrame) -> DataFrame:
    """Staged results with every (assessment_id, learner_id) they match and the assessment's pass mark, in one pass.

    A row joins every assessment of its name (names are not unique, so one
    staged row can fan out) and the learner of its code; exact text matches,
    so nulls and case or space variants match nothing. ``_resolved`` is false
    where either side is missing, and ``_counted`` is true for one of the rows
    that each staged row became.
    """
    def lookup(parent: DataFrame, key: str, number: str, first: str, *others: str) -> DataFrame:
        order = Window.partitionBy(key).orderBy(number)
        return parent.select(key, number, *others, (F.row_number().over(order) == 1).alias(first))

    matched = (staged.join(lookup(assessments, "assessment_name", "assessment_id", "_first_name", "pass_score"), "assessment_name", "left")
               .join(lookup(learners, "learner_code", "learner_id", "_first_code"), "learner_code", "left"))
    first = [F.coalesce(c, F.lit(True)) for c in ("_first_name", "_first_code")]
    return matched.withColumns({
        "_resolved": F.col("assessment_id").isNotNull() & F.col("learner_id").isNotNull(),
        "_counted": first[0] & first[1]}).drop("_first_name", "_first_code")


def resolve_results(staged: DataFrame, assessments: DataFrame, learners: DataFrame) -> Resolved:
    """Staged results to (assessment_id, learner_id) as :func:`match_results` does, and the rows that match nothing."""
    matched = match_results(staged, assessments, learners)
    rows = matched.where("_resolved").select(*staged.columns, "assessment_id", "pass_score", "learner_id")
    return Resolved(rows, matched.where("not _resolved and _counted").select(*staged.columns))


def assign_dense_ids(df: DataFrame, id_column: str, order_by: list[str], start_after: int = 0) -> DataFrame:
    """Number rows ``start_after + 1 ..`` densely in ``order_by`` order, without a global window.

    The rows are range-partitioned and sorted on the order key, each row takes
    its partition index and position, and the partition sizes (one small row
    per partition) give each partition its offset. The numbered frame is
    checkpointed first: range bounds are sampled and positions come from a
    non-deterministic expression, so a recomputation after a lost executor
    must not renumber rows. Ties in ``order_by`` are broken by all columns.
    """
    order = list(order_by) + [c for c in df.columns if c not in order_by]
    # No explicit partition count: adaptive execution sizes the range shuffle to the data
    # (merging neighbouring ranges keeps the global order).
    numbered = (df.repartitionByRange(*order)
                .sortWithinPartitions(*order)
                .withColumn("_rowpos", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    with_part = numbered.withColumn("_part", F.shiftright("_rowpos", 33)) \
                        .withColumn("_pos", F.col("_rowpos").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    return (with_part.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(id_column, F.lit(start_after) + F.col("_offset") + F.col("_pos") + F.lit(1))
            .drop("_rowpos", "_part", "_pos", "_offset"))


def max_id(df: DataFrame, id_column: str) -> int:
    """Largest stored id, 0 for an empty table (one aggregate value to the driver)."""
    value = df.agg(F.max(id_column)).first()[0]
    return int(value) if value is not None else 0
