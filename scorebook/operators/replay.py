"""Which staged batches a sequential, insert-only load accepts, decided set-wise.

The rule being reproduced: batches are applied one after another in
increasing ``batch_id``. In batch ``b`` a row is *new* when its key is neither
stored nor inserted by an earlier accepted batch. ``b`` is rejected whole when
one of its new rows is faulty or, for unique keys, when a key occurs on two or
more of its new rows; otherwise all its new rows are inserted.

Replaying batch by batch would scan and anti-join the target once per batch.
Here the decision is a fixpoint instead. Given a set ``A`` of accepted
batches, a key's first accepted batch is ``min(A ∩ batches holding the key)``,
so a (key, batch) group is new exactly when ``batch <= first``; the batches
holding a new faulty group are rejected, giving the next ``A``. A batch's
status depends only on earlier batches, so after ``k`` rounds the first ``k``
batches are settled, the fixpoint is unique, and it equals the sequential
outcome. Only keys with at least one faulty group take part in the rounds,
which is a small set; each round is a small job whose answer (batch ids) is
bounded by the number of deliveries. The final annotation is one shuffle of
the candidate rows on their key.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Replay:
    """Rows annotated with ``_status`` ('known' or 'new') and ``_inserted``, plus the decisions."""

    rows: DataFrame
    accepted: list[int]
    rejected: list[int]
    rounds: int
    pinned: DataFrame | None = None

    def release(self) -> None:
        """Drop the rows kept in memory for the replay, once the annotation is no longer needed."""
        if self.pinned is not None:
            self.pinned.unpersist()


def _any_null(key: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])


def is_accepted(batch: str, rejected: Collection[int]) -> Column:
    """True for rows of accepted batches. Few are rejected, so the condition stays short however many were delivered."""
    given = F.col(batch).isNotNull()
    return given & ~F.col(batch).isin(sorted(rejected)) if rejected else given


def mark_stored(rows: DataFrame, key: list[str], stored_keys: DataFrame) -> DataFrame:
    """Tell by ``_orig`` which rows have a stored key; a null key equals none. The stored side may repeat keys."""
    marks = stored_keys.select(*key).where(~_any_null(key)).distinct().withColumn("_orig", F.lit(True))
    return rows.join(marks, key, "left").withColumn("_orig", F.coalesce(F.col("_orig"), F.lit(False)))


def replay_batches(rows: DataFrame, key: list[str], stored_keys: DataFrame, batches: list[int],
                   repeat_is_bad: bool, bad: str = "_row_bad", batch: str = "batch_id") -> Replay:
    """Decide acceptance of ``batches``, all that occur in ``rows``, which carry ``key``, ``batch`` and a ``bad`` flag.

    ``stored_keys`` holds the keys stored before the run.
    """
    # Marked rows feed both the rounds and the final annotation; keep them
    # (spilling to disk if needed) instead of resolving twice.
    marked = mark_stored(rows, key, stored_keys).persist(StorageLevel.MEMORY_AND_DISK)
    return replay_marked(marked, key, batches, repeat_is_bad, bad, batch)


def replay_marked(marked: DataFrame, key: list[str], batches: list[int], repeat_is_bad: bool, bad: str = "_row_bad",
                  batch: str = "batch_id") -> Replay:
    """:func:`replay_batches` for rows that :func:`mark_stored` has marked and the caller keeps."""
    candidates = marked.where(~F.col("_orig"))
    groups = (candidates.groupBy(*key, batch)
              .agg(F.count(F.lit(1)).alias("_n"), F.max(F.col(bad).cast("int")).alias("_bad")))
    faulty = (F.col("_bad") == 1)
    if repeat_is_bad:
        faulty = faulty | (F.col("_n") >= 2)
    groups = groups.withColumn("_faulty", faulty)
    null_key = _any_null(key)

    # Keep only the groups of keys with a faulty group (null keys form one such partition);
    # one pass over the candidates, pinned in memory for the rounds below.
    key_faulty = F.max(F.col("_faulty").cast("int")).over(Window.partitionBy(*key))
    pinned = (groups.withColumn("_key_faulty", key_faulty).where(F.col("_key_faulty") == 1)
              .withColumn("_null_key", null_key).cache())
    rejected: set[int] = set()
    rounds = 0
    for rounds in range(1, len(batches) + 2):
        first = F.min(F.when(is_accepted(batch, rejected), F.col(batch))).over(Window.partitionBy(*key))
        # A null key is never known, so its faulty groups reject their batch in every round.
        hit = (pinned.withColumn("_first", F.when(~F.col("_null_key"), first))
               .where(F.col("_faulty") & (F.col("_first").isNull() | (F.col(batch) <= F.col("_first"))))
               .select(batch).distinct())
        now = {r[0] for r in hit.collect()}
        if now == rejected:
            break
        rejected = now
    pinned.unpersist()

    accepted = [b for b in batches if b not in rejected]
    in_accepted = is_accepted(batch, rejected)
    first = F.min(F.when(in_accepted & ~F.col("_orig"), F.col(batch))).over(Window.partitionBy(*key))
    annotated = marked.withColumn("_first", F.when(~null_key, first))
    known = F.col("_orig") | (F.col("_first").isNotNull() & (F.col(batch) > F.col("_first")))
    annotated = (annotated
                 .withColumn("_status", F.when(known, F.lit("known")).otherwise(F.lit("new")))
                 .withColumn("_inserted", (F.col("_status") == "new") & in_accepted)
                 .drop("_first"))
    return Replay(annotated, accepted, sorted(rejected), rounds, marked)
