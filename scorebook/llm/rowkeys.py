"""A key for each distinct row, to take decisions on small columns back to whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW_KEY = ("_row_key", "_row_check")


def with_row_key(frame: DataFrame) -> DataFrame:
    """Add two 64-bit hashes over all columns; equal rows share them, null columns count."""
    columns = [F.col(f"`{name}`") for name in frame.columns]
    nulls = F.concat_ws("", *[F.when(c.isNull(), "0").otherwise("1") for c in columns])
    return frame.withColumns({ROW_KEY[0]: F.xxhash64(*columns, nulls), ROW_KEY[1]: F.xxhash64(nulls, *columns)})


def first_rows(keyed: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``keyed`` whose key is in ``kept``, one of each, without the key."""
    once = Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY)
    return (keyed.join(kept, list(ROW_KEY), "left_semi").withColumn("_copy", F.row_number().over(once))
            .where("_copy = 1").drop("_copy", *ROW_KEY))
