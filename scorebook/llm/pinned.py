"""Checkpoints that free the disk their making took."""

from __future__ import annotations

from pyspark.sql import DataFrame

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pinned(frame: DataFrame) -> DataFrame:
    """Checkpoint a frame and delete the shuffle files that led to it.

    Nothing reads these again, as a lost executor's rows come from the
    checkpoint. Otherwise they stay until the driver happens to collect garbage.
    """
    conf = frame.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        return frame.select("*").checkpoint()
    finally:
        conf.set(_FREE_SHUFFLES, before)
