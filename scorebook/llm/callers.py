"""Keep the columns that callers bring apart from those an operator makes."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def columns_aside(*used: str) -> Callable:
    """Give all columns but ``used`` names of their own while the decorated function works on a frame, its first argument.

    So a column of any name comes back as it was. If the result has a new
    column of the same name, letter case aside, a ValueError says so.
    """

    def decorate(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(work)
        def run(frame: DataFrame, *args, **options) -> DataFrame:
            aside = {name: f"_caller_{k}" for k, name in enumerate(frame.columns) if name not in used}
            result = work(frame.select(*[F.col(f"`{n}`").alias(aside.get(n, n)) for n in frame.columns]), *args, **options)
            own = {other: name for name, other in aside.items()}
            names = [own.get(name, name) for name in result.columns]
            lowered = [name.lower() for name in names]
            if twice := sorted({name for name in names if lowered.count(name.lower()) > 1}):
                raise ValueError(f"{work.__name__} adds columns that the rows already have: {', '.join(twice)}")
            return result.select(*[F.col(n).alias(name) for n, name in zip(result.columns, names)])
        return run
    return decorate
