"""Looking after a mart in use: what a refresh changed, two refreshes at once, readers during one, and merging files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.plans import reports
from scorebook.plans.loads import open_scratch_store, refresh_mart
from scorebook.sources.specs import MART_ORDER, MART_SPECS
from scorebook.sources.store import MartStore
from scorebook.sources.tables import Staged, read_staged


def target_status_changes(store: MartStore, before: int, after: int | None = None) -> DataFrame:
    """Per module, the pass rate and target status at two versions of the mart; ``after`` is the newest if left out.

    A module without results at the earlier version has none to compare.
    """
    old, new = (reports.module_target_status(store.at(n).mart()).select(
        "module_code", "module_name", *[F.col(c).alias(f"{name}_{when}") for c, name in
                                        (("result_count", "results"), ("pass_rate_percent", "pass_rate"), ("status", "status"))])
        for n, when in ((before, "before"), (store.latest() if after is None else after, "after")))
    return new.join(old, ["module_code", "module_name"], "left").na.fill(0, ["results_before"]).select(
        "module_code", "module_name", "results_before", "results_after", "pass_rate_before", "pass_rate_after", "status_before", "status_after")


def run_target_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    store = open_scratch_store(spark, folder)
    before = store.latest()
    refresh_mart(store, read_staged(spark, folder))
    return target_status_changes(store, before)


def repeated_ids(store: MartStore) -> DataFrame:
    """Per mart table, its rows and the ids that more than one row holds."""
    def count(name: str) -> DataFrame:
        rows = store.table(name).groupBy(MART_SPECS[name].id_column).count()
        return rows.agg(F.lit(name).alias("table_name"), F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
                        F.count_if(F.col("count") > 1).alias("repeated_ids"))

    return reduce(DataFrame.unionByName, [count(name) for name in MART_ORDER])


def run_concurrent_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Start two refreshes of one mart at the same time; the one that comes second waits for the other."""
    store, staged = open_scratch_store(spark, folder), read_staged(spark, folder)
    writers = [MartStore(spark, store.root, base=store.base) for _ in range(2)]
    with ThreadPoolExecutor(2) as pool:
        for run in [pool.submit(refresh_mart, writer, staged) for writer in writers]:
            run.result()
    return repeated_ids(store)


def _state(rows: DataFrame) -> tuple[int, int | None]:
    """The number of rows and a checksum of them that doesn't depend on their order."""
    return tuple(rows.agg(F.count("*"), F.bit_xor(F.xxhash64(*rows.columns))).first())


def read_during_refresh(store: MartStore, staged: Staged) -> DataFrame:
    """Refresh the mart while another reader reads all its tables in full, over and over; tell what that reader saw.

    A load adds all its batches in one step, so a read shows either the rows
    before or those after it; any other state is a partial read.
    """
    reader = MartStore(store.spark, store.root, base=store.base)
    seen: dict[str, list[tuple]] = {name: [] for name in MART_ORDER}
    before = {name: _state(store.table(name)) for name in MART_ORDER}
    with ThreadPoolExecutor(1) as pool:
        refresh = pool.submit(refresh_mart, store, staged)
        while not refresh.done() or not all(seen.values()):
            for name in MART_ORDER:
                seen[name].append(_state(reader.table(name)))
        refresh.result()
    after = {name: _state(store.table(name)) for name in MART_ORDER}

    def partial(name: str) -> int:
        """Reads of neither state, or of the earlier one after the later."""
        states = seen[name]
        grown = states.index(after[name]) if after[name] in states else len(states)
        return sum(s != (before[name] if k < grown else after[name]) for k, s in enumerate(states))

    return store.spark.createDataFrame(
        [(name, before[name][0], after[name][0], len(seen[name]), partial(name)) for name in MART_ORDER],
        "table_name string, rows_before bigint, rows_after bigint, reads bigint, partial_reads bigint")


def run_read_during_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return read_during_refresh(open_scratch_store(spark, folder), read_staged(spark, folder))


def compact_mart(store: MartStore, grace_seconds: float = 24 * 3600) -> DataFrame:
    """Merge small files of the mart and of its load records, and say how many files each table had and has.

    Folders that this store object wrote and no version needs any more are
    removed after ``grace_seconds``, in which readers can finish.
    """
    def files() -> dict[str, int]:
        return {name: sum(len(store.files.data_files(path)) for path in store.table_paths(name)) for name in MART_ORDER}

    before = files()
    store.compact()
    after, rows = files(), store.row_counts()
    store.remove_superseded(grace_seconds)
    return store.spark.createDataFrame([(name, rows[name], before[name], after[name]) for name in MART_ORDER],
                                       "table_name string, row_count bigint, files_before bigint, files_after bigint")


def run_compact_mart(spark: SparkSession, folder: str) -> DataFrame:
    store = open_scratch_store(spark, folder)
    refresh_mart(store, read_staged(spark, folder))
    # Nobody else reads this store.
    return compact_mart(store, grace_seconds=0)
