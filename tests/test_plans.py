"""Physical-plan checks: every read-only job stays in the JVM, never pairs all rows, never windows globally."""

import pytest

from scorebook.plans import analytics, audits, reports, staging, validation

JOBS = [(m, n[4:]) for m in (reports, audits, validation, staging, analytics)
        for n in dir(m) if n.startswith("run_")]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]




def partitioned(window_line: str) -> bool:
    """A window spec lists partition columns first; a global one starts with a sort order or the frame."""
    first = window_line.split("windowspecdefinition(", 1)[1].split(", ", 1)[0]
    return not (first.startswith("specifiedwindowframe") or " ASC" in first or " DESC" in first)


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain("extended")
    return capsys.readouterr().out


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_has_no_python_pairs_or_global_window(spark, tiny, capsys, module, name):
    text = plan_text(getattr(module, f"run_{name}")(spark, tiny), capsys)
    physical = text.split("== Physical Plan ==")[1]
    for node in FORBIDDEN:
        assert node not in physical, f"{name} plans {node}"
    for line in physical.splitlines():
        # The dense-id offsets run a running sum over one row per partition (``_part``), not over table rows.
        if "Window [" in line and "windowspecdefinition(_part" not in line:
            assert partitioned(line), f"{name} has a window without partitions: {line}"


def test_scans_read_only_needed_columns(spark, tiny, capsys):
    text = plan_text(reports.run_module_kpis(spark, tiny), capsys)
    scans = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan parquet" in line]
    fact = [s for s in scans if "assessment_results" in s]
    assert fact and all("result_id" not in s and "learner_id" not in s for s in fact)


def test_global_window_is_detected(spark, capsys):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    text = plan_text(spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id"))), capsys)
    lines = [line for line in text.split("== Physical Plan ==")[1].splitlines() if "Window [" in line]
    assert lines and not any(partitioned(line) for line in lines)
