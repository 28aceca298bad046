import pytest

from scorebook.plans import reports

REPORTS = ["results_overview", "module_kpis", "learner_performance", "module_target_status",
           "module_target_status_at", "modules_below_target", "assessment_kpis", "topic_area_kpis",
           "monthly_module_kpis", "learner_module_kpis"]


def test_report_schemas(spark, tiny):
    df = reports.run_module_kpis(spark, tiny)
    assert [f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields] == [
        "module_code:string", "module_name:string", "result_count:bigint",
        "average_score:decimal(9,6)", "passed_count:bigint", "pass_rate_percent:decimal(5,2)"]


def test_target_status_laws(spark, small):
    from decimal import Decimal

    from scorebook.sources.tables import read_mart
    mart = read_mart(spark, small)
    fixed = reports.module_target_status(mart).collect()
    at80 = reports.module_target_status_at(mart, Decimal("80")).collect()
    assert [tuple(r)[:-1] for r in at80] == [tuple(r) for r in fixed]
    assert all(r.target == Decimal("80.00") for r in at80)
    assert all(r.status == "On target" for r in reports.module_target_status_at(mart, Decimal("0")).collect())
    previous = None
    for target in ["50", "75.5", "80", "92.25", "100"]:
        below = {r.module_code for r in reports.module_target_status_at(mart, Decimal(target)).collect()
                 if r.status == "Below target"}
        assert previous is None or previous <= below
        previous = below
    assert {r.module_code for r in reports.modules_below_target(mart).collect()} == \
        {r.module_code for r in fixed if r.status == "Below target"}
