import pytest

from scorebook.operators.keys import assign_dense_ids
from scorebook.plans import reference_sql, staging
from tests.oracle import assert_same_rows

JOBS = ["type_staged_assessments", "resolve_business_keys", "new_rows_by_key", "new_pairs_by_key",
        "derive_pass_flag", "assign_surrogate_ids"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_staging_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(staging, f"run_{name}")(spark, folder), folder, reference_sql(name))


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dense_ids_do_not_depend_on_partitioning(spark, parts):
    # Made-up codes, in shuffled order and spread over several partitions.
    codes = [(f"C{(i * 7919) % 1000:04d}",) for i in range(1000)]
    df = spark.createDataFrame(codes, "code string").repartition(parts)
    got = {r.code: r.id for r in assign_dense_ids(df, "id", ["code"], 41).collect()}
    want = {c: 42 + i for i, c in enumerate(sorted(c for (c,) in codes))}
    assert got == want


def test_resolution_returns_dropped_rows(spark, odd):
    from scorebook.sources.tables import read_table
    staged = read_table(spark, odd, "staged_results")
    resolved = staging.resolve_business_keys(staged, read_table(spark, odd, "assessments"),
                                             read_table(spark, odd, "learners"))
    dropped = resolved.dropped.count()
    assert dropped > 0
    kept = staged.count() - dropped
    assert resolved.rows.select("batch_id", "received_at").distinct().count() <= kept
