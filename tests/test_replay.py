from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scorebook.operators.replay import replay_batches
from tests.sequential import replay

# Made-up deliveries: small key and batch ranges so keys recur across batches,
# repeat within batches and are sometimes faulty or null.
row = st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e"])),
                st.integers(min_value=1, max_value=6), st.booleans())
rows_strategy = st.lists(row, min_size=1, max_size=25)
stored_strategy = st.sets(st.sampled_from(["a", "b", "c", "d", "e"]), max_size=2)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, stored=stored_strategy, repeat_is_bad=st.booleans())
def test_setwise_replay_equals_sequential_replay(spark, rows, stored, repeat_is_bad):
    data = [(k, b, bad or k is None) for k, b, bad in rows]
    df = spark.createDataFrame(data, "code string, batch_id bigint, _row_bad boolean")
    keys = spark.createDataFrame([(k,) for k in sorted(stored)], "code string")
    batches = sorted({b for _, b, _ in data})
    got = replay_batches(df, ["code"], keys, batches, repeat_is_bad)
    inserted = sorted((r.code, r.batch_id) for r in got.rows.where("_inserted").collect())
    got.release()
    dicts = [{"code": k, "batch_id": b, "bad": bad} for k, b, bad in data]
    want_rows, want_rejected = replay(stored, dicts, key=lambda r: r["code"], bad=lambda r: r["bad"],
                                      repeat_is_bad=repeat_is_bad)
    assert got.rejected == want_rejected
    assert inserted == sorted((r["code"], r["batch_id"]) for r in want_rows)


def test_conditions_stay_short_with_many_deliveries(spark):
    def plan_length(deliveries):
        df = spark.range(1, deliveries + 1).selectExpr("cast(id as string) AS code", "id AS batch_id", "id = 3 AS _row_bad")
        got = replay_batches(df, ["code"], df.select("code").limit(0), list(range(1, deliveries + 1)), True)
        assert got.rejected == [3] and got.rows.where("_inserted").count() == deliveries - 1
        got.release()
        return len(got.rows._jdf.queryExecution().analyzed().toString())

    assert plan_length(500) < plan_length(10) + 200
