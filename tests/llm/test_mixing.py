from random import Random

from pyspark.sql import functions as F

from scorebook.llm import mixing


def slow_targets(sizes, weights, share, most):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, open_, target = sum(sizes.values()) * share, set(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > sizes[s] * most}
        if not full:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: sizes[s] * most for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def test_targets_equal_resharing_by_hand(spark):
    sizes = {"a": 100, "b": 900, "c": 10, "B": 400, None: 300, "é": 5}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(frame, (3, 1, 2), 1.5, 2.0).collect()}
    want = slow_targets(sizes, (3, 1, 2), 1.5, 2.0)
    assert found.keys() == want.keys() and all(abs(found[s] - want[s]) < 1e-6 for s in want)


def test_balance_keeps_totals_and_chances():
    draw = Random(5)
    size = [draw.randint(1, 500) for _ in range(200)]
    taken = [0.0] * len(size)
    for run in range(400):
        result = mixing.balance([0.3] * len(size), size, Random(run))
        assert sum(0 < c < 1 for c in result) <= 2
        assert abs(sum(result) - 60) < 1e-6 and abs(sum(c * s for c, s in zip(result, size)) - 0.3 * sum(size)) < 1e-4
        taken = [t + c for t, c in zip(taken, result)]
    assert all(abs(t / 400 - 0.3) < 0.13 for t in taken)


def test_mix_meets_targets_and_repeats_itself(spark, small, monkeypatch):
    monkeypatch.setattr(mixing, "FLIGHT", 20)
    first, again = (mixing.mixed_documents(spark, small) for _ in range(2))
    assert sorted(first.collect()) == sorted(again.repartition(3).collect())
    sources = first.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 0.02 * r.target for r in sources)
    assert first.where("taken > 2 * size").count() == 0


def test_odd_documents(spark, odd_documents):
    mixed = mixing.mix_sources(odd_documents.withColumn("size", mixing.count_words()))
    assert mixed.count() == odd_documents.count()
    assert mixed.where("copies is null or copies > 2 or copies < 0").count() == 0
    assert mixing.mix_sources(odd_documents.where(F.lit(False)).withColumn("size", mixing.count_words())).count() == 0
