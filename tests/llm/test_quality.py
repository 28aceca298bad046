import numpy as np
from pyspark.sql import functions as F

from scorebook.llm import boosting, quality


def test_trees_learn_an_interaction():
    draw = np.random.default_rng(6)
    rows = draw.random((4000, 5))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 3] > 0.3)).astype(float)
    model = boosting.fit(rows[:3000], labels[:3000])
    assert ((model.probability(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97
    assert boosting.fit(rows[:0], labels[:0]).probability(rows[:3]).tolist() == [0.5] * 3


def test_held_out_accuracy(spark, small):
    scored = quality.quality_scores(spark, small).join(spark.read.parquet(f"{small}/labels.parquet"), "doc_id")
    right = scored.where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_odd_documents_all_get_a_score(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (None, 1), (4, None), (99, 1)], "doc_id long, quality int")
    model = quality.fit_quality(odd_documents, labels)
    scored = quality.with_quality(odd_documents, model)
    assert scored.where("score between 0 and 1").count() == odd_documents.count()
    nothing = quality.fit_quality(odd_documents, labels.where(F.lit(False)))
    assert quality.keep_good(odd_documents, labels.where(F.lit(False))).columns == odd_documents.columns
    assert set(nothing.probability(np.zeros((2, len(quality.STATISTICS))))) == {0.5}
