from pyspark.sql import functions as F

from scorebook.llm.pinned import pinned


def test_pinned_rows_can_be_read_again_without_their_shuffle(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    kept = pinned(counts)
    assert spark.conf.get(name) == before
    assert sorted(kept.collect()) == sorted(kept.collect()) == sorted(counts.collect())
