"""Clean the documents table for training, stage by stage, and mix what is left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.callers import columns_aside
from scorebook.llm.decontamination import remove_contamination
from scorebook.llm.mixing import count_words, mix_sources
from scorebook.llm.passages import remove_repeats
from scorebook.llm.quality import keep_good
from scorebook.llm.simhash import keep_one_per_group
from scorebook.session import scratch_root


def _recounted(documents: DataFrame) -> DataFrame:
    """``n_chars`` again says how long the text is, after passages were cut."""
    kind = documents.schema["n_chars"].dataType
    return documents.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), "n_chars"))


def quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier scores below one half; null and empty texts are scored like any other."""
    return keep_good(documents, spark.read.parquet(f"{folder}/labels.parquet"))


def near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: that of the smallest doc_id, of equal ids by content, null last.

    Documents without words are copies of each other.
    """
    return keep_one_per_group(documents, distance=4, shingle=4)


def repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leave passages of 50 words or more in one document only; a document that was nothing else goes, a null or empty one stays."""
    return _recounted(remove_repeats(documents))


def benchmark_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of benchmark items; a document that was nothing else goes, a null or empty one stays."""
    return _recounted(remove_contamination(documents, spark.read.parquet(f"{folder}/benchmark.parquet")))


@columns_aside("text", "source")
def _mixed(documents: DataFrame) -> DataFrame:
    return mix_sources(documents.withColumn("size", count_words())).where("copies > 0").select(*documents.columns, "copies")


def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the mix takes; ``copies`` says how often. Equal rows have equal copies."""
    return _mixed(documents)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_passages", benchmark_passages),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written in the shared scratch folder."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{scratch_root(spark)}/corpus-{spark.sql('select uuid()').first()[0]}"
    for name, stage in STAGES:
        stage(spark, documents, folder).write.parquet(f"{target}/{name}")
        documents = spark.read.parquet(f"{target}/{name}")
    return documents
