"""The cleaning pipeline, stage by stage, on the smallest tables with made-up odd rows among them."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scorebook.llm.decontamination import mark_contamination


@pytest.fixture(scope="module")
def folder(spark, tiny, tmp_path_factory, odd_documents):
    target = tmp_path_factory.mktemp("tables")
    documents, benchmark = (spark.read.parquet(f"{tiny}/{name}.parquet") for name in ("documents", "benchmark"))
    item = benchmark.where("text is not null").first().text
    odd = odd_documents.selectExpr("doc_id + 1000000 as doc_id", "text", "lang", "source", "cast(n_chars as bigint) n_chars")
    leaked = documents.limit(5).withColumns({"doc_id": F.col("doc_id") + 2_000_000, "text": F.concat_ws("\n", "text", F.lit(item))})
    documents.unionByName(odd).unionByName(leaked).write.parquet(f"{target}/documents.parquet")
    benchmark.write.parquet(f"{target}/benchmark.parquet")
    spark.read.parquet(f"{tiny}/labels.parquet").write.parquet(f"{target}/labels.parquet")
    return str(target)


def test_each_stage_keeps_its_promise(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    columns, benchmark = documents.columns, spark.read.parquet(f"{folder}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id for r in documents.select("doc_id").collect()}
        documents = stage(spark, documents, folder).checkpoint()
        rows = documents.collect()
        assert rows and {r.doc_id for r in rows} <= before
        assert documents.columns == columns + (["copies"] if name == "mix" else [])
        if name == "near_duplicates":
            assert len({r.text or "" for r in rows}) == len(rows)
        if name == "benchmark_passages":
            assert mark_contamination(documents.select("doc_id", "text"), benchmark).where("n_hit > 0").isEmpty()
            assert all(r.n_chars == len(r.text) for r in rows if r.text is not None)
    assert all(r.copies > 0 for r in rows)
