"""Columns that callers bring, named like those the operators use inside."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scorebook.llm import decontamination, licences, mixing, passages, quality, simhash, sitetree

NAMES = ("score", "kept_row", "_place", "row", "n_hit", "items", "path", "branches", "host", "size", "target", "line", "_copy", "_part",
         "_row_key", "_group", "signature", "Statistics", "a.b")


@pytest.fixture(scope="module")
def named(spark):
    """Made-up documents; each extra column holds its own name and the document's id."""
    texts = ["one two three four five six seven", " ".join(f"w{k}" for k in range(80)), "start " + " ".join(f"w{k}" for k in range(70)), None]
    rows = spark.createDataFrame([(k, t, "ab"[k % 2]) for k, t in enumerate(texts)], "doc_id long, text string, source string")
    return rows.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in NAMES])


def check(result, names=NAMES):
    rows = result.collect()
    assert rows
    for row in rows:
        assert all(row[name] == f"{name}{row['doc_id']}" for name in names)


def test_columns_of_any_name_come_back_as_they_were(spark, named):
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 1)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([("i", "three four five six")], "item_id string, text string")
    known = licences.licence_digests(spark)
    check(quality.keep_good(named, labels, least=0.0))
    check(passages.remove_repeats(named))
    check(decontamination.remove_contamination(named, benchmark))
    check(simhash.keep_one_per_group(named, 4, 4))
    check(corpus_pipeline.mix(spark, named, ""))
    pages = named.select("*", F.lit("http://a.org/x").alias("url"), F.lit("<p>Some text</p>").alias("html")).drop("text")
    check(sitetree.extract_text(pages))
    licensed = named.withColumn("text", F.lit(licences.KNOWN[0][1])).drop("line")
    check(licences.find_licences(licensed, known), [n for n in NAMES if n != "line"])


def test_new_columns_do_not_replace_those_of_the_same_name(named):
    sized = named.drop("size").withColumn("size", F.lit(3))
    with pytest.raises(ValueError, match="mix_sources adds columns that the rows already have: target"):
        mixing.mix_sources(sized)
