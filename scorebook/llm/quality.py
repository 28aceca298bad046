"""Score documents for quality by boosted trees over statistics of their texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorebook.llm.boosting import Trees, fit
from scorebook.llm.callers import columns_aside
from scorebook.llm.wordarrays import NOT_SPACE, blocks, mix, words_of

#: Labelled documents that the trees are fitted to, at most.
SAMPLE = 20_000

_CLASSES = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "beyond_ascii": range(128, 256),
            "blank": (9, 11, 12, 13, 32), "line_end": (10,), "sentence": b".,;:'\"-()", "question": b"?!"}
_CLASS_OF = np.full(256, len(_CLASSES), dtype=np.int64)
for _k, _codes in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_codes)] = _k
_WIDTH = len(_CLASSES) + 1

#: What the trees see of a text.
STATISTICS = (*(f"share_{name}" for name in _CLASSES), "share_symbol", "log_words", "word_length", "long_words", "short_words",
              "words_a_line", "distinct_words", "distinct_pairs", "symbol_ended_words", "upper_started_words", "sentence_ended_words")


def _distinct(keys: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Number of different keys in each row."""
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])) if len(keys) else np.zeros(0, dtype=bool)
    return np.bincount(rows[new], minlength=count)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; null and empty texts: all zero."""
    words = words_of(texts, NOT_SPACE, lower=False)
    count, rows = len(texts), words.rows()
    length, n = np.diff(words.offsets), np.maximum(words.counts, 1)
    kinds = np.bincount(np.repeat(np.arange(count) * _WIDTH, length) + _CLASS_OF[words.data], minlength=count * _WIDTH)
    kinds = kinds.reshape(count, _WIDTH)
    size, hashes = words.ends - words.starts, words.hashes()
    share = lambda flags: np.bincount(rows, flags, count) / n
    first, last = (_CLASS_OF[words.data[at]] for at in (words.starts, words.ends - 1))
    same = rows[1:] == rows[:-1]
    pairs = mix(hashes[:-1], 1)[same] + hashes[1:][same]
    return np.column_stack([
        kinds / np.maximum(length, 1)[:, None], np.log1p(words.counts), share(size), share(size > 12), share(size < 4),
        words.counts / (kinds[:, 5] + 1), _distinct(hashes, rows, count) / n, _distinct(pairs, rows[1:][same], count) / n,
        share(last == _WIDTH - 1), share(first == 0), share(last == 6)])


def _with_statistics(documents: DataFrame) -> DataFrame:
    schema = documents.drop("text").withColumn("statistics", F.array().cast("array<double>")).schema

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in blocks(b, "text")):
            values = pa.array(list(statistics(part.column("text"))), pa.list_(pa.float64()))
            rest = part.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, values], [*rest.schema.names, "statistics"])

    return documents.mapInArrow(convert, schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document's label is kept for measuring: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Fit the trees to at most ``sample`` labelled documents that are not held out, picked by a hash of the id.

    Several labels of one document count as their mean; documents without a
    label, and labels without a document, are passed over.
    """
    known = (labels.where(~held_out() & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.avg("quality").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    rows = (_with_statistics(texts).groupBy("doc_id").agg(F.min(F.struct("statistics", "label")).alias("row"))
            .select("doc_id", "row.*").toPandas().sort_values("doc_id"))
    values = np.array(rows["statistics"].tolist(), dtype=np.float64).reshape(-1, len(STATISTICS))
    return fit(values, rows["label"].to_numpy(dtype=np.float64))


@columns_aside("text")
def with_quality(documents: DataFrame, model: Trees, keep_text: bool = False) -> DataFrame:
    """Add ``score``, the probability of good quality, to documents; any text gets one, an empty one too.

    The text goes unless ``keep_text``; other columns stay.
    """
    kept = documents if keep_text else documents.drop("text")
    schema = T.StructType([*kept.schema, T.StructField("score", T.DoubleType())])
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in blocks(b, "text")):
            score = pa.array(shared.value.probability(statistics(part.column("text"))))
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in schema.names[:-1]), score], schema.names)

    return documents.mapInArrow(convert, schema)


@columns_aside("doc_id", "text")
def keep_good(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents that score ``least`` or more, with the columns they came with."""
    return with_quality(documents, fit_quality(documents, labels), keep_text=True).where(F.col("score") >= least).drop("score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of each document, from trees fitted to labels that are not held out."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = with_quality(documents.select("doc_id", "text"), fit_quality(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
