"""How far the sources of a language differ in their words, from joint tables of one-hot level products."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.llm.wordarrays import blocks, words_of
from scorebook.session import ensure_checkpoint_dir

#: Bytes of terms: ASCII letters and everything beyond ASCII.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: Sources whose columns meet in one product.
TILE = 256

#: Terms and indicator columns in one product, at most.
_TERMS, _COLUMNS = 4096, 1500

_PARTS = 1_000_000_000


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences of each term by ``lang`` and ``source``, and the documents that hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                words = words_of(part.column("text"), LETTERS)
                sizes = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
                data = words.data[LETTERS[words.data]]
                terms = pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data))
                rows = pa.array(words.rows())
                table = pa.table({"term": terms.cast(pa.string()), "row": rows}).group_by(["term", "row"]).aggregate([([], "count_all")])
                table = table.append_column("lang", part.column("lang").take(table["row"])) \
                    .append_column("source", part.column("source").take(table["row"]))
                table = table.group_by(["lang", "source", "term"]).aggregate([("count_all", "sum"), ([], "count_all")])
                yield from table.rename_columns(["lang", "source", "term", "n", "documents"]).to_batches()

    return (documents.select("text", "lang", "source").mapInArrow(count, "lang string, source string, term string, n long, documents long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def price(n: Column | str, total: Column | str, terms: Column | str) -> Column:
    """A term's smoothed share of its group's words, in billionths: exact at any count."""
    n, total, terms = (F.col(c) if isinstance(c, str) else c for c in (n, total, terms))
    above = (n + 2).cast("decimal(19,0)") * F.lit(_PARTS).cast("decimal(10,0)")
    return F.call_function("div", above, (total + 2 * terms).cast("decimal(19,0)")) + 1


def _gap(p: Column, q: Column) -> Column:
    """The squared difference of two prices over their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _indicators(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the (group, price) levels of a block of terms: the levels and each cell's level."""
    return np.unique(np.arange(prices.shape[1]) << 32 | prices, return_inverse=True)


def _one_hot(cells: np.ndarray, levels: int) -> np.ndarray:
    out = np.zeros((len(cells), levels), dtype=np.float32)
    out[np.arange(len(cells))[:, None], cells.reshape(len(cells), -1)] = 1
    return out


def add_gaps(sums: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add the gaps between every left and right group over a block of terms to ``sums``.

    The product of the one-hot levels is the joint table of all pairs of
    groups: how many terms have one price here and another there. Each cell
    that is not empty is priced once. Counts of at most _TERMS are exact in
    the product.
    """
    (left_levels, left_cells), (right_levels, right_cells) = _indicators(left), _indicators(right)
    if max(len(left_levels), len(right_levels)) > _COLUMNS and len(left) > 1:
        half = len(left) // 2
        add_gaps(sums, left[:half], right[:half])
        add_gaps(sums, left[half:], right[half:])
        return
    joint = _one_hot(left_cells, len(left_levels)).T @ _one_hot(right_cells, len(right_levels))
    a, b = np.nonzero(joint)
    p, q = left_levels[a] & 0xFFFFFFFF, right_levels[b] & 0xFFFFFFFF
    np.add.at(sums, (left_levels[a] >> 32, right_levels[b] >> 32), joint[a, b].astype(np.int64) * ((p - q) ** 2 // (p + q)))


def pair_gaps(priced: DataFrame) -> DataFrame:
    """Sum the gaps of all pairs of groups; ``priced`` has ``lang``, ``term``, ``total`` and the term's ``prices`` in every group.

    Terms come in order of frequency, since those of like frequency share
    levels; many rare terms have the same, so the term itself parts them. More than TILE groups meet tile by tile, so that a task holds the
    sums of one pair of tiles.
    """
    tiles = F.sequence(F.lit(0), F.floor((F.size("prices") - 1) / TILE).cast("int"))
    tiled = (priced.withColumn("i", F.explode(tiles)).withColumn("j", F.explode(F.filter(tiles, lambda j: j >= F.col("i"))))
             .select("lang", "i", "j", "total", F.xxhash64("term").alias("mark"), *[F.slice("prices", F.col(k) * TILE + 1, F.lit(TILE)).alias(name)
                                                  for k, name in (("i", "left"), ("j", "right"))]))
    keys = ["lang", "i", "j"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
        """Runs of terms of one language and pair of tiles, at most _TERMS long."""
        for batch in batches:
            marks = list(zip(*(batch.column(k).to_pylist() for k in keys)))
            at = 0
            for key, run in groupby(marks):
                n = len(list(run))
                for low in range(at, at + n, _TERMS):
                    part = batch.slice(low, min(_TERMS, at + n - low))
                    yield key, *(part.column(c).flatten().to_numpy().reshape(len(part), -1) for c in ("left", "right"))
                at += n

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lang, i, j), run in groupby(rows(batches), key=lambda r: r[0]):
            sums = None
            for _, left, right in run:
                sums = np.zeros((left.shape[1], right.shape[1]), dtype=np.int64) if sums is None else sums
                add_gaps(sums, left, right)
            a, b = (x.ravel() for x in np.indices(sums.shape))
            for first, second in [(i * TILE + a, j * TILE + b), (j * TILE + b, i * TILE + a)][:1 if i == j else 2]:
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * sums.size, pa.string()), "place": pa.array(first, pa.int32()),
                                                  "other": pa.array(second, pa.int32()), "value": pa.array(sums.ravel())})

    return (tiled.repartitionByRange("lang", "i", "j", "total", "mark").sortWithinPartitions(*keys, "total")
            .mapInArrow(multiply, "lang string, place int, other int, value long")
            .groupBy("lang", "place", "other").agg(F.sum("value").alias("value")))


def compare_sources(documents: DataFrame, least: int = 10, ranks: int = 10) -> DataFrame:
    """Rank, for each source of a language, the other sources by how far they differ, and its own most typical terms.

    ``documents`` has ``text``, ``lang`` and ``source``; null is read as an
    empty text, and other columns are left out. Terms are runs of letters and
    characters beyond ASCII, A-Z lower-cased; a language keeps those in at
    least ``least`` of its rows. Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``: part 'pair' has every other source, part
    'term' up to ``ranks`` terms that the source uses more than its language
    does. Ties are ranked by item. A source without terms is compared too, and
    a language without kept terms has pairs of value 0.

    Pairs of sources are the output itself, so the sources of one language are
    held as one list.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    named = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    kept = (term_counts(named).groupBy("lang", "term")
            .agg(F.sum("documents").alias("documents"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("uses"))
            .where(F.col("documents") >= least).drop("documents").checkpoint())
    used = kept.select("lang", "term", "total", F.inline("uses"))
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size"))
    groups = (named.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(terms, "lang", "left")
              .na.fill(0, ["size", "terms", "lang_size"]).checkpoint())

    members = groups.groupBy("lang").agg(F.first("terms").alias("terms"), F.sort_array(F.collect_list(F.struct("source", "size"))).alias("members"))
    counts = F.map_from_entries("uses")
    priced = kept.join(members, "lang").withColumn("counts", counts).select("lang", "term", "total", F.transform(
        "members", lambda m: price(F.coalesce(F.get(F.transform(F.array(m), lambda x: F.try_element_at("counts", x["source"])), F.lit(0)), F.lit(0)),
                                   m["size"], F.col("terms"))).alias("prices"))
    placed = members.select("lang", F.posexplode("members").alias("place", "member")).select("lang", "place", F.col("member.source").alias("source"))
    pairs = (placed.join(placed.select("lang", F.col("place").alias("other"), F.col("source").alias("item")), "lang").where("place != other")
             .join(pair_gaps(priced), ["lang", "place", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    own = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", price("n", "size", "terms").alias("p"), price("total", "lang_size", "terms").alias("q"))
    typical = own.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    return pairs.select("*", rank).unionByName(typical.select("*", rank).where(F.col("rank") <= ranks))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of the documents table: pairs of sources and typical terms, by language."""
    return compare_sources(spark.read.parquet(f"{folder}/documents.parquet"))
