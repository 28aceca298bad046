"""Drop lines that many documents share, through sharded minimal perfect hashes of the repeated lines."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from scorebook.llm.rowkeys import ROW_KEY, with_row_key
from scorebook.llm.wordarrays import blocks, mix
from scorebook.session import ensure_checkpoint_dir

#: ASCII white space, which a line's key has at neither end.
SPACE = " \t\n\v\f\r"

#: Repeated lines in one shard of the index, about.
SHARD_LINES = 1_000_000

#: Largest index that every worker gets whole; a larger one stays dealt out by shard.
WHOLE_INDEX_BYTES = 64_000_000

#: Lines that one task looks up in a dealt-out shard, about.
LOOKUPS = 2_000_000

_INDEX = "_shard int, _sizes array<long>, _bits binary, _prints binary, _counts binary, _keepers binary"
_LINE = ["_line_high", "_line_low"]
_NO_ID = -(1 << 63)


def line_digests(text: str | None, least: int) -> list[bytes | None]:
    """A 128-bit digest of each line's key; none for keys under ``least`` code points. Null is one empty line."""
    keys = (line.strip(SPACE) for line in (text or "").split("\n"))
    # Lower-casing the bytes leaves everything but A-Z as it is.
    return [xxh3_128_digest(key.encode().lower()) if len(key) >= least else None for key in keys]


def _halves(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2)


@dataclass
class LineIndex:
    """A minimal perfect hash of line digests, with a fingerprint, a count and a keeper for each.

    Each level is an array of bits in which a digest takes a slot; those that
    share one move on to the next level. A digest's number is the number of
    set bits before its own.
    """

    sizes: list[int]
    bits: np.ndarray
    prints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    def __post_init__(self) -> None:
        self.before = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64) - np.bitwise_count(self.bits)

    @staticmethod
    def _slots(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(digests[:, 0] ^ mix(digests[:, 1], level), level) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, digests: np.ndarray, counts: np.ndarray, keepers: np.ndarray) -> LineIndex:
        """Index distinct digests."""
        left, sizes, parts, order = np.arange(len(digests)), [], [], []
        while len(left):
            size = (2 * len(left) + 63) // 64 * 64
            slots = cls._slots(digests[left], len(sizes), size)
            alone = np.bincount(slots, minlength=size)[slots] == 1
            taken = np.zeros(size, dtype=bool)
            taken[slots[alone]] = True
            order.append(left[alone][np.argsort(slots[alone])])
            parts.append(np.packbits(taken, bitorder="little").view(np.uint64))
            sizes.append(size)
            left = left[~alone]
        order = np.concatenate(order)
        return cls(sizes, np.concatenate(parts), digests[order, 1], counts[order], keepers[order])

    def numbers(self, digests: np.ndarray) -> np.ndarray:
        """The number of each digest, -1 for one that is not in the index."""
        out, left, start = np.full(len(digests), -1), np.arange(len(digests)), 0
        for level, size in enumerate(self.sizes):
            slots = start + self._slots(digests[left], level, size)
            words, place = self.bits[slots >> 6], (slots & 63).astype(np.uint64)
            held = (words >> place & np.uint64(1)).astype(bool)
            below = words & ((np.uint64(1) << place) - np.uint64(1))
            out[left[held]] = (self.before[slots >> 6] + np.bitwise_count(below))[held]
            left, start = left[~held], start + size
        out[self.prints[out] != digests[:, 1]] = -1
        return out

    def table(self, shard: int) -> pa.Table:
        """One row that :meth:`of_row` reads back."""
        arrays = (a.tobytes() for a in (self.bits, self.prints, self.counts, self.keepers))
        kinds = [pa.int32(), pa.list_(pa.int64()), *[pa.binary()] * 4]
        return pa.table([pa.array([v], kind) for v, kind in zip((shard, self.sizes, *arrays), kinds)],
                        names=[c.split()[0] for c in _INDEX.split(", ")])

    @classmethod
    def of_row(cls, row: dict) -> LineIndex:
        kinds = {"_bits": np.uint64, "_prints": np.uint64, "_counts": np.int64, "_keepers": np.int64}
        return cls(row["_sizes"], *(np.frombuffer(row[name], dtype=kind) for name, kind in kinds.items()))


def _distinct_lines(texts: DataFrame, least: int) -> DataFrame:
    """One row per document and distinct long line: the halves of its digest in place of ``_line_text``."""
    others = [f for f in texts.schema if f.name != "_line_text"]
    schema = T.StructType([*(T.StructField(name, T.LongType()) for name in _LINE), *others])

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "_line_text"):
                found = [sorted({d for d in line_digests(text, least) if d}) for text in part.column("_line_text").to_pylist()]
                rows = pa.array(np.repeat(np.arange(len(found)), [len(d) for d in found]))
                halves = _halves([d for digests in found for d in digests]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                                                  *(part.column(f.name).take(rows) for f in others)], schema.names)

    return texts.mapInArrow(lines, schema)


def repeated_line_index(documents: DataFrame, min_documents: int, least: int) -> tuple[DataFrame, int]:
    """Index the long lines that ``min_documents`` rows or more hold: one row per shard, and the number of shards.

    ``documents`` has ``text`` and ``_line_id``. Counts are added up before
    they are shuffled, so a line that a third of all documents hold is one row
    per task.
    """
    repeated = (_distinct_lines(documents.select(F.col("text").alias("_line_text"), "_line_id"), least).groupBy(*_LINE)
                .agg(F.count("*").alias("held"), F.max("_line_id").alias("keeper"))
                .where(F.col("held") >= min_documents).checkpoint())
    shards = -(-repeated.count() // SHARD_LINES) or 1

    def build(key: tuple, lines: pa.Table) -> pa.Table:
        high, low, held, keepers = (lines.column(c).to_numpy() for c in (*_LINE, "held", "keeper"))
        return LineIndex.build(np.stack([high, low], axis=1).astype(np.uint64), held, keepers).table(key[0].as_py())

    return repeated.groupBy(_shard(shards)).applyInArrow(build, _INDEX).checkpoint(), shards


def _shard(shards: int) -> F.Column:
    return F.pmod(_LINE[0], F.lit(shards)).cast("int").alias("_shard")


def _look_up_here(index: DataFrame, shards: int) -> Callable:
    """Look lines up in a copy of the whole index."""
    held = {row["_shard"]: LineIndex.of_row(row) for row in index.toArrow().to_pylist()}
    shared = index.sparkSession.sparkContext.broadcast(held)

    def look_up(batch: pa.RecordBatch, rows: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts, keepers = np.zeros(len(rows), dtype=np.int64), np.zeros(len(rows), dtype=np.int64)
        of = np.mod(digests[:, 0].astype(np.int64), shards)
        for shard, lines in shared.value.items():
            own = np.flatnonzero(of == shard)
            numbers = lines.numbers(digests[own])
            own, numbers = own[numbers >= 0], numbers[numbers >= 0]
            counts[own], keepers[own] = lines.counts[numbers], lines.keepers[numbers]
        return counts, keepers

    return look_up


def _with_hits(documents: DataFrame, index: DataFrame, shards: int, least: int) -> DataFrame:
    """Add ``_line_hits``: each document's repeated lines, looked up where their shards are.

    Only digests travel. A shard is sent to as many tasks as its lookups need,
    so a line that a third of all documents hold is spread over many.
    """
    keyed = with_row_key(documents)
    lookups = (_distinct_lines(keyed.select(F.col("text").alias("_line_text"), *ROW_KEY), least)
               .withColumn("_shard", _shard(shards)).checkpoint())
    parts = lookups.groupBy("_shard").agg(F.ceil(F.count("*") / LOOKUPS).alias("_parts"))
    # One row per shard, each of about SHARD_LINES repeated lines.
    dealt = (lookups.join(F.broadcast(parts), "_shard").withColumn("_part", F.pmod(F.monotonically_increasing_id(), "_parts"))
             .drop("_parts"))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    copies = parts.select(F.col("_shard").alias("_of"), each.alias("_copy")).join(index, F.col("_of") == F.col("_shard"))
    found = T.StructType([*(f for f in lookups.schema if f.name != "_shard"), *T.StructType.fromDDL("held long, keeper long")])

    def look_up(lines: pa.Table, shard: pa.Table) -> pa.Table:
        if not shard.num_rows:
            return pa.table({f: pa.array([], pa.int64()) for f in found.names})
        held = LineIndex.of_row(shard.to_pylist()[0])
        numbers = held.numbers(np.stack([lines.column(c).to_numpy() for c in _LINE], axis=1).astype(np.uint64))
        rows = np.flatnonzero(numbers >= 0)
        return pa.table([*(lines.column(f).take(pa.array(rows)) for f in found.names[:-2]),
                         pa.array(held.counts[numbers[rows]]), pa.array(held.keepers[numbers[rows]])], found.names)

    hits = (dealt.groupBy("_shard", "_part").cogroup(copies.groupBy("_of", "_copy")).applyInArrow(look_up, found)
            .groupBy(*ROW_KEY).agg(F.collect_set(F.struct(*_LINE, "held", "keeper")).alias("_line_hits")))
    return keyed.join(hits, list(ROW_KEY), "left").drop(*ROW_KEY)


def _look_up_hits(batch: pa.RecordBatch, rows: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Read the lines that :func:`_with_hits` found."""
    hits = [{(h["_line_high"], h["_line_low"]): (h["held"], h["keeper"]) for h in found or ()}
            for found in batch.column("_line_hits").to_pylist()]
    pairs = [hits[row].get((high, low), (0, 0)) for row, (high, low) in zip(rows.tolist(), digests.astype(np.int64).tolist())]
    found = np.array(pairs, dtype=np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def drop_repeated_lines(documents: DataFrame, min_documents: int = 3, least: int = 20, order: str = "doc_id",
                        whole_index_bytes: int = WHOLE_INDEX_BYTES) -> DataFrame:
    """Leave each long line that ``min_documents`` rows or more hold only in the last of them.

    Texts are cut at line breaks. Lines are the same if they differ only in
    outer ASCII white space and in the case of A-Z; those under ``least`` code
    points always stay. The last document is the one of the largest ``order``
    (a whole number); rows that share it all keep the line, and a null comes
    before every number. A null text is one empty line and becomes an empty
    text. Adds ``n_lines`` (before dropping), ``n_dropped`` and
    ``most_documents`` (how many rows hold the most repeated of its lines,
    0: none is repeated); columns of these names are replaced.

    An index of up to ``whole_index_bytes`` is sent to every worker, and
    documents are read once more, not shuffled. A larger one stays dealt out:
    line digests go to its shards, and what they find comes back.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    new = T.StructType.fromDDL("text string, n_lines long, n_dropped long, most_documents long")
    documents = documents.drop(*new.names[1:]).withColumn("_line_id", F.coalesce(F.col(order).cast("long"), F.lit(_NO_ID)))
    schema = T.StructType([new["text"] if f.name == "text" else f for f in documents.drop("_line_id").schema] + new.fields[1:])
    index, shards = repeated_line_index(documents, min_documents, least)
    size = index.agg(F.sum(F.octet_length("_bits") + 3 * F.octet_length("_prints"))).first()[0] or 0
    if size <= whole_index_bytes:
        look_up = _look_up_here(index, shards)
    else:
        documents, look_up = _with_hits(documents, index, shards, least), _look_up_hits

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                texts = [text or "" for text in part.column("text").to_pylist()]
                digests = [line_digests(text, least) for text in texts]
                places = [(row, place) for row, found in enumerate(digests) for place, digest in enumerate(found) if digest]
                rows = np.array([row for row, _ in places], dtype=np.int64)
                held, keepers = look_up(part, rows, _halves([digests[row][place] for row, place in places]))
                most, dropped = np.zeros(len(texts), dtype=np.int64), [set() for _ in texts]
                np.maximum.at(most, rows, held)
                for k in np.flatnonzero((held > 0) & (keepers != part.column("_line_id").to_numpy()[rows])).tolist():
                    dropped[places[k][0]].add(places[k][1])
                for row, gone in enumerate(dropped):
                    if gone:
                        texts[row] = "\n".join(line for place, line in enumerate(texts[row].split("\n")) if place not in gone)
                columns = {"text": pa.array(texts, pa.string()), "n_lines": pa.array([len(d) for d in digests], pa.int64()),
                           "n_dropped": pa.array([len(d) for d in dropped], pa.int64()), "most_documents": pa.array(most)}
                yield pa.RecordBatch.from_arrays([columns[n] if n in columns else part.column(n) for n in schema.names], schema.names)

    return documents.mapInArrow(rewrite, schema)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document other documents repeat, and a digest of the text without them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"),
                                                 "most_documents")
