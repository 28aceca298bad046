"""Near-duplicate groups by SimHash and deletion-variant signatures."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.callers import columns_aside
from scorebook.llm.components import connected_components
from scorebook.llm.rowkeys import ROW_KEY, first_rows, with_row_key
from scorebook.llm.wordarrays import NOT_SPACE, blocks, words_of
from scorebook.session import ensure_checkpoint_dir

#: For each byte, its eight bits in the eight byte lanes of one integer, lowest bit first.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
_MOST = 255

#: Fingerprints in one comparison; a larger bucket is compared piece against piece.
PIECE = 4096


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per row, the 64-bit number whose bits are those set in over half the row's hashes."""
    counts = np.diff(first)
    out = np.zeros(len(counts), dtype=np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    pieces = -(-counts[full] // _MOST)  # a byte lane counts to 255
    piece_first = np.concatenate([[0], np.cumsum(pieces)[:-1]])
    within = np.arange(pieces.sum()) - np.repeat(piece_first, pieces)
    cuts = np.repeat(first[:-1][full], pieces) + within * _MOST
    octets = hashes.view(np.uint8).reshape(-1, 8)
    for k in range(8):
        lanes = np.add.reduceat(_LANES[octets[:, k]], cuts).view(np.uint8).reshape(-1, 8)
        ones = np.add.reduceat(lanes.astype(np.int64), piece_first, axis=0)
        octet = np.packbits(ones * 2 > counts[full][:, None], axis=1, bitorder="little")[:, 0]
        out[full] |= octet.astype(np.uint64) << np.uint64(8 * k)
    return out


def fingerprints(texts: pa.Array, shingle: int, seed: int = 42) -> np.ndarray:
    """SimHash of each text over the XXH64 of its word shingles; no words: zero."""
    words = words_of(texts, NOT_SPACE)
    kept = np.zeros(len(words.data) + 1, dtype=bool)
    kept[:-1] = NOT_SPACE[words.data]
    kept[words.ends] = True  # one space after each word
    spaced = np.full(len(kept), 32, dtype=np.uint8)
    np.copyto(spaced[:-1], words.data, where=NOT_SPACE[words.data])
    place = np.cumsum(kept) - 1
    joined = spaced[kept].tobytes()
    counts = words.counts
    index = np.arange(len(words.starts))
    last = np.minimum(index + shingle, np.repeat(words.first[1:], counts)) - 1
    keep = (last - index == shingle - 1) | (index == np.repeat(words.first[:-1], counts))
    begins, ends = place[words.starts[keep]].tolist(), (place[words.ends[last[keep]] - 1] + 1).tolist()
    digest, view = xxhash.xxh64_intdigest, memoryview(joined)
    hashes = np.fromiter((digest(view[a:b], seed) for a, b in zip(begins, ends)), dtype=np.uint64, count=len(begins))
    return majority_bits(hashes, np.concatenate([[0], np.cumsum(keep)])[words.first])


def with_fingerprint(documents: DataFrame, shingle: int, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``fingerprint``, a signed 64-bit SimHash; other columns stay."""
    schema = documents.drop(text).withColumn("fingerprint", F.lit(0).cast("long")).schema

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, text):
                marks = fingerprints(part.column(text), shingle).view(np.int64)
                rest = part.drop_columns([text])
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(marks)], [*rest.schema.names, "fingerprint"])

    return documents.mapInArrow(convert, schema)


def _segments(distance: int) -> list[tuple[int, int]]:
    """Offsets and lengths of the fewest segments of which one always differs by at most one bit."""
    count = distance // 2 + 1
    cuts = [64 * k // count for k in range(count + 1)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:])]


def _owner(difference: np.ndarray, segments: list[tuple[int, int]]) -> np.ndarray:
    """The one wildcard bit whose bucket reports a pair, of all buckets that the pair shares."""
    owner = np.full(difference.shape, 64, dtype=np.uint64)
    for low, length in reversed(segments):
        part = difference & np.uint64(((1 << length) - 1) << low)
        bit = np.bitwise_count((part & (~part + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
        owner = np.where(part == 0, np.uint64(low), np.where(np.bitwise_count(part) == 1, bit, owner))
    return owner


def _links(prints: np.ndarray, wildcard: np.ndarray, distance: int, segments: list, cut: np.ndarray) -> Iterator[np.ndarray]:
    """Links within the groups that begin at ``cut``; of a large group, only those that hold it together."""
    sizes = np.diff(np.append(cut, len(prints)))
    group = np.repeat(np.arange(len(cut)), sizes)
    small = np.repeat(sizes <= 16, sizes)
    near = lambda x, w: (np.bitwise_count(x) <= distance) & (_owner(x, segments) == w)
    for step in range(1, min(16, int(sizes.max(initial=1)))):
        at = np.flatnonzero(small[:-step] & (group[:-step] == group[step:]))
        if not len(at):
            break
        at = at[near(prints[at] ^ prints[at + step], wildcard[at])]
        yield np.stack([prints[at], prints[at + step]])
    for low, size in zip(cut[sizes > 16], sizes[sizes > 16]):
        rest, reached = np.unique(prints[low:low + size]), []
        while len(rest) or reached:
            if not reached:
                reached, rest = [rest[0]], rest[1:]
                continue
            node = reached.pop()
            hit = near(rest ^ node, wildcard[low])
            if hit.any():
                yield np.stack([np.full(hit.sum(), node), rest[hit]])
                reached.extend(rest[hit])
                rest = rest[~hit]


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links that join all fingerprints of ``distance`` or fewer differing bits into the same components.

    The 64 bits are cut into so few segments that one of them differs by at
    most one bit. Each fingerprint is filed under every segment with each of
    its bits left out in turn; fingerprints that meet in such a bucket are
    compared on all bits. Buckets of more than ``PIECE`` rows are dealt out as
    pairs of pieces, so no task holds a whole bucket. A pair is reported by
    one bucket only.
    """
    segments = _segments(distance)
    masks, shifts = [], []
    for low, length in segments:
        for bit in range(low, low + length):
            mask = (((1 << length) - 1) << low) & ~(1 << bit)
            masks.append(mask - (1 << 64) if mask >> 63 else mask)
            shifts.append(low)
    literal = lambda values, kind: F.array(*[F.lit(v).cast(kind) for v in values])
    variants = (prints.select("fingerprint").distinct()
                .select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
                .withColumn("part", F.col("fingerprint").bitwiseAND(F.element_at(literal(masks, "long"), F.col("bit") + 1)))
                .withColumn("part", F.call_function("shiftrightunsigned", "part", F.element_at(literal(shifts, "int"), F.col("bit") + 1)))
                .select("fingerprint", (F.col("part") * 64 + F.col("bit")).alias("bucket")))
    large = (variants.groupBy("bucket").count().where(F.col("count") > PIECE)
             .select("bucket", F.ceil(F.col("count") / PIECE).cast("int").alias("pieces")).checkpoint())
    if large.isEmpty():
        dealt = variants.select("bucket", F.lit(0).alias("p"), F.lit(0).alias("q"), "fingerprint")
    else:
        pieces = F.coalesce("pieces", F.lit(1))
        dealt = (variants.join(large, "bucket", "left")
                 .withColumn("piece", F.pmod(F.xxhash64("fingerprint"), pieces).cast("int"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), pieces - 1)))
                 .select("bucket", F.least("piece", "other").alias("p"), F.greatest("piece", "other").alias("q"), "fingerprint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((4, 0), dtype=np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                held = np.concatenate([held, np.stack([np.asarray(c).astype(np.int64) for c in batch.columns])], axis=1)
            if not held.shape[1]:
                continue
            new = np.append(True, (held[:3, 1:] != held[:3, :-1]).any(axis=0))
            cut = np.flatnonzero(new)
            end = held.shape[1] if batch is None else cut[-1]
            now, held = held[:, :end], held[:, end:]
            if end:
                for a, b in _links(now[3].view(np.uint64), (now[0] & 63).astype(np.uint64), distance, segments, cut[cut < end]):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return dealt.repartition("bucket", "p", "q").sortWithinPartitions("bucket", "p", "q").mapInArrow(compare, "a long, b long")


@columns_aside("doc_id", "text")
def near_duplicate_groups(documents: DataFrame, distance: int, shingle: int) -> DataFrame:
    """Give each document its ``fingerprint`` and ``component_id``, the smallest doc_id reachable over links.

    ``documents`` has ``doc_id``, ``text`` and any other columns, which stay
    (without the text). Two documents are linked if their fingerprints differ
    in ``distance`` bits or fewer. A null or empty text has fingerprint zero
    and is linked like any other; repeated rows stay rows of their own; a
    group without any doc_id has a null component.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    marked = with_fingerprint(documents, shingle).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("_least"))
    roots = connected_components(fingerprint_links(prints, distance)).withColumnRenamed("node", "fingerprint")
    grouped = (prints.join(roots, "fingerprint", "left").withColumn("_root", F.coalesce("root", "fingerprint")))
    least = grouped.groupBy("_root").agg(F.min("_least").alias("component_id"))
    return marked.join(grouped.join(least, "_root").select("fingerprint", "component_id"), "fingerprint")


@columns_aside("doc_id", "text")
def keep_one_per_group(documents: DataFrame, distance: int, shingle: int) -> DataFrame:
    """Keep of each near-duplicate group the row of the smallest doc_id (ties: by content; nulls last)."""
    keyed = with_row_key(documents)
    groups = near_duplicate_groups(keyed.select("doc_id", "text", *ROW_KEY), distance, shingle)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", *ROW_KEY)
    kept = (groups.withColumn("_group", F.coalesce(F.col("component_id").cast("string"), F.concat(F.lit("x"), "fingerprint")))
            .groupBy("_group").agg(F.min(order).alias("row")).select(*[F.col(f"row.{k}") for k in ROW_KEY]))
    return first_rows(keyed, kept)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table: 4-word shingles, at most 4 differing bits."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(documents, distance=4, shingle=4).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
