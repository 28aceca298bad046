"""Find passages that repeat across documents and keep one of each, by compact windows.

A min-hash of a passage is the least hash of its shingles. All passages of a
text that have the same one form a compact window: the shingle at its
``centre`` is the least from ``left`` to ``right``, so each passage between
these that holds the centre has its hash. The windows are the nodes of the
Cartesian tree over the text's hashes. Joining the intervals of two trees
gives the passages that share two min-hashes; documents that have one in
common are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorebook.llm.callers import columns_aside
from scorebook.llm.decontamination import without_words
from scorebook.llm.pinned import pinned
from scorebook.llm.rowkeys import ROW_KEY, with_row_key
from scorebook.llm.wordarrays import NOT_SPACE, blocks, mix, shingle_hashes, words_of
from scorebook.session import ensure_checkpoint_dir

#: Words in a shingle, and the least length of a passage in words.
SHINGLE, PASSAGE = 5, 50

#: Least Jaccard similarity of two passages' shingles.
SIMILARITY = 0.8

#: Signatures of a passage. Each is made of two min-hashes, so that one common phrase alone makes none.
KEYS = 4

#: Most leading bits of a signature that choose one of a filter's 64-bit words, which bounds the filter to 32 MB.
FILTER_BITS = 22

#: Low bits of a hash that give way to its scrambled place, so that equal shingles have an order and places can be told from hashes.
_PLACE_BITS = 20
_PLACE = np.uint64((1 << _PLACE_BITS) - 1)
_SCRAMBLE, _RESTORE = np.uint64(0x9E375), np.uint64(pow(0x9E375, -1, 1 << _PLACE_BITS))

_ROW = ROW_KEY[0]


def whole_windows(first: np.ndarray, width: int) -> np.ndarray:
    """Places where ``width`` neighbours of one row begin."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return np.flatnonzero(row[width - 1:] == row[:max(len(row) - width + 1, 0)])


def window_minima(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each of ``starts`` on."""
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, dtype=np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[starts], ahead[starts + width - 1])


class CompactWindows(NamedTuple):
    """Min-hashes and, for each, its place and the first and last place of the passages that have it."""

    least: np.ndarray
    centre: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _smaller_before(values: np.ndarray) -> np.ndarray:
    """Place of the nearest value before each that is not larger; -1 if there is none."""
    before, bounded = np.arange(-1, len(values) - 1), np.append(values, np.uint64(0))
    larger = np.arange(len(values))
    while len(larger := larger[bounded[before[larger]] > values[larger]]):
        before[larger] = before[before[larger]]
    return before


def compact_windows(hashes: np.ndarray, first: np.ndarray, width: int) -> CompactWindows:
    """Nodes of each row's Cartesian tree that span ``width`` shingles or more.

    Such a node is the least of some run of ``width``, and so are the nodes
    above it: the tree is built from those alone, about 2 in ``width`` places.
    """
    starts = whole_windows(first, width)
    ranked = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64) * _SCRAMBLE & _PLACE
    least = window_minima(ranked, starts, width)
    new = np.flatnonzero(np.append(True, least[1:] != least[:-1])[:len(least)])
    centre = starts[new] + ((least[new] * _RESTORE - starts[new].astype(np.uint64)) & _PLACE).astype(np.int64)
    values, row = ranked[centre], np.searchsorted(first, centre, side="right") - 1
    before, after = _smaller_before(values), len(centre) - 1 - _smaller_before(values[::-1])[::-1]
    left = np.maximum(np.append(centre, -1)[before] + 1, first[row])
    right = np.minimum(np.append(centre, len(hashes))[after], first[row + 1]) - 1
    return CompactWindows(values >> np.uint64(_PLACE_BITS), centre, left, right)


def join_windows(one: CompactWindows, two: CompactWindows, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of windows, as places in ``one`` and ``two``, that a passage of ``width`` shingles has in common."""
    low, high = np.searchsorted(two.centre, one.centre - width, side="right"), np.searchsorted(two.centre, one.centre + width)
    count = high - low
    a = np.repeat(np.arange(len(low)), count)
    b = np.arange(len(a)) + np.repeat(low - np.cumsum(count) + count, count)
    left, right = np.maximum(one.left[a], two.left[b]), np.minimum(one.right[a], two.right[b])
    near, far = np.minimum(one.centre[a], two.centre[b]), np.maximum(one.centre[a], two.centre[b])
    shared = (left <= near) & (far <= right) & (right - left + 1 >= width)
    return a[shared], b[shared]


def _signature_filter(signatures: DataFrame) -> tuple[np.ndarray, int]:
    """A bit for each signature, and the number of leading bits that choose its word; signatures may share a bit.

    The filter has 16 bits or more for each signature, up to its greatest size.
    Beyond that it lets more rows through, which the join drops.
    """
    size = min(max(signatures.count() // 4, 1).bit_length(), FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, int(shiftrightunsigned(signature, {64 - 6 - size}) & 63L))")
    words = signatures.groupBy(F.expr(f"shiftrightunsigned(signature, {64 - size})").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << size, dtype=np.int64)
    out[np.asarray(words.column("word"))] = np.asarray(words.column("bits"))
    return out.view(np.uint64), size


def _signatures(documents: DataFrame, width: int, wanted: Broadcast | None = None) -> DataFrame:
    """Rows (signature, document) for the pairs of min-hashes that passages of ``width`` shingles have.

    With a filter ``wanted``, signatures without a bit there are left out.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in blocks(b, "text")):
            hashes, first = shingle_hashes(words_of(part.column("text"), NOT_SPACE), SHINGLE)
            keys = np.asarray(part.column(_ROW))
            for k in range(KEYS):
                one, two = (compact_windows(mix(hashes, 2 * k + j), first, width) for j in range(2))
                a, b = join_windows(one, two, width)
                signature = mix(one.least[a] + mix(two.least[b]), k)
                row = keys[np.searchsorted(first, one.centre[a], side="right") - 1]
                if wanted is not None:
                    bits, size = wanted.value
                    bit = (signature >> np.uint64(64 - 6 - size)) & np.uint64(63)
                    there = (bits[signature >> np.uint64(64 - size)] >> bit & np.uint64(1)).astype(bool)
                    signature, row = signature[there], row[there]
                yield pa.RecordBatch.from_arrays([pa.array(signature.view(np.int64)), pa.array(row)], ["signature", "row"])

    return documents.select(_ROW, "text").mapInArrow(convert, "signature long, row long")


def repeated_spans(mine: pa.Array, other: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, first words and ends (beyond the last word) of passages of ``mine`` that stand in the text beside it.

    A passage has at least ``width`` shingles. Two passages of equal length
    have a Jaccard similarity s if 2s/(1+s) of the shingles of one are in the
    other; each run of ``width`` places must reach that share.
    """
    words = words_of(mine, NOT_SPACE)
    hashes, first = shingle_hashes(words, SHINGLE)
    there, there_first = shingle_hashes(words_of(other, NOT_SPACE), SHINGLE)
    row = np.repeat(np.arange(len(mine)), np.diff(first))
    there_row = np.repeat(np.arange(len(mine)), np.diff(there_first))
    known = np.unique(there + mix(there_row.astype(np.uint64), 9))
    keys = hashes + mix(row.astype(np.uint64), 9)
    hit = known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys if len(known) else np.zeros(len(keys), dtype=bool)
    if len(hit) < width:
        return (np.zeros(0, dtype=np.int64),) * 3
    total = np.concatenate([[0], np.cumsum(hit)])
    dense = total[width:] - total[:-width] >= np.ceil(2 * SIMILARITY / (1 + SIMILARITY) * width - 1e-9)
    dense &= row[width - 1:] == row[:len(dense)]
    change = np.zeros(len(hit) + 1, dtype=np.int64)
    np.add.at(change, np.flatnonzero(dense), 1)
    np.add.at(change, np.flatnonzero(dense) + width, -1)
    covered = np.cumsum(change[:-1]) > 0
    edge = np.append(True, row[1:] != row[:-1])
    begins = np.flatnonzero(covered & (edge | ~np.append(False, covered[:-1])))
    ends = np.flatnonzero(covered & (np.append(edge[1:], True) | ~np.append(covered[1:], False))) + 1
    places = np.flatnonzero(hit)
    begins, ends = places[np.searchsorted(places, begins)], places[np.searchsorted(places, ends) - 1] + 1
    keep = ends - begins >= width
    begins, ends = begins[keep], ends[keep]
    rows = row[begins] if len(begins) else begins
    word = begins - first[rows]
    return rows, word, word + (ends - begins) + SHINGLE - 1


def _pairs(keyed: DataFrame, width: int) -> DataFrame:
    """Documents (``row``) that share a signature with an earlier one (``kept_row``).

    Every document is paired with the earliest one of each signature it has,
    so a signature of n documents makes n - 1 pairs. Most signatures are of
    one document, and a filter spares them the way to the join.
    """
    first = pinned(_signatures(keyed, width).groupBy("signature").agg(F.min("row").alias("kept_row"), F.max("row").alias("_last"))
                   .where("kept_row < _last").select("signature", "kept_row"))
    windows = _signatures(keyed, width, keyed.sparkSession.sparkContext.broadcast(_signature_filter(first)))
    return pinned(windows.join(first, "signature").where("row != kept_row").select("row", "kept_row").distinct())


def _cut(part: pa.RecordBatch, spans: list[tuple[int, int]]) -> pa.RecordBatch | None:
    """The one row of ``part`` without the words in ``spans``; None if nothing is left."""
    words = words_of(part.column("text"), NOT_SPACE)
    hit = np.zeros(len(words.starts), dtype=bool)
    for first, end in spans:
        hit[first:end] = True
    text = without_words(part.column("text")[0].as_py(), words, 0, hit)
    return part.set_column(part.schema.get_field_index("text"), "text", pa.array([text], part.column("text").type)) if text else None


@columns_aside("text")
def remove_repeats(documents: DataFrame, passage: int = PASSAGE, report: bool = False) -> DataFrame:
    """Cut passages of ``passage`` words or more out of all documents but one; a document that was nothing else goes.

    Texts without such a passage stay as they are, null and empty ones too.
    Equal rows count as one document. Which document is the earlier one, and
    keeps the passage, is settled by a hash of its row.

    With ``report`` the result has the passages instead: ``row`` and
    ``kept_row`` (first keys of ``with_row_key``), ``first_word`` and
    ``end_word``, which is one beyond the last.

    Candidates carry the earlier text to the later document, where all
    shingles are compared. A document's pairs follow each other there, so a
    task holds one pair at a time, however many partners a document has.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    width = passage - SHINGLE + 1
    keyed = with_row_key(documents)
    dealt = keyed.select(_ROW, "text")
    same = Window.partitionBy(_ROW).orderBy(_ROW)
    once = dealt.withColumn("_before", F.lag(_ROW).over(same)).where("_before is null")
    earlier = (once.join(_pairs(keyed, width).withColumnRenamed("kept_row", _ROW), _ROW)
               .select(F.col("row").alias(_ROW), F.col(_ROW).alias("kept_row"), F.col("text").alias("_kept_text")))
    if report:  # reads the same columns by the same key as ``once``, so the texts are dealt out once
        sides = dealt.join(earlier, _ROW).select(F.col(_ROW).alias("row"), "text", "kept_row", "_kept_text")
        schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("kept_row", T.LongType()),
                               T.StructField("first_word", T.IntegerType()), T.StructField("end_word", T.IntegerType())])
    else:
        sides = (keyed.withColumn("_place", F.monotonically_increasing_id()).join(earlier, _ROW, "left")
                 .select(*documents.columns, "_place", "kept_row", "_kept_text"))
        schema = documents.schema

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, spans = None, []
        for part in (p for b in batches for q in blocks(b, "text") for p in blocks(q, "_kept_text")):
            rows, begins, ends = repeated_spans(part.column("text"), part.column("_kept_text"), width)
            if report:
                taken = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([taken.column("row"), taken.column("kept_row"), pa.array(begins.astype(np.int32)),
                                                  pa.array(ends.astype(np.int32))], schema.names)
                continue
            place = np.asarray(part.column("_place"))
            texts, found = part.select(schema.names), {}
            for row, begin, end in zip(rows.tolist(), begins.tolist(), ends.tolist()):
                found.setdefault(place[row], []).append((begin, end))
            starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            if held is not None and place[0] == held[0]:
                spans += found.pop(place[0], [])
                starts = starts[1:]
            if len(starts):
                if held is not None and (last := _cut(held[1], spans) if spans else held[1]) is not None:
                    yield last
                whole = starts[:-1][[place[k] not in found for k in starts[:-1]]] if len(starts) > 1 else starts[:0]
                yield texts.take(pa.array(whole))
                yield from (x for k in starts[:-1] if place[k] in found and (x := _cut(texts.slice(k, 1), found[place[k]])) is not None)
                held, spans = (place[starts[-1]], texts.take(pa.array(starts[-1:]))), found.get(place[starts[-1]], [])
        if held is not None and (last := _cut(held[1], spans) if spans else held[1]) is not None:
            yield last

    return sides.mapInArrow(verify, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that repeat an earlier document's, one row each, with the document that keeps it."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    ids = with_row_key(documents).select(F.col(_ROW).alias("row"), "doc_id")
    kept = ids.select(F.col("row").alias("kept_row"), F.col("doc_id").alias("kept_doc_id")).distinct()
    return (remove_repeats(documents, report=True).distinct().join(ids, "row").join(kept, "kept_row")
            .select("doc_id", "kept_doc_id", "first_word", "end_word"))
