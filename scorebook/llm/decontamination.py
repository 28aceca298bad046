"""Find and remove benchmark passages in training documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorebook.llm.callers import columns_aside
from scorebook.llm.wordarrays import ALPHANUMERIC, Words, blocks, shingle_hashes, words_of
from scorebook.session import ensure_checkpoint_dir

#: Benchmark text that one pass broadcasts; a larger benchmark takes more passes over the documents.
PASS_BYTES = 16_000_000

_SLOTS = 1 << 22


def _joined(words: Words, first: int, size: int) -> bytes:
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[first:first + size], words.ends[first:first + size]))


class WindowSet:
    """Windows of ``window`` words of benchmark items; a shorter item is one window.

    For each length it has the windows' hashes in order, with their items and
    first words beside them: about 20 bytes a window, and the items' words, to
    tell windows of equal hashes apart.
    """

    def __init__(self, items: list[str], texts: pa.Array, window: int):
        self.items, self.words = items, words_of(texts, ALPHANUMERIC)
        sizes = np.minimum(self.words.counts, window)
        self.windows, self.seen = {}, {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            hashes, first = shingle_hashes(self.words, size)
            item = np.repeat(np.arange(len(items)), np.diff(first))
            at = np.flatnonzero(sizes[item] == size)
            at = at[np.argsort(hashes[at], kind="stable")]
            self.windows[size] = hashes[at], item[at].astype(np.int32), self.words.first[item[at]] + at - first[item[at]]
            self.seen[size] = np.zeros(min(1 << (16 * len(at)).bit_length(), _SLOTS), dtype=bool)
            self.seen[size][hashes[at] & np.uint64(len(self.seen[size]) - 1)] = True

    def find(self, words: Words) -> Iterator[tuple[int, int, int, set[int]]]:
        """Row, first word in it, number of words and items of each window that occurs."""
        for size, (known, item, begins) in self.windows.items():
            hashes, first = shingle_hashes(words, size)
            places = np.flatnonzero(self.seen[size][hashes & np.uint64(len(self.seen[size]) - 1)])
            low, high = (np.searchsorted(known, hashes[places], side=side) for side in ("left", "right"))
            for at, a, b in zip(*(x[low < high].tolist() for x in (places, low, high))):
                row = int(np.searchsorted(first, at, side="right")) - 1
                word = int(words.first[row] + at - first[row])
                if words.first[row + 1] - word >= size:
                    text = _joined(words, word, size)
                    if items := {int(item[k]) for k in range(a, b) if _joined(self.words, begins[k], size) == text}:
                        yield row, word - int(words.first[row]), size, items


def without_words(text: str, words: Words, row: int, hit: np.ndarray) -> str:
    """The text without runs of hit words; a line break marks each gap."""
    raw, base, low = text.encode(), words.offsets[row], words.first[row]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))).reshape(-1, 2)
    kept, at = [], 0
    for first, last in edges:
        kept.append(raw[at:words.starts[low + first] - base])
        at = words.ends[low + last - 1] - base
    return "\n".join(part for piece in [*kept, raw[at:]] if (part := piece.decode().strip()))


def _scan(documents: DataFrame, windows: WindowSet, clean: bool, last: bool) -> DataFrame:
    schema = documents.schema
    if last:
        kept = [f for f in schema if f.name not in ("_hits", "_items") and (clean or f.name != "text")]
        schema = T.StructType([*kept, T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                               T.StructField("items", T.ArrayType(T.StringType()))])
    shared = documents.sparkSession.sparkContext.broadcast(windows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                words = words_of(part.column("text"), ALPHANUMERIC)
                hits, items = part.column("_hits").to_pylist(), part.column("_items").to_pylist()
                for row, word, size, owners in shared.value.find(words):
                    hits[row] += [word, word + size]
                    items[row] = sorted({*items[row], *(i for k in owners if (i := shared.value.items[k]) is not None)})
                new = {"_hits": pa.array(hits, pa.list_(pa.int32())), "_items": pa.array(items, pa.list_(pa.string()))}
                if last:
                    n_hit, texts = np.zeros(len(hits), dtype=np.int64), None
                    if clean:
                        texts = part.column("text").to_pylist()
                    for row in (k for k, spans in enumerate(hits) if spans):
                        hit = np.zeros(words.counts[row], dtype=bool)
                        for a, b in zip(hits[row][::2], hits[row][1::2]):
                            hit[a:b] = True
                        n_hit[row] = hit.sum()
                        if clean:
                            texts[row] = without_words(texts[row], words, row, hit)
                    new = {"n_words": pa.array(words.counts.astype(np.int64)), "n_hit": pa.array(n_hit), "items": new["_items"]}
                    new |= {"text": pa.array(texts, pa.string())} if clean else {}
                yield pa.RecordBatch.from_arrays([new[n] if n in new else part.column(n) for n in schema.names], schema.names)

    return documents.mapInArrow(scan, schema)


@columns_aside("text")
def mark_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, clean: bool = False) -> DataFrame:
    """Find every occurrence of a benchmark window in the documents.

    Words are runs of letters, digits and characters beyond ASCII, A-Z
    lower-cased. ``documents`` has ``text`` and any other columns,
    ``benchmark`` has ``item_id`` and ``text``. Adds ``n_words``, ``n_hit``
    (words inside any occurrence) and ``items`` (ids as strings, sorted); an
    item without an id marks words but is not listed. Null and empty texts
    have no words. With ``clean`` the text loses its hit words, else the
    column goes.

    Each pass broadcasts windows of about ``PASS_BYTES`` of benchmark text,
    and texts are scanned where they are read: nothing is shuffled.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    passes = -(-(benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES) or 1
    documents = documents.withColumns({"_hits": F.array().cast("array<int>"), "_items": F.array().cast("array<string>")})
    for k in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        rows = part.select(F.col("item_id").cast("string"), "text").toArrow()
        windows = WindowSet(rows["item_id"].to_pylist(), pa.array(rows["text"].to_pylist(), pa.string()), window)
        documents = _scan(documents.checkpoint() if k else documents, windows, clean, k == passes - 1)
    return documents


@columns_aside("text")
def remove_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Cut benchmark passages out of the texts; a document that was nothing else goes. Other texts stay as they are."""
    clean = mark_contamination(documents, benchmark, window, clean=True)
    return clean.where("n_hit = 0 or text != ''").select(*documents.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of 10 words of which benchmark items, and how many words these cover."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    found = mark_contamination(documents.select("doc_id", "text"), benchmark)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
