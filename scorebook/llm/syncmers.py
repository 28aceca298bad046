"""Document fingerprints from closed syncmers, in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.llm.rowkeys import ROW_KEY, with_row_key
from scorebook.operators.keys import assign_dense_ids
from scorebook.session import ensure_checkpoint_dir

#: Words in a k-mer and in the inner substrings that decide whether it is chosen.
KMER, INNER = 7, 2

#: Empty units before and after a text, so that its first and last words stand in as many k-mers as there are units.
PAD = 3

#: Characters of a word that are one unit; what is beyond them goes on as single characters.
WORD = 24


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _units(text: Column) -> Column:
    """Words between ASCII white space, long ones cut; few texts have any, so the others are passed on as they are."""
    def cut(words: Column) -> Column:
        rest = lambda word: F.split(F.substring(word, F.lit(WORD + 1), F.length(word) - WORD), "")
        parts = F.transform(words, lambda w: F.when(F.length(w) <= WORD, F.array(w)).otherwise(
            F.concat(F.array(F.substring(w, 1, WORD)), rest(w))))
        return F.when(F.exists(words, lambda w: F.octet_length(w) > WORD), F.flatten(parts)).otherwise(words)

    return _bind(F.split(text, r"[\x20\x09-\x0D]+"), cut)


def anchors(text: str) -> Column:
    """Hashes of the text's closed syncmers, in text order, each once.

    A k-mer is chosen if the least hash of its inner substrings stands at its
    first or last place. That depends on the k-mer alone, so an edit changes
    no anchor beyond the k-mers it touches. Units are words, and the single
    characters of what is beyond a word's usual length, so a text without
    spaces has anchors too. Texts of any length are cut alike. A text without
    a chosen k-mer has one anchor, its whole text; a null or empty one has
    none.
    """
    inner = KMER - INNER + 1

    def chosen(pairs: Column, units: Column) -> Column:
        def at(_: Column, i: Column) -> Column:
            places = [F.get(pairs, i + k) for k in range(inner)]
            edge = F.least(places[0], places[-1]) <= F.least(*places[1:-1])
            return F.when(edge, F.hash(*[F.get(units, i + k) for k in range(KMER)]))

        return F.filter(F.transform(F.slice(pairs, 1, F.greatest(F.size(pairs) - inner + 1, F.lit(0))), at), lambda x: x.isNotNull())

    def of_units(units: Column) -> Column:
        pairs = F.transform(F.slice(units, 1, F.greatest(F.size(units) - INNER + 1, F.lit(0))),
                            lambda x, i: F.xxhash64(x, F.get(units, i + 1)))
        found = F.array_distinct(_bind(pairs, lambda p: chosen(p, units)))
        return F.when(F.size(found) > 0, found).otherwise(F.array(F.hash(F.array_join(units.cast("array<string>"), " "))))

    value = F.coalesce(text, F.lit(""))
    edge = F.array_repeat(F.lit(0).cast("long"), PAD)
    return F.when(value == "", F.array().cast("array<int>")).otherwise(
        _bind(F.concat(edge, F.transform(_units(value), lambda x: F.xxhash64(x)), edge), of_units))


def fingerprint(found: str) -> Column:
    """Anchors as one string of eight hexadecimal digits each."""
    digits = F.transform(found, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def likeness(a: str, b: str) -> Column:
    """Shared anchors over the mean number of anchors; two empty fingerprints are alike."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def fingerprint_with_neighbour(documents: DataFrame) -> DataFrame:
    """Fingerprint each document, the document after it by ``doc_id``, and a text edited with that one.

    The edited text has its last quarter of code points replaced by as many
    (or all) from the start of the next document; the first follows the last.
    Null ids come first, equal ids are ordered by content, equal rows share
    their neighbour and stay rows of their own. A null text counts as empty.

    Neighbours are found on a table of ids and lengths; the text is dealt out
    once, and only the quarter that an edit needs moves again.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = with_row_key(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    rows = texts.select("doc_id", *ROW_KEY, F.length("text").cast("long").alias("n_chars")).distinct()
    numbered = assign_dense_ids(rows, "_turn", ["doc_id", *ROW_KEY]).checkpoint()
    count = numbered.count()
    before = [f"_before{k}" for k in ROW_KEY]
    previous = numbered.select((F.col("_turn") % F.lit(max(count, 1)) + 1).alias("_turn"), "doc_id", "n_chars",
                               *[F.col(k).alias(b) for k, b in zip(ROW_KEY, before)])
    links = numbered.select("_turn", *ROW_KEY).join(previous, "_turn").drop("_turn").checkpoint()

    # Both sides of the last join read the same columns by the same key, so the texts are dealt out once.
    dealt = texts.select(*ROW_KEY, "text")
    same = Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY)
    once = dealt.withColumn("_again", F.lag(ROW_KEY[0]).over(same)).where("_again is null")
    follower = (once.join(links, list(ROW_KEY))
                .select("doc_id", *[F.col(b).alias(k) for k, b in zip(ROW_KEY, before)], "n_chars",
                        F.expr("substring(text, 1, int(n_chars div 4))").alias("_patch"), anchors("text").alias("_next_anchors")))
    both = (dealt.join(follower, list(ROW_KEY))
            .withColumn("_edited", F.expr("concat(substring(text, 1, int(n_chars - n_chars div 4)), _patch)"))
            .select("doc_id", "n_chars", F.sha2("_edited", 256).alias("edited_sha256"), anchors("text").alias("_own"),
                    anchors("_edited").alias("_changed"), "_next_anchors"))
    return both.select("doc_id", "n_chars", "edited_sha256", fingerprint("_own").alias("fingerprint"),
                       fingerprint("_changed").alias("edited_fingerprint"), likeness("_own", "_changed").alias("near_edited"),
                       likeness("_own", "_next_anchors").alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they take an edit and tell neighbours apart."""
    return fingerprint_with_neighbour(spark.read.parquet(f"{folder}/documents.parquet"))
