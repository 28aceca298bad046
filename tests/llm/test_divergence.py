"""Source divergence against counting term by term in whole Python numbers."""

import re
from collections import Counter

import pytest

from scorebook.llm import divergence
from scorebook.llm.divergence import compare_sources


def counted(rows, least=10, ranks=10):
    rows = [tuple(v or "" for v in r) for r in rows]
    out = []
    for lang in {r[1] for r in rows}:
        terms = [(source, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)))
                 for text, l, source in rows if l == lang]
        documents = Counter(t for _, words in terms for t in set(words))
        kept = [t for t, n in documents.items() if n >= least]

        def prices(words):
            uses = Counter(words)
            total = sum(uses[t] for t in kept)
            return {t: 1 + 10 ** 9 * (uses[t] + 2) // (total + 2 * len(kept)) for t in kept}, uses

        whole, _ = prices([w for _, words in terms for w in words])
        groups = {s: prices([w for source, words in terms if source == s for w in words]) for s in {s for s, _ in terms}}
        for source, (p, uses) in groups.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), s) for s, (q, _) in groups.items() if s != source]
            typical = [((p[t] - whole[t]) ** 2 // (p[t] + whole[t]), t) for t in kept if uses[t] and p[t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", typical, ranks)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, source, part, item, value, k) for k, (value, item) in enumerate(items[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("tile", [divergence.TILE, 3])
def test_equals_counting_term_by_term(spark, monkeypatch, small, tile):
    monkeypatch.setattr(divergence, "TILE", tile)
    monkeypatch.setattr(divergence, "_COLUMNS", 60)
    frame = spark.read.parquet(f"{small}/documents.parquet")
    rows = [(r.text, r.lang, r.source) for r in frame.collect()]
    assert sorted(map(tuple, compare_sources(frame).collect())) == counted(rows)


def test_odd_rows(spark):
    """Made-up rows: nulls, texts without terms, a language without kept terms, ties, repeated rows and clashing columns."""
    rows = [("aa Bb cc", "en", "a")] * 3 + [("aa aa ÄÖ äö", "en", "b"), ("bb, aa-cc 1234", "en", None), (None, "en", "d"), ("x" * 300_000 + " aa", "en", "a"),
            ("", None, None), ("12 34", None, "a"), ("solo", "xx", "a"), ("solo", "xx", "b"), ("cc ÄÖ ß", "en", "b"), ("ÄÖ", "en", "b")]
    frame = spark.createDataFrame([(*r, 1, "t") for r in rows], "text string, lang string, source string, n int, term string")
    assert sorted(map(tuple, compare_sources(frame, least=3, ranks=2).collect())) == counted(rows, 3, 2)
    assert compare_sources(frame.limit(0)).collect() == []
