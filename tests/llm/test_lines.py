"""Line dedup against a plain count of lines, with the index held whole and dealt out."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorebook.llm import lines
from scorebook.llm.lines import LineIndex, drop_repeated_lines


def expected(rows, least=20, min_documents=3):
    """Per row: lines, dropped lines and kept text, by counting line by line."""
    def key(line):
        line = re.sub(r"\A[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", line)
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line)

    holders = {}
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders.setdefault(k, []).append(float("-inf") if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        own, parts = float("-inf") if doc_id is None else doc_id, (text or "").split("\n")
        kept = [p for p in parts if len(k := key(p)) < least or len(holders[k]) < min_documents or max(holders[k]) == own]
        out.append((doc_id, len(parts), len(parts) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def found(frame):
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in frame.collect()), key=str)


def made_up_rows():
    shared = "This line stands in many documents"
    return [(1, f"{shared}\nonly here, but long enough"), (2, f"  {shared.upper()}\t\nshort\nshort"), (3, f"{shared}\r\n{shared}\n\n"),
            (4, "nineteen characters"), (5, "nineteen characters"), (6, "nineteen characters"),
            (7, "zwanzig Zeichen, äöü"), (8, "Zwanzig Zeichen, äöü"), (9, "zwanzig Zeichen, Äöü"), (10, "zwanzig zeichen, äöü"),
            (11, None), (12, ""), (None, shared), (None, None), (13, "\n\n"), (13, f"x\n{shared}"), (13, f"y\n{shared}"),
            (14, "\n".join(f"row {k % 500} of a very long text" for k in range(60_000))),
            (15, "row 7 of a very long text"), (16, "row 7 of a very long text\nrow 8 of a very long text")]


@pytest.mark.parametrize("whole", [lines.WHOLE_INDEX_BYTES, 0], ids=["whole index", "dealt-out index"])
def test_equals_a_plain_count_of_lines(spark, monkeypatch, whole):
    monkeypatch.setattr(lines, "SHARD_LINES", 2)
    monkeypatch.setattr(lines, "LOOKUPS", 50)
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(drop_repeated_lines(frame, whole_index_bytes=whole)) == expected(rows)


def test_given_documents(spark, small):
    frame = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    assert found(drop_repeated_lines(frame)) == expected([tuple(r) for r in frame.collect()])


def test_other_columns_stay_and_empty_tables_work(spark, odd_documents):
    frame = odd_documents.withColumns({"held": F.lit("x"), "keeper": F.lit(None).cast("int"), "n_lines": F.lit("old")})
    out = drop_repeated_lines(frame)
    assert set(out.columns) == {*frame.columns, "n_dropped", "most_documents"}
    assert out.select("row", "held", "count").exceptAll(frame.select("row", "held", "count")).isEmpty()
    for whole in (lines.WHOLE_INDEX_BYTES, -1):
        assert drop_repeated_lines(frame.limit(0), whole_index_bytes=whole).collect() == []


def test_index_numbers_each_line_once():
    random = np.random.default_rng(5)
    digests = random.integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    digests[1, 0] = digests[0, 0]  # Two lines may share half of their digests.
    counts = np.arange(5000)
    index = LineIndex.build(digests, counts, counts * 2)
    numbers = index.numbers(digests)
    assert sorted(numbers) == list(range(5000))
    assert (index.counts[numbers] == counts).all() and (index.keepers[numbers] == counts * 2).all()
    assert (index.numbers(random.integers(0, 1 << 63, (5000, 2), dtype=np.uint64)) == -1).all()
    read = LineIndex.of_row(index.table(0).to_pylist()[0])
    assert (read.numbers(digests) == numbers).all()
