import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from scorebook.llm import passages
from scorebook.llm.wordarrays import mix


def test_window_minima_are_the_minima_of_all_windows():
    draw = np.random.default_rng(1)
    for _ in range(200):
        first = np.concatenate([[0], np.cumsum(draw.integers(0, 12, draw.integers(1, 6)))])
        values = draw.permutation(int(first[-1])).astype(np.uint64)
        width = int(draw.integers(1, 6))
        starts = passages.whole_windows(first, width)
        assert starts.tolist() == [s for a, b in zip(first, first[1:]) for s in range(a, b - width + 1)]
        assert passages.window_minima(values, starts, width).tolist() == [values[s:s + width].min() for s in starts]


def made_hashes(draw):
    """Rows of hashes, in some cases with few different ones."""
    first = np.concatenate([[0], np.cumsum(draw.integers(0, 60, draw.integers(1, 6)))])
    return mix(draw.integers(0, draw.choice([1, 3, 10, 1000]), first[-1]).astype(np.uint64)), first


def test_compact_windows_span_all_passages_with_their_hash():
    draw = np.random.default_rng(2)
    for _ in range(200):
        (hashes, first), width = made_hashes(draw), int(draw.integers(1, 12))
        found = passages.compact_windows(hashes, first, width)
        held = {}
        for least, centre, left, right in zip(*map(np.ndarray.tolist, found)):
            assert (hashes[left:right + 1] >> np.uint64(20)).min() == least == hashes[centre] >> np.uint64(20)
            for start in range(left, centre + 1):
                for end in range(max(centre, start + width - 1), right + 1):
                    assert held.setdefault((start, end), centre) == centre
        assert len(held) == sum((b - a - width + 1) * (b - a - width + 2) // 2 for a, b in zip(first, first[1:]) if b - a >= width)


def test_joined_windows_give_the_hash_pairs_of_all_passages():
    draw = np.random.default_rng(3)
    for _ in range(200):
        (hashes, first), width = made_hashes(draw), int(draw.integers(1, 12))
        sides = [mix(hashes, j) for j in range(2)]
        one, two = (passages.compact_windows(side, first, width) for side in sides)
        a, b = passages.join_windows(one, two, width)
        assert set(zip(one.least[a].tolist(), two.least[b].tolist())) == {
            tuple(int(side[s:s + width].min() >> np.uint64(20)) for side in sides)
            for x, y in zip(first, first[1:]) for s in range(x, y - width + 1)}


def make(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_a_repeated_passage_stays_in_one_document_only(spark):
    own = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    shared, short = own("shared", 55), own("short", 40)
    edited = shared.replace("shared27 ", "other ")
    texts = [f"{own('a', 80)} {shared} {own('b', 30)}", f"{own('c', 20)} {shared} {own('d', 90)} {short}", f"{own('e', 60)} {edited}",
             f"{own('f', 70)} {short}", shared, None, ""]
    result = {r.doc_id: r.text for r in passages.remove_repeats(make(spark, texts)).collect()}
    assert sum(t is not None and ("shared10 shared11" in t) for t in result.values()) == 1
    assert all(part in result[1] for part in ("c0 c1", "d88 d89", "short38 short39")) and result[3] == texts[3]
    assert result[5] is None and result[6] == ""


def test_phrases_in_earlier_documents_do_not_hide_a_repeated_passage(spark):
    texts = []
    for p in range(12):
        passage = [f"p{p}w{k}" for k in range(55)]
        texts += [" ".join([f"{side}{p}x{k}" for k in range(30)] + passage) for side in ("left", "right")]
        texts += [" ".join([f"o{p}x{c}x{k}" for k in range(40)] + passage[c % 44:c % 44 + 12] + [f"q{p}x{c}x{k}" for k in range(40)])
                  for c in range(0, 440, 4)]
    found = passages.remove_repeats(make(spark, texts), report=True).collect()
    assert len({r.row for r in found}) == 12


def test_edited_passages_are_found_as_by_comparing_all_documents(spark):
    draw = np.random.default_rng(4)
    texts = []
    for p in range(60):
        passage = [f"p{p}w{k}" for k in range(int(draw.integers(50, 120)))]
        for side in range(3):
            copy = list(passage)
            for k in range(int(draw.integers(0, 3))):
                copy[int(draw.integers(0, len(copy)))] = f"edit{p}x{side}x{k}"
            texts.append(" ".join([f"a{p}x{side}x{k}" for k in range(40)] + copy + [f"b{p}x{side}x{k}" for k in range(40)]))
    width = passages.PASSAGE - passages.SHINGLE + 1
    documents = make(spark, texts)
    keyed = passages.with_row_key(documents).orderBy("_row_key").select("_row_key", "text").collect()
    want = {b._row_key for k, b in enumerate(keyed)
            if len(passages.repeated_spans(pa.array([b.text] * k, pa.string()), pa.array([a.text for a in keyed[:k]], pa.string()), width)[0])}
    got = {r.row for r in passages.remove_repeats(documents, report=True).collect()}
    assert got <= want and len(want) > 60 and len(got) >= 0.9 * len(want)


def test_odd_documents(spark, odd_documents):
    result = passages.remove_repeats(odd_documents)
    assert result.columns == odd_documents.columns
    assert result.count() == odd_documents.count()
    assert result.where("text like '%shared3 shared4%'").count() == 1
    assert passages.remove_repeats(odd_documents.where(F.lit(False))).count() == 0
