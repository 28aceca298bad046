import random
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from scorebook.llm import simhash
from scorebook.llm.components import connected_components


def slow_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_the_definition():
    draw = random.Random(1)
    texts = [None, "", " ", "a", "A b", "a\tb\x0bC  d é", "x " * 700]
    texts += ["".join(draw.choice("ab Z é\n\t漢") for _ in range(draw.randint(0, 60))) for _ in range(500)]
    assert simhash.fingerprints(pa.array(texts), 4).tolist() == [slow_fingerprint(t, 4) for t in texts]


def groups(links, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_loops(spark):
    draw = random.Random(2)
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    links += [(draw.randint(200, 400), draw.randint(200, 400)) for _ in range(150)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups(links, {n for link in links for n in link})
    assert all(found.get(n, n) == root for n, root in want.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_join_all_near_fingerprints(spark, monkeypatch):
    draw = random.Random(3)
    prints = [draw.getrandbits(64) for _ in range(40)]
    for _ in range(300):  # a dense cloud around one fingerprint, so that buckets are large
        prints.append(prints[0] ^ sum(1 << draw.randrange(64) for _ in range(draw.randint(1, 4))) & ((1 << 64) - 1))
    prints = list(dict.fromkeys(prints))
    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    want = groups(near, prints)
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for piece in (simhash.PIECE, 50):
        monkeypatch.setattr(simhash, "PIECE", piece)
        links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.fingerprint_links(frame, 4).collect()]
        assert all((a ^ b).bit_count() <= 4 for a, b in links)
        assert groups(links, prints) == want


def test_odd_documents_keep_one_row_of_each_group(spark, odd_documents):
    found = simhash.near_duplicate_groups(odd_documents, 4, 4)
    assert found.count() == odd_documents.count()
    empty = {r.component_id for r in found.where("doc_id in (2, 3, 7)").collect()}
    assert empty == {2}
    kept = simhash.keep_one_per_group(odd_documents, 4, 4)
    assert kept.columns == odd_documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(1) == 1 and 2 in ids and 3 not in ids and None in ids
    assert simhash.keep_one_per_group(odd_documents.where(F.lit(False)), 4, 4).count() == 0
