import hashlib
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from scorebook.llm import hosttrust, licences, syncmers


def test_fingerprints_take_an_edit_and_tell_neighbours_apart(spark, small):
    found = syncmers.document_fingerprints(spark, small).toPandas().sort_values("doc_id")
    texts = spark.read.parquet(f"{small}/documents.parquet").orderBy("doc_id").toPandas().text.tolist()
    edited = [a[:len(a) - len(a) // 4] + b[:len(a) // 4] for a, b in zip(texts, texts[1:] + texts[:1])]
    assert found.edited_sha256.tolist() == [hashlib.sha256(t.encode()).hexdigest() for t in edited]
    assert found.near_edited.median() > 0.7 and found.near_next.median() < 0.05


def test_syncmers_equal_their_definition(spark):
    units = [f"w{k * k % 61}" for k in range(300)]
    frame = spark.createDataFrame([(" ".join(units),)], "text string").withColumn("u", F.split("text", " "))
    found = frame.select(syncmers.anchors("text").alias("a")).first().a
    edge = [0] * syncmers.PAD
    hashes = edge + [r.h for r in frame.select(F.explode("u").alias("u")).select(F.xxhash64("u").alias("h")).collect()] + edge
    pairs = [r.h for r in spark.createDataFrame(list(zip(hashes, hashes[1:])), "a long, b long").select(F.xxhash64("a", "b").alias("h")).collect()]
    inner, size = syncmers.KMER - syncmers.INNER + 1, syncmers.KMER
    chosen = [k for k in range(len(hashes) - size + 1) if min(pairs[k:k + inner]) in (pairs[k], pairs[k + inner - 1])]
    names = [f"c{k}" for k in range(size)]
    kmers = spark.createDataFrame([hashes[k:k + size] for k in chosen], ", ".join(f"{n} long" for n in names))
    assert found == list(dict.fromkeys(r.h for r in kmers.select(F.hash(*names).alias("h")).collect()))


def test_near_copies_are_alike_at_any_length(spark):
    """Made-up texts with a few more words or one changed character: short, around 250 characters, and without spaces."""
    words = " ".join(f"word{k * 7919 % 1000}" for k in range(400))
    dense = "".join(chr(0x4E00 + k * k % 5003) for k in range(2000))
    letters = "".join(chr(97 + k * k * 31 % 26) + chr(97 + k % 23) for k in range(1000))
    pairs = [(words[:n], words[:n + 12]) for n in range(180, 330, 10)] + [(words[:n], words[:n] + " end") for n in (240, 249, 251, 260)]
    pairs += [(t, t[:999] + "?" + t[1000:]) for t in (dense, letters)] + [(t, t[:10] + t[11:]) for t in (dense, letters)]
    found = spark.createDataFrame(pairs, "a string, b string").select(syncmers.anchors("a").alias("a"), syncmers.anchors("b").alias("b"))
    alike = [r.n for r in found.select(syncmers.likeness("a", "b").alias("n")).collect()]
    assert min(alike) > 0.6 and sum(alike) / len(alike) > 0.8 and min(alike[-4:]) > 0.95


def test_odd_documents_have_fingerprints(spark, odd_documents):
    found = syncmers.fingerprint_with_neighbour(odd_documents)
    assert found.count() == odd_documents.count()
    assert {r.fingerprint for r in found.where("doc_id in (2, 3)").collect()} == {""}
    assert syncmers.fingerprint_with_neighbour(odd_documents.where(F.lit(False))).count() == 0


def test_rules_and_trust(spark):
    link = '<a class="x" href="https://{}/p">t</a>'
    rows = [(1, "https://Sub.Example.ORG/es/5?x", None), (2, "http://a.org/x", link.format("good.net")), (3, "http://good.net/de/", None),
            (4, "http://shop.com/de/1", ""), (5, "http://bad.net/", link.format("SHOP.com")), (6, None, None), (7, "no url", ""), (8, "x://h.org", "")]
    found = {r.page_id: r for r in hosttrust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("sub.example.org", "/es/5", "example.org/es/", "block")
    assert (found[2].rule, found[3].rule, found[3].verdict) == ("org/", None, "allow")
    assert (found[4].rule, found[5].rule, found[5].verdict) == ("com/de/", None, "block")
    assert (found[6].host, found[7].path, found[8].path, found[8].rule) == ("", "", "", None) and len(found) == len(rows)


def test_distrust_reaches_the_end_of_a_chain(spark):
    hosts = [f"h{k}.net" for k in range(24)]
    rows = [(k, f"http://{a}/", f'<a href="http://{b}/">x</a>') for k, (a, b) in enumerate(zip(hosts, [*hosts[1:], "shop.com"]))]
    rows.append((99, "http://shop.com/de/", ""))
    found = hosttrust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.verdict for r in found.collect()} == {"block"}


def test_ranks_equal_a_plain_iteration(spark):
    """A made-up graph of 12 hosts, some in a ring, one without links."""
    names = [f"h{k}" for k in range(12)]
    links = np.zeros((12, 12))
    for a, b in [(k, (k + 1) % 6) for k in range(6)] + [(0, 7), (7, 8), (8, 7), (9, 0), (9, 10), (10, 10 - 3), (6, 9)]:
        links[a, b] = 1 + (a * b) % 3
    shares = np.divide(links, links.sum(axis=1, keepdims=True), where=links.sum(axis=1, keepdims=True) > 0, out=np.zeros_like(links))
    back = np.divide(shares, shares.sum(axis=0), where=shares.sum(axis=0) > 0, out=np.zeros_like(links)).T
    seeds = np.array([[k % 3 == 0, k % 4 == 1] for k in range(12)], dtype=float)
    want = np.zeros_like(seeds)
    for _ in range(200):
        want = (1 - hosttrust.DAMPING) * seeds + hosttrust.DAMPING * np.column_stack([want[:, 0] @ shares, want[:, 1] @ back])
    edges = [(names[a], names[b], float(shares[a, b])) for a, b in zip(*np.nonzero(shares))]
    found = hosttrust.spread(spark.createDataFrame([(n, *map(float, s)) for n, s in zip(names, seeds)], "host string, trust double, distrust double"),
                             spark.createDataFrame(edges, "source string, target string, share double"))
    got = {r.host: (r.trust, r.distrust) for r in found.collect()}
    assert np.allclose([got[n] for n in names], want, atol=1e-5)


def test_licences_survive_case_punctuation_and_spelling(spark, odd_documents):
    text = "Copyright (c) 2020 Somebody\n\n" + licences.KNOWN[0][1].replace("License", "LICENCE").replace(",", " ,")
    rows = [(1, text), (2, "code\nreleased under the MIT licence\nmore"), (3, "almost released under the MIT License, I think"), (4, None)]
    known = licences.licence_digests(spark)
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert sorted((r.doc_id, r.license, r.scope, r.line) for r in found) == [(1, "MIT", "text", None), (2, "MIT", "notice", 1)]
    assert licences.find_licences(odd_documents, known).count() == 0


def test_full_texts_are_known_with_and_without_title(spark):
    folder = Path(licences.__file__).parent / "licence_texts"
    texts = {f.stem: f.read_text() for f in folder.iterdir()}
    mit = licences.KNOWN[0][1].partition("\n")[2]
    rewrapped = "\n\n".join(" ".join(part.split()) for part in texts["Apache-2.0"].split("\n\n"))
    rows = [(name.partition("_")[0], text) for name, text in texts.items()]
    rows += [("MIT", mit), ("MIT", f"The MIT License (MIT)\n\nCopyright (c) 2020 Somebody\n\n{mit}"), ("Apache-2.0", rewrapped),
             ("GPL-3.0", texts["GPL-3.0"].partition("END OF TERMS AND CONDITIONS")[0] + "END OF TERMS AND CONDITIONS"),
             ("BSD-3-Clause", texts["BSD-3-Clause"].partition("\n\n")[2])]
    found = licences.find_licences(spark.createDataFrame(rows, "want string, text string"), licences.licence_digests(spark)).where("scope = 'text'")
    assert sorted((r.want, r.license) for r in found.collect()) == sorted((want, want) for want, _ in rows)
