import random
import re

from pyspark.sql import functions as F

from scorebook.llm import decontamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        want = words(passage)
        for window in {tuple(want[k:k + 10]) for k in range(max(1, len(want) - 9))} if want else ():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= {str(item)} - {"None"}
    return len(own), len(hit), sorted(found)


def test_hits_equal_brute_force_in_one_pass_and_in_many(spark, monkeypatch):
    draw = random.Random(4)
    text = lambda n: "".join(draw.choice(["a", "B", "c", "é"]) + draw.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(k, text(draw.randint(3, 14))) for k in range(12)] + [(12, None), (13, "..."), (None, text(12))]
    texts = [None, "", "!!"] + [text(draw.randint(1, 90)) for _ in range(60)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (decontamination.PASS_BYTES, 100):
        monkeypatch.setattr(decontamination, "PASS_BYTES", limit)
        found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.mark_contamination(documents, benchmark).collect()}
        assert found == {k: slow(t, items) for k, t in enumerate(texts)}


def test_removal_cuts_the_passage_only(spark, odd_documents):
    passage = " ".join(f"shared{k}" for k in range(12))
    benchmark = spark.createDataFrame([("x", passage)], "item_id string, text string")
    result = decontamination.remove_contamination(odd_documents, benchmark)
    assert result.columns == odd_documents.columns and result.count() == odd_documents.count()
    five = result.where("doc_id = 5").first().text
    assert five.startswith("start of five\nshared12 ") and five.endswith("end of five")
    same = odd_documents.where("coalesce(doc_id, 0) not in (5, 6)")
    assert result.where("coalesce(doc_id, 0) not in (5, 6)").exceptAll(same).count() == 0
    assert decontamination.remove_contamination(odd_documents.where(F.lit(False)), benchmark).count() == 0
    assert decontamination.remove_contamination(odd_documents, benchmark.where(F.lit(False))).count() == odd_documents.count()
