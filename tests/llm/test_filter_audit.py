"""Figures of all filter orders against applying each order document by document."""

import re
from collections import Counter
from itertools import permutations

import pytest
from made_up import prose

from lakegate.llm import filter_audit


def by_hand(documents, labels):
    """documents: (doc_id, text, lang); labels: (doc_id, quality, toxic)."""
    failed = []
    for doc_id, text, lang in documents:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in documents)}
        good = any(i == doc_id and i is not None and q == 1 for i, q, _ in labels)
        toxic = any(i == doc_id and i is not None and t == 1 for i, _, t in labels)
        failed.append((lang or "", {f for f in fails if fails[f]}, good, toxic))
    want, shapley = {}, Counter()
    for part in {p for p, *_ in failed}:
        for order in permutations("ABCDE"):
            left = [d for d in failed if d[0] == part]
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                fails = [d for d in failed if d[0] == part and f in d[1]]
                shapley[part, f] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), len(fails) - len(gone), sum(len(d[1]) == 1 for d in fails),
                    sum(d[2] for d in gone), sum(d[3] for d in gone)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


@pytest.fixture
def tables(tmp_path, spark, odd_documents):
    odd = [(r.doc_id, r.text, None if r.doc_id == 4 else "en") for r in odd_documents.collect()]
    long = prose(3, 220)
    rows = odd + [(20, long, "de"), (21, long, "de"), (21, long, "fr"), (22, long, "fr"), (None, long, "de"), (23, long + " #", "de"),
                  (24, "SHOUT " * 210, "de"), (25, "the same " * 150, "de"), (26, long.upper(), "fr"), (26, None, "fr"),
                  (27, "ä" * 97 + "ABC", "de"), (28, "ä" * 96 + "ABCD", "de")]
    labels = [(20, 1, 0), (21, 0, 1), (21, 1, None), (22, None, 1), (24, 0, 1), (None, 1, 1), (99, 1, 1), (5, 1, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr(
        "*", "'x' part", "1 id", "2 failed", "3 n", "4 content").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path), rows, labels


def test_audit_equals_applying_every_order(spark, tables):
    root, rows, labels = tables
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(spark, root).collect()}
    assert got == by_hand(rows, labels)


def test_no_documents_give_no_parts(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.count_failures(documents, labels, "lang"), "ABCDE").count() == 0
