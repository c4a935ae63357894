"""Licence notices against plain searches, word by word and letter by letter."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from made_up import prose

from lakegate.llm import licenses
from lakegate.llm.words import in_chunks

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def least_edits(wanted, text):
    """Fewest edits that turn ``wanted`` into some stretch of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(wanted, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def misspelt(text, keys, edits, rng):
    words = text.split()
    for _ in range(edits):
        k = rng.choice([k for k, w in enumerate(words) if w not in keys and len(w) > 2])
        at = rng.randrange(len(words[k]))
        words[k] = words[k][:at] + rng.choice(["", rng.choice(LETTERS), words[k][at] + rng.choice(LETTERS)]) + words[k][at + 1:]
    return " ".join(words)


def test_phrases_equal_word_search(spark, odd_documents, tmp_path):
    lines = ["Released UNDER the\n(MIT)-license. cc by-nc cc BY nc", "apache license, version 2.0", "under the mit licenses",
             "xunder the mit license", "cc by", "nc", "é cc by nc", "apache license version 20", "cc by nc" + " cc by nc" * 3]
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()] + list(enumerate(lines, 40))
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 notices", "2 found", "3 labels").write.parquet(f"{tmp_path}/documents.parquet")
    want = []
    for doc_id, text in rows:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        at = [(k, p.label) for p in licenses.PHRASES for k in range(len(words))
              if words[k:k + len(p.text.split())] == p.text.split()]
        starts = [k for k, _ in at]
        want.append((doc_id, len(words), len(at), min(starts, default=None), max(starts, default=None),
                     ",".join(sorted({label for _, label in at}))))
    got = licenses.scan_licenses(spark, str(tmp_path)).collect()
    assert sorted((tuple(r)[:6] for r in got), key=repr) == sorted(want, key=repr)
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)
    assert all(r.score == 1 for r in got if r.n_base)


@pytest.mark.parametrize("notice", licenses.NOTICES, ids=lambda n: f"{n.label}-{len(n.text)}")
def test_misspelt_notices_are_found_where_they_stand(notice):
    rng = random.Random(notice.text)
    texts, wanted = [], []
    for k in range(12):
        changed = misspelt(notice.text, notice.keys.split(), k % (notice.edits + 1), rng)
        before = prose(k, k)
        texts.append(f"{before} {changed} {prose(50, 5)}")
        wanted.append((k, len(before.split()), len(before.split()) + len(changed.split()) - 1))
    (_, _, chunk), = in_chunks(pa.array(texts), lower=True)
    line, found = licenses.notices_in(chunk)
    first = line.words.first
    spans = {(int(line.words.doc[a]), int(a - first[line.words.doc[a]]), int(b - first[line.words.doc[a]]), label)
             for a, b, _, label, _ in found}
    assert {(*w, notice.label) for w in wanted} <= spans


def test_finds_are_those_within_the_edits():
    """Whether a notice is found at all, against the edit distance to every stretch."""
    rng, notice = random.Random(2), licenses.NOTICES[0]
    texts = [" ".join(["so", *misspelt(notice.text, ["mit"], rng.randrange(6), rng).split(), "it"]) for _ in range(300)]
    (_, _, chunk), = in_chunks(pa.array(texts), lower=True)
    line = licenses.Line(chunk)
    found = {int(line.words.doc[a]) for a, _, _ in line.notice(notice)}
    near = {k for k, t in enumerate(texts) if least_edits(notice.text, t) <= notice.edits}
    assert 50 < len(near) < 250 and found == near


@pytest.mark.parametrize("text, labels", [
    ("This work is licensed under the GNU General Public License, version 3.", {"gpl-3"}),
    ("the GNU Lesser General Public License, version 2.1", {"lgpl"}),
    ("the GNU Affero General Public License, version 3", {"agpl"}),
    ("the Apache License, Version 1.1", set()),
    ("Licensed under the Apache Licence, Version 2.0", {"apache-2"}),
    ("licensed under CC BY-NC-SA 4.0", {"cc-by-nc"}),
    ("licensed under CC BY 4.0", {"cc-by"}),
    ("under the ISC license", set()),
    ("a license to fish, granted by the general public", set()),
])
def test_labels_of_common_lines(text, labels):
    (_, _, chunk), = in_chunks(pa.array([text]), lower=True)
    assert {label for *_, label, _ in licenses.notices_in(chunk)[1]} == labels


def test_spans_name_the_passage(spark):
    text = "Ünïcode – first; released in no way; under the 'MIT' licence, ok"
    row, = licenses.add_notices(spark.createDataFrame([(text,)], "text string")).collect()
    assert [text[f.start:f.end] for f in row.notices.found] == ["under the 'MIT' licence"]


def test_a_long_text_of_near_notices_takes_no_long_time():
    text = " ".join(f"under the license {k} mit" for k in range(20_000))
    (_, _, chunk), = in_chunks(pa.array([text]), lower=True)
    assert np.isfinite([f[2] for f in licenses.notices_in(chunk)[1]]).all()
