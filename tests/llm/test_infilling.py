"""Fill-in-the-middle texts against a plain statement, and the way back; all texts are made up."""

from __future__ import annotations

import hashlib
import random

from cadenza.llm import infilling
from tests.llm import brute

TEXTS = [
    None, "", " ", "\n\n\t", "one", " one", "one ", "two words", "has <P> a marker", "<S", "<P", "M>", "é ü  日本 語 x y", "\x1c \x85 a",
    *(" ".join(random.Random(k).choice(["a", "bb\n", "\tç", "<", "dog"]) for _ in range(k * 7)) for k in range(40)),
    "long " * 5000, " " * 3000 + "x" * 3000,
]


def _pieces(spark, rows):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, place int").repartition(3)
    return infilling.infilling_pieces(docs)


def test_new_and_restored_texts(spark):
    rows = list(enumerate(TEXTS)) + [(3, TEXTS[-1]), (3, TEXTS[-1]), (None, "no id here"), (None, None)]
    pieces = _pieces(spark, rows)
    want = sorted((brute.infilled(i, t) for i, t in rows), key=str)
    got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.text) for r in infilling.infilled_texts(pieces).collect()]
    assert sorted(got, key=str) == want
    sha = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    digests = sorted(map(str, (tuple(r) for r in infilling.infilling_digests(pieces).collect())))
    assert digests == sorted(str((*brute.infilled(i, t)[:5], sha(brute.infilled(i, t)[5]), sha(t))) for i, t in rows)
    assert {w[2] for w in want} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    pieces = _pieces(spark, [(1, "x")]).limit(0)
    assert infilling.infilled_texts(pieces).count() == infilling.infilling_digests(pieces).count() == 0
