"""Near-duplicate groups by shingle overlap against comparing every pair; all texts are made up."""

from __future__ import annotations

import random

from cadenza.llm import components, minhash
from cadenza.llm.components import linked_groups
from cadenza.llm.storage import saved
from cadenza.session import shared_dir
from tests.llm import brute

ODD = [None, "", " \n\t ", "short", "Short\n", "two words", "four words are here", "AAA aaa " * 400, "日本語 text " * 40]


def _near_copies(seed: int = 11) -> list[str]:
    rnd = random.Random(seed)
    texts = []
    for k in range(25):
        base = [f"w{rnd.randrange(900)}" for _ in range(rnd.choice([8, 60, 200, 400]))]
        for _ in range(rnd.choice([1, 2, 6, 15])):
            texts.append(" ".join(base))
            # Changed words take similarities from 1 to below the threshold, through chains of copies too.
            for _ in range(rnd.choice([0, 1, 2, 4])):
                base[rnd.randrange(len(base))] = f"new{rnd.randrange(10**6)}"
    return texts


def _groups(spark, rows) -> list[tuple]:
    shared_dir(spark)
    docs = spark.createDataFrame([(*r, "clash", b"x") for r in rows], "doc_id long, text string, node string, name binary")
    return sorted(tuple(r) for r in minhash.near_duplicate_sets(docs.repartition(4)).collect())


def test_groups_match_all_pairs(spark):
    texts = _near_copies() + ODD
    assert _groups(spark, enumerate(texts)) == brute.similar_groups(dict(enumerate(texts)))


def test_followers_dealt_into_blocks_lose_no_link(spark):
    shared_dir(spark)
    texts = _near_copies(5)
    sets = {i: minhash.shingle_set(t) for i, t in enumerate(texts)}
    hashed = spark.createDataFrame([(i, [int(h) for h in s.view("int64")]) for i, s in sets.items()], "node long, hashes array<long>")
    follows = hashed.selectExpr("0L as leader", "node")
    want = {i: c for i, _, c in brute.similar_groups(dict(enumerate(texts)))}
    for block in (1 << 20, 3000):
        root = {i: i for i in sets} | {r.node: r.root for r in linked_groups(minhash.similar_links(follows, hashed, block=block)).collect()}
        least = {}
        for i in sorted(root):
            least.setdefault(root[i], i)
        assert {i: least[root[i]] for i in root} == want


def test_repeated_and_missing_ids(spark):
    text = lambda k: " ".join(f"word{k}x{i}" for i in range(30))
    rows = [(1, text(1))] * 3 + [(2, text(1)), (1, text(2)), (5, text(2)), (None, text(2)), (None, None), (7, text(3))]
    shared_dir(spark)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in minhash.near_duplicate_sets(docs).collect()), key=str)
    want = [(1, 26, 1)] * 3 + [(2, 26, 1), (1, 26, 1), (5, 26, 1), (None, 26, 1), (None, 0, None), (7, 26, 7)]
    assert got == sorted(want, key=str)
    assert minhash.near_duplicate_sets(docs.limit(0)).count() == 0


def test_long_chains_of_links_end_in_one_group(spark):
    shared_dir(spark)
    length = 3000
    chain = spark.range(length).selectExpr("id as a", "id + 1 as b")
    found = linked_groups(chain)
    assert found.count() == length + 1 and found.select("root").distinct().count() == 1


def test_no_join_gathers_the_documents_on_the_driver(spark, monkeypatch, capsys):
    def shown(df):
        df.explain()
        return saved(df)

    monkeypatch.setattr(minhash, "saved", shown)
    monkeypatch.setattr(components, "saved", shown)
    shared_dir(spark)
    docs = spark.createDataFrame(list(enumerate(_near_copies())), "doc_id long, text string")
    minhash.near_duplicate_sets(docs).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans
    assert "Broadcast" not in plans
