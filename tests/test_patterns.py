"""Frequent album sets and genre paths against plain level-by-level searches."""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
import pytest

from cadenza.plans import patterns
from cadenza.sources.store import Store
from tests.conftest import assert_same_rows, store_dir


def _raw(scale: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{store_dir(scale)}/{name}.parquet").drop_duplicates()


def _rules(scale: str, least: int) -> list[tuple]:
    lines = _raw(scale, "invoice_line")[["invoice_id", "track_id"]].merge(_raw(scale, "track")[["track_id", "album_id"]].dropna())
    baskets = [frozenset(map(int, g)) for _, g in lines.groupby("invoice_id")["album_id"]]
    frequent = {frozenset([a]): n for a, n in Counter(a for b in baskets for a in b).items() if n >= least}
    level, counts = set(frequent), dict(frequent)
    while level:
        single = {a for s in level for a in s}
        grown = {s | {a} for s in level for a in single - s}
        grown = {s for s in grown if all(s - {a} in counts for a in s)}
        found = {s: sum(s <= b for b in baskets) for s in grown}
        level = {s for s, n in found.items() if n >= least}
        counts |= {s: found[s] for s in level}
    return [
        (",".join(map(str, sorted(s - {a}))), a, n, n / counts[s - {a}], n / counts[s - {a}] / (counts[frozenset([a])] / len(baskets)))
        for s, n in counts.items() if len(s) >= 3 for a in s
    ]


def test_album_sets_match_a_search_by_size(spark):
    want = _rules("sf0.001", 8)
    assert any(r[0].count(",") > 2 for r in want)
    got = patterns.cross_sell_rules(Store.read(spark, store_dir("sf0.001")), min_baskets=8)
    assert_same_rows([tuple(r) for r in got.collect()], want)


def test_only_baskets_with_frequent_pairs_are_searched(spark, monkeypatch):
    searched = []

    class Search(patterns.FPGrowth):
        def fit(self, baskets):
            searched.append(baskets.count())
            return super().fit(baskets)

    monkeypatch.setattr(patterns, "FPGrowth", Search)
    # Albums 1 to 3 are together in three invoices; a hundred others hold album 1 and two albums of their own.
    baskets = [(1, 2, 3)] * 3 + [(1, 2 * i, 2 * i + 1) for i in range(10, 110)]
    lines = [(i, album) for i, basket in enumerate(baskets) for album in basket]
    store = Store.of({
        "invoice_line": spark.createDataFrame(lines, "invoice_id long, track_id long"),
        "track": spark.range(1, 300).selectExpr("id as track_id", "id as album_id"),
    }, state="distinct")
    got = patterns.cross_sell_rules(store, min_baskets=3)
    lift = 103 / 3
    assert_same_rows(
        [tuple(r) for r in got.collect()],
        [("2,3", 1, 3, 1.0, 1.0), ("1,3", 2, 3, 1.0, lift), ("1,2", 3, 3, 1.0, lift)],
    )
    assert searched == [3]


def _paths(scale: str, min_customers: int, min_share: float) -> list[tuple]:
    genre = _raw(scale, "genre").set_index("genre_id")["name"].to_dict()
    lines = (
        _raw(scale, "invoice_line")[["invoice_id", "track_id"]]
        .merge(_raw(scale, "invoice")[["invoice_id", "customer_id", "invoice_date"]])
        .merge(_raw(scale, "track")[["track_id", "genre_id"]].dropna())
    )
    taken = defaultdict(dict)
    for (customer, g), at in lines[lines["genre_id"].isin(genre)].groupby(["customer_id", "genre_id"])["invoice_date"].min().items():
        taken[customer][int(g)] = at
    total, out, todo = len(taken), [], [(g,) for g in genre]
    follows = lambda t, path: all(g in t for g in path) and all(t[a] < t[b] for a, b in zip(path, path[1:]))
    while todo:
        path = todo.pop()
        n = sum(follows(t, path) for t in taken.values())
        if n < min_customers or n < min_share * total:
            continue
        todo += [(*path, g) for g in genre if g not in path]
        if len(path) > 1:
            takers = sum(all(g in t for g in path) for t in taken.values())
            out.append((">".join(map(str, path)), " > ".join(genre[g] for g in path), n, n / total, n / takers))
    return out


@pytest.mark.parametrize("scale,least", [("sf0.001", 12), ("odd", 200)])
def test_genre_paths_match_a_search_by_length(spark, scale, least):
    want = _paths(scale, least, 0.05)
    assert want
    got = patterns.genre_purchase_paths(Store.read(spark, store_dir(scale)), min_customers=least)
    assert_same_rows([tuple(r) for r in got.collect()], want)


def test_stores_without_sales_have_no_patterns(spark):
    store = Store.read(spark, store_dir("sf0.001"))
    empty = Store.of({t: store[t].limit(0) if t == "invoice_line" else store[t] for t in store.names})
    assert patterns.cross_sell_rules(empty).count() == patterns.genre_purchase_paths(empty).count() == 0
