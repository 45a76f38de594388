"""Corpus operators on small, odd rows against plain Python statements of their results.

All texts, addresses and insults here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import (
    decontamination, jobs, learning, licenses, line_chunks, nearest, packing, quality, repeats, simhash, toxicity, url_rules,
)
from cadenza.session import shared_dir
from tests.llm import brute

WORDS = "the of mit license apache version 2 under cc by nc énorme Ünder river stone cloud green paper seven walks".split()


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(7)
    made = [" ".join(rnd.choice(WORDS) for _ in range(rnd.choice([1, 3, 12, 60, 300]))) for _ in range(60)]
    passage = " ".join(f"w{i}" for i in range(70))
    odd = [None, "", " \n\t ", "short", "Under the MIT License.", "aaaa" * 300, "日本語 text " * 40, passage, "x " + passage + " y"]
    return made + made[:8] + odd + [made[3] + " one more word", "ä" * 700]


@pytest.fixture(scope="module")
def docs(spark, texts):
    shared_dir(spark)
    rows = [(i, t, "clash", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, score double").repartition(5)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


def test_fingerprints_and_groups(docs, texts):
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: brute.fingerprint(t) for i, t in enumerate(texts)}
    assert found == {i: (prints[i], least) for i, least in brute.components(prints).items()}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(brute.components(prints).values())


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    shared_dir(spark)
    text = lambda k: " ".join(f"word{k}x{i}" for i in range(30))
    rows = [(1, text(1))] * 5 + [(2, text(1)), (1, text(2)), (None, text(2)), (None, text(3)), (None, text(3)), (None, text(4)), (7, text(4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = [tuple(r) for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(1, text(1)), (1, text(2)), (None, text(3)), (7, text(4))]


def test_close_fingerprints_link_also_when_anchors_are_split(spark):
    rnd = random.Random(3)
    centre = rnd.getrandbits(64)
    prints = {centre}
    for base in [centre, *(rnd.getrandbits(64) for _ in range(40))]:
        for _ in range(12):
            base ^= sum(1 << b for b in rnd.sample(range(64), rnd.choice([1, 2, 3, 4, 5])))
            prints.add(base)
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    df = spark.createDataFrame(signed, "fingerprint long")
    want = brute.components({p: p for p in prints})
    for block in (4096, 2):
        group = {p: p for p in prints}

        def top(p):
            while group[p] != p:
                p = group[p]
            return p

        for a, b in simhash.fingerprint_links(df, block=block).collect():
            assert (a % 2**64 ^ b % 2**64).bit_count() <= 3
            group[top(a % 2**64)] = top(b % 2**64)
        assert len({top(p) for p in prints}) == len(set(want.values()))


def test_repeated_bytes(docs, texts):
    found = repeats.remove_repeats(docs).select("doc_id", "n_bytes", "spans", F.sha2("kept", 256).alias("sha"))
    got = [(r.n_bytes, sum(s.length for s in r.spans), len(r.spans), r.sha) for r in found.orderBy("doc_id").collect()]
    assert got == brute.repeated_bytes(texts)


def test_repeated_bytes_across_the_parts_of_a_long_text(spark):
    rng = np.random.default_rng(7)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz "))

    def text(n: int) -> str:
        return "".join(rng.choice(letters, n))

    passage = text(700)
    long = text(repeats.SLICE - 300) + passage + text(5000) + passage[:199]
    texts = [long, text(100) + passage + text(50), passage[1:200]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeats.remove_repeats(docs).select("doc_id", "n_bytes", "spans", F.sha2("kept", 256).alias("sha"))
    got = [(r.n_bytes, sum(s.length for s in r.spans), len(r.spans), r.sha) for r in found.orderBy("doc_id").collect()]
    assert got == brute.repeated_bytes(texts) and [g[1] for g in got] == [700, 700, 0]


def test_benchmark_matches(spark, docs, texts):
    items = [(1, texts[4]), (2, "w3 w4 W5"), (3, None), (4, ""), (None, " ".join(f"w{i}" for i in range(20, 45))), (2, texts[4])]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = [brute.overlap(t, [("" if i is None else i, x) for i, x in items])[:3] for t in texts]
    for block in (4_000_000, 50):  # one block of items, and several
        found = decontamination.with_benchmark_matches(docs, table, found_col="m", block_chars=block)
        names = F.array_distinct(F.transform("m.matches", lambda m: m["item_id"]))
        got = found.select(
            "doc_id", "m.n_words", decontamination.words_covered("m.matches"), F.size(names)
        )
        assert [r[1:] for r in rows_of(got)] == want


def test_packing_is_an_exact_cover(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(jobs.tokenizer_file())
    rows = packing.pack_documents(docs, jobs.tokenizer_file(), capacity=64, keep_ids=True).collect()
    of, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
        of[r.doc_id][r.start] = r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [x for start in sorted(of[i]) for x in of[i][start]]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 64 + 1


def test_token_ids_are_those_of_the_vocabulary_file():
    tokenizers = pytest.importorskip("tokenizers")
    with open(jobs.tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    encoder, slow = packing.Encoder(definition), tokenizers.Tokenizer.from_str(definition)
    for text in ("a<|endoftext|> b", "<|endoftext|>", " " * 1_000_000 + "x", "\n" * 1_000_000, "é\u200b 1234  x", ""):
        assert encoder.ids(text).tolist() == slow.encode(text, add_special_tokens=False).ids


def test_packing_needs_no_more_sequences_than_best_fit():
    rng = np.random.default_rng(3)
    for lengths in (rng.integers(1, 1025, 20_000), np.minimum(rng.exponential(400, 20_000).astype(int) + 1, 1024), rng.integers(200, 700, 20_000)):
        counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
        room, best_fit = np.zeros(1025, int), 0
        for size in sorted(lengths.tolist(), reverse=True):
            fits = np.flatnonzero(room[size:])
            left = fits[0] + size if len(fits) else 1024
            room[left] -= bool(len(fits))
            best_fit += not len(fits)
            room[left - size] += 1
        assert packing.PackingPlan(counts, 1024).n_sequences <= best_fit


def test_repeated_chunks_leave_the_first_copy(spark):
    shared_dir(spark)
    lines = [f"line {i} of a made-up passage" for i in range(40)]
    passage = "\n".join(lines)
    texts = [passage, "new first line\n" + passage + "\nnew last line", None, "", "one line", passage, "x\ny"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.gone) for r in line_chunks.drop_repeated_chunks(docs, removed_col="gone").collect()}
    assert [found[i] for i in (0, 2, 3, 4, 6)] == [(texts[i], 0) for i in (0, 2, 3, 4, 6)]
    assert found[1] == ("new first line\nnew last line", 40) and found[5] == ("", 40)


def test_runs_of_equal_lines_and_exact_copies_go_whole(spark):
    shared_dir(spark)
    texts = [t for k in range(12) for t in (f"a {k}\n" + "\n".join([f"equal {k}"] * 5), f"b {k}\n" + "\n".join([f"equal {k}"] * 3))]
    docs = spark.createDataFrame(list(enumerate(texts + texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_chunks.drop_repeated_chunks(docs).collect()}
    first = [t for k in range(12) for t in (f"a {k}\nequal {k}\nequal {k}", f"b {k}")]
    assert [found[i] for i in range(48)] == first + [""] * 24


def test_short_repeated_passages_go_wherever_they_stand(spark):
    shared_dir(spark)
    own = lambda doc, part: f"made-up line {part} that only document {doc} has"
    texts, want = [], []
    for i in range(60):
        shared = "\n".join(f"made-up passage {i % 20}, line {k}" for k in range(2 + i % 20 % 3))
        texts.append("\n".join([own(i, 1), shared, own(i, 2)]))
        want.append(texts[i] if i < 20 else own(i, 1) + "\n" + own(i, 2))
    # A single line between blank ones is no passage; blank lines inside and after a passage go with it.
    texts += ["a\n\nb\n\nc", "d\n\nb\n\ne", "f\n\na\n\nb\n\ng"]
    want += ["a\n\nb\n\nc", "d\n\nb\n\ne", "f\n\ng"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.gone) for r in line_chunks.drop_repeated_chunks(docs, removed_col="gone").collect()}
    assert found == {i: (w, t.count("\n") - w.count("\n")) for i, (t, w) in enumerate(zip(texts, want))}


def test_repeated_passages_between_random_lines(spark):
    """Against a plain search for every pair of lines that occurs earlier."""
    shared_dir(spark)
    rnd = random.Random(11)
    stock = [[f"made-up line {k} of passage {p}" for k in range(rnd.choice([1, 2, 3, 9, 30]))] for p in range(25)]
    texts = []
    for _ in range(150):
        parts = [rnd.choice(stock) if rnd.random() < 0.6 else [f"own line {rnd.random()}"] * rnd.choice([1, 1, 4]) for _ in range(6)]
        lines = [line for part in parts for line in part[rnd.choice([0, 0, 1]):]]
        texts.append("\n".join(lines) or "x")
    first, want = {}, []
    for i, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for at, pair in enumerate(zip(lines, lines[1:])):
            doc, place = first.setdefault(pair, (i, at))
            if doc != i or at > place + 1:
                gone |= {at, at + 1}
        want.append("\n".join(line for at, line in enumerate(lines) if at not in gone))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    assert {r.doc_id: r.text for r in line_chunks.drop_repeated_chunks(docs).collect()} == dict(enumerate(want))


def test_lines_with_equal_hashes_stay(spark, monkeypatch):
    shared_dir(spark)
    texts = [f"made-up line {i}\nand {i} after it\nand {i} at the end" for i in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:2])), "doc_id long, text string")
    monkeypatch.setattr(line_chunks, "_hash", lambda *values: F.lit(4).cast("long"))
    found = {r.doc_id: r.text for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert [found[i] for i in range(8)] == texts and found[8] == ""


def test_licenses(docs, texts):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        n, places, first, last, labels = brute.license_row(text, licenses.PHRASES)
        r = found[i]
        assert (r.n_words, len(r.places)) == (n, places)
        assert min((p.at for p in r.places), default=None) == first and max((p.at for p in r.places), default=None) == last
        assert [tuple(p) for p in r.passages] == brute.license_passages(text, licenses.TEMPLATES)
        assert r.score == (1.0 if places else max((p.containment for p in r.passages), default=0.0))


def test_notices_are_found_wherever_they_stand(spark):
    wrapped = """# Copyright of a made-up firm

# Redistribution and use in source and binary forms, with or without
# modification, are permitted"""
    notice = "This Source Code Form is\n\nsubject to the\nterms of the Mozilla\nPublic License"
    texts = [wrapped, "redistribution and use\nof rivers", "wir gehen mit\nlicensed under the river license"]
    texts += [" ".join(["river"] * n) + " " + notice + " stone" * 90 for n in range(40, 80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(p) for p in r.passages] for r in licenses.scan_licenses(docs).collect()}
    assert found == {i: brute.license_passages(t, licenses.TEMPLATES) for i, t in enumerate(texts)}
    assert (6, "bsd", 1.0) in found[0] and found[1] == found[2] == []
    assert all((n, "mpl-2", 1.0) in found[n - 37] for n in range(40, 80))


def test_other_licences_are_not_taken_for_known_ones(spark):
    scattered = " ".join(f"{w} river stone cloud green paper seven walks" for t, *_ in licenses.TEMPLATES for w in t.split())
    texts = ["Released under the GPL license", "Creative Commons Attribution 4.0 International License",
             "This work is licensed under the GNU General Public License version 2", scattered]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.passages == [] for r in licenses.scan_licenses(docs).collect())


def test_url_verdicts(spark):
    rules = jobs.SITE_RULES + jobs.SPAM_PATTERNS
    urls = [None, "", "no scheme", "http://EXAMPLE.com/en/x?q", "https://a.www.example.com/en/", "ftp://x.net/fr/1#t",
            "http://com", "http://badcom/", "http://m.spam-farm.org/", "http://x.org?a=/en/", "http://notexample.com/en/", "a://b.net/es/://"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls + urls[:4])], "page_id long, url string, judged string")
    for r in url_rules.judge_urls(pages, rules).collect():
        host, path, rule, verdict = brute.url_verdict(r.url, jobs.SITE_RULES)
        assert (r.judged.host, r.judged.path, r.judged.rule) == (host, path, rule)
        assert r.judged.verdict == (verdict or ("block" if "spam-farm" in host else "allow"))
    assert url_rules.judge_urls(pages, ()).where("judged.verdict = 'allow'").count() == len(urls) + 4


def test_url_rules_from_a_table(spark):
    shared_dir(spark)
    listed = [(f"site{i}.example/a.b-{i}/", "block") for i in range(3000)] + [("Site7.example/", "allow"), ("*x+(y)*", "block"), (None, "block")]
    rules = spark.createDataFrame(listed, "rule string, verdict string")
    urls = [f"http://www.SITE{i}.example/a{dot}b-{i}/page" for i in range(0, 3000, 50) for dot in ".x"] + ["http://site7.example/", "a://b/x+(y)", "a://b/xxy"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = {r.url: (r.judged.verdict, r.judged.rule, r.judged.pattern) for r in url_rules.judge_urls(pages, rules).collect()}
    for i in range(0, 3000, 50):
        assert found[f"http://www.SITE{i}.example/a.b-{i}/page"] == ("block", f"site{i}.example/a.b-{i}/", None)
        assert found[f"http://www.SITE{i}.example/axb-{i}/page"] == ("allow", None, None)
    assert [found[u] for u in urls[-3:]] == [("allow", "Site7.example/", None), ("block", None, "*x+(y)*"), ("allow", None, None)]
    assert url_rules.judge_urls(pages, rules.limit(0)).where("judged.verdict = 'allow'").count() == len(urls)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    made = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    made[700:760] = made[0]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(made)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 24), (2003, [float("nan")] * 24), (2004, [None] * 24), (None, rows[1][1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest.nearest_vectors(df, df.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 1500, 20):
        score = (made * made[q]).sum(1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(1500), -score))[:10]
        hits += len(set(best) & set(found[q]))
        assert len(found[q]) == 10 and q not in found[q]
    assert len(found) == 75 and hits >= 0.9 * 750
    few = df.where("vec_id < 4")
    assert nearest.nearest_vectors(few, few, 10).count() == 12
    assert nearest.nearest_vectors(df.where("vec_id >= 2000"), df, 10).count() == 0


@pytest.mark.parametrize("name", ["quality_scores", "toxicity_scores"])
def test_classifiers_on_held_out_documents(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    label = name.split("_")[0].replace("toxicity", "toxic")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(F.col(label).isNotNull())
    judged = getattr(jobs, name)(spark, folder).where("held_out").join(labels, "doc_id")
    assert judged.where(F.col("predicted") == F.col(label)).count() >= 0.95 * judged.count()


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_classifiers_read_texts_to_their_end(spark, label):
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choice("bdfgklmnprstvaeiou") for _ in range(7))
    common, ends = [word() for _ in range(300)], [[word() for _ in range(30)] for _ in (0, 1)]
    text = lambda y: " ".join(rnd.choice(common) for _ in range(1500)) + " " + " ".join(rnd.choice(ends[y]) for _ in range(700))
    docs = spark.createDataFrame([(i, text(i % 2)) for i in range(400)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", f"cast(doc_id % 2 as int) as {label}")
    fit, score = (quality.fit_quality, quality.quality_score) if label == "quality" else (toxicity.fit_toxicity, toxicity.toxicity_score)
    judged = docs.where(learning.held_out("doc_id")).select("doc_id", score("text", fit(docs, labels)).alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.doc_id % 2) for r in judged) >= 0.95 * len(judged)


def test_classifiers_on_odd_rows(spark, docs):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(40)] + [(None, 1, 1), (41, None, None)],
                                   "doc_id long, quality int, toxic int")
    good, toxic = quality.fit_quality(docs, labels), toxicity.fit_toxicity(docs, labels)
    empty = quality.fit_quality(docs.limit(0), labels.limit(0)), toxicity.fit_toxicity(docs.limit(0), labels.limit(0))
    scored = docs.select(
        quality.quality_score("text", good), toxicity.toxicity_score("text", toxic),
        quality.quality_score("text", empty[0]), toxicity.toxicity_score("text", empty[1]),
    ).collect()
    assert all(0 <= x <= 1 for r in scored for x in r)


def test_folding_finds_disguised_terms():
    lexicon = (("idiot", 2.0),)
    automaton = toxicity._automaton(lexicon, ("idiot box",))
    score = lambda t: toxicity._features([t], automaton)[0, 0]
    assert score("such an IDI0T!") > 0 and score("аn іdiоt") > 0 and score("1d1ots") > 0
    assert score("\u201cidiot\u201d") > 0 and score("the \uff49\uff44\uff49\uff4f\uff54") > 0 and score("id\u200bi\u0301ot\u2014really") > 0
    assert score("the idiot box") == 0 and score("an antiidiot") == 0 and score(None) == 0


@pytest.mark.parametrize("operator", [
    simhash.near_duplicates, repeats.remove_repeats, line_chunks.drop_repeated_chunks, licenses.scan_licenses,
    lambda d: packing.pack_documents(d, jobs.tokenizer_file()),
])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_held_out_share(spark):
    ids = spark.range(1000).select(learning.held_out("id").alias("h"), "id").collect()
    assert all(r.h == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in ids)
