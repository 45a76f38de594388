"""Every stage of the corpus pipeline on small tables: rows it must drop go, all others stay as they are."""

from __future__ import annotations

import random
import uuid

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cadenza.session import shared_dir

# Columns named like those the stages use inside must come through untouched.
SCHEMA = "doc_id long, text string, found string, _row long, _print string"


def _sentence(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) for _ in range(n))


PASSAGE = f"{_sentence(1, 30)}\n{_sentence(2, 30)}"
ITEM = _sentence(3, 25)
TEXTS = [
    (0, _sentence(10)), (1, _sentence(11)), (2, f"{_sentence(12)}\n{PASSAGE}\n{_sentence(13)}"),
    (3, f"{_sentence(14)}\n{PASSAGE}\n{_sentence(15)}"),  # repeats a passage of document 2
    (4, _sentence(10)), (4, _sentence(10)),  # copies of document 0, delivered twice
    (5, f"{_sentence(16)} {ITEM} {_sentence(17)}"),  # holds a benchmark item
    (6, None), (7, ""), (None, _sentence(18)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, f"f{i}", i, "p") for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up labels and benchmark items."""
    path = f"{shared_dir(spark)}/tables-{uuid.uuid4().hex}"
    spark.createDataFrame([("a", ITEM), ("b", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return path


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.select(*[c.split()[0] for c in SCHEMA.split(", ")]).collect()), key=str)


def test_line_dedup_shortens_only_later_passages(spark, docs, folder):
    found = corpus_pipeline.drop_repeated_lines(spark, docs, folder)
    want = [(i, t.replace(f"\n{PASSAGE}", "") if i == 3 else t, f"f{i}", i, "p") for i, t in TEXTS]
    assert found.columns == docs.columns and _rows(found) == sorted(want, key=str)


def test_near_duplicates_leave_one_document(spark, docs, folder):
    found = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    kept = [r.doc_id for r in found.collect()]
    # Documents 6 and 7 have no words, so they are copies of each other.
    assert sorted(kept, key=str) == sorted([0, 1, 2, 3, 5, 6, None], key=str)
    assert found.columns == docs.columns and set(_rows(found)) <= set(_rows(docs))


def test_benchmark_texts_go(spark, docs, folder):
    found = corpus_pipeline.drop_benchmark_texts(spark, docs, folder)
    assert found.columns == docs.columns and _rows(found) == [r for r in _rows(docs) if r[0] != 5]


def test_rejected_documents_go_and_good_ones_stay(spark, folder):
    texts = [(i, _sentence(i) if i % 2 else "buy now cheap " * 40 + str(i)) for i in range(200)]
    made_up = spark.createDataFrame([(i, t, "f", i, "p") for i, t in texts], SCHEMA)
    found = corpus_pipeline.keep_good_texts(spark, made_up, folder)
    kept = {r.doc_id for r in found.collect()}
    assert found.columns == made_up.columns and kept == set(range(1, 200, 2))


def test_packing_takes_every_document(spark, docs, folder):
    found = corpus_pipeline.pack(spark, docs, folder)
    assert {r.doc_id for r in found.select("doc_id").collect()} == {i for i, _ in TEXTS}


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_no_documents(spark, docs, folder, stage):
    assert stage(spark, docs.where(F.lit(False)), folder).count() == 0
