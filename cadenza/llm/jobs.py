"""The corpus operators over the standard tables, with production settings.

Each job takes ``(spark, corpus_dir)`` and returns one row per input row
unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import (
    decontamination,
    infilling,
    learning,
    licenses,
    line_chunks,
    minhash,
    nearest,
    packing,
    quality,
    repeats,
    simhash,
    toxicity,
    url_rules,
    whitening,
)
from cadenza.llm.storage import saved
from cadenza.session import shared_dir

# Sites whose pages are taken or left, whatever else is known about them.
SITE_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
# Address patterns of link farms and shops that only sell clicks, for sites without a rule.
SPAM_PATTERNS = (
    ("*spam-farm.*", "block"),
    ("*-pills.*", "block"),
    ("*online-casino*", "block"),
    ("*free-money-*", "block"),
)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
# Vectors are whitened on a grid of 64ths, counted from far below any entry.
GRID_STEPS, GRID_START = 64, 1_000_000
COMPONENTS = 16


def read(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """One corpus table; also points checkpoints at the shared folder."""
    shared_dir(spark)
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    pages = read(spark, corpus_dir, "pages").select("page_id", "url")
    judged = url_rules.judge_urls(pages, SITE_RULES + SPAM_PATTERNS)
    return judged.select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict", "judged.pattern")


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document's quality with dictionaries learned from the labelled ones."""
    docs = read(spark, corpus_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read(spark, corpus_dir, "labels"))
    return docs.select(
        "doc_id", learning.held_out("doc_id").alias("held_out"), quality.quality_score("text", model).alias("score")
    ).withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document's toxicity with a lexicon learned from the labelled ones."""
    docs = read(spark, corpus_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read(spark, corpus_dir, "labels"))
    return docs.select(
        "doc_id", learning.held_out("doc_id").alias("held_out"), toxicity.toxicity_score("text", model).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))


def license_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Licence notices of every document: exact phrases, and passages close to a known notice."""
    found = licenses.scan_licenses(read(spark, corpus_dir, "documents").select("doc_id", "text"))
    base = F.transform("places", lambda p: p["label"])
    more = F.transform("passages", lambda p: p["label"])
    at = F.transform("places", lambda p: p["at"])
    return found.select(
        "doc_id", "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, more))), ",").alias("labels"),
        "score",
    )


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, corpus_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_without_repeated_chunks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document with the passages of several lines removed that occur earlier in the corpus."""
    docs = read(spark, corpus_dir, "documents").select("doc_id", "text")
    return line_chunks.drop_repeated_chunks(docs, removed_col="n_lines_removed")


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, corpus_dir, "documents"), tokenizer_file())


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in a tokenizer folder, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How much of every document is verbatim benchmark text, and of which items."""
    docs = read(spark, corpus_dir, "documents").select("doc_id", "text")
    found = decontamination.with_benchmark_matches(docs, read(spark, corpus_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("found.matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id", "found.n_words",
        decontamination.words_covered("found.matches").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("found.matches") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all others."""
    vectors = read(spark, corpus_dir, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    found = repeats.remove_repeats(read(spark, corpus_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["length"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles, and which one of each stays."""
    found = minhash.near_duplicate_sets(read(spark, corpus_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def infilled_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the original restored from it."""
    return infilling.infilling_digests(infilling.infilling_pieces(read(spark, corpus_dir, "documents")))


def whitened_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every embedding on the 16 main components of the distinct ones, one row per component.

    Embeddings that are null or empty, or hold a null, non-finite or absurdly
    large entry (beyond 2**30) take no part, nor do those of another than the
    most frequent length.
    """
    vector = F.col("embedding").cast("array<double>")
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c) < 2**30, F.lit(False)) & ~F.isnan(c))
    grid = F.transform(vector, lambda c: F.floor(c * GRID_STEPS) + GRID_START)
    found = read(spark, corpus_dir, "embeddings").where(vector.isNotNull() & (F.size(vector) > 0) & fits)
    rows = saved(found.select("vec_id", grid.alias("x")))
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("x") == (usual["size"] if usual else 0))
    distinct = saved(rows.select("x").distinct())
    model = whitening.fit_whitening(distinct, "x", COMPONENTS)
    shares = [] if model is None else [float(e / model.trace) for e in model.eigenvalues]
    if not shares:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    error = whitening.identity_error(distinct, "x", model)
    placed = rows.select("vec_id", whitening.whiten("x", model).alias("w")).select(
        "vec_id", "w.deviation", F.posexplode("w.whitened").alias("at", "whitened")
    )
    return placed.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*[F.lit(s) for s in shares]), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
