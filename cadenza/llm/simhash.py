"""Near-duplicate documents by the Hamming distance of their 64-bit fingerprints.

Candidates meet at anchors, the words of a covering code.  Two fingerprints
that differ in at most three bits differ in at most one bit of one half.  The
perfect Hamming code of length 31 has a word within one bit of every half
fingerprint (its covering radius), so replicating each half to all code words
within two bits (radius plus threshold) brings every such pair together at the
code word nearest to either of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.components import linked_groups
from cadenza.llm.storage import saved

MAX_BITS = 3
HALF_BITS = 31
BLOCK = 4096
VOTES = 1 << 16


def _fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII spaces only
    if not words:
        return 0
    digest, n = xxhash.xxh64_intdigest, max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, VOTES):
        part = words[at : min(at + VOTES, n) + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.array([digest(g, 42) for g in map(b" ".join, grams)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """64-bit fingerprint (as a signed long) of a text's word shingles, repeats included.

    Words are runs without ASCII white space, A-Z in lower case.  A bit is set
    if it is in more than half of the shingles' XXH64 hashes (seed 42).  A text
    of fewer words has one shingle; a null text and one without words have
    fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return fingerprint(text)


def _anchor_steps() -> list[list[int]]:
    """By syndrome: what to flip to reach each code word within two bits, the nearest first."""
    steps: list[list[int]] = [[0]]
    for s in range(1, HALF_BITS + 1):
        pairs = [(1 << i - 1) | (1 << (i ^ s) - 1) for i in range(1, HALF_BITS + 1) if i < i ^ s]
        steps.append([1 << s - 1, *pairs])
    return steps


def _anchors(half: Column) -> Column:
    """Code words within two bits of a 31-bit number, the nearest first."""
    syndrome = F.lit(0)
    for bit in range(5):
        checked = sum(1 << i - 1 for i in range(1, HALF_BITS + 1) if i >> bit & 1)
        syndrome = syndrome + F.bit_count(half.bitwiseAND(F.lit(checked))) % 2 * (1 << bit)
    table = F.array(*[F.array(*[F.lit(step).cast("long") for step in steps]) for steps in _anchor_steps()])
    return F.transform(F.get(table, syndrome), lambda step: half.bitwiseXOR(step))


def _spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected by steps of ``max_bits`` bits; fewer than there are prints."""
    links, rest = [], np.unique(prints)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= max_bits
            if near.any():
                links += [(int(at), int(x)) for x in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return links


def fingerprint_links(prints: DataFrame, column: str = "fingerprint", block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that connect all those within three bits of each other.

    Fingerprints are compared at each anchor where at least two meet.  An
    anchor with more than ``block`` of them is split: every pair of its blocks
    is compared in a group of its own, so no task holds more than two blocks
    and no pair is lost.
    """
    fp = F.col(column)
    low, high = fp, F.shiftrightunsigned(fp, 32)
    sides = []
    for side, half in enumerate((low, high)):
        anchors = _anchors(half.bitwiseAND(F.lit((1 << HALF_BITS) - 1)))
        sides.append(prints.select(fp.alias("fp"), F.posexplode(anchors).alias("_near", "_anchor")).select(
            "fp", (F.col("_near") == 0).alias("home"), (F.col("_anchor") * 2 + side).alias("anchor")
        ))
    met = sides[0].union(sides[1])
    # Two prints meet where one of them is at home.
    sizes = met.groupBy("anchor").agg(F.count("*").alias("n"), F.max("home").alias("home")).where("n > 1 and home")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    others = F.when(blocks == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), blocks - 1), own)
    )
    groups = (
        met.join(sizes.select("anchor", "n"), "anchor")
        .select("fp", "anchor", own.alias("own"), F.explode(others).alias("other"))
        .groupBy("anchor", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list("fp").alias("prints"))
        .select("prints")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for prints in batch.column(0):
                links += _spanning_links(prints.values.to_numpy(), MAX_BITS)
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return groups.mapInArrow(compare, "a long, b long")


def _with_root(distinct: DataFrame) -> DataFrame:
    """Distinct fingerprints with ``root``, the fingerprint that stands for their group."""
    groups = linked_groups(fingerprint_links(distinct))
    return distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        *distinct.columns, F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns the id, ``fingerprint`` (a long) and ``component_id``, the smallest
    id that can be reached by steps of at most three differing bits, the
    document's own included.  Texts without words share fingerprint 0 and so
    one group.  Null ids count only where a group has no other.
    """
    prints = docs.select(F.col(id_col).alias("_id"), simhash(text_col, shingle).alias("fingerprint")).checkpoint()
    rooted = _with_root(prints.groupBy("fingerprint").agg(F.min("_id").alias("_least")).checkpoint())
    least = rooted.groupBy("root").agg(F.min("_least").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id").checkpoint()
    return prints.join(named, "fingerprint").select(F.col("_id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """One row of every near-duplicate group, in the documents' own columns.

    It is a row with the group's smallest id; one without an id stays only
    where the group has no other.  Rows that share an id are told apart, so
    repeated deliveries of a document leave one row.
    """
    # Stored with their numbers: a second reading could number the rows differently.
    # A document's columns stay in one struct, where no name can clash with those added here.
    rows = saved(docs.select(
        F.struct("*").alias("_doc"), F.monotonically_increasing_id().alias("_row"), simhash(text_col, shingle).alias("_print")
    ))
    own_id = F.col("_doc")[id_col]
    place = F.struct(own_id.isNull().alias("no_id"), own_id.alias("id"), "_row")
    distinct = rows.groupBy(F.col("_print").alias("fingerprint")).agg(F.min(place).alias("_least")).checkpoint()
    kept = _with_root(distinct).groupBy("root").agg(F.min("_least").alias("_least")).select("_least._row")
    return rows.join(kept, "_row", "left_semi").select("_doc.*")
