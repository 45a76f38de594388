"""Near-duplicate documents by the overlap of their word shingles.

Candidates come from MinHash tables whose keys are put together from two small
collections: every key of one side, a tuple of ``ROWS`` minima, is paired with every key
of the other.  So ``SIDE ** 2`` tables need only ``2 * SIDE * ROWS`` minima.  Two sets of
similarity ``s`` meet in some table unless one side has no key in common: at
0.85 that happens to one pair in a thousand.

Sets that share a table key also share its first member in a random order, the
leader.  Each leader's followers meet once, with their full shingle sets, however
many tables they share, and are linked by their true similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.components import linked_groups
from cadenza.llm.storage import saved, spread

SHINGLE = 5
SIDE = 8
ROWS = 3
PERCENT = 85
CHUNK_HASHES = 1 << 19
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Numbers spread evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


FACTORS, SHIFTS = (_mixed(np.arange(1, 2 * SIDE * ROWS + 1, dtype=np.uint64) * ODD + np.uint64(s)) for s in (1, 2))


def shingle_set(text: str | None, shingle: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles; of all its words if they are fewer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII spaces only
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(shingle, len(words))
    if size == 0:
        return hashes
    grams = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        grams = grams * ODD + hashes[i : len(words) - size + 1 + i]
    return np.unique(_mixed(grams))


def _half_keys(hashes: np.ndarray) -> np.ndarray:
    """The keys of both sides, each from ``ROWS`` minima."""
    least = np.array([(hashes * (f | np.uint64(1)) + s).min() for f, s in zip(FACTORS, SHIFTS)]).reshape(-1, ROWS)
    keys = np.zeros(2 * SIDE, np.uint64)
    for column in least.T:
        keys = _mixed(keys * ODD + column)
    return keys.view(np.int64)


def _sketch(text: Column | str, shingle: int) -> Column:
    """Of every text: the number of distinct shingles, a 128-bit name of their set, and its half keys."""

    @F.arrow_udf("struct<n: long, name: binary, halves: array<long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        n, names, halves = [], [], []
        for text in texts:
            hashes = shingle_set(text.as_py(), shingle)
            n.append(len(hashes))
            names.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            halves.append(_half_keys(hashes) if len(hashes) else None)
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(names, pa.binary()), pa.array(halves, pa.list_(pa.int64()))],
            ["n", "name", "halves"],
        )

    return sketch(text)


def _table_keys(halves: str) -> Column:
    """Every key of the first side with every key of the second."""
    first, second = F.slice(halves, 1, SIDE), F.slice(halves, SIDE + 1, SIDE)
    pairs = F.transform(first, lambda a, i: F.transform(second, lambda b, j: F.xxhash64(a, b, i * SIDE + j)))
    return F.flatten(pairs)


class _Sets:
    """Shingle sets side by side, to compare one with all others at once."""

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray):
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        values, self.codes = np.unique(hashes, return_inverse=True)
        self.marks = np.zeros(len(values), bool)

    def similar(self, at: int, rest: np.ndarray, percent: int) -> np.ndarray:
        """Which of the sets ``rest`` have at least ``percent`` in common with set ``at``."""
        own, sizes = self.sizes[at], self.sizes[rest]
        # Sets of too different sizes cannot reach the similarity.
        fits = 100 * np.minimum(sizes, own) >= percent * np.maximum(sizes, own)
        near = np.flatnonzero(fits)
        if len(near):
            sizes, mine = sizes[near], self.codes[self.starts[at] : self.starts[at] + own]
            ends = np.cumsum(sizes)
            places = np.arange(ends[-1]) + np.repeat(self.starts[rest[near]] - ends + sizes, sizes)
            self.marks[mine] = True
            shared = np.add.reduceat(self.marks[self.codes[places]], ends - sizes, dtype=np.int64)
            self.marks[mine] = False
            fits[near] = 100 * shared >= percent * (sizes + own - shared)
        return fits


def _components(sets: _Sets, asked: np.ndarray, percent: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """For each component that holds an ``asked`` set, links that span it: a set, and those it reached.

    All pairs with an asked set count; a set that is reached leaves the rest,
    so in a group of near copies few comparisons are made.
    """
    rest = np.arange(len(asked))
    while asked[rest].any():
        first = rest[np.argmax(asked[rest])]
        reached, rest, links = [first], rest[rest != first], []
        while reached and len(rest):
            at = reached.pop()
            near = sets.similar(at, rest, percent)
            if near.any():
                links.append((at, rest[near]))
                reached += list(rest[near])
                rest = rest[~near]
        yield links


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Sorted rows, one table for each value of the first columns."""
    held, last = [], None
    for batch in batches:
        columns = np.stack([batch.column(i).to_numpy() for i in range(keys)])
        cuts = np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if end > start:
                key = tuple(columns[:, start])
                if held and key != last:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(start, end - start))
                last = key
    if held:
        yield pa.Table.from_batches(held)


def _compared(members: DataFrame, percent: int) -> DataFrame:
    """Compare the sets of each ``leader, part, block``.

    Returns links ``a, b``, and rows with a null ``b`` for sets ``a`` that are not
    connected to their ``leader`` here.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 3):
            leader = group.column("leader")[0].as_py()
            nodes, hashes = group.column("node").to_numpy(), group.column("hashes").combine_chunks()
            sets = _Sets(hashes.flatten().to_numpy(), hashes.value_lengths().to_numpy())
            asked = group.column("asked").to_numpy()
            far = nodes != leader
            out = []
            for links in _components(sets, asked, percent):
                out += [(nodes[at], nodes[to]) for at, to in links]
                inside = np.concatenate([np.append(to, at) for at, to in links]) if links else np.zeros(0, np.int64)
                if (nodes[inside] == leader).any():
                    far[inside] = False
            far = nodes[far]
            a = np.concatenate([*(np.full(len(to), at) for at, to in out), far])
            b = np.concatenate([*(to for _, to in out), np.zeros(len(far), np.int64)])
            missing = np.arange(len(a)) >= len(a) - len(far)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(a), leader)), pa.array(a), pa.array(b, mask=missing)], ["leader", "a", "b"]
            )

    order = ["leader", "part", "block"]
    rows = members.select(*order, "asked", "node", "hashes").repartition(*order).sortWithinPartitions(*order)
    return rows.mapInArrow(compare, "leader long, a long, b long")


def similar_links(follows: DataFrame, hashed: DataFrame, percent: int = PERCENT, block: int = CHUNK_HASHES) -> DataFrame:
    """Links ``a, b`` that connect all similar sets which follow the same leader.

    ``follows`` has ``leader, node``, the leader among its own followers;
    ``hashed`` has each node's ``hashes``.  A leader with more than ``block``
    hashes in all has its followers dealt into blocks, each with the leader.
    Who is not connected to it within a block is then compared with all
    other blocks too, so no pair is lost and no task holds more than two blocks.
    """
    def number_of_blocks(sizes: DataFrame, name: str) -> DataFrame:
        return sizes.groupBy("leader").agg(F.ceil(F.sum("n") / block).alias(name))

    def numbers(last: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(last) - 1))

    def dealt(blocks: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(blocks))

    sizes = hashed.select("node", F.size("hashes").alias("n"))
    sized = saved(follows.join(spread(number_of_blocks(follows.join(spread(sizes), "node"), "blocks")), "leader"))
    others = sized.where("node != leader").select("leader", "node", dealt("blocks").alias("block"))
    leaders = sized.where("node = leader").select("leader", "node", numbers("blocks").alias("block"))
    rows = others.union(leaders).join(spread(hashed), "node").withColumns({"part": F.lit(0), "asked": F.lit(True)})
    found = saved(_compared(rows, percent))

    split = sized.where("blocks > 1")
    far = found.where("b is null").select("leader", F.col("a").alias("node")).join(spread(split), ["leader", "node"], "left_semi")
    parts = number_of_blocks(far.join(spread(sizes), "node"), "parts")
    columns = ["leader", "node", "part", "block", "asked"]
    asked = (
        far.join(spread(split), ["leader", "node"]).join(spread(parts), "leader")
        .select("leader", "node", dealt("parts").alias("part"), numbers("blocks").alias("block"), F.lit(True).alias("asked"))
    )
    rest = (
        split.join(spread(parts), "leader")
        .select("leader", "node", dealt("blocks").alias("block"), numbers("parts").alias("part"), F.lit(False).alias("asked"))
    )
    more = _compared(asked.select(columns).union(rest.select(columns)).join(spread(hashed), "node"), percent)
    return found.union(more).where("b is not null").select("a", "b")


def near_duplicate_sets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """Shingle count and near-duplicate group of every document.

    A document's set holds its distinct shingles of ``shingle`` words (runs
    without ASCII white space, A-Z in lower case), or all its words as one if they are
    fewer.  Sets are linked where their intersection is at least ``percent`` of
    their union.  Returns the id, ``n_shingles`` and ``component_id``, the smallest
    id that links lead to, the document's own included.  Null texts and texts without words
    have no shingle and are linked with nothing.  Rows may repeat; null
    ids count only where a group has no other.
    """
    sketched = docs.select(F.col(id_col).alias("_id"), _sketch(text_col, shingle).alias("_sketch"))
    prints = saved(sketched.select("_id", "_sketch.*"))
    sets = saved(
        prints.where("n > 0").groupBy("name").agg(F.min("_id").alias("least"), F.any_value("halves").alias("halves"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    # Sets are numbered in the order of their names' hashes, so the first number is a random choice.
    keys = sets.select("node", F.explode(_table_keys("halves")).alias("key"))
    led = keys.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("last > leader")
    follows = saved(keys.join(spread(led), "key").select("leader", "node").distinct())

    wanted = sets.join(spread(follows.select("node").distinct()), "node", "left_semi").select("node", "name", "least")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    hashed = saved(
        texts.join(spread(wanted), F.col("_id").eqNullSafe(F.col("least")))
        .mapInArrow(_hashes_of_sets(shingle), "node long, hashes array<long>")
    )
    groups = linked_groups(similar_links(follows, hashed, percent))
    rooted = sets.select("node", "name", "least").join(spread(groups), "node", "left").withColumn("root", F.coalesce("root", "node"))
    component = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(spread(component), "root").select("name", "component_id")
    return prints.join(spread(named), "name", "left").select(
        F.col("_id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "_id").alias("component_id")
    )


def _hashes_of_sets(shingle: int):
    """Shingle sets of texts; where ids repeat, only of the text that has the wanted set."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sets = [], []
            for node, name, text in zip(batch.column("node"), batch.column("name"), batch.column("_text")):
                found = shingle_set(text.as_py(), shingle)
                if xxhash.xxh3_128_digest(found.tobytes()) == name.as_py():
                    nodes.append(node.as_py())
                    sets.append(found.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["node", "hashes"])

    return hashes
