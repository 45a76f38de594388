"""Long byte strings that occur more than once in a corpus, removed wherever they stand.

Every text is parsed into phrases where a rolling hash triggers: a phrase
break is the smallest hash of some window, so equal strings are parsed alike
wherever they occur.  All substrings of the wanted length that begin in one
phrase share its ``core``, and only phrases whose core occurs again go on.
They are first compared whole, which settles the inside of long repeats in
one step per phrase.  Where phrases share a core but not all of their
surroundings, at the ends of repeats, they are cut into shorter runs of starts
and compared again, down to single starts.  Strings count as equal if two hashes
to different bases agree, 128 bits in all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.storage import saved

GRAM = 16
SLICE = 1 << 18
STEPS = (16, 1)
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


@cache
def _powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(SLICE * 2, base, np.uint64))


class _Hasher:
    """Hashes of any substring of a text in constant time, from running sums."""

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        self.inverses = _powers(pow(base, -1, 1 << 64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(base)[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.inverses[start]
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(29))


def _slices(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """The text in slices of starts, each with the bytes its last start needs."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - length + 1, SLICE):
        yield at, data[at : at + SLICE + length - 1]


def _phrases(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts and phrase break of every phrase of a slice."""
    window = (length - GRAM) * 3 // 4
    hasher, starts = _Hasher(data), len(data) - length + 1
    grams = np.arange(starts + window - 1)
    least = hasher.of(grams, grams + GRAM)
    # The place rides in the low bits, so the smallest value names the last smallest hash.
    least = (least & ~np.uint64((1 << 20) - 1)) | ((1 << 20) - 1 - grams).astype(np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    breaks = (1 << 20) - 1 - (least & np.uint64((1 << 20) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], breaks[1:] != breaks[:-1]]))
    return first, np.diff(np.append(first, starts)), breaks[first]


def _runs(data: np.ndarray, length: int, first: np.ndarray, n: np.ndarray, at: np.ndarray, low: np.ndarray, step: int):
    """Hashes of runs of starts: of the bytes that all starts a run could have share, and of all its bytes.

    A run belongs to the phrase break ``at``; it can hold the ``step`` starts
    that lie ``low`` to ``low + step - 1`` bytes before it.
    """
    core = _Hasher(data).of(at - low, at - low - step + 1 + length)
    # Equal bytes must also lie alike around their phrase break to count as the same run.
    whole = _Hasher(data, BASES[1]).of(first, first + n - 1 + length) ^ (at - first).astype(np.uint64)
    return core, whole


def _bytes(value: pa.Scalar) -> bytes:
    return zstandard.ZstdDecompressor().decompress(value.as_py())


def _packed(text: Column | str) -> Column:
    """UTF-8 bytes, compressed for the shuffle; null is empty."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=6).compress
        return pa.array([compress((t.as_py() or "").encode("utf-8", "surrogatepass")) for t in texts], pa.binary())

    return pack(text)


def _batch(columns: dict[str, list[np.ndarray]], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    arrays = [
        pa.array(np.concatenate(columns[name]) if columns[name] else np.zeros(0, np.int64)).cast(kind)
        for name, kind in kinds.items()
    ]
    return pa.RecordBatch.from_arrays(arrays, list(kinds))


RUN = {"key": pa.int64(), "first": pa.int64(), "n": pa.int32(), "at": pa.int64(), "core": pa.int64(), "whole": pa.int64(), "copies": pa.int64()}
RUN_SCHEMA = "key long, first long, n int, at long, core long, whole long, copies long"


def _parse(docs: DataFrame, length: int) -> DataFrame:
    """The starts of every text in runs, one for each phrase."""
    window = (length - GRAM) * 3 // 4

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                rows = {name: [] for name in RUN}
                for key, text in zip(*(c.slice(row, 500) for c in batch.columns)):
                    for place, data in _slices((text.as_py() or "").encode("utf-8", "surrogatepass"), length):
                        first, n, at = _phrases(data, length)
                        core, whole = _runs(data, length, first, n, at, np.zeros_like(at), window)
                        one = np.ones(len(first), np.int64)
                        values = one * key.as_py(), first + place, n, at + place, core.view(np.int64), whole.view(np.int64), one
                        for column, value in zip(rows.values(), values):
                            column.append(value)
                yield _batch(rows, RUN)

    return docs.select("key", "text").mapInArrow(parse, RUN_SCHEMA)


def _cut_runs(texts: DataFrame, length: int, step: int) -> DataFrame:
    """The runs listed with each text, cut into runs of up to ``step`` starts at fixed distances from the phrase break."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                rows = {name: [] for name in RUN}
                runs = batch.column("runs")[row].values
                first, n, at, copies = (runs.field(i).to_numpy() for i in range(4))
                for place, data in _slices(_bytes(batch.column("packed")[row]), length):
                    here = np.flatnonzero((first >= place) & (first < place + SLICE))
                    run = np.repeat(here, n[here])
                    if len(run):
                        start = first[run] - place + np.arange(len(run)) - np.repeat(np.cumsum(n[here]) - n[here], n[here])
                        low = (at[run] - place - start) // step * step
                        new = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (low[1:] != low[:-1])]))
                        size, start, low, run = np.diff(np.append(new, len(run))), start[new], low[new], run[new]
                        core, whole = _runs(data, length, start, size, at[run] - place, low, step)
                        key = np.full(len(run), batch.column("key")[row].as_py())
                        values = key, start + place, size, at[run], core.view(np.int64), whole.view(np.int64), copies[run]
                        for column, value in zip(rows.values(), values):
                            column.append(value)
                if rows["key"]:
                    yield _batch(rows, RUN)

    return texts.select("key", "packed", "runs").mapInArrow(cut, RUN_SCHEMA)


def _compare(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The runs whose every start is repeated, and those to compare in shorter runs (one of each kind)."""
    # Stored before each join, so that a frequent core can be split over several tasks.
    again = saved(runs.groupBy("core").agg(F.sum("copies").alias("all")).where("all > 1").select("core"))
    repeated = saved(runs.join(again, "core"))
    kinds = saved(repeated.groupBy("core", "whole").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "first", "n", "at")).alias("one")
    ))
    mixed = saved(kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core"))
    settled = repeated.join(kinds.where("copies > 1").select("core", "whole"), ["core", "whole"])
    unsettled = kinds.join(mixed, "core").groupBy(F.col("one.key").alias("_key")).agg(
        F.collect_list(F.struct("one.first", "one.n", "one.at", "copies")).alias("runs")
    )
    return settled.select("key", "first", "n"), unsettled


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Strings never cross documents; overlapping ones count, and all are judged
    on the input.  Returns the id, ``n_bytes``, the maximal removed ``spans``
    (``array<struct<start, length>>``, in bytes) and ``kept``, the remaining
    bytes (binary, as a cut may fall inside a character).  A null text is
    empty.  Repeated rows are copies of each other and lose all strings of that
    length.  ``length`` must be at least 32.
    """
    key = F.xxhash64(id_col, text_col).alias("key")
    texts = docs.select(key, _packed(text_col).alias("packed"))
    # Parsed once for each use: that costs less than storing every phrase.
    settled, unsettled = _compare(_parse(docs.select(key, F.col(text_col).alias("text")), length))
    for step in STEPS:
        runs = _cut_runs(texts.join(unsettled, F.col("key") == F.col("_key")), length, step)
        more, unsettled = _compare(saved(runs))
        settled = settled.union(more)

    found = settled.groupBy(F.col("key").alias("_key")).agg(
        F.collect_list(F.struct("first", "n")).alias("starts")
    )
    whole = docs.select(F.col(id_col).alias("_id"), key, _packed(text_col).alias("packed"))
    joined = whole.join(found, F.col("key") == F.col("_key"), "left")

    @F.arrow_udf("n_bytes long, spans array<struct<start:long,length:long>>, kept binary")
    def cut(packed: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for text, runs in zip(packed, starts):
            data = _bytes(text)
            edge = np.zeros(len(data) + 1, np.int64)
            if runs.is_valid:
                first, n = (runs.values.field(i).to_numpy() for i in range(2))
                np.add.at(edge, first, 1)
                np.add.at(edge, first + n - 1 + length, -1)
            gone = np.concatenate([[False], np.cumsum(edge)[:-1] > 0, [False]])
            turns = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
            kept = np.frombuffer(data, np.uint8)[~gone[1:-1]].tobytes() if len(turns) else data
            spans = [{"start": int(a), "length": int(b - a)} for a, b in turns]
            out.append({"n_bytes": len(data), "spans": spans, "kept": kept})
        kind = pa.struct([("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), ("kept", pa.binary())])
        return pa.array(out, kind)

    return joined.select(F.col("_id").alias(id_col), cut("packed", "starts").alias("_cut")).select(
        id_col, "_cut.n_bytes", "_cut.spans", "_cut.kept"
    )
