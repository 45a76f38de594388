"""Token sequences of a fixed capacity, filled with whole documents.

The packing is planned on the histogram of lengths, which has at most
``capacity`` entries however many documents there are.  Large lengths are
rounded up within groups of equal cardinality; with few sizes left, the
fullest combination of sizes is used as often as the groups allow, again and
again.  The actual documents then take the places of their groups, which
frees some room, and the small ones go where they fit best.
"""

from __future__ import annotations

import json
import math
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How the pre-tokenizer of a byte-level vocabulary splits a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of a byte-level BPE vocabulary, as its tokenizer.json file defines them.

    Texts holding one of the file's added tokens, such as an end-of-text mark, get that
    token's id.  The fast encoder gives up on some texts, such as a million
    spaces in a row; those go to the library that reads such files itself.
    """

    def __init__(self, definition: str):
        self.definition, self._slow = definition, None
        parsed = json.loads(definition)
        added = {token["content"]: token["id"] for token in parsed.get("added_tokens", [])}
        # Printable bytes are written as themselves and the others as the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in added}
        self._fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            self._slow = self._slow or tokenizers.Tokenizer.from_str(self.definition)
            return np.array(self._slow.encode(text, add_special_tokens=False).ids, np.uint32)


def tokenized_pieces(
    docs: DataFrame, definition: str, capacity: int, end_id: int, id_col: str = "doc_id",
    text_col: str = "text", keep_ids: bool = False,
) -> DataFrame:
    """Documents as token ids with ``end_id`` at the end, cut where longer than ``capacity``.

    Returns the id, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` (of
    the ids as little-endian 32-bit numbers), with ``keep_ids`` the ``ids``, and
    the piece's place among those of its length in its task (``_part``,
    ``_ordinal``).  Only the first piece of a document may be shorter than
    the capacity.  A null text is an empty one: it has the end id alone.
    """
    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    kind = source.schema["_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition)
        seen, part = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encoder.ids(text.as_py() or ""), end_id)
                ids = ids.astype("<u4")
                pieces = -(-len(ids) // capacity)
                at, end = 0, len(ids) - (pieces - 1) * capacity
                for piece in range(pieces):
                    here = ids[at:end]
                    rows.append((row, piece, at, len(here), zlib.crc32(here.tobytes()), seen[len(here)], here))
                    seen[len(here)] += 1
                    at, end = end, end + capacity
            if rows:
                of, piece, start, length, crc, ordinal, ids = zip(*rows)
                columns = [
                    batch.column(0).take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array([part] * len(of), pa.int32()),
                    pa.array(ordinal, pa.int64()),
                ]
                if keep_ids:
                    columns.append(pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"_id {kind}, piece int, start long, length long, ids_crc32 long, _part int, _ordinal long"
    schema += ", ids array<int>" if keep_ids else ""
    names = [f.split()[0] for f in schema.split(", ")]
    return source.mapInArrow(cut, schema)


class PackingPlan:
    """Places for ``counts[length]`` pieces of every length, as runs of neighbouring sequences.

    A run gives the pieces ``first .. first + n - 1`` of one length the same
    offset in the sequences ``sequence .. sequence + n - 1``.
    """

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = 4096, small: int | None = None):
        self.capacity, self.n_sequences, self._runs = capacity, 0, []
        self._room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, how many)
        small = capacity // 8 if small is None else small
        counts = {int(size): int(n) for size, n in counts.items() if n}
        large = sorted(((size, n) for size, n in counts.items() if size > small), reverse=True)
        self._pack_large(large, groups)
        for size in range(small, 0, -1):
            if counts.get(size):
                self._best_fit(size, counts[size])
        runs = np.array(sorted(self._runs), np.int64).reshape(-1, 5)
        self.length, self.first, _, self.sequence, self.offset = runs.T
        self._keys = (self.length << 44) + self.first

    def _pack_large(self, large: list[tuple[int, int]], groups: int) -> None:
        starts = [0]  # where each length begins among all large pieces, longest first
        for _, n in large:
            starts.append(starts[-1] + n)
        total = starts[-1]
        share = max(1, math.ceil(total / groups))
        grouped: list[list[int]] = []  # rounded size, next piece, end
        at = 0
        while at < total:
            i = bisect_right(starts, at) - 1
            # A length that fills a group or more is a size of its own.
            end = min(total, at + share) if starts[i + 1] - at < share else starts[i + 1]
            grouped.append([large[i][0], at, end])
            at = end
        while grouped:
            chosen = self._fullest(grouped)
            times = min((grouped[g][2] - grouped[g][1]) // k for g, k in chosen.items())
            slots = []
            for g, k in chosen.items():
                for _ in range(k):
                    slots.append(grouped[g][1])
                    grouped[g][1] += times
            self._place(slots, times, large, starts)
            grouped = [g for g in grouped if g[1] < g[2]]

    def _fullest(self, grouped: list[list[int]]) -> dict[int, int]:
        """The largest size with the combination of others that fills its sequence best, as group: how often."""
        left = self.capacity - grouped[0][0]
        reach, steps = 1, []  # bit t: a total of t can be reached
        for g, (size, at, end) in enumerate(grouped):
            if size <= left:
                for _ in range(min(end - at - (g == 0), left // size)):
                    wider = (reach | reach << size) & ((1 << left + 1) - 1)
                    if wider == reach:
                        break
                    steps.append((g, size, reach))
                    reach = wider
                if reach >> left & 1:
                    break
        chosen, total = defaultdict(int, {0: 1}), reach.bit_length() - 1
        for g, size, before in reversed(steps):
            if not before >> total & 1:
                chosen[g] += 1
                total -= size
        return dict(chosen)

    def _place(self, slots: list[int], times: int, large: list[tuple[int, int]], starts: list[int]) -> None:
        """The actual pieces take their groups' places; a new run begins where one of the lengths changes."""
        cuts = {0, times}
        for at in slots:
            i = bisect_right(starts, at)
            while starts[i] < at + times:
                cuts.add(starts[i] - at)
                i += 1
        edges = sorted(cuts)
        for low, high in zip(edges, edges[1:]):
            used = 0
            for at in slots:
                i = bisect_right(starts, at + low) - 1
                self._runs.append((large[i][0], at + low - starts[i], high - low, self.n_sequences + low, used))
                used += large[i][0]
            self._room[self.capacity - used].append((self.n_sequences + low, high - low))
        self.n_sequences += times

    def _best_fit(self, size: int, left: int) -> None:
        first = 0
        while left:
            room = min((r for r, runs in self._room.items() if r >= size and runs), default=0)
            if not room:
                room, new = self.capacity, math.ceil(left / (self.capacity // size))
                self._room[room].append((self.n_sequences, new))
                self.n_sequences += new
            sequence, n = self._room[room].pop()
            each = min(room // size, left)
            filled = min(n, left // each)
            for k in range(each):
                self._runs.append((size, first, filled, sequence, self.capacity - room + k * size))
                first += filled
            left -= each * filled
            self._room[room - each * size].append((sequence, filled))
            if n > filled:
                self._room[room].append((sequence + filled, n - filled))

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers within their length."""
        i = np.searchsorted(self._keys, (length << 44) + rank, side="right") - 1
        return self.sequence[i] + rank - self.first[i], self.offset[i]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id",
    text_col: str = "text", keep_ids: bool = False,
) -> DataFrame:
    """Put every document's tokens into as few sequences of ``capacity`` tokens as the plan finds.

    Returns the columns of :func:`tokenized_pieces` with ``sequence_id`` and
    ``offset``; the pieces of a sequence follow each other without gaps.
    Repeated rows are packed as often as they occur; an empty table returns
    no rows.  The tokenized pieces are checkpointed, so that their numbers
    within each length stay the same if a task runs again.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    pieces = tokenized_pieces(docs, definition, capacity, end_id, id_col, text_col, keep_ids).checkpoint()
    per_part = pieces.groupBy("_part", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = PackingPlan(counts, capacity)
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_part.select("_part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        found = plan.find(length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(a) for a in found], ["sequence_id", "offset"])

    placed = pieces.join(firsts, ["_part", "length"]).withColumn("_at", place("length", F.col("_first") + F.col("_ordinal")))
    ids = ["ids"] if keep_ids else []
    return placed.select(
        F.col("_id").alias(id_col), "piece", "start", "length", "ids_crc32", *ids, "_at.sequence_id", "_at.offset"
    )
