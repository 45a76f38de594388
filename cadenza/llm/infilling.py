"""Fill-in-the-middle training texts: the middle of a document moves behind its prefix and suffix.

A text is cut into units (a word with the white space before it) and emitted
in chunks of units, keyed by document and place in the new order.  One shuffle
brings each document's pieces together, sorted, and tasks read them as a
stream, so no task ever holds a whole document.  Sorting the same partitions
once more, by the places that the markers give away, restores the original.

Forms: ``psm`` is ``<P>prefix<S>suffix<M>middle``, ``spm`` is
``<S>suffix<P>prefix<M>middle``, and ``plain`` leaves the text as it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
MARKERS = ("<P>", "<M>", "<S>")  # in the order of the original text
CHUNK_UNITS = 1024
BATCH_CHARS = 1 << 22
MOVED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80

FACTS = "n long, form string, prefix_chars long, middle_chars long"


def _draws(key: Column, seed: int) -> Column:
    """Four numbers below 2**32 from a document's key, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def _arranged(text: str, draws: list[int]) -> tuple[tuple, list[str]]:
    """What is known of a document, and its pieces in their new order."""
    ends = [0, *(m.end() for m in UNIT.finditer(text))]
    n = len(ends) - 1
    one, two, moved, order = draws

    def chunks(first: int, last: int) -> list[str]:
        cuts = [*range(first, last, CHUNK_UNITS), last]
        return [text[ends[a] : ends[b]] for a, b in zip(cuts, cuts[1:])]

    if not text or any(m in text for m in MARKERS) or moved % 100 >= MOVED_PERCENT:
        return (n, "plain", None, None), chunks(0, n) or [""]
    first, last = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = (
        [marker, *chunks(*span)] for marker, span in zip(MARKERS, ((0, first), (first, last), (last, n)))
    )
    spm = order % 100 < SUFFIX_FIRST_PERCENT
    pieces = suffix + prefix + middle if spm else prefix + suffix + middle
    return (n, "spm" if spm else "psm", ends[first], ends[last] - ends[first]), pieces


def _batches(rows: Iterator[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """Rows in batches that end after so many characters in column ``text``, or so many rows."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[text] or "") + 64
        if chars >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 256).columns))


def infilling_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42) -> DataFrame:
    """Every document's new text in pieces, each document's in order and within one partition.

    Returns ``row`` (a number for each row of ``docs``, so that ids may repeat
    or be null), the id, ``place`` from 0, ``text``, and on place 0 what is
    known of the document: ``n`` units, ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain).  Each marker is a piece of its own.  Null and
    empty texts have one empty piece.  ``docs`` must give the same rows in the
    same order when a part of it is read again, as files do.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(text_col, F.lit("")).alias("text"), _draws(F.col(id_col), seed).alias("draws"),
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
            for row, key, text, draws in _rows([batch]):
                facts, parts = _arranged(text, draws)
                yield row, key, 0, parts[0], *facts
                for place, part in enumerate(parts[1:], 1):
                    yield row, None, place, part, None, None, None, None

        for batch in batches:
            schema = schema or pa.schema([
                ("row", pa.int64()), ("id", batch.schema.field("id").type), ("place", pa.int32()), ("text", pa.string()),
                ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
            ])
            yield from _batches(pieces(batch), schema, 3)

    pieces = rows.mapInArrow(cut, f"row long, id {kind}, place int, text string, {FACTS}")
    return pieces.repartition("row").sortWithinPartitions("row", "place").withColumnRenamed("id", id_col)


def _documents(rows: Iterator[tuple]) -> Iterator[tuple[tuple, Iterator[str]]]:
    """Each document's first row, and its pieces' texts as they come; a document must be read before the next."""
    ahead = next(rows, None)
    while ahead is not None:
        first = ahead

        def texts() -> Iterator[str]:
            nonlocal ahead
            while ahead is not None and ahead[0] == first[0]:
                text, ahead = ahead[3], next(rows, None)
                yield text

        yield first, texts()


def infilled_texts(pieces: DataFrame) -> DataFrame:
    """Whole new texts from :func:`infilling_pieces`: the id, ``text`` and what is known of each document."""
    key = pieces.columns[1]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def whole(rows: Iterator[tuple]) -> Iterator[tuple]:
            for first, texts in _documents(rows):
                yield first[1], "".join(texts), *first[4:]

        first = next(batches, None)
        if first is not None:
            fields = first.schema
            schema = pa.schema([fields.field(i) for i in (1, 3, 4, 5, 6, 7)])
            yield from _batches(whole(_rows(_chained(first, batches))), schema, 1)

    kind = pieces.schema[key].dataType.simpleString()
    return pieces.mapInArrow(join, f"`{key}` {kind}, text string, {FACTS}")


def _chained(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def infilling_digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of every new text and of the original restored from it, without holding either.

    The first pass reads the pieces of :func:`infilling_pieces` in output order
    and learns from the markers which part each piece belongs to; the second
    sorts them back, in the same partitions, and reads the restored text.
    Returns the id, what is known of each document, ``output_sha256`` and
    ``restored_sha256``.
    """
    key = pieces.columns[1]
    kind = pieces.schema[key].dataType.simpleString()
    known = f"`{key}` {kind}, {FACTS}, output_sha256 string"

    def read_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def labelled(rows: Iterator[tuple]) -> Iterator[tuple]:
            for first, texts in _documents(rows):
                digest, part = hashlib.sha256(), 0
                for place, text in enumerate(texts):
                    digest.update(text.encode("utf-8", "surrogatepass"))
                    if first[5] != "plain" and text in MARKERS:
                        part = MARKERS.index(text)
                    elif text:
                        yield first[0], part, place, text, None, None, None, None, None, None
                yield first[0], len(MARKERS), 0, None, first[1], *first[4:], digest.hexdigest()

        first = next(batches, None)
        if first is not None:
            f = first.schema.field
            schema = pa.schema([f(0), ("part", pa.int32()), f(2), f(3), f(1), f(4), f(5), f(6), f(7), ("output_sha256", pa.string())])
            yield from _batches(labelled(_rows(_chained(first, batches))), schema, 3)

    def read_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(rows: Iterator[tuple]) -> Iterator[tuple]:
            digest = hashlib.sha256()
            for row in rows:
                if row[1] < len(MARKERS):
                    digest.update(row[3].encode("utf-8", "surrogatepass"))
                else:
                    yield *row[4:], digest.hexdigest()
                    digest = hashlib.sha256()

        first = next(batches, None)
        if first is not None:
            schema = pa.schema([*(first.schema.field(i) for i in range(4, 10)), ("restored_sha256", pa.string())])
            yield from _batches(finished(_rows(_chained(first, batches))), schema, 2)

    labelled = pieces.mapInArrow(read_output, f"row long, part int, place int, text string, {known}")
    return labelled.sortWithinPartitions("row", "part", "place").mapInArrow(read_restored, f"{known}, restored_sha256 string")
