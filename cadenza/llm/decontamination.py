"""Benchmark passages in training texts, found by binary search in suffix arrays.

Each batch of documents is a shard: the suffixes of its word sequence that
could begin a passage are sorted into a suffix array, and every suffix of
every benchmark item is looked up in it by binary search.  Neighbouring finds
join into the longest verbatim match, with its place in the document.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.storage import saved

BLOCK_CHARS = 4_000_000
# ASCII letters in lower case and digits stay, other ASCII characters separate words.
WORD_BYTES = bytes(
    ord(chr(b).lower()) if b >= 128 or chr(b) in string.ascii_letters + string.digits else 32 for b in range(128)
) + bytes(range(128, 256))

MATCHES = "n_words long, matches array<struct<at:long,length:long,item_id:string>>"


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


@dataclass(frozen=True)
class _Items:
    """A bounded block of benchmark items: the number of each word, and every suffix's first ``window`` words."""

    ids: list[str]
    vocabulary: dict[bytes, int]
    item: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    suffix: np.ndarray
    window: int


def _key(rows: np.ndarray) -> np.ndarray:
    """Word numbers as byte strings that sort like the word sequences."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def _index_items(rows: list[tuple[str, str | None]], window: int) -> _Items:
    vocabulary: dict[bytes, int] = {}
    item, offset, length, suffix = [], [], [], []
    for number, (_, text) in enumerate(rows):
        words = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in _words(text)]
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            item.append(number)
            offset.append(at)
            length.append(size)
            suffix.append(words[at : at + size] + [0] * (window - size))
    return _Items(
        [i for i, _ in rows], vocabulary, np.array(item, np.int64), np.array(offset, np.int64),
        np.array(length, np.int64), np.array(suffix, np.int64).reshape(-1, window), window,
    )


def _search(texts: list[str | None], items: _Items) -> tuple[np.ndarray, list[np.ndarray]]:
    """Words per text, and the matches as arrays: text, first word, length, item."""
    get = items.vocabulary.get
    numbers, sizes = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = _words(text)
        sizes[i] = len(words)
        numbers += [np.fromiter(map(get, words, repeat(0)), np.uint32, len(words)), np.zeros(1, np.uint32)]
    none = [np.zeros(0, np.int64)] * 4
    if not len(items.item) or not numbers:
        return sizes, none
    corpus = np.concatenate([*numbers, np.zeros(items.window, np.uint32)])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    # A suffix matters only if the shortest passage fits before the next word no item has.
    unknown = np.flatnonzero(corpus == 0)
    known = np.flatnonzero(corpus)
    known = known[unknown[np.searchsorted(unknown, known)] - known >= items.length.min()]
    keys = _key(corpus[known[:, None] + np.arange(items.window)])
    order = np.argsort(keys, kind="stable")
    suffix_array, keys = known[order], keys[order]
    last = np.where(np.arange(items.window) < items.length[:, None], items.suffix, 0xFFFFFFFF)
    low, high = np.searchsorted(keys, _key(items.suffix)), np.searchsorted(keys, _key(last), side="right")
    count = high - low
    if not count.sum():
        return sizes, none
    which = np.repeat(np.arange(len(count)), count)
    at = suffix_array[np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]]
    # Finds that continue each other, in the text and in the item, are one match.
    item, shift, length = items.item[which], at - items.offset[which], items.length[which]
    order = np.lexsort((at, shift, item))
    item, shift, length, at = item[order], shift[order], length[order], at[order]
    first = np.flatnonzero(np.concatenate([
        [True], (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (at[1:] != at[:-1] + 1)
    ]))
    end = np.append(first[1:], len(at)) - 1
    text = np.searchsorted(starts, at[first], side="right") - 1
    return sizes, [text, at[first] - starts[text], at[end] + length[end] - at[first], item[first]]


def _matches_column(text: Column, items: _Items) -> Column:
    @F.arrow_udf(MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        sizes, (text_of, at, length, item) = _search(texts.to_pylist(), items)
        order = np.lexsort((item, at, text_of))
        offsets = np.searchsorted(text_of[order], np.arange(len(sizes) + 1)).astype(np.int32)
        matches = pa.StructArray.from_arrays(
            [pa.array(at[order]), pa.array(length[order]), pa.array([items.ids[i] for i in item[order]], pa.string())],
            ["at", "length", "item_id"],
        )
        return pa.StructArray.from_arrays(
            [pa.array(sizes), pa.ListArray.from_arrays(pa.array(offsets), matches)], ["n_words", "matches"]
        )

    return search(text)


def with_benchmark_matches(
    docs: DataFrame, items: DataFrame, text_col: str = "text", found_col: str = "found", window: int = 10,
    item_id_col: str = "item_id", item_text_col: str = "text", block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """The documents with the longest verbatim matches of benchmark items in their texts.

    Adds the struct ``found_col`` (in place of a column of that name): ``n_words``,
    and ``matches`` with the first word, the length in words and the item (its
    id as text).  Words are runs of digits, letters and non-ASCII characters, in
    ASCII lower case.  A match has at least ``window`` words; an item of fewer
    words must occur whole.  Null and empty texts and items have no words; a
    null id counts as ''.  Repeated rows stay, with equal matches.

    The items are searched in blocks of about ``block_chars`` characters, one
    pass over the documents each.  Every pass is stored before the next begins,
    so a large benchmark costs more passes, but no more memory: the driver and
    the tasks hold one block at a time.
    """
    rows = items.select(
        F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("_id"), F.col(item_text_col).alias("_text")
    )
    chars = rows.agg(F.coalesce(F.sum(F.length("_text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(chars / block_chars))
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("_id", "_text"), F.lit(blocks)) == block).distinct()
        found = _matches_column(F.col(text_col), _index_items(sorted(map(tuple, part.collect()), key=str), window))
        if block:
            docs = saved(docs)
            earlier = F.col(found_col)
            found = F.struct(earlier["n_words"].alias("n_words"), F.concat(earlier["matches"], found["matches"]).alias("matches"))
        docs = docs.withColumn(found_col, found)
    return docs


def words_covered(matches: Column | str) -> Column:
    """Number of words inside at least one match."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))

    def add(seen: Column, match: Column) -> Column:
        end = F.greatest(seen["end"], match["at"] + match["length"])
        return F.struct(end.alias("end"), (seen["n"] + end - F.greatest(seen["end"], match["at"])).alias("n"))

    def add_beyond(seen: Column, match: Column) -> Column:
        return F.when(match["at"] + match["length"] > seen["end"], add(seen, match)).otherwise(seen)

    return F.aggregate(F.array_sort(matches), start, add_beyond)["n"]
