"""Passages of several lines that the corpus repeats, removed after their first occurrence.

Every text is cut into chunks of lines where a hash over two neighbouring
lines' hashes says so.  Such cuts depend on the lines around them alone, so a
passage is cut alike wherever it stands, and its inner chunks are found again
as wholes.  What a passage has beyond its outermost cuts, and passages without
a cut, are found by pairs of neighbouring lines; pairs inside a chunk that is
already known to repeat need no search.  Hashes only propose: a chunk or a pair
goes if its bytes equal those of the first occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.storage import saved
from cadenza.llm.text import let

# Before every line with text: blank lines belong to the line above them.
LINE_START = r"\n(?=[^\S\n]*\S)"
# One in so many places between two lines is marked for a cut.
CUT_EVERY = 4


def _without_blank_lines(line: Column) -> Column:
    return F.substring_index(line, "\n", 1)


def _hash(*values: Column) -> Column:
    return F.xxhash64(*values)


def _chunks(text: Column) -> Column:
    """Chunks of two or more lines: first line (from 0), number of lines, and the hash of every line with the next one.

    The last hash spans the cut to the next chunk; a text's last chunk has none.
    """

    def hashes(lines: Column) -> Column:
        return F.zip_with(
            F.slice(lines, 1, F.size(lines) - 1), F.slice(lines, 2, F.size(lines)),
            lambda line, after: _hash(_hash(line), _hash(_without_blank_lines(after))),
        )

    def starts(pairs: Column) -> Column:
        def marked(i: Column) -> Column:
            return F.pmod(F.get(pairs, i), F.lit(CUT_EVERY)) == 0

        # Of neighbouring marks only the first cuts, so no chunk has a single line.
        inner = F.filter(
            F.sequence(F.lit(0), F.size(pairs)),
            lambda i: (i >= 2) & (i < F.size(pairs)) & marked(i - 1) & ~marked(i - 2),
        )
        return F.concat(F.array(F.lit(0)), inner)

    def cut(pairs: Column) -> Column:
        def chunks(begin: Column) -> Column:
            end = F.concat(F.slice(begin, 2, F.size(begin)), F.array(F.size(pairs) + 1))
            return F.zip_with(begin, end, lambda b, e: F.struct(
                b.alias("at"), (e - b).alias("size"), F.slice(pairs, b + 1, e - b).alias("pairs"),
            ))

        return let(starts(pairs), chunks)

    several = F.contains(text, F.lit("\n"))
    return F.when(several, let(let(F.split(text, LINE_START), hashes), cut))


def _first_of_several(pieces: DataFrame) -> DataFrame:
    """The first place of every hash that occurs more than once."""
    return (
        pieces.groupBy("key", "size")
        .agg(F.count("*").alias("copies"), F.min(F.struct("_id", "_version", "at")).alias("first"))
        .where("copies > 1")
        .drop("copies")
    )


def _is_later() -> Column:
    """Whether a piece is a copy of its first occurrence and shares no line with it."""
    same_row = F.struct("_id", "_version") == F.struct("first._id", "first._version")
    return ~same_row | (F.col("at") >= F.col("first.at") + F.col("size"))


def _repeated_pieces(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Chunks and pairs of lines whose hash occurs more than once: place, hash, and whether it is the first one."""
    chunks = saved(
        docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_version"), F.inline(_chunks(F.col(text_col))))
        .where("size > 1")
        .withColumn("key", _hash(F.slice("pairs", 1, F.col("size") - 1)))
    )
    chunks = saved(chunks.join(_first_of_several(chunks), ["key", "size"], "left"))
    known = F.col("first").isNotNull() & _is_later()
    pairs = F.transform("pairs", lambda key, i: F.struct((F.col("at") + i).alias("at"), F.lit(2).alias("size"), key.alias("key")))
    to_search = F.when(known, F.slice(pairs, F.col("size"), 1)).otherwise(pairs)
    pairs = chunks.select("_id", "_version", F.inline(to_search))
    pairs = pairs.join(_first_of_several(pairs), ["key", "size"])
    columns = ["_id", "_version", "at", "size", "key", "first"]
    both = chunks.where("first is not null").select(*columns).unionByName(pairs.select(*columns))
    is_first = F.struct("_id", "_version", "at") == F.col("first")
    return both.where(is_first | _is_later()).select("_id", "_version", "at", "size", "key", is_first.alias("is_first"))


def _with_pieces(docs: DataFrame, pieces: DataFrame, id_col: str, text_col: str, how: str) -> DataFrame:
    same = docs[id_col].eqNullSafe(pieces["_id"]) & (F.xxhash64(docs[text_col]) == pieces["_version"])
    return docs.join(pieces, same, how)


def _later_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per text, the chunks and pairs of lines whose bytes equal those of an earlier place."""
    by_text = _repeated_pieces(docs, id_col, text_col).groupBy("_id", "_version").agg(
        F.collect_set(F.struct("at", "size", "key", "is_first")).alias("_pieces")
    )

    def with_bytes(lines: Column) -> Column:
        def piece(p: Column) -> Column:
            last = _without_blank_lines(F.get(lines, p["at"] + p["size"] - 1))
            whole = F.concat(F.slice(lines, p["at"] + 1, p["size"] - 1), F.array(last))
            return F.struct(*[p[c].alias(c) for c in ("at", "size", "key", "is_first")], F.array_join(whole, "\n").alias("piece"))

        return F.transform("_pieces", piece)

    own = docs.select(id_col, text_col)
    pieces = saved(
        _with_pieces(own, by_text, id_col, text_col, "inner")
        .select("_id", "_version", F.inline(let(F.split(own[text_col], LINE_START), with_bytes)))
    )
    first = pieces.where("is_first").groupBy("key", "size").agg(F.min("piece").alias("first_piece"))
    return (
        pieces.where("not is_first")
        .join(first, ["key", "size"])
        .where("piece = first_piece")
        .groupBy("_id", "_version")
        .agg(F.collect_set(F.struct("at", "size")).alias("_later"))
    )


def _n_lines(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1


def drop_repeated_chunks(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", removed_col: str | None = None,
) -> DataFrame:
    """Remove every passage of two or more lines that occurs earlier in the corpus.

    Returns the input's columns with the shortened text and, if named,
    ``removed_col`` with the number of lines taken out.  Earlier means a
    smaller id, or the same id and an earlier line; so one copy of every line
    always stays.  A passage may be put together from several earlier ones.
    Blank lines do not count as lines of a passage; they go with the line above
    them.  Null and empty texts stay as they are.  Rows that repeat an id and
    its text are one occurrence and stay alike.
    """
    joined = _with_pieces(docs, _later_copies(docs, id_col, text_col), id_col, text_col, "left")

    def shorten(lines: Column) -> Column:
        removed = F.flatten(F.transform("_later", lambda p: F.sequence(p["at"], p["at"] + p["size"] - 1)))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.transform(kept, lambda i: F.get(lines, i))

    kept = F.when(F.col("_later").isNotNull(), let(F.split(docs[text_col], LINE_START), shorten))
    out = joined.withColumn("_kept", kept).withColumn("_short", F.array_join("_kept", "\n"))
    columns = [
        F.coalesce("_short", docs[c]).alias(c) if c == text_col else docs[c]
        for c in docs.columns if c != removed_col
    ]
    if removed_col:
        left = F.when(F.size("_kept") > 0, _n_lines(F.col("_short"))).otherwise(0)
        columns.append(F.coalesce(F.when(F.col("_kept").isNotNull(), _n_lines(docs[text_col]) - left), F.lit(0)).alias(removed_col))
    return out.select(*columns)
