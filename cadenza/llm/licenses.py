"""Licence notices: exact phrases, and passages that hold most of a template's words.

The template scan is a set-similarity join on containment.  Texts are cut into
blocks that overlap by the longest template.  Template words are ordered by how
many blocks of the whole corpus hold them, rarest first.  A block that holds
the required share of a template must hold one of the template's first few
words (prefix filter), must hold enough template words (length filter), and
must have enough of them left after the first one they share (positional
filter).  Only blocks that pass all three are compared in full: some passage as
long as the template must hold the share, so words scattered over a long text
are no notice, while a notice may be wrapped over several lines.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.storage import saved
from cadenza.llm.text import let, spaced_words

# (words that stand together, label)
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
# (notice, label, words without which it is another licence's)
TEMPLATES = (
    ("released under the mit license", "mit", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit", ""),
    ("licensed under the apache license version 2 0", "apache-2", "apache 2"),
    ("licensed under cc by nc 4 0", "cc-by-nc", "nc"),
    ("creative commons attribution noncommercial 4 0 international license", "cc-by-nc", "noncommercial"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3", "gnu 3"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd", ""),
    ("this source code form is subject to the terms of the mozilla public license", "mpl-2", "mozilla"),
)


def phrase_places(spaced: Column | str, phrase: str) -> Column:
    """Every place where the phrase's words stand together, as word numbers from 0.

    ``spaced`` holds the words between single spaces.  Texts without the
    phrase are told apart by one text search; only the others are split.
    """
    wanted = phrase.split()
    spaced = F.col(spaced) if isinstance(spaced, str) else spaced

    def places(words: Column) -> Column:
        def here(i: Column) -> Column:
            match = F.get(words, i) == wanted[0]
            for k, w in enumerate(wanted[1:], 1):
                match = match & (F.get(words, i + k) == w)
            return match

        return F.filter(F.sequence(F.lit(0), F.size(words) - len(wanted)), here)

    none = F.array().cast("array<int>")
    return F.when(
        F.contains(spaced, F.lit(f" {phrase} ")), let(F.split(F.trim(spaced), " "), places)
    ).otherwise(none)


def _labelled_place(label: str):
    return lambda i: F.struct(i.cast("long").alias("at"), F.lit(label).alias("label"))


def _template_sets(templates: Sequence[tuple[str, str, str]], threshold: float) -> list[tuple[set[str], int, int, str, list[str]]]:
    """Distinct words, length, words needed, label and telling words of every template."""
    sets = [(set(t.split()), len(t.split()), label, telling.split()) for t, label, telling in templates]
    return [(words, n, math.ceil(threshold * len(words) - 1e-9), label, telling) for words, n, label, telling in sets]


def _strings(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _blocks(words: Column, templates: Sequence[tuple]) -> Column:
    """Blocks of a text that hold as many template words as the smallest template needs.

    Every passage as long as a template begins in the first ``starts`` words of one block and ends in the same block.
    """
    longest = max(n for _, n, *_ in templates)
    starts = 4 * longest
    known = _strings(sorted(set().union(*[t[0] for t in templates])))

    def block(first: Column) -> Column:
        own = F.slice(words, first + 1, starts + longest - 1)
        return F.struct(
            first.alias("first"), F.lit(starts).alias("starts"), own.alias("words"), F.array_intersect(known, own).alias("held")
        )

    every = F.transform(F.sequence(F.lit(0), F.size(words) - 1, F.lit(starts)), block)
    return F.filter(every, lambda b: F.size(b["held"]) >= min(need for _, _, need, *_ in templates))


def _similar_passages(blocks: DataFrame, keys: Sequence[str], templates: Sequence[tuple]) -> DataFrame:
    """The key columns with ``at``, ``label`` and ``containment`` of every passage close to a template."""
    # How many blocks hold each template word: at most one row per word of the templates.
    seen = dict(blocks.select(F.explode("held").alias("token")).groupBy("token").count().collect())
    order = sorted(set().union(*[t[0] for t in templates]), key=lambda w: (seen.get(w, 0), w))
    prefixes = []
    for words, length, need, label, telling in templates:
        ranked = [w for w in order if w in words]
        prefixes += [
            F.struct(
                F.lit(w).alias("token"), F.lit(i).alias("_i"), F.lit(need).alias("_need"), F.lit(length).alias("_length"),
                F.lit(label).alias("label"), _strings(telling).alias("_telling"), _strings(ranked).alias("_template"),
            )
            for i, w in enumerate(ranked[: len(ranked) - need + 1])
        ]
    index = blocks.sparkSession.range(1).select(F.inline(F.array(*prefixes)))

    def passage(i: Column) -> Column:
        own = F.slice("words", i, F.col("_length"))
        held = F.size(F.array_intersect("_template", own))
        close = (held >= F.col("_need")) & (F.size(F.array_except("_telling", own)) == 0)
        return F.when(F.array_contains("_template", F.get("words", i - 1)) & close, F.struct(
            (F.col("first") + i - 1).cast("long").alias("at"), "label", (held / F.size("_template")).alias("containment"),
        ))

    begins = F.sequence(F.lit(1), F.least("starts", F.size("words")))
    shared = F.array_intersect("_held", "_template")
    return (
        blocks.withColumn("_held", F.array_intersect(_strings(order), "held"))
        .select(*keys, "first", "starts", "words", "_held", F.posexplode("_held").alias("_j", "token"))
        .join(F.broadcast(index), "token")  # the templates' own words
        .where(F.least(F.size("_template") - F.col("_i"), F.size("_held") - F.col("_j")) >= F.col("_need"))
        .where((F.size(shared) >= F.col("_need")) & (F.get(shared, F.lit(0)) == F.col("token")))
        .select(*keys, F.inline(F.filter(F.transform(begins, passage), F.isnotnull)))
        .groupBy(*keys, "at", "label")
        .agg(F.max("containment").alias("containment"))
    )


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    phrases: Sequence[tuple[str, str]] = PHRASES, templates: Sequence[tuple[str, str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Licence findings of every document, one row per input row.

    Returns the id, ``n_words``, ``places`` (``array<struct<at, label>>`` of the
    exact phrases, by position), ``passages`` (``array<struct<at, label,
    containment>>``) and ``score``: 1 with an exact phrase, else the best
    containment, else 0.  A passage begins with a word of the template, is as
    long as the template (or ends with the text), and holds at least
    ``threshold`` of its distinct words, among them those that tell its licence
    from others; ``at`` counts words from 0.  A null text counts as an empty
    one; rows with equal id and text get equal findings.
    """
    sets = _template_sets(templates, threshold)
    places = [
        F.transform(phrase_places("_spaced", phrase), _labelled_place(label)) for phrase, label in phrases
    ]
    rows = saved(
        docs.select(F.col(id_col), F.xxhash64(text_col).alias("_key"), spaced_words(text_col).alias("_spaced")).select(
            id_col, "_key",
            (F.length("_spaced") - F.length(F.replace("_spaced", F.lit(" "))) - 1).cast("long").alias("n_words"),
            F.array_sort(F.concat(*places)).alias("places"),
            let(F.split(F.trim("_spaced"), " "), lambda words: _blocks(words, sets)).alias("_blocks"),
        )
    )
    blocks = rows.select(F.col(id_col).alias("_id"), F.col("_key").alias("_text"), F.inline("_blocks"))
    passages = (
        _similar_passages(blocks, ["_id", "_text"], sets)
        .groupBy("_id", "_text")
        .agg(F.array_sort(F.collect_list(F.struct("at", "label", "containment"))).alias("passages"))
    )
    joined = rows.join(passages, rows[id_col].eqNullSafe(passages["_id"]) & (rows["_key"] == passages["_text"]), "left")
    found = F.coalesce("passages", F.array().cast("array<struct<at:bigint,label:string,containment:double>>"))
    best = F.coalesce(F.array_max(F.transform(found, lambda p: p["containment"])), F.lit(0.0))
    return joined.select(
        id_col, "n_words", "places", found.alias("passages"),
        F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"),
    )
