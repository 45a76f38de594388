"""Toxicity from a weighted lexicon, matched in one pass over folded text.

Texts are folded first: letters that look alike become one Latin letter and
digits that stand for letters are replaced, so spelling tricks do not hide a
term.  An Aho-Corasick automaton then finds every lexicon term at the start
of a word; the summed weights per hundred words, less what exception phrases
excuse, become a calibrated score.
"""

from __future__ import annotations

import math
import unicodedata
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.learning import class_weights, collected, fit_logistic, labelled_sample

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕкмтвнαεορυικντχ", "aeopcyxijskmtbhaeopuikvtx"))
# Digits and signs used in place of letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# Harmless phrases that hold a word which is often an insult.
EXCEPTIONS = ("clown fish", "clownfish", "trash can", "trash bin", "pathetic fallacy", "pond scum")


class _Folded(dict):
    """Lower-cased characters to their folded form, worked out as they occur.

    Letters lose their accents and width, marks and invisible characters vanish, and
    whatever else is no letter becomes a space.
    """

    def __missing__(self, code: int) -> str:
        if unicodedata.category(chr(code)) in ("Mn", "Me", "Cf"):
            to = ""
        else:
            base = unicodedata.normalize("NFKD", chr(code))[0].lower()
            to = LOOK_ALIKES.get(base, SUBSTITUTES.get(base, base if base.isalpha() else " "))
        self[code] = to
        return to


FOLD = _Folded()


def fold(text: str | None) -> str:
    """The folded text with a space before its first word; empty for null."""
    return " " + (text or "").lower().translate(FOLD)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...]
    calibration: tuple[float, ...]


def _stems(text: str) -> set[str]:
    """The words of a folded text and their beginnings of five letters, which cover inflected forms."""
    words = set(fold(text).split())
    return words | {w[:5] for w in words if len(w) > 5}


def _term_counts(rows: DataFrame) -> list[tuple[str, tuple[int, int], tuple[int, int]]]:
    """Terms of the toxic texts, with how many toxic and clean texts of either half hold them."""

    @F.arrow_udf("array<string>")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(_stems(t)) for t in texts.to_pylist()], pa.list_(pa.string()))

    held = rows.select("label", "half", F.explode(terms("text")).alias("term"))
    counts = [F.count_if((F.col("label") == y) & (F.col("half") == h)) for y in (1, 0) for h in (0, 1)]
    found = held.groupBy("term").agg(*[c.alias(f"n{i}") for i, c in enumerate(counts)]).where("n0 + n1 >= 3").collect()
    return [(r["term"], (r["n0"], r["n1"]), (r["n2"], r["n3"])) for r in found]


def _learn_lexicon(counts: list[tuple[str, int, int]], toxic: int, clean: int, max_terms: int, least_odds: float = 3.0) -> list[tuple[str, float]]:
    """Terms far more frequent in toxic texts, weighted by their log odds; each covers its longer forms.

    ``counts`` has how many toxic and clean texts hold a term, ``toxic`` and
    ``clean`` how many there are.
    """
    scored = []
    for term, bad, good in counts:
        odds = math.log((bad + 0.5) / (toxic + 1)) - math.log((good + 0.5) / (clean + 1))
        if bad >= max(3, toxic // 200) and odds >= least_odds and len(term) > 2:
            scored.append((term, odds))
    lexicon: dict[str, float] = {}
    for term, odds in sorted(scored, key=lambda s: (len(s[0]), s[0])):
        if not any(term[:k] in lexicon for k in range(3, len(term))):
            lexicon[term] = odds
    return sorted(lexicon.items(), key=lambda s: (-s[1], s[0]))[:max_terms]


def _automaton(lexicon, exceptions) -> ahocorasick.Automaton:
    """Terms count with their weight; an exception phrase takes back what the terms inside it add."""
    weights = {" " + term: w for term, w in lexicon}
    for phrase in exceptions:
        folded = fold(phrase)
        excused = sum(w for term, w in weights.items() if term in folded)
        if excused:
            weights[folded] = weights.get(folded, 0.0) - excused
    automaton = ahocorasick.Automaton()
    for term, w in weights.items():
        automaton.add_word(term, w)
    if weights:
        automaton.make_automaton()
    return automaton


def _features(texts: list[str | None], automaton: ahocorasick.Automaton) -> np.ndarray:
    out = np.zeros((len(texts), 1))
    for i, text in enumerate(texts):
        folded = fold(text)
        total = sum(w for _, w in automaton.iter(folded)) if len(automaton) else 0.0
        if total > 0:
            out[i] = math.log1p(100 * total / (1 + len(folded.split())))
    return out


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, per_class: int = 3000, max_terms: int = 2000,
    exceptions: tuple[str, ...] = EXCEPTIONS,
) -> ToxicityModel:
    """Learn the lexicon and its calibration from at most ``per_class`` labelled documents of each class.

    The calibration sees each half of the sample through the lexicon of the
    other half; the model keeps the lexicon of the whole sample.
    """
    rows, sizes = labelled_sample(docs, labels, "toxic", per_class)
    texts = {(r["label"], r["half"]): r["count"] for r in rows.groupBy("label", "half").count().collect()}
    counts = _term_counts(rows)

    def lexicon(*halves: int) -> list[tuple[str, float]]:
        held = [(term, sum(bad[h] for h in halves), sum(good[h] for h in halves)) for term, bad, good in counts]
        toxic, clean = (sum(texts.get((y, h), 0) for h in halves) for y in (1, 0))
        return _learn_lexicon(held, toxic, clean, max_terms)

    found = [
        collected(rows.where(F.col("half") == half).withColumn("x", _feature_column("text", lexicon(1 - half), exceptions)))
        for half in (0, 1)
    ]
    x, y = np.concatenate([x.reshape(-1, 1) for x, _ in found]), np.concatenate([y for _, y in found])
    calibration = fit_logistic(x, y, class_weights(y, sizes))
    return ToxicityModel(tuple(lexicon(0, 1)), exceptions, tuple(calibration))


def _feature_column(text: Column | str, lexicon: list[tuple[str, float]], exceptions: tuple[str, ...]) -> Column:
    ready: list[ahocorasick.Automaton] = []

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(_automaton(lexicon, exceptions))
        return pa.array(list(_features(texts.to_pylist(), ready[0])), pa.list_(pa.float64()))

    return features(text)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text is toxic; a null text scores like an empty one."""
    ready: list[ahocorasick.Automaton] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(_automaton(model.lexicon, model.exceptions))
        w = np.array(model.calibration)
        z = _features(texts.to_pylist(), ready[0]) @ w[:-1] + w[-1]
        return pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return score(text)
