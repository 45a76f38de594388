"""Column expressions that several text operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Between words: every ASCII character that is neither a digit nor a letter.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text: Column | str) -> Column:
    """The words in lower case, each between single spaces; one space if there are none."""
    spaced = F.regexp_replace(ascii_lower(text), BETWEEN_WORDS, " ")
    return F.regexp_replace(F.concat(F.lit(" "), F.coalesce(spaced, F.lit("")), F.lit(" ")), "  +", " ")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value worked out once, not once per element of an inner lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)
