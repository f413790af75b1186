"""Blank tests, name folding and tokenization as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word tokens: letter runs joined by apostrophes, dots or colons, digit runs
# joined by . , ; or apostrophes, with underscores kept inside and around.
# Possessive quantifiers keep the matcher's stack flat however long a word is.
TOKEN = r"_*+(?:(?:[\p{L}\p{M}]++(?:['’.:][\p{L}\p{M}]++)*+|\p{Nd}++(?:[.,;'’]\p{Nd}++)*+)_*+)++"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col: Column | str) -> Column:
    """True for NULL, '' or a value made only of spaces (U+0020); never NULL."""
    c = _c(col)
    return c.isNull() | (F.trim(c) == "")


def is_filled(col: Column | str) -> Column:
    return ~is_blank(col)


def fold_name(col: Column | str) -> Column:
    """Lower case, outer white space removed, inner white-space runs made one space."""
    lowered = F.lower(_c(col))
    return F.regexp_replace(F.regexp_replace(lowered, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def tokens(value: Column | str) -> Column:
    """Array of lower-cased word tokens in order."""
    return F.regexp_extract_all(F.lower(_c(value)), F.lit(TOKEN), 0)


def typing_distance(word: Column, term: Column) -> Column:
    """Least number of edits and swaps of neighbours that turn ``word`` into ``term``, exact up to 2.

    One of at most two changes touches the first difference and the other one the last, so
    swaps are tried only there and the cost does not depend on how many swaps a word allows.
    """

    def first_difference(a: Column, b: Column) -> Column:
        differs = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: ~x.eqNullSafe(y))
        return F.array_position(differs, F.lit(True)).cast("int")

    def swapped(text: Column, at: Column) -> Column:
        pair = F.concat(F.substring(text, at + 1, F.lit(1)), F.substring(text, at, F.lit(1)))
        whole = F.concat(F.substring(text, F.lit(1), at - 1), pair, F.substring(text, at + 2, F.length(text)))
        return F.when((at >= 1) & (at < F.length(text)), whole).otherwise(text)

    start = first_difference(word, term)
    end = F.length(word) - first_difference(F.reverse(word), F.reverse(term))
    front = swapped(word, start)
    exact = F.least(
        F.levenshtein(word, term),
        F.levenshtein(front, term) + 1,
        F.levenshtein(swapped(word, end), term) + 1,
        F.levenshtein(swapped(front, end), term) + 2,
    )
    # A swap is at most two edits, so words more than four edits apart are too far anyway.
    return F.when(F.levenshtein(word, term, 4) >= 0, exact).otherwise(5)
