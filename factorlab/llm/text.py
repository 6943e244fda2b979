"""Column expressions on text that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text: maximal runs without ASCII white space. Null or blank text has none."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, BLANK_RUN)).otherwise(F.array().cast("array<string>"))


def without(text: Column, characters: str) -> Column:
    """The text with every one of the characters taken out."""
    return reduce(lambda rest, c: F.replace(rest, F.lit(c), F.lit("")), characters, text)


def count_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def text_bytes(text: Column) -> Column:
    """Length in UTF-8 bytes, 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
