"""Column expressions on the words of whole texts.

Words are runs of characters other than the ASCII white space 0x20 and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none if it is null."""
    return let(
        F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES)),
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"[\x20\x09-\x0D]+")),
    )


def word_count(text: Column) -> Column:
    """The number of words in a text, 0 if it is null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def windows(items: Column, width: int) -> Column:
    """Each run of ``width`` neighbouring items as a struct, in order; none if there are fewer items."""
    n = F.greatest(F.size(items) - (width - 1), F.lit(0))
    return F.arrays_zip(*(F.slice(items, k + 1, n).alias(f"w{k}") for k in range(width)))
