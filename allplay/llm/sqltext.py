"""Words and word shingles as Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_hashes(text: Column) -> Column:
    """Hashes of a text's lower-case words (separated by white space), in order."""
    words = F.array_remove(F.split(F.lower(text), r"\s+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, even where ``body`` uses it within functions over arrays."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingle_hashes(words: Column, width: int) -> Column:
    """Hashes of each ``width`` successive words of a ``word_hashes`` column; none if there are fewer words."""

    def hashes(w):
        count = F.greatest(F.size(w) - (width - 1), F.lit(0))
        return F.transform(F.arrays_zip(*[F.slice(w, F.lit(k + 1), count) for k in range(width)]), lambda s: F.xxhash64(s))

    return bound(words, hashes)
