"""Document fingerprints that keep a fixed share of all shingle hashes.

A fingerprint holds every shingle hash below a threshold, the same for all
documents.  So its size follows the document's, the fingerprint of a union is
the union of fingerprints, and the share of common hashes estimates
containment even between a page and a book.  All of it is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseline.llm.common import whole_text

#: One of so many shingle hashes is kept.
SCALE = 8
WIDTH = 5
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _shingle_hashes(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (WIDTH - 1), F.lit(1)))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WIDTH)))


def _limit(scale: int) -> int:
    """The value below which one of ``scale`` hashes lies."""
    return -(1 << 63) + (1 << 64) // scale


def fingerprint_hashes(text: Column, scale: int = SCALE) -> Column:
    """The sorted hashes of a text's fingerprint.

    Shingles are runs of five words in lower case; a shorter text has one.  The
    smallest hash stays even above the threshold, so that no text with words is
    without a fingerprint.  Null and empty texts have an empty one.
    """
    limit = _limit(scale)
    words = F.array_remove(F.split(F.lower(text), WHITE_SPACE), "")

    def kept(hashes: Column) -> Column:
        low = F.array_sort(F.array_distinct(F.filter(hashes, lambda h: h < limit)))
        return F.when(F.size(low) > 0, low).otherwise(F.array(F.array_min(hashes)))

    return _with(words, lambda w: F.when(F.size(w) > 0, _with(_shingle_hashes(w), lambda h: _with(h, kept))).otherwise(F.array().cast("array<bigint>")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts from their fingerprints' hashes; 1 for two empty ones."""
    both = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - both
    return F.when(union == 0, F.lit(1.0)).otherwise(both / union)


def containment(a: Column, b: Column, scale: int = SCALE) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first one.

    A hash that only stands in for a short text says nothing about others, so a
    text without hashes below the threshold has null.  ``scale`` is that of the fingerprints.
    """

    def share(low: Column) -> Column:
        return F.when(F.size(low) > 0, F.size(F.array_intersect(low, b)) / F.size(low))

    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(_with(F.filter(a, lambda h: h < _limit(scale)), share))


def as_text(hashes: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, separated by blanks."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), " ")


def add_fingerprints(docs: DataFrame, texts: dict[str, str], scale: int = SCALE) -> DataFrame:
    """``docs`` with the fingerprint hashes of each text column ``texts[name]`` in a column ``name``.

    Existing columns of those names are replaced.
    """
    return docs.withColumns({name: fingerprint_hashes(whole_text(column), scale) for name, column in texts.items()})
