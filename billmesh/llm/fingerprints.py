"""I-Match fingerprints of texts.

A lexicon keeps terms whose inverse document frequency lies within a band: rare
enough to tell texts apart, common enough to survive edits. It is dealt at
random into subsets. A text's distinct terms within each subset are sorted and
hashed together, so an edit changes only the subsets that its terms fall into.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms are kept that this share of the documents holds, from and to.
BAND = (0.005, 0.05)
#: The bits of a term's hash that name its subset.
_SUBSET_BITS = 6


def _term_hashes(text: Column) -> Column:
    """Hashes of the text's words, lower-cased; words are runs of letters and digits."""
    words = F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(words, lambda word: F.xxhash64(word))


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> list[int]:
    """All hashed terms within the band, counted over all of ``docs``.

    They are no more than the mean number of a text's distinct terms divided by the
    band's lower end, however many texts there are, so every task can have them. A term needs two documents at least; an empty corpus has an empty lexicon.
    """
    hashes = docs.select(F.explode(F.array_distinct(_term_hashes(F.col("text")))).alias("term"))
    counts = hashes.where(F.col("term") != F.xxhash64(F.lit(""))).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    size = docs.agg(F.count(F.lit(1))).scalar()
    low, high = band
    kept = counts.where((F.col("df") >= F.greatest(F.lit(2), size * low)) & (F.col("df") <= F.greatest(F.lit(2), size * high)))
    return [row.term for row in kept.collect()]


def fingerprint(text: Column, terms: list[int]) -> Column:
    """The fingerprint of ``text`` as words of subset number and hash, joined by spaces.

    ``terms`` comes from ``lexicon``. Equal texts have equal fingerprints. A text
    without terms of the lexicon is hashed whole; null counts as empty.
    """
    subset = lambda term: F.shiftrightunsigned(term, 64 - _SUBSET_BITS)

    def words(kept: Column) -> Column:
        def hashed(number: Column) -> Column:
            own = F.filter(kept, lambda term: subset(term) == number)
            return F.concat(F.lpad(F.hex(number), 2, "0"), F.lpad(F.hex(F.xxhash64(own)), 16, "0"))

        return F.array_join(F.transform(F.array_distinct(F.transform(kept, subset)), hashed), " ")

    # Read from one string, which Spark does once for a plan: thousands of literals would slow the planning.
    chosen = F.from_json(F.lit(json.dumps(terms)), "array<bigint>")
    kept = F.array_sort(F.array_intersect(_term_hashes(text), chosen))
    whole = F.concat(F.lit("--"), F.md5(F.coalesce(text.cast("string"), F.lit(""))))
    found = F.get(F.transform(F.array(kept), words), F.lit(0))  # a lambda, so that the terms are found once
    return F.when(found != "", found).otherwise(whole)


def likeness(one: Column, other: Column) -> Column:
    """The share of subsets on which two fingerprints agree, from 0 to 1."""
    a, b = F.split(one, " "), F.split(other, " ")
    return 2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))
