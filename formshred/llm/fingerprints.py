"""Document fingerprints that keep a fixed share of all shingle hashes.

Every text keeps the hashes of its five-word shingles that lie below one
fixed line, so a long text keeps many and a short one few. Two sketches can
then be compared whatever the texts' lengths, and the sketch of several
documents together is the union of their sketches. By default all hashes are
kept: a text of a few shingles can only be found in a long one that keeps
every hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formshred.llm.rows import SPACE, SPACES, let

WIDTH = 5
SHARE = 1.0


def sketch(text: Column, share: float = SHARE) -> Column:
    """The sorted, distinct shingle hashes of a text that lie in the lowest ``share`` of all hashes.

    Words are split at ASCII white space. A text of fewer than five words is
    one shingle. Null and empty texts give an empty array. With a share below
    1, so may texts of few shingles, which then can't be compared.
    """
    line = F.lit(-(2**63) + int(2**64 * share) - 1)
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES)), SPACE)
    hashes = F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))
    shingles = let(
        hashes,
        lambda h: F.transform(
            F.slice(h, F.lit(1), F.greatest(F.size(h) - (WIDTH - 1), F.lit(1))),
            lambda first, i: F.xxhash64(first, *[F.get(h, i + k) for k in range(1, WIDTH)]),
        ),
    )
    kept = F.filter(shingles, lambda x: x <= line) if share < 1 else shingles
    return F.sort_array(F.array_distinct(kept))


def merge(a: Column, b: Column, share: float = SHARE) -> Column:
    """The sketch of two documents, or sets of documents, together."""
    line = F.lit(-(2**63) + int(2**64 * share) - 1)
    return F.sort_array(F.filter(F.array_union(a, b), lambda x: x <= line))


def containment(a: Column, b: Column) -> Column:
    """Share of the smaller sketch that the other one holds, from 0 to 1.

    Two empty sketches are alike (1); an empty one is unlike any other (0).
    """
    smaller = F.least(F.size(a), F.size(b))
    return (
        F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
        .when(smaller == 0, 0.0)
        .otherwise(F.size(F.array_intersect(a, b)) / smaller)
    )


def as_text(hashes: Column) -> Column:
    """A sketch as text: 16 hex digits for each hash."""
    return F.lower(F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
