"""FracMinHash sketches of texts, using only built-in column functions.

A sketch holds every shingle hash in the lowest ``fraction`` of the hash range. It grows with its
text, and all sketches sample the same shingles. Unlike fixed-size sketches, they can therefore estimate
the containment of a short text in a much longer one, and can be merged by union.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    explode,
    flatten,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from linkloom.functions.control import let
from linkloom.llm.batches import select_id_and_text
from linkloom.llm.words import WORD_PATTERN

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8


def sketch_documents(
    docs: DataFrame, width: int = SHINGLE_WORDS, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Return ``doc_id`` and a ``sketch`` of the full ``text`` for every row.

    Rows with a null or duplicate ``doc_id`` are preserved, and other columns are ignored.
    """
    return select_id_and_text(docs).select(
        "doc_id", sketch(col("text"), width, fraction).alias("sketch")
    )


def sketch(
    text: Column, width: int = SHINGLE_WORDS, fraction: float = SAMPLE_FRACTION
) -> Column:
    """Hash the lowercased ``width``-word shingles and return the sorted, distinct 63-bit hashes below the threshold.

    A text with fewer words forms a single shingle, and null or blank text has an empty sketch. If no
    hash is below the threshold, the minimum hash is kept so that short texts remain distinguishable.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: shiftrightunsigned(xxhash64(F.slice(words, start, width)), 1),
        )
        return when(size(words) > 0, hashes).otherwise(array().cast("array<bigint>"))

    words = regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
    return _sample_hashes(let(words, hash_shingles), fraction)


def merge(*sketches: Column, fraction: float = SAMPLE_FRACTION) -> Column:
    """Merge sketches by union. A lower ``fraction`` than they were built with downsamples the result."""
    return _sample_hashes(flatten(array_compact(array(*sketches))), fraction)


def merge_sketches_by_group(
    sketches: DataFrame, group_by: Sequence[str], fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Merge ``sketch`` by group, returning one row per ``hash`` because a group may span much of the corpus."""
    hashes = sketches.select(*group_by, explode("sketch").alias("hash"))
    return hashes.where(col("hash") <= _hash_threshold(fraction)).distinct()


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Equal sketches give 1, even if empty."""

    def compute_similarity(n_shared: Column) -> Column:
        return coalesce(
            try_divide(n_shared, size(left) + size(right) - n_shared), lit(1.0)
        )

    return let(size(array_intersect(left, right)), compute_similarity)


def estimate_containment(
    query: Column, reference: Column, fraction: float = SAMPLE_FRACTION
) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if the query is too short to be sampled."""
    is_sampled = get(query, 0) <= _hash_threshold(fraction)
    return when(is_sampled, size(array_intersect(query, reference)) / size(query))


def sketch_to_hex(hashes: Column) -> Column:
    """Format a sketch as comma-separated hexadecimal values."""
    return array_join(transform(hashes, lambda value: F.hex(value)), ",")


def _sample_hashes(hashes: Column, fraction: float) -> Column:
    def select_lowest(values: Column) -> Column:
        sampled = F.filter(values, lambda value: value <= _hash_threshold(fraction))
        return sort_array(array_union(sampled, array_compact(array(array_min(values)))))

    return let(hashes, select_lowest)


def _hash_threshold(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("the fraction of hashes to keep must be above 0 and at most 1")
    return int(fraction * 2**63) - 1
