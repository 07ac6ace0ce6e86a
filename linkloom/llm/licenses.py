"""Detect licences by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, comment markers, copyright lines and
spelling. Normalisation removes these differences, following the SPDX matching guidelines, so a single
hash join matches every copy. Changing a word changes the digest, since it may be a different licence.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    array_prepend,
    array_remove,
    broadcast,
    col,
    collect_set,
    count_if,
    explode,
    flatten,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    when,
    xxhash64,
)

from linkloom.functions.control import pushdown_barrier
from linkloom.llm.batches import select_id_and_text, sanitize_text
from linkloom.llm.license_texts import iter_license_variants
from linkloom.operators.skew import lookup_join
from linkloom.runtime.metadata import create_local_df

# Maps spelling variants to their canonical form. Applied after spaces and punctuation are removed.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "judgement": "judgment",
    "labelled": "labeled",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a copyright statement or list marker at the start of a line, but not a line-wrapped "copyright notice".
LINE_NOISE = (
    r"(?m)^[^\p{L}\p{N}\n\r(©]*+"
    r"(?:(?:copyright[ \t:]*+(?:\(c\)|[©\d<\[{])|©|\(c\)[ \t]*+\d{4}).*|\(?(?:\d{1,2}|[a-z])[.)](?=[ \t]))"
)
MAX_BROADCAST_VARIANTS = 100_000


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in ``(license_id, text)`` rows: common licences, standard headers and one-line notices."""
    return create_local_df(
        spark, iter_license_variants(), "license_id string, text string"
    )


def scan_licenses(
    docs: DataFrame,
    reference_texts: DataFrame | None = None,
    max_broadcast: int = MAX_BROADCAST_VARIANTS,
) -> DataFrame:
    """Match each row's full ``text`` and each of its lines against the ``(license_id, text)`` rows of ``reference_texts``.

    Returns ``doc_id``, the text's canonical ``digest``, the ``license_id`` matching the full text (the
    first in sort order if several match), and the sorted ``licenses`` matching the full text or any
    whole line. A mention within a line does not count as a match.

    Reference digests are broadcast if there are at most ``max_broadcast`` reference texts. Otherwise
    a shuffle join is used, with skewed keys (very common lines or texts) spread across all tasks.

    Documents and reference texts that are null or have no letters or digits never match. Returns one
    row per input row, even if ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    reference_texts = (
        known_licenses(docs.sparkSession)
        if reference_texts is None
        else reference_texts
    )
    license_digests = (
        reference_texts.select(
            "license_id",
            pushdown_barrier(_canonical_lines(sanitize_text())).alias("lines"),
        )
        .where(isnotnull("license_id") & (size("lines") > 0))
        .groupBy(_digest(array_join("lines", "")).alias("unit"))
        .agg(collect_set("license_id").alias("found"))
    )
    doc_digests = (
        select_id_and_text(docs)
        .select(
            "doc_id",
            xxhash64("text").alias("version"),
            pushdown_barrier(_canonical_lines(col("text"))).alias("lines"),
        )
        .withColumn("units", array_prepend("lines", array_join("lines", "")))
        .select("doc_id", "version", posexplode("units").alias("position", "unit"))
        .withColumn("unit", pushdown_barrier(_digest(col("unit"))))
    )
    if reference_texts.count() <= max_broadcast:
        joined = doc_digests.join(broadcast(license_digests), "unit", "left")
    else:
        joined = lookup_join(
            doc_digests, license_digests, ["unit"], spread_by=["doc_id", "position"]
        )

    # Shuffle only the digests of full texts and matching lines. Duplicate rows are aggregated, then expanded again.
    is_full_text = col("position") == 0
    return (
        joined.where(is_full_text | isnotnull("found"))
        .groupBy("doc_id", "version")
        .agg(
            F.max(when(is_full_text, col("unit"))).alias("digest"),
            F.min(when(is_full_text, array_min("found"))).alias("license_id"),
            sort_array(array_distinct(flatten(collect_set("found")))).alias("licenses"),
            count_if(is_full_text).alias("n_rows"),
        )
        .withColumn("copy", explode(sequence(lit(1), "n_rows")))
        .select("doc_id", "digest", "license_id", "licenses")
    )


def _canonical_lines(text: Column) -> Column:
    """Normalise each line to lowercase letters and digits with canonical spelling, and drop empty lines."""
    normalized = regexp_replace(lower(text), LINE_NOISE, "")
    for token, replacement in (("&", "and"), ("https://", "http://")):
        normalized = replace(normalized, lit(token), lit(replacement))
    normalized = regexp_replace(normalized, r"[^a-z\p{L}\p{N}\n]+", "")
    # This is the only spelling variant that can span a line break.
    normalized = replace(normalized, lit("copyright\nowner"), lit("copyright\nholder"))
    for variant, canonical in SPELLING_VARIANTS.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    return array_remove(split(normalized, "\n"), "")


def _digest(canonical_text: Column) -> Column:
    return sha2(canonical_text, 256)
