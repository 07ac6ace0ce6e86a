"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All stages except
the last preserve the schema of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession

from linkloom.llm.corpus import CorpusScratch
from linkloom.llm.jaccard import drop_near_duplicates
from linkloom.llm.quality import filter_by_quality
from linkloom.llm.queries import fit_quality_rules, read_table, build_training_segments
from linkloom.llm.repeats import deduplicate_substrings
from linkloom.runtime.scratch import scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate."""
    return filter_by_quality(docs, fit_quality_rules(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove remaining duplicate spans of 35 or more words, and drop documents left empty."""
    return deduplicate_substrings(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into 2,048-token sequences, returning one row per segment."""
    return build_training_segments(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    scratch = CorpusScratch(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope():
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
        scratch.release(previous_docs)
    return docs
