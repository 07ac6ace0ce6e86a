"""Queries that run the corpus operators with production settings on full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, trim

from linkloom.llm import bpe
from linkloom.llm.extraction import extract_main_text
from linkloom.llm.jaccard import find_near_duplicates
from linkloom.llm.licenses import scan_licenses
from linkloom.llm.packing import pack_documents
from linkloom.llm.quality import QualityRules, fit_line_model, evaluate_quality
from linkloom.llm.repeats import remove_duplicate_spans
from linkloom.llm.scoring import score_documents
from linkloom.llm.vocabulary import read_ranks, read_tokenizer, resolve_tokenizer_path
from linkloom.runtime.files import Storage

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article text and the reference page it was compared with."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 90% of the documents."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(read_table(spark, data_dir, "documents"), held_out)


def build_training_segments(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token ids and checksums."""
    segments_df = pack_documents(
        docs, read_tokenizer(resolve_tokenizer_path(PACKING_TOKENIZER)), END_OF_DOCUMENT
    )
    return segments_df.withColumn("ids_crc32", crc32("token_ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's position in its source document and in its training sequence."""
    return build_training_segments(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licenses matching its full text or any line."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate spans of 35+ words and a digest of the remaining words."""
    deduped_df = remove_duplicate_spans(read_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    encoded_df = bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary, packed=True
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return bpe.decode(encoded_df, vocabulary).select("doc_id", "n_tokens", *digests)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate count and the lowest id in its connected component."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop("digest")


def fit_quality_rules(spark: SparkSession, data_dir: str) -> QualityRules:
    """Return quality rules with a line model fitted on the ``labels`` table, or the defaults if it is missing."""
    if not Storage(spark, data_dir).exists(f"{data_dir}/labels.parquet"):
        return QualityRules()
    return QualityRules(
        fit_line_model(
            read_table(spark, data_dir, "documents"),
            read_table(spark, data_dir, "labels"),
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base-rule metrics, content share and ``kept`` flag."""
    quality_df = evaluate_quality(
        read_table(spark, data_dir, "documents"), fit_quality_rules(spark, data_dir)
    )
    return quality_df.drop("line_is_content")
