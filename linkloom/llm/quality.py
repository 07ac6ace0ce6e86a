"""Evaluate document quality by the fraction of text in content lines.

A conditional random field (CRF) labels each line as content or boilerplate based on its features and
the labels of adjacent lines, so a short line counts as content within prose and as boilerplate within
a menu. Evaluation runs in a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, substring, xxhash64

from linkloom.llm.batches import (
    select_id_and_text,
    pack_ragged,
    slice_batches,
    segment_sums,
    sanitize_text,
)
from linkloom.llm.crf import LinearChainCRF, fit_crf
from linkloom.llm.lines import Lines

# Feature weights before training on labelled documents. Positive values indicate content.
PRIOR_WEIGHTS = {
    "bias": 3.0,
    "ends_sentence": 1.0,
    "shortness": -3.0,
    "capital_share": -4.0,
    "digit_share": -4.0,
    "markup_share": -8.0,
    "symbols_per_word": -12.0,
    "exclamations_per_word": -4.0,
    "repetition": -6.0,
    "is_duplicate": -3.0,
}
PRIOR = LinearChainCRF(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

# Lines only have weak labels inherited from their document, so an unregularized model would overfit
# to artifacts of the sample, such as a full stop on every line.
PRIOR_REGULARIZATION = 0.02
TRAINING_SEQUENCE_LINES = 24
LINE_SLICE_BYTES = 1 << 20

QUALITY_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, content_share double, line_is_content array<boolean>"
)


@dataclass(frozen=True)
class QualityRules:
    """The line model and thresholds used for quality filtering.

    A document is kept if it passes both base rules (word count and repetition) and at least
    ``min_content_share`` of its word characters are in content lines.
    """

    model: LinearChainCRF = PRIOR
    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5

    def judge(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        lines = Lines(texts)
        is_content = self.model.decode(_build_feature_matrix(lines), lines.bounds)
        n_words, word_chars, n_repeat_words = map(
            lines.totals, ("words", "chars", "repeated_words")
        )
        content_share = segment_sums(
            lines.counts["chars"] * is_content, lines.bounds
        ) / np.maximum(word_chars, 1)
        base_failed = (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )
        return {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": lines.totals("symbols"),
            "n_dup_lines": lines.totals("duplicates"),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= self.min_content_share),
            "content_share": content_share,
            "line_is_content": pa.ListArray.from_arrays(lines.bounds, is_content),
        }


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's quality metrics, the labels of its non-blank lines, and a ``kept`` flag.

    Null or blank text has no words and a content share of 0, and is rejected. Each input row produces
    one output row, even if its ``doc_id`` is null or duplicated. Other columns are ignored. A line
    with tied label scores is classified as content.
    """

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=LINE_SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]} | rules.judge(batch["text"])
            )

    return select_id_and_text(docs).mapInArrow(evaluate_batches, QUALITY_RESULT_SCHEMA)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` flags as ``kept``, with all columns unchanged."""

    @arrow_udf("boolean")
    def passes_quality_rules(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts})], size=LINE_SLICE_BYTES
        )
        return pa.array(
            np.concatenate([rules.judge(batch["text"])["kept"] for batch in batches])
        )

    return docs.where(passes_quality_rules(sanitize_text()))


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 100,
    pull: float = PRIOR_REGULARIZATION,
) -> LinearChainCRF:
    """Fit the line model on a sample of documents whose ``quality`` in ``labels`` is 1 or 0.

    Samples the ``max_documents`` labelled ids with the lowest hashes, using up to ``max_lines`` lines
    from each. Lines inherit their document's label. Documents are concatenated and split into
    fixed-length sequences so the model sees transitions between content and boilerplate. ``pull`` is
    the regularization strength: lower values let the model deviate further from ``PRIOR``.

    Null and conflicting labels are excluded. Returns ``PRIOR`` unless both classes are present.
    """
    mean_labels_df = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("int")).alias("quality")
    )
    sample_df = (
        mean_labels_df.where(col("quality").isin(0, 1))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=LINE_SLICE_BYTES):
            lines = Lines(batch["text"])
            features = pack_ragged(
                _build_feature_matrix(lines), lines.bounds * len(PRIOR_WEIGHTS)
            )
            yield batch.select(["doc_id", "quality"]).append_column(
                "features", features
            )

    examples = (
        select_id_and_text(docs)
        .join(broadcast(sample_df), "doc_id")
        .mapInArrow(extract_features, "doc_id bigint, quality double, features binary")
        .withColumn(
            "features", substring("features", 1, 8 * len(PRIOR_WEIGHTS) * max_lines)
        )
        .orderBy(xxhash64("doc_id"), "features")
        .take(max_documents)
    )
    features = np.frombuffer(b"".join(row.features for row in examples)).reshape(
        -1, len(PRIOR_WEIGHTS)
    )
    n_lines = np.array(
        [len(row.features) // (8 * len(PRIOR_WEIGHTS)) for row in examples], int
    )
    is_content = np.repeat([row.quality == 1 for row in examples], n_lines)
    line_idx = (
        np.arange(len(features) - len(features) % TRAINING_SEQUENCE_LINES)
        .reshape(-1, TRAINING_SEQUENCE_LINES)
        .T
    )
    if len(np.unique(is_content[line_idx])) < 2:
        return PRIOR
    return fit_crf(
        np.ascontiguousarray(features[line_idx]), is_content[line_idx], PRIOR, pull
    )


def _build_feature_matrix(lines: Lines) -> np.ndarray:
    features = lines.features()
    return np.column_stack([features[name] for name in PRIOR_WEIGHTS])
