"""Score documents with a context-mixing model and a unigram baseline, both trained on the corpus."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, floor, lit, spark_partition_id

from linkloom.llm.batches import select_id_and_text, slice_batches, segment_sums
from linkloom.llm.context_mixing import (
    MIN_TABLE_BITS,
    SAMPLING_FACTOR,
    OnlineLearner,
    Mixer,
    TokenStream,
    code_lengths,
    empty_counts,
    sample_cell_ids,
)
from linkloom.llm.corpus import Corpus, CorpusScratch, CountLookup
from linkloom.llm.words import Words
from linkloom.runtime.scratch import ScratchDir

log = logging.getLogger(__name__)

SMOOTHING = 0.1
END_TOKEN = 0

# Every Python worker holds the count table in memory at 8 bytes per cell: 256 MB at this limit.
MAX_TABLE_BITS = 25

# Learner states are aggregated in two stages, split into parts small enough for 16-bit indices.
PART_SIZE = 1 << 16
MIXER_PART = -1
LEARNERS_PER_MERGE = 512

STATE_SCHEMA = "part int, gaps binary, values binary"
SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double, bits_per_byte double"
)


@dataclass(frozen=True)
class MixingModel:
    """The predictor counts, the mixer, and the table's estimated ``load`` factor (required / available cells)."""

    counts: Broadcast
    mixer: Mixer
    load: float


def fit_mixing_model(
    docs: DataFrame, max_table_bits: int = MAX_TABLE_BITS
) -> MixingModel:
    """Train on the full ``text`` of every row. With empty input, the model predicts 0.5 for every bit.

    A first pass estimates how many cells the corpus's distinct contexts require. The table is sized to at least
    twice that, capped at ``2 ** max_table_bits``. Exceeding the cap causes more hash collisions and logs a warning.

    Each task trains online on its partition. The counts are then summed and the mixers averaged,
    weighted by bytes processed, so the mixer depends slightly on the partitioning.
    """
    texts = select_id_and_text(docs)
    required_cells = _estimate_required_cells(texts)
    required_bits = max((2 * required_cells).bit_length(), MIN_TABLE_BITS)
    table_bits = min(required_bits, max_table_bits)
    load = required_cells / (1 << table_bits)
    if table_bits < required_bits:
        log.warning(
            "the table of contexts has a load of %.2f; this corpus needs max_table_bits=%d",
            load,
            required_bits,
        )

    states = texts.mapInArrow(
        lambda batches: _train_partition(batches, table_bits), STATE_SCHEMA
    )
    merge_group = floor(spark_partition_id() / LEARNERS_PER_MERGE)
    with CorpusScratch(docs.sparkSession) as scratch:
        summed = scratch.store(
            _aggregate_states(
                _aggregate_states(states.withColumn("team", merge_group), "team")
            )
        )
        parts = {
            part: (bytes(gaps), bytes(values))
            for part, gaps, values in summed.toLocalIterator()
        }
    mixer = (
        _average_mixers(*_decode_sparse_part(*parts.pop(MIXER_PART)))
        if parts
        else Mixer.untrained()
    )
    return MixingModel(
        docs.sparkSession.sparkContext.broadcast(_PackedCounts(parts, table_bits)),
        mixer,
        load,
    )


def _estimate_required_cells(texts: DataFrame) -> int:
    def sample_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield from (
                pa.record_batch({"cell": cells})
                for cells in sample_cell_ids(TokenStream(batch["text"]))
            )

    return (
        SAMPLING_FACTOR
        * texts.mapInArrow(sample_cells, "cell bigint").distinct().count()
    )


@dataclass(frozen=True)
class _PackedCounts:
    """Broadcast payload that is pickled as compressed parts and unpickled as the full count table."""

    parts: dict[int, tuple[bytes, bytes]]
    table_bits: int

    def __reduce__(self):
        return _assemble_counts, (self.parts, self.table_bits)


def _assemble_counts(
    parts: dict[int, tuple[bytes, bytes]], table_bits: int
) -> np.ndarray:
    counts = empty_counts(table_bits)
    for part, packed in parts.items():
        indices, values = _decode_sparse_part(*packed)
        counts.reshape(-1)[part * PART_SIZE :][indices] = values
    return counts


def _average_mixers(indices: np.ndarray, values: np.ndarray) -> Mixer:
    mixer = Mixer.untrained()
    means = np.bincount(
        indices, values / values[0], 1 + mixer.weights.size + mixer.corrections.size
    )
    weights, corrections = np.split(means[1:].astype(np.float32), [mixer.weights.size])
    return Mixer(weights.reshape(mixer.weights.shape), corrections)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    model: MixingModel | None = None,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Score the full ``text`` of every row, training on the rows where ``held_out`` is false or null.

    A text is tokenized into ASCII-lowercased words plus an end token. ``score`` is the log10
    probability of their bytes under the mixing ``model``, which is fitted here if not provided, and
    ``bits_per_byte`` is the equivalent cross-entropy. ``base_score`` is the log10 probability under a
    smoothed unigram model, and ``n_known`` counts the tokens seen among the ``train_tokens``.

    Null or blank text has only the end token. Each input row produces one output row and is counted, including
    duplicates and rows with a null ``doc_id``. Identical texts get identical scores, and other columns are
    ignored. The result is backed by tables in ``scratch``.
    """
    texts = select_id_and_text(docs, coalesce(held_out, lit(False)).alias("held_out"))
    model = model or fit_mixing_model(texts.where("NOT held_out"))
    frequencies = Corpus(texts, scratch or CorpusScratch(docs.sparkSession)).count(
        _count_training_tokens
    )
    n_distinct, n_training = frequencies.totals()

    def score_chunk(rows: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        tokens, bounds = _tokenize(rows["text"])
        counts = lookup_counts(tokens)
        stream = TokenStream(rows["text"])
        probabilities = (counts + SMOOTHING) / (
            n_training + SMOOTHING * (n_distinct + 1)
        )
        bits = code_lengths(stream, model.counts.value, model.mixer)
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "held_out": rows["held_out"],
                "n_tokens": np.diff(bounds),
                "n_known": segment_sums(counts > 0, bounds),
                "train_tokens": np.full(rows.num_rows, n_training),
                "base_score": segment_sums(np.log10(probabilities), bounds, np.float64),
                "score": -bits * np.log10(2),
                "bits_per_byte": bits / np.diff(stream.bounds),
            }
        )

    return frequencies.map_chunks(score_chunk, SCORE_SCHEMA)


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    return np.insert(
        words.hashes(), words.bounds[1:], END_TOKEN
    ), words.bounds + np.arange(len(words.bounds))


def _count_training_tokens(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Count training tokens. Held-out tokens are included with zero weight so their totals can be looked up."""
    tokens, bounds = _tokenize(rows["text"])
    is_held_out = np.repeat(
        rows["held_out"].to_numpy(zero_copy_only=False), np.diff(bounds)
    )
    distinct_tokens, counts = np.unique(tokens, return_counts=True)
    held_out_tokens, held_out_counts = np.unique(
        tokens[is_held_out], return_counts=True
    )
    counts[np.searchsorted(distinct_tokens, held_out_tokens)] -= held_out_counts
    return distinct_tokens, counts


def _train_partition(
    batches: Iterator[pa.RecordBatch], table_bits: int
) -> Iterator[pa.RecordBatch]:
    learner = OnlineLearner(table_bits)
    for batch in slice_batches(batches):
        learner.learn(TokenStream(batch["text"]))
    if learner.n_bytes:
        yield _encode_sparse_parts(learner.counts.reshape(-1), 0)
        mixer = np.concatenate(
            [[1], *(array.reshape(-1) for array in learner.mixer)], dtype=np.float32
        )
        yield _encode_sparse_parts(learner.n_bytes * mixer, MIXER_PART)


def _encode_sparse_parts(values: np.ndarray, first_part: int) -> pa.RecordBatch:
    rows = []
    for part, part_values in enumerate(
        np.split(values, range(PART_SIZE, len(values), PART_SIZE)), first_part
    ):
        indices = np.flatnonzero(part_values != 0)
        gaps = np.diff(indices, prepend=0).astype(np.uint16)
        rows.append(
            {
                "part": part,
                "gaps": _compress(gaps),
                "values": _compress(part_values[indices]),
            }
        )
    return pa.RecordBatch.from_pylist(
        rows,
        pa.schema({"part": pa.int32(), "gaps": pa.binary(), "values": pa.binary()}),
    )


def _decode_sparse_part(gaps: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode the indices and values of one part."""
    return np.cumsum(_decompress(gaps, np.uint16), dtype=np.int64), _decompress(
        values, np.float32
    )


def _compress(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(4) + pa.compress(
        values.tobytes(), "zstd", asbytes=True
    )


def _decompress(data: bytes, dtype) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(data[4:], int.from_bytes(data[:4]), "zstd", asbytes=True), dtype
    )


def _aggregate_states(states: DataFrame, *keys: str) -> DataFrame:
    return (
        states.repartition("part", *keys)
        .sortWithinPartitions("part")
        .mapInArrow(_sum_parts, STATE_SCHEMA)
    )


def _sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, rows in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches), itemgetter("part")
    ):
        total = np.zeros(PART_SIZE)
        for row in rows:
            indices, values = _decode_sparse_part(row["gaps"], row["values"])
            total[indices] += values
        yield _encode_sparse_parts(total.astype(np.float32), part)
