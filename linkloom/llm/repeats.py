"""Remove duplicate text spans from a corpus using seed-and-extend matching.

1. In each window of ``min_words`` words, winnowing selects the shorter n-gram with the lowest hash as
   the anchor. Identical windows select identical anchors, so no duplicate is missed.
2. Anchors that occur more than once become seeds. Their occurrences are self-joined, and each match is
   extended word by word in both directions. Matches of at least ``min_words`` words are kept.
3. Overlapping matches are merged into maximal duplicate spans, which are removed.

High-frequency seeds skip the self-join because the number of pairs grows quadratically. Instead, each
occurrence is expanded to the windows that selected it, and counting those windows gives the same result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from linkloom.functions.names import column
from linkloom.llm.batches import (
    lengths_to_bounds,
    range_coverage_mask,
    select_id_and_text,
    owners,
    pack_ragged,
    concat_ranges,
    run_bounds,
    segment_sums,
    unpack_ragged,
    rebatch_by_key,
)
from linkloom.llm.corpus import Corpus, CorpusScratch, CountLookup
from linkloom.llm.words import Words, mix64, ngram_hashes
from linkloom.runtime.scratch import ScratchDir

MIN_WORDS = 35
MAX_JOINED_OCCURRENCES = 16
NO_WORD_SENTINEL = 0

SEED_SCHEMA = "chunk bigint, row_id bigint, seed bigint, position bigint, flanks binary, windows array<bigint>"
MARKER_SCHEMA = "chunk bigint, row_id bigint, position bigint, n_windows bigint"
REPORT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, scratch: ScratchDir | None = None
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also occurs elsewhere, even in the same text.

    Returns each row's ``doc_id``, remaining ``text``, ``n_words``, ``n_removed`` and the maximal
    ``removed`` ranges of word positions. All occurrences are removed, including the first. Each word is
    removed along with its trailing whitespace, and the rest of the text is unchanged.

    Null text is treated as empty. Each input row produces one output row, even if its ``doc_id`` is null
    or duplicated, so duplicate rows count as duplicate text. Other columns are ignored. The result is
    backed by tables in ``scratch``.
    """
    return _remove_spans(select_id_and_text(docs), min_words, scratch)


def deduplicate_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS, scratch: ScratchDir | None = None
) -> DataFrame:
    """Apply ``remove_duplicate_spans``, preserving all columns and dropping documents with every word removed.

    ``n_chars``, if present, is updated to match the new text. Rows with no removals are unchanged.
    """
    other_cols = [name for name in docs.columns if name != "text"]
    passthrough = struct(
        isnull("text").alias("is_null"),
        *(column(n).alias(f"c{i}") for i, n in enumerate(other_cols)),
    )
    deduped_df = _remove_spans(
        select_id_and_text(docs, passthrough.alias("carried")), min_words, scratch
    )
    output_cols = {name: col(f"carried.c{i}") for i, name in enumerate(other_cols)}
    output_cols["text"] = when(~col("carried.is_null"), col("text"))
    if "n_chars" in output_cols:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        output_cols["n_chars"] = when(col("n_removed") > 0, length).otherwise(
            output_cols["n_chars"]
        )
    return deduped_df.where("n_removed = 0 OR n_removed < n_words").select(
        *(output_cols[n].alias(n) for n in docs.columns)
    )


def _remove_spans(
    texts_df: DataFrame, min_words: int, scratch: ScratchDir | None
) -> DataFrame:
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    finder = DuplicateSpanFinder(min_words, reach=min_words * 3 // 7)
    scratch = scratch or CorpusScratch(texts_df.sparkSession)
    corpus = Corpus(texts_df, scratch)
    anchor_counts = corpus.count(finder.count_anchors, at_least=2, is_exact=False)
    seeds_df = scratch.store(anchor_counts.map_chunks(finder.seeds, SEED_SCHEMA))

    infrequent_df = (
        seeds_df.where(size("windows") == 0)
        .drop("windows")
        .repartition("seed")
        .sortWithinPartitions("seed")
    )
    # Mark all windows of a frequent seed as duplicates, then unmark those that occur only once.
    frequent_df = seeds_df.where(size("windows") > 0)
    location_cols = ["chunk", "row_id", "position"]
    unique_windows_df = (
        frequent_df.select("*", posexplode("windows").alias("step", "window"))
        .withColumn("position", col("position") + col("step"))
        .groupBy("seed", "window")
        .agg(
            count("*").alias("n"), *(F.min(name).alias(name) for name in location_cols)
        )
        .where("n = 1")
    )
    markers_df = scratch.store(
        infrequent_df.mapInArrow(finder.extend, MARKER_SCHEMA)
        .union(frequent_df.select(*location_cols, size("windows")))
        .union(unique_windows_df.select(*location_cols, lit(0)))
    )
    scratch.release(anchor_counts.answers, seeds_df)
    schema = StructType(
        [*texts_df.drop("text").schema.toNullable(), *StructType.fromDDL(REPORT_SCHEMA)]
    )
    return corpus.map_chunks(
        markers_df, lambda rows, markers: finder.cut(rows, markers), schema
    )


@dataclass(frozen=True)
class DuplicateSpanFinder:
    """Executor-side steps of duplicate span removal. An anchor is ``reach`` words shorter than a window.

    A marker flags ``n_windows`` consecutive windows starting at ``position`` as duplicates. A marker with
    ``n_windows == 0`` instead flags the window at ``position`` as unique, overriding other markers.
    """

    min_words: int
    reach: int

    def count_anchors(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = Words(rows["text"])
        return np.unique(
            self._winnow(words.hashes(), words.windows(self.min_words)[0])[1],
            return_counts=True,
        )

    def seeds(self, rows: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        """Return each seed occurrence with its flanking word hashes, or its window hashes if the seed is frequent."""
        words = Words(rows["text"])
        hashes = words.hashes()
        window_starts = words.windows(self.min_words)[0]
        anchors, keys, window_bounds = self._winnow(hashes, window_starts)
        counts = lookup_counts(keys)
        seed_idx = np.flatnonzero(counts)
        anchors = anchors[seed_idx]
        is_frequent = counts[seed_idx] > MAX_JOINED_OCCURRENCES
        text_idx = np.searchsorted(words.bounds, anchors, "right") - 1

        offsets = np.arange(self.reach)
        flank_idx = anchors[~is_frequent, None] + np.concatenate(
            [-1 - offsets, self.min_words - self.reach + offsets]
        )
        anchor_text_idx = text_idx[~is_frequent, None]
        is_in_text = (flank_idx >= words.bounds[anchor_text_idx]) & (
            flank_idx < words.bounds[anchor_text_idx + 1]
        )
        flanks = np.where(
            is_in_text, hashes.take(flank_idx, mode="clip"), NO_WORD_SENTINEL
        )

        first_windows = window_starts[window_bounds[seed_idx]]
        n_windows = np.diff(window_bounds)[seed_idx] * is_frequent
        window_hashes = ngram_hashes(hashes, self.min_words)[
            concat_ranges(first_windows, n_windows)
        ]
        return pa.table(
            {
                "chunk": rows["chunk"].take(text_idx),
                "row_id": rows["row_id"].take(text_idx),
                "seed": keys[seed_idx].view(np.int64),
                "position": np.where(is_frequent, first_windows, anchors)
                - words.bounds[text_idx],
                "flanks": pack_ragged(
                    flanks, lengths_to_bounds(~is_frequent * 2 * self.reach)
                ),
                "windows": pa.ListArray.from_arrays(
                    lengths_to_bounds(n_windows), window_hashes.view(np.int64)
                ),
            }
        )

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a marker for each seed occurrence's maximum match extent, ignoring matches under ``min_words``."""
        for batch in rebatch_by_key(batches, "seed"):
            seeds = batch["seed"].to_numpy()
            flanks = unpack_ragged(batch["flanks"], np.uint64)[0].reshape(
                len(seeds), 2, self.reach
            )
            max_extents = np.full((len(seeds), 2), -1)
            for distance in range(1, np.diff(run_bounds(seeds)).max()):
                first_idx = np.flatnonzero(seeds[:-distance] == seeds[distance:])
                is_match = (flanks[first_idx] == flanks[first_idx + distance]) & (
                    flanks[first_idx] != NO_WORD_SENTINEL
                )
                extents = np.logical_and.accumulate(is_match, axis=2).sum(axis=2)
                meets_min_length = extents.sum(axis=1) >= self.reach
                for occurrence_idx in (
                    first_idx[meets_min_length],
                    first_idx[meets_min_length] + distance,
                ):
                    max_extents[occurrence_idx] = np.maximum(
                        max_extents[occurrence_idx], extents[meets_min_length]
                    )
            left, right = max_extents.T
            markers = batch.select(["chunk", "row_id"]).append_column(
                "position", batch["position"].to_numpy() - left
            )
            yield markers.append_column(
                "n_windows", left + right - self.reach + 1
            ).filter(left >= 0)

    def cut(self, rows: pa.Table, markers: pa.Table) -> pa.Table:
        words = Words(rows["text"])
        text_idx = pc.index_in(
            markers["row_id"], rows["row_id"].combine_chunks()
        ).to_numpy()
        first_windows = words.bounds[text_idx] + markers["position"].to_numpy()
        n_windows = markers["n_windows"].to_numpy()
        is_duplicate = range_coverage_mask(
            len(words), first_windows, first_windows + n_windows
        )
        is_duplicate[first_windows[n_windows == 0]] = False
        duplicate_starts = np.flatnonzero(is_duplicate)
        is_removed = range_coverage_mask(
            len(words), duplicate_starts, duplicate_starts + self.min_words
        )

        text_idx = owners(words.bounds)
        runs = run_bounds(is_removed, text_idx)
        starts = runs[:-1][is_removed[runs[:-1]]]
        ends = runs[1:][is_removed[runs[:-1]]]
        text_idx = text_idx[starts]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[ends],
            words.byte_bounds[text_idx + 1],
        )
        split_offsets = np.column_stack([words.starts[starts], byte_ends]).ravel()
        keep_mask = np.repeat(
            np.arange(len(split_offsets) + 1) % 2 == 0,
            np.diff(split_offsets, prepend=0, append=len(words.data)),
        )

        span_bounds = np.searchsorted(starts, words.bounds)
        output_bounds = (
            words.byte_bounds
            - lengths_to_bounds(byte_ends - words.starts[starts])[span_bounds]
        )
        spans = pa.StructArray.from_arrays(
            [pos - words.bounds[text_idx] for pos in (starts, ends)], ["start", "end"]
        )
        report = {
            "text": pack_ragged(words.data[keep_mask], output_bounds).view(pa.string()),
            "n_words": words.counts,
            "n_removed": segment_sums(ends - starts, span_bounds),
            "removed": pa.ListArray.from_arrays(span_bounds, spans),
        }
        passthrough = rows.drop_columns(["text", "row_id", "chunk"])
        return pa.table(
            dict(zip(passthrough.column_names, passthrough.columns)) | report
        )

    def _winnow(
        self, hashes: np.ndarray, window_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's starting word index, its hash, and the bounds of the windows that selected it.

        The low 32 bits of each candidate's hash are replaced with its position, so a sliding minimum finds
        both at once. Selected hashes are rehashed because minima would otherwise skew toward the first buckets.
        """
        candidates = ngram_hashes(hashes, self.min_words - self.reach)
        sliding_min = candidates >> 32 << 32 | np.arange(
            len(candidates), dtype=np.uint64
        )
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
            width += step
        window_anchors = (sliding_min[window_starts] & 0xFFFFFFFF).view(np.int64)
        window_bounds = run_bounds(window_anchors)
        anchors = window_anchors[window_bounds[:-1]]
        return anchors, mix64(candidates[anchors]), window_bounds
