"""Count keys such as words or shingles across a corpus and join the counts back to the texts.

One row per occurrence would shuffle many times the corpus size and cause skew on frequent keys.
Instead, texts are stored in chunks of a few megabytes. Each chunk emits a partial count per distinct
key, packed into one row per key bucket. Each bucket sums its partial counts and returns the totals to
the contributing chunks. There are as many buckets as chunks, so neither grows in size with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, monotonically_increasing_id
from pyspark.sql.types import StructType

from linkloom.llm.batches import (
    SLICE_BYTES,
    lengths_to_bounds,
    pack_ragged,
    run_bounds,
    slice_batches,
    segment_sums,
    unpack_ragged,
)
from linkloom.runtime.scratch import ScratchDir
from linkloom.runtime.session import session_settings

KeyCounter = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
CountLookup = Callable[[np.ndarray], np.ndarray]

SCRATCH_SPARK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


class CorpusScratch(ScratchDir):
    """Scratch storage for corpus-sized tables, with zstd compression and shuffle file cleanup after each write."""

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        with session_settings(df.sparkSession, SCRATCH_SPARK_CONF):
            return super().store(df, partition_by)


@dataclass(frozen=True)
class KeyBuckets:
    """Equal-width buckets of 64-bit keys. Unless ``is_exact``, keys in a bucket are compared by their low 32 bits."""

    count: int
    is_exact: bool

    def of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 32) * self.count >> 32

    def identity(self, keys: np.ndarray) -> np.ndarray:
        return keys if self.is_exact else self.of(keys) << 32 | keys & 0xFFFFFFFF

    def report(
        self, chunk_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        buckets = self.of(keys).view(np.int64)
        bounds = run_bounds(buckets)
        return pa.record_batch(
            {
                "bucket": buckets[bounds[:-1]],
                "chunk": np.full(len(bounds) - 1, chunk_id),
                "keys": pack_ragged(
                    keys if self.is_exact else keys.astype(np.uint32), bounds
                ),
                "counts": pack_ragged(counts.astype(np.uint32), bounds),
            }
        )

    def answer(self, partial_counts: pa.Table, at_least: int) -> pa.Table:
        keys, bounds = unpack_ragged(
            partial_counts["keys"], np.uint64 if self.is_exact else np.uint32
        )
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.bincount(
            codes, unpack_ragged(partial_counts["counts"], np.uint32)[0]
        ).astype(np.int64)
        is_frequent = (totals >= at_least)[codes]
        keys = keys[is_frequent].astype(np.uint64)
        bounds = lengths_to_bounds(segment_sums(is_frequent, bounds))
        is_first = np.arange(partial_counts.num_rows) == 0
        return pa.table(
            {
                "chunk": partial_counts["chunk"],
                "keys": pack_ragged(
                    (
                        keys
                        if self.is_exact
                        else partial_counts["bucket"][0].as_py() << 32 | keys
                    ),
                    bounds,
                ),
                "counts": pack_ragged(totals[codes[is_frequent]], bounds),
                "n_keys": is_first * np.count_nonzero(totals),
                "total": is_first * totals.sum(),
            }
        ).filter(is_first | (np.diff(bounds) > 0))


class Corpus:
    """Materialized ``text`` rows, each with a unique ``row_id`` and a ``chunk`` id that groups it for processing."""

    def __init__(
        self, df: DataFrame, scratch: ScratchDir, chunk_bytes: int = SLICE_BYTES
    ):
        def assign_chunk_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in slice_batches(batches, size=chunk_bytes):
                yield chunk.append_column(
                    "chunk", pa.repeat(chunk["row_id"][0], chunk.num_rows)
                )

        indexed_df = df.withColumn("row_id", monotonically_increasing_id())
        chunked_df = indexed_df.mapInArrow(
            assign_chunk_ids, indexed_df.schema.toNullable().add("chunk", "long")
        )
        self.scratch = scratch
        self.rows, metrics = scratch.store_and_measure(
            chunked_df, chunks=count_if(col("row_id") == col("chunk"))
        )
        self.n_chunks = metrics.get("chunks", 0)

    def count(
        self, count_keys: KeyCounter, at_least: int = 1, is_exact: bool = True
    ) -> CorpusCounts:
        """Aggregate the per-batch counts from ``count_keys`` across the corpus.

        ``count_keys`` must return sorted, distinct, uniformly distributed keys and their counts.
        Totals below ``at_least`` read as 0. Setting ``is_exact=False`` halves the shuffle size, but about
        one key in 5,000 collides with another and is overcounted by the same amount in every chunk.
        """
        buckets = KeyBuckets(max(self.n_chunks, 1), is_exact)

        def emit_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                chunk_ids = batch["chunk"].to_numpy()
                for start, end in pairwise(run_bounds(chunk_ids)):
                    yield buckets.report(
                        chunk_ids[start], *count_keys(batch.slice(start, end - start))
                    )

        def aggregate_bucket(partial_counts: pa.Table) -> pa.Table:
            return buckets.answer(partial_counts, at_least)

        totals_df = (
            self.rows.mapInArrow(
                emit_partial_counts,
                "bucket bigint, chunk bigint, keys binary, counts binary",
            )
            .groupBy("bucket")
            .applyInArrow(
                aggregate_bucket,
                "chunk bigint, keys binary, counts binary, n_keys bigint, total bigint",
            )
        )
        return CorpusCounts(self, buckets, self.scratch.store(totals_df))

    def map_chunks(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the corpus with ``other_df`` by ``chunk`` and apply ``func`` to each pair of groups."""
        return (
            self.rows.groupBy("chunk")
            .cogroup(other_df.groupBy("chunk"))
            .applyInArrow(func, schema)
        )


@dataclass(frozen=True)
class CorpusCounts:
    """Corpus-wide totals for the keys emitted by each chunk."""

    corpus: Corpus
    buckets: KeyBuckets
    answers: DataFrame

    def totals(self) -> tuple[int, int]:
        """Return the number of keys with a positive count and the sum of all counts."""
        n_keys, total = self.answers.agg(F.sum("n_keys"), F.sum("total")).first()
        return n_keys or 0, total or 0

    def map_chunks(
        self,
        func: Callable[[pa.Table, CountLookup], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Call ``func`` with each chunk's rows and a lookup function mapping an array of its keys to their totals."""
        buckets = self.buckets

        def apply_with_lookup(rows: pa.Table, key_totals: pa.Table) -> pa.Table:
            def lookup_counts(keys: np.ndarray) -> np.ndarray:
                known_keys = unpack_ragged(key_totals["keys"], np.uint64)[0]
                counts = unpack_ragged(key_totals["counts"], np.int64)[0]
                indices = pc.index_in(
                    buckets.identity(keys), pa.array(known_keys)
                ).fill_null(len(known_keys))
                return np.append(counts, 0)[indices.to_numpy()]

            return func(rows, lookup_counts)

        return self.corpus.map_chunks(
            self.answers.select("chunk", "keys", "counts"), apply_with_lookup, schema
        )
