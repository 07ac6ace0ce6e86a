"""Token totals by source, language and tokenizer, maintained incrementally from signed deltas.

Totals are additive, so applying a delta does not rescan the corpus: an insert adds a document's
counts, a delete subtracts them, and an update does both. The ledger commits the new totals together
with the batch id, which makes replaying a batch idempotent.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from linkloom.llm.batches import select_id_and_text, slice_batches, unpack_ragged
from linkloom.llm.bpe import BpeCodec
from linkloom.llm.vocabulary import Vocabulary
from linkloom.runtime.metadata import create_local_df
from linkloom.sources.versions import Version, VersionedTable

GROUP_COLUMNS = ("source", "lang", "tokenizer")
METRIC_COLUMNS = ("n_documents", "n_tokens", "n_bytes")

COUNTS_SCHEMA = "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint, n_bytes bigint"
TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint, n_bytes bigint"


def count_tokens(docs: DataFrame, vocabularies: Mapping[str, Vocabulary]) -> DataFrame:
    """Return ``source``, ``lang``, ``n_tokens`` and ``n_bytes`` for each document and named ``tokenizer`` version.

    Null text has no tokens, duplicate rows are each counted, and other columns are ignored.
    """
    codecs = {name: BpeCodec(vocabulary) for name, vocabulary in vocabularies.items()}

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for name, codec in codecs.items():
                yield (
                    batch.drop_columns("text")
                    .append_column("tokenizer", pa.repeat(name, batch.num_rows))
                    .append_column("n_tokens", np.diff(codec.encode(batch["text"])[1]))
                    .append_column("n_bytes", np.diff(unpack_ragged(batch["text"])[1]))
                )

    labels = (col(name).cast("string") for name in ("source", "lang"))
    return select_id_and_text(docs, *labels).mapInArrow(
        count_batch_tokens, COUNTS_SCHEMA
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build the deltas for inserted documents. Null counts are treated as 0."""
    return _build_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build the deltas for deleted documents from the counts they were inserted with."""
    return _build_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build the deltas for updated documents, whose source or language may also have changed."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


def _build_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    metrics = [lit(1), zeroifnull("n_tokens"), zeroifnull("n_bytes")]
    return counts.select(
        *GROUP_COLUMNS,
        *(
            (sign * value.cast("bigint")).alias(name)
            for name, value in zip(METRIC_COLUMNS, metrics)
        ),
    )


class TokenLedger:
    """Running totals stored at ``path``. ``apply`` can also be used as a streaming ``foreachBatch`` callback."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def apply(self, deltas: DataFrame, batch_id: int) -> bool:
        """Apply a batch of deltas unless its id is already committed. Return whether it was applied.

        Batches may arrive out of order, so a delete applied before its insert shows as a temporarily negative
        total. Failed and empty batches leave the totals unchanged, but an empty batch still commits its id.
        """
        version = self.table.current()
        applied_ranges = version.properties["batches"] if version else []
        if any(first <= batch_id <= last for first, last in applied_ranges):
            return False
        totals = (
            self._totals(version)
            .union(deltas.select(*GROUP_COLUMNS, *METRIC_COLUMNS))
            .groupBy(*GROUP_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in METRIC_COLUMNS))
            .where(" OR ".join(f"{name} != 0" for name in METRIC_COLUMNS))
        )
        self.table.commit(
            totals, after=version, batches=_add_batch_id(applied_ranges, batch_id)
        )
        return True

    def totals(self) -> DataFrame:
        """Return totals by source, language and tokenizer, omitting all-zero rows. Null is a valid grouping key."""
        return self._totals(self.table.current())

    def _totals(self, version: Version | None) -> DataFrame:
        return (
            self.table.read(version)
            if version
            else create_local_df(self.table.spark, [], TOTALS_SCHEMA)
        )


def _add_batch_id(applied_ranges: list[list[int]], batch_id: int) -> list[list[int]]:
    """Add an id to the inclusive ``[first, last]`` ranges, merging adjacent ones to keep the list compact."""
    merged = []
    for first, last in sorted([*applied_ranges, [batch_id, batch_id]]):
        if merged and first == merged[-1][1] + 1:
            merged[-1][1] = last
        else:
            merged.append([first, last])
    return merged
