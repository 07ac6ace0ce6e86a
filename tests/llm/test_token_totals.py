from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from linkloom.errors import PublishError
from linkloom.llm.token_totals import (
    COUNTS_SCHEMA,
    TokenLedger,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from tests.llm.corpora import documents, with_edge_case_rows
from tests.llm.libraries import tiktoken_ids, tokenizers_ids
from tests.support import assert_rows_equal, create_df


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


@pytest.fixture
def counts(spark):
    return lambda *rows: create_df(
        spark, COUNTS_SCHEMA, *((0, source, "en", "v1", n, n) for source, n in rows)
    )


def test_totals_match_reference_tokenizers_on_edge_case_rows(
    spark, ledger, ranked_vocabulary, merged_vocabulary
):
    rows = with_edge_case_rows(["word " * 100_000])
    docs = documents(spark, rows).withColumns(
        {"source": when(col("doc_id") > 3, "web"), "lang": lit(None)}
    )
    ledger.apply(
        build_insert_deltas(
            count_tokens(
                docs, {"ranks": ranked_vocabulary, "merges": merged_vocabulary}
            )
        ),
        0,
    )
    expected = {}
    for name, encode in (("ranks", tiktoken_ids), ("merges", tokenizers_ids)):
        for doc_id, text in rows:
            metrics = {
                "documents": 1,
                "tokens": len(encode(text)),
                "bytes": len((text or "").encode()),
            }
            expected.setdefault(
                ("web" if (doc_id or 0) > 3 else None, None, name), Counter()
            ).update(metrics)
    assert_rows_equal(
        ledger.totals(),
        [(*group, *metrics.values()) for group, metrics in expected.items()],
    )


def test_batches_apply_exactly_once_in_any_order_and_across_restarts(
    spark, ledger, counts
):
    batches = [
        build_insert_deltas(
            counts(("web", 10), ("web", 5), ("books", 7), ("code", None))
        ),
        build_update_deltas(counts(("web", 10)), counts(("news", 12))),
        build_delete_deltas(counts(("books", 7))),
        build_insert_deltas(counts()),
    ]
    assert ledger.totals().collect() == []
    applied = [
        TokenLedger(spark, ledger.table.path).apply(batches[batch_id], batch_id)
        for batch_id in (2, 0, 2, 3, 1, 0, 3)
    ]
    assert applied == [True, True, False, True, True, False, False]
    assert_rows_equal(
        ledger.totals().drop("lang", "tokenizer"),
        [("web", 1, 5, 5), ("news", 1, 12, 12), ("code", 1, 0, 0)],
    )
    assert ledger.table.current().properties == {"batches": [[0, 3]]}


def test_failed_or_conflicting_batch_leaves_totals_unchanged_and_is_retryable(
    ledger, counts
):
    with pytest.raises(Exception, match="boom"):
        ledger.apply(
            build_insert_deltas(counts(("web", 1))).where(raise_error("boom").isNull()),
            0,
        )
    assert ledger.apply(build_insert_deltas(counts(("web", 1))), 0)
    with pytest.raises(PublishError):
        ledger.table.commit(ledger.totals().limit(0), after=None)
    assert_rows_equal(ledger.totals(), [("web", "en", "v1", 1, 1, 1)])


def test_streaming_deltas_update_ledger(spark, ledger, counts, tmp_path):
    for n_tokens in (3, 4):
        counts(("web", n_tokens)).write.mode("append").parquet(str(tmp_path / "feed"))
    stream = (
        spark.readStream.schema(COUNTS_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "feed"))
    )
    writer = (
        build_insert_deltas(stream)
        .writeStream.foreachBatch(ledger.apply)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert_rows_equal(ledger.totals(), [("web", "en", "v1", 2, 7, 7)])
