"""Test the corpus queries and pipeline against brute-force implementations on the sample tables."""

import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from linkloom.llm import queries, sql
from linkloom.runtime.scratch import stored
from tests.llm import brute_force
from tests.llm.corpora import documents, with_edge_case_rows
from tests.llm.libraries import tiktoken_ids, tokenizers_ids
from tests.support import assert_rows_equal

LICENSE_BY_NOTICE = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
}


def table(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_duckdb_query(data_dir, query):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return conn.sql(query).fetchall()


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def assert_valid_packing(segments, rows):
    """Assert that each input token is in exactly one segment and that sequences are contiguous and nearly full."""
    tokens_by_doc = {
        doc_id: np.array([*tokenizers_ids(text), 1], "<u4") for doc_id, text in rows
    }
    doc_offsets = dict.fromkeys(tokens_by_doc, 0)
    sequence_offsets = {}
    for segment in sorted(segments, key=lambda segment: segment.start):
        token_ids = tokens_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            doc_offsets[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        doc_offsets[segment.doc_id] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (
            segment.offset
            == sequence_offsets.get(segment.sequence_id, 0)
            <= 2048 - segment.length
        )
        sequence_offsets[segment.sequence_id] = segment.offset + segment.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert sum(2048 - used for used in sequence_offsets.values()) < 2048


@pytest.fixture(scope="module")
def rows(data_dir):
    return table(data_dir, "documents", "doc_id", "text")


def test_main_texts_extracts_article_content(spark, data_dir):
    expected = []
    for page_id, url, page in table(data_dir, "pages", "page_id", "url", "html"):
        text = " ".join(
            html.unescape(
                re.sub("<.*?>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(
        [row[:4] for row in queries.main_texts(spark, data_dir).collect()], expected
    )


def test_language_model_scores(spark, data_dir, rows):
    result = sorted(queries.language_model_scores(spark, data_dir).collect())
    expected = sorted(
        brute_force.compute_base_scores(
            rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0
        )
    )
    assert [row[:5] for row in result] == [row[:5] for row in expected]
    assert [row.base_score for row in result] == pytest.approx(
        [row[5] for row in expected], rel=1e-12
    )
    assert np.median([row.bits_per_byte for row in result if row.held_out]) < 2.4


def test_packed_pieces(spark, data_dir, rows):
    assert_valid_packing(queries.packed_pieces(spark, data_dir).collect(), rows)


def test_license_findings_match_notices(spark, data_dir, rows):
    actual = {
        row.doc_id: row.licenses
        for row in queries.license_findings(spark, data_dir).collect()
    }
    assert actual == {
        id_: sorted(
            {
                LICENSE_BY_NOTICE[line]
                for line in text.split("\n")
                if line in LICENSE_BY_NOTICE
            }
        )
        for id_, text in rows
    }


def test_repeat_removals(spark, data_dir, rows):
    expected = [
        (
            doc_id,
            len(words),
            len(words) - len(retained),
            sha256(" ".join(retained).encode()),
        )
        for (doc_id, text), retained in zip(
            rows, brute_force.remove_repeated_words([text for _, text in rows], 35)
        )
        for words in [brute_force.words(text)]
    ]
    result = queries.repeat_removals(spark, data_dir).collect()
    assert_rows_equal(result, expected)
    assert_rows_equal(result, run_duckdb_query(data_dir, sql.REPEAT_REMOVALS))


def test_bpe_round_trip(spark, data_dir, rows):
    encoded = (
        (doc_id, text, np.array(tiktoken_ids(text), "<u4")) for doc_id, text in rows
    )
    expected = [
        (doc_id, len(ids), sha256(ids), sha256(text.encode()))
        for doc_id, text, ids in encoded
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, data_dir), expected)


def test_near_duplicate_groups(spark, data_dir, rows):
    result = queries.near_duplicate_groups(spark, data_dir).collect()
    assert_rows_equal(result, brute_force.find_near_duplicate_groups(rows))
    assert_rows_equal(result, run_duckdb_query(data_dir, sql.NEAR_DUPLICATE_GROUPS))


def test_each_pipeline_stage_consumes_previous_stage_output(spark, data_dir, rows):
    quality_by_doc = {
        row.doc_id: row for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    assert_rows_equal(
        [row[:7] for row in quality_by_doc.values()],
        [(id_, *brute_force.base_quality(text)) for id_, text in rows],
    )
    filtered = [row for row in rows if quality_by_doc[row[0]].kept]
    deduped = [
        row
        for row, group in zip(
            filtered, brute_force.find_near_duplicate_groups(filtered)
        )
        if group[0] == group[2]
    ]
    retained_words = brute_force.remove_repeated_words(
        [text for _, text in deduped], 35
    )

    docs = source_df = queries.read_table(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
        assert docs.dtypes == source_df.dtypes
    cleaned = docs.select("doc_id", "text").collect()
    expected = {
        doc_id: words for (doc_id, _), words in zip(deduped, retained_words) if words
    }
    assert {doc_id: brute_force.words(text) for doc_id, text in cleaned} == expected
    assert (
        len(rows) > len(filtered) > len(deduped)
        and docs.where("n_chars != length(text)").isEmpty()
    )
    assert_valid_packing(corpus_pipeline.run(spark, data_dir).collect(), cleaned)


@pytest.mark.parametrize(
    "odd_rows",
    [
        [],
        with_edge_case_rows(
            [" ".join(f"word{n % 7}{n % 11}." for n in range(70)), "b"]
        ),
    ],
)
def test_pipeline_handles_edge_case_and_empty_input_without_labels(
    spark, tmp_path, odd_rows
):
    documents(spark, odd_rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_valid_packing(
        corpus_pipeline.run(spark, str(tmp_path)).collect(), odd_rows[:1]
    )
