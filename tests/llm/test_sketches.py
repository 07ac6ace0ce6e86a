import random

import pytest
from pyspark.sql.functions import array, col, explode, lit

from linkloom.llm.sketches import (
    estimate_containment,
    merge,
    merge_sketches_by_group,
    estimate_jaccard,
    sketch,
    sketch_documents,
)
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_words, with_edge_case_rows
from tests.support import assert_rows_equal, create_df, get_physical_plan


def test_sketches_match_brute_force_without_python_udfs_or_shuffle(spark):
    rows = with_edge_case_rows(
        [
            " ".join(generate_words(random.Random(size), size))
            for size in (4, 5, 6, 300, 50_000)
        ]
    )
    sketches_df = sketch_documents(documents(spark, rows))
    assert not [
        node
        for node in ("Python", "Arrow", "Exchange")
        if node in get_physical_plan(sketches_df)
    ]
    actual = [(row.doc_id, tuple(row.sketch)) for row in sketches_df.collect()]
    assert_rows_equal(
        actual, [(doc_id, brute_force.sketch(text)) for doc_id, text in rows]
    )
    assert sketch_documents(documents(spark, [])).collect() == []


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    rng = random.Random(0)
    book = generate_words(rng, 200_000)
    texts_df = create_df(
        spark,
        "note string, book string",
        (" ".join(book[500:1900] + generate_words(rng, 600)), " ".join(book)),
    )
    note_col, book_col = col("note"), col("book")
    sketches_df = texts_df.withColumns(
        {"note": sketch(note_col), "book": sketch(book_col)}
    )
    estimates = sketches_df.select(
        estimate_containment(note_col, book_col),
        estimate_containment(book_col, note_col),
        estimate_jaccard(note_col, book_col),
    ).first()
    assert estimates == pytest.approx((0.7, 0.007, 0.007), rel=0.2)


def test_similarity_estimates_handle_empty_and_unsampled_texts(spark):
    pairs_df = create_df(
        spark,
        "a string, b string",
        ("", None),
        ("", "one"),
        ("one", "ONE"),
        ("one", "two"),
    )
    left = sketch(col("a"))
    right = sketch(col("b"))
    assert brute_force.sketch("one")[0] >= 2**60
    assert pairs_df.select(
        estimate_jaccard(left, right), estimate_containment(left, right)
    ).collect() == [(x, None) for x in (1, 0, 1, 0)]


def test_merged_sketches_match_sketch_of_shingle_union(spark):
    words = generate_words(random.Random(1), 900)
    parts_df = create_df(
        spark,
        "a string, b string, c string",
        (" ".join(words[:500]), " ".join(words[496:]), None),
    )
    sketches = [sketch(col(name)) for name in "abc"]
    full_sketch = brute_force.sketch(" ".join(words))
    merged, downsampled = parts_df.select(
        merge(*sketches), merge(*sketches, fraction=1 / 32)
    ).first()
    assert (tuple(merged), downsampled) == (
        full_sketch,
        [value for value in full_sketch if value < 2**58],
    )
    sketches_df = parts_df.select(
        lit("group").alias("source"), explode(array(*sketches)).alias("sketch")
    )
    assert_rows_equal(
        merge_sketches_by_group(sketches_df, ["source"]),
        [("group", value) for value in full_sketch],
    )
