from decimal import Decimal
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.errors import TypeDriftError
from linkloom.operators.merge import (
    OUTCOME_COLUMN,
    MergeMode,
    combine_snapshots,
    merge_insert_only,
    merge_mirror,
    merge_upsert,
    merge_with_outcome,
    patch_non_null,
    union_by_name,
)
from linkloom.queries.merges import merge_type_drift
from tests.support import assert_rows_equal, create_df


@pytest.fixture
def old(spark):
    return create_df(
        spark,
        "record_id string, `Qty.` bigint, note string",
        ("a", 1, "x"),
        ("b", 2, "y"),
        ("c", 3, "z"),
    )


@pytest.fixture
def new(spark):
    return create_df(
        spark,
        "tag string, `Qty.` bigint, record_id string",
        ("t", 0, "b"),
        ("u", None, "c"),
        ("v", 4, "A"),
    )


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (
            merge_insert_only,
            [
                ("a", 1, "x", None),
                ("b", 2, "y", None),
                ("c", 3, "z", None),
                ("A", 4, None, "v"),
            ],
        ),
        (patch_non_null, [("a", 1, "x"), ("b", 0, "y"), ("c", 3, "z")]),
        (
            merge_upsert,
            [
                ("a", 1, "x", None),
                ("b", 0, "y", "t"),
                ("c", 3, "z", "u"),
                ("A", 4, None, "v"),
            ],
        ),
    ],
)
def test_merge_returns_expected_rows_and_is_idempotent(old, new, merge, expected):
    assert_rows_equal(merge(old, new), expected)
    assert_rows_equal(merge(merge(old, new), new), expected)


@pytest.mark.parametrize(
    ("mode", "merge", "of_shared_keys"),
    [
        (MergeMode.UPSERT, merge_upsert, ["updated"]),
        (MergeMode.INSERT_ONLY, merge_insert_only, ["kept", "ignored"]),
    ],
)
def test_merge_with_outcome_matches_plain_merge_and_labels_rows(
    old, new, mode, merge, of_shared_keys
):
    merged_df = merge_with_outcome(old, new, mode)
    assert_rows_equal(
        merged_df.where(merged_df[OUTCOME_COLUMN] != "ignored").drop(OUTCOME_COLUMN),
        merge(old, new).collect(),
    )
    matched_outcomes = [(key, outcome) for key in "bc" for outcome in of_shared_keys]
    assert_rows_equal(
        merged_df.select("record_id", OUTCOME_COLUMN),
        [("a", "kept"), ("A", "inserted"), *matched_outcomes],
    )


def test_merge_mirror_applies_nulls_and_soft_deletes_missing_but_not_unreadable_records(
    spark, old, new
):
    old = old.union(create_df(spark, old.schema.toDDL(), ("d", 5, "w")))
    unreadable_df = create_df(spark, "record_id string", ["d"], ["d"], ["never seen"])
    mirrored_df = merge_mirror(old, new, unreadable_df)
    expected = [
        ("a", 1, "x", None, True),
        ("b", 0, "y", "t", False),
        ("c", None, "z", "u", False),
        ("d", 5, "w", None, False),
        ("A", 4, None, "v", False),
    ]
    assert_rows_equal(mirrored_df, expected)
    assert_rows_equal(merge_mirror(mirrored_df, new, unreadable_df), expected)


def test_union_by_name_widens_numeric_types(spark):
    bigint_df = create_df(spark, "n bigint", [2**60 + 1])
    assert_rows_equal(
        union_by_name(bigint_df, create_df(spark, "n decimal(3,1)", [Decimal("0.5")])),
        [[2**60 + 1], [Decimal("0.5")]],
    )
    assert union_by_name(bigint_df, create_df(spark, "N double", [0.5])).dtypes == [
        ("n", "double")
    ]


def test_upsert_casts_numbers_to_string_only_with_drift_to_text(spark):
    target_df = create_df(
        spark,
        "record_id string, code double",
        ("a", 7.0),
        ("b", 12345678.5),
        ("c", 1.0),
    )
    source_df = create_df(spark, "record_id string, code string", ("c", "0007"))
    with pytest.raises(TypeDriftError, match="'code' changes from double to string"):
        merge_upsert(target_df, source_df)
    assert_rows_equal(
        merge_upsert(target_df, source_df, drift_to_text=True),
        [("a", "7"), ("b", "12345678.5"), ("c", "0007")],
    )


def test_archive_merge_rejects_type_drift_without_drift_to_text(spark, sample):
    with pytest.raises(TypeDriftError, match="Reel Code"):
        merge_type_drift(spark, sample.path, drift_to_text=False)


@pytest.mark.parametrize(
    ("mode", "merge"),
    [(MergeMode.UPSERT, merge_upsert), (MergeMode.INSERT_ONLY, merge_insert_only)],
)
@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(
            st.sampled_from("abcAB"), st.sampled_from([None, "", "x", "y"])
        ),
        min_size=2,
        max_size=4,
    )
)
def test_combine_snapshots_matches_sequential_merges(spark, mode, merge, runs):
    snapshots = [
        create_df(
            spark,
            f"record_id string, shared string, own_{run_index % 2} int",
            *((*row, run_index) for row in rows.items()),
        )
        for run_index, rows in enumerate(runs)
    ]
    assert_rows_equal(
        combine_snapshots(snapshots, mode), reduce(merge, snapshots).collect()
    )
