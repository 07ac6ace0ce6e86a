"""Test approximate counts against exact counts, and classifiers against held-out records."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from linkloom.catalog import Field, Table
from linkloom.operators.learning import suggest_select_values
from linkloom.queries import links
from tests.model.data import group_by_key
from tests.model.values import filled, to_string_list, text_of
from tests.support import assert_rows_equal, create_landing


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


def group_texts_by_field(data):
    cells = (
        (row.table_id, name, value)
        for row in data.json_records
        for name, value in filled(row.cells).items()
    )
    return group_by_key(
        ((table_id, name), text_of(value)) for table_id, name, value in cells
    )


def test_hot_targets_include_all_above_one_percent_and_none_below_half_percent(
    spark, data
):
    targets_by_field = group_by_key(
        ((row.table_id, name), target)
        for row in data.json_records
        if (table := data.declared.get((row.run_no, row.table_id)))
        for name in table.links
        for target in to_string_list(row.cells.get(name))
    )
    estimates = {
        row[:3]: row
        for row in links.approx_hot_link_targets(spark, data.path).collect()
    }
    for field, targets in targets_by_field.items():
        for target, count in Counter(targets).items():
            if row := estimates.pop((*field, target), None):
                assert row.n_links == len(targets)
                assert abs(row.approx_count - count) <= 0.005 * len(targets) <= count
            else:
                assert count < 0.01 * len(targets)
    assert not estimates


def accuracy_gain_over_baseline(training_labels, label_pred_pairs):
    [(majority_label, _)] = Counter(training_labels).most_common(1)
    return sum(
        (label == pred) - (label == majority_label) for label, pred in label_pred_pairs
    ) / len(label_pred_pairs)


@pytest.mark.parametrize(
    ("held_out", "suggestion"), [(["b", "c"], "Seen"), (["a", "b", "c"], None)]
)
def test_held_out_records_are_excluded_from_training(spark, held_out, suggestion):
    table = Table(
        "base",
        1,
        "t",
        "T",
        (
            Field("Done", "checkbox"),
            Field("State", "singleSelect", choices=("Seen", "Secret")),
        ),
    )
    held_out_cells = {"Done": True, "State": "Secret"}
    landing = create_landing(
        spark,
        [table],
        (table, "a", {"State": "Seen"}),
        (table, "b", held_out_cells),
        (table, "c", held_out_cells),
    )
    suggestions_df = suggest_select_values(
        landing.snapshot(), table, "State", col("record_id").isin(held_out)
    )
    assert_rows_equal(
        suggestions_df.drop("known"),
        [(record_id, suggestion) for record_id in held_out],
    )
