import random
from fractions import Fraction
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from linkloom.llm import jaccard, set_families
from linkloom.llm.batches import run_bounds
from linkloom.llm.jaccard import drop_near_duplicates, find_near_duplicates
from linkloom.llm.set_families import SetCluster, JaccardThreshold, find_candidate_pairs
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_words,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal


def generate_near_duplicates(seed):
    """Generate clusters above and below the similarity threshold, a transitive chain, exact duplicates and a common passage."""
    rng = random.Random(seed)
    texts = [generate_words(rng, 60) for _ in range(20)]
    for n_words, n_copies in ((12, 6), (40, 10), (150, 90), (4000, 3)):
        original = generate_words(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randrange(n_words // 25 + 2))
            for _ in range(n_copies)
        ]
    chain_words = generate_words(rng, 400)
    shared_passage = generate_words(rng, 60)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 12)]
    texts += [
        shared_passage + generate_words(rng, rng.randrange(30)) for _ in range(40)
    ]
    texts += [
        generate_words(rng, rng.randrange(1, 12), vocabulary=2) for _ in range(60)
    ]
    texts += [texts[3]] * 30 + [[word.upper() for word in texts[4]], ["É"], ["é"]]
    boundary_case = generate_words(rng, 8)
    texts += [boundary_case, boundary_case[:7], boundary_case[:6]]
    rng.shuffle(texts)
    return with_edge_case_rows([" ".join(text) for text in texts])


def test_components_and_links_match_brute_force(spark):
    rows = generate_near_duplicates(1)
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows)).drop("digest"),
        brute_force.find_near_duplicate_groups(rows),
    )


def test_cluster_splitting_and_posting_list_tiling_preserve_all_links(
    harsh_spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_ENTRIES", 3)
    for module in (jaccard, set_families):
        monkeypatch.setattr(module, "MAX_FAMILY_SETS", 4)
    rows = generate_near_duplicates(2)
    result_df = find_near_duplicates(
        documents(harsh_spark, rows), width=3, similarity=0.8
    )
    assert_rows_equal(
        result_df.drop("digest"),
        brute_force.find_near_duplicate_groups(rows, 3, Fraction(4, 5)),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    words = generate_words(random.Random(3), 100)
    text = " ".join(words)
    rows = [
        (5, text),
        (5, text),
        (7, text),
        (9, " ".join(words[:-2])),
        (None, text),
        (1, "other"),
        (2, None),
        (3, ""),
    ]
    docs_df = documents(spark, [*rows, (None, "alone")])
    result_df = drop_near_duplicates(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    expected = [(5, text), (1, "other"), (2, None), (3, ""), (None, "alone")]
    assert_rows_equal(
        result_df.select("doc_id", "text", "digest"),
        [(*row, "digest") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(1, 16), st.integers(0, 4)),
        min_size=1,
        max_size=40,
    )
)
def test_candidate_pairs_match_brute_force_positional_filter(postings):
    postings = sorted(
        (list_id, size, min(position, size - 1)) for list_id, size, position in postings
    )
    list_ids, sizes, positions = np.array(postings).T
    suffix_lengths = sizes - positions
    expected = [
        (a, b)
        for a, b in combinations(range(len(postings)), 2)
        if list_ids[a] == list_ids[b]
        and 7 * min(suffix_lengths[a], suffix_lengths[b]) >= 3 * (sizes[a] + sizes[b])
    ]
    assert (
        sorted(
            zip(
                *find_candidate_pairs(
                    run_bounds(list_ids),
                    sizes,
                    suffix_lengths,
                    JaccardThreshold.of(0.75),
                )
            )
        )
        == expected
    )


SETS = st.lists(st.frozensets(st.integers(-9, 9), min_size=1), min_size=1, max_size=5)


@given(SETS, SETS)
def test_pivot_based_overlaps_match_exact_intersection_sizes(left_sets, right_sets):
    def build_cluster(members):
        deltas = [sorted(member ^ members[0]) for member in members]
        per_set_fields = [
            range(len(members)),
            map(len, members),
            [1] * len(members),
            map(len, deltas),
        ]
        fields = [*per_set_fields, sorted(members[0]), sum(deltas, [])]
        return SetCluster.from_bytes(
            SetCluster(*(np.fromiter(field, np.int64) for field in fields)).to_bytes()
        )

    assert build_cluster(left_sets).overlaps(build_cluster(right_sets)).tolist() == [
        [len(left & right) for right in right_sets] for left in left_sets
    ]
