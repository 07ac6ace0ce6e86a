import random

import pytest

from linkloom.llm.repeats import (
    MAX_JOINED_OCCURRENCES,
    remove_duplicate_spans,
    deduplicate_substrings,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_words,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal


def generate_repeated_passages(seed):
    """Generate passages near the length threshold shared by two or many texts, near-duplicates, and periodic texts."""
    rng = random.Random(seed)
    texts = [generate_words(rng, 80)]
    for length in (33, 34, 35, 36, 70):
        for n_texts in (2, MAX_JOINED_OCCURRENCES, MAX_JOINED_OCCURRENCES + 1):
            passage = generate_words(rng, length)
            for _ in range(n_texts):
                texts.append(
                    generate_words(rng, rng.randrange(25), 3)
                    + passage
                    + generate_words(rng, rng.randrange(25), 3)
                )
    original = generate_words(rng, 300)
    passage = generate_words(rng, 40)
    texts += [apply_random_edits(rng, original, 8) for _ in range(30)]
    texts += [
        passage + generate_words(rng, 30_000) + passage,
        generate_words(rng, 7) * 6,
        ["la"] * 35,
        ["lo"] * 36,
        generate_words(rng, 500, 2),
    ]
    split_passage = generate_words(rng, 40)
    texts += [split_passage[:20], split_passage[20:], split_passage]
    return with_edge_case_rows(
        [
            "".join(word + rng.choice([" ", " ", "\n", "\t "]) for word in text)
            for text in texts
        ]
    )


@pytest.mark.parametrize("min_words", [35, 8, 1])
def test_removed_words_match_brute_force(spark, min_words):
    rows = generate_repeated_passages(min_words)
    expected = []
    for (doc_id, text), positions in zip(
        rows, brute_force.find_repeated_positions([text for _, text in rows], min_words)
    ):
        words = brute_force.words(text)
        retained_words = tuple(
            word for position, word in enumerate(words) if position not in positions
        )
        next_positions = {position + 1 for position in positions}
        spans = zip(
            sorted(positions - next_positions), sorted(next_positions - positions)
        )
        expected.append(
            (doc_id, retained_words, len(words), len(positions), tuple(spans))
        )
    result = remove_duplicate_spans(documents(spark, rows), min_words).collect()
    actual = [
        (
            r.doc_id,
            tuple(brute_force.words(r.text)),
            r.n_words,
            r.n_removed,
            tuple(r.removed),
        )
        for r in result
    ]
    assert_rows_equal(actual, expected)


def test_deduplication_preserves_columns_and_whitespace(spark):
    passage = " ".join(generate_words(random.Random(0), 35))
    rows = [
        (1, f" Head\n{passage}\n\ntail é\n"),
        (2, passage),
        (3, " clean\ttext "),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, rows).selectExpr("-1L AS n_chars", "*")
    result = deduplicate_substrings(docs)
    assert result.dtypes == docs.dtypes
    expected = [
        (1, " Head\ntail é\n", 13),
        (3, " clean\ttext ", -1),
        (4, None, -1),
        (5, "", -1),
    ]
    actual = result.select("doc_id", "text", "n_chars", "n_removed", "`a.b`")
    assert_rows_equal(actual, [(*row, "n_removed", "a.b") for row in expected])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    assert_rows_equal(
        remove_duplicate_spans(documents(spark, rows)).drop("removed"),
        [(1, "", 0, 0)] * len(rows),
    )
