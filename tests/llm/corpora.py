"""Small synthetic corpora, including the edge cases that every operator must handle."""

import random

from tests.support import create_df

# All of these texts are synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One  two\tthree\r\nfour ",
    "\n\nsame line\nsame line\n same line\nsame line\n",
    "no\u00a0break\u2003or\u3000wide\u2028space \x1c\x85 \x00 here",
    "Ünï ÇÖDÉ İıß 日本語のテキスト 🙂🙂 e\u0301 ½ ٣",
    "it's they'RE we'll 'd ''s <|endoftext|> #*$%&|<>",
    "x" * 3000,
    "ab " * 400,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "chunk row_id digest key row rank carried n_words n_removed kept size count seed unit held_out".split()


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return [
        "".join(syllables[int(digit, 16)] for digit in f"{word_id:x}")
        for word_id in word_ids
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), vocabulary=20
        )
    return words


def with_edge_case_rows(texts: list[str | None]) -> list[tuple[int | None, str | None]]:
    """Assign ids to ``texts`` and append the edge-case texts, a duplicate row, a duplicate id, null ids and boundary ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "a used id"),
        (None, "no id"),
        (None, None),
        (-(2**63), "low"),
        (2**63 - 1, ""),
    ]


def documents(spark, rows, n_partitions: int = 3):
    """Create a multi-partition ``(doc_id, text)`` DataFrame with extra columns that collide with internal column names."""
    extra_columns = [
        f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
    ]
    return (
        create_df(spark, "doc_id bigint, text string", *rows)
        .coalesce(n_partitions)
        .selectExpr("*", *extra_columns)
    )
