"""Brute-force reference implementations of the operators in plain Python, not optimized for speed."""

import math
import re
from collections import Counter
from fractions import Fraction
from functools import reduce
from itertools import combinations

from xxhash import xxh64_intdigest


def words(text, lower=False):
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def shingles(tokens, width):
    return set(windows(tokens, min(width, len(tokens)))) if tokens else set()


def find_repeated_positions(texts, width):
    """Return, for each text, the word positions covered by an n-gram that occurs more than once in the corpus."""
    counts = Counter(ngram for text in texts for ngram in windows(words(text), width))
    starts_by_text = (
        [i for i, ngram in enumerate(windows(words(text), width)) if counts[ngram] > 1]
        for text in texts
    )
    return [
        {start + offset for start in starts for offset in range(width)}
        for starts in starts_by_text
    ]


def remove_repeated_words(texts, width):
    pairs = zip(texts, find_repeated_positions(texts, width))
    return [
        [word for i, word in enumerate(words(text)) if i not in repeated_positions]
        for text, repeated_positions in pairs
    ]


def base_quality(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeated = len(find_repeated_positions([text], 3)[0])
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def find_near_duplicate_groups(rows, width=5, similarity=Fraction(3, 4)):
    """Cluster rows by Jaccard similarity and return ``(doc_id, n_shingles, component_id, n_links)`` per row."""
    shingle_sets = [shingles(words(text, lower=True), width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    n_links = Counter()
    for left, right in combinations(range(len(rows)), 2):
        if (
            overlap := len(shingle_sets[left] & shingle_sets[right])
        ) and overlap >= similarity * len(shingle_sets[left] | shingle_sets[right]):
            n_links.update((left, right))
            if components[left] is not components[right]:
                components[left] |= components[right]
                for member in components[left]:
                    components[member] = components[left]
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingle_sets[i]), component_ids[i], n_links[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def compute_base_scores(rows, is_held_out):
    """Return ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score)`` per row, using a smoothed unigram model."""
    tokenized_docs = [[*words(text, True), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if not is_held_out(doc_id)
        for token in tokens
    )
    n_train_tokens = counts.total()
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            n_train_tokens,
            sum(
                math.log10(
                    (counts[token] + 0.1) / (n_train_tokens + 0.1 * (len(counts) + 1))
                )
                for token in tokens
            ),
        )
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
    ]


def sketch(text):
    """Return a sample of the text's shingle hashes. To match Spark, each word's hash is seeded with the hash of the preceding words."""
    shingle_set = shingles(words((text or "").lower()), 5)
    hashes = sorted(
        reduce(lambda seed, word: xxh64_intdigest(word.encode(), seed), shingle, 42)
        >> 1
        for shingle in shingle_set
    )
    return tuple([value for value in hashes if value < 2**60] or hashes[:1])
