"""Naive reference implementations of the operators, using Python lists."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cache
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def rule_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines, and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple[int, int, float]]:
    """Return each text's token count, known token count and add-0.5 log probability. ``None`` is the end token."""
    counts = Counter(
        token for text in training_texts for token in [*lower_words(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    freqs_per_text = [
        [counts[token] for token in [*lower_words(text), None]] for text in texts
    ]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 0.5) / total) for n in freqs),
        )
        for freqs in freqs_per_text
    ]


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    component_by_node = {node: {node} for node in ids}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = lower_words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def text_components(
    texts: dict[int, str | None], width: int, threshold_pct: int
) -> dict[int, int]:
    shingle_sets = {
        doc_id: doc_shingles
        for doc_id, text in texts.items()
        if (doc_shingles := shingles(text, width))
    }

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        if 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        intersection_size = len(left & right)
        return 100 * intersection_size >= threshold_pct * (
            len(left) + len(right) - intersection_size
        )

    return components(
        texts,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if meets_jaccard_threshold(shingle_sets[pair[0]], shingle_sets[pair[1]])
        ),
    )


def find_similar_vector_pairs(
    vectors: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    unit_vectors = vectors.astype(np.float64) / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    return [
        (int(i), int(j))
        for i, j in np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1))
    ]


class KneserNey:
    """A dictionary-based trigram model with interpolated modified Kneser-Ney smoothing."""

    START, END = 0, 1

    def __init__(self, texts: list[str]) -> None:
        trigrams = Counter(trigram for text in texts for trigram in self.trigrams(text))
        bigrams = Counter(trigram[1:] for trigram in trigrams)
        self.orders = [
            self.order(counts)
            for counts in (Counter(bigram[1:] for bigram in bigrams), bigrams, trigrams)
        ]
        self.vocabulary = {word for text in texts for word in words(text)} | {self.END}

    def trigrams(self, text: str | None) -> list[tuple]:
        tokens = [self.START, self.START, *words(text), self.END]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    @staticmethod
    def order(counts: Counter) -> tuple[dict, dict]:
        """Return the discounted probability of each n-gram and the backoff weight of each context."""
        count_of_counts = Counter(counts.values())
        discounts = [0.5, 1, 1.5]
        if all(count_of_counts[count] for count in (1, 2, 3, 4)):
            scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimates = [
                count
                - (count + 1)
                * scale
                * count_of_counts[count + 1]
                / count_of_counts[count]
                for count in (1, 2, 3)
            ]
            discounts = estimates if min(estimates) > 0 else discounts
        context_totals = Counter()
        discounted_probs = {}
        backoff_weights = defaultdict(float)
        for ngram, count in counts.items():
            context_totals[ngram[:-1]] += count
        for ngram, count in counts.items():
            discount = discounts[min(count, 3) - 1]
            discounted_probs[ngram] = (count - discount) / context_totals[ngram[:-1]]
            backoff_weights[ngram[:-1]] += discount / context_totals[ngram[:-1]]
        return discounted_probs, backoff_weights

    def probability(self, trigram: tuple) -> float:
        prob = 1 / (len(self.vocabulary) + 1)
        for length, (discounted_probs, backoff_weights) in enumerate(self.orders, 1):
            prob = (
                discounted_probs.get(trigram[-length:], 0)
                + backoff_weights.get(trigram[-length:-1], 1) * prob
            )
        return prob

    def log_probability(self, text: str | None) -> float:
        return sum(
            math.log10(self.probability(trigram)) for trigram in self.trigrams(text)
        )
