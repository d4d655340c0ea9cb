"""Synthetic documents for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aislekit.sources.tables import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS\n",
    "no\u00a0break\u2003space\x1cand\x85more\x00nul",
    "İSTANBUL ΟΔΟΣ Straße e\u0301 \u0301 漢字かな 🙂👩\u200d👩\u200d👧",
    "it's 12,345 <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> #*$%&|<>",
    "a line\n\na line\n \n \na line\r\na line",
    "a" * 20_000,
    "ha " * 9,
    " ".join(f"w{i % 30_011}" for i in range(60_000)),
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row_key row key count copies words lines size ids decoded kept member root node block shard salt _salt score "
    "threshold fingerprint first part parts turns segments digest payload original lot repeats n_tokens"
).split()


def generate_text(
    seed: int, length: int, prefix: str = "w", vocabulary: int = 300
) -> str:
    """Generate text with long-tailed word frequencies, where each word has a few likely successors."""
    rng = random.Random(str(seed))
    word_id = 0
    words = []
    for _ in range(length):
        successor_id = (7 * word_id + rng.randrange(1, 9)) % vocabulary
        word_id = (
            successor_id if rng.random() < 0.5 else int(vocabulary ** rng.random()) - 1
        )
        words.append(f"{prefix}{word_id}")
    return " ".join(words)


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace ``n_replacements`` randomly chosen words with new ones."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_replacements):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples with optional trailing language and source."""
    return create_local_dataframe(
        spark,
        [(*row, *("en", "web")[len(row) - 2 :]) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def make_edge_case_rows(first_id: int = 0) -> list[tuple]:
    """Return rows for the edge case texts, a duplicated row, a different text with its id, and a text-only row."""
    rows = [(first_id + i, text, "en", "web") for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate = (first_id + 100, generate_text(-1, 60), "en", "web")
    return [
        *rows,
        duplicate,
        duplicate,
        (duplicate[0], generate_text(-2, 60), "en", "web"),
        (None, generate_text(-3, 60), None, None),
    ]


def to_sorted_tuples(rows: Iterable[tuple]) -> list[tuple]:
    """Convert rows to tuples and sort them deterministically, even if they contain nulls."""
    return sorted(map(tuple, rows), key=repr)
