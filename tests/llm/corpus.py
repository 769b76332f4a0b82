"""Helpers for building small test corpora. All text is synthetic."""

import random

DOCS_SCHEMA = "doc_id long, text string"

# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = "row group node key name version start words digest first size length hits others place lot part".split()


def random_words(seed: int, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate `count` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def text(seed: int, count: int, vocab_size: int = 5000) -> str:
    return " ".join(random_words(seed, count, vocab_size))


def with_conflicting_columns(df):
    """Add a column for each internal column name not already present, plus one with a dot in its name."""
    extra_columns = [
        f"'{name}' AS `{name}`"
        for name in [*INTERNAL_COLUMN_NAMES, "a.b"]
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
