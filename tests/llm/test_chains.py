"""Test near-duplicate chains, where only adjacent texts match but all fall into one candidate cluster."""

import pytest

from tests.llm.corpus import DOCS_SCHEMA, random_words
from wayleave.llm import linking, near_duplicates


def make_near_duplicate_chain(seed: int, length: int) -> list[str]:
    """Generate texts of 100 shingles, with Jaccard similarity 88/112 when adjacent and 76/124 when two apart."""
    words = random_words(seed, 104 + 12 * length, 10**6)
    return [" ".join(words[12 * i : 12 * i + 104]) for i in range(length)]


@pytest.fixture
def texts_shuffled(monkeypatch) -> list[int]:
    """Reduce the block size and record the number of texts shuffled by each comparison step."""
    counts = []
    original_by_tile = linking.GroupLinker._by_tile

    def spy_by_tile(df, payloads_df, connect):
        if ("payload", "binary") in payloads_df.dtypes:
            counts.append(df.count())
        return original_by_tile(df, payloads_df, connect)

    monkeypatch.setattr(near_duplicates, "TEXTS_PER_BLOCK", 8)
    monkeypatch.setattr(linking.GroupLinker, "_by_tile", staticmethod(spy_by_tile))
    return counts


def test_long_chain_is_linked_and_split_at_gap_with_linear_shuffle(
    spark, texts_shuffled
):
    length, gap, short_chain_start = 2000, 1200, 10**4
    rows = [
        (i, text)
        for i, text in enumerate(make_near_duplicate_chain(1, length))
        if i != gap
    ] + list(enumerate(make_near_duplicate_chain(2, 30), short_chain_start))
    components_df = near_duplicates.find_near_duplicates(
        spark.createDataFrame(rows, DOCS_SCHEMA)
    ).select("doc_id", "component_id")
    chain_starts = (0, gap + 1, short_chain_start)
    assert dict(components_df.collect()) == {
        doc_id: max(start for start in chain_starts if start <= doc_id)
        for doc_id, _ in rows
    }
    # A tiled all-pairs comparison would shuffle each text 500 times.
    assert sum(texts_shuffled) < 25 * length
