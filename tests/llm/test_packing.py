from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import text, with_conflicting_columns
from wayleave.llm import packing
from wayleave.llm.packing import assemble_sequences, best_fit, pack, pack_documents

ITEMS_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"
LABEL_STRATEGY = st.none() | st.integers(0, 3)


def brute_force_best_fit(
    chunks, capacity: int, max_per_source: int
) -> list[tuple[int, int]]:
    bins, last_updated, placements = [], {}, []
    for step, (size, source, cluster) in enumerate(chunks):
        candidates = [
            (-sum(chunk[0] for chunk in contents), last_updated[bin_id], bin_id)
            for bin_id, contents in enumerate(bins)
            if sum(chunk[0] for chunk in contents) + size <= capacity
            and (
                source is None
                or [chunk[1] for chunk in contents].count(source) < max_per_source
            )
            and (cluster is None or cluster not in [chunk[2] for chunk in contents])
        ]
        negated_offset, _, bin_id = min(candidates, default=(0, 0, len(bins)))
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append((size, source, cluster))
        last_updated[bin_id] = step
        placements.append((bin_id, -negated_offset))
    return placements


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(0, 12), LABEL_STRATEGY, LABEL_STRATEGY), max_size=50
    ),
    st.integers(1, 3),
)
def test_best_fit_matches_brute_force(chunks, per_source):
    assert best_fit(chunks, 12, per_source) == brute_force_best_fit(
        chunks, 12, per_source
    )


@pytest.mark.parametrize("per_source", [1, 2])
def test_packs_every_token_once_and_satisfies_constraints(
    spark, monkeypatch, per_source
):
    monkeypatch.setattr(packing, "PIECES_PER_LOT", 200)
    rows = [
        (
            n,
            n * 37 % 150 + 1,
            "hot" if n % 3 else f"s{n % 11}",
            0 if n % 5 == 0 else n // 2,
        )
        for n in range(900)
    ]
    rows += [
        (900, None, None, None),
        (901, 0, "hot", 0),
        (902, -4, "hot", 0),
        (903, 50_000, "hot", 1),
    ]
    rows += [(None, 9, "a", 1), rows[7]]
    items_df = with_conflicting_columns(spark.createDataFrame(rows, ITEMS_SCHEMA))
    chunks = pack(items_df, 100, per_source).collect()

    sizes = [(doc_id, max(size or 0, 0)) for doc_id, size, *_ in rows]
    expected = [
        (doc_id, start, min(size - start, 100))
        for doc_id, size in sizes
        for start in range(0, max(size, 1), 100)
    ]
    assert Counter(
        (chunk.doc_id, chunk.token_start, chunk.n_tokens) for chunk in chunks
    ) == Counter(expected)
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.offset, chunk.n_tokens)):
        sequences[chunk.sequence_id].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence in sequences.values():
        ends = [chunk.offset + chunk.n_tokens for chunk in sequence]
        assert [chunk.offset for chunk in sequence] == [0, *ends[:-1]] and ends[
            -1
        ] <= 100
        assert max(Counter(chunk.source for chunk in sequence).values()) <= per_source
        assert len({chunk.cluster for chunk in sequence}) == len(sequence)
    assert Counter(pack(items_df.repartition(7), 100, per_source).collect()) == Counter(
        chunks
    )


def test_sequences_are_nearly_full_without_conflicts(spark):
    items_df = spark.createDataFrame(
        [(n, n * 37 % 700 + 1, None, n) for n in range(3000)], ITEMS_SCHEMA
    )
    assert (
        pack(items_df, 1000)
        .selectExpr("sum(n_tokens) / 1000 / (max(sequence_id) + 1)")
        .first()[0]
        > 0.99
    )


def test_assembled_sequences_preserve_document_tokens(spark, tokenizer):
    rows = [(1, None, "a"), (2, "", None), (3, "é <|endoftext|>", "a")]
    rows += [(n, text(n, n), f"s{n % 4}") for n in range(4, 60)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )
    chunks_df = pack_documents(docs_df, tokenizer, capacity=64)
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(docs_df, chunks_df, tokenizer).collect()
    }
    tokens_by_doc = defaultdict(list)
    for chunk in chunks_df.orderBy("token_start").collect():
        tokens_by_doc[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.n_tokens
        ]
    assert tokens_by_doc == {
        doc_id: tokenizer.encode((doc_text or "").encode()).tolist()
        for doc_id, doc_text, _ in rows
    }
    assert (
        tokens_by_doc[1] == [tokenizer.end_of_text]
        and tokens_by_doc[3].count(tokenizer.end_of_text) == 1
    )


def test_long_texts_are_encoded_without_truncation(tokenizer):
    long_text = text(1, 40_000).replace("7 ", "7 \n  ")
    assert tokenizer.encode(long_text.encode())[
        :-1
    ].tolist() == tokenizer._encoding.encode_ordinary(long_text)
    for repeated_chars in ("x" * 300_000, " " * 1_200_000):
        assert (
            tokenizer._encoding.decode(
                tokenizer.encode(repeated_chars.encode())[:-1].tolist()
            )
            == repeated_chars
        )


def test_empty_input_returns_no_rows(spark):
    assert pack(spark.createDataFrame([], ITEMS_SCHEMA)).collect() == []


def test_assembles_rows_with_null_or_duplicate_ids(spark, tokenizer):
    rows = [
        (None, "no id", "a"),
        (None, "none here either", "b"),
        (1, "one text", "c"),
        (1, "and another one", "d"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    [sequence] = assemble_sequences(
        docs_df, pack_documents(docs_df, tokenizer), tokenizer
    ).collect()
    chunk_tokens = (
        sequence.token_ids[start:end]
        for start, end in pairwise([*sequence.offsets, None])
    )
    expected = (
        (doc_id, tuple(tokenizer.encode(doc_text.encode())))
        for doc_id, doc_text, _ in rows
    )
    assert Counter(zip(sequence.doc_ids, map(tuple, chunk_tokens))) == Counter(expected)
