import re

import pytest

from tests.compare import collect_tuples
from tests.llm.corpus import DOCS_SCHEMA, random_words, text, with_conflicting_columns
from wayleave.llm import decontamination
from wayleave.llm.decontamination import (
    detect_contamination,
    remove_contaminated_spans,
    drop_contaminated,
)

# The benchmark is synthetic test data.
BENCHMARK_ROWS = [
    (2, text(1, 30)),
    (10, text(1, 15)),
    (3, "Two words"),
    (3, "Two words"),
    (4, "Émile"),
    (5, None),
    (6, "?!"),
]
BENCHMARK_ROWS += [(None, "nameless item"), (7, text(2, 13)), (8, "two")]
DOC_ROWS = [
    (1, f"{text(50, 40)} {', '.join(random_words(1, 30)).upper()}"),
    (2, text(1, 12)),
    (3, "TWO_words, two\nwords two"),
    (4, "émile ÉMILE"),
    (5, None),
    (6, ""),
    (7, f"{text(2, 13)} {text(51, 247)}"),
    (8, f"{text(51, 248)} {text(2, 13)}"),
    (9, f"{text(52, 200_000)} {text(1, 14)}"),
    (10, "a nameless item"),
    (None, "two words"),
    (None, "clean words"),
    (3, "TWO_words, two\nwords two"),
]


def brute_force_contamination(doc_id, doc_text) -> tuple:
    def tokenize(value):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    words = tokenize(doc_text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ROWS:
        n = min(len(tokenize(item_text)), 13)
        ngrams = {
            tuple(tokenize(item_text)[i : i + n])
            for i in range(len(tokenize(item_text)) - n + 1)
        }
        for i in range(len(words) if n else 0):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        sorted(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.fixture
def docs(spark):
    return with_conflicting_columns(spark.createDataFrame(DOC_ROWS, DOCS_SCHEMA))


@pytest.fixture
def benchmark(spark):
    return with_conflicting_columns(
        spark.createDataFrame(BENCHMARK_ROWS, "item_id long, text string")
    )


@pytest.mark.parametrize("limit", [10**6, 0])
def test_detected_contamination_matches_brute_force(
    docs, benchmark, monkeypatch, assert_native, limit
):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", limit)
    result_df = detect_contamination(docs, benchmark).drop("version")
    assert sorted(collect_tuples(result_df), key=str) == sorted(
        (brute_force_contamination(*row) for row in set(DOC_ROWS)), key=str
    )
    assert_native(result_df)


def test_drops_documents_with_at_least_five_percent_contaminated_words(docs, benchmark):
    filtered_df = drop_contaminated(docs, benchmark)
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(str(row.doc_id) for row in filtered_df.collect()) == [
        "2",
        "5",
        "6",
        "8",
        "9",
        "None",
    ]


def test_removes_contaminated_spans_and_preserves_other_text(spark, benchmark):
    rows = [
        (1, " (Say) TWO words, then\nStop."),
        (2, "Clean,  text"),
        (3, None),
        (4, "two"),
    ]
    cleaned_df = remove_contaminated_spans(
        with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA)), benchmark
    )
    assert sorted(collect_tuples(cleaned_df.select("doc_id", "text"))) == [
        (1, " (Say) then\nStop."),
        rows[1],
        rows[2],
        (4, ""),
    ]


def test_empty_tables(docs, benchmark):
    assert detect_contamination(docs.limit(0), benchmark).collect() == []
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(DOC_ROWS)
