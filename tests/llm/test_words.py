import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wayleave.llm import tables
from wayleave.llm.words import LETTERS_DIGITS_MARKS, Words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text(" \t\n\x0b\x00aAbÉ\xa0", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.booleans())
def test_tokenization_matches_whitespace_split(texts, lower):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:], lower=lower)
    encoded = [(text or "").encode() for text in texts]
    expected = [(text.lower() if lower else text).split() for text in encoded]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.phrases(np.arange(len(words.start)), 1).to_pylist() == sum(
        expected, []
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["a", "b", "a\0", "x" * 8, "x" * 9, "x" * 24 + "y", "x" * 24 + "z"]
        ),
        min_size=3,
    )
)
def test_phrase_hashes_are_consistent_and_do_not_collide(tokens):
    words = Words.split(pa.array([" ".join(tokens)]))
    starts = np.arange(len(tokens) - 2)
    phrases = words.phrases(starts, 3).to_pylist()
    hashes = words.phrase_hashes(starts, 3).tolist()
    assert len(set(phrases)) == len(set(hashes)) == len(set(zip(phrases, hashes)))


def test_splits_tokens_at_character_class_boundaries():
    text = "Año 2020?!\nok"
    words = Words.split(pa.array([text]), LETTERS_DIGITS_MARKS)
    assert words.phrases(np.arange(5), 1).cast(pa.string()).to_pylist() == re.findall(
        r"\w+|\n|[?!]+", text
    )


def test_batches_cover_all_texts_without_splitting_any(monkeypatch):
    monkeypatch.setattr(tables, "BYTES_PER_LOT", 10)
    texts = pa.array(["abc", None, "x" * 50, "", "defgh", "ijklm"])
    batches = [
        texts[batch_slice].to_pylist()
        for batch_slice in tables.iter_batch_slices(texts)
    ]
    assert len(batches) > 1 and sum(batches, []) == texts.to_pylist()
    assert not list(tables.iter_batch_slices(texts[:0]))
