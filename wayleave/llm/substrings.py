"""Substring deduplication: remove passages that also occur in a document with a smaller id.

Recompression gives each window an anchor, a symbol that all its copies share. Several windows have the
same anchor, so only about one hash per four words is shuffled. Hashes shared by two documents identify
candidate passages; only those are shuffled as text and compared word for word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    flatten,
    inline,
    lit,
    posexplode,
    sha2,
    sort_array,
    split,
    struct,
    unhex,
    xxhash64,
)

from wayleave.kernels.arrays import expand_counts, run_bounds, run_starts
from wayleave.llm.recompression import MAX_WINDOW_SIZE, window_anchors
from wayleave.llm.tables import (
    split_batches_by_bytes,
    broadcast_if_small,
    build_list_array,
    checkpoint_dataframe,
)
from wayleave.llm.words import Words
from wayleave.operators.frames import skew_join, spread
from wayleave.operators.sieve import Sieve

HOT_ANCHOR_THRESHOLD = 1000
WORDS_PER_BATCH = 1 << 16

# `version`, the hash of the text, distinguishes different texts with the same doc_id.
_ROW_KEY = ["doc_id", "version"]
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_repeated_substrings(docs: DataFrame, window_size: int = 13) -> DataFrame:
    """Remove every window of `window_size` words that also occurs in a document with a smaller doc_id.

    Words are split on whitespace and compared exactly, and windows are matched against the original input.
    Each row is returned with the remaining `text`, `n_words` before removal, `n_removed`, and `removed`,
    the ranges of removed word positions. A word's trailing whitespace is removed with it.

    Null texts and texts shorter than the window are unchanged. A row with a null doc_id is unchanged and
    affects no other row. Rows with the same doc_id are processed independently and never deduplicated against
    each other. Other columns pass through unless they share an output column's name. Empty input gives empty output.
    """
    deduplicated = _remove_repeated_windows(docs, window_size)
    return deduplicated.select(
        *_restore_columns(docs.drop("n_words", "n_removed", "removed")),
        "n_words",
        "n_removed",
        "removed",
    )


def deduplicate_substrings(docs: DataFrame, window_size: int = 13) -> DataFrame:
    """Like `remove_repeated_substrings`, but return only the input columns and drop rows that lose all their words."""
    return (
        _remove_repeated_windows(docs, window_size)
        .where("n_removed = 0 OR n_removed < n_words")
        .select(*_restore_columns(docs))
    )


def _remove_repeated_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the deduplicated texts, with other columns nested in the `others` struct to avoid name collisions."""
    if not 1 <= window_size <= MAX_WINDOW_SIZE:
        raise ValueError(f"A window must have 1 to {MAX_WINDOW_SIZE} words")
    keyed_docs = docs.select(struct("*").alias("row")).select(
        col("row.doc_id").cast("long").alias("doc_id"),
        xxhash64("row.text").alias("version"),
        "row.text",
        col("row").dropFields("text").alias("others"),
    )
    duplicates = broadcast_if_small(
        _find_exact_duplicates(keyed_docs).withColumn("is_copy", lit(True))
    )
    originals = keyed_docs.where("doc_id IS NOT NULL").join(
        duplicates, _ROW_KEY, "left_anti"
    )
    shared_anchors = checkpoint_dataframe(
        _find_shared_anchors(
            checkpoint_dataframe(_extract_anchors(originals, window_size))
        )
    )
    repeats = checkpoint_dataframe(
        _find_repeated_windows(
            _extract_passages(keyed_docs, shared_anchors, window_size), window_size
        )
    )
    return _remove_marked_windows(
        keyed_docs.join(duplicates, _ROW_KEY, "left").join(
            repeats.hint("merge"), _ROW_KEY, "left"
        ),
        window_size,
    )


def _restore_columns(docs: DataFrame) -> list[Column]:
    text = col("text").cast("string")
    return [
        (text if name.lower() == "text" else col("others")[name]).alias(name)
        for name in docs.columns
    ]


def _find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find rows whose text equals an earlier document's. All their windows are removed, so they need no anchors."""
    digests = checkpoint_dataframe(
        docs.where("text IS NOT NULL").selectExpr(
            "doc_id", "version", "unhex(sha2(text, 256)) AS digest"
        )
    )
    first_occurrences = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    joined = skew_join(
        digests, first_occurrences.where("copies > 1").hint("merge"), ["digest"]
    )
    return joined.where("doc_id > first").select("doc_id", "version").distinct()


def _extract_anchors(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each text's anchors: the hash (`name`) and the bit-packed first window and window count (`windows`)."""

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            words = Words.split(batch["text"])
            anchor_starts, anchor_lengths = np.empty((2, len(words.start)), np.int64)
            for offset in range(0, len(anchor_starts), WORDS_PER_BATCH):
                chunk = slice(offset, offset + WORDS_PER_BATCH + window_size - 1)
                anchor_starts[chunk], anchor_lengths[chunk] = window_anchors(
                    words.hashes[chunk], window_size
                )
                anchor_starts[chunk] += offset
            text_idx, positions = expand_counts(
                np.maximum(words.counts - window_size + 1, 0)
            )
            anchor_starts = anchor_starts[words.first[text_idx] + positions]
            anchor_lengths = anchor_lengths[words.first[text_idx] + positions]
            first, last = run_bounds(run_starts(anchor_starts, anchor_lengths))
            anchors = build_list_array(
                np.searchsorted(text_idx[first], np.arange(len(batch) + 1)),
                name=words.phrase_hashes(
                    anchor_starts[first], anchor_lengths[first]
                ).view(np.int64),
                windows=positions[first] << 8 | last - first + 1,
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "anchors": anchors})

    texts = docs.select("doc_id", col("text").cast("binary"))
    anchors = texts.mapInArrow(
        compute_anchors, "doc_id long, anchors array<struct<name: long, windows: long>>"
    )
    return anchors.select("doc_id", "anchors.name", "anchors.windows")


def _find_shared_anchors(anchors: DataFrame) -> DataFrame:
    """Return each document's anchors that also occur in another text, comparing by hash only.

    `hands` is the number of salt buckets needed to keep each to about `HOT_ANCHOR_THRESHOLD` occurrences at most.
    """
    occurrences = anchors.select("doc_id", inline(arrays_zip("name", "windows")))
    shared_hashes = checkpoint_dataframe(
        anchors.select(sort_array("name").alias("names"))
        .select("names", posexplode("names").alias("place", "name"))
        .groupBy("name")
        .agg(
            expr("count_if(NOT name <=> get(names, place - 1)) AS texts"),
            count("*").alias("uses"),
        )
        .where("texts > 1")
        .select("name", ceil(col("uses") / HOT_ANCHOR_THRESHOLD).alias("hands"))
    )
    anchor_list = collect_list(struct("name", "windows", "hands")).alias("anchors")
    candidates = Sieve.of(shared_hashes, ["name"]).passing(occurrences)
    return (
        spread(candidates.join(shared_hashes.hint("merge"), "name"), "doc_id")
        .groupBy("doc_id")
        .agg(anchor_list)
    )


def _extract_passages(
    docs: DataFrame, shared_anchors: DataFrame, window_size: int
) -> DataFrame:
    """For each occurrence of a shared anchor, extract the passage covered by its windows."""

    def slice_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            words, occurrences = Words.split(batch["text"]), batch["anchors"].flatten()
            text_idx, packed_windows = (
                pc.list_parent_indices(batch["anchors"]).to_numpy(),
                occurrences.field("windows").to_numpy(),
            )
            start = packed_windows >> 8
            # Anchors from a longer text with the same doc_id may lie beyond the end of this text.
            length = np.minimum(
                (packed_windows & 255) + window_size - 1, words.counts[text_idx] - start
            )
            valid_idx = np.flatnonzero(length >= window_size)
            columns = {name: batch[name].take(text_idx[valid_idx]) for name in _ROW_KEY}
            columns |= {
                name: occurrences.field(name).take(valid_idx)
                for name in ("name", "hands")
            }
            passages = words.phrases(
                (words.first[text_idx] + start)[valid_idx], length[valid_idx]
            ).cast(pa.binary())
            yield pa.record_batch(
                columns
                | {"start": start[valid_idx].astype(np.int32), "passage": passages}
            )

    texts = docs.join(shared_anchors.hint("merge"), "doc_id").select(
        *_ROW_KEY, "anchors", col("text").cast("binary")
    )
    return texts.mapInArrow(
        slice_passages,
        "doc_id long, version long, name long, hands long, start int, passage binary",
    )


def _find_repeated_windows(passages: DataFrame, window_size: int) -> DataFrame:
    """For each text, return the `starts` of windows that occur in an earlier document.

    Passages are shuffled once, sorted by anchor and compared per batch, which resolves anchors contained in one
    batch. For other anchors, passages holding a window's earliest occurrence in their batch get a second pass.
    """

    def find_batch_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_repeats_in_batch(batch, window_size)
            for batch in split_batches_by_bytes(batches, "passage")
        )

    salted = spread(
        passages.withColumn("hand", expr("pmod(xxhash64(doc_id, start), hands)")),
        "name",
        "hand",
    )
    schema = "doc_id long, version long, starts array<int>, start int, passage binary"
    batch_results = checkpoint_dataframe(
        salted.sortWithinPartitions("name")
        .drop("hand")
        .mapInArrow(find_batch_repeats, schema)
    )
    unresolved = batch_results.where("passage IS NOT NULL").selectExpr(
        *_ROW_KEY, "start", "string(passage) AS passage"
    )
    repeats = (
        batch_results.select(*_ROW_KEY, "starts")
        .union(_find_repeats_across_batches(unresolved, window_size))
        .where("size(starts) > 0")
    )
    return (
        spread(repeats, *_ROW_KEY)
        .groupBy(*_ROW_KEY)
        .agg(flatten(collect_list("starts")).alias("starts"))
    )


def _find_repeats_in_batch(batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return the `starts` of windows seen in an earlier document of the batch, and the `passage` if unresolved."""
    words = pc.split_pattern(batch["passage"], b" ")
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    window_counts = words.value_lengths().to_numpy() - window_size + 1
    passage_idx, window_offsets = expand_counts(window_counts)
    ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, window_size)[
        words.offsets.to_numpy()[passage_idx] + window_offsets
    ]
    ngram_keys = pa.Array.from_buffers(
        pa.binary(ngrams[0].nbytes), len(ngrams), [None, pa.py_buffer(ngrams.ravel())]
    )
    ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy()
    doc_ids = batch["doc_id"].to_numpy()[passage_idx]
    min_doc_ids = np.full(len(ngram_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ngram_ids, doc_ids)
    is_repeat = min_doc_ids[ngram_ids] < doc_ids
    repeat_counts = np.bincount(passage_idx[is_repeat], minlength=len(batch))
    starts = (batch["start"].to_numpy()[passage_idx] + window_offsets)[
        is_repeat
    ].astype(np.int32)

    anchor_hashes = batch["name"].to_numpy()
    is_unresolved = (repeat_counts < window_counts) & (
        (batch["hands"].to_numpy() > 1)
        | (anchor_hashes == anchor_hashes[0])
        | (anchor_hashes == anchor_hashes[-1])
    )
    columns = {
        "doc_id": batch["doc_id"],
        "version": batch["version"],
        "starts": pa.ListArray.from_arrays(
            np.append(0, np.cumsum(repeat_counts)).astype(np.int32), starts
        ),
        "start": batch["start"],
        "passage": batch["passage"].take(
            pa.array(np.arange(len(batch)), mask=~is_unresolved)
        ),
    }
    return pa.record_batch(columns).filter(is_unresolved | (repeat_counts > 0))


def _find_repeats_across_batches(passages: DataFrame, window_size: int) -> DataFrame:
    """For each passage, return the `starts` of windows that occur in any passage of an earlier document.

    Identical passages are evaluated once. Windows are aggregated before the shuffle and joined so Spark can split skewed partitions.
    """
    digest = unhex(sha2("passage", 256))
    windows = (
        passages.groupBy("passage")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumns({"words": split("passage", " "), "digest": digest})
        .select(
            "*",
            posexplode(array_repeat(lit(0), F.size("words") - window_size + 1)).alias(
                "shift", "zero"
            ),
        )
        .withColumn(
            "phrase", concat_ws(" ", F.slice("words", col("shift") + 1, window_size))
        )
        .select("doc_id", "digest", "shift", "phrase")
    )
    first_occurrences = windows.groupBy("phrase").agg(F.min("doc_id").alias("first"))
    windows_by_digest = (
        skew_join(windows, first_occurrences.hint("merge"), ["phrase"])
        .groupBy("digest")
        .agg(collect_list(struct("shift", "first")).alias("firsts"))
    )
    return skew_join(
        passages.withColumn("digest", digest),
        windows_by_digest.hint("merge"),
        ["digest"],
    ).selectExpr(
        *_ROW_KEY,
        "transform(filter(firsts, w -> w.first < doc_id), w -> start + w.shift) AS starts",
    )


def _remove_marked_windows(marked_docs: DataFrame, window_size: int) -> DataFrame:
    """Remove the windows at `starts` from each text, or all windows if the text is an exact duplicate."""

    def remove_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            words = Words.split(batch["text"])
            starts = (
                words.first[pc.list_parent_indices(batch["starts"]).to_numpy()]
                + batch["starts"].flatten().to_numpy()
            )
            is_removed = _range_coverage_mask(
                starts, starts + window_size, len(words.start)
            )
            is_removed |= (
                batch["is_copy"].is_valid().to_numpy(zero_copy_only=False)
                & (words.counts >= window_size)
            )[words.text_of]
            first, last = run_bounds(run_starts(is_removed, words.text_of))
            first, last = first[is_removed[first]], last[is_removed[first]]
            text_idx = words.text_of[first]
            word_offsets = words.first[words.text_of[first]]
            byte_ends = np.minimum(
                np.append(words.start, words.offsets[-1])[last + 1],
                words.offsets[text_idx + 1],
            )
            span_offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
            columns = {
                "others": batch["others"],
                "text": pc.if_else(
                    batch["text"].is_valid(),
                    _remove_byte_ranges(
                        words, words.start[first], byte_ends, span_offsets
                    ),
                    None,
                ),
                "n_words": words.counts,
                "n_removed": np.bincount(
                    words.text_of[is_removed], minlength=len(batch)
                ),
                "removed": build_list_array(
                    span_offsets,
                    start=np.int32(first - word_offsets),
                    end=np.int32(last + 1 - word_offsets),
                ),
            }
            yield pa.record_batch(columns)

    input_df = marked_docs.select(
        "others", col("text").cast("binary"), "is_copy", "starts"
    )
    added_columns = {"n_words": "long", "n_removed": "long", "removed": _SPANS_SCHEMA}
    schema_df = input_df.select(
        "others",
        "text",
        *(lit(None).cast(dtype).alias(name) for name, dtype in added_columns.items()),
    )
    return input_df.mapInArrow(remove_windows, schema_df.schema)


def _range_coverage_mask(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any range."""
    return (
        np.cumsum(
            np.bincount(start, minlength=size + 1)
            - np.bincount(end, minlength=size + 1)
        )[:size]
        > 0
    )


def _remove_byte_ranges(
    words: Words, start: np.ndarray, end: np.ndarray, range_offsets: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint byte ranges from the texts. The ranges of text t begin at index `range_offsets[t]`."""
    lengths = np.diff(
        np.column_stack([start, end]).ravel(), prepend=0, append=words.offsets[-1]
    )
    remaining_bytes = words.data[: words.offsets[-1]][
        np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    ]
    offsets = (
        words.offsets - np.append(0, np.cumsum(end - start))[range_offsets]
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(remaining_bytes)],
    )
