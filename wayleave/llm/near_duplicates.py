"""Near-duplicate detection with b-bit MinHash, a multi-index Hamming join and exact Jaccard verification.

Signatures follow Li and König, "b-Bit Minwise Hashing" (2010). Identical texts are deduplicated first.
The Hamming join groups the remaining texts into small candidate clusters, and only those texts are
shuffled, once each, for an exact comparison of their shingles. When transitive matches chain texts into
a very large cluster, they are compared per bucket instead, so the cost scales with the chain's length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, first, when

from wayleave.kernels.arrays import expand_counts, argsort_within_groups, run_starts
from wayleave.llm.hamming import MultiIndex
from wayleave.llm.linking import MatchPredicate, GroupLinker
from wayleave.llm.tables import (
    split_batches_by_bytes,
    broadcast_if_small,
    checkpoint_dataframe,
)
from wayleave.llm.words import Words, mix64
from wayleave.operators.components import label_components
from wayleave.operators.frames import skew_join

TEXTS_PER_BLOCK = 1024

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    A shingle is `words` consecutive words, split on whitespace, with A-Z lowercased. A shorter text
    is a single shingle. A signature keeps `bits` bits (at most 8) of each MinHash value.
    """

    words: int = 5
    percent: int = 75
    bits: int = 8

    def reach(self, num_hashes: int) -> int:
        """Return the expected signature distance of a pair at the threshold, plus five standard deviations."""
        mismatch_prob = (1 - self.percent / 100) * (1 - 2**-self.bits)
        return math.ceil(
            num_hashes * mismatch_prob
            + 5 * math.sqrt(num_hashes * mismatch_prob * (1 - mismatch_prob))
        )

    def sketch(self, texts: pa.Array, num_hashes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle count and the MinHash signature row of each text."""
        words, text_ids, starts, lengths = self._shingles(texts)
        hashes = words.phrase_hashes(starts, lengths)
        order = argsort_within_groups(text_ids, hashes)
        shingle_counts = np.bincount(
            text_ids[run_starts(text_ids, hashes[order])], minlength=len(texts)
        )
        base_hashes = hashes.astype(np.uint32) | 1
        text_starts = np.flatnonzero(run_starts(text_ids))
        min_hashes = np.zeros((num_hashes, len(texts)), np.uint32)
        for row, multiplier in zip(
            min_hashes, mix64(np.arange(num_hashes)).astype(np.uint32) | 1
        ):
            row[text_ids[text_starts]] = np.minimum.reduceat(
                base_hashes * multiplier, text_starts
            )
        return shingle_counts, (
            mix64(min_hashes.T) >> np.uint64(64 - self.bits)
        ).astype(np.uint8)

    def compare(self, texts: pa.Array) -> MatchPredicate:
        """Build an exact Jaccard match predicate that compares shingles by their words rather than by hash."""
        words, text_ids, starts, lengths = self._shingles(texts)
        shingle_ids = (
            pc.dictionary_encode(words.phrases(starts, lengths))
            .indices.to_numpy()
            .astype(np.int64)
        )
        entries = np.sort(shingle_ids << 32 | text_ids)
        shingle_ids, text_ids = np.divmod(entries[run_starts(entries)], 1 << 32)
        shingle_counts = np.bincount(text_ids, minlength=len(texts))
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        text_ids = text_ids[is_shared]
        column_ids = np.cumsum(run_starts(shingle_ids[is_shared])) - 1
        split_points = np.flatnonzero(run_starts(column_ids // _SHINGLE_BATCH_SIZE))[1:]
        batches = list(
            zip(
                np.split(text_ids, split_points),
                np.split(column_ids % _SHINGLE_BATCH_SIZE, split_points),
            )
        )

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            intersection = np.zeros((len(left), len(right)), np.int64)
            for rows, columns in batches:
                incidence = np.zeros(
                    (len(texts), columns.max(initial=0) + 1), np.float32
                )
                incidence[rows, columns] = 1
                intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
            union = shingle_counts[left, None] + shingle_counts[right] - intersection
            return (intersection > 0) & (100 * intersection >= self.percent * union) | (
                left[:, None] == right
            )

        return is_match

    def _shingles(
        self, texts: pa.Array
    ) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Return the tokenized words, and each shingle's text index, first word index and length."""
        words = Words.split(texts, lower=True)
        lengths = np.minimum(words.counts, self.words)
        text_ids, offsets = expand_counts(
            np.where(lengths > 0, words.counts - lengths + 1, 0)
        )
        return words, text_ids, words.first[text_ids] + offsets, lengths[text_ids]


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    index: MultiIndex = MultiIndex(),
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of `docs` (doc_id, text).

    The component_id is the smallest doc_id in a connected component of matches, and that document is kept.
    There are no false positives. With the default index, the false negative rate is below one in a million
    at the threshold, and far lower for more similar pairs; a lower threshold needs more or narrower chunks.

    A text that is null or has no words matches nothing. A row with a null doc_id also matches nothing,
    and is kept. Duplicate rows get the same result; two texts with the same minimum doc_id share a
    component. Other columns are ignored, and empty input returns no rows.
    """
    signatures = checkpoint_dataframe(_compute_signatures(docs, similarity, index))
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    distinct_texts = checkpoint_dataframe(
        signatures.where(is_matchable)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            F.max("bytes").alias("bytes"),
            first("signature").alias("signature"),
        )
    )
    candidate_edges = index.links(
        distinct_texts.select("node", "signature"),
        max(index.radius, similarity.reach(index.symbols)),
    )
    clustered = label_components(
        distinct_texts.select("node", "bytes"), "node", candidate_edges, "group"
    )
    non_singletons = (
        clustered.where("node != group")
        .selectExpr("explode(array(node, group)) AS node")
        .distinct()
    )
    candidates = checkpoint_dataframe(
        clustered.join(non_singletons.hint("merge"), "node", "left_semi")
    )

    def assign_buckets(nodes: DataFrame) -> DataFrame:
        selected = checkpoint_dataframe(
            distinct_texts.join(nodes.hint("merge"), "node", "left_semi").drop("digest")
        )
        return checkpoint_dataframe(
            index.buckets(selected).join(
                selected.select("node", "bytes").hint("merge"), "node"
            )
        )

    payloads = docs.selectExpr(
        "cast(doc_id AS long) AS node", "cast(text AS binary) AS payload"
    )
    payloads = payloads.join(
        broadcast_if_small(candidates.select("node")), "node", "left_semi"
    )
    verified_edges = GroupLinker(similarity.compare, TEXTS_PER_BLOCK).links(
        candidates, payloads, assign_buckets
    )
    components = label_components(
        distinct_texts.select("digest", "node"), "node", verified_edges, "component_id"
    )
    return (
        skew_join(
            signatures.select("doc_id", "n_shingles", "digest"),
            components.hint("merge"),
            ["digest"],
            "left",
        )
        .withColumn(
            "component_id",
            when(is_matchable, col("component_id")).otherwise(col("doc_id")),
        )
        .selectExpr(
            "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    index: MultiIndex = MultiIndex(),
) -> DataFrame:
    """Return the row with the smallest doc_id in each `find_near_duplicates` component, with all its columns.

    Retained rows are deduplicated on (doc_id, text), except that all rows with a null doc_id are kept.
    """
    duplicate_status = checkpoint_dataframe(
        find_near_duplicates(docs, similarity, index)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .where("doc_id IS NOT NULL AND (NOT kept OR rows > 1)")
    )
    deduped = docs.join(
        broadcast_if_small(duplicate_status.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicate_status.where("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        deduped = deduped.union(
            docs.join(
                broadcast_if_small(repeated_ids), "doc_id", "left_semi"
            ).dropDuplicates(["doc_id", "text"])
        )
    return deduped.to(docs.schema)


def _compute_signatures(
    docs: DataFrame, similarity: JaccardSimilarity, index: MultiIndex
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            shingle_counts, signatures = similarity.sketch(batch["text"], index.symbols)
            with_counts = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(shingle_counts)
            )
            yield with_counts.append_column("signature", index.pack(signatures))

    metadata_exprs = ("unhex(sha2(text, 256)) AS digest", "octet_length(text) AS bytes")
    projected = docs.selectExpr(
        "cast(doc_id AS long)", *metadata_exprs, "cast(text AS binary)"
    )
    return projected.mapInArrow(
        sketch_batches,
        "doc_id long, digest binary, bytes int, n_shingles long, signature array<long>",
    )
