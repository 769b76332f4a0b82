"""Conflict-constrained best-fit packing of documents into fixed-length training sequences.

As in Ding et al., "Fewer Truncations Improve Language Modeling" (2024), only documents longer than a
sequence are split, and the pieces are packed best-fit decreasing. In addition, a sequence never holds
two pieces from the same duplicate cluster, or more than a configured number from the same source.

Pieces are hash-partitioned into buckets of bounded size, which are packed independently. Each bucket thus
reflects the corpus's mix of lengths and sources, and a skewed source or cluster is spread over all buckets.
"""

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from wayleave.llm.tables import checkpoint_dataframe
from wayleave.llm.tokens import Tokenizer
from wayleave.operators.frames import spread
from wayleave.operators.ordering import SlicedWindow, running_sum

PIECES_PER_LOT = 8192

# (token count, source id, cluster id)
Piece = tuple[int, int | None, int | None]


@dataclass(eq=False, slots=True)
class Bin:
    """A sequence being filled, with bitmaps of the sources and duplicate clusters it contains."""

    number: int
    residual: int
    sources: int = 0
    clusters: int = 0


class OpenBins:
    """Bins indexed by residual capacity.

    Bit r of `_residuals` is set if some bin has exactly r tokens left, so a shift and the lowest set bit
    give the smallest residual that fits a size. For each residual, `_common` holds bits shared by all its
    bins, which lets the search skip a residual whose bins all conflict without scanning them.
    """

    def __init__(self):
        self._residuals = 0
        self._bins: dict[int, dict[Bin, None]] = defaultdict(dict)
        self._common: dict[int, tuple[int, int]] = {}

    def add(self, open_bin: Bin) -> None:
        sources, clusters = self._common.get(open_bin.residual, (-1, -1))
        self._common[open_bin.residual] = (
            sources & open_bin.sources,
            clusters & open_bin.clusters,
        )
        self._bins[open_bin.residual][open_bin] = None
        self._residuals |= 1 << open_bin.residual

    def take_tightest(self, size: int, source: int, cluster: int) -> Bin | None:
        """Pop the fullest bin that fits `size` and has neither the `source` nor the `cluster` bit set.

        Ties are broken in FIFO order. Returns None if no bin qualifies.
        """
        residual = size
        while fitting_residuals := self._residuals >> residual:
            residual += (fitting_residuals & -fitting_residuals).bit_length() - 1
            sources, clusters = self._common[residual]
            if not (sources & source or clusters & cluster):
                for open_bin in self._bins[residual]:
                    if not (open_bin.sources & source or open_bin.clusters & cluster):
                        self._remove(open_bin)
                        return open_bin
            residual += 1
        return None

    def _remove(self, open_bin: Bin) -> None:
        del self._bins[open_bin.residual][open_bin]
        if not self._bins[open_bin.residual]:
            del self._common[open_bin.residual]
            self._residuals ^= 1 << open_bin.residual


def best_fit(
    pieces: Iterable[Piece], capacity: int, max_per_source: int
) -> list[tuple[int, int]]:
    """Place the pieces in input order and return the (bin number, offset) of each."""
    bins, num_bins, placements = OpenBins(), 0, []
    for size, source, cluster in pieces:
        # Each source has a unary counter of `max_per_source` bits; its highest bit marks the limit as reached.
        source_low_bit = 0 if source is None else 1 << source * max_per_source
        cluster_bit = 0 if cluster is None else 1 << cluster
        target_bin = bins.take_tightest(
            size, source_low_bit << max_per_source - 1, cluster_bit
        )
        if target_bin is None:
            target_bin = Bin(num_bins, capacity)
            num_bins = num_bins + 1
        placements.append((target_bin.number, capacity - target_bin.residual))
        target_bin.residual -= size
        target_bin.sources |= target_bin.sources + source_low_bit
        target_bin.clusters |= cluster_bit
        bins.add(target_bin)
    return placements


def pack(items: DataFrame, capacity: int = 2048, per_source: int = 1) -> DataFrame:
    """Pack `items` (doc_id, n_tokens, source, cluster) into sequences of at most `capacity` tokens.

    Returns one row per piece: doc_id, source, cluster, `token_start` and `n_tokens` within the document,
    `sequence_id` (consecutive from 0) and `offset` within the sequence. Ties are broken by doc_id, and the
    result is independent of the input partitioning.

    A null source or cluster never conflicts. A null, zero or negative size produces one empty piece.
    Every row is packed, including duplicates and rows with a null doc_id. Other columns are ignored,
    and empty input returns no rows.
    """
    if capacity < 1 or per_source < 1:
        raise ValueError("capacity and per_source must be positive")
    pieces = checkpoint_dataframe(
        items.selectExpr(
            "doc_id", "source", "cluster", "greatest(cast(n_tokens AS long), 0) AS size"
        )
        .withColumn(
            "token_start",
            expr(f"explode(sequence(0, greatest(size - 1, 0), {capacity}))"),
        )
        .withColumn(
            "n_tokens", expr(f"cast(least(size - token_start, {capacity}) AS int)")
        )
        .drop("size")
    )
    num_buckets = max(math.ceil(pieces.count() / PIECES_PER_LOT), 1)
    bucketed = pieces.withColumn(
        "lot", pmod(xxhash64(*pieces.columns), lit(num_buckets))
    )

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending")
            for name in ("doc_id", "token_start", "source", "cluster")
        ]
        bucket = bucket.sort_by([("n_tokens", "descending"), *tie_breakers])
        encoded_ids = (
            pc.dictionary_encode(bucket[name].combine_chunks()).indices
            for name in ("source", "cluster")
        )
        columns = (column.to_pylist() for column in (bucket["n_tokens"], *encoded_ids))
        bins, offsets = (
            pa.array(values, pa.int32())
            for values in zip(*best_fit(zip(*columns), capacity, per_source))
        )
        return bucket.append_column("bin", bins).append_column("offset", offsets)

    schema = bucketed.selectExpr("*", "int(NULL) AS bin", "int(NULL) AS offset").schema
    packed = checkpoint_dataframe(
        spread(bucketed, "lot").groupBy("lot").applyInArrow(pack_bucket, schema)
    )
    window = SlicedWindow([], ["lot"])
    bin_counts = window.slice(
        packed.groupBy("lot").agg((F.max("bin") + 1).alias("bins"))
    )
    start_ids = window.apply(bin_counts, total=running_sum(col("bins"))).selectExpr(
        "lot", "total - bins AS first"
    )
    return packed.join(start_ids.hint("merge"), "lot").selectExpr(
        *pieces.columns, "first + bin AS sequence_id", "offset"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    per_source: int = 1,
    cluster_col: str | None = None,
) -> DataFrame:
    """Count the tokens of `docs` (doc_id, text, source) and `pack` them into sequences.

    A null or empty text counts as one end-of-text token. `cluster_col` names a column of duplicate cluster
    ids, such as the components from `find_near_duplicates`. By default, identical texts form a cluster.
    """
    token_count = tokenizer.count(docs.sparkSession, col("text")).alias("n_tokens")
    return pack(
        docs.select("doc_id", token_count, "source", _cluster_key(cluster_col)),
        capacity,
        per_source,
    )


def assemble_sequences(
    docs: DataFrame,
    pieces: DataFrame,
    tokenizer: Tokenizer,
    cluster_col: str | None = None,
) -> DataFrame:
    """Build the sequences planned by `pack_documents`: sequence_id, token_ids, and per-piece doc_ids and offsets.

    Pass the same `cluster_col` used for packing. Texts are looked up with a null-safe join on (doc_id, cluster),
    so every piece finds its text. If `cluster_col` is set, rows with the same join key must have the same text.
    """
    texts = docs.select(
        struct("doc_id", _cluster_key(cluster_col)).alias("key"), "text"
    ).dropDuplicates(["key"])
    placements = pieces.groupBy(struct("doc_id", "cluster").alias("key")).agg(
        collect_list(struct("sequence_id", "offset", "token_start", "n_tokens")).alias(
            "places"
        )
    )
    return (
        texts.join(placements, "key")
        .select(
            "key.doc_id",
            "places",
            tokenizer.ids(docs.sparkSession, col("text")).alias("ids"),
        )
        .select("doc_id", "ids", inline("places"))
        .withColumn("ids", expr("slice(ids, token_start + 1, n_tokens)"))
        .groupBy("sequence_id")
        .agg(sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("held"))
        .selectExpr(
            "sequence_id",
            "flatten(held.ids) AS token_ids",
            "held.doc_id AS doc_ids",
            "held.offset AS offsets",
        )
    )


def _cluster_key(cluster_col: str | None) -> Column:
    return (col(cluster_col) if cluster_col else xxhash64("text")).alias("cluster")
