"""Link matching members within groups of any size, without materializing all pairs in a group.

Each group is hash-partitioned into blocks of bounded size, and a few pivots are replicated to every
block. A task finds the connected components of its block and returns one edge per member. Members
connected to the hub (the most central pivot) are thereby connected across blocks, so a large cluster
of near-duplicates takes linear work. Only the unmatched members, flagged as `stray`, are then compared
with the remaining blocks, one tile (pair of blocks) at a time. A sparse group, such as a long chain,
has too many unmatched members for this and is split into smaller groups instead.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from wayleave.kernels.arrays import component_roots
from wayleave.llm.tables import checkpoint_dataframe
from wayleave.operators.frames import skew_join, spread

# Takes two arrays of member indices and returns a boolean matrix of pairwise matches.
MatchPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Assigns nodes to smaller, overlapping groups (group, node, bytes) such that matching nodes still share a group.
RegroupFn = Callable[[DataFrame], DataFrame]

# Tiling replicates a group about twice per block of unmatched members. Above this limit, regrouping replicates less.
MAX_UNMATCHED_BLOCKS = 60

_NUM_RANDOM_PIVOTS = 4
_ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class GroupLinker:
    """Links matching group members. `compare` builds a match predicate from the payloads of one block or tile."""

    compare: Callable[[pa.Array], MatchPredicate]
    members_per_block: int
    bytes_per_block: int = 1 << 20

    def links(
        self, members: DataFrame, payloads: DataFrame, regroup: RegroupFn | None = None
    ) -> DataFrame:
        """Return edges (node, peer) with the same connected components as all matching pairs that share a group.

        `members` has the columns group, node and bytes; `payloads` has node and payload. Without
        `regroup`, sparse groups are compared in tiles like any other group.
        """
        pivots = [
            min_by("node", xxhash64("node", lit(seed)))
            for seed in range(_NUM_RANDOM_PIVOTS)
        ]
        groups = members.groupBy("group").agg(
            self._blocks("blocks"), array(F.min("node"), *pivots).alias("pivots")
        )
        assignments = (
            skew_join(members, groups.hint("merge"), ["group"])
            .withColumns(
                {
                    "home": _block_id("blocks"),
                    "pivot": array_contains("pivots", col("node")),
                }
            )
            .withColumn(
                "block",
                expr("explode(if(pivot, sequence(0, blocks - 1), array(home)))"),
            )
            .select(
                "group",
                "node",
                "bytes",
                "blocks",
                "home",
                "pivot",
                col("block").alias("tile"),
            )
        )
        connected = self._by_tile(assignments, payloads, self._connect_block).where(
            "node != peer OR blocks > 1"
        )
        connected = checkpoint_dataframe(connected)
        edges = connected.where("node != peer").select("node", "peer")
        split_groups = connected.where("blocks > 1 AND tile = home")
        block_counts = (
            split_groups.where("stray")
            .groupBy("group")
            .agg(self._blocks("stray_blocks"))
        )
        max_block_count = block_counts.agg(F.max("stray_blocks")).first()[0]
        if max_block_count is None:
            return edges
        split_groups = skew_join(split_groups, block_counts.hint("merge"), ["group"])
        if regroup and max_block_count > MAX_UNMATCHED_BLOCKS:
            needs_regroup = col("stray_blocks") > MAX_UNMATCHED_BLOCKS
            edges = edges.union(
                self.links(
                    regroup(split_groups.where(needs_regroup).select("node")), payloads
                )
            )
            split_groups = split_groups.where(~needs_regroup)
        cross_block_edges = self._by_tile(
            self._stray_tiles(split_groups), payloads, self._connect_tile
        )
        return edges.union(
            cross_block_edges.where("node != peer").select("node", "peer")
        )

    def _blocks(self, alias: str) -> Column:
        required_blocks = greatest(
            count("*") / self.members_per_block, F.sum("bytes") / self.bytes_per_block
        )
        return least(ceil(required_blocks), count("*")).alias(alias)

    def _stray_tiles(self, split_groups: DataFrame) -> DataFrame:
        """Build tiles that pair each block of a group's unmatched members with each block of the group."""
        members = split_groups.withColumn("own", _block_id("stray_blocks"))
        probe_rows = members.where("stray").selectExpr(
            "group",
            "node",
            "true AS guest",
            "explode(sequence(own * blocks, (own + 1) * blocks - 1)) AS tile",
        )
        candidate_rows = members.selectExpr(
            "group",
            "node",
            "false AS guest",
            "explode(sequence(home, stray_blocks * blocks - 1, blocks)) AS tile",
        )
        return probe_rows.union(candidate_rows)

    def _connect_block(self, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        is_match = self.compare(block["payload"])
        indices = np.arange(len(block))
        hub = 0
        if block["blocks"][0].as_py() > 1:
            pivots = np.flatnonzero(block["pivot"].to_numpy(zero_copy_only=False))
            hub = pivots[is_match(pivots, pivots).sum(axis=1).argmax()]
        matches_hub = is_match(np.array([hub]), indices)[0]
        roots = _merge_components(
            is_match,
            np.where(matches_hub, matches_hub.argmax(), indices),
            indices[~matches_hub],
            indices,
        )
        return roots, roots != roots[hub]

    def _connect_tile(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        is_probe = tile["guest"].to_numpy(zero_copy_only=False)
        indices = np.arange(len(tile))
        return (
            _merge_components(
                self.compare(tile["payload"]),
                indices,
                indices[is_probe],
                indices[~is_probe],
            ),
            is_probe,
        )

    @staticmethod
    def _by_tile(df: DataFrame, payloads: DataFrame, connect: Callable) -> DataFrame:
        """Apply `connect` to each (group, tile) and add the resulting `peer` and `stray` columns."""
        schema_df = df.select(
            "*", col("node").alias("peer"), lit(None).cast("boolean").alias("stray")
        )
        input_cols = df.columns

        def connect_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, offsets in _rebatch_by_tile(batches):
                roots = np.empty(len(batch), np.int64)
                is_unmatched = np.empty(len(batch), bool)
                for start, end in zip(offsets, offsets[1:]):
                    roots[start:end], is_unmatched[start:end] = connect(
                        batch[start:end]
                    )
                    roots[start:end] += start
                linked = batch.select(input_cols).append_column(
                    "peer", batch["node"].take(roots)
                )
                yield linked.append_column("stray", pa.array(is_unmatched))

        partitioned = spread(df.join(payloads.hint("merge"), "node"), "group", "tile")
        return partitioned.sortWithinPartitions("group", "tile", "node").mapInArrow(
            connect_partition, schema_df.schema
        )


def _block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("node"), col(block_count_col))


def _merge_components(
    is_match: MatchPredicate, roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components in `roots` that are connected by a matching pair from `left` and `right`."""
    for start in range(0, len(left), _ROW_BATCH_SIZE):
        rows = left[start : start + _ROW_BATCH_SIZE]
        disconnected = roots[rows, None] != roots[right]
        candidate_mask = disconnected.any(axis=0)
        row, column = np.nonzero(
            is_match(rows, right[candidate_mask]) & disconnected[:, candidate_mask]
        )
        roots = component_roots(
            len(roots), roots[rows[row]], roots[right[candidate_mask][column]]
        )[roots]
    return roots


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted input so that no tile spans batches, yielding each batch with its tile offsets."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        group = batch["group"].to_numpy()
        tile = batch["tile"].to_numpy()
        offsets = [
            0,
            *(
                np.flatnonzero((group[1:] != group[:-1]) | (tile[1:] != tile[:-1])) + 1
            ).tolist(),
        ]
        remainder = batch[offsets[-1] :]
        if offsets[-1]:
            yield batch[: offsets[-1]], offsets
    if remainder is not None:
        yield remainder, [0, len(remainder)]
