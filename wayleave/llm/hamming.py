"""Multi-index Hamming join on signatures of one-byte symbols, based on Norouzi, Punjani and Fleet (2012)."""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, posexplode, xxhash64

from wayleave.llm.linking import MatchPredicate, GroupLinker
from wayleave.llm.tables import broadcast_if_small, checkpoint_dataframe
from wayleave.operators.frames import spread

SIGNATURES_PER_BLOCK = 4096


@dataclass(frozen=True)
class MultiIndex:
    """An index over signatures of `chunks` integers, each packing `width` one-byte symbols.

    Two signatures are a candidate pair if any chunk differs in at most `errors` symbols. By the
    pigeonhole principle, this includes every pair within Hamming distance `radius`.
    """

    chunks: int = 20
    width: int = 6
    errors: int = 1

    def __post_init__(self):
        if not 0 <= self.errors < self.width or self.chunks * len(self._masks) >= 2 ** (
            63 - 8 * self.width
        ):
            raise ValueError(
                "A chunk needs more symbols than errors, and 63 bits must hold it and a probe number"
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.width

    @property
    def radius(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    @property
    def _masks(self) -> list[int]:
        """One bitmask per combination of error positions in a chunk, selecting the bits that must still match."""
        matching_positions = combinations(range(self.width), self.width - self.errors)
        return [
            sum(0xFF << 8 * pos for pos in positions)
            for positions in matching_positions
        ]

    def pack(self, symbols: np.ndarray) -> pa.ListArray:
        """Pack a byte matrix into signatures, one per row of `self.symbols` bytes."""
        padded = np.zeros((len(symbols), self.chunks, 8), np.uint8)
        padded[:, :, : self.width] = symbols.reshape(
            len(symbols), self.chunks, self.width
        )
        offsets = np.arange(len(symbols) + 1, dtype=np.int32) * self.chunks
        return pa.ListArray.from_arrays(offsets, padded.view("<i8").ravel())

    def probes(self, signatures: DataFrame) -> DataFrame:
        """Return one (node, key) row per chunk and mask. Signatures that share a key are a candidate pair."""
        return (
            signatures.select("node", posexplode("signature").alias("chunk", "value"))
            .select(
                "*", posexplode(lit(np.array(self._masks))).alias("placement", "mask")
            )
            .selectExpr(
                "node",
                f"(value & mask) + (placement * {self.chunks}L + chunk) * {256**self.width} AS key",
            )
        )

    def buckets(self, signatures: DataFrame) -> DataFrame:
        """Return (group, node) rows such that every candidate pair in `signatures` (node, signature) shares a group.

        Buckets with identical members are deduplicated, since near-duplicates produce many of them.
        """
        probes = self.probes(signatures)
        bucket_keys = (
            probes.groupBy("key")
            .agg(count("*").alias("size"), bit_xor(xxhash64("node")).alias("members"))
            .where("size > 1")
            .groupBy("size", "members")
            .agg(F.min("key").alias("key"))
        )
        return probes.join(
            broadcast_if_small(bucket_keys), "key", "left_semi"
        ).selectExpr("key AS group", "node")

    def links(self, signatures: DataFrame, reach: int | None = None) -> DataFrame:
        """Return edges (node, peer) connecting all `signatures` (node, signature) within Hamming distance `radius`.

        A larger `reach` also connects candidate pairs within that distance.
        """
        signatures = checkpoint_dataframe(spread(signatures, "node"))
        members = checkpoint_dataframe(
            self.buckets(signatures).withColumn("bytes", lit(8 * self.chunks))
        )
        linker = GroupLinker(
            partial(_within_hamming_distance, self.radius if reach is None else reach),
            SIGNATURES_PER_BLOCK,
        )
        return linker.links(
            members, signatures.selectExpr("node", "signature AS payload")
        ).distinct()


def _within_hamming_distance(reach: int, signatures: pa.Array) -> MatchPredicate:
    symbols = (
        signatures.flatten().to_numpy().view(np.uint8).reshape(len(signatures), -1)
    )

    def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        right_symbols = symbols[right]
        return np.array(
            [
                (right_symbols != row).sum(axis=1, dtype=np.uint16) <= reach
                for row in symbols[left]
            ]
        )

    return is_match
