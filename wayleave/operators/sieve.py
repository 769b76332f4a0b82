"""Bloom filter that prunes wide rows before the shuffle of a selective join."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

BLOOM_FILTER_BYTES = 32 << 20
_WORDS, _BLOCK_BYTES, _MARKS_PER_BLOCK = 4, 64, 16


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter stored as a size-bounded broadcast table. It allows false positives but no false negatives.

    The false positive rate rises as the filter exceeds its capacity, so an exact join must follow. A key may have a
    64-bit mask (`marks`); a row then matches if it shares a set bit. Key types must be the same on both sides.
    """

    blocks: DataFrame
    keys: tuple[str, ...]
    size: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        expected_items: int | None = None,
        marks: str = "1L",
        most_bytes: int | None = None,
    ) -> "Sieve":
        """Build a filter sized for about `expected_items` set mask bits, by default one per row.

        If `most_bytes` is smaller than one block, the filter matches every row.
        """
        expected_items = df.count() if expected_items is None else expected_items
        num_blocks = min(
            expected_items // _MARKS_PER_BLOCK + 1,
            (BLOOM_FILTER_BYTES if most_bytes is None else most_bytes) // _BLOCK_BYTES,
        )
        hashed_df = df.selectExpr(
            f"xxhash64({', '.join(keys)}) AS _hash", f"{marks} AS _marks"
        )
        word_aggs = (
            expr(
                f"bit_or({_rotate_left_sql('_marks', _rotation_offset_sql(n))}) AS _word{n}"
            )
            for n in range(_WORDS)
        )
        return cls(
            hashed_df.groupBy(expr(f"{_block(num_blocks)} AS _block")).agg(*word_aggs),
            tuple(keys),
            num_blocks,
        )

    def passing(self, df: DataFrame, marks: str = "1L") -> DataFrame:
        """Return rows whose key might be in the filter."""
        return self._join(df, marks, "left_semi") if self.size else df

    def others(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return self._join(df, "1L", "left_anti") if self.size else df.limit(0)

    def _join(self, df: DataFrame, marks: str, how: str) -> DataFrame:
        hashed_df = df.withColumns(
            {"_hash": xxhash64(*self.keys), "_marks": expr(marks)}
        )
        stored_mask = " & ".join(
            _rotate_left_sql(f"_word{n}", f"64 - {_rotation_offset_sql(n)}")
            for n in range(_WORDS)
        )
        join_condition = expr(
            f"{_block(self.size)} = _block AND ({stored_mask} & _marks) != 0"
        )
        return hashed_df.join(broadcast(self.blocks), join_condition, how).drop(
            "_hash", "_marks"
        )


def _block(num_blocks: int) -> str:
    return f"shiftrightunsigned(_hash, {6 * _WORDS}) % {max(num_blocks, 1)}"


def _rotation_offset_sql(word_index: int) -> str:
    """Return SQL for the number of bits to rotate a key's mask by in the given word of its block."""
    return f"int(shiftright(_hash, {6 * word_index}) & 63)"


def _rotate_left_sql(bits: str, offset: str) -> str:
    return (
        f"(shiftleft({bits}, {offset}) | shiftrightunsigned({bits}, 64 - ({offset})))"
    )
