"""Token ids and token counts from a published byte-pair encoding (BPE) vocabulary."""

import base64
import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Pre-tokenization regex that the 50,000-token byte-level vocabularies apply before BPE merges.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_MAX_SEGMENT_LENGTH = 50_000
_UP_TO_LAST_WORD = re.compile(r".+(?= \S)", re.DOTALL)


class Tokenizer:
    """Encodes each text and appends the end-of-text token. Null is treated as empty text.

    The ranks file, by default `DEFAULT_RANKS_FILE` in the $TOKENIZER_DIR directory, is read on the
    driver and broadcast to the executors.
    """

    def __init__(
        self, ranks_path: str | None = None, pattern: str = PRETOKENIZE_PATTERN
    ):
        with open(
            ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE),
            "rb",
        ) as ranks_file:
            self._ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, ranks_file)
            }
        self._pattern = pattern
        self.end_of_text = max(self._ranks.values()) + 1

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_encoding"
        }

    def encode(self, data: bytes | None) -> np.ndarray:
        """Encode UTF-8 text as token ids.

        The pre-tokenization regex can't handle unbounded runs, so long texts are encoded in segments. Splitting
        at word boundaries leaves the ids unchanged, unless a 50,000-character segment has no such boundary.
        """
        text = (data or b"").decode(errors="replace")
        start = 0
        parts = []
        while start < len(text):
            end = start + _MAX_SEGMENT_LENGTH
            if end < len(text) and (
                boundary_match := _UP_TO_LAST_WORD.match(text, start, end)
            ):
                end = boundary_match.end()
            parts.append(
                self._encoding.encode_to_numpy(text[start:end], disallowed_special=())
            )
            start = end
        return np.concatenate([*parts, [self.end_of_text]]).astype(np.int32)

    def count(self, spark: SparkSession, text: Column) -> Column:
        """Return a column with the token count of each text."""
        broadcast_tokenizer = spark.sparkContext.broadcast(self)

        @arrow_udf("long")
        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(
                [len(broadcast_tokenizer.value.encode(text.as_py())) for text in texts],
                pa.int64(),
            )

        return count_tokens(text.cast("binary"))

    def ids(self, spark: SparkSession, text: Column) -> Column:
        """Return a column with the token ids of each text."""
        broadcast_tokenizer = spark.sparkContext.broadcast(self)

        @arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            return pa.array(
                [broadcast_tokenizer.value.encode(text.as_py()) for text in texts],
                pa.list_(pa.int32()),
            )

        return token_ids(text.cast("binary"))

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=self._pattern,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
