"""Chat formatting in pure Spark SQL: deduplicate cumulative snapshots, then apply a chat template.

Chat services often log the full conversation with every request. A rolling hash identifies every
prefix of every conversation, and an anti-join drops conversations whose full hash matches a proper
prefix of another. Deduplication shuffles only hashes; the text is shuffled once, for rendering.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from wayleave.llm.tables import checkpoint_dataframe
from wayleave.operators.ordering import (
    SlicedWindow,
    group_size,
    row_number,
    running_sum,
)

_PREFIX_KEY = ["place", "upper_hash", "lower_hash"]


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: `opening` + role + `separator` + text + `closing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Deduplicate and render the conversations in `turns` (conv_id, turn, role, text).

    A conversation is dropped if its roles and texts are a prefix of a longer one; turn numbers are
    only used for ordering. Among identical conversations, the one with the smallest conv_id is kept.
    Returns conv_id, `part`, n_turns, `n_copies` (the number of identical conversations), `text` and
    `trained_spans` (zero-based character ranges covering each text of the trained role and its closing
    delimiter). Text is not escaped. A conversation longer than `turns_per_part` is split into multiple
    rows, numbered by `part` from 0, so that no task has to hold all of it.

    Null text is treated as empty, and a null role as the template's `missing_role`. Null turn numbers
    sort first, and ties are broken by the hash of role and text. Duplicate rows count once. Rows with
    a null conv_id are dropped. Other columns are ignored, and empty input returns no rows.
    """
    turns = (
        turns.where("conv_id IS NOT NULL")
        .select(
            "conv_id",
            "turn",
            coalesce("role", lit(template.missing_role)).alias("role"),
            coalesce("text", lit("")).alias("text"),
        )
        .withColumn(
            "digest", expr("unhex(sha2(concat(length(role), ':', role, text), 256))")
        )
    )
    prefixes = checkpoint_dataframe(_with_prefix_hashes(turns))
    maximal_convs = checkpoint_dataframe(_find_maximal_conversations(prefixes))

    short_convs = maximal_convs.where(col("n_turns") <= turns_per_part).select(
        "conv_id", "n_copies", lit(0).alias("part")
    )
    rendered = _render(turns.join(short_convs.hint("merge"), "conv_id"), template)
    long_convs = maximal_convs.where(col("n_turns") > turns_per_part).select(
        "conv_id", "n_copies"
    )
    if long_convs.isEmpty():
        return rendered
    join_key = struct("conv_id", "turn", "digest").alias("key")
    part = expr(f"cast((place - 1) div {turns_per_part} AS int) AS part")
    parts = prefixes.join(long_convs.hint("merge"), "conv_id").select(
        join_key, "n_copies", part
    )
    return rendered.union(
        _render(turns.select("*", join_key).join(parts.hint("merge"), "key"), template)
    )


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return each distinct turn with its position, conversation length and 128-bit prefix hash.

    The prefix hash is a running sum of hashes of each turn and its position, so ranges of a single
    conversation can be summed in different tasks.
    """
    turn_window = SlicedWindow(["conv_id"], ["turn", "digest"])
    sliced = turn_window.slice(turns.select("conv_id", "turn", "digest").distinct())
    numbered = turn_window.apply(sliced, place=row_number(), n_turns=group_size())
    halves = {
        "upper_hash": substring("digest", 1, 16),
        "lower_hash": substring("digest", 17, 16),
    }
    rolling_hashes = {
        name: running_sum(xxhash64("place", half).cast("decimal(20, 0)"))
        for name, half in halves.items()
    }
    return turn_window.apply(numbered, **rolling_hashes).select(
        "conv_id", "turn", "digest", "n_turns", *_PREFIX_KEY
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return conv_id, n_turns and n_copies for each distinct conversation that is not a proper prefix of another.

    Both sides are aggregated before the anti-join.
    """
    full_hashes = (
        prefixes.where("place = n_turns")
        .groupBy(*_PREFIX_KEY)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    )
    proper_prefixes = prefixes.where("place < n_turns").select(*_PREFIX_KEY).distinct()
    return full_hashes.join(
        proper_prefixes.hint("merge"), _PREFIX_KEY, "left_anti"
    ).selectExpr("conv_id", "place AS n_turns", "n_copies")


def _render(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = concat(lit(template.opening), "role", lit(template.separator))
    body = concat("text", lit(template.closing))
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "digest")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span = struct((col("end") - length(body)).alias("start"), "end")
    trained_span = when(col("role") == template.trained_role, span)
    rendered_turn = struct(
        "end", concat(header, body).alias("text"), trained_span.alias("span")
    )
    return (
        turns.select("conv_id", "part", "n_copies", "turn", "digest", "role", "text")
        .distinct()
        .withColumn("end", F.sum(length(header) + length(body)).over(running_window))
        .groupBy("conv_id", "part", "n_copies")
        .agg(sort_array(collect_list(rendered_turn)).alias("said"))
        .select(
            "conv_id",
            "part",
            size("said").alias("n_turns"),
            "n_copies",
            array_join("said.text", "").alias("text"),
            array_compact("said.span").alias("trained_spans"),
        )
    )
