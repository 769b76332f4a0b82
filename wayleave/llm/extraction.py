"""Main-text extraction from HTML using two-pass, rule-based block classification, based on Pomikálek (2011).

The first pass classifies each block by its length, link density and stop word density.
The second labels the undecided blocks from their nearest classified neighbours.
Python is only used to split pages into blocks. Both passes are column expressions and need no shuffle.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    arrow_udf,
    col,
    concat,
    exists,
    greatest,
    least,
    left,
    lit,
    lower,
    lpad,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    repeat,
    right,
    rpad,
    rtrim,
    split,
    transform,
    try_divide,
    when,
    zip_with,
)

from wayleave.llm.html_blocks import BLOCK_TYPE, CONTENT, FURNITURE, Block, split_blocks
from wayleave.llm.tables import let, iter_batch_slices

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be been but by can for from had has have he her his i if in is it its not of on or she "
    "that the their there they this to was we were which will with would you "
    "aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer es für hat im ist mit "
    "nach nicht noch oder sich sie sind um und von war werden wie wird zu zum zur "
    "au aux avec ce cette dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui "
    "sa se son sont sur un une vous à "
    "al como con del el esta este ha las lo los más no o para pero por su sus una y"
).split()

_GOOD, _BAD, _LIKELY, _SHORT = "G", "B", "l", "s"
_PROSE_TAGS = ("p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre")


@dataclass(frozen=True)
class BlockThresholds:
    """Classification thresholds. Lengths are in characters; the rest are fractions of a block's characters or words."""

    short: int = 70
    long: int = 200
    some_stop_words: float = 0.12
    many_stop_words: float = 0.2
    many_links: float = 0.33
    many_links_in_article: float = 0.7
    stop_words: tuple[str, ...] = tuple(STOP_WORDS)


def extract_text(
    pages: DataFrame,
    thresholds: BlockThresholds = BlockThresholds(),
    output_col: str = "text",
) -> DataFrame:
    """Add a column with the main text of each row's full `html`: its good blocks in order, joined by blank lines.

    Null or empty HTML and pages without an article produce an empty string. Malformed markup is parsed
    on a best-effort basis, and invalid UTF-8 is replaced with U+FFFD. Rows are processed independently,
    so duplicate rows produce the same text and empty input stays empty. Other columns pass through;
    an existing `output_col` is overwritten.
    """

    @arrow_udf(f"array<{BLOCK_TYPE}>")
    def parse_blocks(markup: pa.Array) -> pa.Array:
        field_types = (pa.string(), pa.int32(), pa.string(), pa.string(), pa.int32())
        list_type = pa.list_(pa.struct(list(zip(Block._fields, field_types))))
        batches = (
            markup[batch_slice].to_pylist() for batch_slice in iter_batch_slices(markup)
        )
        parsed = [
            pa.array(
                [
                    split_blocks((page or b"").decode(errors="replace"))
                    for page in batch
                ],
                list_type,
            )
            for batch in batches
        ]
        return pa.concat_arrays([pa.array([], list_type), *parsed])

    def build_main_text(blocks: Column) -> Column:
        labels = split(_classify_by_context(_classify_blocks(blocks, thresholds)), "")
        good_texts = zip_with(
            blocks, labels, lambda block, label: when(label == _GOOD, block.text)
        )
        return array_join(array_remove(good_texts, ""), "\n\n")

    return pages.withColumn(
        output_col, let(parse_blocks(col("html").cast("binary")), build_main_text)
    )


def _classify_blocks(blocks: Column, thresholds: BlockThresholds) -> Column:
    """Run the first pass, returning a string with one label character per block."""

    def classify_in_article(block: Column) -> Column:
        """Classify a block on a page with a marked article. Its boundaries are good; only links make its text bad."""
        return (
            when(block.zone != CONTENT, _BAD)
            .when((block.text == "") | (block.tag == "h1"), _GOOD)
            .when(
                block.linked > thresholds.many_links_in_article * F.length(block.text),
                _BAD,
            )
            .when(_classify_by_text(block, thresholds) == _GOOD, _GOOD)
            .otherwise(_LIKELY)
        )

    def promote_siblings(labels: Column) -> Column:
        """On unmarked pages, promote paragraphs and headings to likely if they share a parent with a good block."""
        good_parents = zip_with(
            blocks, labels, lambda block, label: when(label == _GOOD, block.parent)
        )
        parents = array_distinct(good_parents)

        def relabel(block: Column, label: Column, parents: Column) -> Column:
            is_prose = block.tag.isin(*_PROSE_TAGS) & ~_is_navigation(block, thresholds)
            return when(
                (label != _GOOD) & is_prose & array_contains(parents, block.parent),
                _LIKELY,
            ).otherwise(label)

        return let(
            parents,
            lambda parent_ids: zip_with(
                blocks, labels, lambda block, label: relabel(block, label, parent_ids)
            ),
        )

    text_labels = let(
        transform(blocks, lambda block: _classify_by_text(block, thresholds)),
        _promote_if_none_good,
    )
    labels = when(
        _is_marked_content_article(blocks), transform(blocks, classify_in_article)
    ).otherwise(let(text_labels, promote_siblings))
    return array_join(labels, "")


def _classify_by_text(block: Column, thresholds: BlockThresholds) -> Column:
    length = F.length(block.text)

    def stop_word_density(words: Column) -> Column:
        return try_divide(
            F.size(F.filter(words, lambda word: word.isin(*thresholds.stop_words))),
            F.size(words),
        )

    def classify_by_density(density: Column) -> Column:
        is_good = (density >= thresholds.many_stop_words) & (length > thresholds.long)
        return (
            when(is_good, _GOOD)
            .when(density >= thresholds.some_stop_words, _LIKELY)
            .otherwise(_BAD)
        )

    return (
        when(
            _is_navigation(block, thresholds)
            | (length <= thresholds.long) & block.text.contains("©"),
            _BAD,
        )
        .when(block.tag == "h1", _LIKELY)
        .when(length < thresholds.short, _SHORT)
        .otherwise(
            let(
                let(
                    regexp_extract_all(lower(block.text), lit(r"\p{L}+"), 0),
                    stop_word_density,
                ),
                classify_by_density,
            )
        )
    )


def _is_navigation(block: Column, thresholds: BlockThresholds) -> Column:
    return (block.zone == FURNITURE) | (
        block.linked > thresholds.many_links * F.length(block.text)
    )


def _promote_if_none_good(labels: Column) -> Column:
    """Promote likely blocks to good if no block is good, as in a short article with no long blocks."""
    promoted = transform(
        labels, lambda label: when(label == _LIKELY, _GOOD).otherwise(label)
    )
    return when(array_contains(labels, _GOOD), labels).otherwise(promoted)


def _is_marked_content_article(blocks: Column) -> Column:
    """Check that the marked content is the article, not a teaser: it has an h1 or over a quarter of the prose."""

    def prose_length(selected_blocks: Column) -> Column:
        return aggregate(
            selected_blocks,
            lit(0.0),
            lambda acc, block: acc + F.length(block.text) - block.linked,
        )

    def is_article(content: Column) -> Column:
        total_length = prose_length(
            F.filter(blocks, lambda block: block.zone != FURNITURE)
        )
        return exists(content, lambda block: block.tag == "h1") | (
            4 * prose_length(content) > total_length
        )

    return let(F.filter(blocks, lambda block: block.zone == CONTENT), is_article)


def _classify_by_context(labels: Column) -> Column:
    """Run the second pass, labelling undecided blocks from their neighbours. Page boundaries count as bad.

    Undecided blocks between two good blocks become good. Between a good and a bad block, they become
    good from the good side up to the farthest likely block. The rest adjoin bad blocks and become bad.
    """

    def resolve_run(run: Column) -> Column:
        before = left(run, lit(1))
        after = right(run, lit(1))
        size = F.length(run) - 2
        good_prefix_len = when(
            before == _GOOD, F.length(rtrim(run, lit(_SHORT + _BAD))) - 1
        ).otherwise(0)
        good_suffix_len = when(
            after == _GOOD, F.length(ltrim(run, lit(_SHORT + _BAD))) - 1
        ).otherwise(0)
        good_labels = repeat(
            lit(_GOOD), least(greatest(good_prefix_len, good_suffix_len), size)
        )
        resolved = when(before == _GOOD, rpad(good_labels, size, _BAD)).otherwise(
            lpad(good_labels, size, _BAD)
        )
        return concat(resolved, after)

    decided_pattern = f"[{_GOOD}{_BAD}]"
    padded = concat(lit(_BAD), labels, lit(_BAD))
    runs = regexp_extract_all(
        padded, lit(f"(?=({decided_pattern}[{_LIKELY}{_SHORT}]*+{decided_pattern}))"), 1
    )
    return regexp_replace(array_join(transform(runs, resolve_run), ""), ".$", "")
