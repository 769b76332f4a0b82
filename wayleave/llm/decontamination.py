"""Benchmark decontamination in pure Spark SQL.

The benchmark's n-gram hashes are broadcast. Each document's n-grams are hashed and looked up during
the scan, so only candidate matches are shuffled. These are then verified against the benchmark text.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    expr,
    flatten,
    inline_outer,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from wayleave.llm.tables import broadcast_if_small, let, checkpoint_dataframe

BROADCAST_WINDOWS = 5_000_000

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_ROW_KEY = ["doc_id", "version"]


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 13, threshold_pct: int = 5
) -> DataFrame:
    """Report the n-gram overlap of each document in `docs` (doc_id, text) with `benchmark` (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Each item is split
    into n-grams of `ngram_size` words; a shorter item is a single n-gram. A word matches if it is part of
    an occurrence of a benchmark n-gram. Returns doc_id, n_words, `hits` (zero-based positions of matched
    words), `item_ids` (sorted), `contaminated` (at least one word and at least `threshold_pct` percent
    of all words match) and `version`.

    Null text has no words in either table. An item with a null id still matches but isn't listed.
    Duplicate rows produce one result. Different texts with the same doc_id (including null) produce one
    each, distinguished by `version`, the hash of the text. Other columns are ignored, and an empty
    benchmark matches nothing.
    """
    index = checkpoint_dataframe(_build_benchmark_index(benchmark, ngram_size))
    tokens = docs.select(
        "doc_id",
        xxhash64("text").alias("version"),
        _tokenize(col("text")).alias("words"),
    )
    probe = _probe_broadcast if index.count() <= BROADCAST_WINDOWS else _probe_shuffled
    candidates = checkpoint_dataframe(
        probe(tokens, index).select(
            *_ROW_KEY,
            size("words").cast("long").alias("n_words"),
            "start",
            array_join(_ngram_at_start(), " ").alias("phrase"),
        )
    )
    verified = candidates.join(
        index.select("phrase", "length", "item_ids").hint("merge"), "phrase"
    )
    all_rows = candidates.select(*_ROW_KEY, "n_words").unionByName(
        verified.drop("phrase"), allowMissingColumns=True
    )

    def collect_union(arrays: Column) -> Column:
        return sort_array(array_distinct(flatten(collect_set(arrays))))

    return (
        all_rows.groupBy(*_ROW_KEY, "n_words")
        .agg(
            collect_union(expr("sequence(start, start + length - 1)")).alias("hits"),
            collect_union("item_ids").alias("item_ids"),
        )
        .withColumn(
            "contaminated",
            expr(f"size(hits) > 0 AND 100L * size(hits) >= {threshold_pct} * n_words"),
        )
        .select("doc_id", "n_words", "hits", "item_ids", "contaminated", "version")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 13, threshold_pct: int = 5
) -> DataFrame:
    """Drop the rows flagged by `detect_contamination`. Other rows are returned unchanged, with all their columns."""
    contaminated = broadcast_if_small(
        detect_contamination(docs, benchmark, ngram_size, threshold_pct)
        .where("contaminated")
        .select(*_ROW_KEY)
    )
    return _join_findings(docs, contaminated, "left_anti").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 13
) -> DataFrame:
    """Remove words matched by `detect_contamination` and their trailing separators, keeping all rows and columns."""
    findings = (
        detect_contamination(docs, benchmark, ngram_size)
        .where("size(hits) > 0")
        .select(*_ROW_KEY, "hits")
    )
    text, hits = col("row.text"), col("hits")
    segments = regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)

    def concat_unmatched(segments: Column) -> Column:
        positions = array_except(sequence(lit(0), size(segments) - 1), hits)
        return array_join(transform(positions, lambda pos: segments[pos]), "")

    cleaned_text = concat(
        regexp_extract(text, f"^[{_SEPARATORS}]*", 0), let(segments, concat_unmatched)
    )
    row = col("row").withField(
        "text", when(hits.isNull(), text).otherwise(cleaned_text)
    )
    return (
        _join_findings(docs, findings.hint("merge"), "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _tokenize(text: Column) -> Column:
    lowercased = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return array_remove(split(lowercased, f"[{_SEPARATORS}]+"), "")


def _ngram_at_start() -> Column:
    """Return the `length` words beginning at `start`, or fewer at the end of the text."""
    return F.slice("words", col("start") + 1, col("length"))


def _build_benchmark_index(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per distinct n-gram, with its hash, its first word's hash and the items containing it."""
    return (
        benchmark.select("item_id", _tokenize(col("text")).alias("words"))
        .where("size(words) > 0")
        .withColumn("length", least(size("words"), lit(ngram_size)))
        .withColumn("start", expr("explode(sequence(0, size(words) - length))"))
        .groupBy(
            array_join(_ngram_at_start(), " ").alias("phrase"),
            xxhash64(_ngram_at_start()).alias("hash"),
            expr("xxhash64(words[start])").alias("opening"),
            "length",
        )
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _probe_broadcast(tokens: DataFrame, index: DataFrame) -> DataFrame:
    """Return the `start` and `length` of each n-gram whose hash is in the index, with at least one row per text.

    At each position, only the lengths of benchmark n-grams that start with that word are checked.
    """
    lengths_by_first_word = index.groupBy("opening").agg(
        collect_set("length").alias("lengths")
    )
    hashes = index.select("hash").distinct()
    return (
        tokens.select("*", posexplode_outer("words").alias("start", "word"))
        .join(
            broadcast(lengths_by_first_word), xxhash64("word") == col("opening"), "left"
        )
        .withColumn("length", explode_outer("lengths"))
        .join(broadcast(hashes), xxhash64(_ngram_at_start()) == col("hash"), "left")
        .where("hash IS NOT NULL OR coalesce(start, 0) = 0")
        .withColumn("length", expr("nvl2(hash, length, NULL)"))
    )


def _probe_shuffled(tokens: DataFrame, index: DataFrame) -> DataFrame:
    """Like `_probe_broadcast`, for an index too large to broadcast. Shuffles n-gram hashes without their words."""
    lengths = [row.length for row in index.select("length").distinct().collect()]
    matches = (
        tokens.select("*", posexplode("words").alias("start", "word"))
        .withColumn("length", explode(lit(lengths).cast("array<int>")))
        .select(*_ROW_KEY, "start", "length", xxhash64(_ngram_at_start()).alias("hash"))
        .join(index.hint("merge"), "hash", "left_semi")
        .groupBy(struct(*_ROW_KEY).alias("key"))
        .agg(collect_set(struct("start", "length")).alias("windows"))
    )
    keyed_tokens = tokens.withColumn("key", struct(*_ROW_KEY))
    return keyed_tokens.join(matches.hint("merge"), "key", "left").select(
        *tokens.columns, inline_outer("windows")
    )


def _join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join findings to the documents, nesting document columns in a `row` struct to avoid name collisions."""
    nested_docs = docs.select(struct("*").alias("row"))
    return nested_docs.join(
        findings, expr("row.doc_id <=> doc_id AND xxhash64(row.text) = version"), how
    )
