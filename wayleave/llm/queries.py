"""Queries that run each operator on a full table, given a Spark session and an input folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from wayleave.llm.chat import format_conversations
from wayleave.llm.decontamination import detect_contamination
from wayleave.llm.extraction import extract_text
from wayleave.llm.near_duplicates import find_near_duplicates
from wayleave.llm.packing import pack_documents
from wayleave.llm.quality import fit_quality, score_quality
from wayleave.llm.search import quantize, top_inner_products
from wayleave.llm.sharding import shard_documents
from wayleave.llm.substrings import remove_repeated_substrings
from wayleave.llm.tokens import Tokenizer
from wayleave.llm.toxicity import fit_toxicity, score_toxicity
from wayleave.session import apply_default_settings


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from the input folder."""
    return apply_default_settings(spark).read.parquet(
        f"{folder.rstrip('/')}/{name}.parquet"
    )


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the classifiers' training labels, excluding the 20% held out for evaluation."""
    return read_table(spark, folder, "labels").where(~_is_held_out())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Assign document pieces to 2,048-token sequences that mix sources and contain no duplicates."""
    return pack_documents(read_table(spark, folder, "documents"), Tokenizer())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being toxic, predicting positive at 0.5 or above."""
    docs = read_table(spark, folder, "documents")
    return _select_predictions(
        score_toxicity(docs, fit_toxicity(docs, training_labels(spark, folder))), 0.5
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to slots in 24 shards of similar byte size, co-locating identical texts."""
    sharded = shard_documents(read_table(spark, folder, "documents"), shards=24)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping duplicates and prefixes of other conversations."""
    return format_conversations(read_table(spark, folder, "conversations"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 other embeddings by integer inner product for each vec_id divisible by 100."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_inner_products(
        vectors,
        vectors.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words fall in benchmark 13-grams, and which items they match."""
    contamination = detect_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        size("hits").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return removed word counts and a digest of the words kept."""
    deduped = remove_repeated_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being good quality, predicting positive at 0.3 or above."""
    docs = read_table(spark, folder, "documents")
    return _select_predictions(
        score_quality(docs, fit_quality(docs, training_labels(spark, folder))), 0.3
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at 75% Jaccard similarity of five-word shingles, and flag the ones to keep."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
