"""Shared text classifier utilities: bounded training samples and a scoring UDF."""

from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from wayleave.llm.tables import iter_batch_slices, checkpoint_dataframe
from wayleave.operators.frames import union_by_name

_SAMPLE_ORDER_COLUMNS = ["draw", "doc_id"]


class Model(Protocol):
    """A classifier whose size doesn't depend on the data."""

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds of label 1 for each text."""


class Sample(NamedTuple):
    """Untruncated sampled texts, their labels, and the population counts for labels 0 and 1."""

    texts: pa.Array
    labels: np.ndarray
    population: tuple[int, int]

    @property
    def log_odds(self) -> float:
        """The smoothed log odds of label 1 among all labelled documents."""
        return float(np.log((self.population[1] + 0.5) / (self.population[0] + 1.5)))


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    rows_per_label: int,
    bytes_per_label: int,
) -> Sample:
    """Collect at most `rows_per_label` documents and `bytes_per_label` of text for each of the labels 0 and 1.

    Sampling is ordered by a hash of `doc_id`, so it is independent of partitioning. Other label values
    (including null) and labels with no matching document are ignored. A document counts once per label,
    and is skipped if it exceeds a quarter of the byte budget.
    """
    labelled = checkpoint_dataframe(
        labels.where(col(label_col).isin(0, 1))
        .select("doc_id", col(label_col).cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    population = dict(labelled.groupBy("label").count().collect())
    labelled = labelled.withColumn("draw", xxhash64("doc_id"))
    sampled_ids = union_by_name(
        labelled.where(col("label") == label)
        .orderBy(*_SAMPLE_ORDER_COLUMNS)
        .limit(rows_per_label)
        for label in (0, 1)
    )
    text_bytes = coalesce(octet_length("text"), lit(0))
    candidates = checkpoint_dataframe(
        docs.select("doc_id", col("text").cast("binary"))
        .join(broadcast(sampled_ids), "doc_id")
        .where(text_bytes <= bytes_per_label // 4)
        .groupBy("label", *_SAMPLE_ORDER_COLUMNS)
        .agg(F.max("text").alias("text"))
    )
    # Apply the byte budget using only the sizes, so texts that don't fit are never collected.
    sizes = sorted(
        candidates.select(
            "label", *_SAMPLE_ORDER_COLUMNS, text_bytes.alias("size")
        ).collect()
    )
    for label in (0, 1):
        rows = [row for row in sizes if row.label == label]
        cutoff = np.searchsorted(
            np.cumsum([row.size for row in rows]), bytes_per_label, side="right"
        )
        if cutoff < len(rows):
            cutoff_key = struct(
                *(lit(rows[cutoff][name]).alias(name) for name in _SAMPLE_ORDER_COLUMNS)
            )
            candidates = candidates.where(
                (col("label") != label) | (struct(*_SAMPLE_ORDER_COLUMNS) < cutoff_key)
            )
    sample_table = candidates.toArrow().sort_by(
        [("doc_id", "ascending"), ("label", "ascending")]
    )
    counts = (population.get(0, 0), population.get(1, 0))
    return Sample(
        sample_table["text"].combine_chunks(), sample_table["label"].to_numpy(), counts
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def predict_probability(spark: SparkSession, model: Model, text: Column) -> Column:
    """Return the probability of label 1 for the full text, without a shuffle. Null text is treated as empty."""
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        logits = [
            broadcast_model.value.logits(texts[batch_slice])
            for batch_slice in iter_batch_slices(texts)
        ]
        return pa.array(sigmoid(np.concatenate([np.empty(0), *logits])))

    return score(text.cast("binary"))
