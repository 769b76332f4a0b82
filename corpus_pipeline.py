"""Pipeline that turns raw documents into packed training sequences. Part of the `wayleave.llm` subpackage.

Each stage takes the Spark session, the previous stage's output, and the input directory. All but the
last preserve the `documents` schema. See the operators' docstrings for how they handle nulls, empty
text and duplicate rows. Extra columns pass through to the packing stage, and empty input produces
empty output.

    python corpus_pipeline.py --master 'local[*]' INPUT OUTPUT
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wayleave.llm.decontamination import drop_contaminated
from wayleave.llm.near_duplicates import drop_near_duplicates
from wayleave.llm.packing import assemble_sequences, pack_documents
from wayleave.llm.queries import read_table, training_labels
from wayleave.llm.substrings import deduplicate_substrings
from wayleave.llm.tokens import Tokenizer
from wayleave.llm.toxicity import drop_toxic, fit_toxicity
from wayleave.session import (
    build_spark_session,
    new_scratch_path,
    apply_default_settings,
)
from wayleave.sources.store import Store

_INPUT_METADATA_KEY = "corpus_input"


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`. Documents with no words are kept."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Documents with no words are kept."""
    apply_default_settings(spark)
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, drop documents emptied as a result, and recompute `n_chars`."""
    apply_default_settings(spark)
    return deduplicate_substrings(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words come from the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into training sequences, returning one row per document chunk."""
    apply_default_settings(spark)
    return pack_documents(docs, Tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def prepare_corpus(spark: SparkSession, sf_dir: str, output: str) -> Store:
    """Run the stages on the documents in `sf_dir`, publishing each result to `output` as Parquet under the stage name.

    Each stage reads the previous stage's published output and publishes its own atomically. An interrupted
    run resumes after its last completed stage, so use a new `output` if the documents have changed.
    """
    store = Store(spark, output)
    if (source := store.snapshot().notes.get(_INPUT_METADATA_KEY, sf_dir)) != sf_dir:
        raise ValueError(f"{output} holds a corpus prepared from {source}")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in store.snapshot():
            with store.release() as release:
                release.replace({name: stage(spark, docs, sf_dir)})
                release.notes[_INPUT_METADATA_KEY] = sf_dir
        docs = store.read(name)
    return store


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `prepare_corpus` on `sf_dir`, writing to the shared scratch directory, and return the packed chunks."""
    return prepare_corpus(spark, sf_dir, new_scratch_path(spark, "corpus")).read(
        "packing"
    )


def main(arguments: Sequence[str] | None = None) -> None:
    """Prepare a corpus, publish its token ids as `sequences`, and list each table with its rows and folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "input", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="folder to write to; give a stopped run's again to resume it"
    )
    args = parser.parse_args(arguments)
    store = prepare_corpus(
        SparkSession.getActiveSession() or build_spark_session(args.master),
        args.input,
        args.output,
    )
    if "sequences" not in store.snapshot():
        store.publish(
            {
                "sequences": assemble_sequences(
                    store.read("decontamination"), store.read("packing"), Tokenizer()
                )
            }
        )
    snapshot = store.snapshot()
    for name in snapshot.tables:
        print(f"{name:16}{snapshot.read(name).count():>14}  {snapshot.path(name)}")


if __name__ == "__main__":
    main()
