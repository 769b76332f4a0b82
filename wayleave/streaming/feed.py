"""File-based streaming sources with exactly-once delivery to a store."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wayleave.session import new_scratch_path
from wayleave.sources.registry import Registry
from wayleave.sources.schemas import SCHEMAS
from wayleave.sources.store import Release, Store


@dataclass(frozen=True)
class Feed:
    """A streaming source over a landing directory of Parquet files for one input table.

    Queries process the available files and stop, unless `interval` (such as "1 minute") sets a processing-time trigger.
    """

    spark: SparkSession
    table: str
    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    @classmethod
    def replay(
        cls, registry: Registry, table: str, arrival_col: str, batches: int = 3
    ) -> "Feed":
        """Write a table range-partitioned by `arrival_col` and return a feed that replays it in micro-batches."""
        df = registry.table(table)
        folder = new_scratch_path(registry.spark, f"{table}-feed")
        files_per_batch = max(1, math.ceil(len(df.inputFiles()) / batches))
        df.repartitionByRange(batches * files_per_batch, arrival_col).write.parquet(
            folder
        )
        return cls(registry.spark, table, folder, files_per_batch)

    def read(self) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def deliver(
        self,
        stream_df: DataFrame,
        store: Store,
        name: str,
        process_batch: Callable[[Release, DataFrame], object],
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` on each micro-batch of new or updated rows.

        Each batch is committed in one release, which records the batch ID. A batch that Spark replays
        after a restart was therefore either never committed, or is detected and skipped.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if store.snapshot().notes.get(name, -1) >= batch_id:
                # Stateful operators only commit their state once the batch has been read.
                batch_df.write.format("noop").mode("append").save()
                return
            with store.release() as release:
                process_batch(release, batch_df)
                release.notes[name] = batch_id

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", store.folder.locate(f"_streams/{name}"))
            .trigger(**trigger)
            .foreachBatch(commit_batch)
            .start()
        )

    def upsert(
        self, stream_df: DataFrame, store: Store, table: str, key_cols: list[str]
    ) -> StreamingQuery:
        """Start upserting a stream's rows into a stored table."""
        return self.deliver(
            stream_df,
            store,
            table,
            lambda release, df: release.upsert(table, df, key_cols),
        )


def finish(queries: list[StreamingQuery]) -> None:
    """Wait for the queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
