"""Streaming aggregations over the change feed.

A change can arrive arbitrarily late and must still be counted, so these streams set no
watermark. As a result, their deduplication state grows by one ID per change.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    isnull,
    max_by,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from wayleave.operators.frames import skew_join
from wayleave.plans.changes import (
    CHANGE_KEY,
    CHANGE_ORDER,
    invalid_changes,
    valid_changes,
)
from wayleave.plans.history import MICROS_PER_DAY, change_bursts, record_changes
from wayleave.plans.layers import PARCEL_KEY
from wayleave.sources.store import TOMBSTONE_COL, Release, Store
from wayleave.streaming.feed import Feed


def start_registry_state_stream(feed: Feed, store: Store) -> list[StreamingQuery]:
    """Maintain `registry_state`: the latest change, its values and the change count for each key."""
    valid_df = valid_changes(feed.read()).dropDuplicates(["change_id"])
    value_cols = [name for name in valid_df.columns if name not in CHANGE_KEY]
    state_df = (
        valid_df.groupBy(*CHANGE_KEY)
        .agg(
            max_by(struct(*value_cols), struct(*CHANGE_ORDER)).alias("last"),
            count("*").alias("change_count"),
        )
        .select(*CHANGE_KEY, "last.*", "change_count")
    )
    return [
        feed.upsert(state_df, store, "registry_state", CHANGE_KEY),
        feed.upsert(
            invalid_changes(feed.read()), store, "change_quarantine", ["change_id"]
        ),
    ]


def start_change_activity_stream(feed: Feed, store: Store) -> list[StreamingQuery]:
    """Maintain `change_activity`: change counts per UTC day and entity, and how many arrived over a day late."""
    changed_at_micros = unix_micros("changed_at")
    change_day = date_from_unix_date(
        floor(changed_at_micros / MICROS_PER_DAY).cast("int")
    )
    is_late = unix_micros("received_at") - changed_at_micros > MICROS_PER_DAY
    activity_df = (
        valid_changes(feed.read())
        .select(
            "change_id",
            "entity",
            "op",
            change_day.alias("change_day"),
            is_late.alias("is_late"),
        )
        .dropDuplicates(["change_id"])
        .groupBy("change_day", "entity")
        .agg(
            *(
                count_if(col("op") == op).alias(f"{op}s")
                for op in ("insert", "update", "delete")
            ),
            count_if("is_late").alias("late"),
        )
    )
    return [
        feed.upsert(activity_df, store, "change_activity", ["change_day", "entity"])
    ]


def start_change_bursts_stream(feed: Feed, store: Store) -> list[StreamingQuery]:
    """Maintain `change_bursts`. A late change can merge two bursts, so each affected record's bursts are recomputed."""
    burst_key = [*PARCEL_KEY, "first_at"]

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        changed_keys = (
            release.append("record_changes", batch_df).select(*PARCEL_KEY).distinct()
        )
        bursts = change_bursts(
            skew_join(
                release.lookup("record_changes", changed_keys), changed_keys, PARCEL_KEY
            )
        )
        if "change_bursts" in release:
            existing = (
                release.lookup("change_bursts", changed_keys)
                .join(changed_keys, PARCEL_KEY, "left_semi")
                .select(*burst_key)
            )
            bursts = bursts.join(existing, burst_key, "full").withColumn(
                TOMBSTONE_COL, isnull("last_at")
            )
        release.upsert("change_bursts", bursts, burst_key)

    return [
        feed.deliver(
            record_changes(feed.read()).dropDuplicates(["change_id"]),
            store,
            "change_bursts",
            process_batch,
        )
    ]
