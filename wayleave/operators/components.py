"""Connected components using alternating large-star and small-star steps, with a union-find inside each task.

The star steps follow Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
They need only a minimum per node and a join, so a huge component is never collected in one place.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from wayleave.kernels.graphs import link_to_component_min
from wayleave.operators.frames import skew_join
from wayleave.session import materialize

LINKS_PER_LOT = 2_000_000


def build_links_by_key(df: DataFrame, node: str, keys: Sequence[str]) -> DataFrame:
    """Link each node to the smallest node with the same keys, which avoids generating all pairs."""
    df = df.select(*keys, col(node).alias("node"))
    shared_keys = (
        df.groupBy(*keys)
        .agg(F.min("node").alias("peer"), count("*").alias("sharers"))
        .where(col("sharers") > 1)
    )
    return (
        skew_join(df, shared_keys.hint("merge"), keys)
        .where("node != peer")
        .select("node", "peer")
    )


def label_components(
    df: DataFrame, node: str, links: DataFrame, label: str
) -> DataFrame:
    """Label each row with the smallest node in its connected component. `links` has columns `node` and `peer`."""
    stars = _compress_local_paths(links.select("node", "peer"))
    while not _is_star_forest(stars):
        stars = _compress_local_paths(_small_star(_large_star(stars)))
    labels = stars.select(col("node").alias(node), col("peer").alias(label))
    return df.join(labels.hint("merge"), node, "left").withColumn(
        label, coalesce(label, node)
    )


def _compress_local_paths(links: DataFrame) -> DataFrame:
    """Apply path compression within each partition, buffering a bounded number of links at a time."""
    flush_threshold = LINKS_PER_LOT

    def compress_partition(batches):
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += batch.num_rows
            if num_rows >= flush_threshold:
                yield link_to_component_min(pa.Table.from_batches(buffer))
                buffer, num_rows = [], 0
        if num_rows:
            yield link_to_component_min(pa.Table.from_batches(buffer))

    return materialize(
        links.hint("rebalance", "peer").mapInArrow(compress_partition, links.schema)
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link to the smallest peer of its peer. Links always point to the smaller node."""
    min_peers = links.groupBy(col("node").alias("peer")).agg(
        F.min("peer").alias("least")
    )
    return skew_join(links, min_peers.hint("merge"), ["peer"], "left").selectExpr(
        "node", "coalesce(least, peer) AS peer"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its peers to the smallest of those peers."""
    min_peers = links.groupBy("node").agg(F.min("peer").alias("least"))
    joined = skew_join(links, min_peers.hint("merge"), ["node"])
    return joined.selectExpr(
        "if(peer = least, node, peer) AS node", "least AS peer"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is a root (only incoming links) or a leaf (one outgoing link and no others)."""
    endpoints = links.selectExpr("stack(2, node, 1, peer, 0) AS (node, pointing)")
    node_status = endpoints.groupBy("node").agg(
        ((F.max("pointing") == 1) & (count("*") > 1)).alias("unsettled")
    )
    return node_status.where("unsettled").isEmpty()
