"""Multi-source shortest paths in a graph whose links have a spatial location.

Links are partitioned into blocks by location. Each iteration relaxes the blocks with updated boundary nodes,
so the iteration count grows with the number of blocks a shortest path crosses, not its number of links.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, ceil, col, count, explode, expr, pmod, xxhash64

from wayleave.kernels.graphs import relax_labels
from wayleave.operators.frames import skew_join, union_by_name
from wayleave.session import run_in_parallel, materialize

LINKS_PER_BLOCK = 1_000_000


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node` with the `distance` to its nearest `source`. Ties go to the smallest source.

    `links` has `node`, `peer`, a positive integer `length` and a spatial key `place`, such as a map tile,
    that nearby links share. Links are undirected. `sources` has a column of distinct nodes, `node`.
    """
    block_counts = links.groupBy("place").agg(
        ceil(count("*") / LINKS_PER_BLOCK).alias("blocks")
    )
    block_id = xxhash64("place", pmod(xxhash64("node", "peer"), col("blocks"))).alias(
        "block"
    )
    links, labels = run_in_parallel(
        links.sparkSession,
        partial(
            materialize,
            skew_join(links, block_counts, ["place"]).select(
                "node", "peer", "length", block_id
            ),
        ),
        partial(
            materialize,
            sources.selectExpr(
                "node", "0L AS distance", "node AS source", "bigint(NULL) AS origin"
            ),
        ),
    )
    block_nodes = materialize(
        links.select("block", explode(array("node", "peer")).alias("node")).distinct()
    )

    def relax_block(
        key: tuple, block_links: pa.Table, block_labels: pa.Table
    ) -> pa.Table:
        improved = relax_labels(block_links, block_labels)
        return improved.append_column("origin", pa.repeat(key[0], improved.num_rows))

    # `origin` is the block that improved a label in the last iteration. The node's other blocks still need the update.
    schema = ", ".join(map(" ".join, labels.dtypes))
    frontier = labels
    while True:
        pending_updates = block_nodes.join(frontier.hint("merge"), "node").where(
            "NOT block <=> origin"
        )
        active_blocks = materialize(pending_updates.select("block").distinct())
        if active_blocks.isEmpty():
            return labels.drop("origin")
        active_labels = block_nodes.join(active_blocks, "block").join(
            labels.hint("merge"), "node"
        )
        active_links = links.join(active_blocks, "block").withColumnRenamed(
            "block", "link_block"
        )
        improved = (
            active_links.groupBy("link_block")
            .cogroup(active_labels.groupBy("block"))
            .applyInArrow(relax_block, schema)
        )
        candidates = union_by_name([labels.drop("origin"), improved]).groupBy("node")
        labels = materialize(
            candidates.agg(expr("min(struct(distance, source, origin)) AS b")).select(
                "node", "b.*"
            )
        )
        frontier = labels.where("origin IS NOT NULL")
