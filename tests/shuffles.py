"""Collect Spark's runtime shuffle metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pytest


@dataclass
class ShuffleMetrics:
    rows: int = 0
    bytes: int = 0


@contextmanager
def shuffles(spark) -> Iterator[ShuffleMetrics]:
    """Sum the rows and uncompressed bytes shuffled by the block's checkpoint, collect and toArrow calls.

    Automatic broadcast joins are disabled inside the block to simulate large tables.
    """
    df_class = type(spark.range(0))
    executed_dfs = []
    metrics = ShuffleMetrics()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with pytest.MonkeyPatch.context() as patch:
            for name in ("checkpoint", "collect", "toArrow"):
                patch.setattr(
                    df_class,
                    name,
                    lambda df, action=getattr(df_class, name): executed_dfs.append(df)
                    or action(df),
                )
            yield metrics
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    nodes = [df._jdf.queryExecution().executedPlan() for df in executed_dfs]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(idx) for idx in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            metrics.rows += node.metrics().apply("shuffleRecordsWritten").value()
            metrics.bytes += node.metrics().apply("dataSize").value()
